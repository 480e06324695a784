"""Archives read back what was written, and payloads can't forge records."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from headwise.llm import warc
from headwise.sources.tables import load_table

SCHEMA = "page_id long, url string, html string"


def expected(pages: list[tuple]) -> list[tuple]:
    payloads = {i: (html or "").encode() for i, _, html in pages}
    first: dict[bytes, int] = {}
    for i, payload in payloads.items():
        first[payload] = max(i, first.get(payload, i))
    digest = lambda p: base64.b32encode(hashlib.sha1(p).digest()).decode()
    out = []
    for i, p in payloads.items():
        again = first[p] != i
        out.append((i, len(p), digest(p), "revisit" if again else "response", first[p] if again else None))
    return sorted(out)


def listed(records) -> list[tuple]:
    return sorted(
        tuple(r) for r in records.select(warc.page_of("record"), "bytes", "digest", "type", warc.page_of("refers_to")).collect()
    )


def test_payloads_that_hold_records(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [
        None, "", "<p>plain</p>", "<p>plain</p>", inner, "before " + inner + " after", "WARC/1.0\r\n", "WARC/1.0\r\nWARC/1.0\r\n",
        inner * 40, "\r\n\r\n", "x\r\n\r\n" + inner, "ä漢🙂" * 5_000, "WARC/1.", "0\r\n", "\x00\x01", inner,
    ]
    pages = [(i, None if i % 5 == 0 else f"http://made-up.example/{i}\r\nX: y", text) for i, text in enumerate(html)]
    table = spark.createDataFrame(pages, SCHEMA).selectExpr("*", "1 id", "2 digest", "3 bytes").repartition(3)
    assert listed(warc.archive_pages(table)) == expected(pages)


def test_splits_inside_records(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        pages = [(i, "u", f"{i} WARC/1.0\r\nWARC-Type: response\r\n" * (i % 90)) for i in range(120)]
        assert listed(warc.archive_pages(spark.createDataFrame(pages, SCHEMA).coalesce(2))) == expected(pages)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_payloads_that_hold_the_magic_need_no_whole_file(spark):
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        pages = [(i, "u", f"{i} " * 300 + "WARC/1.0\r\n" * (i == 7)) for i in range(20)]
        assert listed(warc.archive_pages(spark.createDataFrame(pages, SCHEMA).coalesce(1))) == expected(pages)
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_empty_table(spark):
    assert listed(warc.archive_pages(spark.createDataFrame([], SCHEMA))) == []


def test_small_payloads_can_stay_responses(spark):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    found = listed(warc.archive_pages(spark.createDataFrame(pages, SCHEMA), least_bytes=3))
    assert [r[3] for r in found] == ["response", "response", "revisit", "response"]


@pytest.mark.parametrize("name", ["folder", "odd_folder"])
def test_pages_table(spark, name, request):
    table = load_table(spark, request.getfixturevalue(name), "pages")
    pages = [tuple(r) for r in table.select("page_id", "url", "html").where(F.col("page_id").isNotNull()).distinct().collect()]
    if len({p[0] for p in pages}) < len(pages):
        pytest.skip("page ids repeat with other payloads, which the plain version does not cover")
    assert sorted(set(listed(warc.archive_pages(table.where("page_id is not null").dropDuplicates(["page_id"]))))) == expected(pages)

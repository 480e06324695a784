"""Output data sets: exact CSV round trip, refused appends, snapshot and append counts."""

from __future__ import annotations

import datetime
import glob
import os

import pytest

from headwise.plans.outputs import append_results, write_snapshot
from headwise.sources.csv_output import BOM, HEADER_FILE, read_csv_dataset, write_csv_dataset

# Values made up for the test: separators, quotes, line ends, padding, empty and null.
AWKWARD = [
    (1, "a,b", 'say "hi"', "line1\nline2", datetime.datetime(2026, 1, 2, 3, 4, 5, 678901)),
    (2, "  padded  ", "\r\nCRLF\r", "", None),
    (3, None, "", "{} % ​ 😀", datetime.datetime(2026, 6, 30, 23, 59, 59)),
    (4, "", None, None, None),
]
SCHEMA = "row_id long, title string, link string, content string, published_at timestamp"


def test_csv_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(scratch, "out")
    write_csv_dataset(df, path)
    back = read_csv_dataset(spark, path)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
    with open(os.path.join(path, HEADER_FILE), encoding="utf-8") as header:
        assert header.read() == BOM + '"row_id","title","link","content","published_at"\n'
    parts = glob.glob(os.path.join(path, "part-*"))
    assert parts and all(not open(p, encoding="utf-8").read().startswith(BOM) for p in parts)


def test_append_with_other_columns_is_refused(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(scratch, "out")
    write_csv_dataset(df, path)
    with pytest.raises(ValueError, match="column mismatch"):
        write_csv_dataset(df.select("title", "row_id", "link", "content", "published_at"), path)
    store = os.path.join(scratch, "store")
    append_results(df, store)
    with pytest.raises(ValueError, match="column mismatch"):
        append_results(df.drop("link"), store)
    assert spark.read.parquet(store).count() == len(AWKWARD)


def test_snapshot_then_appends(spark, scratch):
    rows = [(i, f"t{i}", "l", "c" if i % 2 else None) for i in range(5)]
    df = spark.createDataFrame(rows, "row_id long, title string, link string, content string")
    path = os.path.join(scratch, "out")
    assert write_snapshot(df, path) is True
    assert write_snapshot(df, path) is False
    labelled = df.where("content is not null")
    write_csv_dataset(labelled, path)
    assert read_csv_dataset(spark, path).count() == 5 + 2
    write_csv_dataset(labelled, path)
    assert read_csv_dataset(spark, path).count() == 5 + 2 + 2


def test_append_results_in_chunks_survives_a_crash(spark, scratch):
    df = spark.range(100).withColumnRenamed("id", "row_id")
    store = os.path.join(scratch, "store")
    with pytest.raises(RuntimeError):
        append_results(df, store, chunks=4, fail_after=2)
    kept = spark.read.parquet(store).count()
    assert 0 < kept < 100


def test_append_results_to_a_csv_data_set(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(scratch, "csv-store")
    append_results(df, path, fmt="csv", chunks=3)
    append_results(df, path, fmt="csv", chunks=3)
    back = read_csv_dataset(spark, path)
    assert sorted(back.collect()) == sorted(df.collect() + df.collect())
    with pytest.raises(ValueError, match="column mismatch"):
        append_results(df.drop("title"), path, fmt="csv")


def test_one_task_writes_parts_that_several_can_read(spark, scratch):
    path = os.path.join(scratch, "out")
    write_csv_dataset(spark.range(0, 120_000, 1, 1), path)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 3
    assert read_csv_dataset(spark, path).distinct().count() == 120_000

"""Helpers for comparing Spark results with DuckDB and with brute-force Python."""

from __future__ import annotations

import collections
import datetime
import glob
import hashlib
import os

import duckdb


def normalize(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, expected_rows, expected_columns=None):
    got = bag(df.collect())
    exp = bag(expected_rows)
    if expected_columns is not None:
        assert df.columns == list(expected_columns)
    only_got = list((got - exp).items())[:5]
    only_exp = list((exp - got).items())[:5]
    assert got == exp, f"only in result: {only_got}; only expected: {only_exp}"


# Null tokens of the default pandas CSV reader, as listed in the library.
NULL_TOKENS = {
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def missing(value) -> bool:
    return value is None or value == "" or value in NULL_TOKENS


def user_message(title: str, content: str) -> str:
    return "请分析以下新闻的标题党类型：\n标题：" + title + "\n内容：" + content


def stub_outcome(title: str, content: str) -> tuple[str, str, str, str, str]:
    """(coarse, fine, reason, multi, status) the digest stub leads to, from first principles."""
    h = hashlib.md5(user_message(title, content).encode("utf-8")).hexdigest()
    unknown = "未知"
    d = h[0]
    if d == "0":
        return unknown, unknown, "API 调用异常", unknown, "call_error"
    if d == "1":
        return unknown, unknown, "API 返回空", unknown, "empty_response"
    if d == "2":
        return unknown, unknown, "解析出错", unknown, "parse_error"
    if d == "3":
        return unknown, unknown, unknown, unknown, "ok"
    if d == "4":
        return unknown, unknown, "last：" + h[:8], unknown, "ok"
    return "C" + h[1], "F" + h[1:3], h[:8], "M" + h[3] + ",M" + h[4], "ok"

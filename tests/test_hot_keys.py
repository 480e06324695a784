"""Hot keys: one message or link carried by a third of all rows.

Results must stay whole and exact whichever way the join runs: broadcast of
the counted small side, or the shuffle path past the size bound.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from headwise.plans.common import join_checked
from headwise.plans.labelling import label_distinct_messages
from headwise.task import NEWS_CLICKBAIT_ARTICLES
from tests.test_labelling import CountingFactory
from tests.helpers import stub_outcome


def skewed_articles(spark, n=300):
    # A third of the rows repeat one article; the rest are all different.
    rows = [
        (i, "hot title" if i % 3 == 0 else f"title {i}", f"https://x.example/{i % 7}",
         "hot body" if i % 3 == 0 else f"body {i}")
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "row_id long, title string, link string, content string")


@pytest.mark.parametrize("max_rows", [2_000_000, 0])
def test_join_checked_both_paths(spark, max_rows):
    big = spark.range(3000).select((F.col("id") % 3 == 0).cast("int").alias("k"), "id")
    small = spark.createDataFrame([(0, "cold"), (1, "hot")], "k int, v string")
    out = join_checked(big, small, "k", max_broadcast_rows=max_rows)
    counts = {r.v: r["count"] for r in out.groupBy("v").count().collect()}
    assert counts == {"hot": 1000, "cold": 2000}


def test_long_texts_are_not_broadcast(spark):
    big = spark.range(10).select(F.col("id").alias("k"))
    small = spark.createDataFrame([(1, "é" * 300), (2, None)], "k long, reason string")
    hinted = lambda limit: "broadcast" in join_checked(big, small, "k", max_broadcast_bytes=limit)._jdf.queryExecution().analyzed().toString()
    # Two rows of two columns at 16 bytes each, and 600 bytes of text.
    assert hinted(664) and not hinted(663)


def test_hot_message_is_paid_once_and_shared(spark, scratch):
    df = skewed_articles(spark)
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    out = label_distinct_messages(df, factory, NEWS_CLICKBAIT_ARTICLES, store_path=os.path.join(scratch, "s"))
    rows = out.collect()
    assert len(rows) == 300
    distinct_messages = 1 + 200
    assert len(factory.calls()) == distinct_messages
    hot = stub_outcome("hot title", "hot body")
    assert all((r.coarse, r.fine, r.reason, r.multi, r.status) == hot for r in rows if r.row_id % 3 == 0)

"""Streams: results equal the batch jobs, and a restart repeats no calls or rows."""

from __future__ import annotations

import os

from pyspark import cloudpickle

import tests.test_labelling as labelling
from headwise.streaming.labelling import stream_label_articles
from headwise.task import NEWS_CLICKBAIT_ARTICLES
from tests.helpers import missing, stub_outcome
from tests.test_labelling import CountingFactory

cloudpickle.register_pickle_by_value(labelling)


def test_stream_restart_makes_no_new_calls(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    df = spark.read.parquet(os.path.join(folder, "articles.parquet"))
    landing = os.path.join(scratch, "landing")
    df.repartition(3).write.parquet(landing)
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")

    def run():
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        stream_label_articles(stream, factory, NEWS_CLICKBAIT_ARTICLES, store, checkpoint)

    run()
    want = {
        r.row_id: stub_outcome(r.title, r.content)
        for r in df.collect() if not missing(r.title) and not missing(r.content)
    }
    out = spark.read.parquet(store)
    got = {r.row_id: (r.coarse, r.fine, r.reason, r.multi, r.status) for r in out.collect()}
    assert got == want and out.count() == len(want)
    calls = len(factory.calls())
    assert calls == len(want)
    run()
    assert len(factory.calls()) == calls
    assert spark.read.parquet(store).count() == len(want)


def test_stream_resumes_when_more_rows_land(spark, data_dir, scratch):
    df = spark.read.parquet(os.path.join(data_dir, "odd", "articles.parquet"))
    landing = os.path.join(scratch, "landing")
    first, second = df.where("row_id % 2 = 0"), df.where("row_id % 2 = 1")
    factory = CountingFactory(os.path.join(scratch, "calls.log"))
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")

    def run():
        stream = spark.readStream.schema(df.schema).parquet(landing)
        stream_label_articles(stream, factory, NEWS_CLICKBAIT_ARTICLES, store, checkpoint)

    first.write.mode("append").parquet(landing)
    run()
    second.write.mode("append").parquet(landing)
    run()
    want = {
        r.row_id: stub_outcome(r.title, r.content)
        for r in df.collect() if not missing(r.title) and not missing(r.content)
    }
    out = spark.read.parquet(store)
    assert out.count() == len(want)
    assert {r.row_id: (r.coarse, r.fine, r.reason, r.multi, r.status) for r in out.collect()} == want
    assert len(factory.calls()) == len(want)


def test_call_outcome_stream_keeps_counts_across_restarts(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from headwise.functions.replies import call_status
    from headwise.streaming.labelling import latest_epoch, stream_call_outcomes

    replies = spark.read.parquet(os.path.join(data_dir, "odd", "replies.parquet"))
    landing = os.path.join(scratch, "landing")
    out, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "checkpoint")
    cut = replies.agg(F.percentile_approx("logged_at", 0.5)).first()[0]

    def run():
        stream = spark.readStream.schema(replies.schema).parquet(landing)
        stream_call_outcomes(stream, out, checkpoint)

    replies.where(F.col("logged_at") <= cut).write.mode("append").parquet(landing)
    run()
    replies.where(F.col("logged_at") > cut).write.mode("append").parquet(landing)
    run()
    want = {
        (r.model, r.status): r.calls
        for r in replies.withColumn("status", call_status("error", "n_choices", "content"))
        .groupBy("model", "status").agg(F.count_distinct("call_id").alias("calls")).collect()
    }
    got = {(r.model, r.status): r.calls for r in latest_epoch(spark, out).collect()}
    assert got == want


def test_call_outcome_stream_counts_calls_that_arrive_days_late(spark, scratch):
    from headwise.streaming.labelling import latest_epoch, stream_call_outcomes

    schema = "call_id string, model string, error string, n_choices int, content string, logged_at timestamp"
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("landing", "counts", "checkpoint"))
    # Made-up calls, the newest day first; each day repeats a call of the day before.
    for day in (9, 6, 3):
        rows = spark.range(day * 10, day * 10 + 31).selectExpr(
            "cast(id as string) call_id", "'m' model", "cast(null as string) error", "1 n_choices", "'x' content",
            f"timestamp'2024-01-0{day} 00:00:00' logged_at",
        )
        rows.coalesce(1).write.mode("append").parquet(landing)
        stream_call_outcomes(spark.readStream.schema(schema).parquet(landing), out, checkpoint)
    assert sum(r.calls for r in latest_epoch(spark, out).collect()) == len({c for d in (9, 6, 3) for c in range(d * 10, d * 10 + 31)})
    offsets = spark.read.text(os.path.join(checkpoint, "offsets"))
    assert offsets.where("value like '%RocksDBStateStoreProvider%'").count() > 0

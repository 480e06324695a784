"""The chunked store: staging layouts, exactly-once commits, and chunk reads that prune."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from headwise.sources.store import commit_in_chunks, stage


def requests(spark, n=2000):
    return spark.range(n).select(F.col("id").alias("row_id"), F.concat(F.lit("text "), F.col("id")).alias("t"))


@pytest.mark.parametrize("stage_file_bytes, chunks", [(256 * 1024 * 1024, 1), (256 * 1024 * 1024, 3), (1_000, 5)])
def test_every_row_committed_once(spark, scratch, stage_file_bytes, chunks):
    store = os.path.join(scratch, "store")
    seen_plans = []

    def process(part):
        seen_plans.append(part._jdf.queryExecution().executedPlan().toString())
        return part.withColumn("done", F.lit(True))

    commit_in_chunks(spark, requests(spark), process, store, chunks=chunks, stage_file_bytes=stage_file_bytes)
    out = spark.read.parquet(store)
    assert out.count() == 2000
    assert out.select("row_id").distinct().count() == 2000
    assert out.select("chunk").distinct().count() == chunks
    if stage_file_bytes == 1_000 and chunks > 1:
        # Many staging files: each chunk lists only the part folders of its bucket range.
        assert all("PartitionFilters: [isnotnull(part" in plan for plan in seen_plans)


def test_crash_keeps_finished_chunks_in_the_many_files_layout(spark, scratch):
    store = os.path.join(scratch, "store")
    with pytest.raises(RuntimeError):
        commit_in_chunks(spark, requests(spark), lambda p: p, store, chunks=4, fail_after=2,
                         stage_file_bytes=1_000)
    kept = spark.read.parquet(store)
    assert kept.select("chunk").distinct().count() == 2
    assert kept.count() == kept.select("row_id").distinct().count()


def test_call_step_shuffles_only_small_chunks(spark, scratch):
    from headwise.backends import digest_stub_factory
    from headwise.plans.labelling import call_and_label, prepare_requests
    from headwise.task import NEWS_CLICKBAIT_ARTICLES

    rows = spark.range(4000).select(
        F.col("id").alias("row_id"),
        F.concat(F.lit("title "), F.col("id")).alias("title"),
        F.lit("l").alias("link"),
        F.concat(F.lit("body "), F.col("id"), F.lit(" " * 200)).alias("content"),
    )
    requests_df = prepare_requests(rows, NEWS_CLICKBAIT_ARTICLES)

    def call_plan(stage_file_bytes: int) -> str:
        plans = []

        def process(part):
            out = call_and_label(part, NEWS_CLICKBAIT_ARTICLES, digest_stub_factory, partitions=16)
            plans.append(out._jdf.queryExecution().executedPlan().toString())
            return out

        store = os.path.join(scratch, f"store-{stage_file_bytes}")
        commit_in_chunks(spark, requests_df, process, store, chunks=1, stage_file_bytes=stage_file_bytes)
        assert spark.read.parquet(store).count() == 4000
        return plans[0]

    # A small input stays in its few scan splits, so the calls are spread over 16 tasks.
    assert "RoundRobinPartitioning" in call_plan(256 * 1024 * 1024)
    # A large input is staged in many files, each read by tasks of its own; a small split
    # size makes these small files behave that way here. The calls then need no shuffle.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        assert "RoundRobinPartitioning" not in call_plan(20_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_large_folder_is_written_by_several_tasks(spark, scratch):
    """Compressed input can hold far more than its files suggest."""
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20000")
    try:
        rows = spark.range(0, 20_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
        staged = stage(rows, os.path.join(scratch, "staged"), ["id"], file_bytes=100_000)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert staged.files == 2
    files = staged.rows.groupBy(F.input_file_name()).count().collect()
    assert len(files) > 8 and max(r["count"] for r in files) < 5_000
    assert staged.rows.select("id").distinct().count() == staged.rows.count() == 20_000

"""Inputs that are easily altered on the way: line ends, braces, case, nulls and failed writes.

All rows are made up for the tests; expected values are written by hand.
"""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from headwise.backends import digest_stub_factory
from headwise.operators.prompts import build_messages
from headwise.operators.schema import ensure_label_columns
from headwise.plans.outputs import write_snapshot
from headwise.sources.csv_output import read_csv_dataset, write_csv_dataset
from headwise.sources.store import stage_files
from headwise.streaming.labelling import landed_files_stream, stream_label_files
from headwise.task import NEWS_CLICKBAIT, NEWS_CLICKBAIT_ARTICLES


def test_prompt_with_a_json_example(spark):
    task = replace(NEWS_CLICKBAIT, user_template='{title}: answer {"label": "...", "why": {}} for {content}')
    df = spark.createDataFrame([("A {content}", "B")], "title string, content string")
    assert build_messages(df, task).first()["user"] == 'A {content}: answer {"label": "...", "why": {}} for B'


def test_label_column_that_differs_by_case(spark):
    df = spark.createDataFrame([("kept",)], "Reason string")
    with pytest.raises(ValueError, match="'Reason' differs from the label column 'reason' only by case"):
        ensure_label_columns(df, ["coarse", "reason"])
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        out = ensure_label_columns(df, ["coarse", "reason"])
        assert out.columns == ["Reason", "coarse", "reason"] and tuple(out.first()) == ("kept", "", "")
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_private_use_characters_are_no_nulls(spark, scratch):
    df = spark.createDataFrame([("", None, "")], "a string, b string, c string")
    write_csv_dataset(df, os.path.join(scratch, "out"))
    assert tuple(read_csv_dataset(spark, os.path.join(scratch, "out")).first()) == ("", None, "")


def test_snapshot_is_complete_after_a_failed_write(spark, scratch):
    path = os.path.join(scratch, "out")
    df = spark.range(50).select(F.col("id").alias("row_id"))
    failing = df.select(F.when(F.col("row_id") < 40, F.col("row_id")).otherwise(F.raise_error(F.lit("made up"))).alias("row_id"))
    with pytest.raises(Exception, match="made up"):
        write_snapshot(failing, path)
    assert write_snapshot(df, path) is True
    assert sorted(r[0] for r in read_csv_dataset(spark, path).collect()) == list(range(50))
    assert write_snapshot(df, path) is False


def test_rows_committed_before_a_crash_are_not_written_twice(spark, scratch):
    path = os.path.join(scratch, "out")
    df = spark.range(5).select(F.col("id").alias("row_id"))
    write_snapshot(df, path)
    # As if the first run had died after its rows and before the header.
    os.rename(os.path.join(path, "_header.csv"), os.path.join(scratch, "header"))
    assert write_snapshot(df, path) is True
    assert read_csv_dataset(spark, path).count() == 5


def test_staging_files_grow_with_the_input(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "articles.parquet"))
    size = os.path.getsize(os.path.join(data_dir, "sf0.001", "articles.parquet"))
    assert stage_files(df) == 1
    assert stage_files(df, size // 5000) >= 5000
    joined = df.join(df.select("row_id"), "row_id")
    assert stage_files(joined, size // 100) <= 210


def land(landing: str, file_id: int, body: str) -> None:
    os.makedirs(os.path.join(landing, f"file_id={file_id}"))
    with open(os.path.join(landing, f"file_id={file_id}", "a.csv"), "w", encoding="utf-8") as file:
        file.write(body + "\n")


def test_replayed_batch_keeps_its_quarantine(spark, scratch):
    """The second run replays the first batch, as after a crash before its commit."""
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    land(landing, 1, "Title,link,content\na,b,c")
    land(landing, 2, "title,link,content\na,b,c")
    catalog = spark.createDataFrame([(1, "bad.csv"), (2, "good.csv")], "file_id long, file_name string")
    run = lambda: stream_label_files(
        landed_files_stream(spark, landing), catalog, digest_stub_factory, NEWS_CLICKBAIT_ARTICLES, work
    )
    quarantined = lambda: [(r.file_id, r.missing) for r in spark.read.parquet(f"{work}/quarantine").collect()]
    run()
    assert quarantined() == [(1, "title")]
    os.rename(f"{work}/checkpoint/commits", f"{work}/commits-lost")
    run()
    assert quarantined() == [(1, "title")]
    assert spark.read.parquet(f"{work}/store").count() == 1


def test_many_small_files_arrive_in_one_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for i in range(60):
        land(landing, i, "x")
    batches = []
    query = (
        landed_files_stream(spark, landing)
        .writeStream.foreachBatch(lambda df, _: batches.append(df.count()))
        .option("checkpointLocation", os.path.join(scratch, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert batches == [60]

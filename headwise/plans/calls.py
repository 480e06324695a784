"""Jobs over the call log: one row per model call attempt, as the labeller logs it.

The log is at least once: a call may be logged twice, identical in every
column. No job removes those copies from the raw rows, which would shuffle
every reply text by call id. Each job instead parses or projects first, on
the map side, and removes copies over the narrow result: distinct
(call_id, key, value) pairs, distinct (call_id, labels), or distinct call ids
counted per group. Reply text is parsed with built-in array expressions
(``headwise.functions.replies``), never in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.functions.replies import call_status, entry_value, last_entries, reply_entries
from headwise.operators.labels import apply_fallbacks, extract_labels
from headwise.plans.common import clickbait_task, with_share
from headwise.sources.tables import load_table, spread
from headwise.task import CLICKBAIT_FIELDS


def calls(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the call log, copies included, with their outcome ``status``."""
    return load_table(spark, folder, "replies").withColumn(
        "status", call_status("error", "n_choices", "content")
    )


def calls_to_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Call-log rows with reply text, spread over the task slots for parsing."""
    return spread(calls(spark, folder).where(F.col("content").isNotNull()))


def parse_replies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``key：value`` pair of every reply, the last line winning per key."""
    return (
        calls_to_parse(spark, folder)
        .select("call_id", F.inline(last_entries(reply_entries("content"))))
        .distinct()
    )


def extract_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four label fields of every reply text, 未知 for an absent key."""
    task = clickbait_task(spark, folder)
    return (
        extract_labels(calls_to_parse(spark, folder), task, "content")
        .select("call_id", *task.label_columns)
        .distinct()
    )


def apply_fallbacks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status and final labels for every call; failed calls get the fixed fallbacks."""
    task = clickbait_task(spark, folder)
    return (
        apply_fallbacks(spread(calls(spark, folder)), task, "status", "content")
        .select("call_id", "status", *task.label_columns)
        .distinct()
    )


def final_attempt_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per called article: attempts made and the outcome of the last one.

    ``max_by`` over (attempt, call_id) is a partial aggregation: an article
    called many times is reduced map-side before the shuffle. A logged copy
    of the winning row is identical to it, so it cannot change the pick.
    """
    last = F.max_by(F.struct("call_id", "model", "status"), F.struct("attempt", "call_id"))
    return (
        calls(spark, folder)
        .select("row_id", "call_id", "attempt", "model", "status")
        .groupBy("row_id")
        .agg(F.count_distinct("call_id").alias("attempts"), last.alias("last"))
        .select("row_id", "attempts", F.col("last.call_id").alias("last_call_id"),
                "last.model", "last.status")
    )


def relabel_from_replies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labels from the last recorded reply of each article, with no new model call.

    Only the winning reply per article is parsed. Articles not in the article
    table are left out by a semi join, which ships only the article ids.
    """
    task = clickbait_task(spark, folder)
    last = F.max_by(F.struct("status", "content"), F.struct("attempt", "call_id"))
    latest = calls(spark, folder).groupBy("row_id").agg(last.alias("r")).select("row_id", "r.*")
    known = load_table(spark, folder, "articles").select("row_id")
    return apply_fallbacks(latest.join(known, "row_id", "left_semi"), task, "status", "content").select(
        "row_id", *task.label_columns, "status"
    )


def call_outcome_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per model and outcome, with each outcome's share of the model's calls."""
    counts = (
        calls(spark, folder)
        .groupBy("model", "status")
        .agg(F.count_distinct("call_id").alias("calls"))
    )
    return with_share(counts, "calls", "share", over=["model"])


def unknown_reply_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reply keys outside the four label fields, with how many calls used each."""
    keys = F.array_distinct(F.transform(reply_entries("content"), lambda e: e["key"]))
    return (
        calls_to_parse(spark, folder)
        .select("call_id", F.explode(keys).alias("key"))
        .where(~F.col("key").isin(*CLICKBAIT_FIELDS))
        .groupBy("key")
        .agg(F.count_distinct("call_id").alias("calls"))
    )


def missing_field_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per label field, how often ok replies lacked the key or left it empty.

    One aggregation over the ok calls computes all counts; the four fields are
    then unpivoted from that single row.
    """
    task = clickbait_task(spark, folder)
    ok = calls_to_parse(spark, folder).where(F.col("status") == "ok")
    entries = reply_entries("content")
    flags = []
    aggs = [F.count(F.lit(1)).alias("ok_calls")]
    for i, key in enumerate(task.fields):
        value = entry_value(entries, key)
        flags += [value.isNull().alias(f"a{i}"), (value == "").alias(f"e{i}")]
        aggs.append(F.count(F.when(F.col(f"a{i}"), 1)).alias(f"absent_{i}"))
        aggs.append(F.count(F.when(F.col(f"e{i}"), 1)).alias(f"empty_{i}"))
    totals = ok.select("call_id", *flags).distinct().agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(key).alias("field"), F.col(f"absent_{i}").alias("absent"),
                 F.col(f"empty_{i}").alias("empty"))
        for i, key in enumerate(task.fields)
    ])
    return (
        totals.select("ok_calls", F.inline(rows))
        .select(
            "field", "ok_calls", "absent", "empty",
            F.when(F.col("ok_calls") > 0, F.col("absent") / F.col("ok_calls")).alias("absent_share"),
        )
    )


def _minute(c: str):
    return F.date_trunc("minute", F.col(c))


def calls_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calls started in each minute (by request time, not log time), and how many failed."""
    return (
        calls(spark, folder)
        .select("call_id", _minute("requested_at").alias("minute"), F.col("error").isNotNull().alias("f"))
        .distinct()
        .groupBy("minute")
        .agg(F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("f"), 1)).alias("failed"))
    )


def rate_limit_breaches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes in which a model got more calls than the task budget allows."""
    task = clickbait_task(spark, folder)
    per_minute = 60.0 * (task.rate_per_second or 0.0)
    counts = (
        calls(spark, folder)
        .groupBy("model", _minute("requested_at").alias("minute"))
        .agg(F.count_distinct("call_id").alias("calls"))
    )
    if not task.rate_per_second:
        return counts.where(F.lit(False)).withColumn("excess", F.lit(0).cast("bigint"))
    return counts.where(F.col("calls") > F.lit(per_minute)).withColumn(
        "excess", F.ceil(F.col("calls") - F.lit(per_minute)).cast("bigint")
    )


def latency_percentiles_job(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile latency per model and failed-or-not.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    ``1 / accuracy``), so a model with billions of calls needs no sort.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return (
        calls(spark, folder)
        .where(F.col("latency_ms").isNotNull())
        .select("call_id", "model", F.col("error").isNotNull().alias("failed"), "latency_ms")
        .distinct()
        .groupBy("model", "failed")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
        .select("model", "failed", "calls",
                F.col("q")[0].cast("int").alias("p50_ms"), F.col("q")[1].cast("int").alias("p95_ms"))
    )

"""Jobs over the committed-results store: one row per article per run that committed it.

The store is append-only and written at least once, so a chunk may be
committed twice; those copies are identical in every column. Every job here
is insensitive to such copies (a "latest" pick takes one of two identical
rows, counts are of distinct ids, a change between two identical rows is no
change), so no job shuffles the whole store just to remove them; only
``duplicate_commits``, which measures them, looks at every row. "Latest"
always means greatest ``committed_at``, then ``run_id``, then ``chunk``,
picked with ``max_by`` so the reduction is partial and map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwise.backends import digest_stub_factory
from headwise.functions.messages import request_md5
from headwise.functions.text import is_missing
from headwise.plans.common import FAILED_STATUSES, LABELS, clickbait_task, with_share
from headwise.plans.labelling import latest_valid_commits, prepare_requests, resume_labelling
from headwise.sources.store import new_work_dir, write_table
from headwise.sources.tables import load_table

ORDER = ("committed_at", "run_id", "chunk")
COMMIT_COLUMNS = ("row_id", "run_id", "chunk", "committed_at", "model", "request_md5", "status", *LABELS)


def commits(spark: SparkSession, folder: str) -> DataFrame:
    """Committed rows of the store; exact copies of a commit may be among them."""
    return load_table(spark, folder, "label_log")


def latest_commits(committed: DataFrame) -> DataFrame:
    """The latest committed row per article, with the number of runs that committed it."""
    cols = [c for c in committed.columns if c != "row_id"]
    return (
        committed.groupBy("row_id")
        .agg(
            F.max_by(F.struct(*cols), F.struct(*ORDER)).alias("c"),
            F.count_distinct("run_id").alias("runs"),
        )
        .select("row_id", "c.*", "runs")
    )


def current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """(row_id, request_md5) of every complete article as it reads now."""
    task = clickbait_task(spark, folder)
    return prepare_requests(load_table(spark, folder, "articles"), task).select("row_id", "request_md5")


def latest_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest committed labels of every article in the store."""
    return latest_commits(commits(spark, folder)).select(
        "row_id", "run_id", "model", "status", "request_md5", *LABELS, "runs"
    )


def run_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and outcome: articles committed and the time span of the commits."""
    return (
        commits(spark, folder)
        .groupBy("run_id", "status")
        .agg(
            F.count_distinct("row_id").alias("articles"),
            F.min("committed_at").alias("first_commit"),
            F.max("committed_at").alias("last_commit"),
        )
    )


def duplicate_commits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows written, distinct rows, articles, and rows written more than once.

    Rows are first reduced to (distinct row, multiplicity), spread by all
    columns; the per-run totals are then partial sums, so a run holding most
    of the store does not gather its rows in one task.
    """
    log = load_table(spark, folder, "label_log")
    distinct = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct.groupBy("run_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("row_id").alias("articles"),
        )
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    )


def retry_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose latest committed result is a failure, for a follow-up run."""
    committed = commits(spark, folder)
    failed = F.col("status").isin(*FAILED_STATUSES)
    return (
        committed.groupBy("row_id")
        .agg(
            F.max_by(F.struct("status", "run_id"), F.struct(*ORDER)).alias("c"),
            F.count_distinct(F.when(failed, F.col("run_id"))).alias("failures"),
        )
        .where(F.col("c.status").isin(*FAILED_STATUSES))
        .select("row_id", "c.status", "c.run_id", "failures")
    )


def label_changes_between_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive commits of an article whose labels differ: model answers drift.

    The window is partitioned by article; an article has one row per run
    that committed it, so no window partition grows with the table.
    """
    w = Window.partitionBy("row_id").orderBy(*ORDER)
    prev = {c: F.lag(c).over(w) for c in ("run_id", *LABELS)}
    changed = sum(
        (F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), 1).otherwise(0) for c in LABELS), F.lit(0)
    )
    return (
        commits(spark, folder)
        .withColumns({f"prev_{c}": v for c, v in prev.items()})
        .where(F.col("prev_run_id").isNotNull())
        .withColumn("changed", changed.cast("int"))
        .where(F.col("changed") > 0)
        .select(
            "row_id",
            F.col("prev_run_id").alias("from_run"),
            F.col("run_id").alias("to_run"),
            "changed",
            F.col("prev_coarse").alias("coarse_from"),
            F.col("coarse").alias("coarse_to"),
        )
    )


def coarse_label_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of (coarse, fine) over the latest successful results."""
    latest = latest_commits(commits(spark, folder)).where(F.col("status") == "ok")
    counts = latest.groupBy("coarse", "fine").agg(F.count(F.lit(1)).alias("articles"))
    return with_share(counts, "articles", "share")


def pending_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete articles with no committed result for their current message.

    One shuffle join on row_id brings each article next to its (few) commits;
    the follow-up aggregation keeps that partitioning, so it adds no shuffle.
    """
    current = current_requests(spark, folder)
    log = commits(spark, folder).select("row_id", F.col("request_md5").alias("committed_md5"))
    return (
        current.join(log, "row_id", "left")
        .groupBy("row_id")
        .agg(
            F.count("committed_md5").alias("commits"),
            F.max(F.col("committed_md5") == F.col("request_md5")).alias("matched"),
        )
        .where(~F.coalesce(F.col("matched"), F.lit(False)))
        .select("row_id", F.when(F.col("commits") == 0, "never").otherwise("changed").alias("reason"))
    )


def stale_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose latest labels were made for a message the article no longer sends."""
    task = clickbait_task(spark, folder)
    latest = latest_commits(commits(spark, folder)).select(
        "row_id", "run_id", "committed_at", F.col("request_md5").alias("committed_md5")
    )
    now = load_table(spark, folder, "articles").select(
        "row_id",
        (is_missing("title") | is_missing("content")).alias("now_missing"),
        request_md5(task).alias("request_md5"),
    )
    return (
        latest.join(now, "row_id")
        .where(F.col("now_missing") | (F.col("committed_md5") != F.col("request_md5")))
        .select("row_id", "run_id", "committed_at", "now_missing")
    )


def merge_labels_into_articles(articles: DataFrame, committed: DataFrame, task) -> DataFrame:
    """Article table with the latest valid committed labels upserted, all columns kept.

    Valid means the commit was made for the article's current message. Articles
    without one keep their own labels and get a null status.
    """
    current = prepare_requests(articles, task).select("row_id", "request_md5")
    labels = list(task.label_columns)
    latest = latest_valid_commits(committed, current, "row_id", labels).select(
        "row_id", "status", *[F.col(c).alias(f"new_{c}") for c in labels]
    )
    merged = articles.join(latest, "row_id", "left")
    has = F.col("status").isNotNull()
    return merged.select(
        *[F.when(has, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in labels else F.col(c)
          for c in articles.columns],
        "status",
    )


def merge_labels_into_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid committed labels into the article table and write it."""
    task = clickbait_task(spark, folder)
    merged = merge_labels_into_articles(
        load_table(spark, folder, "articles"), commits(spark, folder), task
    )
    path = new_work_dir(spark, "merged-articles")
    write_table(merged, path)
    return spark.read.parquet(path).select("row_id", *LABELS, "status")


def label_articles_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Finish labelling after a stop: reuse committed results, call only for the rest."""
    task = clickbait_task(spark, folder)
    prior = commits(spark, folder).select(*COMMIT_COLUMNS)
    store = new_work_dir(spark, "resume")
    return resume_labelling(
        load_table(spark, folder, "articles"), digest_stub_factory, task, store, prior=prior
    )


def label_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of models: over article messages both labelled successfully, how often
    their latest coarse and fine labels agree, to compare models before switching.

    The latest successful labels per (article, message, model) are a partial
    ``max_by`` aggregation. They are pivoted on the model, whose values come
    from the store (a handful of configured models), so each article message
    becomes one row with a column per model. One aggregation then counts, per
    pair of models, the messages both labelled and those they agree on; no
    row is ever paired with another, and the pair counts are unpivoted last.
    """
    ok = commits(spark, folder).where(F.col("status") == "ok")
    latest = ok.groupBy("row_id", "request_md5", "model").agg(
        F.max_by(F.struct("coarse", "fine"), F.struct(*ORDER)).alias("labels")
    )
    models = sorted(r.model for r in latest.select("model").distinct().collect())
    wide = latest.groupBy("row_id", "request_md5").pivot("model", models).agg(F.first("labels"))
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    if not pairs:
        return spark.createDataFrame(
            [], "model_a string, model_b string, articles bigint, coarse_agree bigint, "
            "fine_agree bigint, agree_share double"
        )
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        same_coarse = F.col(f"`{a}`.coarse") == F.col(f"`{b}`.coarse")
        same_fine = F.col(f"`{a}`.fine") == F.col(f"`{b}`.fine")
        aggs += [
            F.count(F.when(both, 1)).alias(f"n{i}"),
            F.count(F.when(both & same_coarse, 1)).alias(f"c{i}"),
            F.count(F.when(both & same_fine, 1)).alias(f"f{i}"),
            F.count(F.when(both & same_coarse & same_fine, 1)).alias(f"a{i}"),
        ]
    counts = wide.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(f"n{i}").alias("articles"),
            F.col(f"c{i}").alias("coarse_agree"), F.col(f"f{i}").alias("fine_agree"),
            F.col(f"a{i}").alias("both_agree"),
        )
        for i, (a, b) in enumerate(pairs)
    ])
    return (
        counts.select(F.inline(rows))
        .where(F.col("articles") > 0)
        .select(
            "model_a", "model_b", "articles", "coarse_agree", "fine_agree",
            (F.col("both_agree") / F.col("articles")).alias("agree_share"),
        )
    )

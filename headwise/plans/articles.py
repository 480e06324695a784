"""Jobs over the article table: cleaning, prompting, labelling and run reports.

Every job takes ``(spark, folder)``, where the folder holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs that call the model commit
the answers to a store under the session's ``spark.checkpoint.dir`` first and
read them back, so the returned DataFrame can be collected any number of
times without paying for a call twice. Their backend defaults to the offline
digest stub; pass a real backend factory to the operator-level functions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.backends import (
    BackendFactory,
    OpenAICompatibleFactory,
    Transport,
    digest_stub_factory,
    urllib_transport,
)
from headwise.functions.messages import chat_messages, render_template, request_md5, user_message
from headwise.functions.text import is_missing, is_present
from headwise.operators.chat import complete_chat
from headwise.operators.missing import filter_complete, missing_reason, normalize_missing, null_token_profile
from headwise.plans.common import LABELS, clickbait_task
from headwise.plans.labelling import label_articles, label_distinct_messages, prepare_requests
from headwise.sources.store import commit_in_chunks, new_work_dir
from headwise.sources.tables import load_table, spread
from headwise.task import CLICKBAIT_COLUMNS, LabelTask, tasks_from_table

TEXT_COLUMNS = ("title", "link", "content")
OUTPUT = ["row_id", *LABELS, "status"]


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "articles")


def labelled_run(
    spark: SparkSession,
    folder: str,
    backend_factory: BackendFactory = digest_stub_factory,
    task: LabelTask | None = None,
    **options,
) -> DataFrame:
    """One labelling run over the folder's article table; the committed rows."""
    task = task or clickbait_task(spark, folder)
    return label_articles(articles(spark, folder), backend_factory, task, **options)


# --- cleaning -------------------------------------------------------------------------


def normalize_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Article text columns with every reader null token and empty text as null."""
    return normalize_missing(articles(spark, folder), TEXT_COLUMNS).select("row_id", *TEXT_COLUMNS)


def filter_complete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that have both a title and content; link may be missing."""
    return filter_complete(articles(spark, folder)).select("row_id", "title", "link", "content")


def null_token_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each null token, empty text and true null occurs per text column."""
    return null_token_profile(articles(spark, folder), TEXT_COLUMNS)


def repeated_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links carried by more than one article row: link is not a row identity.

    A hot link is aggregated map-side (count, min) and its distinct contents
    are counted by Spark's two-level distinct aggregation, so a link on a third
    of all rows never lands whole in one task. Contents are compared by their
    SHA-256 digest, so the shuffle carries 64 hex characters per row, not the text.
    """
    return (
        articles(spark, folder)
        .where(is_present("link"))
        .groupBy("link")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.sha2("content", 256)).alias("distinct_contents"),
            F.min("row_id").alias("first_row_id"),
        )
        .where(F.col("rows") >= 2)
    )


# --- prompting ------------------------------------------------------------------------


def build_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """System and user message of every complete article under the clickbait task."""
    task = clickbait_task(spark, folder)
    return filter_complete(articles(spark, folder)).select(
        "row_id", F.lit(task.system_prompt).alias("system"), user_message(task).alias("user")
    )


def task_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages for every configured task, in one scan of the article table.

    The task table is configuration (a handful of rows) and is read to the
    driver. Each task's template becomes a literal expression; every article
    row emits one struct per task that applies to it, and the array is
    exploded. No join: the article table is scanned once whatever the number
    of tasks.
    """
    tasks = tasks_from_table(load_table(spark, folder, "label_tasks"))
    df = articles(spark, folder)
    have = set(df.columns)
    per_task = []
    for name in sorted(tasks):
        task = tasks[name]
        if any(c not in have for c in task.required_columns):
            continue
        values = {c: F.col(c) for c in task.placeholders() if c in have}
        per_task.append(
            F.struct(
                F.lit(task.name).alias("task_name"),
                F.lit(task.system_prompt).alias("system"),
                render_template(task.user_template, values).alias("user"),
            )
        )
    if not per_task:
        return df.limit(0).select(
            F.lit(None).cast("string").alias("task_name"), "row_id",
            F.lit(None).cast("string").alias("system"), F.lit(None).cast("string").alias("user"),
        )
    return (
        filter_complete(df)
        .select("row_id", F.explode(F.array(*per_task)).alias("t"))
        .select("t.task_name", "row_id", "t.system", "t.user")
    )


def duplicate_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """User messages that two or more complete articles would send: repeated paid calls."""
    task = clickbait_task(spark, folder)
    return (
        filter_complete(articles(spark, folder))
        .select("row_id", request_md5(task).alias("message_md5"))
        .groupBy("message_md5")
        .agg(F.count(F.lit(1)).alias("articles"), F.min("row_id").alias("first_row_id"))
        .where(F.col("articles") >= 2)
        .withColumn("extra_calls", F.col("articles") - 1)
    )


def request_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, message characters and hours under the task budget, per source site."""
    task = clickbait_task(spark, folder)
    complete = is_present("title") & is_present("content")
    chars = F.when(complete, F.length(user_message(task)))
    rate = task.rate_per_second
    calls = F.count(F.when(complete, F.lit(1)))
    return (
        articles(spark, folder)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            calls.alias("calls"),
            F.coalesce(F.sum(chars), F.lit(0)).cast("bigint").alias("chars"),
            F.max(chars).cast("bigint").alias("max_chars"),
        )
        .withColumn(
            "hours",
            (F.col("calls") / F.lit(rate) / F.lit(3600.0)) if rate else F.lit(None).cast("double"),
        )
    )


# --- labelling ------------------------------------------------------------------------


def label_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: one stub call per complete article, four labels and a status."""
    return labelled_run(spark, folder).select(*OUTPUT)


def complete_chat_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw call step alone: first choice text and call status per complete article."""
    task = clickbait_task(spark, folder)
    requests = prepare_requests(articles(spark, folder), task).select("row_id", "title", "content")
    store = new_work_dir(spark, "replies")

    def process(chunk: DataFrame) -> DataFrame:
        msgs = spread(chunk).select(
            "row_id", chat_messages(F.lit(task.system_prompt), user_message(task)).alias("messages")
        )
        return complete_chat(msgs, digest_stub_factory, task.model).select("row_id", "reply", "status")

    run_id = commit_in_chunks(spark, requests, process, store)
    return spark.read.parquet(store).where(F.col("run_id") == run_id).select("row_id", "reply", "status")


def paced_completion_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stub call held to the task's whole-job budget (1 call/s) and error pause (5 s).

    Runs about one second per complete article by design.
    """
    task = clickbait_task(spark, folder)
    out = labelled_run(
        spark, folder, task=task, rate_per_second=task.rate_per_second,
        error_pause=task.error_pause_seconds, keep_call_log=True, save_replies=True,
    )
    return out.select("row_id", "reply", "status")


def paced_label_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship under the task's request budget and error pause; same values."""
    task = clickbait_task(spark, folder)
    out = labelled_run(
        spark, folder, task=task, rate_per_second=task.rate_per_second,
        error_pause=task.error_pause_seconds, save_replies=True,
    )
    return out.select(*OUTPUT)


def label_with_retries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raising calls are tried again, up to three attempts, at least 5 s apart."""
    task = clickbait_task(spark, folder)
    out = labelled_run(
        spark, folder, task=task, max_attempts=3, retry_delay=task.error_pause_seconds,
        keep_call_log=True, save_replies=True,
    )
    return out.select("row_id", "attempts", *LABELS, "status")


def label_distinct_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship paying one call per distinct user message, shared by repeats."""
    task = clickbait_task(spark, folder)
    return label_distinct_messages(articles(spark, folder), digest_stub_factory, task).select(*OUTPUT)


def attach_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every article row: new labels on complete rows, own labels kept elsewhere.

    The store already holds each labelled row with all its columns, so the
    article table is the union of the untouched incomplete rows and the
    committed rows; no join is needed.
    """
    df = articles(spark, folder)
    labelled = labelled_run(spark, folder).select("row_id", *LABELS)
    untouched = df.where(is_missing("title") | is_missing("content")).select("row_id", *LABELS)
    return untouched.unionByName(labelled)


def overwritten_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prior label values that the run replaced with a different value.

    The prior values ride along through the call step as extra columns, so the
    audit needs no join between the article table and the results.
    """
    df = articles(spark, folder)
    kept = df.withColumns({f"prior_{c}": F.col(c) for c in LABELS})
    task = clickbait_task(spark, folder)
    run = label_articles(kept, digest_stub_factory, task)
    fields = {col: key for key, col in CLICKBAIT_COLUMNS.items()}
    pairs = F.array(*[
        F.struct(
            F.lit(fields[c]).alias("field"),
            F.col(f"prior_{c}").alias("old_value"),
            F.col(c).alias("new_value"),
        )
        for c in LABELS
    ])
    return (
        run.select("row_id", F.inline(pairs))
        .where(F.col("old_value").isNotNull() & (F.col("old_value") != "")
               & (F.col("old_value") != F.col("new_value")))
    )


# --- run reports ----------------------------------------------------------------------


def run_outcomes(articles_df: DataFrame, labelled: DataFrame, key: str = "row_id") -> DataFrame:
    """Per input row: 'skipped' with the missing text column, or the run's call status.

    The skipped rows come from the input and the called rows from the stored
    run, so the two sides are unioned, not joined.
    """
    skipped = articles_df.where(is_missing("title") | is_missing("content")).select(
        key, F.lit("skipped").alias("status"), missing_reason().alias("missing")
    )
    called = labelled.select(key, "status", F.lit(None).cast("string").alias("missing"))
    return skipped.unionByName(called)


def run_report(articles_df: DataFrame, labelled: DataFrame, key: str = "row_id") -> DataFrame:
    """How many rows a run skipped, labelled, or failed on, by kind (a partial count)."""
    return run_outcomes(articles_df, labelled, key).groupBy("status").agg(
        F.count(F.lit(1)).alias("articles")
    )


def run_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-article outcome of a run: the call status, or 'skipped' and what was missing."""
    return run_outcomes(articles(spark, folder), labelled_run(spark, folder))


def run_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many articles a run skipped, labelled, or failed on, by kind."""
    return run_report(articles(spark, folder), labelled_run(spark, folder))


# --- against a hosted model -----------------------------------------------------------


LIVE_ENDPOINT_CONF = "spark.headwise.chat.baseUrl"
LIVE_KEY_ENV_CONF = "spark.headwise.chat.apiKeyEnv"


def label_articles_live(
    df: DataFrame,
    base_url: str,
    system_prompt: str,
    task: LabelTask | None = None,
    api_key_env: str = "CHAT_API_KEY",
    transport: Transport = urllib_transport,
    **options,
) -> DataFrame:
    """The flagship against a hosted chat model with a caller's system prompt.

    The model is reached over HTTP by an OpenAI-style chat-completions
    endpoint at ``base_url``. Each executor reads the key from its own
    environment variable ``api_key_env``; the key never travels with the task.
    ``transport`` sends one request body and returns the response body, for endpoints
    behind a proxy or a client of their own. Replies are saved as they arrive.
    ``options`` are those of ``label_articles`` (budget, error pause, retries,
    chunks, store path, resume).
    """
    task = replace(task or clickbait_task(df.sparkSession), system_prompt=system_prompt)
    options.setdefault("save_replies", True)
    return label_articles(df, OpenAICompatibleFactory(base_url, api_key_env, transport), task, **options)


def label_articles_live_job(spark: SparkSession, folder: str, system_prompt: str = "\n\n") -> DataFrame:
    """Label the folder's articles with the hosted model named in the session's settings.

    The endpoint comes from ``spark.headwise.chat.baseUrl`` and the name of the
    key's environment variable from ``spark.headwise.chat.apiKeyEnv``. The run
    follows the task's request budget and error pause.
    """
    base_url = spark.conf.get(LIVE_ENDPOINT_CONF, None)
    if not base_url:
        raise ValueError(f"set {LIVE_ENDPOINT_CONF} to the chat model's base URL")
    task = clickbait_task(spark, folder)
    out = label_articles_live(
        articles(spark, folder),
        base_url,
        system_prompt,
        task=task,
        api_key_env=spark.conf.get(LIVE_KEY_ENV_CONF, "CHAT_API_KEY"),
        rate_per_second=task.rate_per_second,
        error_pause=task.error_pause_seconds,
    )
    return out.select(*OUTPUT)


def source_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source site, before paying for a run: rows, rows lacking a usable title or content,
    their share, and how many calls would go to messages another row of the site already sends.

    One pass with a partial aggregation per site; the distinct messages of a
    site are counted by Spark's two-level distinct aggregation over their MD5,
    so a site holding a third of all rows is never gathered in one task.
    """
    task = clickbait_task(spark, folder)
    complete = is_present("title") & is_present("content")
    digest = F.when(complete, request_md5(task))
    return (
        articles(spark, folder)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.count(F.when(~complete, 1)).alias("incomplete"),
            F.count(digest).alias("calls"),
            F.count_distinct(digest).alias("distinct_messages"),
        )
        .select(
            "source",
            "articles",
            "incomplete",
            (F.col("incomplete") / F.col("articles")).alias("incomplete_share"),
            (F.col("calls") - F.col("distinct_messages")).alias("repeat_calls"),
        )
    )

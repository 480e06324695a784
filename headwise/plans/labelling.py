"""The labelling job: validate, filter, prompt, call, parse, attach, commit.

``label_articles`` is the flagship. Its plan is:

    scan -> require columns -> add label columns -> keep complete rows
         -> request hash -> stage requests with a hash bucket (one write, one scan;
            range-partitioned into part folders when the input is large)
         -> per chunk (a bucket range): read its folders -> P call tasks (staged
            splits as they are, spread round-robin only when too few; exactly P for
            a paced run) -> render messages -> model call (Arrow, one client per
            task) -> parse replies (JVM) -> attach labels
         -> append the chunk to the store (one commit per chunk)

Everything except the model call is a built-in expression evaluated in the JVM;
the reply parse uses higher-order array functions, which Spark interprets rather
than compiles, but never leaves the JVM. The model call is the only Python step
and sees each row once; every result is read back from the store, never
recomputed, so no call is paid twice.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwise.backends import BackendFactory
from headwise.functions.messages import chat_messages, request_md5, user_message
from headwise.operators.chat import CALL_COLUMNS, CallPolicy, complete_chat
from headwise.operators.labels import attach_labels
from headwise.operators.missing import filter_complete
from headwise.operators.schema import ensure_label_columns, require_columns
from headwise.sources.journal import Journal, read_journal
from headwise.sources.store import commit_in_chunks, new_run_id, new_work_dir, read_store
from headwise.plans.common import join_checked
from headwise.task import LabelTask

CALL_LOG_COLUMNS = ("reply", "error", "n_choices", "requested_at", "latency_ms", "attempts")
STORE_TAIL = ("status", "request_md5", "model")

#: Rows of a commit when every reply is saved as it arrives: a crash then loses no paid call of
#: the chunk, and each chunk costs a fixed time, such as its last rows' waits for a retry.
SAVED_ROWS_PER_CHUNK = 1_000_000


def text_inputs(task: LabelTask) -> list[str]:
    """Columns that must be present for a row to be sent: the template's inputs."""
    return list(task.placeholders()) or ["title", "content"]


def prepare_requests(df: DataFrame, task: LabelTask) -> DataFrame:
    """Validated, complete rows with the hash of the message each would send."""
    require_columns(df, task.required_columns)
    df = ensure_label_columns(df, task.label_columns)
    return filter_complete(df, text_inputs(task)).withColumn("request_md5", request_md5(task))


def call_and_label(
    requests: DataFrame,
    task: LabelTask,
    backend_factory: BackendFactory,
    policy: CallPolicy | None = None,
    partitions: int | None = None,
    keep_call_log: bool = False,
    journal: Journal | None = None,
) -> DataFrame:
    """Call the model for each request row and overwrite its label columns.

    The calls run in ``partitions`` tasks (default: see ``call_tasks``). The
    staged chunks arrive in evenly sized splits (the staging is range-partitioned
    on a hash of the key), so a hot source or one large input file cannot pin
    the calls on one task, and at scale no further shuffle is needed. A chunk
    with fewer splits than tasks is spread round-robin first. A paced run gets
    exactly one task per slot of its budget's grid, coalescing splits when it
    has more. Messages are rendered after any shuffle, so it carries the
    article once, not three times.
    """
    policy = policy or CallPolicy()
    p = partitions or call_tasks(requests.sparkSession, policy.rate_per_second)
    have = requests.rdd.getNumPartitions()
    if policy.rate_per_second:
        # Each paced task owns one slot index of the budget's grid: exactly p tasks.
        tasks, slots = (requests.coalesce(p) if have > p else requests.repartition(p)), p
    elif have >= p:
        # Staged chunks come in evenly sized splits; at scale they need no shuffle.
        tasks, slots = requests, have
    else:
        tasks, slots = requests.repartition(p), p
    policy = replace(policy, slots=slots)
    spread = tasks.withColumn(
        "_messages", chat_messages(F.lit(task.system_prompt), user_message(task))
    )
    called = complete_chat(spread, backend_factory, task.model, "_messages", policy, journal=journal)
    return labels_of(called.drop("_messages"), task, keep_call_log)


def labels_of(called: DataFrame, task: LabelTask, keep_call_log: bool = False) -> DataFrame:
    """Overwrite the label columns of called rows, and drop the call log unless it is wanted."""
    labelled = attach_labels(called, task, processed="status", reply_col="reply")
    return labelled if keep_call_log else labelled.drop(*CALL_LOG_COLUMNS)


def request_id(keys: Sequence[str]) -> Column:
    """Tells a row's request apart from all others: its key, message and model."""
    return F.md5(F.to_json(F.struct(*keys, "request_md5", "model")).cast("binary"))


def call_tasks(spark, rate_per_second: float | None, latency_allowance: float = 30.0) -> int:
    """How many parallel call tasks a run uses.

    Unpaced runs use the cluster's parallelism. A paced run needs only enough
    tasks to keep its budget busy while calls take up to ``latency_allowance``
    seconds each: ``rate * allowance``. More tasks would each sit on an
    executor slot, sleeping between their rare turns.
    """
    slots = spark.sparkContext.defaultParallelism
    if not rate_per_second:
        return slots
    return max(1, min(slots, math.ceil(rate_per_second * latency_allowance)))


def run_policy(
    rate_per_second: float | None = None,
    error_pause: float = 0.0,
    max_attempts: int = 1,
    retry_delay: float | None = None,
    concurrency: int = 1,
) -> CallPolicy:
    """One call policy per run: all chunks share its start time and slot grid."""
    return CallPolicy(
        rate_per_second=rate_per_second,
        error_pause=error_pause,
        max_attempts=max_attempts,
        retry_delay=retry_delay,
        start_time=time.time() if rate_per_second else None,
        concurrency=concurrency,
    )


def label_articles(
    df: DataFrame,
    backend_factory: BackendFactory,
    task: LabelTask,
    store_path: str | None = None,
    chunks: int | None = None,
    run_id: str | None = None,
    resume: bool = False,
    partitions: int | None = None,
    rate_per_second: float | None = None,
    error_pause: float = 0.0,
    max_attempts: int = 1,
    key: str | Sequence[str] = "row_id",
    fail_after: int | None = None,
    keep_call_log: bool = False,
    retry_delay: float | None = None,
    concurrency: int = 1,
    resume_run: str | None = None,
    redo_failed: bool = False,
    save_replies: bool = False,
) -> DataFrame:
    """Label every complete row once and return the rows this run committed.

    The store receives all input columns, with the label columns overwritten,
    then ``status``, ``request_md5``, ``model`` and the commit bookkeeping
    (``run_id``, ``chunk``, ``committed_at``). With ``resume=True`` rows already
    committed for the same request hash are not sent again. ``key`` names the
    column (or columns) that identify a row. ``concurrency`` keeps that many
    calls in flight per task in an unpaced run (see ``CallPolicy``).
    ``resume_run`` limits the resume to rows committed under that run id: a
    replay of the same input (a stream's micro-batch after a crash) can only
    repeat its own rows, and every stored file holds one run id, so the check
    reads little more than that run's files however large the store grows.
    ``redo_failed`` makes a resume count only successful commits as done, so a
    follow-up run calls again for rows whose committed call failed.
    ``save_replies`` keeps every reply from the moment it arrives, in the folder
    ``<store_path>.replies``. A retried task then repeats only its calls in flight, and so does a
    run that resumes after a crash: it commits the saved replies first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    spark = df.sparkSession
    store_path = store_path or new_work_dir(spark, "labels")
    run_id = run_id or new_run_id()
    requests = prepare_requests(df, task).withColumn("model", F.lit(task.model))
    if resume:
        done = read_store(spark, store_path)
        if done is not None and resume_run is not None:
            done = done.where(F.col("run_id") == resume_run)
        if done is not None and redo_failed:
            done = done.where(F.col("status") == "ok")
        if done is not None:
            requests = requests.join(
                done.select(*keys, "request_md5"), [*keys, "request_md5"], "left_anti"
            ).select(*requests.columns)
    policy = run_policy(rate_per_second, error_pause, max_attempts, retry_delay, concurrency)
    replies_path = f"{store_path.rstrip('/')}.replies"

    def in_store_order(out: DataFrame) -> DataFrame:
        out = out.drop("_request_id")
        return out.select(*[c for c in out.columns if c not in STORE_TAIL], *STORE_TAIL)

    if save_replies:
        requests = requests.withColumn("_request_id", request_id(keys))
        saved = read_journal(spark, replies_path) if resume else None
        if saved is not None:
            saved = saved.where("status = 'ok'") if redo_failed else saved
            answered = requests.join(saved.withColumnRenamed("id", "_request_id"), "_request_id")
            answered = answered.select(*requests.columns, *[f.name for f in CALL_COLUMNS])
            commit_in_chunks(
                spark, answered, lambda chunk: in_store_order(labels_of(chunk, task, keep_call_log)),
                store_path, key=keys, run_id=run_id,
            )
            requests = requests.join(saved.select(F.col("id").alias("_request_id")), "_request_id", "left_anti")

    def process(chunk: DataFrame) -> DataFrame:
        # Task numbers repeat from chunk to chunk, so each chunk saves to a folder of its own.
        journal = Journal(f"{replies_path}/{run_id}/{uuid.uuid4().hex}") if save_replies else None
        return in_store_order(call_and_label(chunk, task, backend_factory, policy, partitions, keep_call_log, journal))

    sizes = {"rows_per_chunk": SAVED_ROWS_PER_CHUNK} if save_replies else {}
    commit_in_chunks(spark, requests, process, store_path, key=keys, chunks=chunks,
                     run_id=run_id, fail_after=fail_after, **sizes)
    return spark.read.parquet(store_path).where(F.col("run_id") == run_id)


def latest_valid_commits(
    committed: DataFrame,
    current: DataFrame,
    key: str = "row_id",
    label_columns: Sequence[str] = ("coarse", "fine", "reason", "multi"),
) -> DataFrame:
    """Latest committed row per key whose request hash matches the current request.

    ``current`` holds (key, request_md5). Latest means greatest committed_at,
    then run_id, then chunk. ``max_by`` is a partial (map-side) aggregation, so
    a key committed many times never gathers its rows in one place.
    """
    valid = committed.join(current.select(key, "request_md5"), [key, "request_md5"], "left_semi")
    order = F.struct("committed_at", "run_id", "chunk")
    payload = F.struct("status", *label_columns, "run_id", "committed_at")
    return valid.groupBy(key).agg(F.max_by(payload, order).alias("c")).select(key, "c.*")


def resume_labelling(
    articles: DataFrame,
    backend_factory: BackendFactory,
    task: LabelTask,
    store_path: str,
    prior: DataFrame | None = None,
    chunks: int | None = None,
    key: str = "row_id",
    fail_after: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Finish a labelling run after a stop, paying only for work not yet committed.

    Committed rows come from the store at ``store_path`` and from ``prior`` (for
    example a read-only log of earlier runs). A committed row counts for an
    article when its request hash matches the article's current message; any
    status counts as done. Returns one row per complete article with
    ``origin`` 'committed' (already paid for) or 'new' (called by this run).
    """
    spark = articles.sparkSession
    labels = list(task.label_columns)
    commit_cols = [key, "run_id", "chunk", "committed_at", "model", "request_md5", "status", *labels]

    def committed_rows() -> DataFrame | None:
        parts = []
        if prior is not None:
            parts.append(prior.select(*commit_cols))
        stored = read_store(spark, store_path)
        if stored is not None:
            parts.append(stored.select(*commit_cols))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    requests = prepare_requests(articles, task)
    before = committed_rows()
    todo = requests
    if before is not None:
        todo = requests.join(before.select(key, "request_md5"), [key, "request_md5"], "left_anti")
    run_id = new_run_id()
    todo = todo.withColumn("model", F.lit(task.model))

    def process(chunk: DataFrame) -> DataFrame:
        out = call_and_label(chunk, task, backend_factory, partitions=partitions)
        return out.select(*[c for c in commit_cols if c not in ("run_id", "chunk", "committed_at")])

    commit_in_chunks(spark, todo, process, store_path, key=key, chunks=chunks,
                     run_id=run_id, fail_after=fail_after)
    after = committed_rows()
    latest = latest_valid_commits(after, requests.select(key, "request_md5"), key, labels)
    return latest.select(
        key,
        F.when(F.col("run_id") == run_id, F.lit("new")).otherwise(F.lit("committed")).alias("origin"),
        *labels,
        "status",
    )


def label_distinct_messages(
    df: DataFrame,
    backend_factory: BackendFactory,
    task: LabelTask,
    store_path: str | None = None,
    chunks: int | None = None,
    key: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Label rows calling the model once per distinct request, sharing the answer.

    Requests are reduced to one representative per hash (smallest key) before
    the call; the stored answers are then joined back to every row with that
    hash. The reduction is a partial aggregation and the stored side holds one
    row per hash. It is broadcast when its counted size allows, so a message
    repeated across a third of the rows costs one call and no oversized task:
    its rows are joined where they already sit. Past that size the join
    shuffles and adaptive execution splits the hot key.
    """
    spark = df.sparkSession
    store_path = store_path or new_work_dir(spark, "distinct-labels")
    requests = prepare_requests(df, task)
    reps = requests.groupBy("request_md5").agg(F.min(key).alias(key))
    unique = requests.join(reps, ["request_md5", key], "left_semi").withColumn("model", F.lit(task.model))
    labels = list(task.label_columns)

    def process(chunk: DataFrame) -> DataFrame:
        out = call_and_label(chunk, task, backend_factory, partitions=partitions)
        return out.select("request_md5", "status", *labels)

    run_id = commit_in_chunks(spark, unique, process, store_path, key="request_md5", chunks=chunks)
    answers = (
        spark.read.parquet(store_path)
        .where(F.col("run_id") == run_id)
        .select("request_md5", "status", *labels)
    )
    return join_checked(requests.drop(*labels), answers, "request_md5")

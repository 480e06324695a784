"""Durable, chunked results store.

Paid model calls must survive a crash. A Spark write commits only when the
whole job finishes, so one failed task late in a long run would lose every
answer. The store therefore commits in chunks:

1. The prepared requests (ids, messages, request hash) are written once to a
   staging table partitioned by chunk, ``pmod(xxhash64(key), K)``. Ids and
   messages are fixed before any call, and the input is scanned only once.
2. Each chunk is then read back by partition pruning, sent through the model
   step and appended to the store as its own job. A crash loses at most the
   chunk in flight; finished chunks stay committed.

The store is append-only Parquet. Resuming is an anti-join against it on the
row key and the request hash, so work already committed is never paid again,
and a changed article (a new hash) is labelled again.

Work folders live under the session's ``spark.checkpoint.dir``, which on a
cluster names shared storage. Nothing is written to a machine-local folder
unless the caller configured one.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.operators.schema import check_same_columns

BOOKKEEPING = ("run_id", "chunk", "committed_at")


def scratch_root(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run: never reused, so runs cannot clobber each other."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{scratch_root(spark)}/headwise/{purpose}-{stamp}-{uuid.uuid4().hex[:10]}"


def new_run_id() -> str:
    return "run-" + time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing was committed there yet.

    A first write that failed leaves a folder without data files behind.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a table at ``path``; by default refuses to overwrite an existing one."""
    df.write.mode(mode).format(fmt).save(path)


def chunk_of(key: str | Sequence[str], chunks: int):
    keys = [key] if isinstance(key, str) else list(key)
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(chunks)).cast("int")


def append_checked(spark: SparkSession, batch: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append one batch, refusing one whose column names or order differ from the target."""
    existing = read_store(spark, path, fmt)
    if existing is not None:
        check_same_columns(existing.columns, batch.columns)
    batch.write.mode("append").format(fmt).save(path)


def plan_chunks(rows: int, rows_per_chunk: int) -> int:
    """Number of commit chunks for ``rows`` requests: enough to keep each near ``rows_per_chunk``."""
    return max(1, math.ceil(rows / max(rows_per_chunk, 1)))


FILE_BUCKETS = 1024
STAGE_FILE_BYTES = 32 * 1024 * 1024
_UNKNOWN_BYTES = 1 << 62


def estimated_bytes(df: DataFrame) -> int | None:
    """The size of all inputs of a plan, from their files; None where Spark knows no size.

    Catalyst's own estimate of a join is the product of both sides, far too much here.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    total = sum(sizes)
    return total if total < _UNKNOWN_BYTES else None


def stage_files(df: DataFrame, bytes_per_file: int = STAGE_FILE_BYTES) -> int:
    """Number of staging files: about ``bytes_per_file`` each, however large the input."""
    return max(1, math.ceil((estimated_bytes(df) or 0) / bytes_per_file))


@dataclass(frozen=True)
class Staged:
    """Rows written once, each in a hash bucket, so that a range of buckets can be read alone."""

    rows: DataFrame
    buckets: int
    files: int

    def chunk(self, k: int, chunks: int) -> DataFrame:
        """Chunk ``k`` of ``chunks``: a range of buckets, read from the folders that hold it."""
        part = self.rows
        if chunks > 1:
            first, last = k * self.buckets // chunks, (k + 1) * self.buckets // chunks - 1
            part = part.where(F.col("bucket").between(first, last))
            if self.files > 1:
                part = part.where(F.col("part").between(*(b * self.files // self.buckets for b in (first, last))))
        return part.drop("bucket", "part")


def stage(df: DataFrame, path: str, keys: Sequence[str], file_bytes: int = STAGE_FILE_BYTES, chunks: int | None = None) -> Staged:
    """Write ``df`` once at ``path``, bucketed by a hash of ``keys``.

    A large input is dealt out to folders of about ``file_bytes`` by the number of the folder that
    a row's bucket belongs to. That takes one shuffle and, unlike a range shuffle, no pass
    over the input to sample it. Compressed input can hold far more than its files suggest, so
    adaptive execution splits or merges the folders' rows among tasks by their real size.
    Every folder holds many buckets, so chunks can be smaller than folders.
    """
    spark = df.sparkSession
    files = stage_files(df, file_bytes)
    buckets = max(FILE_BUCKETS * files, chunks or 1)
    bucketed = df.withColumn("bucket", chunk_of(keys, buckets))
    if files > 1:
        bucketed = bucketed.withColumn("part", F.expr(f"int(bucket * bigint({files}) div {buckets})"))
        bucketed = bucketed.hint("rebalance", files, "part").sortWithinPartitions("part", "bucket")
        bucketed.write.mode("errorifexists").partitionBy("part").parquet(path)
    else:
        # A small input stays in its scan partitions: no shuffle and no part folders.
        bucketed = bucketed.sortWithinPartitions("bucket")
        bucketed.write.mode("errorifexists").parquet(path)
    # Read with the known schema: an empty request set may write no files at all.
    return Staged(spark.read.schema(bucketed.schema).parquet(path), buckets, files)


def commit_in_chunks(
    spark: SparkSession,
    requests: DataFrame,
    process: Callable[[DataFrame], DataFrame],
    store_path: str,
    key: str | Sequence[str] = "row_id",
    chunks: int | None = None,
    run_id: str | None = None,
    stage_path: str | None = None,
    fail_after: int | None = None,
    rows_per_chunk: int = 50_000,
    stage_file_bytes: int = STAGE_FILE_BYTES,
) -> str:
    """Run ``process`` (for example, the model call) chunk by chunk, committing each.

    Staging: ``requests`` is written once (see ``stage``), so row ids and messages are
    fixed before any call, and every file holds a narrow range of hash buckets. Keys are
    hashed, so no file is hot.

    Chunks: with ``chunks=None`` their number follows the staged row count
    (read from Parquet metadata): about ``rows_per_chunk`` rows each, so a crash
    loses at most that much paid work while a small run is a single job. A chunk
    reads only the folders and row groups of its buckets.

    ``process`` receives one chunk and returns the rows to store; ``run_id``,
    ``chunk`` and ``committed_at`` are added to them. The store's columns are
    checked once, before any call is made. ``fail_after`` stops the run after
    that many chunks, to exercise recovery. Returns the run id.
    """
    run_id = run_id or new_run_id()
    stage_path = stage_path or new_work_dir(spark, "requests")
    keys = [key] if isinstance(key, str) else list(key)
    staged = stage(requests, stage_path, keys, stage_file_bytes, chunks)
    if chunks is None:
        chunks = min(plan_chunks(staged.rows.count(), rows_per_chunk), staged.buckets)

    def committed(part: DataFrame, k: int) -> DataFrame:
        return process(part).withColumns(
            {"run_id": F.lit(run_id), "chunk": F.lit(k), "committed_at": F.current_timestamp()}
        )

    existing = read_store(spark, store_path)
    if existing is not None:
        check_same_columns(existing.columns, committed(staged.chunk(0, 1).limit(0), 0).columns)
    for k in range(chunks):
        if fail_after is not None and k >= fail_after:
            raise RuntimeError(f"stopped after {fail_after} committed chunks")
        committed(staged.chunk(k, chunks), k).write.mode("append").parquet(store_path)
    return run_id

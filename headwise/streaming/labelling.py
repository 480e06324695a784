"""Structured Streaming operators for the labelling jobs.

Each stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into an append-only store. A micro-batch that is replayed
after a crash finds its rows already committed (the store is keyed by the row
and its request hash) and makes no new model calls, so every row reaches the
store once. By default the streams run with an ``availableNow`` trigger: they
consume what has landed and stop, as a scheduled incremental job does; pass a
processing-time trigger to run them continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.backends import BackendFactory
from headwise.functions.replies import call_status
from headwise.plans.files import data_records_of, file_articles, quarantine, valid_files
from headwise.plans.labelling import label_articles
from headwise.sources.landed import landed_body
from headwise.sources.store import read_store, write_table
from headwise.task import LabelTask

#: Input of one micro-batch: enough small files to keep a cluster busy.
BATCH_BYTES = 1 << 30
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_label_articles(
    articles_stream: DataFrame,
    backend_factory: BackendFactory,
    task: LabelTask,
    store_path: str,
    checkpoint_path: str,
    chunks: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Label every complete article of a stream as it arrives; resumable.

    Each micro-batch goes through the batch job under the run id of its epoch,
    resuming against that run's committed rows only: a batch replayed after a
    crash holds the same rows as before and calls the model only for those not
    yet committed, while a new batch never pays for a look at the whole store.
    Arrival lateness plays no part: no row is dropped for its timestamps.
    """

    def label_batch(batch: DataFrame, epoch_id: int) -> None:
        run_id = f"epoch-{epoch_id:08d}"
        label_articles(
            batch, backend_factory, task, store_path=store_path, chunks=chunks, resume=True,
            run_id=run_id, resume_run=run_id,
        )

    query = (
        articles_stream.writeStream.foreachBatch(label_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    _run_available(query)


def stream_call_outcomes(
    replies_stream: DataFrame,
    out_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> None:
    """Running counts of distinct calls per (model, status), kept in checkpointed state.

    The log is at least once and may arrive in any order, so a call counts whenever it comes:
    the state holds every call id seen, in a store on disk that outgrows memory. Each
    micro-batch writes the full counts to ``out_path/epoch=<id>``; a replayed epoch rewrites
    its own folder.
    """

    def write_counts(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch_id}")

    counts = (
        replies_stream.dropDuplicates(["call_id"])
        .withColumn("status", call_status("error", "n_choices", "content"))
        .groupBy("model", "status")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    spark = replies_stream.sparkSession
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _DISK_STATE)
    try:
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(write_counts)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    finally:
        spark.conf.set(_STATE_STORE, before)
    _run_available(query)


def latest_epoch(spark: SparkSession, out_path: str) -> DataFrame:
    """The counts written by the newest micro-batch."""
    written = spark.read.parquet(out_path)
    last = written.agg(F.max("epoch")).first()[0]
    return written.where(F.col("epoch") == last).drop("epoch")


def stream_label_files(
    files_stream: DataFrame,
    catalog: DataFrame,
    backend_factory: BackendFactory,
    task: LabelTask,
    work: str,
    trigger: dict | None = None,
) -> None:
    """Label CSV files as they land; a re-landed copy and a replayed batch add nothing.

    ``files_stream`` yields (file_id, body) per landed file; ``catalog`` maps
    file_id to file_name. A file's content key is the SHA-256 of its name and
    body. Every landing is recorded in ``work/landings`` (content key, file_id);
    only content keys not seen before are parsed and labelled, with results
    keyed by content key and record number in ``work/store``. Rejected files go
    to ``work/quarantine`` with the missing column named. Results are read back
    under the smallest file_id that landed with their content.
    """
    landings_path, store_path = f"{work}/landings", f"{work}/store"

    def label_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.join(catalog, "file_id").withColumn(
            "content_key", F.sha2(F.concat_ws("\u0000", "file_name", "body"), 256)
        )
        seen = read_store(spark, landings_path)
        landed_now = keyed.select("content_key", "file_id", F.lit(epoch_id).alias("epoch"))
        fresh = keyed
        if seen is not None:
            landed_now = landed_now.join(seen, ["content_key", "file_id"], "left_anti")
            # A replayed batch must not take its own landings for earlier ones.
            earlier = seen.where(F.col("epoch") != epoch_id).select("content_key")
            fresh = fresh.join(earlier, "content_key", "left_anti")
        first = fresh.groupBy("content_key").agg(F.min("file_id").alias("file_id"))
        fresh = fresh.join(first, ["content_key", "file_id"], "left_semi")
        write_table(quarantine(fresh), f"{work}/quarantine/epoch={epoch_id}", mode="overwrite")
        records = data_records_of(valid_files(fresh).select("file_id", "body"))
        owners = fresh.select("file_id", "content_key")
        run_id = f"epoch-{epoch_id:08d}"
        label_articles(
            file_articles(records).join(owners, "file_id"),
            backend_factory,
            task,
            store_path=store_path,
            resume=True,
            key=["content_key", "record_no"],
            run_id=run_id,
            resume_run=run_id,
        )
        landed_now.write.mode("append").parquet(landings_path)

    query = (
        files_stream.writeStream.foreachBatch(label_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    _run_available(query)


def stream_results(spark: SparkSession, work: str) -> DataFrame:
    """Labelled records under the smallest file_id that landed with their content."""
    store = spark.read.parquet(f"{work}/store")
    owner = (
        spark.read.parquet(f"{work}/landings")
        .groupBy("content_key")
        .agg(F.min("file_id").alias("owner_id"))
    )
    return store.drop("file_id").join(owner, "content_key").withColumnRenamed("owner_id", "file_id")


def landed_files_stream(spark: SparkSession, landing: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Files of a landing folder as a stream of (file_id, body), oldest first, in batches of a size."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .load(landing)
        .select(
            F.regexp_extract(F.col("_metadata.file_path"), r"/file_id=(\d+)/", 1)
            .cast("bigint")
            .alias("file_id"),
            landed_body("value").alias("body"),
        )
    )

"""Jobs that write output data sets: snapshot, chunked appends, CSV export.

CSV output is a data set folder (``headwise.sources.csv_output``): one header
file with the byte-order mark, written once, and headerless parts written in
parallel. Appends check the column names and order against the data set's
header first and refuse a batch that differs. Each job writes into a fresh
folder under the session's ``spark.checkpoint.dir`` and returns what it reads
back, so the result shows what a reader of the output would see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.operators.schema import check_same_columns
from headwise.plans.articles import articles, labelled_run
from headwise.plans.common import LABELS
from headwise.sources.csv_output import dataset_exists, dataset_schema, read_csv_dataset, write_csv_dataset
from headwise.sources.store import new_work_dir, plan_chunks, read_store, stage


def write_snapshot(df: DataFrame, path: str, part: str | None = None) -> bool:
    """Seed the output with every input row if it does not exist yet.

    Returns whether anything was written; an existing output is left as it is.
    """
    return write_csv_dataset(df, path, part=part, if_exists="ignore")


def append_results(
    batch: DataFrame,
    path: str,
    key: str | Sequence[str] = "row_id",
    chunks: int | None = None,
    fmt: str = "parquet",
    fail_after: int | None = None,
    rows_per_chunk: int = 1_000_000,
) -> None:
    """Append labelled rows to the store at ``path``, one commit per chunk.

    ``fmt`` is a Spark data source name; ``"csv"`` writes the CSV data set of
    ``headwise.sources.csv_output`` (one BOM header, exact round trip).

    The batch's column names and order must equal the store's; a batch that
    differs is refused before anything is written. The batch is evaluated once and
    staged by a hash of ``key``; each chunk of it is its own write, so a crash keeps
    every chunk committed before it. ``chunks=None`` sizes chunks near
    ``rows_per_chunk`` rows. ``fail_after`` stops after that many chunks, to
    exercise recovery.
    """
    spark = batch.sparkSession
    if fmt == "csv":
        if dataset_exists(spark, path):
            check_same_columns(dataset_schema(spark, path).fieldNames(), batch.columns)
    else:
        existing = read_store(spark, path, fmt)
        if existing is not None:
            check_same_columns(existing.columns, batch.columns)
    keys = [key] if isinstance(key, str) else list(key)
    staged = stage(batch, new_work_dir(spark, "append"), keys, chunks=chunks)
    if chunks is None:
        chunks = min(plan_chunks(staged.rows.count(), rows_per_chunk), staged.buckets)
    for k in range(chunks):
        if fail_after is not None and k >= fail_after:
            raise RuntimeError(f"stopped after {fail_after} committed chunks")
        part = staged.chunk(k, chunks)
        if fmt == "csv":
            write_csv_dataset(part, path)
        else:
            part.write.mode("append").format(fmt).save(path)


def labelled_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The article table and one stored labelling run over it (all input columns, then status)."""
    df = articles(spark, folder)
    run = labelled_run(spark, folder)
    return df, run.select(*df.columns, "status")


def write_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """The output after seeding it twice in a row: every input row once, labels as they were."""
    df = articles(spark, folder)
    path = new_work_dir(spark, "snapshot")
    write_snapshot(df, path)
    write_snapshot(df, path)
    return read_csv_dataset(spark, path).select("row_id", *LABELS)


def append_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """The store after appending one run's labelled rows twice: two copies of each row.

    The run is paid for once; its stored rows are appended twice, chunk by
    chunk. Copies are counted per row and its labels with a partial hash
    aggregation; copies that disagreed would show as separate rows.
    """
    _, labelled = labelled_rows(spark, folder)
    path = new_work_dir(spark, "appended")
    append_results(labelled, path)
    append_results(labelled, path)
    stored = spark.read.parquet(path)
    return (
        stored.groupBy("row_id", *LABELS, "status")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("row_id", "copies", *LABELS, "status")
    )


def export_labelled_csv(labelled: DataFrame, path: str) -> None:
    """Write labelled rows as a CSV data set: UTF-8 with a byte-order mark, one header."""
    write_csv_dataset(labelled, path)


def export_labelled_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled articles exported to CSV with every input column and status, read back."""
    _, labelled = labelled_rows(spark, folder)
    path = new_work_dir(spark, "export")
    export_labelled_csv(labelled, path)
    return read_csv_dataset(spark, path).select("row_id", *LABELS, "status")


def reference_output_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """The single-output layout of a first run: every input row, then each labelled row.

    The snapshot goes to ``copy=snapshot`` only when the output is absent; the
    labelled rows, with the same columns, go to ``copy=labelled``. Reading the
    data set back gives the ``copy`` column from those folders.
    """
    df, labelled = labelled_rows(spark, folder)
    path = new_work_dir(spark, "single-output-layout")
    write_snapshot(df, path, part="copy=snapshot")
    write_csv_dataset(labelled.select(*df.columns), path, part="copy=labelled")
    return read_csv_dataset(spark, path).select("row_id", "copy", *LABELS)

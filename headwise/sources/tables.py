"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """A path that a streaming file source accepts for the table.

    Streaming file sources read folders (new files in them are new data) or
    globs. A table stored as a folder of parts is streamed as it is; a table
    stored as a single file is named through a glob that matches only it.
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin rows over the cluster's task slots before CPU-heavy per-row work.

    A table kept in a few small files is scanned by a few tasks, so parsing
    every row of it would use a few cores. When the scan has fewer partitions
    than ``partitions`` (default: the cluster's parallelism) the rows are
    spread evenly; a large table, scanned by many tasks already, is returned
    unchanged and costs no shuffle.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

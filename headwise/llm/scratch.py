"""Intermediate tables in shared storage.

A stored table cuts the lineage: a lost executor costs at most the tasks it was
running, never the whole history of an iterative job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from headwise.sources.store import new_work_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back from there.

    Spark drops the shuffle files of the write as soon as it is done, so a job of many steps
    needs disk for one step at a time.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)

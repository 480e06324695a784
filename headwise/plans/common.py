"""Pieces shared by the jobs: the default task, share columns, task presets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwise.sources.store import path_exists
from headwise.sources.tables import load_table, table_path
from headwise.task import CLICKBAIT_COLUMNS, LabelTask, NEWS_CLICKBAIT_ARTICLES, tasks_from_table

LABELS = ("coarse", "fine", "reason", "multi")
FAILED_STATUSES = ("call_error", "empty_response", "parse_error")


def clickbait_task(spark, folder: str | None = None) -> LabelTask:
    """The news clickbait task, from the folder's ``label_tasks`` table when it has one.

    Without a folder, or when the folder has no task table or no such task,
    the built-in preset is used.
    """
    if folder is not None and path_exists(spark, table_path(folder, "label_tasks")):
        tasks = tasks_from_table(load_table(spark, folder, "label_tasks"))
        if NEWS_CLICKBAIT_ARTICLES.name in tasks:
            return tasks[NEWS_CLICKBAIT_ARTICLES.name].with_columns(CLICKBAIT_COLUMNS)
    return NEWS_CLICKBAIT_ARTICLES


def with_share(df: DataFrame, count_col: str, out_col: str, over: Sequence[str] = ()) -> DataFrame:
    """Add ``count / total`` where the total is summed over the ``over`` groups.

    With no groups, the grand total is a one-row aggregate joined on a constant
    key; that side is one row by construction, so it is broadcast. Grouped
    totals use a window over the already-aggregated (small) result.
    """
    if over:
        total = F.sum(count_col).over(Window.partitionBy(*over))
        return df.withColumn(out_col, F.col(count_col) / total)
    totals = df.agg(F.sum(count_col).alias("_total")).withColumn("_k", F.lit(1))
    return (
        df.withColumn("_k", F.lit(1))
        .join(F.broadcast(totals), "_k")
        .withColumn(out_col, F.col(count_col) / F.col("_total"))
        .drop("_k", "_total")
    )


def latest_first(order: Sequence[str]) -> Column:
    """Ordering struct for "latest" picks: compare fields left to right."""
    return F.struct(*[F.col(c) for c in order])


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_rows: int = 2_000_000,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Join, broadcasting ``small`` only when its measured size proves it small enough.

    ``small`` should be cheap to read (a stored table or a narrow projection of
    one). With at most ``max_broadcast_rows`` rows and ``max_broadcast_bytes`` bytes, free text
    counted in full, it is broadcast, so a key that holds a third of ``big`` is joined where
    its rows already sit. Above that, the join shuffles both sides and adaptive execution
    splits skewed keys.
    """
    texts = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in small.dtypes if kind == "string"]
    text = F.coalesce(F.sum(sum(texts, F.lit(0)).cast("long")), F.lit(0))
    rows, size = small.agg(F.count(F.lit(1)), text + F.count(F.lit(1)) * 16 * len(small.columns)).first()
    if rows <= max_broadcast_rows and size <= max_broadcast_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)

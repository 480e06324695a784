"""Reply parsing and label assignment, as DataFrame operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.functions.replies import (
    ENTRIES_COL,
    call_status,
    entry_labels,
    final_labels,
    last_entries,
    reply_entries,
    with_parsed_entries,
)
from headwise.task import LabelTask


def parse_replies(df: DataFrame, reply_col: str = "content", out_col: str = "entries") -> DataFrame:
    """Add the reply's ``key：value`` entries (last one per key) as an array of structs."""
    return df.withColumn(out_col, last_entries(reply_entries(reply_col)))


def explode_entries(df: DataFrame, keys: list[str], entries_col: str = "entries") -> DataFrame:
    """One row per (key columns, reply key) with its value."""
    return df.select(*keys, F.inline(F.col(entries_col)))


def extract_labels(df: DataFrame, task: LabelTask, reply_col: str = "reply") -> DataFrame:
    """Add one column per task field read from the reply; absent keys take the default."""
    parsed = with_parsed_entries(df, reply_col)
    return parsed.withColumns(entry_labels(F.col(ENTRIES_COL), task)).drop(ENTRIES_COL)


def with_call_status(df: DataFrame, error="error", n_choices="n_choices", content="content",
                     out_col: str = "status") -> DataFrame:
    """Classify recorded calls: call_error, empty_response, parse_error or ok."""
    return df.withColumn(out_col, call_status(error, n_choices, content))


def apply_fallbacks(df: DataFrame, task: LabelTask, status_col: str = "status",
                    reply_col: str = "reply") -> DataFrame:
    """Final labels for every call: parsed when ok, fixed fallback text when failed."""
    parsed = with_parsed_entries(df, reply_col)
    labels = final_labels(status_col, reply_col, task, entries=F.col(ENTRIES_COL))
    return parsed.withColumns(labels).drop(ENTRIES_COL)


def attach_labels(df: DataFrame, task: LabelTask, processed: str = "status",
                  reply_col: str = "reply") -> DataFrame:
    """Overwrite the label columns of processed rows (non-null status), in place.

    Rows without a status keep their own label values. Column order is kept.
    """
    parsed = with_parsed_entries(df, reply_col)
    new = final_labels(processed, reply_col, task, entries=F.col(ENTRIES_COL))
    cond = F.col(processed).isNotNull()
    return parsed.withColumns(
        {c: F.when(cond, v).otherwise(F.col(c) if c in df.columns else F.lit(None).cast("string"))
         for c, v in new.items()}
    ).drop(ENTRIES_COL)

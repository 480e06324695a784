"""Missing values: reader null tokens, complete rows, and their profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.functions.text import NULL_TOKENS, is_missing, is_present, null_if_missing

NULL_VALUE_TOKEN = "NULL_VALUE"


def normalize_missing(
    df: DataFrame,
    columns: Sequence[str] = ("title", "link", "content"),
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Turn null tokens and empty text into null in the given text columns.

    CSV readers map only one token to null; this applies the whole list, exactly
    and case-sensitively, so ``' NA'`` or ``'na'`` stay as they are.
    """
    if tuple(tokens) == NULL_TOKENS:
        return df.withColumns({c: null_if_missing(c) for c in columns})
    return df.withColumns(
        {c: F.when(~(F.col(c).isNull() | (F.col(c) == "") | F.col(c).isin(*tokens)), F.col(c)) for c in columns}
    )


def complete_condition(required: Sequence[str] = ("title", "content")):
    cond = None
    for c in required:
        cur = is_present(c)
        cond = cur if cond is None else cond & cur
    return cond


def filter_complete(df: DataFrame, required: Sequence[str] = ("title", "content")) -> DataFrame:
    """Keep rows where every required column is present; other columns may be missing."""
    return df.where(complete_condition(required))


def missing_reason(title: str = "title", content: str = "content"):
    """'title', 'content' or 'both' for an incomplete row, else null."""
    t, c = is_missing(title), is_missing(content)
    return F.when(t & c, "both").when(t, "title").when(c, "content")


def null_token_profile(df: DataFrame, columns: Sequence[str] = ("title", "link", "content")) -> DataFrame:
    """Count, per column, each null token, empty text and true null that occurs.

    One pass: each row emits at most one (column, token) pair per column, and the
    count is a map-side combined aggregation over at most 20 tokens per column.
    """
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    hits = F.array(
        *[
            F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"), F.lit(NULL_VALUE_TOKEN).alias("token")))
            .when(
                (F.col(c) == "") | F.array_contains(tokens, F.col(c)),
                F.struct(F.lit(c).alias("column"), F.col(c).alias("token")),
            )
            for c in columns
        ]
    )
    return (
        df.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
        .groupBy(F.col("h.column").alias("column"), F.col("h.token").alias("token"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )

"""Table shape checks: required columns and label columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Error text for a missing required column ("required column missing from the CSV file").
MISSING_COLUMN_MESSAGE = "CSV文件中缺少必需的列: {col}"


class MissingColumnError(ValueError):
    def __init__(self, column: str):
        super().__init__(MISSING_COLUMN_MESSAGE.format(col=column))
        self.column = column


def first_missing(columns: Sequence[str], required: Sequence[str]) -> str | None:
    """The first required name absent from ``columns``; names match case-sensitively."""
    have = set(columns)
    return next((c for c in required if c not in have), None)


def require_columns(df: DataFrame, required: Sequence[str] = ("title", "link", "content")) -> DataFrame:
    """Raise ``MissingColumnError`` naming the first missing required column.

    Spark resolves column names case-insensitively by default, so membership is
    checked on ``df.columns`` itself: ``Title`` does not satisfy ``title``.
    """
    missing = first_missing(df.columns, required)
    if missing is not None:
        raise MissingColumnError(missing)
    return df


def ensure_label_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append each absent label column as empty text; existing ones keep place and values.

    Names match case-sensitively. A column such as ``Reason`` beside the label ``reason`` is
    possible only where ``spark.sql.caseSensitive`` is on; elsewhere Spark can't tell the two
    apart, so the input is refused instead of overwritten.
    """
    add = [c for c in columns if c not in df.columns]
    if df.sparkSession.conf.get("spark.sql.caseSensitive") != "true":
        alike = {c.lower(): c for c in df.columns}
        clash = next((c for c in add if c.lower() in alike), None)
        if clash is not None:
            raise ValueError(
                f"column {alike[clash.lower()]!r} differs from the label column {clash!r} only by case; "
                "rename it, or set spark.sql.caseSensitive to true"
            )
    return df.select("*", *(F.lit("").alias(c) for c in add)) if add else df


def check_same_columns(existing: Sequence[str], incoming: Sequence[str]) -> None:
    """Refuse to append a batch whose column names or order differ from the target's."""
    if list(existing) != list(incoming):
        raise ValueError(
            f"column mismatch: target has {list(existing)}, batch has {list(incoming)}"
        )

"""Vectors in Arrow batches as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """Rows ``id, vector`` (doubles) and ``others`` whose vector can be compared.

    Leaves out vectors that are null, empty, zero, or hold null or non-finite components.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), *others)
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return rows.where(F.forall("vector", sound) & F.exists("vector", lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    """Stack a column of equally long vectors."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def sampled(vectors: DataFrame, rows: int, total: int, seed: int = 1) -> np.ndarray:
    """About ``rows`` vectors, drawn by a hash of the id."""
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    return matrix(vectors.where(draw < rows / max(total, 1)).select("vector").toPandas()["vector"])

"""Approximate nearest neighbours by inner product on shifted Hilbert curves.

Vectors are projected to a few dimensions and put in the order in which a Hilbert
curve passes them, several times with other projections and shifts. Spark
range-partitions each order and cuts it into blocks. A query compares itself with
the blocks within a window around its own place on every curve, and the best of all
windows are merged.

The window is measured, not guessed: a few queries are first answered exactly, and
the places of their true neighbours show how far the search must look, and on how many
curves, for the wanted recall with the least work. Where vectors have no structure that a curve can
follow, the windows widen, up to every row.

For inner products each vector gets one more component that makes all lengths equal
(and zero for queries). The nearest vector is then also the one with the largest product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwise.llm.scratch import stored
from headwise.llm.vectors import matrix, sampled, usable_vectors

CURVES = 4
DIMENSIONS = 4
BITS = 12


class Curves(NamedTuple):
    """Projection, centre, scale and shift of every curve, and the common vector length."""

    axes: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shift: np.ndarray
    length: float


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer ``points`` with ``bits`` bits a dimension.

    Goes from the highest bit to the lowest, undoing at each level the exchange or
    inversion that the curve applied to the cells below it, then reads the Gray code.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(n):
            set_ = (x[i] & level) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(set_, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[n - 1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _levelled(x: np.ndarray, length: float, query: bool) -> np.ndarray:
    """Append the component that gives every vector the same length."""
    own = np.linalg.norm(x, axis=1)
    if query:
        return np.c_[x * (length / np.maximum(own, 1e-300))[:, None], np.zeros(len(x))]
    return np.c_[x, np.sqrt(np.maximum(length * length - own * own, 0))]


def _draw_curves(sample: np.ndarray, length: float, seed: int) -> Curves:
    rng = np.random.default_rng(seed)
    x = _levelled(sample, length, False)
    wide = max(x.shape[1], CURVES * DIMENSIONS)
    axes = np.linalg.qr(rng.normal(size=(wide, wide)))[0][: x.shape[1], : CURVES * DIMENSIONS]
    y = x @ axes
    return Curves(axes, y.mean(0), np.maximum(y.std(0), 1e-12), rng.uniform(0, 1, CURVES * DIMENSIONS), length)


def _keys(x: np.ndarray, curves: Curves) -> np.ndarray:
    """One key per vector and curve."""
    y = (x @ curves.axes - curves.centre) / curves.spread
    cell = np.clip((y + 4 + curves.shift) / 9, 0, 1 - 1e-9) * (1 << BITS)
    return np.stack([hilbert_keys(cell[:, c * DIMENSIONS : (c + 1) * DIMENSIONS], BITS) for c in range(CURVES)], axis=1)


def _place(curves: Curves):
    def run(parts):
        for part in parts:
            x, query = matrix(part["vector"]), part["query"].to_numpy(bool)
            keys = np.zeros((len(x), CURVES), np.int64)
            for side in (False, True):
                if (query == side).any():
                    keys[query == side] = _keys(_levelled(x[query == side], curves.length, side), curves)
            yield pd.DataFrame({"id": part["id"], "query": query, "keys": list(keys)})

    return run


def _ordered(keys: DataFrame) -> tuple[DataFrame, int]:
    """Places of all rows along every curve: ``(curve, place, id, query)``, and rows per curve."""
    rows = keys.select("id", "query", F.posexplode("keys").alias("curve", "key"))
    rows = rows.orderBy("curve", "key", "id", "query").select("curve", "id", "query", F.monotonically_increasing_id().alias("at"))
    rows = stored(rows, "curve-order")
    counts = sorted(rows.groupBy(F.shiftright("at", 33).alias("part")).count().collect())
    total = sum(c for _, c in counts)
    offsets = pd.DataFrame({"part": [int(p) for p, _ in counts], "offset": np.cumsum([0] + [c for _, c in counts])[:-1]})
    each = max(total // CURVES, 1)
    offsets = keys.sparkSession.createDataFrame(offsets, "part long, offset long")
    rows = rows.withColumn("part", F.shiftright("at", 33)).join(F.broadcast(offsets), "part")
    place = (F.col("offset") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))) % each
    return rows.select("curve", "id", "query", place.alias("place")), each


def _best(x: np.ndarray, own: np.ndarray, y: np.ndarray, copies: list[np.ndarray], k: int) -> pd.DataFrame:
    """The ``k`` largest products of each query ``x`` among ``y``; ties go to smaller ids."""
    out = []
    sizes = np.array([len(c) for c in copies])
    first = np.r_[0, np.cumsum(sizes)]
    flat = np.concatenate(copies)
    for low in range(0, len(x), 256):
        products = x[low : low + 256] @ y.T
        cut = np.partition(products, -min(k + 1, len(y)), axis=1)[:, -min(k + 1, len(y))]
        row, col = np.nonzero(products >= cut[:, None])
        times = sizes[col]
        at = np.repeat(first[col] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        found = pd.DataFrame({"query_id": own[low + np.repeat(row, times)], "vec_id": flat[at], "score": np.repeat(products[row, col], times)})
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        out.append(found.groupby("query_id").head(k))
    return pd.concat(out)


_FOUND = "query_id long, vec_id long, score double"


def _search(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        return _best(matrix(queries["vector"]), queries["id"].to_numpy(), matrix(rows["vector"]), list(rows["copies"]), k)

    return run


def _exact(queries: pd.DataFrame, k: int):
    x, own = matrix(queries["vector"]), queries["id"].to_numpy()

    def run(parts):
        for part in parts:
            if len(part):
                yield _best(x, own, matrix(part["vector"]), list(part["copies"]), k)

    return run


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every query over all that its windows found."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _window(order: DataFrame, each: int, distinct: DataFrame, queries: pd.DataFrame, k: int, recall: float) -> tuple[int, int]:
    """Number of curves and half width of the window that reach ``recall`` on exactly answered queries."""
    true = _merged(distinct.select("vector", "copies").mapInPandas(_exact(queries, k), _FOUND), k)
    owner = distinct.select(F.col("id").alias("first"), F.explode("copies").alias("vec_id"))
    true = true.join(owner, "vec_id").select("query_id", "first")
    places = lambda side: order.where(F.col("query") == side).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("curve", "place"))).alias("at")
    )
    asked = true.select("query_id").distinct().withColumnRenamed("query_id", "id")
    ask = places(True).join(F.broadcast(asked), "id").select(F.col("id").alias("query_id"), F.col("at.place").alias("a"))
    find = places(False).join(F.broadcast(true.select(F.col("first").alias("id")).distinct()), "id")
    both = true.join(ask, "query_id").join(find.select(F.col("id").alias("first"), F.col("at.place").alias("b")), "first").toPandas()
    if not len(both):
        return 1, each
    away = np.abs(np.stack(both["a"].to_numpy()) - np.stack(both["b"].to_numpy()))
    choices = []
    for curves in range(1, CURVES + 1):
        width = int(np.quantile(away[:, :curves].min(1), recall, method="higher")) + 1
        choices.append((curves * min(2 * width, each), curves, width))
    return min(choices)[1:]


def nearest(
    table: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
    sample_rows: int = 10_000,
    sample_queries: int = 200,
    block_rows: int = 8_192,
    seed: int = 1,
) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product with each of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product of the original
    vectors in double precision. A row is never its own neighbour; ties go to the smaller id,
    and fewer than ``k`` candidates are all returned. Vectors that are null, empty,
    zero or hold null or non-finite components take no part. Equal vectors are indexed once with their
    ``k + 1`` smallest ids, as no others can be among the nearest.
    """
    spark = table.sparkSession
    rows = stored(usable_vectors(table, id_column, vector_column), "usable-vectors")
    order = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).groupBy("vector")
    distinct = distinct.agg(F.min("id").alias("id"), F.array_sort(F.collect_set("id")).alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    asked = stored(usable_vectors(queries, id_column, vector_column).dropDuplicates(["id"]), "queries")
    total, asking = distinct.count(), asked.count()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not total or not asking:
        return empty
    sample = sampled(distinct, sample_rows, total)
    if not len(sample):
        sample = matrix(distinct.limit(1).select("vector").toPandas()["vector"])
    length = distinct.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] ** 0.5
    curves = _draw_curves(sample, length, seed)

    keyed = distinct.select("id", "vector", F.lit(False).alias("query")).unionAll(asked.select("id", "vector", F.lit(True)))
    ordered, each = _ordered(stored(keyed.mapInPandas(_place(curves), "id long, query boolean, keys array<long>"), "curve-keys"))
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    some = asked.where(draw < sample_queries / asking).toPandas()
    used, width = _window(ordered, each, distinct, some, k, recall) if len(some) else (1, each)

    # A window wider than half a curve covers all of it wherever the query stands.
    ordered = ordered.where(F.col("curve") < used)
    block = lambda place: F.floor(place / block_rows).cast("int")
    last = (each - 1) // block_rows
    blocks = F.sequence(F.greatest(block(F.col("place") - width), F.lit(0)), F.least(block(F.col("place") + width), F.lit(last)))
    if 2 * width >= each:
        blocks = F.sequence(F.lit(0), F.lit(last))
    here = ordered.where("not query").select("curve", block(F.col("place")).alias("block"), "id").join(distinct, "id")
    asks = ordered.where("query").select(F.col("curve").alias("curve"), F.explode(blocks).alias("block"), F.col("id").alias("id"))
    # Many queries can ask for one block, so they are split by their own number and each part meets the block.
    parts = asks.groupBy("curve", "block").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"))
    parts = stored(parts, "query-parts")
    here = here.join(parts, ["curve", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asks = asks.join(parts.select(*(F.col(c).alias(c) for c in parts.columns)), ["curve", "block"])
    asks = asks.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).join(asked, "id")
    key = ["curve", "block", "part"]
    found = asks.select(*key, "id", "vector").groupBy(*key).cogroup(here.select(*key, "vector", "copies").groupBy(*key))
    found = found.applyInPandas(_search(k), _FOUND)
    return _merged(stored(found, "window-neighbours"), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

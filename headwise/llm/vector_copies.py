"""Near copies among vectors, found through an inverted multi-index.

Vectors are cut into halves, and each half gets its own small codebook. A pair
of codes is a cell of the product grid, so two codebooks of k centres make k * k
cells. From each vector the multi-sequence traversal visits cells by growing sum of both
halves' distances. How many it visits is set on a sample: enough for the wanted
share of the farthest neighbours that still count as copies. Pairs that meet in
a cell are verified by their exact cosine.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.components import components
from headwise.llm.scratch import stored
from headwise.llm.vectors import matrix, sampled, usable_vectors


class Grid(NamedTuple):
    """Codebooks of both halves, and how many cells a search visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Lloyd's algorithm from random members; centres that lose all members keep their place."""
    centres = x[rng.permutation(len(x))[:size]].copy()
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[:, : x.shape[1] // 2], x[:, x.shape[1] // 2 :]


def _cell_order(x: np.ndarray, grid: Grid) -> np.ndarray:
    """All cells by the sum of both halves' distances, nearest first.

    The grid is small, so sorting the sums visits cells in the order in which the
    multi-sequence algorithm would pop them.
    """
    left, right = _halves(x)
    sums = _distances(left, grid.left)[:, :, None] + _distances(right, grid.right)[:, None, :]
    return np.argsort(sums.reshape(len(x), -1), axis=1, kind="stable")


def fit_grid(sample: np.ndarray, total: int, cosine: float, recall: float = 0.995, cell_rows: int = 512, seed: int = 1) -> Grid:
    """Train the codebooks on unit vectors and set the number of visited cells.

    The grid grows with ``total`` rows so that cells keep about ``cell_rows``. For the
    visits, each sampled vector gets a made-up neighbour at exactly the limit's
    angle, the hardest to find of all that count.
    """
    rng = np.random.default_rng(seed)
    size = int(min(max(round(np.sqrt(total / cell_rows)), 1), 64, len(sample)))
    left, right = _halves(sample)
    grid = Grid(_codebook(left, size, rng), _codebook(right, size, rng), 1)
    some = sample[rng.permutation(len(sample))[:2000]]
    aside = rng.normal(size=some.shape)
    aside -= (aside * some).sum(1)[:, None] * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    near = cosine * some + np.sqrt(1 - cosine * cosine) * aside
    home = _cell_order(near, grid)[:, 0]
    rank = (_cell_order(some, grid) == home[:, None]).argmax(1)
    return grid._replace(visits=int(np.quantile(rank, recall, method="higher")) + 1)


def _visit(grid: Grid):
    """Unit vectors with the cells they visit; the first is the one they live in."""

    def run(parts):
        for part in parts:
            x = matrix(part["vector"])
            for low in range(0, len(x), 1000):
                some = x[low : low + 1000] / np.linalg.norm(x[low : low + 1000], axis=1)[:, None]
                cells = _cell_order(some, grid)[:, : grid.visits].astype(np.int32)
                rows = part.iloc[low : low + 1000]
                yield pd.DataFrame(
                    {"id": rows["id"], "copies": rows["copies"], "label": rows["label"], "unit": list(some), "cells": list(cells)}
                )

    return run


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the edges ``(a, b)``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float):
    """Verify visitors of a cell against its residents; return counts and a spanning forest of the links."""

    def run(visitors: pd.DataFrame, residents: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"id": pd.Series(dtype="int64"), "links": pd.Series(dtype="int64"), "root": pd.Series(dtype="int64")})
        if not len(visitors) or not len(residents):
            return none
        x, y = matrix(visitors["unit"]), matrix(residents["unit"])
        ids, others = visitors["id"].to_numpy(), residents["id"].to_numpy()
        a, b = [], []
        for low in range(0, len(x), 512):
            i, j = np.nonzero(x[low : low + 512] @ y.T >= cosine)
            a.append(i + low)
            b.append(j)
        a, b = np.concatenate(a), np.concatenate(b)
        apart = ids[a] != others[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return none
        # A pair found from one side only counts for the other side too.
        met = np.stack(residents["cells"].to_numpy())
        home = visitors["home"].to_numpy()
        one_sided = np.concatenate(
            [(met[b[k : k + 100_000]] != home[a[k : k + 100_000], None]).all(1) for k in range(0, len(a), 100_000)]
        )
        weight_x, weight_y = visitors["copies"].to_numpy(), residents["copies"].to_numpy()
        nodes, place = np.unique(np.r_[ids, others], return_inverse=True)
        links = np.bincount(place[a], weight_y[b], len(nodes))
        links += np.bincount(place[len(ids) + b[one_sided]], weight_x[a[one_sided]], len(nodes))
        root = nodes[_roots(place[a], place[len(ids) + b], len(nodes))]
        used = np.flatnonzero((links > 0) | (root != nodes))
        return pd.DataFrame({"id": nodes[used], "links": links[used].astype(np.int64), "root": root[used]})

    return run


def vector_copies(
    table: DataFrame,
    cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    sample_rows: int = 20_000,
    block_rows: int = 8_192,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, in double precision.

    Returns one row per row of ``table``: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (true for the component's smallest id). A null label, or a vector that is null, zero or
    holds null or non-finite components, links with nothing. Equal vectors are
    compared once and count as many; large cells are compared in blocks.
    """
    rows = table.select(id_column, vector_column, F.col(label_column).cast("string").alias("label"))
    usable = usable_vectors(rows, id_column, vector_column, "label").where("label is not null")
    usable = stored(usable, "usable-vectors")
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    total = distinct.count()
    sample = sampled(distinct, sample_rows, total)
    if len(sample) == 0 and total:
        sample = matrix(distinct.limit(1).select("vector").toPandas()["vector"])
    if not total:
        return rows.select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    grid = fit_grid(sample, total, cosine)
    located = distinct.select("id", "copies", "label", "vector").mapInPandas(
        _visit(grid), "id long, copies long, label string, unit array<double>, cells array<int>"
    )
    located = stored(located.withColumn("home", F.element_at("cells", 1)), "located-vectors")

    # Residents and visitors of a cell are each split by their own number, and every block meets every other.
    blocks = lambda name: F.ceil(F.count("*") / block_rows).cast("int").alias(name)
    cells = located.groupBy("label", F.col("home").alias("cell")).agg(blocks("resident_blocks"))
    visits = located.select("label", F.explode("cells").alias("cell")).groupBy("label", "cell").agg(blocks("visitor_blocks"))
    cells = stored(cells.join(visits, ["label", "cell"]), "cells")
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    residents = located.withColumn("cell", F.col("home")).join(cells, ["label", "cell"])
    residents = residents.withColumn("to", block("resident_blocks")).withColumn("from", every("visitor_blocks"))
    visitors = located.select(*(F.col(c).alias(c) for c in ("id", "copies", "label", "unit", "home")), F.explode("cells").alias("cell"))
    visitors = visitors.join(cells.select(*(F.col(c).alias(c) for c in cells.columns)), ["label", "cell"])
    visitors = visitors.withColumn("from", block("visitor_blocks")).withColumn("to", every("resident_blocks"))
    key = ["label", "cell", "from", "to"]
    found = visitors.select(*key, "id", "copies", "unit", "home").groupBy(*key).cogroup(
        residents.select(*key, "id", "copies", "unit", "cells").groupBy(*key)
    )
    found = stored(found.applyInPandas(_compare(cosine), "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select("id", "root"))

    groups = distinct.select("label", "vector", F.col("id").alias("first"), "copies")
    groups = groups.join(links.withColumnRenamed("id", "first"), "first", "left")
    groups = groups.join(joined.withColumnRenamed("id", "first"), "first", "left")
    groups = groups.select("label", "vector", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "first").alias("component"))
    members = usable.join(groups, ["label", "vector"]).groupBy("id").agg(
        F.max(F.col("copies") - 1 + F.col("links")).alias("n_links"), F.min("component").alias("component")
    )
    out = rows.select(F.col(id_column).cast("long").alias("id")).join(members, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )

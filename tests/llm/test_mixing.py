"""Targets and words taken against a plain water-filling over lists."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from headwise.llm import mixing
from headwise.sources.tables import load_table

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = (5.0, 2.0, 1.0)


def targets(sizes: dict, epochs: float = 3.0) -> dict:
    """Fill sources by weight; those above their limit stop there and the rest share anew."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    out, left = {}, float(sum(sizes.values()))
    open_ = set(sizes)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= epochs * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: epochs * sizes[s] for s in full}
        left -= sum(epochs * sizes[s] for s in full)
        open_ -= full
    return out


def check(rows: list[tuple], found: list) -> None:
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes: dict = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + count(text)
    wanted = targets(sizes)
    assert sorted((r.doc_id, r.size) for r in found) == sorted((d, count(t)) for d, _, t in rows)
    taken: dict = {}
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(wanted[r.source], rel=1e-9, abs=1e-9)
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= 1


def test_small_and_missing_sources(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "B", "é", "𝒵", "￮", "", None]), rng.choice([None, "", "one", "w " * rng.randint(1, 90)])) for i in range(400)]
    rows += [(1000 + i, "hot", "v " * 50) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 id", "2 bucket", "3 target", "4 taken")
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, WEIGHTS))
    found = mixed.collect()
    check(rows, found)
    again = mixing.mix(docs.repartition(7), mixing.cyclic_weights(docs, WEIGHTS)).collect()
    assert sorted((r.doc_id, r.taken) for r in found) == sorted((r.doc_id, r.taken) for r in again)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a", ""), (2, "b", "one two")]])
def test_tiny_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    check(rows, mixing.mix(docs, mixing.cyclic_weights(docs, WEIGHTS)).collect())


def test_documents_table(spark, folder):
    docs = load_table(spark, folder, "documents").select("doc_id", "source", "text")
    check([tuple(r) for r in docs.collect()], mixing.mix(docs, mixing.cyclic_weights(docs, WEIGHTS)).collect())


def test_whole_copies(spark):
    rows = [(3, 7, 2), (3, 8, 3), (3, 6, 2), (3, 1, 0), (3, 0, 0), (0, 0, 0)]
    df = spark.createDataFrame(rows, "size long, taken long, wanted int")
    assert df.where(mixing.whole_copies("size", "taken") != F.col("wanted")).count() == 0

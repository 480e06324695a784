"""The Jaccard join against all pairs, compared one by one."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from headwise.llm import jaccard
from headwise.sources.tables import load_table
from tests.llm.conftest import words

SCHEMA = "doc_id long, text string"


def shingle_set(text: str | None, size: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + size]) for i in range(max(len(found) - size + 1, 1))}


def brute_force(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = [shingle_set(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders: dict = {}
    for i, shingles in enumerate(sets):
        met: dict[int, int] = {}
        for s in shingles:
            for j in holders.setdefault(s, []):
                met[j] = met.get(j, 0) + 1
            holders[s].append(i)
        for j, shared in met.items():
            if 100 * shared >= percent * (len(shingles) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    smallest: dict[int, int] = {}
    for i, (doc, _) in enumerate(rows):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return sorted((doc, len(sets[i]), smallest[find(i)]) for i, (doc, _) in enumerate(rows))


def edited_copies(seed: int) -> list[tuple]:
    """Texts of 1 to 150 words with copies in which some words are changed, dropped or added."""
    rng, rows = random.Random(seed), []
    for _ in range(25):
        text = words(rng, rng.choice([1, 2, 4, 12, 40, 150]))
        for _ in range(rng.choice([1, 2, 6, 12])):
            copy = list(text)
            for _ in range(rng.randint(0, max(len(copy) // 25, 1))):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "more"]])
                copy = copy or ["new"]
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    return rows


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rows = edited_copies(size)
    found = jaccard.near_copy_groups(spark.createDataFrame(rows, SCHEMA), size=size, percent=percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, size, percent)


def test_odd_texts_and_clashing_columns(spark, odd_texts):
    rows = [(i * 3 - 5, text) for i, text in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 id", "2 name", "3 region", "4 component", "5 pivot")
    assert sorted(map(tuple, jaccard.near_copy_groups(docs).collect())) == brute_force(rows, 5, 80)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b c")]])
def test_tables_without_pairs(spark, rows):
    found = jaccard.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == brute_force(rows, 5, 80)


def test_documents_table_equals_all_pairs(spark, folder):
    docs = load_table(spark, folder, "documents")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = jaccard.near_copy_groups(docs, size=3, percent=90)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 3, 90)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_regions_cut_by_many_pivots_equal_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard, "FEW_PAIRS", 3)
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 2)
    rng = random.Random(7)
    base = words(rng, 60)
    rows = edited_copies(size + 1)
    # Texts that share much of one passage, at similarities on both sides of the limit.
    for i in range(60):
        text = list(base)
        for at in rng.sample(range(60), rng.randint(0, 4)):
            text[at] = rng.choice(["new", "other", f"own{i}"])
        rows.append((1000 + i, " ".join(text)))
    found = jaccard.near_copy_groups(spark.createDataFrame(rows, SCHEMA), size=size, percent=percent)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, size, percent)


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    # One to three of 16 words replaced: each text links with up to 45 others, and no text with all.
    base = words(random.Random(11), 120)
    changes = [c for k in (1, 2, 3) for c in combinations(range(3, 112, 7), k)]
    rows = [(i, " ".join("changed" if at in c else word for at, word in enumerate(base))) for i, c in enumerate(changes)]
    compared, verified = [], jaccard._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(jaccard, "_verified", counted)
    found = jaccard.near_copy_groups(spark.createDataFrame(rows, SCHEMA), size=3, percent=90)
    assert {r.component_id for r in found.collect()} == {0} and len(rows) == 696
    assert sum(compared) < 10 * len(rows)


def test_members_of_the_largest_component_never_meet(spark):
    rows = [(5, i, 10, 0, 0) for i in range(3000)] + [(5, 9000, 10, 9000, 0), (6, 1, 10, 1, 0), (6, 2, 10, 1, 0)]
    members = spark.createDataFrame(rows, "group long, name long, n_shingles long, component long, guest long").withColumn("home", F.col("name"))
    x, y = jaccard._opposed(jaccard._unsettled(members))
    met = x.join(y, ["group", "x_block", "y_block"])
    assert met.count() == 3001 and {r[0] for r in met.select("x_name").distinct().collect()} == {9000}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_as_many_ranges_as_each_needs(percent):
    rng = np.random.default_rng(3)
    for _ in range(3000):
        large = rng.integers(1, 2**63, rng.integers(1, 40), dtype=np.uint64) * np.uint64(2)
        small = large[: -(-len(large) * percent // 100)]
        row = np.repeat([0, 1], [len(small), len(large)])
        value = np.concatenate([np.sort(small), np.sort(large)])
        owner, signature, need = jaccard._ranges(row, value, np.array([len(small), len(large)]), percent)
        shared = len(np.intersect1d(signature[owner == 0], signature[owner == 1]))
        assert shared >= need.max()

"""Rankings against a plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from headwise.llm import lexical_search
from headwise.llm.queries import ranked_documents
from headwise.sources.tables import load_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in documents]
    counts = [(d, c, sum(c.values())) for d, c in counts if c]
    number, words = len(counts), sum(n for _, _, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        wanted = set(TERM.findall((text or "").translate(LOWER)))
        for doc, count, size in counts:
            m = 100 - 90 + (90 * size * number) // words
            score = 0
            for t in wanted & count.keys():
                score += math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_documents_table(spark, folder):
    rows = lambda name, key: [tuple(r) for r in load_table(spark, folder, name).select(key, "text").collect()]
    wanted = expected(rows("documents", "doc_id"), rows("benchmark", "item_id"), 10)
    found = ranked_documents(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_odd_texts_and_ties(spark, odd_texts, monkeypatch):
    texts = [*odd_texts, "naïve x", *["one two three"] * 40, "one two three two", "Ab-12 ab", "12"]
    documents = list(enumerate(texts))
    items = [(0, "one two"), (1, None), (2, ""), (3, "NAÏVE 漢字 ab 12"), (4, "unknown"), (None, "same")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 size", "'x' terms", "2 score")
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 doc_id")
    found = [tuple(r) for r in lexical_search.search(docs, asked, k=10).collect()]
    assert sorted(found, key=str) == sorted(expected(documents, items, 10), key=str)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 3)
    found = [tuple(r) for r in lexical_search.search(docs.repartition(5), asked, k=10).collect()]
    assert sorted(found, key=str) == sorted(expected(documents, items, 10), key=str)


def test_items_with_equal_ids_are_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "c")], "doc_id long, text string")
    one = spark.createDataFrame([(7, "a b")], "item_id long, text string")
    two = spark.createDataFrame([(7, "a"), (7, "b"), (7, "b")], "item_id long, text string")
    search = lambda items: sorted(map(tuple, lexical_search.search(docs, items).collect()))
    assert search(one) == search(two) != []


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    assert lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string")).collect() == []


def test_treap_finds_the_best_columns():
    """On grids of any shape, the sums and their order are those of the whole grid."""
    random_ = np.random.default_rng(3)
    for rows, columns in ((50, 4000), (3000, 70), (1, 1), (2, 900)):
        grid = np.where(random_.random((rows, columns)) < 0.2, random_.integers(1, 50, (rows, columns)), 0)
        grid[0, 0] = 5
        row, column = np.nonzero(grid)
        treap = lexical_search.build(row, column, grid[row, column], rows, columns)
        for count in (1, min(rows, 7)):
            wanted = random_.choice(rows, count, replace=False)
            total = grid[wanted].sum(0)
            order = [c for c in np.lexsort((np.arange(columns), -total)) if total[c] > 0][:10]
            found, scores = lexical_search.best(treap, wanted, 10)
            assert found.tolist() == order and scores.tolist() == total[order].tolist()

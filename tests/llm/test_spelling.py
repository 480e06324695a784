"""Neighbours, forms and roots against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from headwise.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 5) -> list[tuple]:
    form, size = {}, {}
    for word, n in counts.items():
        close = sorted((-counts[other], other) for other in counts if near(word, other))
        size[word] = len(close)
        if close and -close[0][0] >= ratio * n:
            form[word] = close[0][1]
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, size[word], counts[form[word]] if word in form else None))
    return out


def found(spark, counts: dict[str, int]) -> list[tuple]:
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(map(tuple, spelling.variants(rows).collect()))


def test_against_all_pairs(spark):
    """Few letters and equal letters in a row give many neighbours, ties and chains."""
    rng = random.Random(8)
    for letters, length, count in (("ab", 9, 250), ("abcé", 6, 300), ("aaab", 30, 60)):
        words = {"".join(rng.choices(letters, k=rng.randint(1, length))) for _ in range(count)}
        counts = {w: rng.choice([1, 1, 2, 5, 10, 25, 26, 125, 700]) for w in words}
        assert found(spark, counts) == sorted(expected(counts), key=lambda r: r[0])


def test_long_words(spark):
    base = "xy" * 3000
    counts = {base: 50, base[:-1]: 5, base[:100] + "z" + base[101:]: 5, base + base: 5, "a": 5}
    assert found(spark, counts) == sorted(expected(counts))


def test_chain_of_forms(spark):
    counts = {"a" * i + "b" * (40 - i): 5**i for i in range(20)}
    rows = found(spark, counts)
    assert rows == sorted(expected(counts))
    assert {r[2] for r in rows} == {"a" * 19 + "b" * 21}


def test_words_of_texts(spark, odd_texts):
    texts = [*odd_texts, "Größe GRÖßE größe x2y don't ÉTÉ"] * 3
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counted = dict(map(tuple, spelling.word_counts(rows, min_length=4, min_count=3).collect()))
    assert counted == {w: n for w, n in runs.items() if len(w) >= 4 and n >= 3}


def test_empty_table(spark):
    assert found(spark, {}) == []
    assert spelling.word_counts(spark.createDataFrame([], "text string")).collect() == []

"""Trained models: held-out accuracy, and counts and base scores against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from headwise.llm import language, language_model, queries, toxicity
from headwise.llm.words import spaced_words, text_groups
from headwise.sources.tables import load_table


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def test_held_out_languages(spark, folder):
    found = queries.document_languages(spark, folder)
    truth = load_table(spark, folder, "documents").select("doc_id", "lang", "text").where("lang is not null")
    rows = found.where("held_out").join(truth, "doc_id").where(F.col("text").rlike(r"\p{L}")).collect()
    assert len(rows) > 50
    assert np.mean([r.lang == r.lang_pred for r in rows]) >= 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(spark, odd_texts):
    # Made-up languages: one writes vowels first, the other consonants.
    labelled = spark.createDataFrame([("aka eke iki " * 20, "v"), ("kra pst brr " * 20, "c"), (None, "v"), ("x", None)], "text string, lang string")
    model = language.train(labelled)
    docs = spark.createDataFrame([*((t,) for t in odd_texts), ("eke aka",), ("PST brr",), ("123 !?",)], "text string")
    docs = docs.selectExpr("*", "1 score", "'x' lang_pred")
    found = language.identify(docs, model, keep=("text",)).collect()
    by_text = {r.text: r.lang_pred for r in found}
    assert len(found) == len(odd_texts) + 3
    assert (by_text["eke aka"], by_text["PST brr"]) == ("v", "c")
    assert {by_text[t] for t in (None, "", " \t\n ", "123 !?")} == {language.UNKNOWN}


def test_nothing_learned_gives_no_language(spark):
    model = language.train(spark.createDataFrame([], "text string, lang string"))
    rows = language.identify(spark.createDataFrame([("abc",)], "text string"), model).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [(language.UNKNOWN, 0.0)]


def test_code_lengths_form_a_distribution(spark):
    """Bytes that a context has seen, and an escape to the others, never sum to more than one."""
    model = language.train(spark.createDataFrame([("abracadabra " * 9, "x"), ("hocus pocus " * 9, "y")], "text string, lang string"))
    sums = np.exp2(-model.bits.reshape(-1, model.width, len(model.languages))[:, :-1].astype(float)).sum(1)
    assert (sums <= 1 + 1e-6).all()


def test_base_scores_equal_plain_counts(spark, folder):
    docs = [tuple(r) for r in load_table(spark, folder, "documents").select("doc_id", "text").collect()]
    found = {r.doc_id: r for r in queries.text_scores(spark, folder).collect()}
    held = {i for i, _ in docs if found[i].held_out}
    counts = Counter(t for i, text in docs if i not in held for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(docs)
    better = []
    for i, text in docs:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert found[i].base_score == pytest.approx(base, rel=1e-9)
        if i in held:
            better.append(found[i].score - base)
    assert sum(better) > 0


def plain_scores(training: list[str], texts: list[str], steps: int) -> list[float]:
    """The maximum-entropy model in plain Python, with features told apart by name instead of hashed."""
    alphabet, end = spaced_words(), ("\n", language_model.END_CLASS, 0)

    def word(token: str) -> tuple[str, int, int]:
        if token == "\n":
            return end
        key = int(language_model.tokens_of(next(text_groups(pa.array([token]))), alphabet).key[0])
        return token, key & 63, key >> 6 & 63

    def choices(text: str):
        """Per token its word, and each choice as (node, outcome, features)."""
        last = [end, end]
        for w in map(word, tokens(text)):
            (a, b), made = last, []
            for node, outcome in [("class", w[1]), (w[1], w[2])][: 1 if w == end else 2]:
                made.append((node, outcome, [(node, 0, b[0]), (node, 1, a[0]), (node, 2, b[0], a[0]), (node, 3, b[1], a[1])]))
            yield w, made
            last = [b, w]

    learned = [c for text in training for c in choices(text)]
    words, outcomes = Counter(w for w, _ in learned), Counter((node, o) for _, made in learned for node, o, _ in made)
    weights: dict = defaultdict(lambda: [0.0] * 64)

    def chances(node, features) -> list[float]:
        each = [(outcomes[node, o] + 0.5) * math.exp(sum(weights[f][o] for f in features)) for o in range(64)]
        return [e / sum(each) for e in each]

    for _ in range(steps):
        seen, expected = (defaultdict(lambda: [0.0] * 64) for _ in range(2))
        for _, made in learned:
            for node, outcome, features in made:
                chance = chances(node, features)
                for f in features:
                    seen[f][outcome] += 1
                    expected[f] = [a + b for a, b in zip(expected[f], chance)]
        for f in seen:
            for o in range(64):
                prior = language_model.PRIOR * expected[f][o] / sum(expected[f])
                weights[f][o] += math.log((seen[f][o] + prior) / (expected[f][o] + prior)) / 4

    def log_probability(w, made) -> float:
        of_class = [n for v, n in words.items() if v[1] == w[1]]
        unseen = (of_class.count(1) + 0.5) / (sum(of_class) + 1) if of_class else 1.0
        unseen = 0.0 if w == end else unseen
        if w not in words:
            return math.log10(chances(made[0][0], made[0][2])[made[0][1]] * unseen)
        share = words[w] / sum(n for v, n in words.items() if v[1:] == w[1:])
        return math.log10(math.prod(chances(node, f)[o] for node, o, f in made) * (1 - unseen) * share)

    return [sum(log_probability(w, made) for w, made in choices(text)) for text in texts]


def test_scores_equal_a_plain_model(spark):
    # Made-up sentences, few enough that no two features share a row of the table.
    training = ["the cat sat", "The dog sat", "a dog", ""] * 3 + ["one hat"]
    texts = ["the cat sat", "a cat unknown hat", "", "dog", "sat cat the", "one zebra"]
    model, words = language_model.train(spark.createDataFrame([(t,) for t in training], "text string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.score for r in language_model.score(docs, model, words, keep=("id",)).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain_scores(training, texts, steps=2), abs=1e-3)
    assert found[0] > found[4]  # the same kind of words, in an order that was never seen


def test_runs_of_equal_features_are_summed_whole():
    rng = np.random.default_rng(3)
    places, rows = rng.integers(0, 40, 900) ** 2 // 40, rng.random((900, 64), dtype=np.float32)
    table, plain = np.zeros((40, 64), np.float32), np.zeros((40, 64))
    language_model._add_rows(table, places, rows)
    np.add.at(plain, places, rows)
    assert table == pytest.approx(plain, rel=1e-4)


def test_equal_contexts_are_worked_out_once():
    texts = next(text_groups(pa.array(["the cat sat " * 500, "the dog"])))
    tokens = language_model.tokens_of(texts, spaced_words())
    slabs = [*language_model._slabs(tokens)]
    # The words before a choice: none, "the" first, then three pairs; the last ones also precede the ends.
    assert sum(len(s.node) for s in slabs) <= 6 + 6
    assert sum(s.times.sum() for s in slabs) == sum(len(s.token) for s in slabs) == (1502 + 2) + 1502
    for s in slabs:
        assert (tokens.key[s.token] & np.uint64(63) == s.outcome).all() or (s.node > 0).all()
        assert (np.bincount(s.context) == s.times).all()


def test_later_steps_gather_expected_sums_alone():
    texts = pa.RecordBatch.from_arrays([pa.array(["the cat sat", None])], names=["text"])
    shares, weights = np.zeros((64, 64), np.float32), np.zeros((1 << language_model.FEATURE_BITS, 64), np.float32)
    first, later = (
        {r["block"]: language_model._sums_of(r["sums"]) for b in language_model._feature_sums(shared)(iter([texts])) for r in b.to_pylist()}
        for shared in (None, SimpleNamespace(value=(shares, weights)))
    )
    assert first.keys() == later.keys() and all(len(first[b]) == 2 * len(later[b]) for b in later)
    # Five tokens, three of them words with a second choice, have four features at each choice.
    assert sum(s.sum() for s in later.values()) == pytest.approx(4 * (5 + 3), rel=1e-5)


def test_scores_of_odd_texts(spark, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").selectExpr("*", "1 n_tokens", "2 keys")
    model, words = language_model.train(docs)
    found = {r.doc_id: r for r in language_model.score(docs, model, words, keep=("doc_id",)).collect()}
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(tokens(t)) for i, t in enumerate(odd_texts)}
    assert all(math.isfinite(r.score) and r.score <= 0 and r.n_known == r.n_tokens for r in found.values())


def test_scores_without_training_texts(spark):
    none = spark.createDataFrame([], "text string")
    model, words = language_model.train(none)
    rows = language_model.score(spark.createDataFrame([("a b",), (None,)], "text string"), model, words).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0)]
    assert all(math.isfinite(r.score) for r in rows)


def test_held_out_toxicity(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = load_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    rows = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == t] for t in (1, 0))
    assert len(toxic) > 20 and len(clean) > 200
    assert np.mean([r.predicted for r in toxic]) >= 0.9
    assert np.mean([r.predicted for r in clean]) <= 0.02


def test_toxicity_of_odd_texts(spark, odd_texts):
    # Made-up training rows; "grobber" stands for an insult.
    rows = [(f"you grobber number {i}", 1) for i in range(30)] + [(f"a fine day number {i}", None if i % 2 else 0) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([*((t,) for t in odd_texts), ("Grobbers!",), ("fine day",)], "text string").selectExpr("*", "1 score")
    found = toxicity.toxicity(docs, model, keep=("text",)).collect()
    score = {r.text: r[0] for r in found}
    assert len(found) == len(odd_texts) + 2 and all(0 <= s <= 1 for s in score.values())
    assert score["Grobbers!"] > 0.5 > score["fine day"] and score[None] == score[""] < 0.5


def test_toxicity_without_labels(spark):
    model = toxicity.train(spark.createDataFrame([("a", None)], "text string, toxic int"))
    rows = toxicity.toxicity(spark.createDataFrame([("a",), (None,)], "text string"), model).collect()
    assert len({r.score for r in rows}) == 1 and rows[0].score < 0.5

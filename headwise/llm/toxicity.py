"""Toxicity scores from non-negative positive-unlabelled (PU) learning.

Only some toxic texts are confirmed, and everything else is unlabelled: mostly clean,
but with toxic texts among it. Treating it as clean would teach the classifier
to excuse them. The PU risk estimator subtracts the toxic share, known as the class
prior, from the risk on unlabelled text; holding that difference at zero or above
keeps the classifier from memorising its positives.

A text's features are its word stems: insults keep their first letters when they are
inflected or compounded. Most stems say nothing about toxicity, and a long clean text holds
thousands of them. Only stems that stand out among the confirmed texts enter the model;
Spark counts them, so the driver never sees the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.scratch import stored
from headwise.llm.words import letter_words, text_groups, words_of

#: Bytes of a word that make a stem. Words shorter than the first count whole.
STEMS = (4, 6)
#: A stem that a text repeats this often is a feature of its own: clean texts hold some stems by chance, once.
TIMES = (1, 2, 4)
#: A feature must be this many times likelier in a confirmed text than in any text, ...
LEAST_LIFT = 3.0
#: ... and exceed its expected number of confirmed texts by this many standard deviations.
LEAST_DEVIATIONS = 4.0


class ToxicityModel(NamedTuple):
    """Sorted stem hashes with their weights."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float


def stems_of(texts, alphabet, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Stem features of each text of a group, as ``(row, hash)``; with ``known``, as places in it."""
    if known is not None:
        roots = np.unique([known - times for times in TIMES])
    rows, stems, shorter = [], [], 0
    for length in STEMS:
        words = words_of(texts, alphabet, length)
        use = words.end - words.start > shorter
        shorter = length
        if known is not None:
            use &= _found(roots, words.hash.view(np.int64))[0]
        row, stem = words.row[use], words.hash.view(np.int64)[use]
        order = np.lexsort((stem, row))
        row, stem = row[order], stem[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (stem[1:] != stem[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(row)))
        for times in TIMES:
            rows.append(row[first[count >= times]])
            stems.append(stem[first[count >= times]] + times)
    row, stem = np.concatenate(rows), np.concatenate(stems)
    if known is not None:
        found, place = _found(known, stem)
        row, stem = row[found], place[found]
    order = np.argsort(row, kind="stable")
    return row[order], stem[order]


def _found(known: np.ndarray, stem: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stems are in the sorted ``known``, and where."""
    if not len(known):
        return np.zeros(len(stem), bool), np.zeros(len(stem), np.int64)
    place = np.minimum(np.searchsorted(known, stem), len(known) - 1)
    return known[place] == stem, place


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a group each stem occurs."""
    alphabet = letter_words()
    for batch in batches:
        for texts in text_groups(batch.column(0)):
            stem, n = np.unique(stems_of(texts, alphabet)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(stem), pa.array(n.astype(np.int64))], names=["stem", "n"])


def _known_stems(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = letter_words()
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                row, place = stems_of(texts, alphabet, known)
                ends = np.r_[0, np.cumsum(np.bincount(row, minlength=len(texts.offsets) - 1))].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([lists], names=["stems"])

    return run


def telling_stems(positive: DataFrame, unlabelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the features that stand out in ``positive`` texts; both hold ``text``."""
    p, u = positive.count(), unlabelled.count()
    if not p or not u:
        return np.zeros(0, np.int64)
    count = lambda side: side.select("text").mapInArrow(_count_texts, "stem long, n long")
    both = count(positive).withColumn("toxic", F.lit(1)).unionAll(count(unlabelled).withColumn("toxic", F.lit(0)))
    both = both.groupBy("stem").agg(F.sum(F.col("n") * F.col("toxic")).alias("x"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("y"))
    usual = (F.col("x") + F.col("y")) * (p / (p + u))
    often = F.col("x") * u >= F.col("y") * (LEAST_LIFT * p)
    kept = both.where(often & (F.col("x") - usual >= LEAST_DEVIATIONS * F.sqrt(usual + 1)))
    return np.sort(kept.select("stem").toPandas()["stem"].to_numpy(np.int64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(
    stems: np.ndarray, positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 300, penalty: float = 1e-4
) -> ToxicityModel:
    """Minimise the non-negative PU risk of a logistic model by proximal gradient steps.

    Texts are lists of places in ``stems``. The risk is
    ``prior * E+[loss(+)] + max(0, Eu[loss(-)] - prior * E+[loss(-)])``. While
    the bracket is negative the step goes the other way, out of the overfitted region.
    """
    bias = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled or not len(stems):
        return ToxicityModel(stems[:0], np.zeros(0), bias)
    texts = positive + unlabelled
    p, n = len(positive), len(texts)
    row, stem = np.repeat(np.arange(n), [len(t) for t in texts]), np.concatenate(texts)
    w, look, speed = np.zeros(len(stems)), np.zeros(len(stems)), 1.0
    # Rare stems get larger steps: each is scaled by how often its feature is set.
    often = np.bincount(stem, np.where(row < p, prior / p, 1 / (n - p)), minlength=len(stems))
    step = 0.5 / (np.sqrt(often * often.max()) + 1e-3)
    for _ in range(rounds):
        score = _sigmoid(np.bincount(row, look[stem], minlength=n) + bias)
        loss = -np.log(np.maximum(1 - score, 1e-12))
        toward = np.empty(n)
        if loss[p:].mean() - prior * loss[:p].mean() >= 0:
            toward[:p] = prior * (score[:p] - 1) / p - prior * score[:p] / p
            toward[p:] = score[p:] / (n - p)
        else:
            toward[:p] = prior * score[:p] / p
            toward[p:] = -score[p:] / (n - p)
        moved = look - step * np.bincount(stem, toward[row], minlength=len(stems))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        if (look - moved) @ (moved - w) > 0:  # overshot: start gathering speed anew
            speed = 1.0
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        look = moved + (speed - 1) / faster * (moved - w)
        w, speed = moved, faster
        bias -= toward.sum()
    return ToxicityModel(stems, w, bias)


def _labelled(documents: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """One row per labelled document: its id and whether it is toxic. No text is read for this."""
    labels = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    labels = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    return stored(labels.join(documents.select(F.col(id_column).alias("id")), "id", "left_semi"), "toxicity-labels")


def train(
    documents: DataFrame,
    labels: DataFrame | None = None,
    positives: int = 4_000,
    unlabelled: int = 12_000,
    seed: int = 1,
    id_column: str = "doc_id",
) -> ToxicityModel:
    """Train on the texts of ``documents``, labelled toxic (1), clean (0) or not at all.

    ``labels`` holds ids and ``toxic``; where an id has several labels the largest counts.
    Without it, ``documents`` has a ``toxic`` column itself. Confirmed toxic texts are the
    positives; the unlabelled side is drawn from all texts and ignores their labels. Both are
    samples of about the given number of rows, drawn by a hash, and only their texts are
    gathered. The class prior is the share of toxic texts among the labelled ones. Without
    labels every text gets the same low score.
    """
    text = F.col("text").cast("string")
    part = lambda *of: F.pmod(F.xxhash64(*of, F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    sample = lambda rows, *of: rows.where(part(*of) < unlabelled / max(total, 1))
    if labels is None:
        rows = documents.select(text.alias("text"), F.col("toxic").cast("int").alias("toxic"))
        total, labelled, toxic = rows.agg(F.count("*"), F.count("toxic"), F.count_if(F.col("toxic") == 1)).first()
        positive = rows.where("toxic = 1").where(part("text") < positives / max(toxic, 1))
        drawn = sample(rows, "text")
    else:
        known = _labelled(documents, labels, id_column)
        total = documents.count()
        labelled, toxic = known.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
        chosen = known.where("toxic = 1").where(part("id") < positives / max(toxic, 1)).select("id")
        rows = documents.select(F.col(id_column).alias("id"), text.alias("text"))
        # About ``positives`` ids at most, however many documents there are.
        positive = rows.join(F.broadcast(chosen), "id", "left_semi")
        drawn = sample(rows, "id", "text")
    prior = min(max(toxic / max(labelled, 1), 0.001), 0.5)
    sides = positive.select("text", F.lit(True).alias("toxic")).unionAll(drawn.select("text", F.lit(False).alias("toxic")))
    sides = stored(sides, "toxicity-sample")
    positive, drawn = sides.where("toxic"), sides.where("not toxic")
    stems = telling_stems(positive, drawn)
    texts = [side.select("text").mapInArrow(_known_stems(stems), "stems array<int>").toPandas()["stems"] for side in (positive, drawn)]
    return fit(stems, *([np.asarray(text, np.int64) for text in side] for side in texts), prior)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = letter_words()
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                n = len(texts.offsets) - 1
                row, place = stems_of(texts, alphabet, model.stems)
                score = _sigmoid(np.bincount(row, model.weights[place], minlength=n) + model.bias)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(score), *(batch.column(i).slice(texts.first, n) for i in range(1, batch.num_columns))],
                    names=["score", *batch.schema.names[1:]],
                )

    return run


def toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every whole text from 0 to 1, higher when toxic is likelier.

    Returns ``score`` and the ``keep`` columns. Null and empty texts get the
    score of a text without any telling stem.
    """
    rows = documents.select(F.col(text_column).cast("string").alias("_text"), *keep)
    types = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(_score(model), "score double" + types)

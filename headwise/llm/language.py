"""Language identification by prediction by partial matching (PPM).

Every language gets a tree of byte contexts of up to three bytes. A byte that
the longest known context has seen costs its code length there; an unseen byte
pays the context's escape and is coded by the next shorter one. The language that
codes a text in the fewest bits wins.

Once training ends the counts are frozen, so a byte's exact code length depends
on the three bytes before it alone. The trees of all languages are laid out as one
table of contexts, and a text is scored by looking its bytes up in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.words import text_groups

ORDER = 3
UNKNOWN = "und"
_START = 0x0A  # each text is coded as if line ends stood before it
_SLICE = 1_000_000


def _fold() -> np.ndarray:
    """A-Z count as a-z."""
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A") : ord("Z") + 1] += 32
    return fold


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes with ``ORDER`` line ends before each text, and where each text's own bytes start."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    own = offsets[:-1] + ORDER * np.arange(1, n + 1)
    out = np.full(len(data) + ORDER * n, _START, np.uint8)
    folded = _fold()[data]
    # A-umlaut and its like: the second byte of 0xC3 0x80-0x9E is 32 below its lower case.
    after = np.flatnonzero(folded[:-1] == 0xC3) + 1 if len(folded) else np.zeros(0, np.int64)
    capital = after[(folded[after] >= 0x80) & (folded[after] <= 0x9E) & (folded[after] != 0x97)]
    folded[capital] += 32
    out[np.arange(len(data)) + np.repeat(own - offsets[:-1], sizes)] = folded
    return out, own


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every byte after each context of 0 to ``ORDER`` bytes, by language."""
    for batch in batches:
        table = batch.to_pandas()
        for lang, part in table.groupby("lang"):
            for texts in text_groups(pa.array(part["text"])):
                data, own = _padded(texts.data, texts.offsets)
                mine = np.ones(len(data), bool)
                for k in range(1, ORDER + 1):
                    mine[own - k] = False
                at = np.flatnonzero(mine)
                code = data[at].astype(np.int64)
                for order in range(ORDER + 1):
                    if order:
                        code = code | (data[at - order].astype(np.int64) << (8 * order))
                    found, count = np.unique(code, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found)), pa.array(np.full(len(found), order)), pa.array(found), pa.array(count)],
                        names=["lang", "order", "code", "n"],
                    )


class LanguageModel(NamedTuple):
    """Frozen trees: ``bits[context * symbols + symbol, language]`` is an exact code length."""

    languages: list[str]
    width: int
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray


def train(labelled: DataFrame, bytes_per_language: int = 4_000_000, least_count: int = 4, seed: int = 1) -> LanguageModel:
    """Count contexts over a sample of ``labelled`` (``text``, ``lang``).

    The sample holds about ``bytes_per_language`` bytes of each language, drawn by
    a hash of the text; smaller languages are used whole. Contexts of two or three bytes
    that all languages together saw fewer than ``least_count`` times are dropped, which bounds
    the model by the sample size. Rows without text or language are ignored.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"))
    share = sizes.select("lang", (F.lit(bytes_per_language * 1e6) / F.greatest("size", F.lit(1))).alias("share"))
    sample = rows.join(share, "lang").where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < F.col("share"))
    counts = sample.select("text", "lang").mapInArrow(_count_contexts, "lang string, order long, code long, n long")
    counts = counts.groupBy("lang", "order", "code").agg(F.sum("n").alias("n")).toPandas()
    return _frozen(counts, least_count)


def _frozen(counts: pd.DataFrame, least_count: int) -> LanguageModel:
    languages = sorted(counts["lang"].unique())
    seen = np.sort(counts.loc[counts["order"] == 0, "code"].unique())
    width = len(seen) + 1  # the last symbol stands for bytes never seen
    symbol = np.full(256, len(seen), np.int64)
    symbol[seen] = np.arange(len(seen))
    lang = np.searchsorted(languages, counts["lang"]) if languages else np.zeros(0, np.int64)
    order, code, n = (counts[c].to_numpy(np.int64) for c in ("order", "code", "n"))
    last, before = symbol[code & 255], code >> 8

    # Number the contexts; every context's shorter suffix is kept as well.
    known = [np.zeros(1, np.int64)]
    for k in range(1, ORDER + 1):
        found, place = np.unique(before[order == k], return_inverse=True)
        enough = np.bincount(place, n[order == k], minlength=len(found)) >= (least_count if k > 1 else 1)
        if k > 1:
            enough &= np.isin(found & ((1 << (8 * (k - 1))) - 1), known[k - 1])
        known.append(found[enough])
    first = np.cumsum([0] + [len(k) for k in known])
    bits = np.zeros((first[-1], width, max(len(languages), 1)), np.float32)
    context = np.zeros((width, width, width), np.int32)
    shorter = np.full((1, width, bits.shape[2]), np.log2(256), np.float32)
    for k in range(ORDER + 1):
        mine = order == k
        if k:
            suffix = known[k] & ((1 << (8 * (k - 1))) - 1)
            base = bits[first[k - 1] + np.searchsorted(known[k - 1], suffix)]
        else:
            base = shorter
        kept = np.flatnonzero(mine)
        if not len(known[k]) or not len(kept):
            bits[first[k] : first[k + 1]] = base
            continue
        at = np.minimum(np.searchsorted(known[k], before[kept]), len(known[k]) - 1)
        right = known[k][at] == before[kept]
        kept, at = kept[right], at[right]
        total = np.zeros((len(known[k]), bits.shape[2]))
        kinds = np.zeros_like(total)
        np.add.at(total, (at, lang[kept]), n[kept])
        np.add.at(kinds, (at, lang[kept]), 1)
        escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0)
        level = base + escape[:, None, :]
        level[at, last[kept], lang[kept]] = np.log2((total + kinds)[at, lang[kept]]) - np.log2(n[kept])
        bits[first[k] : first[k + 1]] = level
        if k:  # longer contexts overwrite the entries of their suffix
            a, b, c = (symbol[(known[k] >> (8 * i)) & 255] for i in range(3))
            places = first[k] + np.arange(len(known[k]))
            if k == 1:
                context[:, :, a] = places
            elif k == 2:
                context[:, b, a] = places
            else:
                context[c, b, a] = places
    return LanguageModel(languages, width, symbol, context.reshape(-1), bits.reshape(-1, bits.shape[2]))


def code_lengths(texts, model: LanguageModel) -> np.ndarray:
    """Bits that each language needs for each text of a group."""
    n = len(texts.offsets) - 1
    total = np.zeros((n, model.bits.shape[1]))
    data, own = _padded(texts.data, texts.offsets)
    end = own + np.diff(texts.offsets)
    width = model.width
    symbols = model.symbol[data]
    for low in range(ORDER, len(data), _SLICE):
        high = min(low + _SLICE, len(data))
        s = symbols[low - ORDER : high]
        state = model.context[(s[:-3] * width + s[1:-2]) * width + s[2:-1]]
        bits = model.bits[state.astype(np.int64) * width + s[3:]]
        sums = np.zeros((len(bits) + 1, bits.shape[1]))
        np.cumsum(bits, axis=0, out=sums[1:])
        total += sums[np.clip(end, low, high) - low] - sums[np.clip(own, low, high) - low]
    return total


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                n = len(texts.offsets) - 1
                bits = code_lengths(texts, model)
                best = bits.argmin(1)
                least = bits[np.arange(n), best]
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                rate = least / np.maximum(np.diff(texts.offsets), 1)
                lettered = batch.column(1).slice(texts.first, n).to_numpy(zero_copy_only=False).astype(bool)
                lettered &= len(model.languages) > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names[np.where(lettered, best, len(model.languages))], pa.string()),
                        pa.array(np.where(lettered, score, 0.0)),
                        pa.array(np.where(lettered, rate, 0.0)),
                        *(batch.column(i).slice(texts.first, n) for i in range(2, batch.num_columns)),
                    ],
                    names=["lang_pred", "score", "bits_per_byte", *batch.schema.names[2:]],
                )

    return run


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``lang_pred``, ``score`` (the winner's share of probability among
    the learned languages), ``bits_per_byte`` (its code length) and the ``keep``
    columns. Text that is null or has no letter gets ``und`` with score 0, and so does
    everything when no language was learned. Ties go to the first language by name.
    """
    text = F.col(text_column).cast("string")
    lettered = F.coalesce(text.rlike("\\p{L}"), F.lit(False))
    rows = documents.select(text.alias("_text"), lettered.alias("_lettered"), *keep)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    schema = "lang_pred string, score double, bits_per_byte double" + (", " + types if types else "")
    return rows.mapInArrow(_predict(model), schema)

"""Ranked search by words, on a K2-treap over the grid of terms and documents.

A point of the grid is a term in a document, and its value the impact: what the term adds to
the document's score. The grid is split into four quarters again and again, down to
single points. Only cells that hold a point are kept, each with a mask of its filled quarters
and the largest impact in it. Cells of one level lie in order, so a quarter is found by
counting bits of the mask.

A search follows the rows of all its terms down at once, for ranges of documents. The
largest impacts of the terms in a range add up to a bound on every score in it. The most
promising ranges are split first. Those whose bound can't reach the best scores found so far
are never opened.

Every task builds treaps over its own documents and answers all searches on them. The best
results of all tasks are then ranked together. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwise.llm.scratch import stored
from headwise.llm.words import plain_words, text_groups, words_of

#: Searches go in blocks of about this many terms, which bounds what tasks share.
BLOCK_TERMS = 1_000_000
#: Points in one treap, which bounds a task's memory.
TREAP_POINTS = 2_000_000
#: Ranges opened in one step.
WAVE = 256
_BITS = np.array([bin(i).count("1") for i in range(16)], np.int64)


class Treap(NamedTuple):
    """Cells of all levels in a row, root first: largest impact, mask of filled quarters, place of the first one."""

    largest: np.ndarray
    mask: np.ndarray
    first: np.ndarray
    height: int
    stretch: int


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before every bit of numbers below 2**31."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


def build(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, row_count: int, column_count: int) -> Treap:
    """A treap over distinct points. Few rows are spread out, so that small cells hold one row each."""
    wide, high = max(1, (column_count - 1).bit_length()), max(1, (row_count - 1).bit_length())
    height, stretch = max(wide, high), max(0, wide - high)
    key = (_spread(rows.astype(np.int64) << stretch) << 1) | _spread(columns)
    order = np.argsort(key)
    key, largest = key[order], impacts[order]
    levels = [(largest, np.zeros(len(key), np.int64), np.zeros(len(key), np.int64))]
    for _ in range(height):
        parent = key >> 2
        first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
        mask = np.bitwise_or.reduceat(1 << (key & 3), first)
        largest = np.maximum.reduceat(largest, first)
        levels.append((largest, mask, first))
        key = parent[first]
    levels.reverse()
    begin = np.cumsum([0] + [len(level[0]) for level in levels])
    first = np.concatenate([level[2] + begin[i + 1] for i, level in enumerate(levels)])
    return Treap(np.concatenate([level[0] for level in levels]), np.concatenate([level[1] for level in levels]), first, height, stretch)


def best(treap: Treap, rows: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` columns with the largest sum of impacts over ``rows``, smaller columns first on ties, from ``floor`` on.

    Returns the columns and their sums.
    """
    turn = (rows.astype(np.int64)[None, :] << treap.stretch >> np.arange(treap.height)[:, None]) & 1
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    cells = np.zeros((1, len(rows)), np.int64)
    bound, level, column = treap.largest[:1] * len(rows), np.array([treap.height]), np.zeros(1, np.int64)
    while len(bound):
        order = np.lexsort((column, -bound))
        now, later = order[:WAVE], order[WAVE:]
        parents, down = cells[now], level[now] - 1
        mask, first = treap.mask[parents], treap.first[parents]
        opened = []
        for half in (0, 1):
            quarter = 2 * turn[down] + half
            filled = (parents >= 0) & ((mask >> quarter) & 1 > 0)
            child = np.where(filled, first + _BITS[mask & ((1 << quarter) - 1)], -1)
            total = np.where(filled, treap.largest[child], 0).sum(1)
            opened.append((child, total, down, 2 * column[now] + half))
        child, total, down, place = (np.concatenate(parts) for parts in zip(*opened))
        point = (down == 0) & (total >= floor)
        found, scores = np.concatenate([found, place[point]]), np.concatenate([scores, total[point]])
        rank = np.lexsort((found, -scores))[:k]
        found, scores = found[rank], scores[rank]
        cells = np.concatenate([cells[later], child[down > 0]])
        bound, level = np.concatenate([bound[later], total[down > 0]]), np.concatenate([level[later], down[down > 0]])
        column = np.concatenate([column[later], place[down > 0]])
        keep = bound >= floor
        if len(found) == k:
            keep &= (bound > scores[-1]) | ((bound == scores[-1]) & (column << level < found[-1]))
        cells, bound, level, column = cells[keep], bound[keep], level[keep], column[keep]
    return found, scores


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = plain_words()
    for batch in batches:
        for texts in text_groups(batch.column(0)):
            words = words_of(texts, alphabet)
            item = batch.column(1).take(pa.array(words.row + texts.first))
            yield pa.RecordBatch.from_arrays([item, pa.array(words.hash.view(np.int64))], names=["item", "term"])


def _postings(shared):
    """For each document: how many terms it has, which of the searched terms, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, terms = plain_words(), shared.value
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                words, rows = words_of(texts, alphabet), len(texts.offsets) - 1
                term = words.hash.view(np.int64)
                at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                known = terms[at] == term
                point, count = np.unique(words.row[known] * len(terms) + at[known], return_counts=True)
                ends = np.searchsorted(point, np.arange(rows + 1) * len(terms)).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(texts.first, rows),
                        pa.array(np.bincount(words.row, minlength=rows)),
                        lists((point % len(terms)).astype(np.int32)),
                        lists(count),
                    ],
                    names=["id", "size", "terms", "counts"],
                )

    return run


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, item_terms, weights, documents, words = shared.value
        floor = np.ones(len(item_terms), np.int64)
        held, points = [], 0

        def answer() -> pa.RecordBatch:
            part = pa.Table.from_batches(held).combine_chunks()
            part = part.take(pc.sort_indices(part["id"]))
            terms, counts = part["terms"].combine_chunks(), part["counts"].combine_chunks()
            size = part["size"].to_numpy()
            column = np.repeat(np.arange(len(size)), pc.list_value_length(terms).to_numpy())
            term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            # Longer documents need more occurrences for the same impact.
            burden = 10 + 90 * size * documents // words
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * burden[column]))
            # Rows go by weight, so that terms in one cell have similar impacts.
            present = np.flatnonzero(np.bincount(term, minlength=len(weights)))
            present = present[np.argsort(weights[present], kind="stable")]
            row = np.full(len(weights), -1)
            row[present] = np.arange(len(present))
            out = []
            if len(term):
                treap = build(row[term], column, impact, len(present), len(size))
                for number, wanted in enumerate(item_terms):
                    wanted = row[wanted]
                    wanted = wanted[wanted >= 0]
                    if len(wanted):
                        found, scores = best(treap, wanted, k, floor[number])
                        if len(found) == k:
                            floor[number] = scores[-1]
                        out.append((np.full(len(found), number), found, scores))
            number, found, scores = (np.concatenate(c) for c in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
            ids = part["id"].combine_chunks().take(pa.array(found))
            return pa.RecordBatch.from_arrays([items.take(pa.array(number)), ids, pa.array(scores)], names=["item", "id", "score"])

        for batch in batches:
            # The parts of a batch are small, so a treap stays near its limit.
            for low in range(0, batch.num_rows, 1000):
                held.append(batch.slice(low, 1000))
                points += pc.sum(pc.list_value_length(held[-1].column(2))).as_py() or 0
                if points >= TREAP_POINTS:
                    yield answer()
                    held, points = [], 0
        if held:
            yield answer()

    return run


def search(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Rank all documents for every item by the terms they share.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A rare term
    weighs more, and repeats and long documents count less than in proportion. Returns the
    ``k`` best documents of each item with a score above 0: the item's id, ``rank`` from 1, the
    document's id and ``score``. Equal scores are ranked by id, missing ids last. Items with
    equal ids are searched as one. Null and empty texts have no terms, so they match nothing.
    Repeated documents are ranked like any others. Other columns aren't read.
    """
    spark = documents.sparkSession
    kind = lambda rows: rows.schema["id"].dataType.simpleString()
    items = items.select(F.col(text_column).cast("string").alias("text"), F.col(item_column).alias("id"))
    texts = documents.select(F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("id"))
    wanted = stored(items.mapInArrow(_item_terms, f"item {kind(items)}, term long").distinct(), "item-terms")
    blocks = max(1, math.ceil(wanted.count() / BLOCK_TERMS))
    found = None
    for block in range(blocks):
        here = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        part = _search_block(texts, here, k, f"item {kind(items)}, id {kind(texts)}, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _search_block(texts: DataFrame, wanted: DataFrame, k: int, schema: str) -> DataFrame:
    """The best documents of each task for a block of items, given as ``(item, term)``."""
    spark = texts.sparkSession
    pairs = wanted.toArrow()
    terms, term = np.unique(pairs["term"].to_numpy(), return_inverse=True)
    items = pairs["item"].combine_chunks().dictionary_encode("encode")
    if isinstance(items, pa.ChunkedArray):
        items = items.combine_chunks()
    order = np.argsort(items.indices.to_numpy(), kind="stable")
    ends = np.cumsum(np.bincount(items.indices.to_numpy(), minlength=len(items.dictionary)))[:-1]
    item_terms = np.split(term[order], ends) if len(term) else []
    if not len(terms):
        return spark.createDataFrame([], schema)

    shared = spark.sparkContext.broadcast(terms)
    kind = texts.schema["id"].dataType.simpleString()
    postings = texts.mapInArrow(_postings(shared), f"id {kind}, size long, terms array<int>, counts array<long>")
    postings = stored(postings.where("size > 0"), "postings")
    documents, words = postings.agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(len(terms), np.int64)
    frequency = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[frequency["term"].to_numpy()] = frequency["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holding.tolist()])
    shared = spark.sparkContext.broadcast((items.dictionary, item_terms, weights, documents, words))
    return postings.mapInArrow(_search(shared, k), schema)

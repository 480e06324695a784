"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

A piece of text starts as bytes. The tree's leaves hold the merge rank of every
adjacent pair, and each inner node the smaller of its children, the left one on
ties, so the root names the leftmost pair of lowest rank. Merging it
changes three leaves and the nodes above them. Encoding a piece of n bytes
takes n log n steps, also when a text has no white space at all.

Trees of many pieces are built side by side as numpy arrays and take their
merges in step. Texts repeat most of their pieces, so each task encodes a
piece once and looks it up from then on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's pre-tokenizer cuts text: contractions, words, numbers, other marks, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHE_PIECES = 1_000_000
_NONE = np.iinfo(np.int64).max
_CELLS = 1 << 21


class Vocabulary(NamedTuple):
    """Token bytes by id, special tokens, ids of single bytes, and merges as sorted pair keys."""

    tokens: list[bytes]
    special: dict[str, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray


def _byte_letters() -> dict[str, int]:
    """The printable stand-in for every byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids, letters = content["model"]["vocab"], _byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for text, number in ids.items():
        tokens[number] = bytes(letters[c] for c in text)
    for text, number in special.items():
        tokens[number] = text.encode()
    byte_ids = np.zeros(256, np.int64)
    for letter, byte in letters.items():
        byte_ids[byte] = ids[letter]
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(tokens, special, byte_ids, pairs[order], order.astype(np.int64), merged[order])


def _pair(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged id of token pairs; pairs that never merge rank last."""
    key = (left << 32) | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
    known = (vocabulary.pairs[at] == key) & (left >= 0) & (right >= 0)
    return np.where(known, vocabulary.ranks[at], _NONE), vocabulary.merged[at]


def _merge_all(vocabulary: Vocabulary, tokens: np.ndarray) -> np.ndarray:
    """Merge rows of token ids (padded with -1 to a power of two) until no pair can merge."""
    count, width = tokens.shape
    place = np.arange(width)
    after = np.broadcast_to(np.where(place + 1 < width, place + 1, -1), (count, width)).copy()
    after[np.roll(tokens, -1, axis=1) < 0] = -1
    before = np.broadcast_to(place - 1, (count, width)).copy()
    # Leaves hold rank and place in one number, so the smaller of two is also the leftmost.
    tree = np.full((count, 2 * width), _NONE)
    right = np.where(after >= 0, np.take_along_axis(tokens, np.maximum(after, 0), 1), -1)
    rank, _ = _pair(vocabulary, tokens, right)
    tree[:, width:] = np.where(rank < _NONE, rank * width + place, _NONE)
    level = width
    while level > 1:
        half = level // 2
        tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level = half
    rows = np.flatnonzero(tree[:, 1] < _NONE)
    while len(rows):
        left = tree[rows, 1] % width
        gone = after[rows, left]
        tokens[rows, left] = _pair(vocabulary, tokens[rows, left], tokens[rows, gone])[1]
        tokens[rows, gone] = -1
        following = after[rows, gone]
        after[rows, left] = following
        linked = following >= 0
        before[rows[linked], following[linked]] = left[linked]
        tree[rows, width + gone] = _NONE
        ahead = before[rows, left]
        for at, to in ((left, following), (ahead, left)):
            real = (at >= 0) & (to >= 0)
            rank, _ = _pair(vocabulary, np.where(real, tokens[rows, at], -1), np.where(real, tokens[rows, to], -1))
            leaf = np.where(rank < _NONE, rank * width + at, _NONE)
            present = at >= 0
            tree[rows[present], width + at[present]] = leaf[present]
        for changed in (left, gone, ahead):
            present = changed >= 0
            row, node = rows[present], (width + changed[present]) // 2
            while len(node) and node[0] >= 1:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                node = node // 2
        rows = rows[tree[rows, 1] < _NONE]
    return tokens


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> list[list[int]]:
    """Token ids of each piece. Pieces of like length share one set of trees."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    out: list[list[int]] = [[]] * len(pieces)
    for width in np.unique(widths):
        group = np.flatnonzero(widths == width)
        step = max(1, int(_CELLS // width // 4))
        for low in range(0, len(group), step):
            part = group[low : low + step]
            tokens = np.full((len(part), width), -1, np.int64)
            filled = np.arange(width) < sizes[part][:, None]
            tokens[filled] = vocabulary.byte_ids[np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)]
            tokens = _merge_all(vocabulary, tokens)
            kept = tokens >= 0
            ends = np.cumsum(kept.sum(1))
            flat = tokens[kept].tolist()
            start = 0
            for i, end in zip(part.tolist(), ends.tolist()):
                out[i] = flat[start:end]
                start = end
    return out


class Codec:
    """Encodes and decodes texts in one task, remembering up to ``CACHE_PIECES`` pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cut = regex.compile(PIECES).findall
        self.split = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split
        self.ids: dict[str, str] = {}
        self.bytes: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Cut a text; special tokens in it are pieces of their own."""
        special = self.vocabulary.special
        if not any(s in text for s in special):
            return self.cut(text)
        return [p for part in self.split(text) for p in ([part] if part in special else self.cut(part))]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen yet: their ids as text, and the bytes that those ids decode to."""
        if len(self.ids) > CACHE_PIECES:
            self.ids.clear()
            self.bytes.clear()
        special, tokens = self.vocabulary.special, self.vocabulary.tokens
        for piece in special.keys() & pieces:
            self.ids[piece], self.bytes[piece] = str(special[piece]), tokens[special[piece]]
        new = [p for p in pieces if p not in self.ids]
        for piece, ids in zip(new, encode_pieces(self.vocabulary, [p.encode() for p in new])):
            self.ids[piece] = ",".join(map(str, ids))
            self.bytes[piece] = b"".join([tokens[i] for i in ids])

    def encode(self, pieces: list[str]) -> str:
        return ",".join(map(self.ids.__getitem__, pieces))

    def decode(self, pieces: list[str]) -> str:
        return b"".join(map(self.bytes.__getitem__, pieces)).decode("utf-8", "replace")


def _encode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(Vocabulary(*vocabulary.value))
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                cut = [codec.pieces(text or "") for text in part.column(0).to_pylist()]
                codec.learn(set().union(*cut))
                ids = [codec.encode(pieces) for pieces in cut]
                count = [i.count(",") + 1 if i else 0 for i in ids]
                decoded = [codec.decode(pieces) for pieces in cut]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.string()), pa.array(count, pa.int64()), pa.array(decoded, pa.string()), *part.columns[1:]],
                    names=["ids", "n_tokens", "decoded", *batch.schema.names[1:]],
                )

    return run


def encode(documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``ids`` (decimal token ids joined by commas), ``n_tokens``,
    ``decoded`` and the ``keep`` columns. Null and empty texts have no tokens.
    Special tokens written out in a text become their own id.
    """
    spark: SparkSession = documents.sparkSession
    rows = documents.select(F.col(text_column).cast("string").alias("_text"), *keep)
    types = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    shared = spark.sparkContext.broadcast(tuple(vocabulary))
    return rows.mapInArrow(_encode(shared), "ids string, n_tokens long, decoded string" + types)


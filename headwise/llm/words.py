"""Words of whole texts as 64-bit hashes, computed on Arrow's own text buffers.

Spark hands a task its texts as one run of UTF-8 bytes with offsets. Hashing
every word of that run with a few numpy passes costs some nanoseconds a byte
and makes no Python string at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GROUP_BYTES = 4_000_000
PIECE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Bytes between words: space, and tab to carriage return.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))


class Alphabet(NamedTuple):
    """How bytes form words: ``value`` hashes a byte, ``gap`` marks bytes outside words."""

    value: np.ndarray
    gap: np.ndarray


def _alphabet(gaps) -> Alphabet:
    value = np.random.default_rng(20_240_611).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    gap = np.zeros(256, bool)
    gap[list(gaps)] = True
    value[gap] = 0
    return Alphabet(value, gap)


def spaced_words() -> Alphabet:
    """Words end at white space only; A-Z count as a-z."""
    return _alphabet(WHITE_SPACE)


def letter_words() -> Alphabet:
    """Words are runs of ASCII letters and non-ASCII characters; A-Z count as a-z."""
    return _alphabet(b for b in range(128) if not chr(b).isalpha())


def plain_words() -> Alphabet:
    """Words are runs of ASCII letters, ASCII digits and non-ASCII characters; A-Z count as a-z."""
    return _alphabet(b for b in range(128) if not chr(b).isalnum())


class Texts(NamedTuple):
    """Neighbouring rows of a batch: their bytes, and where each row's text starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[Texts]:
    """Split a text column into groups of whole rows of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, places, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words in text order: hash, row within the group, and byte range."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, value: np.ndarray, start: np.ndarray, end: np.ndarray, stem: int | None = None) -> np.ndarray:
    """Hash spans of ``data``, given in order and without overlaps; ``value`` hashes one element.

    With ``stem``, only that many elements from the start of each span are hashed.
    """
    hashes = np.empty(len(start), np.uint64)
    span = 0
    while span < len(start):  # pieces of whole spans keep the tables small
        low = start[span]
        stop = max(span + 1, int(np.searchsorted(end, low + PIECE_BYTES, "right")))
        high = end[stop - 1]
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(value[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = start[span:stop] - low, end[span:stop] - low
        if stem:
            e = np.minimum(e, s + stem)
        hashes[span:stop] = mix((sums[e] - sums[s]) * down[s])
        span = stop
    return hashes


def words_of(texts: Texts, alphabet: Alphabet, stem: int | None = None) -> Words:
    """Hash every word of a group. Equal words have equal hashes wherever they stand.

    With ``stem``, only that many bytes from the start of each word are hashed.
    """
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    gap = alphabet.gap[data]
    inside = ~gap
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, gap[:-1]
    start = np.flatnonzero(inside & (before | border[:-1]))
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, gap[1:]
    end = np.flatnonzero(inside & (after | border[1:])) + 1
    hashes = span_hashes(data, alphabet.value, start, end, stem)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(hashes, row, start, end)

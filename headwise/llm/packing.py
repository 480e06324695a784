"""Packing tokenized documents into sequences of a fixed window.

A document is its token ids and an end token. What is longer than the window is cut into
full windows and one rest, so all pieces fall into a histogram with one bin for each length.
Combinations of up to three lengths that fill a window exactly are enumerated, and
non-negative least squares finds how often to repeat each so that together they use up the
histogram. The repeats are rounded to what the histogram holds. Pieces left over are packed
greedily, longest first: each goes into the open sequence, and one that doesn't fit is cut
at its end. So at most the last sequence has any padding.

Only the histogram is solved centrally, and its size depends on the window alone. The plan
says which places among the pieces of one length go where. Pieces find their place by
counting, so a length that a third of all documents share is spread over many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwise.llm.scratch import stored
from headwise.llm.words import span_hashes

#: Characters whose class is the same in all recent versions of Unicode. Texts with others are left to the tokenizer.
SETTLED = r"[\x00-ԯ -⁯]*+"
#: Pieces that a Python worker remembers; each takes about 150 bytes.
CACHE_PIECES = 1_500_000
#: The solver stops once a round reduces the squared error by less than this share.
SETTLED_GAIN = 0.01
_ROWS = 512
_BUCKETS = 4096
LAST_SETTLED = 0x206F
LETTER, NUMBER, SPACE = 1, 2, 3


def piece_starts(code: np.ndarray, kind: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where byte-level BPE starts a new piece in texts that lie one after another.

    ``code`` and ``kind`` describe their characters, and texts lie between ``bounds``. The pieces are
    the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    n = len(code)
    opens = np.zeros(n + 4, bool)
    opens[bounds] = opens[n:] = True
    start = opens.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white space before other text stands apart, and a plain space joins what follows.
    after = 1 + np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~opens[1:n])
    start[after - 1] = True
    start[after] = code[after - 1] != ord(" ")
    # A contraction ends after its letters.
    mark = np.flatnonzero((code == ord("'")) & start[:n])
    mark = mark[~opens[mark + 1]]
    one = np.isin(code[mark + 1], [ord(c) for c in "stmd"])
    start[mark[one] + 1], start[mark[one] + 2] = False, True
    mark = mark[~one & ~opens[mark + 2]]
    pair = code[mark + 1].astype(np.int64) << 32 | code[mark + 2]
    mark = mark[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    start[mark + 1], start[mark + 3] = False, True
    return np.flatnonzero(start[:n])


class Tokens:
    """Token ids of texts. Pieces of text repeat, so each is tokenized once.

    Pieces are cut and told apart by 64-bit hashes in numpy; only new ones become strings.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.settled = regex.compile(SETTLED).fullmatch
        letters = [chr(c) for c in range(LAST_SETTLED + 1)]
        self.kind = np.zeros(len(letters), np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
            self.kind[[regex.match(pattern, c) is not None for c in letters]] = kind
        self.value = np.random.default_rng(len(letters)).integers(1, 2**63, len(letters), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.forget()

    def forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids, self.first, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, hashes: list[int], pieces: list[str]) -> None:
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        size = np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
        self.number.update(zip(hashes, range(len(self.number), len(self.number) + len(pieces))))

    def numbers(self, text: str, code: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The number under which each piece's ids are kept; new pieces are tokenized first."""
        end = np.append(start[1:], len(code))
        pieces = pa.array(span_hashes(code, self.value, start, end)).dictionary_encode()
        index, hashes = pieces.indices.to_numpy(), pieces.dictionary.to_numpy().tolist()
        number = np.fromiter(map(self.number.get, hashes, repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(number < 0)
        if len(new):
            example = np.empty(len(hashes), np.int64)
            example[index] = np.arange(len(index))
            number[new] = len(self.number) + np.arange(len(new))
            self.learn([hashes[i] for i in new], [text[a:b] for a, b in zip(start[example[new]].tolist(), end[example[new]].tolist())])
        return number[index]

    def of(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.number) > CACHE_PIECES:
            self.forget()
        odd = [i for i, t in enumerate(texts) if not (t.isascii() or self.settled(t)) or any(s in t for s in self.special)]
        plain = list(texts)
        for i in odd:
            plain[i] = ""
        text = "".join(plain)
        bounds = np.cumsum([0, *map(len, plain)])
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        start = piece_starts(code, self.kind[code], bounds)
        piece = self.numbers(text, code, start)
        size = self.size[piece]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.first[piece] - ends[:-1], size) + np.arange(ends[-1])]
        out = np.split(ids, ends[np.searchsorted(start, bounds[1:-1])])
        for i in odd:
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=1)
def shared_tokens(vocabulary: str) -> Tokens:
    """The tokenizer of a Python worker, which keeps its pieces from one task to the next."""
    return Tokens(vocabulary)


def _cut(vocabulary, window: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared_tokens(vocabulary.value)
        close = np.array([end], np.uint32)
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                part = batch.slice(low, _ROWS)
                ids = tokens.of([text or "" for text in part.column(0).to_pylist()])
                size = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
                pieces = -(-size // window)
                row = np.repeat(np.arange(len(ids)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, size[row] - start)
                places = np.concatenate([[0], 4 * np.cumsum(length)])
                data = pa.py_buffer(np.concatenate([part for text in ids for part in (text, close)]).astype("<u4"))
                cut = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(places), data])
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).take(pa.array(row)), pa.array(start), pa.array(length), pa.array(size[row]), cut.cast(pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "ids"],
                )

    return run


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill the window exactly with one, two or three of the ``lengths``, as ascending rows; 0 is unused."""
    present = np.zeros(window + 1, bool)
    present[lengths] = present[0] = True
    small, middle = np.meshgrid(np.flatnonzero(present), np.flatnonzero(present), indexing="ij")
    large = window - small - middle
    fits = (small <= middle) & (middle <= large)
    fits[fits] = present[large[fits]]
    return np.stack([small[fits], middle[fits], large[fits]], axis=1)


def repeats(ways: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to repeat each way, by non-negative least squares on the histogram.

    An active-set method: ways that would reduce the error most join the solution, those
    that turn negative leave it. Each round adds several that share no length.
    """
    times, active = np.zeros(len(ways)), np.zeros(len(ways), bool)
    left, error = histogram.astype(float), np.inf
    for _ in range(rounds):
        gain = np.where(active, 0.0, left[ways].sum(1))
        order = np.argsort(-gain, kind="stable")[:2000]
        taken, added = np.zeros(len(histogram), bool), []
        for way in order[gain[order] > 1e-6 * histogram.max()]:
            lengths = ways[way][ways[way] > 0]
            if not taken[lengths].any():
                taken[lengths] = True
                added.append(way)
        if not added:
            break
        active[added] = True
        while active.any():
            chosen = np.flatnonzero(active)
            matrix = np.zeros((len(histogram), len(chosen)))
            np.add.at(matrix, (ways[chosen].T, np.arange(len(chosen))), 1.0)
            matrix[0] = 0
            square = matrix.T @ matrix
            square[np.diag_indices_from(square)] += 1e-9
            wanted = np.linalg.solve(square, matrix.T @ histogram)
            if (wanted > 0).all():
                break
            active[chosen[wanted <= 0]] = False
        if not active.any():
            break
        left = histogram - matrix @ wanted
        if left @ left >= (1 - SETTLED_GAIN) * error:
            break
        error = left @ left
        times[:] = 0
        times[chosen] = wanted
    return times


class Run(NamedTuple):
    """Places ``first`` to ``last`` (exclusive) among the pieces of one length: the first starts at ``start``, each next ``step`` further."""

    length: int
    first: int
    last: int
    start: int
    step: int


def plan(histogram: np.ndarray, window: int) -> list[Run]:
    """Where every piece of a histogram goes, on a line that is one sequence after another."""
    left = histogram.astype(np.int64)
    runs, sequence = [], 0
    ways = combinations(np.flatnonzero(left), window)
    times = repeats(ways, left) if len(ways) else np.zeros(0)
    for way in np.argsort(-times, kind="stable")[: np.count_nonzero(times)]:
        lengths = ways[way][ways[way] > 0][::-1]
        count = min([round(times[way]), *(left[n] // (lengths == n).sum() for n in lengths)])
        offset = 0
        for length in lengths if count > 0 else ():
            first = int(histogram[length] - left[length])
            runs.append(Run(int(length), first, first + int(count), sequence * window + offset, window))
            left[length] -= count
            offset += int(length)
        sequence += max(0, int(count))
    line = sequence * window
    for length in np.flatnonzero(left)[::-1]:
        runs.append(Run(int(length), int(histogram[length] - left[length]), int(histogram[length]), line, int(length)))
        line += int(left[length] * length)
    return runs


def pack(
    documents: DataFrame,
    vocabulary: str,
    window: int = 1024,
    end: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every whole text and place all its tokens in sequences of ``window`` tokens.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in the JSON format of the
    tokenizers library; ``end`` is the id that closes a document. Returns one row per piece:
    the document's id, ``start`` and ``length`` in its tokens, ``doc_tokens``, ``ids`` (unsigned
    32-bit, little-endian), ``sequence_id`` and ``offset``. A null or empty text is its end token
    alone. Repeated rows and ids are packed like any others, and columns other than
    the id and text aren't read. An empty table gives no pieces.
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("id"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(_cut(shared, window, end), f"id {kind}, start long, length long, doc_tokens long, ids binary")
    order = F.xxhash64("id", "start", "ids")
    pieces = stored(pieces.withColumn("bucket", F.pmod(order, F.lit(_BUCKETS)).cast("int")), "pieces")
    full, rest = pieces.where(F.col("length") == window), pieces.where(F.col("length") < window)

    # One count for each length and bucket gives both the histogram and the place where a bucket starts.
    counts = stored(rest.groupBy("length", "bucket").count(), "piece-counts")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy(order, "id", "start")
    place = F.col("before") + F.row_number().over(within) - 1
    placed = rest.join(starts, ["length", "bucket"]).withColumn("place", place)

    # At most a few runs for each length of the window, whatever the size of the table.
    runs = spark.createDataFrame(plan(histogram, window), "run_length long, first long, last long, line long, step long")
    here = (F.col("length") == F.col("run_length")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("last"))
    at = F.col("line") + (F.col("place") - F.col("first")) * F.col("step")
    placed = placed.join(F.broadcast(runs), here).withColumn("at", at)

    # Full windows are sequences of their own, after all others.
    sequences = -(-int(histogram @ np.arange(window + 1)) // window)
    full = full.withColumn("at", (F.monotonically_increasing_id() + sequences) * window)

    columns = ["id", "start", "length", "doc_tokens", "ids", "at"]
    room = F.lit(window) - F.col("at") % window
    part = lambda skip, length: F.struct(skip.cast("long").alias("skip"), length.cast("long").alias("part"))
    parts = F.when(F.col("length") <= room, F.array(part(F.lit(0), F.col("length")))).otherwise(
        F.array(part(F.lit(0), room), part(room, F.col("length") - room))
    )
    return full.select(columns).unionAll(placed.select(columns)).select("*", F.inline(parts)).select(
        F.col("id").alias(id_column),
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("part").alias("length"),
        "doc_tokens",
        F.expr("substring(ids, int(4 * skip + 1), int(4 * part))").alias("ids"),
        F.expr(f"(at + skip) div {window}").alias("sequence_id"),
        ((F.col("at") + F.col("skip")) % window).alias("offset"),
    )

"""Every token of every text lies in exactly one place of one sequence."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import regex
import tokenizers

from headwise.llm import bpe, packing
from headwise.llm.queries import packed_documents
from headwise.sources.tables import load_table


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(path: str, texts: list[str | None], end: int = 0) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def check(found: list, wanted: dict[int, list[int]], window: int) -> int:
    """Rebuild documents and sequences from the pieces; return the number of sequences."""
    documents: dict = {}
    sequences: dict = {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(wanted[r.doc_id])
        documents.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for number, ids in wanted.items():
        parts = sorted(documents[number])
        assert [s for s, _ in parts] == np.cumsum([0, *(len(i) for _, i in parts[:-1])]).tolist()
        assert [t for _, i in parts for t in i] == ids
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
        short += end < window
    assert short <= 1
    return len(sequences)


def test_odd_texts(spark, path, odd_texts):
    texts = [*odd_texts, "I'LL we'll ٣٤ ½ ꟎꟒ Ᲊ", "<|endoftext|> a  b\n\n  c \n", *["copy of a text"] * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 length", "'x' ids")
    for window in (1024, 16):
        found = packing.pack(rows, path, window=window).collect()
        check(found, dict(enumerate(token_ids(path, texts))), window)


def test_pieces_equal_the_pattern(path):
    # Made-up strings of the characters on which the pattern's rules turn.
    rng, characters = random.Random(5), [*"''", *"  streveldmll\n\t\r!1_S", "'ll", "'re", "a", "é", "я", "²", "٣", "\x1c", "\x85", "\xa0", "\u0300", "\xad"]
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 30))) for _ in range(5000)]
    with open(path, encoding="utf-8") as file:
        tokens = packing.Tokens(file.read())
    code = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    found = packing.piece_starts(code, tokens.kind[code], np.cumsum([0, *map(len, texts)]))
    pieces = [p for t in texts for p in regex.findall(bpe.PIECES, t)]
    assert found.tolist() == np.cumsum([0, *map(len, pieces)])[:-1].tolist()
    assert [i.tolist() + [0] for i in tokens.of(texts)] == token_ids(path, texts)


def test_tasks_of_a_worker_share_their_pieces(path):
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    packing.shared_tokens(vocabulary).of(["one two"])
    assert len(packing.shared_tokens("".join([vocabulary, ""])).number) >= 2


def test_documents_table(spark, path, folder):
    docs = dict(map(tuple, load_table(spark, folder, "documents").select("doc_id", "text").collect()))
    wanted = dict(zip(docs, token_ids(path, list(docs.values()))))
    found = packing.pack(load_table(spark, folder, "documents"), path).collect()
    sequences = check(found, wanted, 1024)
    assert sequences == -(-sum(map(len, wanted.values())) // 1024)
    digests = packed_documents(spark, folder)
    assert digests.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert sorted(tuple(r) for r in digests.collect()) == sorted(
        (r.doc_id, r.start, r.length, zlib.crc32(r.ids), r.doc_tokens, r.sequence_id, r.offset) for r in found
    )


def test_repeated_and_missing_ids(spark, path):
    rows = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, "one two"), (3, None)], "doc_id long, text string")
    found = packing.pack(rows, path, window=4).collect()
    ids = token_ids(path, ["one two"])[0]
    assert sum(r.length for r in found) == 3 * len(ids) + 1
    assert len({(r.sequence_id, r.offset) for r in found}) == len(found)


def test_empty_table(spark, path):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_plan_uses_up_the_histogram_with_few_cuts():
    rng = random.Random(4)
    histogram = np.zeros(129, np.int64)
    for _ in range(20_000):
        histogram[min(128, 1 + int(rng.expovariate(1 / 50)))] += 1
    runs = packing.plan(histogram, 128)
    for length in np.flatnonzero(histogram):
        places = sorted((r.first, r.last) for r in runs if r.length == length)
        assert [a for a, _ in places] == [0, *(b for _, b in places[:-1])] and places[-1][1] == histogram[length]
    left_over = sum((r.last - r.first) * r.length for r in runs if r.step != 128)
    assert left_over < 0.3 * (histogram * np.arange(129)).sum()


def test_repeats_solve_least_squares():
    """With one way for each length, the solution is the histogram itself; an impossible way stays at zero."""
    histogram = np.array([0, 0, 8, 6, 5, 0, 0])
    ways = packing.combinations(np.flatnonzero(histogram), 6)
    assert sorted(map(tuple, ways.tolist())) == [(0, 2, 4), (0, 3, 3), (2, 2, 2)]
    times = dict(zip(map(tuple, ways.tolist()), packing.repeats(ways, histogram).round(6)))
    assert times == {(0, 2, 4): 5.0, (0, 3, 3): 3.0, (2, 2, 2): 1.0}

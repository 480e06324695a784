"""Token ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import os

import pytest
import tokenizers

from headwise.llm import bpe
from headwise.sources.tables import load_table


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(path: str, texts: list[str | None]) -> list[tuple]:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(",".join(map(str, ids)), len(ids), tokenizer.decode(ids, skip_special_tokens=False)) for ids in found]


def test_odd_texts(spark, path, odd_texts):
    texts = [*odd_texts, "a  b   c \n\n d ", "I'LL we'll 12345 ٣٤ ½", "é ​﻿ ", "<|endoftext|><|endoftext|>", "\r\n\r\n  x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' ids", "1 n_tokens")
    found = sorted(bpe.encode(rows, bpe.load_vocabulary(path), keep=("doc_id",)).select("doc_id", "ids", "n_tokens", "decoded").collect())
    assert [tuple(r)[1:] for r in found] == expected(path, texts)


def test_every_document(spark, path, folder):
    docs = load_table(spark, folder, "documents")
    rows = sorted(map(tuple, docs.select("doc_id", "text").collect()))
    found = sorted(bpe.encode(docs, bpe.load_vocabulary(path), keep=("doc_id",)).select("doc_id", "ids", "n_tokens", "decoded").collect())
    assert [tuple(r)[1:] for r in found] == expected(path, [t for _, t in rows])


def test_empty_table(spark, path):
    rows = spark.createDataFrame([], "text string")
    assert bpe.encode(rows, bpe.load_vocabulary(path)).collect() == []

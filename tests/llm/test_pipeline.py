"""The corpus pipeline from documents to tokens, stage by stage."""

from __future__ import annotations

import corpus_pipeline
import pytest

from headwise.llm.scratch import stored
from headwise.sources.tables import load_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_filters_what_the_last_one_kept(spark, folder):
    docs = load_table(spark, folder, "documents")
    columns, kept = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        ids = {r[0] for r in docs.select("doc_id").collect()}
        assert ids and ids <= kept
        if name != "tokens":
            assert docs.columns == columns
        if name in ("toxicity", "language"):
            assert len(ids) >= 0.85 * len(kept)
        kept = ids
    assert docs.where("not lossless").count() == 0
    assert docs.where("n_tokens != size(tokens)").count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (2, "", "en", "web", 0), (None, "lone text", None, "web", 9)]])
def test_odd_documents(spark, folder, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
    assert docs.count() <= len(rows) * 3


def test_null_and_repeated_ids_keep_their_documents(spark, folder):
    """Made-up rows: which of them leave the near-copy and mixing stages, and with what text."""
    story = " ".join(f"word{i}" for i in range(40))
    other = "\n".join(f"line {i} of another text" for i in range(20))
    rows = [
        (None, story, None, "web", 1),
        (7, story, None, "web", 1),
        (7, story, None, "web", 1),
        (7, other, None, "web", 2),
        (None, "quite a different\n\ntext", None, "web", 3),
        (None, None, None, "web", None),
    ]
    stages = dict(corpus_pipeline.STAGES)
    docs = stored(spark.createDataFrame(rows, SCHEMA), "documents")
    kept = stored(stages["near_copies"](spark, docs, folder), "kept")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)
    mixed = [tuple(r) for r in stages["mixing"](spark, kept, folder).collect()]
    # One source alone has itself as its target: every document with words once, as it was.
    assert sorted(mixed, key=str) == sorted([rows[1], *rows[3:5]], key=str)

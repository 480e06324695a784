"""From raw documents to training tokens in five stages.

    from corpus_pipeline import run
    tokens = run(spark, "/data/tables")

Each stage takes the documents that the stage before it kept, as
``(spark, docs, folder)``, and is stored before the next one starts. All but the
last return the columns of ``documents``. Values may be null, ids may be missing or repeated,
and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm import bpe, jaccard, language, mixing, toxicity
from headwise.llm.queries import SOURCE_WEIGHTS, TOXIC_FROM
from headwise.llm.rows import KEY, with_row_keys
from headwise.llm.scratch import stored
from headwise.sources.tables import load_table

#: A text that costs its best language this many bits a byte is not written in any of them.
NO_LANGUAGE_BITS = 8.0


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The text beside the full row, so that results can't clash with a column of the documents."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model scores at 0.7 or more; those without text stay."""
    model = toxicity.train(docs, load_table(spark, folder, "labels"))
    return toxicity.toxicity(_whole_rows(docs), model, keep=("document",)).where(F.col("score") < TOXIC_FROM).select("document.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those that read as noise in every known language."""
    found = language.identify(_whole_rows(docs), language.train(docs), keep=("document",))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("bits_per_byte") < NO_LANGUAGE_BITS)
    return found.where(known).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five-word shingles, 0.8).

    Of equal rows one stays. Documents without words have no copies and all stay.
    """
    keyed = with_row_keys(docs)
    groups = jaccard.near_copy_groups(keyed, id_column=KEY, size=5, percent=80)
    copies = stored(groups.where(F.col(KEY) != F.col("component_id")).select(KEY), "copies")
    return keyed.join(copies, KEY, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target weights."""
    keyed = with_row_keys(docs)
    mixed = mixing.mix(keyed, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), id_column=KEY)
    copies = mixed.select(KEY, mixing.whole_copies("size", "taken").alias("copies")).where("copies > 0")
    copies = copies.select(KEY, F.explode(F.sequence(F.lit(1), "copies")))
    return keyed.join(copies.select(KEY), KEY).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document; ``lossless`` tells whether its tokens decode to the same text."""
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = bpe.encode(docs, vocabulary, keep=("doc_id", "source", "text"))
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", ",").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "source", "n_tokens", ids.alias("tokens"), lossless.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

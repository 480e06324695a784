"""Jobs that apply the training-data operators to the tables of a folder.

Each takes ``(spark, folder)`` and covers the whole table. Jobs that learn keep a
fixed share of the documents out of training, marked ``held_out``, so that their
results show how well they do on unseen text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm import bpe, chat, jaccard, language, language_model, lexical_search, mixing, neighbours, packing, toxicity, vector_copies, warc
from headwise.sources.tables import load_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOXIC_FROM = 0.7


def held_out(parts: int, part: int) -> Column:
    """One of ``parts`` hash shares of the documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with PPM trees, learned outside the held-out quarter."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    model = language.train(documents.where("not held_out"))
    out = language.identify(documents, model, keep=("doc_id", "held_out"))
    return out.select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources at weights 5, 2, 1 in turn, with at most three passes over any of them."""
    documents = load_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to a web archive with equal payloads stored once, and list the records read back."""
    records = warc.archive_pages(load_table(spark, folder, "pages"))
    return records.select(
        warc.page_of("record").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        warc.page_of("refers_to").alias("refers_to"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 90 % of their three-word shingles."""
    return jaccard.near_copy_groups(load_table(spark, folder, "documents"), size=3, percent=90)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model learned outside a held-out seventh."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text", held_out(7, 2).alias("held_out"))
    model, words = language_model.train(documents.where("not held_out"))
    return language_model.score(documents, model, words, keep=("doc_id", "held_out"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of equal label with a cosine of at least 0.93, and keep one of each group."""
    return vector_copies.vector_copies(load_table(spark, folder, "embeddings"), cosine=0.93)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the turn order of every conversation at least cost and render it for training."""
    return chat.format_chats(load_table(spark, folder, "conversations"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with labels learned outside a held-out third."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text", held_out(3, 1).alias("held_out"))
    model = toxicity.train(documents.where("not held_out"), load_table(spark, folder, "labels"))
    out = toxicity.toxicity(documents, model, keep=("doc_id", "held_out"))
    return out.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE tokens and decode them again, with a digest of both."""
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = bpe.encode(load_table(spark, folder, "documents"), vocabulary, keep=("doc_id",))
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256)
    return out.select("doc_id", "n_tokens", digest("ids").alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth one."""
    table = load_table(spark, folder, "embeddings")
    return neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, tokenized and closed with token 0, into sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = packing.pack(load_table(spark, folder, "documents"), vocabulary, window=1024)
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    items = load_table(spark, folder, "benchmark")
    return lexical_search.search(load_table(spark, folder, "documents"), items, k=10)

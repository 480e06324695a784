"""Mixing sources to target weights by capped water-filling.

Every source is filled in proportion to its weight. A source that would need more
than ``epochs`` passes over its words is clamped there, and its excess is shared
among the others by weight, until no source is above its limit.

A source's target is then met with whole and fractional repetitions: each document
is taken as often as the target holds the source in full, and a seeded hash order
decides which documents are taken once more. The last of them is taken in part, so the
words taken match the target to one word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwise.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 4096


def word_count(text: str | Column) -> Column:
    """Words between white space; null has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(documents: DataFrame, weights: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn: ``(source, weight)``.

    Sources are numbered where they lie after a range sort; only the number of
    sources in each partition is counted centrally.
    """
    sources = documents.select(F.col(source_column).cast("string").alias("source")).distinct()
    sources = sources.orderBy(F.col("source").asc_nulls_last()).select("source", F.monotonically_increasing_id().alias("at"))
    sources = stored(sources, "source-order")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted(sources.groupBy(part.alias("part")).count().collect())
    offset, before = F.lit(0).cast("long"), 0
    for number, count in counts:
        offset = F.when(part == number, F.lit(before)).otherwise(offset)
        before += count
    place = F.pmod(offset + within, F.lit(len(weights))).cast("int")
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double").alias("weight"))


def water_fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Share ``total`` words among ``sources`` (``source_size``, ``weight``) as ``target``.

    Each round clamps every source that its share would push above ``epochs``
    times its size. Only the sums over the open sources come to the driver. If
    all sources are clamped, or none has weight, what is left stays unshared.
    """
    limit = F.col("source_size") * F.lit(float(epochs))
    level, clamped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level) if clamped >= 0 else F.lit(False)
        used, weight, count = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count_if(full),
        ).first()
        if count == clamped or weight <= 0:
            break
        level, clamped = max(total - used, 0.0) / weight, count
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)) if weight > 0 else limit)


def mix(
    documents: DataFrame,
    weights: DataFrame,
    epochs: float = 3.0,
    share: float = 1.0,
    seed: int = 1,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Decide how many words of each document a mixture takes.

    ``weights`` holds ``source`` and ``weight``; a source without a row weighs
    nothing. The mixture holds ``share`` times the words of all documents, or less
    where ``epochs`` passes over the weighted sources hold less. Returns one row
    per document: its id, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``taken`` words, repeats counted. Null is a source of its own.
    Documents without words are never taken. A rerun with the same seed takes the same words.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.col(source_column))
    sized = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        word_count(text_column).alias("size"),
        order.alias("order"),
        F.pmod(F.shiftright(order, 20), F.lit(_BUCKETS)).cast("int").alias("bucket"),
    )
    sized = stored(sized, "document-sizes")

    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = weights.select(F.col("source").alias("w_source"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("w_source")), "left")
    sources = stored(sources.select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    plan = water_fill(sources, total * share, epochs)
    # Whole repetitions of the source, and the words still missing after them.
    size, rounded = F.col("source_size"), F.round("target").cast("long")
    plan = plan.withColumn("whole", F.when(size > 0, F.floor(rounded / size)).otherwise(0).cast("long"))
    plan = stored(plan.withColumn("missing", rounded - F.col("whole") * size), "mix-plan").drop("weight")

    # The bucket in which the missing words run out, and what is missing when it starts.
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    edge = buckets.withColumn("through", running).withColumnRenamed("source", "b_source")
    edge = edge.join(plan, F.col("source").eqNullSafe(F.col("b_source")))
    before = F.col("through") - F.col("words")
    edge = edge.where((before <= F.col("missing")) & (F.col("through") > F.col("missing")))
    edge = edge.select("source", F.col("bucket").alias("edge"), (F.col("missing") - before).alias("room"))
    edge = edge.withColumnRenamed("source", "e_source")
    plan = plan.join(edge, F.col("source").eqNullSafe(F.col("e_source")), "left").drop("e_source")
    plan = stored(plan.withColumnRenamed("source", "p_source"), "mix-edges")

    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("p_source"))).drop("p_source")
    at_edge = F.coalesce(F.col("bucket") == F.col("edge"), F.lit(False))
    outside = rows.where(~at_edge).withColumn(
        "more", F.when(F.col("bucket") < F.col("edge"), F.col("size")).otherwise(0).cast("long")
    )
    in_order = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("size").over(in_order), F.lit(0))
    inside = rows.where(at_edge).withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("room") - taken)).cast("long"))
    rows = outside.unionByName(inside)
    return rows.select(
        F.col("id").alias(id_column),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + F.col("more")).alias("taken"),
    )


def whole_copies(size: str, taken: str) -> Column:
    """How often a mixture repeats a document if it takes whole texts only: the nearest whole number."""
    return F.when(F.col(size) > 0, F.round(F.col(taken) / F.col(size))).otherwise(0).cast("int")

"""Connected components of a graph kept in Spark from end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.scratch import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node that has an edge.

    ``edges`` holds two long columns. Returns ``(id, component)`` for every
    node except the smallest of its component. Alternates two star steps
    until the graph no longer changes: each node first hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. That takes
    about the logarithm of the longest path in rounds. Each step is a
    pre-aggregated minimum and a join, so no node's neighbours meet in memory.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    now = stored(now.distinct(), "components")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(smaller.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "components")

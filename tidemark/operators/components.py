"""Connected components of links that only Spark can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each linked vertex's component, as columns `id` and `component`.

    `links` holds undirected pairs in its first two columns, in any order and
    repeated at will; pairs with a null and links of a vertex to itself are
    ignored.  Rounds alternate two steps: every vertex hands its larger
    neighbours to the smallest one it knows, then its smaller ones.  That keeps
    components whole, never adds links, and roughly squares the reach of a
    round, so long chains settle in few.  Minima are pre-aggregated and joined
    back, so a vertex with very many links is never gathered in one task.  Each
    round's links are staged, which cuts the lineage; the loop ends when a
    round changes nothing.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns[:2])
    edges = stage(spark, links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                  .distinct(), "links")
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        edges = stage(spark, _to_smallest_below(_to_smallest_above(edges)), "links")
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)


def _to_smallest_above(edges: DataFrame) -> DataFrame:
    """Links every vertex's larger neighbours to the smallest of its neighbours and itself."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return (edges.select(F.col("low").alias("at"), F.col("high").alias("other"))
            .join(smallest.withColumnRenamed("high", "at"), "at", "left")
            .select(F.col("other").alias("high"), F.coalesce("smallest", "at").alias("low"))
            .unionByName(smallest.select("high", F.col("smallest").alias("low")))
            .distinct())


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Links every vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    lower = edges.join(smallest, "high").filter(F.col("low") != F.col("smallest"))
    return (lower.select(F.col("low").alias("high"), F.col("smallest").alias("low"))
            .unionByName(smallest.select("high", F.col("smallest").alias("low")))
            .distinct())


def _checksum(edges: DataFrame) -> tuple:
    """Tells two sets of links apart without bringing them to the driver."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())

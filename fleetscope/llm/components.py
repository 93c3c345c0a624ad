"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.tables import new_folder, written


def _nearest(edges: DataFrame, folder: str) -> DataFrame:
    """edges (u, v) with m, the smallest of u and its neighbours. Minima are
    taken before the shuffle and stored in `folder`, so that the join can split
    the links of a node with very many."""
    least = written(edges.groupBy("u").agg(F.min("v").alias("m")), folder)
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is the
    smallest id that can be reached.

    Alternates the large-star and small-star steps of Kiveris et al.: links
    move to ever smaller neighbours until each component is a star. Every
    round is stored, so its lineage stays short and survives lost executors.
    """
    folder = new_folder(links.sparkSession, "components")
    edges = written(links.filter("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{folder}/0")
    state, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        state, step = now, step + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both, f"{folder}/{step}-large").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _nearest(large.distinct(), f"{folder}/{step}-small")
        edges = written(
            small.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), f"{folder}/{step}")

"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def _settled(links: DataFrame) -> bool:
    """Whether each node with a smaller neighbour has no other link, so that every component is a star."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))))
    return ends.groupBy("node").agg(F.count("*").alias("n"), F.sum("up").alias("up")).where("up > 0 and n > 1").count() == 0


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component_id`` (its smallest reachable node) for every linked node.

    Alternates two steps until every component is a star: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours. Path lengths shrink geometrically and every
    node ends up linked to the smallest of its component alone. Nodes without links have no row.
    """
    links = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component_links")
    while not _settled(links):
        both = links.select(F.inline(F.array(
            F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(
            F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("low").alias("v")).distinct()
        links = stored(small, "component_links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(roots)

"""Pairs of IMDb and TMDB ids that nothing contradicts, and the catalog ids they fill."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.cleaning import imdb_strict, tmdb_key
from marquee.operators.merge import apply_patch
from marquee.session import bounded_broadcast, materialize


@dataclass
class Backfill:
    catalog: DataFrame    # the whole catalog with ``filled``: 'imdb', 'tmdb' or null
    conflicts: DataFrame  # pairs of which an id occurs with another partner too


def id_pairs(*tables: DataFrame) -> DataFrame:
    """Every different pair of both ids that one row of ``tables`` holds."""
    rows = None
    for table in tables:
        pairs = table.select(imdb_strict("imdb_id").alias("imdb"), tmdb_key("tmdb_id").cast("bigint").alias("tmdb"))
        rows = pairs if rows is None else rows.union(pairs)
    return rows.filter("imdb is not null and tmdb is not null").distinct()


def trusted_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs whose ids both have no other partner, all other pairs)."""
    marked = pairs
    for key, other in (("imdb", "tmdb"), ("tmdb", "imdb")):
        partners = pairs.groupBy(key).agg((F.min(other) == F.max(other)).alias(f"{key}_agrees"))
        marked = marked.join(partners, key)
    marked = materialize(marked.select("imdb", "tmdb", (F.col("imdb_agrees") & F.col("tmdb_agrees")).alias("trusted")))
    return marked.filter("trusted").drop("trusted"), marked.filter("not trusted").drop("trusted")


def backfill_ids(catalog: DataFrame, pairs: DataFrame) -> Backfill:
    """Give catalog rows that miss one of the two ids the partner of the other, where it is trusted.

    Ids that a row holds never change. Only the ids of rows that miss one are looked up; the
    catalog itself is read once more, to write what was found.
    """
    trusted, conflicts = trusted_pairs(pairs)
    missing = catalog.select("row_pos", imdb_strict("imdb_id").alias("imdb"), tmdb_key("tmdb_id").cast("bigint").alias("tmdb"))
    side = bounded_broadcast(trusted)
    by_tmdb = missing.filter("imdb is null and tmdb is not null").drop("imdb").join(side, "tmdb").select(
        "row_pos", F.col("imdb").alias("__new_imdb_id"), F.lit(None).cast("bigint").alias("__new_tmdb_id"), F.lit("imdb").alias("__new_filled"))
    by_imdb = missing.filter("tmdb is null and imdb is not null").drop("tmdb").join(side, "imdb").select(
        "row_pos", F.lit(None).cast("string").alias("__new_imdb_id"), F.col("tmdb").alias("__new_tmdb_id"), F.lit("tmdb").alias("__new_filled"))
    marked = catalog.withColumn("filled", F.lit(None).cast("string"))
    return Backfill(apply_patch(marked, by_tmdb.union(by_imdb), ["imdb_id", "tmdb_id", "filled"]), conflicts)

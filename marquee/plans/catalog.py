"""Catalog hygiene jobs over the stored catalog and its column guides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import feeds as fx
from marquee.operators import ids
from marquee.session import read_table, run_folder
from marquee.sources import landed
from marquee.sources.catalog import added_columns, publish_snapshot


def key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count and distinct identifiers of the catalog."""
    return cat.key_profile(read_table(spark, base, "title_master", ["fc_uid", "imdb_id", "tmdb_id"]))


def repeated_catalog_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids held by more than one catalog row, with the winning row."""
    return cat.repeated_ids(read_table(spark, base, "title_master", ["row_pos", "fc_uid", "imdb_id", "tmdb_id"]))


def normalize_keys(spark: SparkSession, base: str) -> DataFrame:
    """Strict and lenient IMDb keys and TMDB keys per catalog row."""
    return cat.normalized_keys(read_table(spark, base, "title_master", ["row_pos", "imdb_id", "tmdb_id"]))


def clean_empty_cells(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Cells cleared per column; the cleaned catalog is written as a new snapshot."""
    catalog = read_table(spark, base, "title_master")
    cleaned, counts = cat.clean_empty_cells(catalog)
    if write:
        publish_snapshot(cleaned, catalog.schema, run_folder(spark, "catalog_clean"),
                         source_path=f"{base}/title_master.parquet")
    return counts


def canonical_column_names(spark: SparkSession, base: str) -> DataFrame:
    """Every stored alias resolved to one canonical catalog column name."""
    return cat.canonical_names(read_table(spark, base, "column_aliases"))


def publish_catalog_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Try to publish two candidates against the catalog's base schema: the catalog with an
    added ``flag`` column (refused) and the catalog unchanged (published to a new folder,
    never over its input)."""
    catalog = read_table(spark, base, "title_master")
    source = f"{base}/title_master.parquet"
    rows = []
    for name, cand in (("with_flag", catalog.withColumn("flag", F.lit(True))), ("unchanged", catalog)):
        extra = added_columns(cand.schema, catalog.schema)
        published = False
        if not extra:
            published = publish_snapshot(cand, catalog.schema, run_folder(spark, "catalog_snapshots"),
                                         source_path=source) is not None
        rows.append((name, extra, published))
    return spark.createDataFrame(rows, "candidate string, added_columns array<string>, published boolean")


def catalog_id_backfill(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """The catalog's ids after missing ones were filled from pairs that catalog, history and
    ranking titles agree on. The filled catalog is written as a new snapshot, with the pairs that
    disagree beside it."""
    catalog = read_table(spark, base, "title_master")
    ranking = fx.ranking_title_records(landed.batches(read_table(spark, base, "landed_files")))
    pairs = ids.id_pairs(catalog, read_table(spark, base, "availability_history"), ranking)
    result = ids.backfill_ids(catalog, pairs)
    if write:
        folder = run_folder(spark, "id_backfill")
        result.conflicts.write.mode("errorifexists").parquet(f"{folder}/conflicts")
        publish_snapshot(result.catalog.drop("filled"), catalog.schema, f"{folder}/catalog", source_path=f"{base}/title_master.parquet")
    return result.catalog.select("row_pos", "imdb_id", "tmdb_id", "filled")


def validate_catalog(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Every catalog row with the declared rules that its ids and popularity fail. Valid rows and
    rejects are written apart, whole (``valid=true`` and ``valid=false``)."""
    checked = cat.validate(read_table(spark, base, "title_master"))
    if write:
        root = run_folder(spark, "catalog_checks")
        checked.write.partitionBy("valid").mode("errorifexists").parquet(root)
        checked = spark.read.schema(checked.schema).parquet(root)
    return checked.select("row_pos", "fc_uid", "failed", "valid")

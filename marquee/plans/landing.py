"""Jobs over landed feed files: reading, quarantine, extraction and landing.

Each job takes ``(spark, base)``, the folder holding the stored tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.cleaning import imdb_catalog_key_padded
from marquee.functions.dates import name_time
from marquee.operators import feeds as fx
from marquee.operators import routing as rt
from marquee.operators.merge import first_in_feed_order
from marquee.session import materialize, read_table, run_folder
from marquee.sources import landed, sinks

# Sources the collector is expected to deliver every run.
EXPECTED_SOURCES = ["tmdb", "flixpatrol", "streaming_availability", "twitter_trends", "seeking_alpha",
                    "reuters", "disney_plus", "imdb"]


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_files")


def _batches(spark: SparkSession, base: str) -> DataFrame:
    return landed.batches(_files(spark, base))


def landed_batches(spark: SparkSession, base: str) -> DataFrame:
    """One row per batch of every readable landed file, with shape and record count."""
    b = _batches(spark, base)
    return b.select("file_id", "file_name", "batch_pos", "shape", "source", "batch_type",
                    landed.record_count(F.col("payload")).alias("record_count"))


def landed_file_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Landed files whose body is empty or not valid JSON."""
    return landed.quarantine(_files(spark, base))


def batches_for_day(spark: SparkSession, base: str, day: str = "20260115") -> DataFrame:
    """Batches of the landed files whose name carries ``day``."""
    b = landed.batches(landed.files_for_day(_files(spark, base), day))
    return b.select("file_id", "file_name", "batch_pos", "source", "batch_type",
                    landed.record_count(F.col("payload")).alias("record_count"))


def late_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Files that landed more than a day after the time in their name."""
    f = read_table(spark, base, "landed_files", ["file_id", "file_name", "modified_at"])
    t = f.select("file_id", "file_name", name_time(F.col("file_name")).alias("name_time"),
                 F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))
    # Parts of the interval between the two wall-clock times, which no clock change shifts.
    part = lambda unit: F.expr(f"cast(extract({unit} from modified_at - name_time) as double)")
    delay = part("day") * 24 + part("hour") + part("minute") / 60 + part("second") / 3600
    return t.filter(F.col("name_time").isNotNull()).withColumn("delay_hours", delay) \
        .filter(F.col("delay_hours") > 24)


def tmdb_titles(spark: SparkSession, base: str) -> DataFrame:
    """TMDB title items with unified film and TV fields and a media type."""
    return fx.tmdb_items(_batches(spark, base)).select(
        "file_id", "batch_pos", "item_pos", "tmdb_id", "media_type", "item_media_type", "batch_type",
        "title", "premiere", "original_language", "overview", "popularity", "vote_average", "vote_count")


def tmdb_titles_latest(spark: SparkSession, base: str) -> DataFrame:
    """One TMDB item per id from the newest three TMDB files, first in feed order."""
    b = landed.batches(landed.newest_files(_files(spark, base), "tmdb_", 3))
    first = first_in_feed_order(fx.tmdb_items(b), "tmdb_id")
    return first.select("tmdb_id", "file_name", "batch_pos", "item_pos", "title", "popularity", "vote_average")


def ranking_titles(spark: SparkSession, base: str) -> DataFrame:
    """FlixPatrol title records unwrapped from their per-item wrapper."""
    return fx.ranking_title_records(_batches(spark, base)).drop("file_name", "modified_at")


def ranking_entries(spark: SparkSession, base: str) -> DataFrame:
    """Ranking entries from every FlixPatrol batch."""
    return fx.ranking_entries(_batches(spark, base)).select(
        "file_id", "batch_pos", "item_pos", "flixpatrol_id", "title", "tmdb_id", "imdb_id", "kind",
        "points", "rank")


def ranking_field_map(spark: SparkSession, base: str, report_skipped: bool = True) -> DataFrame:
    """FlixPatrol title records under catalog names, flagging those with neither id; the
    skipped records are written apart for the run report."""
    mapped = fx.ranking_field_map(fx.ranking_title_records(_batches(spark, base)))
    if report_skipped:
        mapped.filter(~F.col("kept")).write.mode("errorifexists").parquet(run_folder(spark, "ranking_skipped"))
    return mapped


def platform_catalog_titles(spark: SparkSession, base: str) -> DataFrame:
    """Platform catalog items from paged and random-title batches."""
    return fx.platform_catalog_items(_batches(spark, base)).select(
        "file_id", "batch_pos", "item_pos", "imdb_id", "title", "item_type", "release_year",
        "age_certification", "runtime", "genres", "imdb_score", "imdb_votes", "tmdb_score", "tmdb_popularity")


def availability_changes(spark: SparkSession, base: str) -> DataFrame:
    """Availability changes resolved to their shows within each batch."""
    return fx.availability_changes(_batches(spark, base)).select(
        "file_id", "batch_pos", "change_pos", "imdb_id", "tmdb_id", "tmdb_kind", "title", "service",
        "change_type", "country")


def availability_shows(spark: SparkSession, base: str) -> DataFrame:
    """Every show of the shows maps of availability batches."""
    return fx.availability_shows(_batches(spark, base)).drop("file_name")


def chart_entries(spark: SparkSession, base: str) -> DataFrame:
    """Chart entries with IMDb ids from scraped chart files."""
    return fx.chart_entries(_batches(spark, base))


def charts_in_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Chart entries whose title the catalog holds, counted per (id, chart)."""
    charts = fx.chart_entries(_batches(spark, base))
    cat = read_table(spark, base, "title_master", ["imdb_id"]) \
        .select(imdb_catalog_key_padded(F.col("imdb_id")).alias("imdb_id")).filter(F.col("imdb_id").isNotNull())
    hits = charts.join(cat.distinct(), "imdb_id", "left_semi")
    return hits.groupBy("imdb_id", "chart_type").agg(F.count("*").alias("entries"))


def combined_collection(spark: SparkSession, base: str) -> DataFrame:
    """Combined collection files: date label, declared and actual envelopes, categories."""
    return fx.combined_collections(_files(spark, base))


def flat_item_table(spark: SparkSession, base: str, export: bool = True) -> DataFrame:
    """The common nine-column item table over every source, exported to Parquet and CSV:
    the first 100 items of each batch, with the first 2,000 characters of their text."""
    items = fx.flat_items(_batches(spark, base), cap=100, raw_chars=2000)
    if not export:
        return items
    written = sinks.export_table(items, run_folder(spark, "item_table"), ["parquet", "csv", "csv_slim"],
                                 slim_drop=["raw_data"])
    return spark.read.parquet(written["parquet"]) if written else items


def collection_status(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes collected per expected source, whether it succeeded, and a total row."""
    b = _batches(spark, base).select(F.lower("source").alias("source"))
    counts = b.filter(F.col("source").isin(EXPECTED_SOURCES)).groupBy("source").agg(F.count("*").alias("n"))
    expected = spark.createDataFrame([(s,) for s in EXPECTED_SOURCES], "source string")
    per = expected.join(F.broadcast(counts), "source", "left").select(
        "source", F.coalesce("n", F.lit(0)).cast("bigint").alias("envelopes"))
    per = per.withColumn("success", F.col("envelopes") > 0)
    total = per.agg(F.lit("total").alias("source"), F.sum("envelopes").cast("bigint").alias("envelopes"),
                    F.max(F.col("success").cast("int")).cast("boolean").alias("success"))
    return per.unionByName(total)


def latest_snapshot_files(spark: SparkSession, base: str) -> DataFrame:
    """The newest three file names per merged source (one for availability)."""
    f = read_table(spark, base, "landed_files", ["file_id", "file_name"])
    parts = []
    for src, n in (("tmdb", 3), ("flixpatrol", 3), ("disney_plus", 3), ("streaming_availability", 1)):
        names = landed.newest_names(f, f"{src}_", n).select(F.lit(src).alias("source"), "file_name", "name_rank")
        parts.append(names)
    kept = parts[0]
    for p in parts[1:]:
        kept = kept.unionByName(p)
    rows = f.groupBy("file_name").agg(F.count("*").alias("file_rows"))
    return kept.join(rows, "file_name").select("source", "file_name", F.col("name_rank").cast("int"), "file_rows")


def batch_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """The router's record count per batch against the records its payload unwraps into."""
    b = _batches(spark, base)
    out = b.select("file_id", "batch_pos", landed.record_count(F.col("payload")).alias("record_count"),
                   rt.unwrapped_count(F.col("payload")).alias("unwrapped"))
    return out.withColumn("differs", F.col("record_count") != F.col("unwrapped"))


def envelope_landing(spark: SparkSession, base: str) -> DataFrame:
    """Land every batch as a JSON line under its source and run stamp; one partition per
    non-empty source. Returns the written partitions with their batch counts."""
    b = _batches(spark, base)
    target = run_folder(spark, "envelopes")
    return sinks.land_envelopes(b, target)


def payload_records(spark: SparkSession, base: str) -> DataFrame:
    """Every single record of every landed batch with its field names, whatever the payload's shape."""
    return fx.payload_records(landed.batches(read_table(spark, base, "landed_files")))


def build_combined_collections(spark: SparkSession, base: str) -> DataFrame:
    """Combine each day's files of single sources into one collection document, written as JSON
    with its date range and tagged envelopes. Returns what each document holds."""
    envelopes = materialize(fx.source_envelopes(read_table(spark, base, "landed_files")))
    labels = materialize(fx.collection_labels(envelopes))
    sinks.write_collections(envelopes, labels, run_folder(spark, "combined_collections"))
    return labels.drop("day", "last")

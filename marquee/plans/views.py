"""View-fact jobs: cleaning, validation, calibration, rankings and approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import feeds as fx
from marquee.operators import views as vw
from marquee.session import read_table, run_folder
from marquee.sources import landed, sinks


def _views(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "view_facts", cols)


def dedupe_view_facts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct view facts with their copy counts and content fingerprints."""
    return vw.dedupe(_views(spark, base))


def validate_view_facts(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Every view fact with the declared rules it fails; valid rows and rejects are written
    apart under one run folder (``valid`` and ``rejected``)."""
    facts = _views(spark, base, ["fc_uid", "country", "platform", "period_end", "views"])
    checked = vw.validate(facts, read_table(spark, base, "title_master", ["fc_uid"]))
    if not write:
        return checked
    root = run_folder(spark, "view_fact_checks")
    checked.write.partitionBy("valid").mode("errorifexists").parquet(root)
    return spark.read.parquet(root).withColumn("valid", F.col("valid").cast("boolean")).select(*checked.columns)


def prepremiere_view_rejects(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """View facts whose week ends before the title's premiere. Accepted and rejected facts are
    written apart in one pass (``rejected=false`` and ``rejected=true``)."""
    cat = read_table(spark, base, "title_master", ["fc_uid", "premiere_date"])
    checked = vw.check_premieres(_views(spark, base), cat)
    if write:
        root = run_folder(spark, "premiere_checks")
        checked.write.partitionBy("rejected").mode("errorifexists").parquet(root)
        checked = spark.read.schema(checked.schema).parquet(root)
    return checked.filter("rejected").select("fc_uid", "country", "platform", "period_end", "views", "premiere")


def calibrate_views(spark: SparkSession, base: str) -> DataFrame:
    """View facts scaled by their title type's calibration factor."""
    cat = read_table(spark, base, "title_master", ["fc_uid", "row_pos", "title_type"])
    out = vw.calibrate(_views(spark, base, ["fc_uid", "country", "platform", "period_end", "views"]), cat)
    return out.select("fc_uid", "country", "platform", "period_end", "views", "calibrated")


def top_titles_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Top ten titles per country by total views."""
    cat = read_table(spark, base, "title_master", ["fc_uid", "row_pos", "title"])
    return vw.top_titles_per_country(_views(spark, base, ["fc_uid", "country", "views"]), cat)


def approx_titles_per_platform(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct titles per platform and week."""
    return vw.approx_titles_per_platform(_views(spark, base, ["platform", "period_end", "fc_uid"]))


def approx_view_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of views per platform."""
    return vw.approx_view_quantiles(_views(spark, base, ["platform", "views"]))


def weekly_platform_views(spark: SparkSession, base: str) -> DataFrame:
    """Views, fact rows and distinct titles per platform and week."""
    return vw.weekly_platform_views(
        _views(spark, base, ["platform", "period_end", "fc_uid", "views", "hours_viewed"]))


def views_by_title_country(spark: SparkSession, base: str) -> DataFrame:
    """Total views per title and country over the whole fact table."""
    return vw.views_by_title_country(_views(spark, base, ["fc_uid", "country", "platform", "period_end", "views"]))


def title_views_vs_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Total views per title against its latest FlixPatrol ranking points."""
    files = read_table(spark, base, "landed_files")
    recs = fx.ranking_title_records(landed.batches(files))
    return vw.title_views_vs_ranking(_views(spark, base, ["fc_uid", "views"]), recs)


def view_facts_append(spark: SparkSession, base: str, store: str | None = None,
                      batch_id: str | None = None) -> DataFrame:
    """Append the view facts with present views to a fact store partitioned by week end,
    keyed by title, country and platform. ``batch_id`` defaults to an id of the facts
    themselves: a replay adds nothing, other facts always do. Returns the rows stored per week."""
    store = store or run_folder(spark, "view_fact_store")
    facts = vw.stored_facts(_views(spark, base))
    sinks.append_partitioned(facts, store, ["period_end"], batch_id=batch_id or sinks.content_id(facts))
    return sinks.read_store(facts, store).groupBy(F.col("period_end").cast("date").alias("period_end")) \
        .agg(F.count("*").alias("rows"))


def hot_view_titles(spark: SparkSession, base: str) -> DataFrame:
    """Titles holding at least 1% of all view-fact rows, with their share and counted views:
    the hot keys that partition planning and the skew-safe joins must expect."""
    return vw.hot_titles(_views(spark, base, ["fc_uid", "views"]))

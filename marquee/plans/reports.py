"""View-report jobs: late weeks, completeness, the published totals and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import availability as av
from marquee.operators import feeds as fx
from marquee.operators import reports as rp
from marquee.operators.signals import dated_popularity
from marquee.session import materialize, read_table, run_folder, write_once
from marquee.sources import landed, sinks
from marquee.streaming.corrections import fold


def _current(reports: DataFrame) -> DataFrame:
    return fold(reports.withColumn("versions", F.lit(1).cast("bigint")))


def late_view_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Weeks reported after the reporting span began, per title and platform, with their delays."""
    return rp.late_weeks(read_table(spark, base, "view_reports", ["fc_uid", "platform", "period_end", "landed_at"]))


def view_report_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Share of each platform's weekly views known so many days after the weeks' ends."""
    return rp.completeness(read_table(spark, base, "view_reports"))


def publish_view_totals(spark: SparkSession, base: str, store: str | None = None, edition: str | None = None) -> DataFrame:
    """Publish the corrected, checked and calibrated views per title, country and platform.

    ``store`` gets the checked figures by outcome (``figures``, rejected ones under their reason)
    and the table itself (``totals``), both filed under ``edition``. It defaults to an id of the
    reports and the catalog: publishing the same again adds nothing.
    """
    store = store or run_folder(spark, "view_totals")
    reports = read_table(spark, base, "view_reports")
    catalog = read_table(spark, base, "title_master", ["fc_uid", "row_pos", "title_type", "premiere_date"])
    edition = edition or f"{sinks.content_id(reports)}_{sinks.content_id(catalog)}"
    checked = rp.check_figures(_current(reports), catalog)
    sinks.append_partitioned(checked, f"{store}/figures", ["outcome"], batch_id=edition)
    totals = rp.view_totals(sinks.read_store(checked, f"{store}/figures", edition))
    sinks.append_partitioned(totals, f"{store}/totals", [], batch_id=edition)
    return sinks.read_store(totals, f"{store}/totals", edition)


def view_training_table(spark: SparkSession, base: str) -> DataFrame:
    """Every usable weekly view figure with what was known of its title before the week began,
    written as a training table."""
    catalog = read_table(spark, base, "title_master", ["fc_uid", "row_pos", "tmdb_id", "premiere_date"])
    versions = write_once(rp.figure_versions(read_table(spark, base, "view_reports")), "figure_versions")
    items = materialize(dated_popularity(fx.tmdb_items(landed.batches(read_table(spark, base, "landed_files")))))
    spans = av.availability_spans(read_table(spark, base, "availability_history"))
    target = run_folder(spark, "view_training")
    rp.training_rows(versions, catalog, spans, items).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)

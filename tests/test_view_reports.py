"""Published totals and the features known before a week began."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import reports as rp
from marquee.plans.reports import publish_view_totals

REPORTS = "report_id long, line_id long, fc_uid string, country string, platform string, period_end date, views long, landed_at timestamp_ntz"


def _reports(spark, rows):
    """Reports of title tt1 in one place from (report_id, line_id, period_end, views, landed_at), days of January 2026."""
    day = lambda d: dt.date(2026, 1, 1) + dt.timedelta(days=d - 1)
    return spark.createDataFrame([(r, line, "tt1", "us", " Hulu", day(end), views, dt.datetime.combine(day(at), dt.time(9)))
                                  for r, line, end, views, at in rows], REPORTS)


def test_publishing_again_adds_nothing(spark, small_dir, tmp_path):
    files = lambda: sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    first = sorted(map(str, publish_view_totals(spark, small_dir, str(tmp_path)).collect()))
    written = files()
    assert sorted(map(str, publish_view_totals(spark, small_dir, str(tmp_path)).collect())) == first
    assert files() == written
    figures = spark.read.parquet(f"{tmp_path}/figures")
    lines = spark.read.parquet(f"{small_dir}/view_reports.parquet").select("line_id").distinct().count()
    assert figures.count() == figures.select("line_id").distinct().count() == lines
    assert {r[0] for r in figures.select("outcome").distinct().collect()} == {"accepted", "views", "title", "premiere"}


def test_first_reason_counts(spark):
    reports = _reports(spark, [(1, 1, 4, None, 5), (2, 2, 4, 7, 5), (3, 3, 11, 7, 12), (4, 4, 4, -1, 5)])
    catalog = spark.createDataFrame([("tt1", 1, "tv_show", "2026-01-05")], "fc_uid string, row_pos long, title_type string, premiere_date string")
    outcomes = lambda c: {r.line_id: r.outcome for r in rp.check_figures(reports, c).collect()}
    assert outcomes(catalog) == {1: "views", 2: "premiere", 3: "accepted", 4: "views"}
    assert outcomes(catalog.limit(0)) == {1: "views", 2: "title", 3: "title", 4: "views"}


def test_past_views_are_those_known_before_the_week(spark):
    reports = _reports(spark, [
        (1, 1, 4, 100, 6),     # known before the week of the 18th, which begins on the 12th
        (2, 1, 4, 70, 12),     # corrects it on that very day, so only for the next week
        (3, 3, 11, 5, 11), (4, 3, 11, None, 18),  # withdrawn before the week of the 25th begins
        (5, 5, 18, 1, 20)])
    weeks = reports.select("fc_uid", "period_end").distinct().union(
        spark.createDataFrame([("tt1", dt.date(2026, 1, 25)), ("tt2", dt.date(2026, 1, 25))], "fc_uid string, period_end date"))
    got = {(r.fc_uid, r.period_end.day): r.past_views for r in rp.past_views(reports, weeks).collect()}
    assert got == {("tt1", 4): None, ("tt1", 11): None, ("tt1", 18): 105, ("tt1", 25): 70, ("tt2", 25): None}


def test_a_correction_can_lift_completeness_above_one(spark):
    rows = rp.completeness(_reports(spark, [(1, 1, 4, 100, 5), (2, 1, 4, 50, 9), (3, 3, 4, 50, 5)])).orderBy("age_days").collect()
    assert [tuple(r) for r in rows] == [("hulu", 1, 2, 150, 1.5), ("hulu", 5, 1, 100, 1.0)]


def test_a_figure_reported_again_and_again_is_folded_first(spark):
    """A made-up figure with most of all reports leaves a row per day."""
    many = spark.range(5000).select(
        F.col("id").alias("report_id"), F.lit(1).cast("long").alias("line_id"), F.lit("a").alias("platform"), F.lit("2026-01-04").cast("date").alias("period_end"),
        F.col("id").alias("views"), F.expr("timestamp_ntz'2026-01-05 00:00:00' + make_dt_interval(cast(id % 3 as int))").alias("landed_at"))
    assert rp.daily_versions(many, ["platform", "period_end", "views"]).count() == 3
    assert [(r.age_days, r.known_views) for r in rp.completeness(many).orderBy("age_days").collect()] == [(1, 4998), (2, 4999), (3, 4997)]


def test_reports_are_moved_once_to_find_every_version(spark):
    reports = _reports(spark, [(1, 1, 4, 100, 6), (2, 1, 4, 70, 12), (3, 1, 4, 60, 12), (4, 3, 11, 5, 11)])
    versions = rp.figure_versions(reports)
    assert [(r.line_id, r.day.day, r.views, r.replaced and r.replaced.day) for r in versions.orderBy("line_id", "day").collect()] \
        == [(1, 6, 100, 12), (1, 12, 60, None), (3, 11, 5, None)]
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1

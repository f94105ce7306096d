"""Weekly view reports: late weeks, completeness, published totals and training rows.

A figure (``line_id``) is one title's views on a platform in a country in one week. It may be
reported several times; its latest report is the current version. Reports are first folded to one
row per figure and day, so a figure that is reported again and again stays small for the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.availability import norm
from marquee.operators.skew import split_hot_join
from marquee.operators.views import calibration_factor, imdb_key, latest_row_per_title, premiere_per_title
from marquee.session import bounded_broadcast

# First day of the reporting span; weeks that ended before it were reported late.
SPAN_START = "2026-01-01"

# Countries that the published totals name; all others are summed as REST_OF_WORLD.
PUBLISHED_COUNTRIES = ["us", "cn", "in", "gb", "br", "de", "jp", "fr", "ca", "mx", "au", "es", "it", "kr", "nl", "se",
                       "sg", "hk", "ie", "ru", "tr"]
REST_OF_WORLD = "row"

# A week begins this many days before its period_end.
WEEK_START = 6


def late_weeks(reports: DataFrame, span_start: str = SPAN_START) -> DataFrame:
    """Weeks that ended before ``span_start``, per title and platform, with the days from each
    week's end to its first report in any country. Reporting a week again leaves its delay."""
    weeks = reports.filter(F.col("period_end") < F.lit(span_start).cast("date")) \
        .groupBy("fc_uid", "platform", "period_end").agg(
            F.count("*").alias("reports"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last")) \
        .withColumn("delay", F.date_diff(F.to_date("first"), "period_end"))
    return weeks.groupBy("fc_uid", "platform").agg(
        F.count("*").alias("late_weeks"), F.sum("reports").alias("late_reports"), F.min("delay").alias("min_delay_days"),
        F.max("delay").alias("max_delay_days"), F.avg("delay").alias("avg_delay_days"), F.max("last").alias("last_landed_at"))


def daily_versions(reports: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the version of each figure that held at the end of every day on which it
    was reported, with that day's number of reports."""
    return reports.groupBy("line_id", F.to_date("landed_at").alias("day")).agg(
        F.max_by(F.struct(*columns), F.struct("landed_at", "report_id")).alias("v"), F.count("*").alias("reports")) \
        .select("line_id", "day", "v.*", "reports")


def figure_versions(reports: DataFrame) -> DataFrame:
    """:func:`daily_versions` with the day on which the next one landed (``replaced``), null for
    the current version. Rows that have it already are left as they are.

    A figure is one week in one place, so all its reports go to one task, and are moved only once.
    """
    if "replaced" in reports.columns:
        return reports
    own = [c for c in ("fc_uid", "country", "platform", "period_end", "views") if c in reports.columns]
    moved = reports.select("line_id", "report_id", "landed_at", *own).repartition("line_id")
    return daily_versions(moved, own).drop("reports") \
        .withColumn("replaced", F.lead("day").over(Window.partitionBy("line_id").orderBy("day")))


def completeness(reports: DataFrame) -> DataFrame:
    """How much of each platform's views was known so many days after the weeks' ends.

    Every report adds the difference it makes to its figure; summed by platform and age these
    differences give what was known by then. Platform and week are those of a figure's current
    version. Withdrawn and negative figures count as 0, so a correction can lift the share
    above 1 for a while.
    """
    in_time = Window.partitionBy("line_id").orderBy("day")
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.greatest(F.coalesce("views", F.lit(0)), F.lit(0))
    steps = daily_versions(reports, ["platform", "period_end", "views"]).select(
        F.last(norm("platform")).over(whole).alias("platform"),
        F.date_diff("day", F.last("period_end").over(whole)).alias("age_days"),
        (known - F.coalesce(F.lag(known).over(in_time), F.lit(0))).alias("gain"), "reports")
    ages = steps.groupBy("platform", "age_days").agg(F.sum("reports").alias("reports"), F.sum("gain").alias("gain"))
    by_age = Window.partitionBy("platform").orderBy("age_days")  # a row per day at most
    total = F.sum("gain").over(Window.partitionBy("platform"))
    return ages.select("platform", "age_days", "reports", F.sum("gain").over(by_age).alias("known_views"), total.alias("total")) \
        .select("platform", "age_days", "reports", "known_views",
                F.when(F.col("total") != 0, F.col("known_views") / F.col("total")).alias("completeness"))


def check_figures(figures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current figures with their title's calibration factor and ``outcome``: 'accepted', or the
    first reason to reject them: 'views' (withdrawn or negative), 'title' (not in the catalog) or
    'premiere' (the week ended before it)."""
    titles = latest_row_per_title(catalog, ["title_type"]).join(premiere_per_title(catalog), "fc_uid", "left") \
        .withColumn("known", F.lit(True))
    outcome = (F.when(F.col("views").isNull() | (F.col("views") < 0), "views").when(F.col("known").isNull(), "title")
               .when(F.col("period_end") < F.col("premiere"), "premiere").otherwise("accepted"))
    return split_hot_join(figures, titles, "fc_uid", "left").select(
        *figures.columns, calibration_factor().alias("factor"), outcome.alias("outcome"))


def published_country() -> Column:
    return F.when(norm("country").isin(PUBLISHED_COUNTRIES), norm("country")).otherwise(REST_OF_WORLD)


def view_totals(checked: DataFrame) -> DataFrame:
    """Calibrated views of the accepted figures per title, published country and platform. The
    factor is the title's, so whole views are summed before it is applied."""
    return checked.filter("outcome = 'accepted'") \
        .groupBy("fc_uid", published_country().alias("country"), norm("platform").alias("platform")) \
        .agg((F.sum("views") * F.max("factor")).alias("views"))


def _known_after(time: str | Column) -> Column:
    """The day number after which a week must end for ``time`` to lie before its first day."""
    return F.unix_date(F.to_date(time)) + WEEK_START


def past_views(reports: DataFrame, weeks: DataFrame) -> DataFrame:
    """Each of ``weeks`` (fc_uid, period_end) once, with its number of rows there (``rows``) and the
    title's views in earlier weeks as they were known before the week began; null when no figure was.
    ``reports`` may be their :func:`figure_versions`.

    A version adds its views from the day it lands and takes them back on the day the next one
    does. These changes are summed by title and day, and a running sum gives every week its value.
    """
    versions = figure_versions(reports).filter("views >= 0")
    change = lambda day, sign: F.when(F.col(day).isNotNull(), F.struct(
        F.greatest(_known_after(day), F.unix_date("period_end")).alias("day"), (F.col("views") * sign).alias("views"),
        F.lit(sign).alias("figures")))
    changes = versions.select("fc_uid", F.explode(F.array_compact(F.array(change("day", 1), change("replaced", -1)))).alias("c")) \
        .select("fc_uid", "c.*")
    days = changes.unionByName(weeks.select("fc_uid", F.unix_date("period_end").alias("day"), "period_end"), allowMissingColumns=True) \
        .groupBy("fc_uid", "day").agg(*[F.sum(c).alias(c) for c in ("views", "figures")], F.max("period_end").alias("period_end"),
                                    F.count("period_end").alias("rows"))
    before = Window.partitionBy("fc_uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("fc_uid", "period_end", "rows", F.when(F.sum("figures").over(before) > 0, F.sum("views").over(before)).alias("past_views")) \
        .filter("period_end is not null")


def known_popularity(items: DataFrame, weeks: DataFrame) -> DataFrame:
    """``weeks`` (fc_uid, tmdb_id, period_end and others) with the title's last popularity among the items
    (``signals.dated_popularity``) that had landed before the week began."""
    landed = items.groupBy("tmdb_id", _known_after("modified_at").alias("day")).agg(F.max(F.struct("at", "popularity")).alias("last"))
    rows = landed.unionByName(weeks.withColumn("day", F.unix_date("period_end")), allowMissingColumns=True)
    # Titles without an id are kept apart, so that they don't meet in one task.
    before = Window.partitionBy("tmdb_id", F.when(F.col("tmdb_id").isNull(), F.col("fc_uid"))).orderBy("day") \
        .rangeBetween(Window.unboundedPreceding, -1)
    return rows.select(*weeks.columns, F.max("last").over(before)["popularity"].alias("popularity")).filter("period_end is not null")


def training_rows(versions: DataFrame, catalog: DataFrame, spans: DataFrame, items: DataFrame) -> DataFrame:
    """Every usable current figure as a label, with what was known of its title when the week
    began: views in earlier weeks, popularity and whether the service carried it.

    ``versions`` are the stored :func:`figure_versions`, which are read several times. Features of a
    title's week are computed once and joined to its figures with hot weeks split off.
    """
    titles = latest_row_per_title(catalog, ["tmdb_id"]).withColumn("tmdb_id", F.nullif("tmdb_id", F.lit(0))) \
        .join(premiere_per_title(catalog), "fc_uid", "left")
    usable = versions.filter("replaced is null and views >= 0")
    week = ["fc_uid", "period_end"]
    weeks = past_views(versions, usable.select(week)).join(titles, "fc_uid", "left") \
        .filter("premiere is null or period_end >= premiere")
    rows = split_hot_join(usable, known_popularity(items, weeks), week, "inner", rows="rows").select(
        "line_id", "fc_uid", norm("country").alias("country"), norm("platform").alias("platform"), "period_end",
        F.col("views").alias("label"), F.date_diff("period_end", "premiere").alias("days_since_premiere"), "past_views", "popularity")
    r, s = rows.alias("r"), bounded_broadcast(spans).alias("s")
    cutoff = F.date_sub("r.period_end", WEEK_START).cast("timestamp_ntz")
    # Spans of a title on a service don't overlap, so a row meets one at most.
    open_then = (F.col("s.started_at") <= cutoff) & (F.col("s.ended_at").isNull() | (F.col("s.ended_at") > cutoff))
    same = (imdb_key("r.fc_uid") == F.col("s.imdb_id")) & (F.col("r.country") == F.col("s.country")) & (F.col("r.platform") == F.col("s.service"))
    return r.join(s, same & open_then, "left").select("r.*", F.col("s.imdb_id").isNotNull().alias("available"))

"""View facts: weekly views per title, country and platform.

The fact table is the largest input and the most skewed (one title can hold a third of the
rows). Aggregations rely on partial (map-side) aggregation; row-level joins to per-title
catalog attributes go through :func:`marquee.operators.skew.split_hot_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.cleaning import is_empty, strip_ws
from marquee.operators.skew import split_hot_join, top_k_per_group

VIEW_COLUMNS = ["fc_uid", "country", "platform", "period_end", "views", "hours_viewed"]

# Declared calibration of ranking-feed view figures: series are scaled by 1.072; the film
# rule is only named, so callers supply its factor.
SERIES_FACTOR = 1.072
FILM_FACTOR = 1.0

PENDING_DATE = "9999-12-31"


def country_key(c: str = "country"):
    return F.lower(F.trim(F.col(c)))


def counted_views(views: DataFrame) -> DataFrame:
    """Rows whose views are present and not negative."""
    return views.filter(F.col("views").isNotNull() & (F.col("views") >= 0))


def dedupe(views: DataFrame) -> DataFrame:
    """One row per distinct fact (nulls equal to nulls) with its copy count and a content
    fingerprint (first 16 hex digits of the MD5 of the row's key-sorted JSON)."""
    g = views.groupBy(*VIEW_COLUMNS).agg(F.count("*").alias("copies"))
    fp = F.substring(F.md5(F.to_json(F.struct(*[F.col(c) for c in sorted(VIEW_COLUMNS)]),
                                     {"ignoreNullFields": "false"})), 1, 16)
    return g.withColumn("fingerprint", fp)


def imdb_key(c: str = "fc_uid"):
    """The catalog id up to its first '_' (a season row's title id)."""
    return F.substring_index(F.col(c), "_", 1)


def validate(views: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Every fact with the names of the declared rules it fails, in rule order:

    * ``imdb_id`` -- the id before any '_' is 'tt' plus at least seven digits;
    * ``views``   -- views are present and not negative;
    * ``title``   -- the catalog holds the fc_uid.

    ``catalog_ids`` holds the catalog's fc_uid values; the facts are joined to its
    distinct ids with hot ids split off, since one title can hold a third of the facts.
    """
    ids = catalog_ids.select("fc_uid").distinct().withColumn("_known", F.lit(True))
    joined = split_hot_join(views, ids, "fc_uid", "left")
    rules = [
        ("imdb_id", F.coalesce(imdb_key().rlike(r"^tt[0-9]{7,}$"), F.lit(False))),
        ("views", F.coalesce(F.col("views") >= 0, F.lit(False))),
        ("title", F.col("_known").isNotNull()),
    ]
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules]))
    return joined.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0).drop("_known")


def premiere_per_title(catalog: DataFrame) -> DataFrame:
    """Earliest valid ISO premiere per catalog id, ignoring empty, unparsable and pending
    dates."""
    d = F.try_to_date(strip_ws(F.col("premiere_date")), "yyyy-MM-dd")
    ok = ~is_empty("premiere_date") & (strip_ws(F.col("premiere_date")) != PENDING_DATE) & d.isNotNull()
    return catalog.select("fc_uid", F.when(ok, d).alias("premiere")).filter(F.col("premiere").isNotNull()) \
        .groupBy("fc_uid").agg(F.min("premiere").alias("premiere"))


def check_premieres(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every fact with its title's premiere; ``rejected`` is true where the week ends before it."""
    joined = split_hot_join(views, premiere_per_title(catalog), "fc_uid", "left")
    return joined.withColumn("rejected", F.coalesce(F.col("period_end") < F.col("premiere"), F.lit(False)))


def latest_row_per_title(catalog: DataFrame, cols: list[str]) -> DataFrame:
    """Attributes of the catalog row with the greatest row_pos per catalog id."""
    return catalog.groupBy("fc_uid").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("row_pos")).alias("_r")).select("fc_uid", "_r.*")


def calibration_factor(series_factor: float = SERIES_FACTOR, film_factor: float = FILM_FACTOR):
    """Factor of a row's ``title_type``; 1 where it has none."""
    return (F.when(F.col("title_type") == "tv_show", F.lit(series_factor))
            .when(F.col("title_type").isNotNull(), F.lit(film_factor)).otherwise(F.lit(1.0)))


def calibrate(views: DataFrame, catalog: DataFrame, series_factor: float = SERIES_FACTOR,
              film_factor: float = FILM_FACTOR) -> DataFrame:
    """Views times the calibration factor of the title's type (latest catalog row); an
    unknown title keeps factor 1."""
    types = latest_row_per_title(catalog, ["title_type"])
    joined = split_hot_join(views.filter(F.col("views").isNotNull()), types, "fc_uid", "left")
    return joined.withColumn("calibrated", F.col("views") * calibration_factor(series_factor, film_factor))


def top_titles_per_country(views: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` titles per country by total views, with the latest catalog title."""
    totals = counted_views(views).groupBy(country_key().alias("country"), "fc_uid") \
        .agg(F.sum("views").alias("total_views"))
    top = top_k_per_group(totals, ["country"], [F.col("total_views").desc(), F.col("fc_uid").asc()], k,
                          bucket_key=["fc_uid"])
    titles = latest_row_per_title(catalog, ["title"]).select(
        "fc_uid", F.when(is_empty("title"), F.lit(None)).otherwise(strip_ws(F.col("title"))).alias("title"))
    # ``top`` holds at most k rows per country, so it is the side that is broadcast.
    return titles.join(F.broadcast(top), "fc_uid", "right").select(
        "country", F.col("rank").cast("int"), "fc_uid", "title", F.col("total_views").cast("bigint"))


def approx_titles_per_platform(views: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct titles per (platform, week); HyperLogLog++ with relative standard
    deviation ``rsd`` (0.02 keeps the error within 5% at 95% confidence)."""
    return views.groupBy("platform", "period_end").agg(F.approx_count_distinct("fc_uid", rsd).alias("titles"))


def approx_view_quantiles(views: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of views per platform (rank error at most
    1/accuracy)."""
    v = counted_views(views)
    return v.groupBy("platform").agg(
        F.percentile_approx("views", [0.5, 0.9], accuracy).alias("_q"), F.count("*").alias("rows")
    ).select("platform", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
             "rows")


def weekly_platform_views(views: DataFrame) -> DataFrame:
    """Counted views, distinct titles and viewing hours per platform and week."""
    v = counted_views(views)
    return v.groupBy("platform", "period_end").agg(
        F.sum("views").alias("total_views"), F.count_distinct("fc_uid").alias("titles"),
        F.sum("hours_viewed").alias("hours"))


def views_by_title_country(views: DataFrame) -> DataFrame:
    """Counted views, fact rows, distinct platforms and the latest week per title and
    normalised country."""
    v = counted_views(views)
    return v.groupBy("fc_uid", country_key().alias("country")).agg(
        F.sum("views").alias("total_views"), F.count("*").alias("rows"),
        F.count_distinct("platform").alias("platforms"), F.max("period_end").alias("last_period"))


def stored_facts(views: DataFrame) -> DataFrame:
    """Facts as the fact store keeps them: present views, normalised country."""
    return views.filter(F.col("views").isNotNull()).select(
        "fc_uid", country_key().alias("country"), "platform", "period_end", "views")


def title_views_vs_ranking(views: DataFrame, ranking_records: DataFrame) -> DataFrame:
    """Total counted views per IMDb key (catalog id before any '_') against the points of the
    title's latest ranking record (greatest file name, then batch and item position)."""
    v = counted_views(views).groupBy(F.substring_index("fc_uid", "_", 1).alias("imdb_key")) \
        .agg(F.sum("views").alias("total_views"))
    r = ranking_records.filter(F.col("imdb_id").isNotNull()).groupBy(F.col("imdb_id").alias("imdb_key")).agg(
        F.max_by("points", F.struct("file_name", "batch_pos", "item_pos")).alias("points"))
    return v.join(r, "imdb_key", "left").select("imdb_key", F.col("total_views").cast("bigint"), "points")


def hot_titles(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all fact rows: their rows, share and counted
    views. These are the keys the skew-safe joins send through a broadcast; at most
    ``1 / share`` titles qualify."""
    per = views.groupBy("fc_uid").agg(
        F.count("*").alias("rows"),
        F.sum(F.when(F.col("views") >= 0, F.col("views"))).alias("total_views"))
    total = views.count()
    return per.filter(F.col("rows") >= F.lit(max(total * share, 1))).select(
        "fc_uid", F.col("rows").cast("bigint"), (F.col("rows") / F.lit(total)).alias("share"),
        F.col("total_views").cast("bigint"))

"""Batch classification, routing and the routing run's reports.

Classes come from source rules (lower-cased source, case-sensitive batch type), else from
content rules over the payload's lower-cased top-level keys. The rule tables are small fixed
configuration, so they compile into ``CASE WHEN`` expressions evaluated in generated code;
no join or Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import single_row
from marquee.sources.landed import record_count, vget, vis_object

# TMDB batch types and their classes.
TMDB_TRENDING = ["trending_movies_week", "trending_tv_week"]
TMDB_METADATA = ["popular_movies", "popular_tv", "top_rated_movies", "top_rated_tv", "upcoming_movies",
                 "now_playing_movies", "on_the_air_tv", "airing_today_tv", "movie_genres", "tv_genres"]

# Content rules: the first keyword set meeting the payload's lower-cased keys gives the class.
CONTENT_RULES = [
    ("viewership_data", ["views", "hours_viewed", "points", "ranking", "watch_time"]),
    ("title_metadata", ["imdb_id", "tmdb_id", "title", "premiere", "genres"]),
    ("platform_avail", ["services", "streaming", "platform", "availability", "countrycode"]),
    ("platform_changes", ["changes"]),
    ("social_signals", ["trending", "trends", "hashtags", "mentions", "sentiment"]),
    ("financial_data", ["revenue", "subscribers", "stock", "market_cap", "earnings"]),
]

# Routing table: class -> (target store, action, key field).
ROUTES = {
    "title_metadata": ("BFD", "merge", "tmdb_id"),
    "trending_data": ("BFD", "update", "tmdb_id"),
    "flixpatrol_titles": ("BFD", "merge", "imdb_id"),
    "viewership_data": ("VIEWS_TRAINING", "append", "imdb_id"),
    "platform_avail": ("COMPONENTS", "update", "country"),
    "platform_changes": ("PLATFORM_MASTER", "update", "imdb_id"),
    "social_signals": ("ABSTRACT_DATA", "append", "date"),
    "financial_data": ("ABSTRACT_DATA", "append", "date"),
    "news_events": ("ABSTRACT_DATA", "append", "date"),
    "unknown": ("SKIP", "skip", ""),
}

TARGETS = ["BFD", "VIEWS_TRAINING", "COMPONENTS", "PLATFORM_MASTER", "ABSTRACT_DATA", "SKIP"]

# Skip reasons: code -> (explanation, advice).
SKIP_REASONS = {
    "unknown_source": (
        "The payload is not a non-empty object, so neither source nor content rules could place it.",
        "Check the collector for this source; add a source rule if the feed is expected.",
    ),
    "unknown_data_type": (
        "The source has no rule for this batch type and no content keyword matched the payload keys.",
        "Add a source rule for this type or extend the content keywords.",
    ),
}


def source_class(source: Column, batch_type: Column) -> Column:
    s = F.lower(source)
    bt = batch_type
    return (
        F.when((s == "tmdb") & bt.isin(TMDB_TRENDING), F.lit("trending_data"))
        .when((s == "tmdb") & bt.isin(TMDB_METADATA), F.lit("title_metadata"))
        .when((s == "flixpatrol") & (bt.isin("rankings", "points", "top10") | bt.startswith("top10_")),
              F.lit("viewership_data"))
        .when(s == "flixpatrol", F.lit("flixpatrol_titles"))
        .when((s == "streaming_availability") & bt.isin("countries", "shows"), F.lit("platform_avail"))
        .when((s == "streaming_availability") & (bt == "genres"), F.lit("title_metadata"))
        .when((s == "streaming_availability") & (bt == "new_shows"), F.lit("platform_changes"))
        .when((s == "twitter_trends") & bt.isin("places", "trends"), F.lit("social_signals"))
        .when(s == "seeking_alpha", F.lit("financial_data"))
        .when(s == "reuters", F.lit("news_events"))
        .when(s == "disney_plus", F.lit("platform_avail"))
        .when(s == "imdb", F.lit("title_metadata"))
    )


def content_class(payload: Column) -> Column:
    keys = F.transform(F.map_keys(vget(payload, "$", "map<string,variant>")), lambda k: F.lower(k))
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for cls, words in CONTENT_RULES:
        out = out.when(F.arrays_overlap(keys, F.array(*[F.lit(w) for w in words])), F.lit(cls))
    return out


def classify(batches: DataFrame) -> DataFrame:
    """Add ``data_class`` and ``skip_reason`` (null unless the class is unknown)."""
    p = F.col("payload")
    nonempty_obj = vis_object(p) & (F.size(vget(p, "$", "map<string,variant>")) > 0)
    by_source = source_class(F.col("source"), F.col("batch_type"))
    by_content = F.when(nonempty_obj, content_class(p))
    cls = F.coalesce(by_source, by_content, F.lit("unknown"))
    reason = (F.when(by_source.isNotNull(), F.lit(None).cast("string"))
              .when(~nonempty_obj, F.lit("unknown_source"))
              .when(by_content.isNull(), F.lit("unknown_data_type")))
    return batches.withColumn("data_class", cls).withColumn("skip_reason", reason)


def _route_expr(idx: int) -> Column:
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for cls, r in ROUTES.items():
        out = out.when(F.col("data_class") == cls, F.lit(r[idx]))
    return out


def route(classified: DataFrame) -> DataFrame:
    """Add target store, action, key field and confidence (1.0, or 0.5 for unknown)."""
    return classified.select(
        "*",
        _route_expr(0).alias("target"),
        _route_expr(1).alias("action"),
        _route_expr(2).alias("key_field"),
        F.when(F.col("data_class") == "unknown", F.lit(0.5)).otherwise(F.lit(1.0)).alias("confidence"),
        record_count(F.col("payload")).alias("record_count"),
    )


def _objects_in(arr: Column) -> Column:
    return F.size(F.filter(arr, lambda x: F.try_variant_get(x, "$", "struct<>").isNotNull()))


def unwrapped_count(payload: Column) -> Column:
    """Number of records a payload really unwraps into: object elements of an array (or of
    an object's array ``data``, or of its ``results``); any other object is one; a scalar
    none."""
    arr = vget(payload, "$", "array<variant>")
    data_arr = vget(payload, "$.data", "array<variant>")
    res_arr = vget(payload, "$.results", "array<variant>")
    return (
        F.when(arr.isNotNull(), _objects_in(arr))
        .when(data_arr.isNotNull(), _objects_in(data_arr))
        .when(res_arr.isNotNull(), _objects_in(res_arr))
        .when(vis_object(payload), F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def distribution(routed: DataFrame) -> DataFrame:
    """Batches and summed record counts per (class, target), largest first."""
    return (routed.groupBy("data_class", "target")
            .agg(F.count("*").alias("batches"), F.sum("record_count").cast("bigint").alias("records"))
            .orderBy(F.col("records").desc(), F.col("data_class"), F.col("target")))


def run_totals(files: DataFrame, routed: DataFrame) -> DataFrame:
    """One row: files, unreadable files, batches, records in, routed and skipped."""
    from marquee.sources.landed import parse_files
    f = parse_files(files).agg(F.count("*").alias("files"), F.count_if(F.col("doc").isNull()).alias("bad_files"))
    skipped = F.col("target") == "SKIP"
    r = routed.agg(
        F.count("*").alias("batches"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("records_in"),
        F.coalesce(F.sum(F.when(~skipped, F.col("record_count")).otherwise(0)), F.lit(0)).alias("records_routed"),
        F.coalesce(F.sum(F.when(skipped, F.col("record_count")).otherwise(0)), F.lit(0)).alias("records_skipped"),
        F.count_if(F.col("target") == "VIEWS_TRAINING").alias("view_batches"),
        F.coalesce(F.sum(F.when(F.col("target") == "VIEWS_TRAINING", F.col("record_count"))), F.lit(0))
        .alias("records_views"),
    )
    return single_row(f, r).select(*[F.col(c).cast("bigint").alias(c) for c in
                                   ["files", "bad_files", "batches", "records_in", "records_routed",
                                    "records_skipped", "view_batches", "records_views"]])


def health(totals: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Flags a run: skip rate above ``threshold``, nothing routed to the views store, or any
    unreadable file."""
    routed, skipped = F.col("records_routed"), F.col("records_skipped")
    rate = F.when((routed + skipped) > 0, skipped / (routed + skipped))
    return totals.select(
        rate.cast("double").alias("skip_rate"),
        F.coalesce(rate > F.lit(threshold), F.lit(False)).alias("high_skip"),
        (F.col("records_views") == 0).alias("no_views"),
        (F.col("bad_files") > 0).alias("had_errors"),
    )


def skip_report(routed: DataFrame) -> DataFrame:
    """Every skipped batch with its reason code, an explanation and advice."""
    expl = F.when(F.lit(False), F.lit(None).cast("string"))
    adv = F.when(F.lit(False), F.lit(None).cast("string"))
    for code, (e, a) in SKIP_REASONS.items():
        expl = expl.when(F.col("skip_reason") == code, F.lit(e))
        adv = adv.when(F.col("skip_reason") == code, F.lit(a))
    return routed.filter(F.col("target") == "SKIP").select(
        "file_id", "batch_pos", "source", "batch_type", "record_count",
        F.col("skip_reason").alias("reason"),
        F.coalesce(expl, F.lit("Skipped by the routing rules.")).alias("explanation"),
        F.coalesce(adv, F.lit("Review the routing rules for this batch.")).alias("advice"),
    )


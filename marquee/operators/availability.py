"""Platform availability: the change history, the country and service lookup, and views
over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import epoch_seconds_ntz
from marquee.operators.skew import split_hot_join
from marquee.session import bounded_broadcast
from marquee.sources.landed import vget, vis_object

HISTORY_COLUMNS = ["imdb_id", "tmdb_id", "title", "country", "service", "change_type", "changed_at",
                   "source_file"]


def norm(c: str):
    return F.lower(F.trim(F.col(c)))


def history_entries(changes: DataFrame) -> DataFrame:
    """Resolved availability changes as history entries, with the landed file row they came
    from (``file_id``) for de-duplication."""
    return changes.select(
        "file_id", "imdb_id", "tmdb_id", "title", "country", "service", "change_type",
        epoch_seconds_ntz(F.col("change_ts")).alias("changed_at"),
        F.col("file_name").alias("source_file"),
    )


def _null_safe_on(a: DataFrame, b: DataFrame, cols: list[str]):
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])


def unseen_entries(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """New entries to append: not equal to an existing row, nor to an entry of an earlier
    landed row of the same file name.

    The entries are feed-sized and broadcast after a size check; the existing rows are
    scanned once for equal rows and never shuffled for that test.
    """
    # Window partitions treat nulls as equal, which the equality of entries needs; a group
    # here holds only copies of one entry.
    same = Window.partitionBy(*HISTORY_COLUMNS)
    new = entries.withColumn("_first_file", F.min("file_id").over(same)) \
        .filter(F.col("file_id") == F.col("_first_file")).select(*HISTORY_COLUMNS)
    distinct_new = bounded_broadcast(new.distinct())
    h = existing.select(*HISTORY_COLUMNS)
    seen = h.join(distinct_new, _null_safe_on(h, distinct_new, HISTORY_COLUMNS), "inner") \
        .select(*[distinct_new[c] for c in HISTORY_COLUMNS]).distinct()
    return new.join(seen, _null_safe_on(new, seen, HISTORY_COLUMNS), "left_anti")


def with_first_titles(history: DataFrame, additions: DataFrame) -> DataFrame:
    """History and appended entries, each title carrying the title and tmdb id of its
    earliest row by changed_at (stored rows before appended ones on ties)."""
    combined = history.select(*HISTORY_COLUMNS).withColumn("_is_new", F.lit(0)) \
        .unionByName(additions.select(*HISTORY_COLUMNS).withColumn("_is_new", F.lit(1)))
    order = F.struct(F.col("changed_at"), F.col("_is_new"), F.col("source_file"), F.col("service"))
    firsts = combined.groupBy("imdb_id").agg(
        F.min_by(F.struct("title", "tmdb_id"), order).alias("_f")) \
        .select("imdb_id", F.col("_f.title").alias("_title"), F.col("_f.tmdb_id").alias("_tmdb_id"))
    out = split_hot_join(combined, firsts, "imdb_id", "left")
    return out.select("imdb_id", F.col("_tmdb_id").alias("tmdb_id"), F.col("_title").alias("title"),
                      "country", "service", "change_type", "changed_at", "source_file")


def merge_history(history: DataFrame, entries: DataFrame) -> DataFrame:
    """History plus the new entries not seen before, with every title's first title and tmdb
    id carried to all its rows."""
    return with_first_titles(history, unseen_entries(history, entries))


def by_title(history: DataFrame) -> DataFrame:
    """Nested availability view per title: countries, services, entries, last update, and the
    earliest row's title and tmdb id (ties by source file then service)."""
    order = F.struct("changed_at", "source_file", "service")
    return history.groupBy("imdb_id").agg(
        F.min_by(F.struct("tmdb_id", "title"), order).alias("_f"),
        F.count_distinct(norm("country")).alias("countries"),
        F.count_distinct(F.when(F.col("service") != "unknown", F.col("service"))).alias("services"),
        F.count("*").alias("entries"),
        F.max("changed_at").alias("last_updated"),
    ).select("imdb_id", F.col("_f.tmdb_id").alias("tmdb_id"), F.col("_f.title").alias("title"),
             "countries", "services", "entries", "last_updated")


SPAN = ["imdb_id", "country", "service"]


def availability_spans(history: DataFrame) -> DataFrame:
    """From when until when each title was on a service in a country.

    A removal ends a span and any other change starts one while none is open; removals come last
    among the changes of one instant. ``ended_at`` is null for a span that is still open.
    Entries without a known service are left out. Repeated entries are dropped before they are
    moved, so a window holds the different instants of one title on one service in one country.
    """
    removed = F.coalesce(norm("change_type") == "removed", F.lit(False))
    entries = history.select("imdb_id", norm("country").alias("country"), norm("service").alias("service"), "changed_at",
                             removed.alias("removed")).filter(F.col("service") != "unknown").distinct()
    in_time = Window.partitionBy(*SPAN).orderBy("changed_at", "removed")
    closed = F.coalesce(F.lag("removed").over(in_time), F.lit(True))
    turns = entries.withColumn("closed", closed).filter(F.col("removed") != F.col("closed"))
    return turns.withColumn("ended_at", F.lead("changed_at").over(in_time)).filter(~F.col("removed")).select(
        *SPAN, F.col("changed_at").alias("started_at"), "ended_at")


def lineup_by_day(spans: DataFrame) -> DataFrame:
    """Titles that joined and left each service's line-up in a country on a day, and its size at
    the day's end; only days on which it changed. A title is in it while a span is open at
    the day's end, so one that leaves and returns within a day stays."""
    edge = lambda time, step: F.struct(F.to_date(time).alias("day"), F.lit(step).alias("step"))
    steps = spans.select(*SPAN, F.explode(F.array(edge("started_at", 1), edge("ended_at", -1))).alias("e")).select(*SPAN, "e.*")
    moved = steps.filter("day is not null").groupBy(*SPAN, "day").agg(F.sum("step").alias("step")).filter("step != 0")
    days = moved.groupBy("country", "service", "day").agg(F.count_if(F.col("step") > 0).alias("added"), F.count_if(F.col("step") < 0).alias("removed"))
    so_far = Window.partitionBy("country", "service").orderBy("day")  # a row per day at most
    return days.withColumn("titles", F.sum(F.col("added") - F.col("removed")).over(so_far))


def views_in_spans(spans: DataFrame, facts: DataFrame) -> DataFrame:
    """Total views and weeks with views of every span, also of those without any.

    A week counts from the day a span starts until the day before it ends. Facts are summed by
    title, country, service and week before they are moved, so a title with a large part of
    all facts is spread over its countries and services and leaves each task as few rows.
    """
    weekly = facts.filter(F.col("views") >= 0).groupBy(
        F.substring_index("fc_uid", "_", 1).alias("imdb_id"), norm("country").alias("country"), norm("platform").alias("service"),
        "period_end").agg(F.sum("views").alias("views"))
    s, w = spans.alias("s"), weekly.alias("w")
    within = (F.col("w.period_end") >= F.to_date("s.started_at")) & (
        F.col("s.ended_at").isNull() | (F.col("w.period_end") < F.to_date("s.ended_at")))
    same = [F.col(f"s.{k}") == F.col(f"w.{k}") for k in SPAN]
    return s.join(w, [*same, within], "left").groupBy(*[F.col(f"s.{c}").alias(c) for c in spans.columns]).agg(
        F.coalesce(F.sum("w.views"), F.lit(0)).cast("bigint").alias("total_views"), F.count("w.period_end").alias("weeks"))


def country_titles(history: DataFrame, country: str = "us") -> DataFrame:
    """Titles of one country's changes (case-insensitive), their sorted services, change
    count and the title of the earliest row that has one."""
    h = history.filter(norm("country") == country.strip().lower())
    order = F.struct("changed_at", "source_file", "service")
    return h.groupBy("imdb_id").agg(
        F.min_by("title", F.when(F.col("title").isNotNull(), order)).alias("title"),
        F.array_sort(F.collect_set("service")).alias("services"),
        F.count("*").alias("changes"),
    )


def service_coverage(lookup: DataFrame, history: DataFrame) -> DataFrame:
    """Per service of the lookup: countries offering it, titles with changes on it and the
    latest change."""
    svc = lookup.groupBy(norm("service_id").alias("service_id")).agg(
        F.count_distinct(norm("country_code")).alias("countries"))
    h = history.groupBy(norm("service").alias("service_id")).agg(
        F.count_distinct("imdb_id").alias("titles"), F.max("changed_at").alias("last_change"))
    return svc.join(h, "service_id", "left").select(
        "service_id", "countries", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"), "last_change")


def unlisted_service_changes(history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per (country, service) that the lookup does not list for that country: the history
    entries naming it and their distinct titles. Entries with service 'unknown' are left
    out; country and service compare lower-cased and trimmed."""
    pairs = lookup.select(norm("country_code").alias("country"), norm("service_id").alias("service")).distinct()
    h = history.select(norm("country").alias("country"), norm("service").alias("service"), "imdb_id") \
        .filter(F.col("service") != "unknown")
    # The lookup is a fixed table of a few hundred pairs; broadcast after the size check.
    unlisted = h.join(bounded_broadcast(pairs), ["country", "service"], "left_anti")
    return unlisted.groupBy("country", "service").agg(
        F.count("*").alias("entries"), F.count_distinct("imdb_id").alias("titles"))


def country_payload_services(batches: DataFrame) -> DataFrame:
    """Services listed by ``countries`` payloads: every object-valued key except type and
    source is a country with services [{id, name}]."""
    b = batches.filter((F.lower("source") == "streaming_availability") & (F.col("batch_type") == "countries"))
    e = b.select("file_name", "batch_pos",
                 F.explode(vget("payload", "$", "map<string,variant>")).alias("country_key", "country_doc"))
    e = e.filter(~F.col("country_key").isin("type", "source") & vis_object("country_doc"))
    s = e.select("file_name", "batch_pos", "country_key",
                 F.posexplode(F.coalesce(vget("country_doc", "$.services", "array<variant>"),
                                         F.array().cast("array<variant>"))).alias("svc_pos", "svc"))
    return s.filter(vis_object("svc")).select(
        F.lower(F.trim(F.col("country_key"))).alias("country_code"),
        F.lower(F.trim(vget("svc", "$.id", "string"))).alias("service_id"),
        vget("svc", "$.name", "string").alias("service_name"),
        "file_name", "batch_pos", "svc_pos",
    ).filter(F.col("service_id").isNotNull() & (F.col("service_id") != ""))


def merge_lookup(lookup: DataFrame, payload: DataFrame) -> DataFrame:
    """Deep-merge payload services into the lookup by (country, service): a payload name
    overrides the stored one, the newest file name winning; services counted per country."""
    newest = payload.groupBy("country_code", "service_id").agg(
        F.max_by("service_name", F.struct("file_name", "batch_pos", "svc_pos")).alias("new_name"))
    old = lookup.select(norm("country_code").alias("country_code"), norm("service_id").alias("service_id"),
                        "service_name").groupBy("country_code", "service_id") \
        .agg(F.first("service_name").alias("old_name"))
    merged = old.join(newest, ["country_code", "service_id"], "full").select(
        "country_code", "service_id", F.coalesce("new_name", "old_name").alias("service_name"))
    counts = merged.groupBy("country_code").agg(F.count_distinct("service_id").cast("int").alias("service_count"))
    return merged.join(counts, "country_code")

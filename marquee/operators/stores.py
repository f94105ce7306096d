"""Target-store writers of the router: title upsert, viewership records and the signal log."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.cleaning import is_empty, nullify_empty
from marquee.functions.dates import name_stamp
from marquee.operators import availability as av
from marquee.operators import feeds as fx
from marquee.operators.merge import FeedSpec, apply_patch, catalog_keys, match_feed, owners
from marquee.session import bounded_broadcast, materialize, single_row
from marquee.sources.landed import vget, vis_object

UPSERT_COLUMNS = [("tmdb_popularity", "popularity"), ("tmdb_score", "vote_average"),
                  ("tmdb_vote_count", "vote_count")]
SIGNAL_CLASSES = ["social_signals", "financial_data", "news_events"]


@dataclass
class UpsertResult:
    """An upsert as the few rows that it changes and adds, all computed and stored."""
    patch: DataFrame     # row_pos and, for each target, the new value of a changed cell or null
    targets: list[str]
    added: DataFrame     # the new rows, with the catalog's schema

    def applied(self, catalog: DataFrame) -> DataFrame:
        """The whole catalog after the upsert, with ``is_new``; the catalog is read once."""
        marked = catalog if "is_new" in catalog.columns else catalog.withColumn("is_new", F.lit(False))
        return apply_patch(marked, self.patch, self.targets).unionByName(self.added.withColumn("is_new", F.lit(True)))

    @property
    def counts(self) -> DataFrame:
        """One row: how many titles are new and how many known ones changed."""
        return single_row(self.added.agg(F.count("*").alias("new_titles")),
                          self.patch.agg(F.count("*").alias("updated_titles")))


def title_records(classified: DataFrame) -> DataFrame:
    """TMDB items of batches classed title_metadata or trending_data."""
    b = classified.filter(F.col("data_class").isin("title_metadata", "trending_data"))
    return fx.tmdb_items(b).filter(F.col("tmdb_id") != 0)


def _changed_cells(catalog: DataFrame, wanted: DataFrame, targets: list[str], fill: bool) -> DataFrame:
    """The cells of the rows in ``wanted`` that its non-null values change: only empty ones with
    ``fill``, else all that differ. Only the target columns of the catalog are read."""
    schema = catalog.schema
    cells = catalog.select("row_pos", *targets).join(bounded_broadcast(wanted), "row_pos")
    new = {}
    for t in targets:
        value = F.col(f"__new_{t}").cast(schema[t].dataType)
        free = is_empty(t, schema[t].dataType) if fill else ~value.eqNullSafe(F.col(t))
        new[t] = F.when(value.isNotNull() & free, value)
    changed = cells.select("row_pos", *[v.alias(f"__new_{t}") for t, v in new.items()])
    return materialize(changed.filter(reduce(or_, [F.col(f"__new_{t}").isNotNull() for t in targets])))


def _aligned(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rows`` with the catalog's schema; columns they lack are null."""
    return materialize(rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in catalog.schema.fields]))


def _last_row(catalog: DataFrame) -> int:
    top = catalog.agg(F.max("row_pos")).first()[0]
    return -1 if top is None else top


def with_new_flag(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """A published upsert of ``catalog`` with ``is_new``; new rows stand after all others."""
    return snapshot.withColumn("is_new", F.col("row_pos") > _last_row(catalog))


def upsert_titles(catalog: DataFrame, records: DataFrame) -> UpsertResult:
    """Update three score columns of known titles and append unknown ones.

    A known title (matched to the catalog row with the greatest row_pos) takes, per column,
    the last non-null value in feed order (file name, batch, item) when it differs. An
    unknown tmdb_id becomes one new row from its latest item, aligned to the catalog schema
    with every other column null; its row_pos is placed after the catalog's greatest.
    """
    order = F.struct("file_name", "batch_pos", "item_pos")
    per_id = materialize(records.groupBy("tmdb_id").agg(
        *[F.max_by(F.col(src), F.when(F.col(src).isNotNull(), order)).alias(src) for _, src in UPSERT_COLUMNS],
        F.max_by(F.struct("title", "premiere", "original_language", "overview"), order).alias("_latest"),
    ))
    keys = catalog.select("row_pos", F.lit(None).cast("string").alias("imdb_key"),
                          F.when(F.col("tmdb_id") != 0, F.col("tmdb_id")).alias("tmdb_key"))
    own = owners(keys, "tmdb", per_id.select("tmdb_id")).select(F.col("key").alias("tmdb_id"), "owner_row")
    matched = materialize(per_id.join(own, "tmdb_id", "left"))

    targets = [dst for dst, _ in UPSERT_COLUMNS]
    patch = matched.filter(F.col("owner_row").isNotNull()).select(
        F.col("owner_row").alias("row_pos"), *[F.col(src).alias(f"__new_{dst}") for dst, src in UPSERT_COLUMNS])
    new_rows = matched.filter(F.col("owner_row").isNull()).select(
        # Twice the size of the id, less one if positive: different for every id and above 0.
        (F.lit(_last_row(catalog)).cast("bigint") + 2 * F.abs("tmdb_id") - F.when(F.col("tmdb_id") > 0, 1).otherwise(0)).alias("row_pos"),
        "tmdb_id",
        F.col("_latest.title").alias("title"),
        F.col("_latest.premiere").alias("premiere_date"),
        F.col("_latest.original_language").alias("original_language"),
        F.col("_latest.overview").alias("overview"),
    )
    return UpsertResult(_changed_cells(catalog, patch, targets, fill=False), targets, _aligned(new_rows, catalog))


# Catalog columns that a ranking title fills, and the record's names for them.
RANKING_COLUMNS = [("title", "title"), ("premiere_date", "premiere"), ("overview", "description"),
                   ("runtime_minutes", "length"), ("budget", "budget"), ("flixpatrol_id", "flixpatrol_id")]


def has_title_key() -> Column:
    """Whether a ranking title can be told by an IMDb or a TMDB id."""
    return (F.coalesce("imdb_id", F.lit("")) != "") | (F.coalesce("tmdb_id", F.lit(0)) != 0)


def upsert_ranking_titles(catalog: DataFrame, records: DataFrame) -> UpsertResult:
    """Fill empty cells of known titles from ranking title records and append unknown ones.

    One record per ranking id counts, the first in feed order (newest file name, then file,
    batch and item). It reaches the catalog row with the greatest row_pos that holds its IMDb id,
    else its TMDB id, both as the catalog was before. Of several records that reach one row the
    first with a value fills the cell. Records that reach none become a row each.
    """
    order = F.struct("file_name", -F.col("file_id"), -F.col("batch_pos"), -F.col("item_pos"))
    named = records.filter(has_title_key()).withColumn("order", order)
    first = named.groupBy("flixpatrol_id").agg(F.max_by(F.struct(*named.columns), "order").alias("r")).select(
        "r.*", F.col("r.imdb_id").alias("imdb_key"), F.when(F.col("r.tmdb_id") != 0, F.col("r.tmdb_id")).alias("tmdb_key"))
    matched = materialize(match_feed(materialize(first), FeedSpec("flixpatrol", 1, ("imdb", "tmdb"), ()), catalog_keys(catalog)))

    schema, targets = catalog.schema, [dst for dst, _ in RANKING_COLUMNS]
    value = {dst: nullify_empty(F.col(src).cast(schema[dst].dataType), schema[dst].dataType) for dst, src in RANKING_COLUMNS}
    patch = matched.filter(F.col("row_pos").isNotNull()).groupBy("row_pos").agg(*[
        F.max_by(v, F.when(v.isNotNull(), F.col("order"))).alias(f"__new_{dst}") for dst, v in value.items()])
    new_rows = matched.filter(F.col("row_pos").isNull()).select(
        (F.lit(_last_row(catalog) + 1).cast("bigint") + F.monotonically_increasing_id()).alias("row_pos"),
        "imdb_id", "tmdb_id", *[v.alias(dst) for dst, v in value.items()])
    return UpsertResult(_changed_cells(catalog, patch, targets, fill=True), targets, _aligned(new_rows, catalog))


def upsert_feeds(catalog: DataFrame, records: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Both upserts of routed records in turn: (the whole catalog afterwards with ``is_new``, one
    row with the number of new titles and of known ones that changed)."""
    titles = upsert_titles(catalog, records["title_items"])
    with_titles = titles.applied(catalog)
    ranked = upsert_ranking_titles(with_titles.drop("is_new"), records["ranking_titles"])
    added = titles.added.select("row_pos").union(ranked.added.select("row_pos"))
    changed = titles.patch.select("row_pos").union(ranked.patch.select("row_pos")).distinct().join(added, "row_pos", "left_anti")
    counts = single_row(added.agg(F.count("*").alias("new_titles")), changed.agg(F.count("*").alias("updated_titles")))
    return ranked.applied(with_titles), counts


VIEWERSHIP_COLUMNS = ["file_id", "batch_pos", "record_pos", "imdb_id", "tmdb_id", "title", "views", "hours_viewed",
                      "points", "ranking", "collection_date"]


def viewership_records(classified: DataFrame) -> DataFrame:
    """Ranking-feed viewership records of batches classed viewership_data, with the
    collection day taken from the file name."""
    b = classified.filter(F.col("data_class") == "viewership_data")
    keep = ["file_id", "file_name", "batch_pos", "source"]
    items = fx._explode_items(b, fx.vget("payload", "$.data", "array<variant>"), "item_pos", "item", keep)
    inner = F.variant_get(F.col("item"), "$.data", "variant")
    e = F.when(fx.vis_object(inner), inner).otherwise(F.col("item"))
    ents = items.withColumn("e", e).filter(fx.vis_object("e"))
    v = F.col("e")
    day = F.date_format(F.try_to_date(F.substring(name_stamp(F.col("file_name")), 1, 8), "yyyyMMdd"),
                        "yyyy-MM-dd")
    return ents.select(
        "file_id", "batch_pos", F.col("item_pos").alias("record_pos"), F.lower("source").alias("source"),
        F.coalesce(fx.vget(v, "$.imdb_id", "string"), fx._imdb_from_feed(F.variant_get(v, "$.imdbId", "variant")))
        .alias("imdb_id"),
        F.coalesce(fx.vget(v, "$.tmdb_id", "bigint"), fx.vget(v, "$.tmdbId", "bigint")).alias("tmdb_id"),
        fx.vget(v, "$.title", "string").alias("title"),
        fx.vget(v, "$.views", "bigint").alias("views"),
        fx.vget(v, "$.hours_viewed", "double").alias("hours_viewed"),
        fx.vget(v, "$.points", "double").alias("points"),
        fx.vget(v, "$.rank", "int").alias("ranking"),
        day.alias("collection_date"),
    )


def signal_records(classified: DataFrame, as_of: str) -> DataFrame:
    """Social, financial and news batches as typed signal records."""
    b = classified.filter(F.col("data_class").isin(SIGNAL_CLASSES))
    return b.select("file_id", "batch_pos", F.col("data_class").alias("signal_type"), "source",
                    F.lit(as_of).cast("timestamp_ntz").alias("signal_time"),
                    F.to_json(F.col("payload")).alias("data"))


def unwritten_batches(routed: DataFrame) -> DataFrame:
    """Routed batches that no writer of their target takes: for the catalog all but TMDB title
    lists and ranking titles, for the country lookup all but country payloads, and for the views store
    and the availability history those without the list of records that their writer reads."""
    source, kind = F.lower("source"), F.col("batch_type")
    has_records = lambda key: F.coalesce(F.exists(vget("payload", f"$.{key}", "array<variant>"), vis_object), F.lit(False))
    titles = (source == "tmdb") & ~kind.contains("genres") | (source == "flixpatrol") & (kind == "titles") & has_records("data")
    taken = (
        F.when(F.col("target") == "BFD", titles)
        .when(F.col("target") == "COMPONENTS", (source == "streaming_availability") & (kind == "countries"))
        .when(F.col("target") == "VIEWS_TRAINING", has_records("data"))
        .when(F.col("target") == "PLATFORM_MASTER", has_records("changes"))
        .otherwise(F.lit(True)))
    return routed.filter(~taken).select("file_id", "file_name", "batch_pos", "source", "batch_type", "data_class", "record_count",
                                        F.to_json("element").alias("envelope"), "target")


def store_records(routed: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """What routed batches hold for the target stores, as one narrow table per kind of record."""
    of = lambda target: routed.filter(F.col("target") == target)
    return {
        "title_items": title_records(of("BFD")),
        "ranking_titles": fx.ranking_title_records(of("BFD")),
        "viewership": viewership_records(of("VIEWS_TRAINING")),
        "country_services": av.country_payload_services(of("COMPONENTS")),
        "availability": av.history_entries(fx.resolve_changes(of("PLATFORM_MASTER"))),
        "signals": signal_records(of("ABSTRACT_DATA"), as_of),
        "unwritten": unwritten_batches(routed),
        "skipped": of("SKIP").select("file_id", "file_name", "batch_pos", "source", "batch_type", "skip_reason", "record_count"),
    }


def write_audit(routed: DataFrame) -> DataFrame:
    """Per batch with records for a store: its target and key field, the number of records, and the
    keys of its first five records that have one. A record's key is its IMDb id, or its TMDB id
    if it has none; TMDB titles go by their TMDB id alone."""
    kinds = [
        ("BFD", "tmdb_id", fx.tmdb_items(routed), "item_pos"),
        ("BFD", "imdb_id", fx.ranking_title_records(routed), "item_pos"),
        ("VIEWS_TRAINING", "imdb_id", viewership_records(routed), "record_pos"),
        ("PLATFORM_MASTER", "imdb_id", fx.availability_changes(routed), "change_pos"),
    ]
    rows = None
    for target, field, records, pos in kinds:
        tmdb = F.when(F.col("tmdb_id") != 0, F.col("tmdb_id").cast("string"))
        key = tmdb if field == "tmdb_id" else F.coalesce(F.when(F.col("imdb_id") != "", F.col("imdb_id")), tmdb)
        found = records.select("file_id", "batch_pos", F.lit(target).alias("target"), F.lit(field).alias("key_field"), F.col(pos).alias("pos"), key.alias("key"))
        rows = found if rows is None else rows.union(found)
    keyed = F.when(F.col("key").isNotNull(), F.struct("pos", "key"))
    return rows.groupBy("file_id", "batch_pos", "target", "key_field").agg(
        F.count("*").alias("records"), F.slice(F.array_sort(F.collect_list(keyed)), 1, 5)["key"].alias("sample_keys"))

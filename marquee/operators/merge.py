"""Rule-driven catalog merge with a cell-level change log.

Three feeds update the wide catalog in a fixed priority order (TMDB, then the platform catalog,
then FlixPatrol). Each feed carries rules that either OVERWRITE a cell when the new value is
non-empty and differs, or FILL a cell only while it is empty. Each feed sees the earlier
feeds' writes, and within a feed items apply in feed order.

No rule writes a key column, so every feed is matched against the original catalog and the
sequential process collapses into one pass:

1. Catalog keys are read for the rows whose keys occur in the feeds only (a semi-join against
   the feed key set, which is small and broadcast after a size check), and each key's owner is
   the row with the greatest ``row_pos``.
2. Matched feed items become a long table of non-empty candidates
   ``(row_pos, column_name, seq, mode, value)``.
3. Per ``(row_pos, column_name)``, ordered by ``seq``: every OVERWRITE candidate is kept, a
   FILL candidate only when it is the first candidate and the original cell is empty. A kept
   candidate is a change when it differs from the previous kept value (or the original cell).
4. The last kept value per cell forms a narrow patch that is joined to the wide catalog once
   and applied with a single ``withColumns``; the catalog itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.cleaning import (
    EMPTY_TOKENS, imdb_strict, is_empty, strip_ws,
)
from marquee.session import bounded_broadcast, fits_broadcast, materialize

OVERWRITE = "overwrite"
FILL = "fill"


@dataclass(frozen=True)
class Rule:
    """Set catalog column ``target`` from feed column ``value`` in ``mode``."""
    target: str
    value: str
    mode: str


@dataclass(frozen=True)
class FeedSpec:
    """How one feed reaches the catalog: its name, priority, key order and rules.

    ``keys`` lists the match keys in fallback order: 'imdb', 'tmdb' or both. A later key is
    tried when the earlier one is absent or has no owner.
    """
    source: str
    priority: int
    keys: tuple[str, ...]
    rules: tuple[Rule, ...]


@dataclass
class MergeResult:
    merged: DataFrame        # the whole catalog after the merge, same schema
    changes: DataFrame       # one row per cell change
    matches: DataFrame       # one row per de-duplicated feed item, with row_pos or null
    patch: DataFrame         # row_pos and the final value of every changed cell
    targets: list[str] = field(default_factory=list)


def _no_hint(df: DataFrame) -> DataFrame:
    return df


def _materialize_feeds(feeds: list[tuple[FeedSpec, DataFrame]]) -> tuple[list[tuple[FeedSpec, DataFrame]], bool]:
    """Compute all prepared feeds in one job: stacked (each row tagged with its feed) and
    checkpointed once, then split back by tag into their own columns. Returns the feeds and
    whether all of them together are small enough to be broadcast."""
    stacked = None
    for spec, feed in feeds:
        tagged = feed.withColumn("_feed", F.lit(spec.source))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    stacked = materialize(stacked)
    split = [(spec, stacked.filter(F.col("_feed") == spec.source).select(*feed.columns)) for spec, feed in feeds]
    return split, fits_broadcast(stacked)


# --- rule sets ---------------------------------------------------------------------------

def tmdb_rules() -> FeedSpec:
    return FeedSpec("tmdb", 1, ("tmdb",), (
        Rule("tmdb_popularity", "popularity", OVERWRITE),
        Rule("tmdb_score", "vote_average", OVERWRITE),
        Rule("premiere_date", "premiere", FILL),
        Rule("original_language", "original_language", FILL),
        Rule("overview", "overview", FILL),
    ))


def platform_catalog_rules() -> FeedSpec:
    return FeedSpec("disney_plus", 2, ("imdb",), (
        Rule("imdb_score", "imdb_score", FILL),
        Rule("imdb_vote_count", "imdb_votes", FILL),
        Rule("tmdb_score", "tmdb_score", FILL),
        Rule("tmdb_popularity", "tmdb_popularity", FILL),
        Rule("age_certification", "age_certification", FILL),
        Rule("runtime_minutes", "runtime", FILL),
        Rule("genres", "genres", FILL),
        Rule("streaming_platform_us", "platform_name", FILL),
    ))


def ranking_rules(catalog_columns: list[str]) -> FeedSpec:
    # The description fills the tagline; only a catalog without a tagline column takes it
    # as the overview.
    desc_target = "tagline" if "tagline" in catalog_columns else "overview"
    return FeedSpec("flixpatrol", 3, ("imdb", "tmdb"), (
        Rule("flixpatrol_id", "flixpatrol_id", OVERWRITE),
        Rule("flixpatrol_points", "points", OVERWRITE),
        Rule("flixpatrol_rank", "rank", OVERWRITE),
        Rule("premiere_date", "premiere", FILL),
        Rule("runtime_minutes", "length", FILL),
        Rule("budget", "budget", FILL),
        Rule(desc_target, "description", FILL),
    ))


def legacy_rules(catalog_columns: list[str]) -> list[FeedSpec]:
    """The older ingest rule set: no TMDB overview, no ranking points or rank, and the
    Wikipedia link filled from the ranking feed."""
    desc_target = "tagline" if "tagline" in catalog_columns else "overview"
    return [
        FeedSpec("tmdb", 1, ("tmdb",), (
            Rule("tmdb_popularity", "popularity", OVERWRITE),
            Rule("tmdb_score", "vote_average", OVERWRITE),
            Rule("premiere_date", "premiere", FILL),
            Rule("original_language", "original_language", FILL),
        )),
        platform_catalog_rules(),
        FeedSpec("flixpatrol", 3, ("imdb", "tmdb"), (
            Rule("flixpatrol_id", "flixpatrol_id", OVERWRITE),
            Rule("premiere_date", "premiere", FILL),
            Rule("runtime_minutes", "length", FILL),
            Rule("budget", "budget", FILL),
            Rule(desc_target, "description", FILL),
            Rule("wikipedia_link", "wikipedia_link", FILL),
        )),
    ]


def default_rules(catalog_columns: list[str]) -> list[FeedSpec]:
    return [tmdb_rules(), platform_catalog_rules(), ranking_rules(catalog_columns)]


# --- feed preparation ---------------------------------------------------------------------

def first_in_feed_order(df: DataFrame, key: str) -> DataFrame:
    """The whole first record per ``key`` in feed order (file name descending, then batch
    and item position ascending), so the newest file wins.

    Planned as a grouped ``max_by`` rather than a window, so a hot key is pre-aggregated
    map-side instead of landing whole in one task.
    """
    cols = [c for c in df.columns]
    order = F.struct(F.col("file_name"), -F.col("batch_pos"), -F.col("item_pos"))
    picked = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
    return picked.select("_r.*")


def prepare_tmdb_feed(items: DataFrame) -> DataFrame:
    """TMDB items, first per raw id, shaped for matching."""
    first = first_in_feed_order(items, "tmdb_id")
    return first.select(
        "file_name", "batch_pos", "item_pos",
        F.col("tmdb_id").cast("string").alias("item_key"),
        F.lit(None).cast("string").alias("imdb_key"),
        F.col("tmdb_id").alias("tmdb_key"),
        "popularity", "vote_average", "premiere", "original_language", "overview",
        "title", F.col("genre_ids").alias("genre_list"),
    )


def prepare_platform_feed(items: DataFrame) -> DataFrame:
    """Platform catalog items, first per raw IMDb id, shaped for matching."""
    first = first_in_feed_order(items, "imdb_id")
    return first.select(
        "file_name", "batch_pos", "item_pos",
        F.col("imdb_id").alias("item_key"),
        strip_ws("imdb_id").alias("imdb_key"),
        F.lit(None).cast("bigint").alias("tmdb_key"),
        "imdb_score", "imdb_votes", "tmdb_score", "tmdb_popularity", "age_certification",
        "runtime", "genres", F.lit("Disney+").alias("platform_name"),
        "title", F.col("release_year").cast("string").alias("premiere"),
        F.split(F.col("genres"), "; ").alias("genre_list"),
        F.col("description").alias("overview"),
    )


def prepare_ranking_feed(records: DataFrame) -> DataFrame:
    """FlixPatrol title records, first per raw id, shaped for matching."""
    first = first_in_feed_order(records, "flixpatrol_id")
    return first.select(
        "file_name", "batch_pos", "item_pos",
        F.col("flixpatrol_id").alias("item_key"),
        F.col("imdb_id").alias("imdb_key"),
        F.col("tmdb_id").alias("tmdb_key"),
        "flixpatrol_id", "points", "rank", "premiere", "length", "budget", "description",
        "wikipedia_link", "title",
        F.lit(None).cast("array<string>").alias("genre_list"),
        F.col("description").alias("overview"),
    )


# --- key owners ---------------------------------------------------------------------------

def catalog_keys(catalog: DataFrame, imdb_mode: str = "stripped",
                 tokens: list[str] = EMPTY_TOKENS) -> DataFrame:
    """(row_pos, imdb_key, tmdb_key) of every catalog row; empty keys are null and tmdb_id 0
    owns nothing. ``imdb_mode`` 'strict' also normalises digit-only ids."""
    imdb = F.col("imdb_id")
    if imdb_mode == "strict":
        key = imdb_strict(imdb)
    else:
        key = F.when(is_empty(imdb, T.StringType(), tokens), F.lit(None).cast("string")).otherwise(strip_ws(imdb))
    tmdb = F.col("tmdb_id")
    return catalog.select(
        "row_pos",
        key.alias("imdb_key"),
        F.when(tmdb.isNotNull() & (tmdb != 0), tmdb).cast("bigint").alias("tmdb_key"),
    )


def owners(keys: DataFrame, kind: str, wanted: DataFrame | None = None,
           side: Callable[[DataFrame], DataFrame] = bounded_broadcast) -> DataFrame:
    """Owner row per key: the greatest row_pos among rows carrying it, with the row count.

    With ``wanted`` (a one-column frame of keys) only those keys are resolved; the key set
    goes through ``side`` (by default a broadcast after a size check), so the catalog is
    scanned but its keys are not shuffled.
    """
    col = f"{kind}_key"
    k = keys.select("row_pos", F.col(col).alias("key")).filter(F.col("key").isNotNull())
    if wanted is not None:
        w = wanted.select(F.col(wanted.columns[0]).cast(k.schema["key"].dataType).alias("key")) \
            .filter(F.col("key").isNotNull()).distinct()
        k = k.join(side(w), "key", "left_semi")
    return k.groupBy("key").agg(F.max("row_pos").alias("owner_row"), F.count("*").alias("rows"))


def match_feed(feed: DataFrame, spec: FeedSpec, keys: DataFrame,
               side: Callable[[DataFrame], DataFrame] = bounded_broadcast) -> DataFrame:
    """Attach the owning catalog row to every feed item, trying ``spec.keys`` in order."""
    out = feed
    matched = None
    for i, kind in enumerate(spec.keys):
        own = owners(keys, kind, feed.select(f"{kind}_key"), side)
        alias = f"_row_{i}"
        out = out.join(own.select(F.col("key").alias(f"{kind}_key"), F.col("owner_row").alias(alias)),
                       f"{kind}_key", "left")
        matched = F.col(alias) if matched is None else F.coalesce(matched, F.col(alias))
    used = F.when(F.lit(False), F.lit(None).cast("string"))
    for i, kind in enumerate(spec.keys):
        used = used.when(F.col(f"_row_{i}").isNotNull(), F.lit(kind))
    out = out.withColumn("row_pos", matched).withColumn("match_key", used)
    return out.drop(*[f"_row_{i}" for i in range(len(spec.keys))]) \
        .withColumn("source", F.lit(spec.source)).withColumn("priority", F.lit(spec.priority))


# --- candidates and resolution ------------------------------------------------------------

def _candidates(matched: DataFrame, spec: FeedSpec, schema: T.StructType,
                tokens: list[str]) -> DataFrame:
    names = set(schema.fieldNames())
    cells = []
    for r in spec.rules:
        if r.target not in names:
            continue  # the catalog schema is closed: unknown targets are ignored
        dtype = schema[r.target].dataType
        v = F.col(r.value).cast(dtype)
        cells.append(F.struct(
            F.lit(r.target).alias("column_name"),
            F.lit(r.mode).alias("mode"),
            v.cast("string").alias("value"),
            is_empty(v, dtype, tokens).alias("value_empty"),
        ))
    if not cells:
        return None
    return (
        matched.filter(F.col("row_pos").isNotNull())
        .select("row_pos", "source", "priority", "file_name", "batch_pos", "item_pos", "item_key",
                F.explode(F.array(*cells)).alias("c"))
        .filter(~F.col("c.value_empty"))
        .select("row_pos", "source", "priority", "file_name", "batch_pos", "item_pos", "item_key",
                "c.column_name", "c.mode", "c.value")
    )


def _originals(catalog: DataFrame, rows: DataFrame, targets: list[str],
               tokens: list[str], side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Original text and emptiness of every target cell of the touched rows."""
    schema = catalog.schema
    narrow = catalog.select("row_pos", *targets).join(side(rows), "row_pos", "left_semi")
    cells = [F.struct(F.lit(t).alias("column_name"),
                      F.col(t).cast("string").alias("orig_value"),
                      is_empty(F.col(t), schema[t].dataType, tokens).alias("orig_empty"))
             for t in targets]
    return narrow.select("row_pos", F.explode(F.array(*cells)).alias("c")) \
        .select("row_pos", "c.column_name", "c.orig_value", "c.orig_empty")


def merge(catalog: DataFrame, feeds: list[tuple[FeedSpec, DataFrame]], imdb_mode: str = "stripped",
          tokens: list[str] = EMPTY_TOKENS) -> MergeResult:
    """Apply the feeds' rules to the catalog in priority order.

    ``feeds`` pairs each rule set with its prepared feed (see ``prepare_*``). Returns the
    merged catalog, the change log, per-item matches and the patch.
    """
    schema = catalog.schema
    keys = catalog_keys(catalog, imdb_mode, tokens)
    # Feeds are materialized so each is parsed once. Every side table of the merge (a feed's
    # key set, the touched rows, the patch) holds at most one row per feed item, so the
    # size of the feeds bounds them all: below the limit they are broadcast and the catalog is
    # never shuffled; above it they take ordinary shuffle joins.
    feeds, small = _materialize_feeds(feeds)
    side = F.broadcast if small else _no_hint
    matched_all = []
    cands = []
    for spec, feed in feeds:
        m = match_feed(feed, spec, keys, side)
        matched_all.append(m.select("source", "priority", "file_name", "batch_pos", "item_pos",
                                    "item_key", "row_pos", "match_key", "title", "premiere", "overview",
                                    "genre_list"))
        c = _candidates(m, spec, schema, tokens)
        if c is not None:
            cands.append(c)
    targets = sorted({r.target for spec, _ in feeds for r in spec.rules if r.target in schema.fieldNames()})
    matches = matched_all[0]
    for m in matched_all[1:]:
        matches = matches.unionByName(m)

    cand = cands[0]
    for c in cands[1:]:
        cand = cand.unionByName(c)
    cand = materialize(cand)

    rows = cand.select("row_pos").distinct()
    orig = _originals(catalog, rows, targets, tokens, side)
    cell = Window.partitionBy("row_pos", "column_name")
    order = [F.col("priority").asc(), F.col("file_name").desc(), F.col("batch_pos").asc(),
             F.col("item_pos").asc()]
    joined = cand.join(orig, ["row_pos", "column_name"], "left")
    ranked = joined.withColumn("rn", F.row_number().over(cell.orderBy(*order)))
    kept = ranked.filter((F.col("mode") == OVERWRITE) | ((F.col("rn") == 1) & F.col("orig_empty")))
    kept = kept.withColumn("prev", F.lag("value").over(cell.orderBy(*order))) \
        .withColumn("krn", F.row_number().over(cell.orderBy(*order)))
    is_change = F.when(F.col("krn") == 1, F.col("orig_empty") | ~F.col("value").eqNullSafe(F.col("orig_value"))) \
        .otherwise(~F.col("value").eqNullSafe(F.col("prev")))
    old = F.when(F.col("krn") == 1, F.col("orig_value")).otherwise(F.col("prev"))
    changed = kept.withColumn("is_change", is_change).filter("is_change").withColumn("old_value", old)
    changes = materialize(changed.select(
        "row_pos", "column_name",
        F.row_number().over(cell.orderBy(*order)).alias("seq"),
        "source", "item_key", "old_value", F.col("value").alias("new_value"),
        "priority", "file_name", "batch_pos", "item_pos",
    ))

    last = changes.groupBy("row_pos", "column_name").agg(F.max_by("new_value", "seq").alias("value"))
    patch = last.groupBy("row_pos").agg(*[
        F.first(F.when(F.col("column_name") == t, F.col("value")), ignorenulls=True).alias(f"__new_{t}")
        for t in targets
    ])
    merged = apply_patch(catalog, patch, targets, side)
    return MergeResult(merged=merged, changes=changes, matches=matches, patch=patch, targets=targets)


def apply_patch(catalog: DataFrame, patch: DataFrame, targets: list[str],
                side: Callable[[DataFrame], DataFrame] = bounded_broadcast) -> DataFrame:
    """Join the narrow patch to the wide catalog once and replace patched cells.

    The patch holds only changed rows, so it is broadcast after a size check and the
    catalog keeps its partitioning; column order and types are unchanged.
    """
    schema = catalog.schema
    joined = catalog.join(side(patch), "row_pos", "left")
    replaced = {t: F.coalesce(F.col(f"__new_{t}").cast(schema[t].dataType), F.col(t)) for t in targets}
    return joined.withColumns(replaced).select(*schema.fieldNames())


def merge_stats(result: MergeResult) -> DataFrame:
    """Changed items and cells per source and in total, and unmatched items for the feeds
    matched by TMDB id or with a fallback (null for the platform catalog)."""
    ch = result.changes.groupBy("source").agg(
        F.count_distinct("item_key").alias("items_changed"), F.count("*").alias("cells_changed"))
    um = result.matches.groupBy("source").agg(F.count_if(F.col("row_pos").isNull()).alias("unmatched"))
    per = um.join(ch, "source", "left").select(
        "source",
        F.coalesce("items_changed", F.lit(0)).cast("bigint").alias("items_changed"),
        F.coalesce("cells_changed", F.lit(0)).cast("bigint").alias("cells_changed"),
        F.when(F.col("source") == "disney_plus", F.lit(None)).otherwise(F.col("unmatched")).cast("bigint")
        .alias("unmatched"),
    )
    total = per.agg(
        F.lit("total").alias("source"),
        F.coalesce(F.sum("items_changed"), F.lit(0)).cast("bigint").alias("items_changed"),
        F.coalesce(F.sum("cells_changed"), F.lit(0)).cast("bigint").alias("cells_changed"),
        F.coalesce(F.sum("unmatched"), F.lit(0)).cast("bigint").alias("unmatched"),
    )
    return per.unionByName(total)


def feed_match_rates(result: MergeResult) -> DataFrame:
    """Per feed: de-duplicated items, items matched through the IMDb id and through the TMDB
    id (first key that found an owner), unmatched items, and catalog rows that more than one
    item of the feed reached."""
    m = result.matches
    per = m.groupBy("source").agg(
        F.count("*").alias("items"),
        F.count_if(F.col("match_key") == "imdb").alias("by_imdb"),
        F.count_if(F.col("match_key") == "tmdb").alias("by_tmdb"),
        F.count_if(F.col("row_pos").isNull()).alias("unmatched"),
    )
    shared = m.filter(F.col("row_pos").isNotNull()).groupBy("source", "row_pos").agg(F.count("*").alias("_n")) \
        .groupBy("source").agg(F.count_if(F.col("_n") > 1).alias("shared_rows"))
    return per.join(shared, "source", "left").select(
        "source", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ["items", "by_imdb", "by_tmdb", "unmatched", "shared_rows"]])


def column_update_counts(changes: DataFrame, k: int = 12) -> DataFrame:
    """Changes per target column, ranked by count then name; the top ``k`` are kept."""
    counts = changes.groupBy("column_name").agg(F.count("*").alias("changes"))
    w = Window.orderBy(F.col("changes").desc(), F.col("column_name").asc())
    # One row per catalog column at most, so a global ranking is cheap.
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def update_digest(result: MergeResult, n: int = 25) -> DataFrame:
    """The first ``n`` changed feed items in merge order: change count, year, first three
    genres and the overview cut to 200 characters plus '...' when longer."""
    per_item = result.changes.groupBy("source", "item_key").agg(
        F.count("*").alias("changes"), F.min("priority").alias("priority"))
    items = result.matches.join(per_item.drop("priority"), ["source", "item_key"])
    ov = F.col("overview")
    digest = items.select(
        "source", "item_key", "row_pos", "title", "changes",
        F.substring(F.col("premiere"), 1, 4).alias("year"),
        F.array_join(F.slice(F.col("genre_list"), 1, 3), ", ").alias("genres"),
        F.when(is_empty("overview"), F.lit(None).cast("string"))
        .when(F.length(ov) > 200, F.concat(F.substring(ov, 1, 200), F.lit("..."))).otherwise(ov).alias("overview"),
        "priority", "file_name", "batch_pos", "item_pos",
    )
    top = digest.orderBy(F.col("priority").asc(), F.col("file_name").desc(), F.col("batch_pos").asc(),
                         F.col("item_pos").asc()).limit(n)
    w = Window.orderBy(F.col("priority").asc(), F.col("file_name").desc(), F.col("batch_pos").asc(),
                       F.col("item_pos").asc())
    return top.withColumn("digest_pos", F.row_number().over(w).cast("int")).select(
        "digest_pos", "source", "item_key", "title", "changes", "year", "genres", "overview")


def key_owner_table(catalog: DataFrame) -> DataFrame:
    """Every catalog key with its owner (the last row carrying it) and its row count."""
    keys = catalog_keys(catalog)
    imdb = owners(keys, "imdb").select(F.lit("imdb").alias("key_kind"), F.col("key").alias("key_value"),
                                       "owner_row", "rows")
    tmdb = owners(keys, "tmdb").select(F.lit("tmdb").alias("key_kind"),
                                       F.col("key").cast("string").alias("key_value"), "owner_row", "rows")
    return imdb.unionByName(tmdb)

"""Feed extraction: typed record tables from landed batches.

Every function takes the batch table of :func:`marquee.sources.landed.batches` and returns a
flat DataFrame keyed by the record's position ``(file_id, batch_pos, item_pos)``, so later jobs
can restore feed order without relying on row order. Positions come from ``posexplode`` of
variant arrays; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.cleaning import imdb_lenient, is_empty
from marquee.session import bounded_broadcast, materialize
from marquee.sources.landed import (
    readable, vfirst_nonempty_text, vfirst_present, vget, vhas, vis_array, vis_object,
)


def _no_items() -> Column:
    return F.array().cast("array<variant>")


def _lower_source(name: str) -> Column:
    return F.lower(F.col("source")) == name


def _explode_items(df: DataFrame, items: Column, pos: str, item: str, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.posexplode(F.coalesce(items, _no_items())).alias(pos, item)) \
        .withColumn(pos, F.col(pos).cast("int"))


def tmdb_media_type(batch_type: Column) -> Column:
    """'tv' when the batch type names TV or airing lists, else 'movie'."""
    return F.when(batch_type.contains("tv") | batch_type.contains("airing"), F.lit("tv")).otherwise(F.lit("movie"))


def tmdb_items(batches: DataFrame) -> DataFrame:
    """TMDB title items: objects of ``payload.results`` of TMDB batches that are not genre
    lists, with a non-zero id. Film and TV field names are unified (title/name,
    release_date/first_air_date, the second only when the first is null or '')."""
    keep = ["file_id", "file_name", "modified_at", "batch_pos", "batch_type", "source"]
    b = batches.filter(_lower_source("tmdb") & ~F.col("batch_type").contains("genres"))
    items = _explode_items(b, vget("payload", "$.results", "array<variant>"), "item_pos", "item", keep)
    it = F.col("item")
    out = items.filter(vis_object(it)).select(
        *keep, "item_pos",
        vget(it, "$.id", "bigint").alias("tmdb_id"),
        tmdb_media_type(F.col("batch_type")).alias("media_type"),
        vget(it, "$.media_type", "string").alias("item_media_type"),
        vfirst_nonempty_text(it, ["title", "name"]).alias("title"),
        vfirst_nonempty_text(it, ["release_date", "first_air_date"]).alias("premiere"),
        vget(it, "$.original_language", "string").alias("original_language"),
        vget(it, "$.overview", "string").alias("overview"),
        vget(it, "$.popularity", "double").alias("popularity"),
        vget(it, "$.vote_average", "double").alias("vote_average"),
        vget(it, "$.vote_count", "bigint").alias("vote_count"),
        vget(it, "$.genre_ids", "array<string>").alias("genre_ids"),
    )
    return out.filter(F.col("tmdb_id").isNotNull() & (F.col("tmdb_id") != 0))


def _imdb_from_feed(v: Column) -> Column:
    """A feed IMDb id (often an integer) as 'tt' plus at least seven digits."""
    return imdb_lenient(vget(v, "$", "string"), truncate_floats=True)


def ranking_title_records(batches: DataFrame) -> DataFrame:
    """FlixPatrol title records: ``payload.data[].data`` of ``titles`` batches with an id."""
    keep = ["file_id", "file_name", "modified_at", "batch_pos"]
    b = batches.filter(_lower_source("flixpatrol") & (F.col("batch_type") == "titles"))
    items = _explode_items(b, vget("payload", "$.data", "array<variant>"), "item_pos", "item", keep)
    rec = F.variant_get(F.col("item"), "$.data", "variant")
    recs = items.withColumn("rec", rec).filter(vis_object("rec"))
    r = F.col("rec")
    out = recs.select(
        *keep, "item_pos",
        vget(r, "$.id", "string").alias("flixpatrol_id"),
        F.when(vget(r, "$.imdbId", "string").isNotNull(),
               _imdb_from_feed(F.variant_get(r, "$.imdbId", "variant"))).alias("imdb_id"),
        vget(r, "$.tmdbId", "bigint").alias("tmdb_id"),
        vget(r, "$.title", "string").alias("title"),
        vget(r, "$.type", "int").alias("kind"),
        vget(r, "$.premiere", "string").alias("premiere"),
        vget(r, "$.description", "string").alias("description"),
        vget(r, "$.length", "int").alias("length"),
        vget(r, "$.budget", "bigint").alias("budget"),
        vget(r, "$.boxOffice", "bigint").alias("box_office"),
        vget(r, "$.seasons", "int").alias("seasons"),
        vget(r, "$.points", "double").alias("points"),
        vget(r, "$.rank", "int").alias("rank"),
        vget(r, "$.linkWikipedia", "string").alias("wikipedia_link"),
    )
    return out.filter(F.col("flixpatrol_id").isNotNull() & (F.col("flixpatrol_id") != ""))


def ranking_field_map(records: DataFrame) -> DataFrame:
    """FlixPatrol title records under catalog column names; ``kept`` is false for records
    with neither an IMDb nor a TMDB id, which callers report apart."""
    imdb = F.col("imdb_id")
    return records.select(
        "file_id", "batch_pos", "item_pos",
        "flixpatrol_id",
        imdb.alias("imdb_id"),
        F.col("tmdb_id"),
        "title",
        F.col("premiere").alias("premiere_date"),
        F.col("description").alias("overview"),
        F.col("length").alias("runtime_minutes"),
        "budget",
        "box_office",
        F.col("seasons").alias("max_seasons"),
        (~((imdb.isNull() | (imdb == "")) & F.col("tmdb_id").isNull())).alias("kept"),
    )


def ranking_entries(batches: DataFrame) -> DataFrame:
    """Ranking entries of every FlixPatrol batch: ``payload.data[]``, each unwrapped from its
    ``data`` object when it has one; snake and camel case ids; missing points are 0."""
    keep = ["file_id", "file_name", "modified_at", "batch_pos", "batch_type"]
    b = batches.filter(_lower_source("flixpatrol"))
    items = _explode_items(b, vget("payload", "$.data", "array<variant>"), "item_pos", "item", keep)
    inner = F.variant_get(F.col("item"), "$.data", "variant")
    entry = F.when(vis_object(inner), inner).otherwise(F.col("item"))
    ents = items.withColumn("entry", entry).filter(vis_object("entry"))
    e = F.col("entry")
    imdb_id = F.variant_get(e, "$.imdb_id", "variant")
    imdb_text = F.when(F.schema_of_variant(imdb_id) == "STRING", vget(e, "$.imdb_id", "string"))
    return ents.select(
        *keep, "item_pos",
        vget(e, "$.id", "string").alias("flixpatrol_id"),
        vget(e, "$.title", "string").alias("title"),
        F.coalesce(vget(e, "$.tmdb_id", "bigint"), vget(e, "$.tmdbId", "bigint")).alias("tmdb_id"),
        F.when(imdb_text.isNotNull(), imdb_text)
        .when(vget(e, "$.imdbId", "string").isNotNull(), _imdb_from_feed(F.variant_get(e, "$.imdbId", "variant")))
        .alias("imdb_id"),
        vget(e, "$.type", "string").alias("kind"),
        F.coalesce(vget(e, "$.points", "double"), F.lit(0.0)).alias("points"),
        vget(e, "$.rank", "int").alias("rank"),
    )


def platform_catalog_items(batches: DataFrame) -> DataFrame:
    """Platform catalog items: ``payload.items[]`` of ``titles`` batches and the payload of
    ``random_title`` batches, with a non-empty IMDb id; genres joined by '; '."""
    keep = ["file_id", "file_name", "modified_at", "batch_pos", "batch_type"]
    b = batches.filter(_lower_source("disney_plus") & F.col("batch_type").isin("titles", "random_title"))
    items = F.when(F.col("batch_type") == "titles", vget("payload", "$.items", "array<variant>")) \
        .otherwise(F.array(F.col("payload")))
    ex = _explode_items(b, items, "item_pos", "item", keep).filter(vis_object("item"))
    it = F.col("item")
    out = ex.select(
        *keep, "item_pos",
        vget(it, "$.imdb_id", "string").alias("imdb_id"),
        vget(it, "$.title", "string").alias("title"),
        vget(it, "$.type", "string").alias("item_type"),
        vget(it, "$.release_year", "int").alias("release_year"),
        vget(it, "$.age_certification", "string").alias("age_certification"),
        vget(it, "$.runtime", "int").alias("runtime"),
        F.array_join(vget(it, "$.genres", "array<string>"), "; ").alias("genres"),
        vget(it, "$.imdb_score", "double").alias("imdb_score"),
        vget(it, "$.imdb_votes", "bigint").alias("imdb_votes"),
        vget(it, "$.tmdb_score", "double").alias("tmdb_score"),
        vget(it, "$.tmdb_popularity", "double").alias("tmdb_popularity"),
        vget(it, "$.description", "string").alias("description"),
    )
    return out.filter(~is_empty("imdb_id"))


def _tmdb_ref(v: Column) -> tuple[Column, Column]:
    """(id, kind) of an availability tmdbId such as 'movie/2037', 'tv/15' or 2037."""
    s = vget(v, "$", "string")
    kind = F.regexp_extract(s, r"^(movie|tv)/", 1)
    digits = F.regexp_extract(s, r"^(?:movie/|tv/)?([0-9]+)$", 1)
    return (F.when(digits != "", digits).cast("bigint"),
            F.when(kind != "", kind).otherwise(F.lit(None).cast("string")))


def service_name(service: Column) -> Column:
    """service.id, else service.name, else the service itself when text, else 'unknown'."""
    obj = vis_object(service)
    text = vget(service, "$", "string")
    return F.coalesce(
        F.when(obj, F.coalesce(vget(service, "$.id", "string"), vget(service, "$.name", "string"))),
        F.when(~obj & ~vis_array(service) & (text != ""), text),
        F.lit("unknown"),
    )


def availability_changes(batches: DataFrame) -> DataFrame:
    """Resolved changes of the availability source's ``new_shows`` batches."""
    return resolve_changes(batches.filter(_lower_source("streaming_availability") & (F.col("batch_type") == "new_shows")))


def resolve_changes(batches: DataFrame) -> DataFrame:
    """Availability changes of the given batches, each resolved to its show: the change's
    inline ``show``, else ``payload.shows[showId]`` of the same batch. Changes without a show
    or without an IMDb id are dropped."""
    keep = ["file_id", "file_name", "modified_at", "batch_pos", "country"]
    b = batches.withColumn("shows_map", vget("payload", "$.shows", "map<string,variant>"))
    ex = b.select(*keep, "shows_map",
                  F.posexplode(F.coalesce(vget("payload", "$.changes", "array<variant>"),
                                          _no_items())).alias("change_pos", "ch"))
    ch = F.col("ch")
    inline = F.variant_get(ch, "$.show", "variant")
    show = F.when(vis_object(inline), inline).otherwise(
        F.try_element_at(F.col("shows_map"), vget(ch, "$.showId", "string")))
    ex = ex.filter(vis_object(ch)).withColumn("show", show).filter(vis_object("show"))
    s = F.col("show")
    tmdb_id, tmdb_kind = _tmdb_ref(F.variant_get(s, "$.tmdbId", "variant"))
    out = ex.select(
        "file_id", "file_name", "modified_at", "batch_pos",
        F.col("change_pos").cast("int").alias("change_pos"),
        vget(s, "$.imdbId", "string").alias("imdb_id"),
        tmdb_id.alias("tmdb_id"),
        tmdb_kind.alias("tmdb_kind"),
        vget(s, "$.title", "string").alias("title"),
        service_name(F.variant_get(ch, "$.service", "variant")).alias("service"),
        F.coalesce(vget(ch, "$.changeType", "string"), F.lit("unknown")).alias("change_type"),
        F.lower(F.coalesce(vget(ch, "$.country", "string"), F.col("country"), F.lit("us"))).alias("country"),
        vget(ch, "$.timestamp", "bigint").alias("change_ts"),
    )
    return out.filter(~is_empty("imdb_id"))


def availability_shows(batches: DataFrame) -> DataFrame:
    """Every entry of the ``shows`` maps of availability batches, under catalog names."""
    keep = ["file_id", "file_name", "batch_pos"]
    b = batches.filter(_lower_source("streaming_availability"))
    b = b.withColumn("shows_map", vget("payload", "$.shows", "map<string,variant>")) \
        .filter(F.col("shows_map").isNotNull())
    ex = b.select(*keep, F.explode("shows_map").alias("show_key", "show"))
    s = F.col("show")
    tmdb_id, _ = _tmdb_ref(F.variant_get(s, "$.tmdbId", "variant"))
    return ex.select(
        *keep, "show_key",
        vget(s, "$.imdbId", "string").alias("imdb_id"),
        tmdb_id.alias("tmdb_id"),
        vget(s, "$.title", "string").alias("title"),
        vget(s, "$.originalTitle", "string").alias("original_title"),
        vget(s, "$.overview", "string").alias("overview"),
        vget(s, "$.releaseYear", "int").alias("start_year"),
    )


def chart_entries(batches: DataFrame) -> DataFrame:
    """Entries of scraped charts: array elements with source exactly 'imdb_scrape' in files
    named imdb_*, one row per title whose url contains '/title/tt'. No de-duplication."""
    b = batches.filter(
        (F.col("shape") == "array") & F.col("file_name").startswith("imdb_")
        & (vget("element", "$.source", "string") == "imdb_scrape"))
    ex = b.select(
        "file_id", F.col("batch_pos").alias("chart_pos"),
        vget("element", "$.page", "string").alias("chart_type"),
        F.posexplode(F.coalesce(vget("element", "$.titles", "array<variant>"), _no_items()))
        .alias("entry_pos", "entry"),
    )
    url = vget("entry", "$.url", "string")
    return ex.filter(url.contains("/title/tt")).select(
        "file_id", "chart_pos", F.col("entry_pos").cast("int").alias("entry_pos"),
        F.concat(F.lit("tt"), F.regexp_extract(url, r"/title/tt([0-9]*)", 1)).alias("imdb_id"),
        vget("entry", "$.title", "string").alias("title"),
        "chart_type",
    )


def flat_items(batches: DataFrame, cap: int | None = None, raw_chars: int | None = None) -> DataFrame:
    """The common nine-column item table over every source.

    Items are ``payload.results``, else ``payload.data``, else the payload when it is an
    array; non-objects are dropped. ``cap`` takes only the first items of each batch and
    ``raw_chars`` shortens ``raw_data``; without them everything is kept. A field falls back only when its key is absent.
    """
    p = F.col("payload")
    items = F.coalesce(vget(p, "$.results", "array<variant>"), vget(p, "$.data", "array<variant>"),
                       vget(p, "$", "array<variant>"))
    e = F.col("element")
    keep = ["file_id", "batch_pos"]
    b = batches.select(
        *keep,
        vfirst_present(e, ["source", "_source_category"], "string", F.lit("unknown")).alias("item_source"),
        vfirst_present(e, ["type", "endpoint"], "string", F.lit("unknown")).alias("item_type"),
        items.alias("items"),
    )
    ex = b.select(*keep, "item_source", "item_type",
                  F.posexplode(F.coalesce(F.col("items"), _no_items())).alias("item_pos", "item"))
    ex = ex.filter(vis_object("item") if cap is None else (F.col("item_pos") < cap) & vis_object("item"))
    raw = F.to_json("item")
    it = F.col("item")

    def year_of(k: str) -> Column:
        return F.substring(vget(it, f"$.{k}", "string"), 1, 4)

    year = (F.when(vhas(it, "release_date"), year_of("release_date"))
            .when(vhas(it, "premiere"), year_of("premiere")).otherwise(F.lit("")))
    return ex.select(
        *keep, F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item_source").alias("source"),
        "item_type",
        vfirst_present(it, ["id", "imdb_id", "tmdbId"], "string", F.lit("")).alias("item_id"),
        vfirst_present(it, ["title", "name"], "string", F.lit("")).alias("title"),
        year.alias("year"),
        vfirst_present(it, ["popularity", "vote_count"], "double", F.lit(0.0)).alias("popularity"),
        vfirst_present(it, ["vote_average", "imdb_score"], "double", F.lit(0.0)).alias("rating"),
        (raw if raw_chars is None else F.substring(raw, 1, raw_chars)).alias("raw_data"),
    )


def payload_records(batches: DataFrame) -> DataFrame:
    """Every single record of every batch, whatever the payload's shape.

    Records are the objects of an array payload, else of its ``data`` array, else of its
    ``results`` array; any other object is one record. An element whose own ``data`` is an object
    stands for that object. ``record_pos`` counts all elements. ``fields`` are the record's names.
    """
    p = F.col("payload")
    arrays = F.coalesce(vget(p, "$", "array<variant>"), vget(p, "$.data", "array<variant>"), vget(p, "$.results", "array<variant>"))
    single = arrays.isNull()
    items = batches.filter(~single | vis_object(p)).select(
        "file_id", "batch_pos", single.alias("single"), F.posexplode(F.coalesce(arrays, F.array(p))).alias("record_pos", "item"))
    inner = F.variant_get("item", "$.data", "variant")
    record = F.when(~F.col("single") & vis_object(inner), inner).otherwise(F.col("item"))
    records = items.filter(vis_object("item")).withColumn("record", record)
    return records.select("file_id", "batch_pos", F.col("record_pos").cast("int").alias("record_pos"),
                          F.array_sort(F.map_keys(vget("record", "$", "map<string,variant>"))).alias("fields"),
                          F.to_json("record").alias("record"))


def source_envelopes(files: DataFrame) -> DataFrame:
    """Envelopes of the files that hold one source's collection, tagged with their source.

    Such a file is a JSON array and named by its source and a time stamp. Of a repeated name
    the row with the smallest ``file_id`` counts. Combined collections are left out.
    """
    name = r"^(.+)_([0-9]{8})_[0-9]{6}\.json\z"
    source, day = F.regexp_extract("file_name", name, 1), F.try_to_date(F.regexp_extract("file_name", name, 2), "yyyyMMdd")
    named = files.withColumns({"category": source, "day": day}).filter(~F.col("category").isin("", "fresh_data") & F.col("day").isNotNull())
    arrays = materialize(readable(named).select("file_id", "file_name", "category", "day", vget("doc", "$", "array<variant>").alias("items"))
                         .filter(F.col("items").isNotNull()))
    first = arrays.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
    items = arrays.join(bounded_broadcast(first), ["file_name", "file_id"], "left_semi").select(
        "file_name", "category", "day", F.posexplode("items").alias("pos", "item")).filter(vis_object("item"))
    fields = F.map_filter(vget("item", "$", "map<string,variant>"), lambda k, _: k != "_source_category")
    tag = F.create_map(F.lit("_source_category"), F.col("category").cast("variant"))
    return items.select("file_name", "category", "day", "pos", F.to_json(F.map_concat(fields, tag)).alias("envelope"))


def collection_labels(envelopes: DataFrame) -> DataFrame:
    """One row for each day's collection: its date, the seven days before as a label, and what
    it holds. ``last`` is the place of its last envelope."""
    text = lambda day: F.date_format(day, "yyyy-MM-dd")
    return envelopes.groupBy("day").agg(
        F.count("*").alias("envelopes"), F.array_sort(F.collect_set("category")).alias("categories"),
        F.max(F.struct("file_name", "pos")).alias("last")).select(
        text("day").alias("collection_date"), text(F.date_sub("day", 7)).alias("range_start"), text("day").alias("range_end"),
        F.size("categories").alias("total_sources"), "envelopes", "categories", "day", "last")


def combined_collections(files: DataFrame) -> DataFrame:
    """Summary of combined collection files: their date label (never a filter), declared and
    actual envelope counts, and the categories present."""
    d = readable(files).filter(vis_object("doc") & vis_array(F.variant_get(F.col("doc"), "$.results", "variant")))
    results = vget("doc", "$.results", "array<variant>")
    cats = F.transform(results, lambda x: F.try_variant_get(x, "$._source_category", "string"))
    return d.select(
        "file_id",
        vget("doc", "$.collection_date", "string").alias("collection_date"),
        vget("doc", "$.date_range.start", "string").alias("range_start"),
        vget("doc", "$.date_range.end", "string").alias("range_end"),
        vget("doc", "$.total_sources", "int").alias("total_sources"),
        F.size(results).cast("int").alias("envelopes"),
        F.array_sort(F.array_distinct(F.filter(cats, lambda x: x.isNotNull()))).alias("categories"),
    )


def combine_sources(envelopes: dict[str, DataFrame], as_of: str) -> DataFrame:
    """Combine per-source envelope tables into one collection, as the combined collection file
    holds them: every envelope tagged with its ``_source_category`` and the collection's
    labels. ``date_range`` is a label (the seven days up to ``as_of``), never a filter.

    The result stays one row per envelope; the envelopes are never gathered into one row.
    """
    parts = [df.withColumn("_source_category", F.lit(cat)) for cat, df in envelopes.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    day = F.to_date(F.lit(as_of))
    return out.withColumns({
        "collection_date": F.lit(as_of),
        "range_start": F.date_format(F.date_sub(day, 7), "yyyy-MM-dd"),
        "range_end": F.date_format(day, "yyyy-MM-dd"),
        "total_sources": F.lit(len(envelopes)),
    })

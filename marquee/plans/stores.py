"""Router target stores: title upsert, viewership and signal appends, and full dispatch.

Dispatch sends every routed batch to exactly one store or to the skipped table and writes
each store for real under a new run folder; a dry run builds the same plans and writes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import availability as av
from marquee.operators import feeds as fx
from marquee.operators import routing as rt
from marquee.operators import stores as st
from marquee.session import materialize, read_table, run_folder, single_row
from marquee.sources import landed, sinks
from marquee.sources.catalog import publish_snapshot

AS_OF = "2026-03-01 00:00:00"


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return rt.route(rt.classify(landed.batches(read_table(spark, base, "landed_files"))))


UPSERT_REPORT_COLUMNS = ["row_pos", "tmdb_id", "title", "tmdb_popularity", "tmdb_score", "tmdb_vote_count",
                         "is_new"]


def title_upsert(spark: SparkSession, base: str, write: bool = True,
                 columns: list[str] | None = UPSERT_REPORT_COLUMNS) -> DataFrame:
    """The catalog after upserting title-metadata records: unknown titles appended, three
    score columns of known titles updated; written as a new snapshot with the real new and
    updated counts beside it. Returns every row in ``columns`` (all with ``None``)."""
    catalog = read_table(spark, base, "title_master")
    result = st.upsert_titles(catalog, st.title_records(_classified(spark, base)))
    out = result.applied(catalog)
    if write:
        folder = run_folder(spark, "title_upsert")
        result.counts.write.mode("errorifexists").parquet(f"{folder}/counts")
        written = publish_snapshot(out.drop("is_new"), catalog.schema, f"{folder}/catalog",
                                   source_path=f"{base}/title_master.parquet")
        out = st.with_new_flag(spark.read.parquet(written), catalog)
    return out.select(*columns) if columns else out


def ranking_title_upsert(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """The catalog after upserting FlixPatrol titles: empty cells of known titles filled, unknown
    titles appended. Written as a new snapshot, with the real new and updated counts and the
    records without an id beside it."""
    catalog = read_table(spark, base, "title_master")
    records = materialize(fx.ranking_title_records(landed.batches(read_table(spark, base, "landed_files"))))
    result = st.upsert_ranking_titles(catalog, records)
    out = result.applied(catalog)
    if write:
        folder = run_folder(spark, "ranking_title_upsert")
        result.counts.write.mode("errorifexists").parquet(f"{folder}/counts")
        records.filter(~st.has_title_key()).write.mode("errorifexists").parquet(f"{folder}/without_id")
        written = publish_snapshot(out.drop("is_new"), catalog.schema, f"{folder}/catalog", source_path=f"{base}/title_master.parquet")
        out = st.with_new_flag(spark.read.parquet(written), catalog)
    return out.select("row_pos", "imdb_id", "tmdb_id", "title", "premiere_date", "overview", "runtime_minutes", "budget",
                      "flixpatrol_id", "is_new")


def _landed_id(spark: SparkSession, base: str) -> str:
    """Id of the landed files a job reads, under which it files what it appends."""
    return sinks.content_id(read_table(spark, base, "landed_files", ["file_id", "file_name", "modified_at"]))


def viewership_append(spark: SparkSession, base: str, store: str | None = None,
                      batch_id: str | None = None) -> DataFrame:
    """Append ranking-feed viewership records to the views store, partitioned by source and
    collection day. ``batch_id`` defaults to an id of the landed files, so a replay of the same
    files adds nothing and other files always do. Returns the appended rows."""
    batch_id = batch_id or _landed_id(spark, base)
    store = store or run_folder(spark, "views_store")
    recs = st.viewership_records(_classified(spark, base))
    sinks.append_partitioned(recs, store, ["source", "collection_date"], batch_id=batch_id)
    return sinks.read_store(recs, store, batch_id).select(
        *st.VIEWERSHIP_COLUMNS[:-1], F.col("collection_date").cast("date").cast("string").alias("collection_date"))


def signal_log_append(spark: SparkSession, base: str, store: str | None = None, as_of: str = AS_OF,
                      batch_id: str | None = None) -> DataFrame:
    """Wrap social, financial and news batches as signal records and append them to the
    signal log partitioned by signal type; ``batch_id`` as for ``viewership_append``. Returns
    the appended records."""
    batch_id = batch_id or _landed_id(spark, base)
    store = store or run_folder(spark, "signal_log")
    recs = st.signal_records(_classified(spark, base), as_of)
    sinks.append_partitioned(recs, store, ["signal_type"], batch_id=batch_id)
    return sinks.read_store(recs, store, batch_id).select(
        "file_id", "batch_pos", "signal_type", "source", "signal_time", "data")


def publish_stores(records: dict[str, DataFrame], spark: SparkSession, base: str, folder: str) -> dict[str, int]:
    """Write every target store under ``folder`` from the stored ``records`` of routed batches
    (see ``operators.stores.store_records``). Returns the rows each store gained or changed."""
    written = {}
    catalog = read_table(spark, base, "title_master")
    upserted, counts = st.upsert_feeds(catalog, records)
    publish_snapshot(upserted.drop("is_new"), catalog.schema, f"{folder}/BFD", source_path=f"{base}/title_master.parquet")
    written["BFD"] = sum(counts.first())

    sinks.append_partitioned(records["viewership"], f"{folder}/VIEWS_TRAINING", ["source", "collection_date"])
    written["VIEWS_TRAINING"] = records["viewership"].count()

    old = read_table(spark, base, "country_services")
    av.merge_lookup(old, records["country_services"]).write.mode("errorifexists").parquet(f"{folder}/COMPONENTS")
    named = ["country_code", "service_id", "service_name"]
    written["COMPONENTS"] = spark.read.parquet(f"{folder}/COMPONENTS").select(named).exceptAll(
        old.select(*[av.norm(c).alias(c) for c in named[:2]], "service_name")).count()

    # The entries the history gains are feed-sized, and counted without the history.
    history = read_table(spark, base, "availability_history").select(*av.HISTORY_COLUMNS)
    added = materialize(av.unseen_entries(history, records["availability"]).select(*av.HISTORY_COLUMNS))
    history.unionByName(added).write.mode("errorifexists").parquet(f"{folder}/PLATFORM_MASTER")
    written["PLATFORM_MASTER"] = added.count()

    sinks.append_partitioned(records["signals"], f"{folder}/ABSTRACT_DATA", ["signal_type"])
    written["ABSTRACT_DATA"] = records["signals"].count()
    records["skipped"].write.mode("errorifexists").parquet(f"{folder}/SKIP")
    written["SKIP"] = records["skipped"].count()
    records["unwritten"].write.mode("errorifexists").partitionBy("target").parquet(f"{folder}/unwritten")
    return written


def dispatch_batches(spark: SparkSession, base: str, dry_run: bool = False) -> DataFrame:
    """Route every batch to its store and write each store; per target the batches, the
    router's record counts and the rows the store gained or changed (null on a dry run).

    Bodies are parsed once, into one narrow table of records per store, and stores are written
    from these. Batches that their target has no reader for are kept whole in the ``unwritten``
    table of the run, by target, so no routed batch is lost."""
    routed = _classified(spark, base)
    written: dict[str, int] = {}
    if not dry_run:
        folder = run_folder(spark, "dispatch")
        routed = landed.store_batches(routed, f"{folder}/routed", ["target"])
        records = {}
        for name, df in st.store_records(routed, AS_OF).items():
            df.write.mode("errorifexists").parquet(f"{folder}/records/{name}")
            records[name] = spark.read.schema(df.schema).parquet(f"{folder}/records/{name}")
        written = publish_stores(records, spark, base, folder)
    counts = routed.groupBy("target").agg(F.count("*").alias("batches"), F.sum("record_count").cast("bigint").alias("records"))
    gained = F.create_map(*[F.lit(x) for pair in written.items() for x in pair]) if written else F.lit(None).cast("map<string,int>")
    return counts.withColumn("written", F.try_element_at(gained, F.col("target")).cast("bigint"))


def routing_data_gains(spark: SparkSession, base: str) -> DataFrame:
    """What one routing run adds, without writing anything: new and updated catalog titles,
    viewership records, signal records, countries whose services were updated, availability
    changes the history gains, and their total of new data points (new titles, viewership,
    signals and availability changes)."""
    records = st.store_records(materialize(_classified(spark, base)), AS_OF)
    added = av.unseen_entries(read_table(spark, base, "availability_history"), records["availability"])
    gains = single_row(
        st.upsert_feeds(read_table(spark, base, "title_master"), records)[1],
        records["viewership"].agg(F.count("*").alias("viewership_records")),
        records["signals"].agg(F.count("*").alias("signals")),
        records["country_services"].agg(F.count_distinct("country_code").alias("countries_updated")),
        added.agg(F.count("*").alias("platform_changes")),
    )
    return gains.select(
        "new_titles", "updated_titles", "viewership_records", "signals", "countries_updated", "platform_changes",
        (F.col("new_titles") + F.col("viewership_records") + F.col("signals") + F.col("platform_changes"))
        .alias("total_new_data_points"))


def title_write_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per batch whose records a routing run writes: target, key field, records and the keys of
    the first five that have one."""
    return st.write_audit(materialize(_classified(spark, base)))

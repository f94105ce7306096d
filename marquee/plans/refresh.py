"""The whole day's refresh of the catalog, published as one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import merge as mg
from marquee.operators import release as rl
from marquee.operators import routing as rt
from marquee.operators import stores as st
from marquee.plans.merging import merge_feeds
from marquee.plans.release import AS_OF, TODAY
from marquee.session import bounded_broadcast, materialize, read_table, run_folder
from marquee.sources import landed
from marquee.sources.catalog import publish_snapshot


def daily_catalog_refresh(spark: SparkSession, base: str, today: str = TODAY, dry_run: bool = False) -> DataFrame:
    """The catalog after the day's runs in turn: release dates resolved, the three feeds merged,
    unknown TMDB and ranking titles added.

    Each run sees what the one before it changed, as a small table of changed cells; the wide
    catalog is read for its keys and target columns, and whole only once, to publish the result.
    If any run fails, nothing is published. The audit of release dates and the unreadable files
    are written beside the snapshot; a dry run writes none of them. Of landed files that share a
    name the first one counts.
    """
    catalog = read_table(spark, base, "title_master")
    files = read_table(spark, base, "landed_files")
    first = files.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
    files = files.join(bounded_broadcast(first.select("file_id")), "file_id", "left_semi")

    resolved = rl.resolve(rl.unreleased(catalog), *(read_table(spark, base, t) for t in ("film_dates", "season_dates", "release_pages")))
    dated, audit = rl.apply(catalog, resolved, today, AS_OF, dry_run)
    merged = mg.merge(dated, merge_feeds(files, catalog.columns)).merged
    routed = materialize(rt.route(rt.classify(landed.batches(files))).filter(F.col("target") == "BFD"))
    refreshed, _ = st.upsert_feeds(merged, st.store_records(routed, AS_OF))
    if not dry_run:
        folder = run_folder(spark, "daily_refresh")
        audit.write.mode("errorifexists").parquet(f"{folder}/audit")
        landed.quarantine(files).write.mode("errorifexists").parquet(f"{folder}/unreadable")
        written = publish_snapshot(refreshed.drop("is_new"), catalog.schema, f"{folder}/catalog", source_path=f"{base}/title_master.parquet")
        refreshed = st.with_new_flag(spark.read.parquet(written), catalog)
    return refreshed.select("row_pos", "fc_uid", "imdb_id", "tmdb_id", "status", "premiere_date", "premiere_date_confirmed",
                            "tmdb_popularity", "flixpatrol_rank", "is_new")

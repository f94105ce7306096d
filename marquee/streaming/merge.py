"""The daily merge as a stream: each arriving micro-batch of landed files is folded into the
catalog and the availability history.

The wide catalog is never rewritten per micro-batch. A micro-batch writes only the catalog
rows its merge changed (whole rows, under its id); the current catalog is the base catalog
with every row replaced by its latest written version. Each micro-batch merges against the
catalog as the earlier micro-batches left it, so fills see earlier writes. Availability
entries are folded as in the availability stream. A per-batch summary row records the
files, changed rows and cells, and added history entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import merge as mg
from marquee.plans.merging import merge_feeds
from marquee.session import bounded_broadcast, path_exists
from marquee.streaming.availability import history_view, kept_entries
from marquee.streaming.ingest import batch_folder, earlier_batches, landed_stream, run_available, write_batch


def catalog_view(spark: SparkSession, catalog: DataFrame, patched: DataFrame | None) -> DataFrame:
    """``catalog`` with every row that ``patched`` holds replaced by its latest version.

    ``patched`` carries whole catalog rows and a ``batch_id``; it holds only changed rows,
    so their keys are broadcast after a size check and the wide catalog is not shuffled.
    """
    if patched is None:
        return catalog
    latest = patched.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("row_pos").orderBy(F.col("batch_id").desc()))
    ).filter("_rn = 1").select(*catalog.columns)
    keep = catalog.join(bounded_broadcast(latest.select("row_pos")), "row_pos", "left_anti")
    return keep.unionByName(latest)


def _with_batch_ids(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, store):
        return None
    return spark.read.parquet(store).filter(F.col("batch_id") < batch_id)


def merge_batch(catalog: DataFrame, history: DataFrame, store: str):
    """The ``foreachBatch`` function folding one micro-batch into the stores under ``store``."""
    cat_store, hist_store, run_store = f"{store}/catalog", f"{store}/availability", f"{store}/runs"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.persist()
        current = catalog_view(spark, catalog, _with_batch_ids(spark, cat_store, batch_id))
        r = mg.merge(current, merge_feeds(files, catalog.columns, n=None))
        changed_rows = r.merged.join(r.patch.select("row_pos"), "row_pos", "left_semi")
        write_batch(changed_rows, cat_store, batch_id)
        write_batch(kept_entries(files, history, earlier_batches(spark, hist_store, batch_id)),
                    hist_store, batch_id)
        cells = r.changes.count()
        summary = spark.createDataFrame(
            [(files.select("file_name").distinct().count(), cells)], "files bigint, cells_changed bigint")
        rows = spark.read.parquet(batch_folder(cat_store, batch_id)).count()
        added = spark.read.parquet(batch_folder(hist_store, batch_id)).count()
        write_batch(summary.select("files", F.lit(rows).alias("rows_changed"), "cells_changed",
                                   F.lit(added).alias("history_added")), run_store, batch_id)
        files.unpersist()
    return process


def stream_merge(spark: SparkSession, source: str, catalog: DataFrame, history: DataFrame, store: str,
                 checkpoint: str, max_files_per_trigger: int | None = None, once: bool = True) -> DataFrame:
    """Fold files arriving at ``source`` into the catalog and history kept under ``store``.

    Returns the per-micro-batch summary: batch_id, files, rows_changed, cells_changed,
    history_added. ``current_catalog`` and ``current_history`` give the folded tables.
    """
    run_available(landed_stream(spark, source, max_files_per_trigger),
                  merge_batch(catalog, history, store), checkpoint, once=once)
    return spark.read.parquet(f"{store}/runs")


def current_catalog(spark: SparkSession, catalog: DataFrame, store: str) -> DataFrame:
    cat_store = f"{store}/catalog"
    patched = spark.read.parquet(cat_store) if path_exists(spark, cat_store) else None
    return catalog_view(spark, catalog, patched)


def current_history(spark: SparkSession, history: DataFrame, store: str) -> DataFrame:
    return history_view(spark, history, f"{store}/availability")

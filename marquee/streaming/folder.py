"""A folder of landed JSON files, routed as a stream.

Each micro-batch parses its new files once and files the records of every target store under the
micro-batch's id, so a restart reads no file twice and a replay writes nothing twice. A file name
is routed once, by its first readable file; unreadable files are set aside and do not mark
their name. The stores themselves (catalog, lookup, history) are published from all records so
far, whenever a snapshot is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import routing as rt
from marquee.operators import stores as st
from marquee.sources import landed
from marquee.streaming.ingest import MAX_FILE_AGE, earlier_batches, run_available, write_batch

ROUTES = "file_name string, target string, batches bigint, records bigint"


def _of_batch(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(store).filter(F.col("batch_id") == batch_id).drop("batch_id")


def routing_batch(store: str, as_of: str):
    """The ``foreachBatch`` function that routes one micro-batch of landed files into ``store``."""
    def process(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        done = earlier_batches(spark, f"{store}/files", batch_id)
        if done is not None:
            files = files.join(done.select("file_name"), "file_name", "left_anti")
        write_batch(landed.parse_files(files).drop("body"), f"{store}/landed", batch_id)
        parsed = _of_batch(spark, f"{store}/landed", batch_id)
        write_batch(parsed.filter(F.col("doc").isNull()).drop("doc"), f"{store}/unreadable", batch_id)

        first = parsed.filter(F.col("doc").isNotNull()).groupBy("file_name").agg(
            F.min_by("path", F.struct("modified_at", "path")).alias("path"))
        routed = rt.route(rt.classify(landed.batches(parsed.join(first, ["file_name", "path"], "left_semi"))))
        write_batch(routed.drop("payload"), f"{store}/routed", batch_id)
        routed = landed.read_batches(routed, f"{store}/routed/batch_id={batch_id}")
        for name, records in st.store_records(routed, as_of).items():
            write_batch(records, f"{store}/records/{name}", batch_id)
        write_batch(routed.groupBy("file_name", "target").agg(
            F.count("*").alias("batches"), F.sum("record_count").cast("bigint").alias("records")), f"{store}/routes", batch_id)
        # Written last: from here on the names count as routed.
        write_batch(first, f"{store}/files", batch_id)

    return process


def route_folder(spark: SparkSession, folder: str, store: str, checkpoint: str, as_of: str,
                 max_files_per_trigger: int | None = None, once: bool = True) -> DataFrame:
    """Route the new files of ``folder`` into ``store``: per file name and target the batches it
    received and the router's record counts, over all runs so far."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(landed.landed_folder(reader, folder), routing_batch(store, as_of), checkpoint, once=once)
    routes = earlier_batches(spark, f"{store}/routes", 2**62)
    return spark.createDataFrame([], ROUTES) if routes is None else routes.select("file_name", "target", "batches", "records")


def stored_records(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """All records that the stream has filed so far, by kind, to publish the stores from."""
    none = rt.route(rt.classify(landed.batches(spark.createDataFrame(
        [], "file_id bigint, file_name string, modified_at timestamp_ntz, body string"))))
    return {name: spark.read.schema(df.schema).parquet(f"{store}/records/{name}") for name, df in st.store_records(none, "1970-01-01").items()}

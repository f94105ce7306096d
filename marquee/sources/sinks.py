"""Sinks: envelope landing, table exports and append-only stores.

Every writer targets a path given by the caller, writes with Spark's own committers, and
never deletes anything it did not create in the same call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import name_stamp
from marquee.session import path_exists, write_once


def land_envelopes(batches: DataFrame, target: str) -> DataFrame:
    """Write each batch as one JSON line partitioned by lower-cased source and run stamp.

    The run stamp is the yyyyMMdd_HHmmss part of the file name. A source with no batches
    writes no partition. Returns (source, run_stamp, batches) of what was written.

    The lines are parsed once, and both the partitions and their counts come from them: there are
    about as many partitions as landed files, and listing them all takes about as long as writing them.
    """
    # An empty source shares the partition of missing ones.
    lines = write_once(batches.select(
        F.to_json(F.col("element")).alias("value"),
        F.nullif(F.lower(F.col("source")), F.lit("")).alias("source"),
        name_stamp(F.col("file_name")).alias("run_stamp"),
    ), "envelope_lines")
    lines.hint("rebalance", "source", "run_stamp").write.mode("errorifexists").partitionBy("source", "run_stamp").text(target)
    return lines.groupBy("source", "run_stamp").agg(F.count("*").alias("batches"))


def export_table(df: DataFrame, target: str, formats: list[str], slim_drop: list[str] | None = None) -> dict:
    """Export ``df`` as Parquet plus any of full CSV, JSON and a slim CSV without the
    ``slim_drop`` columns.

    The result is computed once: Parquet is always written first and the other formats are
    written from it. Nothing is written when ``df`` is empty; returns the written paths by
    format.
    """
    if df.isEmpty():
        return {}
    unknown = set(formats) - {"parquet", "csv", "csv_slim", "json"}
    if unknown:
        raise ValueError(f"unknown export formats {sorted(unknown)}")
    out = {"parquet": f"{target}/parquet"}
    df.write.mode("errorifexists").parquet(out["parquet"])
    stored = df.sparkSession.read.parquet(out["parquet"])
    for fmt in formats:
        path = f"{target}/{fmt}"
        if fmt == "json":
            stored.write.mode("errorifexists").json(path)
        elif fmt == "csv":
            stored.write.mode("errorifexists").option("header", True).csv(path)
        elif fmt == "csv_slim":
            stored.drop(*(slim_drop or [])).write.mode("errorifexists").option("header", True).csv(path)
        if fmt != "parquet":
            out[fmt] = path
    return out


def content_id(df: DataFrame) -> str:
    """An id for the rows of ``df``, whatever their order: their number and a combined hash."""
    n, mixed, total = df.select(F.xxhash64(*df.columns).alias("h")).agg(
        F.count("*"), F.bit_xor("h"), F.sum(F.pmod("h", F.lit(2**31)))).first()
    return f"{n}-{(mixed or 0) & (2**64 - 1):016x}-{total or 0:x}"


def append_partitioned(df: DataFrame, target: str, partition_by: list[str], fmt: str = "parquet",
                       batch_id: str | None = None) -> None:
    """Append ``df`` to a store partitioned by ``partition_by``.

    Rows are first gathered by partition, so each gets few, large files; adaptive execution
    splits a partition value that is too large for one task. With ``batch_id`` the rows are
    filed under it as the last partition column and an earlier append of the same batch is left
    alone, so a replay adds nothing twice and is recognised without reading the store's rows.
    """
    spark = df.sparkSession
    if batch_id is not None:
        df, partition_by = df.withColumn("batch_id", F.lit(batch_id)), [*partition_by, "batch_id"]
        if path_exists(spark, target) and \
                not spark.read.schema(df.schema).format(fmt).load(target).filter(F.col("batch_id") == batch_id).isEmpty():
            return
    writer = df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(target)
    else:
        writer.format(fmt).save(target)


def read_store(like: DataFrame, target: str, batch_id: str | None = None) -> DataFrame:
    """Rows of a Parquet store with the columns of ``like``, which was appended to it; empty
    when nothing was. ``batch_id`` restricts them to one append."""
    schema = like.schema if batch_id is None else like.withColumn("batch_id", F.lit("")).schema
    rows = like.sparkSession.read.schema(schema).parquet(target)
    return rows if batch_id is None else rows.filter(F.col("batch_id") == batch_id).drop("batch_id")


def write_collections(envelopes: DataFrame, labels: DataFrame, target: str) -> None:
    """Write each day's envelopes as one JSON document under ``collection_date=<date>``.

    A document goes out line by line: its labels, an envelope per line in order of file and
    place, and the end. One task writes a document, as it is one file, but never holds it whole.
    """
    labels = F.broadcast(labels)  # one row per day
    head = F.to_json(F.struct("collection_date", F.struct(F.col("range_start").alias("start"), F.col("range_end").alias("end")).alias("date_range"),
                              "total_sources"))
    start = labels.withColumn("head", head).select(
        "collection_date", F.lit(0).alias("part"), F.lit("").alias("file_name"), F.lit(0).alias("pos"),
        F.expr("concat(substring(head, 1, length(head) - 1), ', \"results\": [')").alias("value"))
    end = labels.select("collection_date", F.lit(2), F.lit(""), F.lit(0), F.lit("]}"))
    comma = F.when(F.struct("file_name", "pos") == F.col("last"), F.lit("")).otherwise(F.lit(","))
    lines = envelopes.join(labels, "day").select("collection_date", F.lit(1), "file_name", "pos", F.concat("envelope", comma))
    start.union(lines).union(end).repartition("collection_date").sortWithinPartitions("collection_date", "part", "file_name", "pos") \
        .select("collection_date", "value").write.mode("errorifexists").partitionBy("collection_date").text(target)

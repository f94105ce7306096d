"""Routing jobs: classify landed batches, route them to target stores, and report the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import routing as rt
from marquee.session import materialize, read_table
from marquee.sources import landed


def _routed_batches(spark: SparkSession, base: str) -> DataFrame:
    files = read_table(spark, base, "landed_files")
    return rt.route(rt.classify(landed.batches(files)))


def classify_batches(spark: SparkSession, base: str) -> DataFrame:
    """Data class and skip reason of every batch of readable landed files."""
    files = read_table(spark, base, "landed_files")
    return rt.classify(landed.batches(files)).select("file_id", "batch_pos", "data_class", "skip_reason")


def route_batches(spark: SparkSession, base: str) -> DataFrame:
    """Target store, action, key field and confidence of every classified batch."""
    return _routed_batches(spark, base).select(
        "file_id", "batch_pos", "source", "batch_type", "data_class", "target", "action", "key_field",
        "confidence", "record_count", "skip_reason")


def routing_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Batches and records per (class, target), largest first."""
    return rt.distribution(_routed_batches(spark, base))


def _totals(spark: SparkSession, base: str) -> DataFrame:
    files = materialize(landed.parse_files(read_table(spark, base, "landed_files")).drop("body"))
    return rt.run_totals(files, rt.route(rt.classify(landed.batches(files))))


def routing_run_totals(spark: SparkSession, base: str) -> DataFrame:
    """Files, unreadable files, batches and records in, routed and skipped for one run."""
    return _totals(spark, base).select("files", "bad_files", "batches", "records_in", "records_routed",
                                       "records_skipped")


def skip_report(spark: SparkSession, base: str) -> DataFrame:
    """Every skipped batch with reason, explanation and advice."""
    return rt.skip_report(_routed_batches(spark, base))


def run_health(spark: SparkSession, base: str) -> DataFrame:
    """Health flags of the routing run."""
    return rt.health(_totals(spark, base))

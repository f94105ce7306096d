"""Current weekly view figures from reports that arrive in any order.

Reports with one ``line_id`` are versions of one figure, and the latest landed one holds. Each
micro-batch folds its own reports to one row per figure and files them under its id, so it costs
what it brings, and a replay writes nothing twice. Folding is the same whatever is folded first,
so the current figures are those rows folded again. Every few micro-batches all rows so far are
folded into one table, from which later reads and folds start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import path_exists
from marquee.streaming.ingest import batch_folder, landed_stream, run_available, write_batch

FIGURES = ("line_id bigint, report_id bigint, fc_uid string, country string, platform string, period_end date, "
           "views bigint, landed_at timestamp_ntz, versions bigint")
# Micro-batches after which all rows are folded into one table.
FOLD_EVERY = 20


def fold(rows: DataFrame) -> DataFrame:
    """One row per ``line_id``: the version landed last (on a tie the greatest ``report_id``) as
    it was written, and the number of versions."""
    own = [c for c in rows.columns if c not in ("line_id", "versions")]
    return rows.groupBy("line_id").agg(
        F.max_by(F.struct(*own), F.struct("landed_at", "report_id")).alias("r"), F.sum("versions").alias("versions")
    ).select("line_id", *[F.col(f"r.{c}").alias(c) for c in own], "versions")


def _rows(spark: SparkSession, store: str, up_to: int) -> DataFrame:
    """Stored rows of the micro-batches up to ``up_to``, starting from the last folded table."""
    folded = [b for b in range(FOLD_EVERY - 1, up_to + 1, FOLD_EVERY)][-1:]
    folded = [b for b in folded if path_exists(spark, f"{batch_folder(f'{store}/folded', b)}/_SUCCESS")]
    rows = spark.createDataFrame([], FIGURES)
    if path_exists(spark, f"{store}/reports"):
        after = F.col("batch_id").between(folded[0] + 1 if folded else 0, up_to)
        rows = spark.read.parquet(f"{store}/reports").filter(after).select(rows.columns)
    return rows.unionByName(spark.read.parquet(batch_folder(f"{store}/folded", folded[0]))) if folded else rows


def corrections_batch(store: str):
    """The ``foreachBatch`` function that adds one micro-batch of reports to ``store``."""
    def process(reports: DataFrame, batch_id: int) -> None:
        columns = [c for c in reports.sparkSession.createDataFrame([], FIGURES).columns if c != "versions"]
        write_batch(fold(reports.select(*columns, F.lit(1).cast("bigint").alias("versions"))), f"{store}/reports", batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            write_batch(fold(_rows(reports.sparkSession, store, batch_id)), f"{store}/folded", batch_id)

    return process


def current_figures(spark: SparkSession, store: str) -> DataFrame:
    """The current version of every figure and its number of versions. A figure that was
    withdrawn stays, with null views."""
    last = 0
    if path_exists(spark, f"{store}/reports"):
        last = spark.read.parquet(f"{store}/reports").agg(F.max("batch_id")).first()[0] or 0
    return fold(_rows(spark, store, last))


def stream_corrections(spark: SparkSession, source: str, store: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, once: bool = True) -> DataFrame:
    """Add the reports arriving at ``source`` to ``store`` and return the current figures."""
    run_available(landed_stream(spark, source, max_files_per_trigger), corrections_batch(store), checkpoint, once=once)
    return current_figures(spark, store)

"""Helpers shared by the operators: intermediate tables and id filters of checked size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import run_folder

# Ids (8 to 40 bytes each) up to which a filter is broadcast; beyond it the filter is a shuffle join.
BROADCAST_IDS = 500_000
# Bytes of rows handed to Python at once while a table is written; Spark's own limit is eight times that.
BATCH_BYTES = 8_000_000


def text_of(name: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def in_turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task one by one; what earlier ones took goes back to the system.

    Arrow's memory pool would keep it as long as the Python worker lives, which runs the tasks of
    many stages.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and continue from the files.

    The files outlive lost executors, are compressed and can be read column by column. Rows pass
    through Python functions in small batches, since each task holds several copies of a batch.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(folder)


def with_ids(df: DataFrame, ids: DataFrame, id_col: str | list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose id is in (``left_semi``) or not in (``left_anti``) the stored table
    ``ids``; ``inner`` adds its other columns. The ids are broadcast only after they have been counted."""
    small = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, id_col, how)

"""Exact deduplication of texts by Grace hashing.

Texts are told apart by complete content after white-space runs are made single blanks. One pass
digests every text. Only texts whose digest repeats can have an equal; each task first folds its
own copies of these, so a text held by a third of all rows leaves a task once. The remaining
contents are partitioned by their hash, as often again as needed until each bucket fits into the
memory of one task, and spill to disk bucket by bucket through Spark's shuffle. Every bucket then
goes through an open-addressing table that compares complete contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import stored, text_of, with_ids
from marquee.session import read_table

# Bytes of distinct contents that one bucket may hold, and a task folds before it lets go of them.
BUCKET_BYTES = 32_000_000
SPACES = r"[\x20\x09-\x0D]+"


class ContentTable:
    """Open-addressing hash table from complete contents to their smallest id and row count."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.digests: list[bytes] = []
        self.contents: list[bytes] = []
        self.ids: list[int | None] = []
        self.sizes: list[int] = []
        self.bytes = 0

    def _slot(self, digest: bytes, content: bytes | None) -> int:
        """Slot that holds the content, or the free one where it belongs."""
        mask = len(self.slots) - 1
        s = int.from_bytes(digest[-8:]) & mask
        while (k := self.slots[s]) >= 0 and not (self.digests[k] == digest and self.contents[k] == content):
            if self.digests[k] == digest:
                raise ValueError("two different texts have the same SHA-256 digest")
            s = (s + 1) & mask
        return s

    def add(self, digest: bytes, row_id: int | None, rows: int, content: bytes) -> None:
        s = self._slot(digest, content)
        if (k := self.slots[s]) >= 0:
            self.ids[k] = min((x for x in (self.ids[k], row_id) if x is not None), default=None)
            self.sizes[k] += rows
            return
        self.slots[s] = len(self.contents)
        for column, value in zip((self.digests, self.ids, self.sizes, self.contents), (digest, row_id, rows, content)):
            column.append(value)
        self.bytes += len(content)
        if 2 * len(self.contents) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for k, digest in enumerate(self.digests):
                self.slots[self._slot(digest, self.contents[k])] = k

    def rows(self, with_content: bool) -> pa.RecordBatch:
        columns = [pa.array(self.digests, pa.binary()), pa.array(self.ids, pa.int64()), pa.array(self.sizes, pa.int64())]
        if with_content:
            columns.append(pa.array(self.contents, pa.binary()))
        return pa.RecordBatch.from_arrays(columns, names=["digest", "keep_id", "group_size", "content"][:len(columns)])


def _added(table: ContentTable, batch: pa.RecordBatch) -> None:
    for start in range(0, len(batch), 500):
        for row in zip(*(c.to_pylist() for c in batch.slice(start, 500).select(
                ["digest", "keep_id", "group_size", "content"]).columns)):
            table.add(*row)


def _fold_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the copies within a task; what memory can't hold at once is left to the buckets."""
    table = ContentTable()
    for batch in batches:
        _added(table, batch)
        if table.bytes > BUCKET_BYTES:
            yield table.rows(with_content=True)
            table = ContentTable()
    yield table.rows(with_content=True)


def _fold_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = ContentTable()
    for batch in batches:
        _added(table, batch)
    yield table.rows(with_content=False)


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank."""
    return F.regexp_replace(text, SPACES, " ")


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Of equal texts the row with the smallest id stays; rows that share that id all stay. Any id
    goes before a null one; if all ids of a text are null, its rows all stay. Null and empty
    texts are equal. Ids are whole numbers.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), normalized(text_of(text_col)).alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    marks = stored(docs.select("id", "digest", F.octet_length("text").alias("bytes")), "text_digests")
    repeated = marks.groupBy("digest").agg(F.count("*").alias("n"), F.max("bytes").alias("bytes")).where("n > 1")
    repeated = stored(repeated.select("digest", "bytes"), "repeated_texts")

    # Partition again by further bits of the hash while a bucket is too large. One of a single
    # content is left: no partitioning splits it, and it takes up memory once.
    parts = 1
    while True:
        bucket = F.pmod(F.xxhash64("digest"), F.lit(parts))
        sizes = repeated.groupBy(bucket).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        if (sizes.where("n > 1").agg(F.max("bytes")).first()[0] or 0) <= BUCKET_BYTES:
            break
        parts *= 8

    suspects = with_ids(docs, repeated.select("digest"), "digest").select(
        "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.encode("text", "UTF-8").alias("content"))
    columns = "digest binary, keep_id long, group_size long"
    folded = suspects.mapInArrow(_fold_task, f"{columns}, content binary")
    groups = folded.groupBy(bucket.alias("bucket")).applyInArrow(_fold_bucket, columns)

    keep = F.coalesce("keep_id", "id")
    return marks.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The exact-copy group of every document and whether it is the one kept."""
    return exact_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]))

"""Deal documents into shards of nearly equal bytes, copies of a text together.

Karmarkar-Karp differencing. A partial partition holds some of the texts in as many parts as
there are shards. The two with the largest spread between their parts are combined, the largest
part of one with the smallest of the other, until one partition is left. Rows with equal texts
form a group that is never split.

Every text starts in a parcel given by its digest, and parcels are what is differenced. A group
larger than a parcel should be is a parcel of its own. There are thus at most twice PARCELS
parcels, whatever the number of documents, and rows find their shard by two small tables.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored, text_of
from marquee.session import read_table

SHARDS, PARCELS = 16, 8192
# Rows of a shard that are numbered by one task, about.
NUMBERED_PER_TASK = 200_000


def difference(sizes: list[int], parts: int) -> list[int]:
    """The part, from 0 to ``parts`` - 1, that each size goes to."""
    # A partial partition: the sums of its parts in falling order, and the items in each.
    heap = [(-size, k, [size] + [0] * (parts - 1), [[k]] + [[] for _ in range(parts - 1)])
            for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums, items = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        joined = []
        for a, b, x, y in zip(sums, reversed(others), items, reversed(more)):
            x, y = (x, y) if len(x) >= len(y) else (y, x)
            x.extend(y)
            joined.append((a + b, x))
        joined.sort(key=lambda part: -part[0])
        sums, items = [s for s, _ in joined], [i for _, i in joined]
        heapq.heappush(heap, (sums[-1] - sums[0], number, sums, items))
    found = [0] * len(sizes)
    for part, items in enumerate(heap[0][3] if heap else []):
        for k in items:
            found[k] = part
    return found


def _numbered(rows: DataFrame) -> DataFrame:
    """The stored ``rows`` with ``slot``, which numbers each shard's rows from 0.

    Shares of a shard are numbered by themselves and shifted by the shares before them.
    """
    shares = 1 + rows.count() // NUMBERED_PER_TASK + rows.sparkSession.sparkContext.defaultParallelism
    dealt = rows.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(shares)).cast("int"))
    sizes = dealt.groupBy("shard", "share").agg(F.count("*").alias("n"))
    before = sizes.select("shard", "share", (
        F.sum("n").over(Window.partitionBy("shard").orderBy("share")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "share").orderBy("row")) - 1
    return dealt.withColumn("number", number).join(before, ["shard", "share"]).withColumn(
        "slot", F.col("number") + F.col("before"))


def shard_documents(df: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``df``.

    The size of a row is its text's UTF-8 bytes and one more; a null text is an empty one.
    ``slot`` numbers the rows of a shard from 0. Shards differ by few bytes unless one text
    has more copies than a shard can hold. Rows with a null or repeated id are dealt like others.
    Columns other than the two named are not read.
    """
    text = text_of(text_col)
    rows = stored(df.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")), "text_sizes")

    whole = rows.agg(F.sum("size")).first()[0] or 0
    large = rows.groupBy("digest").agg(F.sum("size").alias("size")).where(F.col("size") * PARCELS > whole)
    # Fewer than PARCELS groups can each hold more than that share of all bytes.
    large = {bytes(digest): size for digest, size in large.collect()}
    parcel = F.pmod(F.xxhash64("digest"), F.lit(PARCELS)).cast("int")
    spark, names = df.sparkSession, sorted(large)
    own = F.broadcast(spark.createDataFrame(
        [(bytearray(digest), PARCELS + k) for k, digest in enumerate(names)], "digest binary, own int"))
    parcels = rows.join(own, "digest", "left").withColumn("parcel", F.coalesce("own", parcel))
    sizes = dict(sorted(parcels.groupBy("parcel").agg(F.sum("size")).collect()))

    places = F.broadcast(spark.createDataFrame(
        list(zip(sizes, difference(list(sizes.values()), shards))), "parcel int, shard int"))
    placed = stored(parcels.join(places, "parcel").select("id", "size", "text_crc32", "shard", "row"), "sharded_rows")
    return _numbered(placed).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document and its place there, the shards near equal in bytes."""
    return shard_documents(read_table(spark, base, "documents", ["doc_id", "text"])).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

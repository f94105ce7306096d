"""Near-duplicate texts by weighted MinHash over five-word shingles.

Two texts are linked if the multisets of their shingles overlap by at least the threshold
(weighted Jaccard). Candidates come from BagMinHash signatures. For every shingle, Poisson
processes run over the discretised weights (its possible counts), one for each doubling of the
weight; a point belongs to the text if the shingle occurs often enough. Points come in rising
order and a text stops reading once none can enter its signature, so the cost follows the text's
length, not the product of length and signature size. Equal components of two signatures are as
likely as the texts' weighted Jaccard similarity. Components are hashed in bands, texts that
share a band are compared, and every link is verified on the whole texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.tables import in_turn, stored, text_of, with_ids
from marquee.session import read_table

WORDS, THRESHOLD = 5, 0.8
# A pair at the threshold shares a band with probability 1 - (1 - 0.8**5)**24 > 0.9999.
BANDS, BAND_ROWS = 24, 5
SIZE = BANDS * BAND_ROWS
# Texts of one bucket that are compared with as many others by one task.
BLOCK = 1000
MEMO_WORDS = 100_000
U = np.uint64


class WordHashes(dict):
    """64-bit hash of a word without case and outer punctuation; 0 for punctuation alone."""

    def __missing__(self, word: str) -> int:
        bare = word.lower()
        a, b = 0, len(bare)
        while a < b and not bare[a].isalnum():
            a += 1
        while b > a and not bare[b - 1].isalnum():
            b -= 1
        value = xxhash.xxh3_64_intdigest(bare[a:b]) if b > a else 0
        if len(self) < MEMO_WORDS and len(word) < 40:
            self[word] = value
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    return WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text and their counts; a shorter text is one shingle."""
    words = text.split()
    h = np.fromiter(map(_word_hashes().__getitem__, words), U, len(words))
    h = h[h != 0]
    if not h.size:
        return h, np.empty(0, np.int64)
    n, out = max(1, h.size - WORDS + 1), np.zeros(max(1, h.size - WORDS + 1), U)
    for k in range(min(WORDS, h.size)):
        out = _mix(out ^ h[k:k + n])
    return np.unique(out, return_counts=True)


def signatures(hashes: np.ndarray, counts: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """BagMinHash signatures (``n_texts`` x SIZE) of shingles labelled with their text's number."""
    items = []
    low, high = 0, 1  # counts above `low` up to `high` share one process of rate high - low
    while (on := counts > low).any():
        items.append((_mix(hashes[on] + U(high)), texts[on], counts[on] - low, np.full(on.sum(), high - low)))
        low, high = high, high * 2
    key, text, weight, rate = map(np.concatenate, zip(*items))
    time, best, step = np.zeros(key.size), np.full(n_texts * SIZE, np.inf), 0
    while key.size:
        step += 1
        a = _mix(key + U(step * 0x9E3779B97F4A7C15 % 2**64))
        b = _mix(a)
        time = time - np.log(((a >> U(11)).astype(float) + 0.5) * 2.0**-53) / rate
        level = (b >> U(32)).astype(np.int64) * rate >> 32  # the count at which this point starts to belong
        on = level < weight
        np.minimum.at(best, text[on] * SIZE + ((b & U(0xFFFFFFFF)) % U(SIZE)).astype(np.int64)[on], time[on])
        on = time < best.reshape(n_texts, SIZE).max(axis=1)[text]
        key, text, weight, rate, time = (x[on] for x in (key, text, weight, rate, time))
    return _mix(best.view(U)).astype(np.uint32).reshape(n_texts, SIZE)


def _sign(batches):
    """Digest of the shingles and signature of every text; both are null without a word."""
    for batch in in_turn(batches):
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            bags = [shingles(t.as_py()) for t in part.column(2)]
            content, packed = [None] * len(bags), [None] * len(bags)
            full = [k for k, (h, _) in enumerate(bags) if h.size]
            if full:
                hashes, counts = zip(*(bags[k] for k in full))
                found = signatures(np.concatenate(hashes), np.concatenate(counts),
                                   np.repeat(np.arange(len(full)), [h.size for h in hashes]), len(full))
                for k, h, c, s in zip(full, hashes, counts, found):
                    content[k], packed[k] = xxhash.xxh3_128_digest(h.tobytes() + c.tobytes()), s.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(content, pa.binary()), pa.array(packed, pa.binary())],
                names=["doc_id", "digest", "content", "signature"])


def _bags(batches):
    """Shingles and counts of every text as packed numbers."""
    for batch in in_turn(batches):
        bags = [shingles(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([b[k].tobytes() for b in bags], pa.binary()) for k in (0, 1))],
            names=["id", "hashes", "counts"])


def _unpacked(column, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def similarity(ha: np.ndarray, ca: np.ndarray, hb: np.ndarray, cb: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets given by distinct hashes and their counts."""
    _, ia, ib = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    both = int(np.minimum(ca[ia], cb[ib]).sum())
    return both / max(1, int(ca.sum() + cb.sum()) - both)


def _verified(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts reach the threshold, written once."""
    @F.arrow_udf("double")
    def similar(ha: pa.Array, ca: pa.Array, hb: pa.Array, cb: pa.Array) -> pa.Array:
        columns = _unpacked(ha, U), _unpacked(ca, np.int64), _unpacked(hb, U), _unpacked(cb, np.int64)
        return pa.array([similarity(*x) for x in zip(*columns)], pa.float64())

    both = pairs.join(bags.toDF("a", "ha", "ca"), "a").join(bags.toDF("b", "hb", "cb"), "b")
    return stored(both.where(similar("ha", "ca", "hb", "cb") >= THRESHOLD).select("a", "b"), "near_links")


def _links_between_classes(table: pa.Table) -> pa.Table:
    """Pairs of linked classes of one cell: enough to join them, not all there are."""
    classes = table.column("component_id").to_numpy()
    hashes, counts = _unpacked(table.column("hashes"), U), _unpacked(table.column("counts"), np.int64)
    starts = np.cumsum([0, *map(len, hashes)])
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.concatenate(counts)
    totals = np.add.reduceat(counts, starts[:-1])
    mine = np.zeros(at.max() + 1, np.int64)
    names, number = np.unique(classes, return_inverse=True)
    head, found = np.arange(len(names)), []
    # Of two classes at most one is the largest, so its texts need not be taken up themselves.
    for k in np.flatnonzero(number != np.bincount(number).argmax()):
        span = slice(starts[k], starts[k + 1])
        mine[at[span]] = counts[span]
        both = np.add.reduceat(np.minimum(counts, mine[at]), starts[:-1])
        mine[at[span]] = 0
        near = np.flatnonzero((both >= THRESHOLD * (totals + totals[k] - both)) & (head[number] != head[number[k]]))
        for other in near[np.unique(head[number[near]], return_index=True)[1]]:
            found.append((names[number[k]], names[number[other]]))
            head[head == head[number[other]]] = head[number[k]]
    a, b = zip(*found) if found else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``group_id``, ``kept`` and ``text_sha256`` for every row of ``df``.

    A group holds all texts reachable by links; ``group_id`` is its smallest id, whose row is
    kept. Rows are told apart by id and text: different texts under one id are compared and
    grouped each for itself, and rows of a group that share its smallest id all stay. Any id goes
    before a null one; if all ids of a group are null, its rows all stay. Texts without a word
    are groups of their own. Ids are whole numbers.

    Texts with equal shingles are one class from the start. In each bucket of texts sharing a
    band, all are first compared with the one that shares most bands overall, which joins a
    cluster of copies in linear work. Where a bucket still holds several classes, these are
    compared in blocks, which give only the links that join classes.
    """
    text = text_of(text_col)
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    signed = docs.mapInArrow(_sign, "doc_id long, digest binary, content binary, signature binary")
    # From here on `id` numbers the rows.
    signed = stored(signed.withColumn("id", F.monotonically_increasing_id()), "signatures")
    classes = signed.where("content is not null").groupBy("content").agg(F.min("id").alias("rep"), F.min("doc_id").alias("low"))
    reps = signed.join(classes.select(F.col("rep").alias("id"), "content"), ["id", "content"], "left_semi")
    bands = F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(F.substring("signature", k * 4 * BAND_ROWS + 1, F.lit(4 * BAND_ROWS)))))
    keys = reps.select("id", bands.alias("band", "key"))
    sizes = keys.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(keys.join(sizes, ["band", "key"]), "buckets")

    shared = buckets.groupBy("id").agg(F.sum("size").alias("shared"))
    # Structs compare null ids as equal.
    row = F.struct("doc_id", "digest").alias("row")
    wanted = stored(signed.join(shared.select("id"), "id", "left_semi").groupBy(row).agg(F.min("id").alias("id")), "candidates")
    texts = with_ids(docs.select(row, "text"), wanted, "row", "inner").select("id", "text")
    bags = stored(texts.mapInArrow(_bags, "id long, hashes binary, counts binary").dropDuplicates(["id"]), "candidate_shingles")
    lead = F.max(F.struct("shared", -F.col("id"))).alias("lead")
    ranked = buckets.join(shared, "id")
    leads = ranked.groupBy("band", "key").agg(lead).select("band", "key", (-F.col("lead")["col2"]).alias("lead"))
    pairs = buckets.join(leads, ["band", "key"]).where("id != lead").select(
        F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct()

    # Buckets of two are settled; others may hold links between texts their lead does not reach.
    joined = components(_verified(pairs, bags), "a", "b").withColumnRenamed("node", "id")
    open_rows = buckets.where("size > 2").join(joined, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id"))
    apart = open_rows.groupBy("band", "key").agg(
        F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x != y").select("band", "key")
    open_rows = stored(open_rows.join(apart, ["band", "key"]), "open_buckets")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = (
        open_rows.withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("band", "key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "id", "component_id"))
    cell = ["band", "key", "i", "j"]
    # Most cells of a cluster of copies hold its class alone; their shingles need not be moved.
    mixed = cells.groupBy(cell).agg(F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x != y")
    more = cells.join(mixed.select(cell), cell, "left_semi").join(bags, "id").groupBy(cell).applyInArrow(
        _links_between_classes, "a long, b long")
    merged = components(more, "a", "b").toDF("component_id", "merged_id")

    grouped = classes.join(joined.withColumnRenamed("id", "rep"), "rep", "left").withColumn(
        "component_id", F.coalesce("component_id", "rep"))
    grouped = grouped.join(merged, "component_id", "left").withColumn("component_id", F.coalesce("merged_id", "component_id"))
    lowest = grouped.groupBy("component_id").agg(F.min("low").alias("group_id"))
    group_of = grouped.join(lowest, "component_id").select("content", "group_id", F.lit(True).alias("grouped"))
    group = F.when(F.col("grouped"), F.col("group_id")).otherwise(F.col("doc_id"))
    return signed.join(group_of, "content", "left").select(
        F.col("doc_id").alias(id_col), group.alias("group_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one kept."""
    return near_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]))

"""Draw the documents that read most like a target set of texts.

Importance resampling over hashed features. A text's words come from an untrained regex splitter
over the text with A-Z in lower case; the splitter gives each word with its offsets, and pairs of
offsets mark the runs of words that are its features. A feature falls into a bucket by its
CRC-32. The gain of a bucket says how much more often the targets use it than the corpus does,
and a document's weight is the sum over its features. Gumbel noise, fixed for each document by
its id, turns the highest scores into a weighted draw without replacement.

Every text is split once: its bucket numbers are stored, counted for the histograms and summed
for the weights. Ranks are numbered range by range, so no task sorts the whole corpus.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from marquee.llm.tables import stored, text_of
from marquee.session import read_table

# ASCII characters but digits and lower-case letters; all others belong to words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = re.compile(BETWEEN)
BUCKETS, LONGEST_RUN, LEAST_WORDS, PERCENT, SEED = 10_000, 1, 20, 10, 2024
# Characters that are split at once, about: the splitter's list takes some 30 times as much memory.
SPLIT_CHARS = 500_000
MEMO_FEATURES, MEMO_CHARS = 500_000, 40


class FeatureBuckets(dict):
    """Bucket of a feature; short ones are remembered."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        bucket = zlib.crc32(feature.encode()) % self.buckets
        if len(feature) <= MEMO_CHARS and len(self) < MEMO_FEATURES:
            self[feature] = bucket
        return bucket


@lru_cache(maxsize=2)
def _buckets(buckets: int) -> FeatureBuckets:
    return FeatureBuckets(buckets)


@lru_cache(maxsize=1)
def _splitter() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(BETWEEN), "removed")


def feature_buckets(text: str, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of up to ``longest_run`` words.

    Long texts are split in parts that end between words and begin with the last words before,
    from which runs may go on.
    """
    text = text.encode().lower().decode()  # bytes know no letters but A-Z
    bucket_of, found = _buckets(buckets).__getitem__, []
    words = repeated = start = end = 0
    while True:
        gap = BETWEEN_WORDS.search(text, end + SPLIT_CHARS)
        end = gap.start() if gap else len(text)
        part = text[start:end]
        split = _splitter().pre_tokenize_str(part)
        words += len(split) - repeated
        found.append(np.array([bucket_of(word) for word, _ in split[repeated:]], np.int64))
        for k in range(2, longest_run + 1):
            first = max(0, repeated - k + 1)
            windows = ((a, b) for (_, (a, _)), (_, (_, b)) in zip(split[first:], split[first + k - 1:]))
            found.append(np.array([bucket_of(BETWEEN_WORDS.sub(" ", part[a:b])) for a, b in windows], np.int64))
        if not gap:
            return words, np.concatenate(found)
        repeated = min(longest_run - 1, len(split))
        start = start + split[-repeated][1][0] if repeated else end


def _kind(buckets: int) -> str:
    return "<u2" if buckets <= 65_536 else "<u4"


def featurized(texts: DataFrame, buckets: int, longest_run: int) -> DataFrame:
    """``id``, ``words``, ``n_features`` and the packed bucket numbers of every row (id, text)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                rows = [feature_buckets(text.as_py(), buckets, longest_run) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([len(f) for _, f in rows], pa.int64()),
                     pa.array([f.astype(_kind(buckets)).tobytes() for _, f in rows], pa.binary())],
                    names=["id", "words", "n_features", "features"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(split, f"id {kind}, words long, n_features long, features binary")


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Features of all rows in each bucket. A task gives one row for each bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), _kind(buckets)), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    counts = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a bucket's share in the target exceeds that in the corpus."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``id``, ``score`` and ``rank`` of the drawn ones among ``scored`` rows.

    Rows are dealt by ranges of the order, and each range is numbered by itself and shifted by
    the rows before it.
    """
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("row")]
    ranges = stored(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "score_ranges")
    sizes = sorted(ranges.groupBy("range").count().collect())  # one row for each range
    drawn = percent * sum(n for _, n in sizes) // 100
    before = ranges.sparkSession.createDataFrame(
        [(at, sum(n for _, n in sizes[:k])) for k, (at, _) in enumerate(sizes)], "range int, before long")
    number = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(before.where(F.col("before") < drawn)), "range").withColumn(
        "rank", number + F.col("before")).where(F.col("rank") <= drawn).select("row", "rank")


def resample(df: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every row of ``df`` towards the texts of ``target``.

    Returns ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3... for the
    drawn ``percent`` of the rows with at least ``least_words`` words, by falling score and, on a
    tie, rising id; null for all others. A null text has no words and weight 0. A null id draws
    its noise as an empty one. Rows that share an id are scored and drawn each by itself. An
    empty target counts as one that uses every bucket alike. Other columns are not read.
    """
    texts = df.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    features = stored(featurized(texts, buckets, longest_run), "text_features")
    wanted = featurized(target.select(F.lit(0).alias("id"), text_of(target_text_col).alias("text")), buckets, longest_run)
    gains = bucket_gains(histogram(features, buckets), histogram(wanted, buckets))

    @F.arrow_udf("long")
    def weigh(packed: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(p.as_buffer(), _kind(buckets))].sum()) for p in packed], pa.int64())

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    scored = features.withColumn("weight", weigh("features")).select(
        "id", "words", "n_features", "weight", (F.col("weight") + noise).alias("score"), F.monotonically_increasing_id().alias("row"))
    scored = stored(scored, "scores")
    ranks = _ranked(scored.where(F.col("words") >= least_words).select("id", "score", "row"), percent)
    return scored.join(ranks, "row", "left").select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """The tenth of all documents drawn for their likeness to the benchmark's texts."""
    return resample(read_table(spark, base, "documents", ["doc_id", "text"]),
                    read_table(spark, base, "benchmark", ["text"]))

"""Pack tokenized documents into as few sequences of fixed capacity as possible.

Pieces of equal length are interchangeable, so the packing is planned on the number of pieces
of each length, a table no longer than the capacity. Pieces above a third of the capacity go at
most two to a sequence and are matched greedily, each with the longest partner that fits; the
shorter ones then go, longest first, into the tightest gap that takes them. Spark numbers the
pieces of each length and looks up the place the plan gives to that number.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import PATTERN
from marquee.llm.tables import in_turn, stored, text_of
from marquee.session import read_table

# Strings that stand for one token wherever they occur in a text.
SPECIAL = {"<|endoftext|>": 50256}
# White space that the split pattern's look-ahead can't take in one go.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
PIECES = "piece int, start long, length long, ids_crc32 long"
# Pieces of one length that are numbered by one task, about.
NUMBERED_PER_TASK = 200_000


@lru_cache(maxsize=2)
def _encodings(rank_file: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """An encoding of texts, and one that takes its whole input as one part."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return (tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL),
            tiktoken.Encoding("parts", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}))


def token_ids(texts: tiktoken.Encoding, parts: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text. The pattern makes one part of a run of white space, less the last
    character if text follows, so long runs are encoded by themselves."""
    found, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        ends = run.end() == len(text) or text.startswith(tuple(SPECIAL), run.end())
        end = run.end() if ends else run.end() - 1
        found += [texts.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                  parts.encode_to_numpy(text[run.start():end])]
        at = end
    return np.concatenate([*found, texts.encode_to_numpy(text[at:], allowed_special="all")])


def cut_documents(df: DataFrame, rank_path: str, capacity: int, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut it into pieces.

    Only a document longer than ``capacity`` is cut; its first piece takes the remainder and all
    others are full. A null or empty text is one piece holding only ``end_id``. Returns the id,
    ``piece``, ``start``, ``length`` and the CRC-32 of the ids.
    """
    ranks = Path(rank_path).read_bytes()

    def cut(batches):
        encodings = _encodings(ranks)
        for batch in in_turn(batches):
            rows: list[tuple] = []
            for k, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(*encodings, text.as_py()), end_id).astype("<u4")
                n = len(ids)
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((k, piece, a, b - a, zlib.crc32(ids[a:b])))
            at, *columns = (np.array([r[c] for r in rows], np.int64) for c in range(5))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], names=[id_col, "piece", "start", "length", "ids_crc32"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_of(text_col).alias("text")).mapInArrow(cut, f"`{id_col}` {kind}, {PIECES}")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Plan the packing of ``counts[length]`` pieces: (number of sequences, lengths in each)."""
    gaps: dict[int, list[list]] = defaultdict(list)  # by the gap left: [sequences, lengths]
    left = Counter({length: n for length, n in counts.items() if n})
    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((b for b in large if left[b] > (a == b) and b <= capacity - a), None)
            if b is None:
                n, lengths = left[a], (a,)
            elif a == b:
                n, lengths = left[a] // 2, (a, a)
            else:
                n, lengths = min(left[a], left[b]), (a, b)
            for x in lengths:
                left[x] -= n
            gaps[capacity - sum(lengths)].append([n, lengths])
    for a in sorted((x for x in left if left[x] > 0), reverse=True):
        while left[a]:
            gap = next((g for g in range(a, capacity) if gaps.get(g)), capacity)
            n, lengths = gaps[gap].pop() if gap < capacity else (left[a], ())
            each = min(gap // a, left[a])
            used = min(n, left[a] // each)
            left[a] -= used * each
            gaps[gap - each * a].append([used, lengths + (a,) * each])
            if used < n and gap < capacity:
                gaps[gap].append([n - used, lengths])
    return [(n, lengths) for runs in gaps.values() for n, lengths in runs]


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Give every row of the stored table ``pieces`` a ``sequence_id`` and ``offset``.

    Which of several equally long pieces takes which place is settled by their ids; repeated
    rows take a place each.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places, taken, sequence = [], Counter(), 0
    for n, lengths in plan(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + n, sequence - taken[length], offset))
            taken[length] += n
            offset += length
        sequence += n
    places = spark.createDataFrame(
        places, "length long, from_number long, to_number long, shift long, offset long")

    # Number the pieces of each length: within a share of them, then shifted by the shares before.
    shares = 1 + max(counts.values(), default=0) // NUMBERED_PER_TASK + spark.sparkContext.defaultParallelism
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(id_col, "piece"), F.lit(shares)))
    before = (
        dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n"))
        .drop("n"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy(id_col, "piece")) - 1
    numbered = dealt.withColumn("within", within).join(before, ["length", "share"])
    number = F.col("within") + F.col("before")
    # The plan's size depends on the capacity alone.
    return (
        numbered.withColumn("number", number).join(F.broadcast(places), "length")
        .where("number >= from_number and number < to_number")
        .withColumn("sequence_id", F.col("number") + F.col("shift"))
        .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(df: DataFrame, rank_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize, cut and pack the documents of ``df``: one row per piece with its place."""
    return pack_pieces(stored(cut_documents(df, rank_path, capacity, end_id), "pieces"), capacity)


def packed_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of at most 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, base, "documents", ["doc_id", "text"]),
                          f"{folder}/byte_bpe_50k.tiktoken")

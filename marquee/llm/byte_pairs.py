"""Byte-level BPE encoding and decoding.

A text is split by the tokenizer's pattern. A pre-token that is itself in the vocabulary is
resolved by one probe of a minimal perfect hash. Any other is merged from its bytes: the parts
form a linked list and a heap yields the adjacent pair of lowest rank, so a pre-token of n
bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.chunks import MEMO_CHARS, ChunkMemo
from marquee.llm.tables import text_of
from marquee.session import read_table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Merged pre-tokens that are remembered, at most.
MEMO_PIECES = 300_000
# Texts that are encoded and handed on together.
ROWS = 500


class PerfectHash:
    """Minimal perfect hash over the vocabulary: n keys in n slots, one probe per lookup.

    Keys fall into buckets by their hash. Buckets are placed from the largest down, each with
    the first seed that sends its keys to free slots; buckets of one key name a free slot.
    """

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        self.n_buckets = max(1, n // 3)
        buckets: list[list[int]] = [[] for _ in range(self.n_buckets)]
        for k, key in enumerate(keys):
            buckets[xxhash.xxh3_64_intdigest(key) % self.n_buckets].append(k)
        self.seeds = array("q", [0]) * self.n_buckets
        self.slots = array("q", [-1]) * n
        for b in sorted(range(self.n_buckets), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) < 2:
                break
            seed = 1
            while True:
                at = [xxhash.xxh3_64_intdigest(keys[k], seed) % n for k in buckets[b]]
                if len(set(at)) == len(at) and all(self.slots[s] < 0 for s in at):
                    break
                seed += 1
            self.seeds[b] = seed
            for k, s in zip(buckets[b], at):
                self.slots[s] = k
        free = (s for s in range(n) if self.slots[s] < 0)
        for b, members in enumerate(buckets):
            if len(members) == 1:
                slot = next(free)
                self.seeds[b] = -slot - 1
                self.slots[slot] = members[0]
        self.keys = keys

    def find(self, key: bytes) -> int:
        """Position of ``key`` in the key list, or -1."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.n_buckets]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size
        k = self.slots[slot]
        return k if self.keys[k] == key else -1


class BytePairs:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.ids = list(self.tokens)
        self.whole = PerfectHash(list(self.tokens.values()))
        self.split = regex.compile(pattern).findall
        self.memo = ChunkMemo(self._encode_chunk)
        self.merged: dict[bytes, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token, merged pair by pair from its bytes."""
        rank, n = self.ranks.get, len(piece)
        end = list(range(1, n + 1))  # where the part starting here ends; 0 once merged away
        before = list(range(-1, n - 1))
        # An entry is rank * n + start of the left part: whole numbers compare faster than tuples.
        heap = [r * n + i for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            r, left = divmod(heapq.heappop(heap), n)
            middle = end[left]
            if not middle or middle == n or rank(piece[left:end[middle]]) != r:
                continue  # one of the two parts has been merged since
            stop = end[left] = end[middle]
            end[middle] = 0
            if stop < n:
                before[stop] = left
                if (r := rank(piece[left:end[stop]])) is not None:
                    heapq.heappush(heap, r * n + left)
            if (prior := before[left]) >= 0 and (r := rank(piece[prior:stop])) is not None:
                heapq.heappush(heap, r * n + prior)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(chunk):
            raw = piece.encode()
            k = self.whole.find(raw)
            if k >= 0:
                ids.append(self.ids[k])
            elif (known := self.merged.get(raw)) is not None:  # the same word before another sign
                ids += known
            else:
                ids += (known := self.merge(raw))
                if len(raw) <= MEMO_CHARS and len(self.merged) < MEMO_PIECES:
                    self.merged[raw] = tuple(known)
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self.memo.pieces(text)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def decoder(rank_file: bytes):
    """Column function from token ids to the bytes they stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        codec, flat = _codec(rank_file), ids.values.to_numpy()
        ends = ids.offsets.to_numpy()  # null ids span nothing
        return pa.array([codec.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode


def encode_texts(df: DataFrame, rank_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: its id, ``token_ids`` and the ``decoded`` bytes.

    A null text has no ids, as an empty one. Repeated rows are encoded like any other; an empty
    table gives an empty table. Both directions share one pass, so an executor holds one
    vocabulary and one memory of words per core.
    """
    ranks = Path(rank_path).read_bytes()

    def code(batches):
        codec = _codec(ranks)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                ids = [codec.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))),
                     pa.array([codec.decode(i.tolist()) for i in ids], pa.binary())],
                    names=[id_col, "token_ids", "decoded"])

    docs = df.select(id_col, text_of(text_col).alias("text"))
    schema = T.StructType([docs.schema[0], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    return docs.mapInArrow(code, schema)


def _joined(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), ",")


def token_round_trips(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report both as digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_texts(read_table(spark, base, "documents", ["doc_id", "text"]),
                         f"{folder}/byte_bpe_multi_50k.tiktoken")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(_joined(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

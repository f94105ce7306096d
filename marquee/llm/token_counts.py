"""Token counts through a cache of content digests.

Texts that a tokenizer cannot tell apart share one normalised content. Counts are stored by the
digest of that content and of the tokenizer, so a run encodes only contents that no earlier run
has met, each once, and appends their counts for the next run.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.chunks import ChunkMemo
from marquee.llm.tables import stored, text_of
from marquee.session import path_exists, read_table, run_folder

CACHE = "tokenizer binary, content binary, n_tokens long"


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_str(tokenizer_json)
    count = lambda s: len(tok.encode(s, add_special_tokens=False).ids)
    memo = ChunkMemo(count)
    special = [t.content for t in tok.get_added_tokens_decoder().values()]
    return lambda text: count(text) if any(s in text for s in special) else sum(memo.pieces(text))


def count_tokens(df: DataFrame, tokenizer_path: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row's text; a null text counts as empty.

    ``tokenizer_path`` names the file of a tokenizer that takes any run of white space as one
    blank; ``cache`` is a folder that later runs give again. Runs may append to it at the same
    time: a count stored twice is read once. Repeated rows each get their count.
    """
    spark = df.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text()
    version = F.unhex(F.lit(hashlib.sha256(tokenizer_json.encode()).hexdigest()))

    def count(batches):
        counter = _counter(tokenizer_json)
        for batch in batches:
            counts = [counter(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    text = text_of(text_col)
    plain = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    docs = df.select(F.col(id_col), text.alias("text"), plain.alias("plain"))
    docs = docs.withColumn("content", F.unhex(F.sha2("plain", 256)))
    marks = stored(docs.select(id_col, "content", F.octet_length("text").cast("long").alias("n_bytes")), "content_digests")

    def known() -> DataFrame:
        stored_counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return stored_counts.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    new = docs.select("content", "plain")
    if path_exists(spark, cache):
        new = new.join(known(), "content", "left_anti")
    new.dropDuplicates(["content"]).mapInArrow(count, "content binary, n_tokens long").select(
        version.alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    return marks.join(known(), "content").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, base: str, tokenizer_dir: str | None = None,
                          cache: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, base, "documents", ["doc_id", "text"]),
                          f"{folder}/word_bpe_49k.json", cache or run_folder(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

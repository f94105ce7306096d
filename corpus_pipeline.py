"""Turn a folder of raw documents into packed training sequences.

Documents of low quality, exact copies and near copies go, secrets are blanked out, and what
stays is tokenized and packed. Each stage takes the session, the documents its predecessor kept
and the folder of stored tables; its result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_texts, near_texts, packing, passage_quality, secret_scan
from marquee.llm.tables import stored, text_of, with_ids
from marquee.session import read_table, run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least 0.3; the model is fitted on the labelled ones among ``docs``."""
    labelled = passage_quality.labelled_documents(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    score = passage_quality.scorer(passage_quality.fit_quality(labelled))
    return docs.where(score(text_of("text")) >= 0.3)


def _without(docs: DataFrame, copies: DataFrame, text: Column, name: str) -> DataFrame:
    """``docs`` less the rows whose id and digest of ``text`` are among ``copies`` (doc_id,
    text_sha256). Another text under a copy's id stays; null ids count as equal."""
    copies = copies.select(F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias("_row"))
    marked = docs.withColumn("_row", F.struct(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest")))
    return with_ids(marked, stored(copies, name), "_row", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    copies = exact_texts.exact_duplicates(docs).where(~F.col("kept"))
    return _without(docs, copies, exact_texts.normalized(text_of("text")), "exact_copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_texts.near_duplicates(docs).where(~F.col("kept"))
    return _without(docs, copies, text_of("text"), "near_copies")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced and the length updated."""
    found = secret_scan.scan_secrets(docs, run_folder(spark, "secret_ledger")).where(F.size("spans") > 0)
    clean = secret_scan.redact(docs, found)
    return clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

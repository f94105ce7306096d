"""Stages of the corpus pipeline on rows made up for the test."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa

import corpus_pipeline
from marquee.llm import near_texts
from marquee.session import read_table


def test_exact_copies_go_and_other_texts_of_their_ids_stay(spark):
    rows = [(1, "one text"), (2, "one  text"), (2, "another text"), (3, None), (4, ""), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {rows[0], rows[2], rows[3], rows[5]}


def test_secrets_go_whatever_the_ids(spark):
    # Made-up credentials.
    texts = [(None, "password=hunter22 a"), (1, "b token=abcdef99"), (1, "a longer start, secret: zyxwvu11"), (1, "clean"), (2, None)]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, n_chars long")
    got = {(r.doc_id, r.text) for r in corpus_pipeline.blank_secrets(spark, docs, "").collect()}
    assert got == {(None, "[secret] a"), (1, "b [secret]"), (1, "a longer start, [secret]"), (1, "clean"), (2, None)}


def test_near_copies_go_and_other_texts_of_their_ids_stay(spark):
    long = " ".join(f"word{k}" for k in range(60))
    rows = [(1, long), (2, long + " more"), (2, "another text under that id"), (None, long + " end"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {tuple(r) for r in got.collect()} == {rows[0], rows[2], rows[4]}


def test_all_stages_in_turn(spark, small_dir):
    """Every stage keeps the columns of its input, here with some that clash, and the last packs whole documents."""
    docs = read_table(spark, small_dir, "documents").selectExpr("*", "lang as quality", "source as text_sha256", "1 as id", "2 as digest")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    pieces = corpus_pipeline.pack(spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == docs.count()
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_workers_give_memory_back_between_batches(monkeypatch):
    released = []
    pool = SimpleNamespace(release_unused=lambda: released.append(True))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["one two three four five six"])], names=["id", "text"])
    assert len(list(near_texts._bags([batch, batch]))) == 2
    assert len(released) == 2

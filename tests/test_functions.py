"""Column expressions on hand-made values, including the odd ones the feeds carry."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.cleaning import (
    clip_0_100, imdb_lenient, imdb_strict, is_empty, nullify_empty, tmdb_key,
)
from marquee.functions.dates import epoch_seconds_ntz, first_written_date, name_stamp, name_time


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value, empty", [
    (None, True), ("", True), (" N/A ", True), ("\t", True), ("undefined", True), ("nan", True),
    ("<NA>", True), ("Null", False), ("NA", False), ("0", False), ("x", False), (" tt1 ", False),
])
def test_text_emptiness(spark, value, empty):
    assert one(spark, is_empty, value) is empty


def test_numbers_zero_and_false_are_values(spark):
    assert one(spark, lambda c: is_empty(c, T.DoubleType()), float("nan"), "double") is True
    assert one(spark, lambda c: is_empty(c, T.DoubleType()), 0.0, "double") is False
    assert one(spark, lambda c: is_empty(c, T.LongType()), 0, "bigint") is False
    assert one(spark, lambda c: is_empty(c, T.BooleanType()), False, "boolean") is False
    assert one(spark, lambda c: nullify_empty(c), " null ") is None


@pytest.mark.parametrize("value, strict, lenient", [
    ("76759", "tt0076759", "tt0076759"),
    ("27543632", "tt27543632", "tt27543632"),
    (" tt12 ", "tt12", " tt12 "),
    ("nm1", None, "nm1"),
    ("", None, ""),
    (None, None, None),
    ("76759.0", None, "76759.0"),
])
def test_imdb_keys(spark, value, strict, lenient):
    assert one(spark, imdb_strict, value) == strict
    assert one(spark, imdb_lenient, value) == lenient


def test_lenient_feed_ids_truncate_floats(spark):
    assert one(spark, lambda c: imdb_lenient(c, truncate_floats=True), "76759.0") == "tt0076759"


def test_tmdb_key_drops_zero_and_null(spark):
    assert one(spark, tmdb_key, 0, "bigint") is None
    assert one(spark, tmdb_key, None, "bigint") is None
    assert one(spark, tmdb_key, 42, "bigint") == 42


@pytest.mark.parametrize("value, clipped", [
    (25.0, 25.0), (150.0, 100.0), (-3.0, 0.0), (None, None), (float("nan"), None),
])
def test_clip(spark, value, clipped):
    assert one(spark, clip_0_100, value, "double") == clipped


@pytest.mark.parametrize("html, date", [
    ("<p>Released 5 March 2026 in cinemas</p>", dt.date(2026, 3, 5)),
    ("<p>Released 5  March 2026</p>", dt.date(2026, 3, 5)),
    ("31 February 2026 then 3 March 2026", None),
    ("March 5, 2026", None),
    ("", None),
    (None, None),
    ("first 12 December 2025, later 1 January 2026", dt.date(2025, 12, 12)),
])
def test_first_written_date(spark, html, date):
    assert one(spark, first_written_date, html) == date


def test_file_name_stamps(spark):
    assert one(spark, name_stamp, "tmdb_20260115_083000_copy.json") == "20260115_083000"
    assert one(spark, name_stamp, "notes.json") is None
    assert one(spark, name_time, "tmdb_20260115_083000.json") == dt.datetime(2026, 1, 15, 8, 30)


def test_epoch_seconds_are_utc_wall_clock(spark):
    assert one(spark, epoch_seconds_ntz, 86400, "bigint") == dt.datetime(1970, 1, 2)

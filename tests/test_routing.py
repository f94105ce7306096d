"""Landed-file shapes, classification, routing and record counts on hand-built files.

All file bodies below are made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from marquee.operators import routing as rt
from marquee.sources import landed
from tests.helpers import landed as landed_rows


@pytest.fixture(scope="module")
def files(spark):
    return landed_rows(spark, [
        ("tmdb_20260101_000000.json", [
            {"source": "TMDB", "type": "popular_tv", "data": {"results": [{"id": 1}, {"id": 2}]}},
            {"source": "tmdb", "type": "something_new", "data": {"Title": "x", "views": 3}},
            "not an envelope",
        ]),
        ("fresh_data_20260101_000000.json", {"collection_date": "20260101", "results": [
            {"_source_category": "streaming", "type": "new_shows", "data": {"changes": []}},
            {"source": "flixpatrol", "endpoint": "top10_netflix", "data": {"data": [{"a": 1}, {"b": 2}, 3]}},
        ]}),
        ("meteostat_20260101_000000.json", {"city": {"data": [1, 2]}}),
        ("omdb_20260101_000000.json", [
            {"source": "omdb", "data": {"shows": {}}},
            {"source": "omdb", "type": "list", "data": [1, 2, 3]},
            {"source": "omdb", "data": {}},
        ]),
        ("imdb_20260101_000000.json", '[{"source": "imdb", "data": [1, 2'),   # cut off mid-document
        ("hbo_max_20260101_000000.json", ""),
    ])


def batch_rows(files):
    b = rt.route(rt.classify(landed.batches(files)))
    return {(r["file_name"].split("_2026")[0], r["batch_pos"]): r for r in b.collect()}


def test_file_shapes_and_sources(files):
    rows = batch_rows(files)
    assert rows[("tmdb", 0)]["shape"] == "array" and rows[("tmdb", 0)]["source"] == "TMDB"
    assert ("tmdb", 2) not in rows                                   # a scalar element is no batch
    assert rows[("fresh_data", 0)]["source"] == "fresh"               # name up to the first '_'
    assert rows[("fresh_data", 1)]["batch_type"] == "top10_netflix"   # endpoint stands in for type
    assert rows[("meteostat", 0)]["shape"] == "object" and rows[("meteostat", 0)]["batch_type"] == "default"
    assert not any(k[0] in ("imdb", "hbo_max") for k in rows)


def test_classes_and_reasons(files):
    rows = batch_rows(files)
    assert rows[("tmdb", 0)]["data_class"] == "title_metadata"
    assert rows[("tmdb", 1)]["data_class"] == "viewership_data"       # content rule: views
    assert rows[("fresh_data", 1)]["data_class"] == "viewership_data"
    assert rows[("fresh_data", 0)]["data_class"] == "platform_changes"
    assert (rows[("omdb", 0)]["data_class"], rows[("omdb", 0)]["skip_reason"]) == ("unknown", "unknown_data_type")
    assert rows[("omdb", 1)]["skip_reason"] == "unknown_source"       # a list is never inspected
    assert rows[("omdb", 2)]["skip_reason"] == "unknown_source"       # nor an empty object
    assert rows[("omdb", 0)]["target"] == "SKIP" and rows[("omdb", 0)]["confidence"] == 0.5
    assert rows[("tmdb", 0)]["target"] == "BFD" and rows[("tmdb", 0)]["key_field"] == "tmdb_id"


def test_record_counts(files):
    rows = batch_rows(files)
    assert rows[("omdb", 1)]["record_count"] == 3                     # array payload
    assert rows[("fresh_data", 1)]["record_count"] == 3               # data array
    assert rows[("fresh_data", 0)]["record_count"] == 0               # empty changes
    assert rows[("tmdb", 0)]["record_count"] == 1                     # a results object counts once


def test_unreadable_files_are_set_aside(files):
    q = {r["file_name"]: r["reason"] for r in landed.quarantine(files).collect()}
    assert set(q) == {"imdb_20260101_000000.json", "hbo_max_20260101_000000.json"}
    assert all(q.values())


def test_every_batch_reaches_one_target(files):
    b = rt.route(rt.classify(landed.batches(files)))
    assert b.filter(F.col("target").isNull()).count() == 0
    assert set(r["target"] for r in b.select("target").distinct().collect()) <= set(rt.TARGETS)


def test_quarantine_matches_a_json_parser(spark, odd_dir):
    from marquee.plans.landing import landed_file_quarantine
    from marquee.session import read_table
    rows = read_table(spark, odd_dir, "landed_files").select("file_id", "body").collect()

    def readable(body):
        try:
            json.loads(body)
            return True
        except (TypeError, ValueError):
            return False
    expected = sorted(r["file_id"] for r in rows if not readable(r["body"]))
    got = sorted(r["file_id"] for r in landed_file_quarantine(spark, odd_dir).collect())
    assert got == expected

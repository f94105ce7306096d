"""Renaming columns by the alias guides, and combining per-source envelopes into a collection.

The aliases and envelopes below are made up for the test.
"""

from __future__ import annotations

from marquee.operators.catalog import canonicalize_columns
from marquee.operators.feeds import combine_sources


def test_columns_take_their_canonical_names(spark):
    aliases = spark.createDataFrame([
        ("tmdb popularity", "tmdb_popularity", 1),
        ("imdbid", "imdb_id", 1),
        ("imdbid", "imdb_key", 2),          # guide 2 overrides guide 1
        ("Runtime", "runtime_minutes", 1),  # only the name as written reaches this one
        ("runtime_minutes", "runtime_minutes", 1),
    ], "alias string, canonical string, guide int")
    df = spark.createDataFrame([(1.0, "tt1", 90, None, "x")],
                               "` TMDB Popularity ` double, ImdbId string, runtime_minutes int, "
                               "Runtime_Minutes int, other string")
    out = canonicalize_columns(df, aliases)
    assert out.columns == ["tmdb_popularity", "imdb_key", "runtime_minutes", "other"]
    assert tuple(out.first()) == (1.0, "tt1", 90, "x")


def test_combined_collection_tags_every_envelope(spark):
    tmdb = spark.createDataFrame([("tmdb", "popular_tv"), ("tmdb", "popular_movies")], "source string, type string")
    news = spark.createDataFrame([("reuters", "news", "7")], "source string, type string, category_id string")
    out = combine_sources({"tmdb": tmdb, "news": news}, "2026-01-15")
    rows = out.orderBy("_source_category", "type").collect()
    assert [r["_source_category"] for r in rows] == ["news", "tmdb", "tmdb"]
    assert {(r["range_start"], r["range_end"], r["total_sources"]) for r in rows} == {("2026-01-08", "2026-01-15", 2)}
    assert rows[0]["category_id"] == "7" and rows[1]["category_id"] is None


def test_snapshot_diff_lists_changed_cells_only(spark):
    from marquee.operators.catalog import snapshot_diff
    schema = "row_pos bigint, title string, score double"
    old = spark.createDataFrame([(1, "a", float("nan")), (2, "b", 1.0), (3, "c", None)], schema)
    new = spark.createDataFrame([(1, "a", float("nan")), (2, "b", 2.0), (4, "d", None)], schema)
    got = sorted(tuple(r) for r in snapshot_diff(old, new).collect())
    assert got == [(2, "score", "1.0", "2.0"), (3, "title", "c", None), (4, "title", None, "d")]

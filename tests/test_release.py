"""Release dates resolved on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from marquee.operators import release


def test_resolution_order(spark):
    todo = spark.createDataFrame([
        (1, "a", 10, "film", None, "tt1"), (2, "b", 11, "film", None, " tt2 "), (3, "c", 12, "tv_show", 2, None),
        (4, "d", 12, "tv_show", None, "tt9"), (5, "e", None, "film", None, "nm2"), (6, "f", 13, "film", None, None),
    ], "row_pos long, fc_uid string, tmdb_id long, title_type string, season_number int, imdb_id string")
    films = spark.createDataFrame(
        [(10, "2026-05-02"), (10, ""), (10, "2026-05-01"), (11, " "), (12, "2020-01-01")], "tmdb_id long, release_date string")
    seasons = spark.createDataFrame(
        [(12, 1, "2026-01-01"), (12, 2, None), (12, 2, "2026-02-02")], "tmdb_id long, season_number int, air_date string")
    at = lambda day: dt.datetime(2026, 1, day)
    pages = spark.createDataFrame([
        ("tt1", at(1), "1 June 2026"), ("tt2", at(1), "2 June 2026"), ("tt2", at(2), "out on 3 June 2026, not 4 June 2026"),
        ("tt9", at(1), "31 February 2026 or 1 March 2026"), ("nm2", at(1), "5 June 2026"),
    ], "imdb_id string, fetched_at timestamp, html string")
    got = {r.row_pos: (r.new_date, r.source, r.outcome) for r in release.resolve(todo, films, seasons, pages).collect()}
    none = (None, None, "NOT_FOUND")
    assert got == {1: ("2026-05-01", "TMDB", "FOUND"), 2: ("2026-06-03", "IMDB", "FOUND"),
                   3: ("2026-02-02", "TMDB", "FOUND"), 4: none, 5: none, 6: none}

"""Nothing that lands is lost: appends, odd bodies, batches without a writer, and days without data.

All feed bodies are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from marquee.functions import cleaning, dates
from marquee.operators import feeds
from marquee.plans import landing, stores
from marquee.session import shared_root
from marquee.sources import landed, sinks
from tests.helpers import landed as landed_rows

STAMP = "20260115_080000.json"
CHANGE = {"changeType": "new", "service": "s1", "timestamp": 1768000000, "show": {"imdbId": "tt9990001", "title": "A"}}


def _base(spark, small_dir, folder, files):
    """A folder with the given landed files and the other tables of ``small_dir``."""
    folder.mkdir()
    for name in os.listdir(small_dir):
        if name != "landed_files.parquet":
            os.symlink(f"{small_dir}/{name}", folder / name)
    landed_rows(spark, files).write.parquet(str(folder / "landed_files.parquet"))
    return str(folder)


def _envelope(source, kind, data):
    return {"source": source, "type": kind, "data": data}


@pytest.mark.parametrize("body,batches", [
    ('{"a":1,"a":2}', 1), ('{"a":1} trailing', None), ('[{"a":1}][{"b":2}]', None), ("", None), ("  ", None), ('{"a":', None),
    ('[{"a":1},{"b":2}]', 2), ('{"a":1},{"b":2}', None), (' {"a": [1, 2]} \n', 1), ("3", 0)])
def test_a_body_is_one_whole_json_document(spark, body, batches):
    session = spark.newSession()
    files = landed_rows(session, [(f"x_{STAMP}", body)])
    assert landed.quarantine(files).count() == (batches is None)
    assert landed.batches(files).count() == (batches or 0)


def test_different_files_are_all_appended_and_a_replay_adds_nothing(spark, small_dir, tmp_path):
    bases = [_base(spark, small_dir, tmp_path / str(k), [
        (f"flixpatrol_2026011{k}_080000.json", [_envelope("flixpatrol", "top10_x", {"data": [{"title": str(k), "views": k}]})]),
        (f"reuters_2026011{k}_080000.json", [_envelope("reuters", "news", {"n": k})])]) for k in (1, 2)]
    views, signals = str(tmp_path / "views"), str(tmp_path / "signals")
    for base in (*bases, *bases):
        assert stores.viewership_append(spark, base, store=views).count() == 1
        assert stores.signal_log_append(spark, base, store=signals).count() == 1
    assert {r.title for r in spark.read.parquet(views).collect()} == {"1", "2"}
    assert spark.read.parquet(views).count() == spark.read.parquet(signals).count() == 2


def test_days_without_data(spark, small_dir, tmp_path):
    base = _base(spark, small_dir, tmp_path / "b", [(f"x_{STAMP}", "")])
    assert landing.envelope_landing(spark, base).count() == 0
    assert stores.viewership_append(spark, base).count() == stores.signal_log_append(spark, base).count() == 0
    assert stores.dispatch_batches(spark, base).count() == 0


def test_every_routed_batch_is_written_or_set_aside(spark, small_dir, tmp_path):
    base = _base(spark, small_dir, tmp_path / "b", [(f"mixed_{STAMP}", [
        _envelope("flixpatrol", "titles", {"data": [{"data": {"id": "f1", "title": "F", "imdbId": 999000001}}]}),
        _envelope("disney_plus", "catalog", {"items": [{"id": 1}]}),
        _envelope("imdb", "chart", {"title": "I"}),
        _envelope("omdb", "details", {"Title": "O", "Runtime": "90 min", "views": 152}),
        _envelope("omdb", "numbers", {"data": [1, 2], "views": 3}),
        _envelope("fresh", "log", {"changes": 7}),
        _envelope("flixpatrol", "top10_x", {"data": [{"title": "V", "views": 4}]}),
        _envelope("tmdb", "movie_genres", {"genres": []}),
        _envelope("tmdb", "popular_movies", {"results": [{"id": 999_000_001, "title": "T"}, {"id": -7, "title": "N"}]}),
        _envelope("fresh", "new_shows", {"changes": [CHANGE]}),
        _envelope("reuters", "news", {"n": 1})])])
    root = shared_root(spark).replace("file:", "") + "/dispatch"
    before = set(os.listdir(root)) if os.path.exists(root) else set()
    written = {r.target: r.written for r in stores.dispatch_batches(spark, base).collect()}
    run, = set(os.listdir(root)) - before
    assert written == {"BFD": 3, "VIEWS_TRAINING": 1, "COMPONENTS": 0, "PLATFORM_MASTER": 1, "ABSTRACT_DATA": 1}
    aside = spark.read.parquet(f"{root}/{run}/unwritten").collect()
    assert {(r.target, r.source, r.batch_type) for r in aside} == {
        ("COMPONENTS", "disney_plus", "catalog"), ("BFD", "imdb", "chart"), ("BFD", "tmdb", "movie_genres"),
        ("VIEWS_TRAINING", "omdb", "details"), ("VIEWS_TRAINING", "omdb", "numbers"),
        ("PLATFORM_MASTER", "fresh", "log")}
    assert json.loads(next(r.envelope for r in aside if r.source == "imdb"))["data"] == {"title": "I"}
    new = spark.read.parquet(f"{root}/{run}/BFD").where("tmdb_id in (999000001, -7)")
    assert new.select("row_pos").distinct().count() == 2
    assert spark.read.parquet(f"{root}/{run}/BFD").where("imdb_id = 'tt999000001' and title = 'F'").count() == 1


def test_all_items_are_kept_unless_asked_otherwise(spark):
    files = landed_rows(spark, [(f"x_{STAMP}", [_envelope("x", "y", [{"id": k, "text": "z" * 3000} for k in range(101)])])])
    rows = feeds.flat_items(landed.batches(files))
    assert rows.count() == 101 and rows.where(F.length("raw_data") < 3000).count() == 0
    assert feeds.flat_items(landed.batches(files), cap=100).count() == 100


def test_odd_values(spark):
    one = lambda value, column: spark.createDataFrame([(value,)], "c string").select(column).first()[0]
    assert str(one("am 3 May  2026", dates.first_written_date(F.col("c")))) == "2026-05-03"
    assert one("123\n", cleaning.imdb_lenient("c")) == "123\n"
    files = landed_rows(spark, [(f"flixpatrol_{STAMP}", [_envelope("flixpatrol", "points", {"data": [
        {"imdb_id": 5, "imdbId": 77}, {"imdb_id": "tt5"}]})])])
    assert [r.imdb_id for r in feeds.ranking_entries(landed.batches(files)).orderBy("item_pos").collect()] == ["tt0000077", "tt5"]


def test_late_files_do_not_follow_clock_changes(spark, small_dir, tmp_path):
    import datetime as dt
    base = _base(spark, small_dir, tmp_path / "b", [("x_20260328_120000.json", "{}", dt.datetime(2026, 3, 29, 12, 30))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert landing.late_landed_files(spark, base).first().delay_hours == 24.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_content_id_depends_on_rows_alone(spark):
    df = spark.range(100)
    assert sinks.content_id(df) == sinks.content_id(df.repartition(7)) != sinks.content_id(spark.range(101))

"""Ranking titles in the catalog, single records of any payload, collection documents, id pairs,
and the folder stream that feeds the target stores."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.functions.cleaning import EMPTY_TOKENS
from marquee.operators import feeds, ids, routing
from marquee.operators import stores as st
from marquee.plans import catalog as catalog_jobs
from marquee.plans import landing, stores
from marquee.session import read_table, shared_root
from marquee.sources import landed
from marquee.streaming import route_folder
from marquee.streaming.folder import routing_batch, stored_records
from tests.helpers import landed as landed_rows

FILLED = ["title", "premiere_date", "overview", "runtime_minutes", "budget", "flixpatrol_id"]


def _empty(v):
    return v is None or isinstance(v, str) and v.strip() in EMPTY_TOKENS


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ranking_titles_fill_and_append(spark, data_dir, which):
    base = f"{data_dir}/{which}"
    names = dict(zip(FILLED, ["title", "premiere", "description", "length", "budget", "flixpatrol_id"]))
    records = feeds.ranking_title_records(landed.batches(read_table(spark, base, "landed_files"))).collect()
    records.sort(key=lambda r: (r.file_id, r.batch_pos, r.item_pos))
    records.sort(key=lambda r: r.file_name, reverse=True)
    first = {}
    for r in records:
        if r.imdb_id or r.tmdb_id:
            first.setdefault(r.flixpatrol_id, r)
    rows = sorted(read_table(spark, base, "title_master").collect(), key=lambda r: r.row_pos)
    by_imdb = {r.imdb_id.strip(): r.row_pos for r in rows if not _empty(r.imdb_id)}
    by_tmdb = {r.tmdb_id: r.row_pos for r in rows if r.tmdb_id}
    want = {r.row_pos: [r.imdb_id, r.tmdb_id, *[r[c] for c in FILLED]] for r in rows}
    added = Counter()
    for r in first.values():
        values = [None if _empty(r[names[c]]) else r[names[c]] for c in FILLED]
        at = by_imdb.get(r.imdb_id, by_tmdb.get(r.tmdb_id))
        if at is None:
            added[(r.imdb_id, r.tmdb_id, *values)] += 1
            continue
        want[at][2:] = [new if _empty(old) and new is not None else old for old, new in zip(want[at][2:], values)]
    got = stores.ranking_title_upsert(spark, base).collect()
    assert {r.row_pos: list(r[1:9]) for r in got if not r.is_new} == want
    assert Counter(tuple(r[1:9]) for r in got if r.is_new) == added and added
    assert len({r.row_pos for r in got}) == len(got)


def test_records_of_every_payload_shape(spark):
    # Made-up payloads, one for each shape.
    payloads = [[{"b": 1, "a": None}, 3, {"data": {"in": 1}}, {"data": [1]}], {"data": [{"x": 1}, "no"], "results": [{"y": 1}]},
                {"data": {"k": 1}, "results": [{"y": 2}]}, {"title": "one", "B": 1, "é": 2}, {}, "text", 5, []]
    files = landed_rows(spark, [("x_20260101_000000.json", [{"source": "s", "data": p} for p in payloads])])
    got = sorted((r.batch_pos, r.record_pos, r.fields, json.loads(r.record)) for r in feeds.payload_records(landed.batches(files)).collect())
    assert got == [
        (0, 0, ["a", "b"], {"a": None, "b": 1}), (0, 2, ["in"], {"in": 1}), (0, 3, ["data"], {"data": [1]}), (1, 0, ["x"], {"x": 1}),
        (2, 0, ["y"], {"y": 2}), (3, 0, ["B", "title", "é"], {"title": "one", "B": 1, "é": 2}), (4, 0, [], {})]


def test_collection_documents_hold_every_envelope(spark, mid_dir):
    root = shared_root(spark).replace("file:", "") + "/combined_collections"
    before = set(os.listdir(root)) if os.path.exists(root) else set()
    labels = {r.collection_date: r for r in landing.build_combined_collections(spark, mid_dir).collect()}
    run, = set(os.listdir(root)) - before
    found = Counter()
    for path in glob.glob(f"{root}/{run}/*/part-*"):
        document = json.load(open(path))
        label = labels[document["collection_date"]]
        assert document["date_range"] == {"start": label.range_start, "end": label.range_end}
        assert document["total_sources"] == label.total_sources and len(document["results"]) == label.envelopes
        assert sorted({e["_source_category"] for e in document["results"]}) == label.categories
        found[document["collection_date"]] += 1
    assert found == Counter(labels.keys())


def test_ids_are_filled_once_and_conflicts_are_kept(spark, mid_dir):
    pairs = spark.createDataFrame([("tt1", 1), ("2", 2), (" tt0000002", 2), ("tt3", 3), ("tt3", 4), ("tt5", 4), ("tt6", 0), (None, 7)], "imdb_id string, tmdb_id long")
    trusted, conflicts = ids.trusted_pairs(ids.id_pairs(pairs))
    assert {tuple(r) for r in trusted.collect()} == {("tt1", 1), ("tt0000002", 2)}
    assert {tuple(r) for r in conflicts.collect()} == {("tt3", 3), ("tt3", 4), ("tt5", 4)}

    filled = catalog_jobs.catalog_id_backfill(spark, mid_dir, write=False)
    assert filled.where("filled is not null").count() > 0
    tables = read_table(spark, mid_dir, "availability_history"), feeds.ranking_title_records(landed.batches(read_table(spark, mid_dir, "landed_files")))
    again = ids.backfill_ids(filled.drop("filled"), ids.id_pairs(filled, *tables))
    assert again.catalog.where("filled is not null").count() == 0


def _batch(source, kind, data):
    return {"source": source, "type": kind, "data": data}


def _land(folder, delivery, name, body, time):
    os.makedirs(f"{folder}/{delivery}", exist_ok=True)
    path = f"{folder}/{delivery}/{name}"
    with open(path, "w") as out:
        out.write(body if isinstance(body, str) else json.dumps(body))
    os.utime(path, (time, time))


def test_folder_is_routed_once_through_restarts(spark, tmp_path):
    # Made-up deliveries: a file cut off that lands again whole, a repeated name, an empty and a blank file.
    folder, store, checkpoint = (f"{tmp_path}/{x}" for x in ("in", "store", "checkpoint"))
    titles = [_batch("flixpatrol", "titles", {"data": [{"data": {"id": "f1", "title": "F", "imdbId": 123}}]})]
    _land(folder, "1", "flixpatrol_20260101_000000.json", json.dumps(titles)[:-9], 1_000_000)
    _land(folder, "1", "tmdb_20260101_000000.json", [_batch("tmdb", "popular_movies", {"results": [{"id": 5, "title": "T"}]})], 1_000_001)
    _land(folder, "1", "empty_20260101_000000.json", "", 1_000_002)
    _land(folder, "1", "blank_20260101_000000.json", "[]", 1_000_003)
    first = route_folder(spark, folder, store, checkpoint, "2026-01-01", max_files_per_trigger=1)
    assert [tuple(r) for r in first.collect()] == [("tmdb_20260101_000000.json", "BFD", 1, 1)]

    _land(folder, "2", "tmdb_20260101_000000.json", [_batch("reuters", "news", {"n": 1})] * 3, 1_000_010)
    _land(folder, "2", "flixpatrol_20260101_000000.json", titles + [_batch("x", "y", {"z": 1})], 1_000_011)
    _land(folder, "2", "log.txt", "no feed", 1_000_012)
    second = route_folder(spark, folder, store, checkpoint, "2026-01-01")
    want = {("tmdb_20260101_000000.json", "BFD", 1, 1), ("flixpatrol_20260101_000000.json", "BFD", 1, 1), ("flixpatrol_20260101_000000.json", "SKIP", 1, 1)}
    assert Counter(map(tuple, second.collect())) == Counter(want)
    unreadable = {r.file_name for r in spark.read.parquet(f"{store}/unreadable").collect()}
    assert "flixpatrol_20260101_000000.json" in unreadable and len(unreadable) <= 2

    # The last micro-batch comes again, as after a crash before it was marked done.
    last = spark.read.parquet(f"{store}/files").agg(F.max("batch_id")).first()[0]
    routing_batch(store, "2026-01-01")(landed.landed_folder(spark.read, f"{folder}/2"), last)
    assert Counter(map(tuple, route_folder(spark, folder, store, checkpoint, "2026-01-01").collect())) == Counter(want)
    records = stored_records(spark, store)
    assert [r.imdb_id for r in records["ranking_titles"].collect()] == ["tt0000123"]
    assert {name: df.count() for name, df in records.items() if name in ("title_items", "skipped", "signals")} == {"title_items": 1, "skipped": 1, "signals": 0}


def test_folder_of_one_day(spark, tmp_path):
    for k, name in enumerate(["a_20260101_000000.json", "b_20260102_000000.json"]):
        _land(str(tmp_path), "x", name, {"n": k}, 1_000_000)
    assert [r.file_name for r in landed.landed_folder(spark.read, str(tmp_path), "20260102").collect()] == ["b_20260102_000000.json"]


def test_every_kind_of_batch_has_stored_records(spark, mid_dir):
    """Each batch of a target is found in its records or among those no store takes."""
    routed = routing.route(routing.classify(landed.batches(read_table(spark, mid_dir, "landed_files"))))
    records = st.store_records(routed, "2026-01-01")
    taken = records["unwritten"].select("file_id", "batch_pos")
    for name in ("title_items", "ranking_titles", "viewership", "signals", "skipped"):
        taken = taken.union(records[name].select("file_id", "batch_pos"))
    whole = routed.where("target in ('BFD', 'VIEWS_TRAINING', 'ABSTRACT_DATA', 'SKIP') and record_count > 0").select("file_id", "batch_pos")
    lost = whole.exceptAll(taken.distinct()).join(routed, ["file_id", "batch_pos"])
    # Only lists without a single usable item leave nothing.
    assert {r.target for r in lost.collect()} <= {"BFD"}


def test_write_audit_counts_what_is_written(spark, mid_dir):
    batches = landed.batches(read_table(spark, mid_dir, "landed_files"))
    written = {"tmdb": (landing.tmdb_titles(spark, mid_dir), "item_pos"), "ranking": (feeds.ranking_title_records(batches), "item_pos"),
               "views": (stores.viewership_append(spark, mid_dir), "record_pos"), "changes": (feeds.availability_changes(batches), "change_pos")}
    want = {}
    for kind, (rows, pos) in written.items():
        for r in sorted(rows.collect(), key=lambda r: r[pos]):
            keys = [None if kind == "tmdb" else r.imdb_id, r.tmdb_id]
            n, found = want.setdefault((r.file_id, r.batch_pos), [0, []])
            want[r.file_id, r.batch_pos][0] += 1
            found += [str(k) for k in keys if k][:1]
    got = stores.title_write_audit(spark, mid_dir).collect()
    assert {(r.file_id, r.batch_pos): [r.records, r.sample_keys] for r in got} == {k: [n, found[:5]] for k, (n, found) in want.items()}
    assert len(got) == len(want) and {(r.target, r.key_field) for r in got} == {
        ("BFD", "tmdb_id"), ("BFD", "imdb_id"), ("VIEWS_TRAINING", "imdb_id"), ("PLATFORM_MASTER", "imdb_id")}

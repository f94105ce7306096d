"""Queries whose results are approximate or carry free-form columns, checked against exact or
brute-force answers on the columns that are fixed."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog, landing, routing, stores, views
from tests.oracle import duck, normalized, result_sql, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_titles_within_five_percent(spark, base):
    got = {(r["platform"], r["period_end"]): r["titles"] for r in views.approx_titles_per_platform(spark, base).collect()}
    exact = {(p, d): n for p, d, n in duck(base).sql(
        "select platform, period_end, count(distinct fc_uid) from view_facts group by 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_within_one_percent_of_rank(spark, base):
    con = duck(base)
    for r in views.approx_view_quantiles(spark, base).collect():
        vals = sorted(v for (v,) in con.sql(
            f"select views from view_facts where platform = '{r['platform']}' and views >= 0").fetchall())
        n = len(vals)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            target = q * n
            assert hi >= lo and min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_dedupe_counts_copies_and_shares_fingerprints(spark, base):
    df = views.dedupe_view_facts(spark, base)
    got = spark_rows(df.drop("fingerprint"))
    want = normalized(duck(base).sql(
        "select fc_uid, country, platform, period_end, views, hours_viewed, count(*) "
        "from view_facts group by all").fetchall())
    assert got == want
    fps = [r["fingerprint"] for r in df.select("fingerprint").collect()]
    assert all(fps) and len(set(fps)) == len(fps)


def _batches_py(rows):
    """Batches of landed rows, read with Python's JSON parser."""
    for r in rows:
        try:
            doc = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        prefix = r["file_name"].split("_")[0]
        if isinstance(doc, list):
            elems = [(i, e, e.get("source", "unknown") if isinstance(e, dict) else None)
                     for i, e in enumerate(doc)]
        elif isinstance(doc, dict) and "results" in doc:
            res = doc["results"] if isinstance(doc["results"], list) else []
            elems = [(i, e, e.get("source", prefix) if isinstance(e, dict) else None)
                     for i, e in enumerate(res)]
        elif isinstance(doc, dict):
            elems = [(0, doc, prefix)]
        else:
            elems = []
        for pos, e, source in elems:
            if not isinstance(e, dict):
                continue
            if source is None:
                source = prefix
            payload = e["data"] if "data" in e else e
            yield r["file_id"], pos, source, e, payload


def _first(d, keys, default):
    for k in keys:
        if k in d:
            return d[k]
    return default


def test_flat_item_table_matches_a_python_reading(spark, base):
    rows = spark.read.parquet(f"{base}/landed_files.parquet").collect()
    want = []
    for fid, pos, _, e, payload in _batches_py(rows):
        if isinstance(payload, dict) and isinstance(payload.get("results"), list):
            items = payload["results"]
        elif isinstance(payload, dict) and isinstance(payload.get("data"), list):
            items = payload["data"]
        elif isinstance(payload, list):
            items = payload
        else:
            items = []
        for ipos, it in enumerate(items[:100]):
            if not isinstance(it, dict):
                continue
            date = _first(it, ["release_date", "premiere"], None)
            want.append((fid, pos, ipos, _first(e, ["source", "_source_category"], "unknown"),
                         _first(e, ["type", "endpoint"], "unknown"),
                         _first(it, ["id", "imdb_id", "tmdbId"], ""), _first(it, ["title", "name"], ""),
                         date[:4] if isinstance(date, str) else "",
                         _first(it, ["popularity", "vote_count"], 0), _first(it, ["vote_average", "imdb_score"], 0)))
    got = landing.flat_item_table(spark, base, export=False)
    got_rows = got.select("file_id", "batch_pos", "item_pos", "source", "item_type", "item_id", "title", "year",
                          "popularity", "rating").collect()
    key = {(r[0], r[1], r[2]): r for r in got_rows}
    assert len(key) == len(want)
    mismatches = []
    for w in want:
        g = key[(w[0], w[1], w[2])]
        if g["item_id"] is not None and str(w[5]) != g["item_id"] and not (isinstance(w[5], float)):
            mismatches.append(("item_id", w, g))
        if g["title"] != (w[6] if isinstance(w[6], str) or w[6] is None else str(w[6])):
            mismatches.append(("title", w, g))
        if g["year"] != w[7]:
            mismatches.append(("year", w, g))
        for col, val in (("popularity", w[8]), ("rating", w[9])):
            if val is None or isinstance(val, (int, float)) and not isinstance(val, bool):
                if (g[col] is None) != (val is None) or (val is not None and abs(g[col] - val) > 1e-9):
                    mismatches.append((col, w, g))
    assert not mismatches, mismatches[:5]
    raw = got.select(F.max(F.length("raw_data"))).first()[0]
    assert raw is None or raw <= 2000


def test_skip_report_lists_the_unknown_batches(spark, base):
    con = duck(base)
    want = Counter((r[0], r[1], r[2]) for r in con.sql(
        f"select c.file_id, c.batch_pos, c.skip_reason from ({result_sql('classify_batches')}) c "
        "where c.data_class = 'unknown'").fetchall())
    rep = routing.skip_report(spark, base).collect()
    assert Counter((r["file_id"], r["batch_pos"], r["reason"]) for r in rep) == want
    assert all(r["explanation"] and r["advice"] for r in rep)


def test_route_batches_follow_the_routing_table(spark, base):
    table = {"title_metadata": ("BFD", "merge", "tmdb_id"), "trending_data": ("BFD", "update", "tmdb_id"),
             "flixpatrol_titles": ("BFD", "merge", "imdb_id"), "viewership_data": ("VIEWS_TRAINING", "append", "imdb_id"),
             "platform_avail": ("COMPONENTS", "update", "country"),
             "platform_changes": ("PLATFORM_MASTER", "update", "imdb_id"),
             "social_signals": ("ABSTRACT_DATA", "append", "date"), "financial_data": ("ABSTRACT_DATA", "append", "date"),
             "news_events": ("ABSTRACT_DATA", "append", "date"), "unknown": ("SKIP", "skip", "")}
    classes = {(r[0], r[1]): r[2] for r in duck(base).sql(result_sql("classify_batches")).fetchall()}
    rows = routing.route_batches(spark, base).collect()
    assert len(rows) == len(classes)
    for r in rows:
        cls = classes[(r["file_id"], r["batch_pos"])]
        assert r["data_class"] == cls
        assert (r["target"], r["action"], r["key_field"]) == table[cls]
        assert r["confidence"] == (0.5 if cls == "unknown" else 1.0)


def test_title_upsert_updates_known_and_appends_unknown(spark, base):
    out = stores.title_upsert(spark, base, write=False)
    cat = spark.read.parquet(f"{base}/title_master.parquet")
    known = out.filter(~F.col("is_new"))
    assert known.count() == cat.count()
    new = out.filter(F.col("is_new"))
    new_ids = [r["tmdb_id"] for r in new.select("tmdb_id").collect()]
    assert len(new_ids) == len(set(new_ids))
    cat_ids = {r[0] for r in cat.select("tmdb_id").distinct().collect()}
    assert not (set(new_ids) & cat_ids)
    assert new.select("row_pos").distinct().count() == len(new_ids)
    assert new.filter(F.col("row_pos") <= cat.agg(F.max("row_pos")).first()[0]).count() == 0


def test_publish_refuses_added_columns(spark, base):
    rows = {r["candidate"]: r for r in catalog.publish_catalog_snapshot(spark, base).collect()}
    assert rows["with_flag"]["added_columns"] == ["flag"] and not rows["with_flag"]["published"]
    assert rows["unchanged"]["added_columns"] == [] and rows["unchanged"]["published"]


def test_data_gains_match_what_dispatch_writes(spark, base):
    gains = stores.routing_data_gains(spark, base).first()
    written = {r["target"]: r["written"] for r in stores.dispatch_batches(spark, base).collect()}
    assert gains["new_titles"] + gains["updated_titles"] == written.get("BFD", 0)
    assert gains["viewership_records"] == written.get("VIEWS_TRAINING", 0)
    assert gains["signals"] == written.get("ABSTRACT_DATA", 0)
    assert gains["platform_changes"] == written.get("PLATFORM_MASTER", 0)
    assert gains["total_new_data_points"] == (gains["new_titles"] + gains["viewership_records"]
                                              + gains["signals"] + gains["platform_changes"])

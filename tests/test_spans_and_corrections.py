"""Availability spans, the views within them, and current view figures from corrections."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import availability as av
from marquee.streaming import corrections
from marquee.streaming.corrections import stream_corrections

HISTORY = "imdb_id string, country string, service string, change_type string, changed_at timestamp_ntz"
FACTS = "fc_uid string, country string, platform string, period_end date, views long"


def _sequential_spans(rows):
    """Spans by going through the changes one after the other."""
    spans, started = [], {}
    clean = {(i, c.strip().lower(), s.strip().lower(), t, (k or "").strip().lower() == "removed") for i, c, s, k, t in rows}
    for i, c, s, t, removed in sorted(clean, key=lambda r: (r[3], r[4])):
        if s == "unknown":
            continue
        if removed and (i, c, s) in started:
            spans.append((i, c, s, started.pop((i, c, s)), t))
        elif not removed:
            started.setdefault((i, c, s), t)
    return spans + [(*key, t, None) for key, t in started.items()]


def _changes(n):
    """Made-up changes: few instants, so that many coincide, one title with half of all rows."""
    rng = random.Random(4)
    time = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 50))
    kinds = ["new", "removed", " Removed", "expiring", None]
    return [(rng.choice(["tt1", f"tt{rng.randrange(9)}"]), rng.choice(["us", "US ", "de"]), rng.choice(["netflix", "Unknown", "hulu"]), rng.choice(kinds), time())
            for _ in range(n)]


def test_spans_match_a_sequential_version(spark):
    rows = _changes(3000)
    got = av.availability_spans(spark.createDataFrame(rows + rows[:500], HISTORY)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _sequential_spans(rows)))


def test_views_fall_into_at_most_one_span(spark):
    rows, rng = _changes(300), random.Random(6)
    day = lambda: dt.date(2025, 12, 20) + dt.timedelta(days=rng.randrange(90))
    facts = [(rng.choice(["tt1", "tt1_s02", "tt5", "tt77"]), rng.choice(["us", " DE"]), rng.choice(["NETFLIX", "hulu"]), day(), rng.choice([None, -4, 0, 7, 2**40]))
             for _ in range(4000)]
    spans = av.availability_spans(spark.createDataFrame(rows, HISTORY))
    want = []
    for i, c, s, start, end in _sequential_spans(rows):
        own = [(d, v) for u, fc, p, d, v in facts if (u.split("_")[0], fc.strip().lower(), p.lower()) == (i, c, s) and v is not None and v >= 0
               and d >= start.date() and (end is None or d < end.date())]
        want.append((i, c, s, start, end, sum(v for _, v in own), len({d for d, _ in own})))
    got = av.views_in_spans(spans, spark.createDataFrame(facts, FACTS))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert any(r[5] for r in want) and any(not r[6] for r in want)


@pytest.mark.parametrize("fold_every", [2, 20])
def test_corrections_in_any_order(spark, small_dir, tmp_path, monkeypatch, fold_every):
    monkeypatch.setattr(corrections, "FOLD_EVERY", fold_every)
    reports = spark.read.parquet(f"{small_dir}/view_reports.parquet")
    want = sorted(map(str, corrections.fold(reports.withColumn("versions", F.lit(1).cast("long"))).collect()))
    source, store, checkpoint = (f"{tmp_path}/{x}" for x in ("in", "store", "checkpoint"))
    halves = reports.repartition(6, F.rand(seed=1)).withColumn("half", F.spark_partition_id() % 2)
    for half in (1, 0):  # a restart after the first half, each half in several micro-batches
        halves.where(f"half = {half}").drop("half").write.mode("append").parquet(source)
        got = stream_corrections(spark, source, store, checkpoint, max_files_per_trigger=1)
    assert sorted(map(str, got.collect())) == want
    # The first micro-batch comes again with all reports: it is done already.
    corrections.corrections_batch(store)(reports, 0)
    assert sorted(map(str, corrections.current_figures(spark, store).collect())) == want
    assert reports.count() == got.agg(F.sum("versions")).first()[0]

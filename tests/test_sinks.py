"""Snapshots and stores: the schema guard, refusing the input path, dry runs, skipped empty
writes, replay-safe appends and round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import landing, stores, views
from marquee.session import read_table, shared_root
from marquee.sources import landed, sinks
from marquee.sources.catalog import SchemaGrowthError, publish_snapshot
from tests.oracle import spark_rows


def entries(spark, job):
    return sorted(glob.glob(f"{shared_root(spark).replace('file:', '')}/{job}/*"))


def test_publish_guards(spark, small_dir, tmp_path):
    cat = read_table(spark, small_dir, "title_master")
    with pytest.raises(SchemaGrowthError):
        publish_snapshot(cat.withColumn("extra", F.lit(1)), cat.schema, str(tmp_path / "a"))
    with pytest.raises(ValueError):
        publish_snapshot(cat, cat.schema, f"{small_dir}/title_master.parquet",
                         source_path=f"{small_dir}/title_master.parquet")
    with pytest.raises(ValueError):
        publish_snapshot(cat, cat.schema, f"{small_dir}/title_master.parquet/inner",
                         source_path=f"{small_dir}/title_master.parquet")
    assert publish_snapshot(cat, cat.schema, str(tmp_path / "b"), dry_run=True) is None
    assert not os.path.exists(tmp_path / "b")
    assert publish_snapshot(cat, cat.schema, str(tmp_path / "c"), changed=cat.limit(0)) is None
    assert not os.path.exists(tmp_path / "c")
    # A candidate missing a column, or with columns reordered, still publishes.
    out = publish_snapshot(cat.select(*reversed(cat.columns[1:])), cat.schema, str(tmp_path / "d"))
    back = spark.read.parquet(out)
    assert spark_rows(back) == spark_rows(cat.select(*reversed(cat.columns[1:])))
    assert all(p.endswith(".snappy.parquet") for p in glob.glob(f"{out}/*.parquet"))


def test_replayed_appends_add_nothing(spark, small_dir, tmp_path):
    store = str(tmp_path / "facts")
    first = views.view_facts_append(spark, small_dir, store=store, batch_id="b1")
    rows = spark.read.parquet(store).count()
    views.view_facts_append(spark, small_dir, store=store, batch_id="b1")
    assert spark.read.parquet(store).count() == rows
    assert first.agg(F.sum("rows")).first()[0] == rows
    vstore = str(tmp_path / "views")
    stores.viewership_append(spark, small_dir, store=vstore, batch_id="v1")
    n = spark.read.parquet(vstore).count()
    stores.viewership_append(spark, small_dir, store=vstore, batch_id="v1")
    assert spark.read.parquet(vstore).count() == n
    assert set(os.listdir(vstore)) >= {f"source={s}" for s in ["flixpatrol"]} or n == 0


def test_envelopes_round_trip(spark, small_dir):
    before = set(entries(spark, "envelopes"))
    out = {(r["source"], r["run_stamp"]): r["batches"] for r in landing.envelope_landing(spark, small_dir).collect()}
    batches = landing.landed_batches(spark, small_dir)
    assert sum(out.values()) == batches.count()
    (root,) = set(entries(spark, "envelopes")) - before
    written = spark.read.json(root)
    assert written.count() == batches.count()
    assert all(k[0] == k[0].lower() for k in out)


def test_envelopes_are_counted_without_listing_their_partitions(spark, small_dir, tmp_path):
    target = str(tmp_path / "envelopes")
    counted = sinks.land_envelopes(landed.batches(read_table(spark, small_dir, "landed_files")), target)
    assert not [f for f in counted.inputFiles() if target in f]
    written = spark.read.text(target).groupBy("source", "run_stamp").count()
    assert spark_rows(counted) == spark_rows(written.select("source", "run_stamp", written["count"].alias("batches")))


def test_exports_write_nothing_when_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "a int")
    assert sinks.export_table(empty, str(tmp_path / "x"), ["parquet", "csv"]) == {}
    assert not os.path.exists(tmp_path / "x")
    df = spark.createDataFrame([(1, "long text")], "a int, raw_data string")
    paths = sinks.export_table(df, str(tmp_path / "y"), ["parquet", "csv", "csv_slim"], slim_drop=["raw_data"])
    assert spark.read.option("header", True).csv(paths["csv_slim"]).columns == ["a"]
    assert spark.read.parquet(paths["parquet"]).count() == 1

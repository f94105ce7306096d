"""Builders of small hand-made inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

LANDED_SCHEMA = "file_id bigint, file_name string, modified_at timestamp_ntz, body string"


def landed(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """Landed-file rows from (file_name, body) or (file_name, body, modified_at) tuples; a
    body that is not a string is written as JSON."""
    rows = []
    for i, f in enumerate(files, start=1):
        name, body = f[0], f[1]
        when = f[2] if len(f) > 2 else dt.datetime(2026, 1, 15, 12, 0, 0)
        rows.append((i, name, when, body if isinstance(body, str) else json.dumps(body)))
    return spark.createDataFrame(rows, LANDED_SCHEMA)

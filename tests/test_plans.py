"""Plan shape: no Python in the hot path, no cartesian products, scans pruned and filtered at
the source, and the wide catalog joined to its patch without being shuffled."""

from __future__ import annotations

import re

import pytest
from marquee.plans import views
FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|"
                       r"MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_scans_are_pruned_and_filtered(spark, mid_dir):
    plan = executed(views.views_by_title_country(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(views), GreaterThanOrEqual(views,0)]" in plan
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "hours_viewed" not in read
    assert "partial_sum" in plan

"""Look up end-to-end jobs by name.

Every public function of a ``marquee.plans`` module that takes ``(spark, base)`` is a job;
its name is the function name.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee import plans

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    found: dict[str, Job] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return dict(sorted(found.items()))


def job(name: str) -> Job:
    jobs = all_jobs()
    if name not in jobs:
        raise KeyError(f"no job named {name!r}; known jobs: {', '.join(jobs)}")
    return jobs[name]

"""Names of the runnable jobs, for the command line.

Every job here is a function ``job(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import boundaries, cleaning, curation, enriched, feeds, graphs, learning, quality_jobs, reports, restatements, sketches

_MODULES = [reports, boundaries, cleaning, feeds, quality_jobs, graphs, learning, curation, enriched, restatements, sketches]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function, over every public job function of the plan modules."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out

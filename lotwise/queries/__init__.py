"""Predefined queries that run each analysis and job on a data directory with default parameters.

Each query is a function of ``(spark, data_dir)``. Queries that write output use a new directory under
``spark.checkpoint.dir`` and never modify the data directory.

Each constant ending in ``_SQL`` is a DuckDB reference implementation of the adjacent query and is not
designed to scale. The tests compare each query's result against its reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loading",
    "integrity",
    "changes",
    "tracking",
    "yields",
    "health",
    "statistics",
    "specifications",
    "failures",
    "correlations",
    "learning",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

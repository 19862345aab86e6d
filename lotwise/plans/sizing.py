"""Partition sizing that bounds the number of rows per task, regardless of table size.

Spark sizes tasks by compressed bytes. Readings compress so well that one task can receive many millions of rows,
which a sort or a high-cardinality aggregation then holds in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def compute_num_tasks(n_rows: int) -> int:
    return math.ceil(n_rows / ROWS_PER_TASK)


def should_repartition(n_rows: int) -> bool:
    """Return whether ``n_rows`` is large enough to justify the shuffle of repartitioning."""
    return compute_num_tasks(n_rows) > 2


def repartition_by_keys(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by unskewed ``keys`` so grouping or joining on them needs no extra shuffle."""
    if not should_repartition(n_rows):
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        n_cores * math.ceil(compute_num_tasks(n_rows) / n_cores), *keys
    )

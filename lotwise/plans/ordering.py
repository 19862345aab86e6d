"""Ordered computations over groups too large for one task.

``Window.partitionBy("sensor_id")`` sorts a sensor's whole history in one task, and one in-line
sensor can account for a third of all readings. This module range-partitions rows into *slices* of similar size.
Window functions run within each slice, and a small table of per-slice totals carries results across boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lotwise.plans.joins import get_shuffle_partitions
from lotwise.plans.scratch import checkpoint

SLICE_COLUMN = "_slice"

SLICES_PER_TASK = 16
ROWS_PER_SLICE = 4_000_000
MAX_SLICES = 2**16
SAMPLES_PER_SLICE = 4

_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _compute_boundary_levels(keys: DataFrame, n_tasks: int) -> list[Column]:
    """Return quantiles of ``keys`` as the levels of a binary search tree: the median, the other quartiles, ...

    The quantiles are estimated from a sample of a few keys per slice. The sample affects only load
    balancing; results are the same for any choice of boundaries.
    """
    n_rows = keys.count()
    target_slices = max(
        SLICES_PER_TASK * max(get_shuffle_partitions(keys), n_tasks),
        n_rows / ROWS_PER_SLICE,
    )
    depth = math.ceil(
        math.log2(min(target_slices, MAX_SLICES, 1 + n_rows / SAMPLES_PER_SLICE))
    )
    fraction = min(1.0, SAMPLES_PER_SLICE * 2**depth / max(n_rows, 1))
    sorted_keys = F.sort_array(F.collect_list(F.struct(*keys.columns)))
    json_keys = F.transform(
        sorted_keys, lambda key: F.to_json(key, _FULL_PRECISION_OPTIONS)
    )
    sample = keys.sample(fraction=fraction, seed=0).agg(json_keys).first()[0]

    levels = []
    for level in range(1, depth + 1 if sample else 0):
        boundaries = ",".join(
            sample[i * len(sample) // 2**level] for i in range(1, 2**level, 2)
        )
        levels.append(
            F.from_json(
                F.lit(f"[{boundaries}]"),
                ArrayType(keys.schema),
                _FULL_PRECISION_OPTIONS,
            )
        )
    return levels


def with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
    n_tasks: int = 1,
) -> DataFrame:
    """Add ``SLICE_COLUMN``, a slice id that is non-decreasing in ``keys`` order. Equal keys share a slice.

    The boundaries are literals in the plan, so they are stable across reuses of the result and task
    retries. ``like`` is a cheaper DataFrame with a similar key distribution to sample the boundaries from.
    There are enough slices to balance the shuffle partitions or ``n_tasks`` tasks, whichever is greater.
    """
    sliced = rows.withColumns({SLICE_COLUMN: F.lit(0), "_key": F.struct(*keys)})
    node_index = F.col(SLICE_COLUMN)
    key = F.col("_key")
    left_child = 2 * node_index
    right_child = 2 * node_index + 1
    for boundaries in _compute_boundary_levels(
        (rows if like is None else like).select(*keys), n_tasks
    ):
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            F.when(F.get(boundaries, node_index) <= key, right_child).otherwise(
                left_child
            ),
        )
    # The explode acts as an optimization barrier. Without it the optimizer, tracing a join key back to its
    # source, would inline all levels into one expression that triples in size with each level.
    return sliced.withColumn(SLICE_COLUMN, F.explode(F.array(SLICE_COLUMN))).drop(
        "_key"
    )


def with_running_totals(
    sliced: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each named measure, add its sum over the group's preceding rows and over the whole group.

    The new columns are ``<name>_before`` and ``<name>_total``. ``sliced`` must be sliced by
    ``group`` then ``order_by``, which together must form a unique key.
    """
    row_window = (
        Window.partitionBy(*group, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_window = Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    slice_totals = sliced.groupBy(*group, SLICE_COLUMN).agg(
        *(F.sum(x).alias(name) for name, x in measures.items())
    )
    slice_totals = slice_totals.select(
        *group,
        SLICE_COLUMN,
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_carried")
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in measures),
    )
    return (
        sliced.withColumns(
            {
                f"{name}_before": F.sum(x).over(row_window) - x
                for name, x in measures.items()
            }
        )
        .join(slice_totals, [*group, SLICE_COLUMN])
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before") + F.col(f"{name}_carried")
                for name in measures
            }
        )
        .drop(*(f"{name}_carried" for name in measures))
    )


def sort_and_number(
    rows: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Sort rows by the unique key ``order_by`` and number them consecutively from ``after`` + 1.

    The sort's output partitions serve as slices. Only per-partition statistics are collected to the driver.
    """
    id_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    ranked = checkpoint(rows.orderBy(*order_by).withColumns(id_columns))
    slice_stats = sorted(
        ranked.groupBy(SLICE_COLUMN).agg(F.count("*"), F.max(name)).collect()
    )
    offsets = np.zeros(slice_stats[-1][0] + 1 if slice_stats else 0, dtype=np.int64)
    for slice_id, n_rows, max_id in slice_stats:
        after += n_rows
        offsets[slice_id] = after - max_id
    return ranked.withColumn(
        name, F.col(name) + F.get(F.lit(offsets), SLICE_COLUMN)
    ).drop(SLICE_COLUMN)


def assign_ids(rows: DataFrame, key: Sequence[str], name: str, after: int) -> DataFrame:
    """Assign consecutive ids starting at ``after`` + 1, in a deterministic order based on ``key``."""
    bucket = F.pmod(
        F.xxhash64(*key), F.lit(SLICES_PER_TASK * get_shuffle_partitions(rows))
    )
    running_counts = with_running_totals(
        rows.withColumn(SLICE_COLUMN, bucket), [], key, {"_rows": F.lit(1)}
    )
    return running_counts.select(
        *rows.drop(name).columns, (F.col("_rows_before") + (after + 1)).alias(name)
    )

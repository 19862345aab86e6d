"""Rolling statistics for series that are too long for one task.

Spark slices and sorts the series (see ``ordering``), NumPy processes each sorted slice one Arrow
batch at a time, and a much smaller second pass corrects the results at slice boundaries. The functions
that run on executors use nothing from this package, so it does not need to be installed there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.plans.ordering import SLICE_COLUMN
from lotwise.plans.scratch import checkpoint

Batches = Iterator[pa.RecordBatch]


def _map_sorted_partitions(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Batches], Batches],
    extra_schema: str,
) -> DataFrame:
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in rows.dtypes), extra_schema]
    )
    return (
        rows.repartition(*group)
        .sortWithinPartitions(*group, *order_by)
        .mapInArrow(func, schema)
    )


def _find_outliers_and_boundary_rows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    n_sigmas: float,
) -> DataFrame:
    """Flag outliers in ``value`` among the rows that have a full lookback window within their group.

    Return the outliers plus at least the first and last ``window_size`` rows of every group.
    """

    def scan_partition(batches: Batches) -> Batches:
        overlap = []
        for input_batch in batches:
            batch = pa.concat_batches([*overlap, input_batch])
            overlap = [batch[-window_size:]]
            keys = np.column_stack([batch[name].to_numpy() for name in group])
            values = batch["value"].to_numpy()
            is_head, is_tail = np.ones((2, len(batch)), dtype=bool)
            is_head[window_size:] = is_tail[:-window_size] = (
                keys[window_size:] != keys[:-window_size]
            ).any(axis=1)

            padded = np.concatenate([np.zeros(window_size), values[:-1]])
            windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)
            # Shift each window by its last value so that a constant window has a standard deviation of exactly 0.
            offsets = windows - windows[:, -1:]
            mean = windows[:, -1] + offsets.mean(axis=1)
            stddev = offsets.std(axis=1, ddof=1)
            is_outlier = (
                ~is_head & (stddev > 0) & (np.abs(values - mean) > n_sigmas * stddev)
            )

            extra_columns = {
                "recent_mean": mean,
                "recent_stddev": stddev,
                "is_head": is_head,
                "is_tail": is_tail,
            }
            output_batch = pa.record_batch(
                dict(
                    zip(batch.schema.names, batch.columns),
                    **extra_columns,
                    is_outlier=is_outlier,
                )
            )
            is_new_row = np.arange(len(batch)) >= len(batch) - len(input_batch)
            yield output_batch.filter(is_new_row & (is_outlier | is_head | is_tail))

    extra_schema = "recent_mean double, recent_stddev double, is_head boolean, is_tail boolean, is_outlier boolean"
    return _map_sorted_partitions(rows, group, order_by, scan_partition, extra_schema)


def find_rolling_outliers(
    sliced: DataFrame,
    series_key: str,
    order_by: Sequence[str],
    window_size: int,
    n_sigmas: float,
) -> DataFrame:
    """Return the rows whose ``value`` is more than ``n_sigmas`` times ``recent_stddev`` from ``recent_mean``.

    Both statistics cover the preceding ``window_size`` values, which must not all be equal. The first rows
    of a slice have incomplete windows. The values they need are all among the first and last rows of the
    slices, so they are evaluated in a second pass over only those boundary rows.
    """
    first_pass = checkpoint(
        _find_outliers_and_boundary_rows(
            sliced, [SLICE_COLUMN, series_key], order_by, window_size, n_sigmas
        )
    )
    boundary_rows = first_pass.filter("is_head OR is_tail").select(
        *sliced.columns, F.col("is_head").alias("was_head")
    )
    head_rows = (
        _find_outliers_and_boundary_rows(
            boundary_rows, [series_key], order_by, window_size, n_sigmas
        )
        .filter("was_head")
        .drop("was_head")
    )
    return (
        first_pass.unionByName(head_rows)
        .filter("is_outlier")
        .select(*sliced.columns, "recent_mean", "recent_stddev")
    )


def _linear_scan(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute a prefix scan of the affine maps ``x -> weight * x + level`` in each group, sorted by ``order_by``.

    On input, ``weight`` and ``level`` define a row's own map; on output, the composition of all maps up to
    and including that row. ``is_edge`` is true for the last row of every group and of every Arrow batch.
    """

    def scan_partition(batches: Batches) -> Batches:
        prev_key, prev_weight, prev_level = None, 1.0, 0.0
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in group])
            weight = batch["weight"].to_numpy().copy()
            level = batch["level"].to_numpy().copy()
            if tuple(keys[0]) == prev_key:
                level[0] += weight[0] * prev_level
                weight[0] *= prev_weight

            is_edge = np.append((keys[1:] != keys[:-1]).any(axis=1), True)
            group_ids = np.cumsum(is_edge) - is_edge
            # Doubling the stride completes the scan in log2(rows) vectorised steps (Hillis and Steele, 1986).
            stride = 1
            while (same_group := group_ids[stride:] == group_ids[:-stride]).any():
                level[stride:] += np.where(
                    same_group, weight[stride:] * level[:-stride], 0.0
                )
                weight[stride:] *= np.where(same_group, weight[:-stride], 1.0)
                stride *= 2

            prev_key = tuple(keys[-1])
            prev_weight = weight[-1]
            prev_level = level[-1]
            columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.record_batch(
                columns | {"weight": weight, "level": level, "is_edge": is_edge}
            )

    return _map_sorted_partitions(
        rows, group, order_by, scan_partition, "is_edge boolean"
    )


def smooth_slices(
    sliced: DataFrame,
    series_key: str,
    order_by: Sequence[str],
    value_column: str,
    alpha: float,
) -> DataFrame:
    """Apply exponential smoothing to ``value_column`` within each slice of each series, starting from zero.

    Smoothing is linear, so a row's actual level is ``level + weight * start``, with ``start`` from
    ``compute_starting_levels``. Rows whose ``is_edge`` is false may be filtered out before that call.
    """
    coefficients = sliced.withColumns(
        {"weight": F.lit(1.0 - alpha), "level": alpha * F.col(value_column)}
    )
    return _linear_scan(
        coefficients.drop(value_column), [SLICE_COLUMN, series_key], order_by
    )


def compute_starting_levels(
    smoothed: DataFrame, series_key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the initial smoothed level, ``start``, for each slice of each series."""
    slice_ends = (
        smoothed.filter("is_edge")
        .groupBy(series_key, SLICE_COLUMN)
        .agg(F.max(F.struct(*order_by, "weight", "level")).alias("end"))
        .select(series_key, SLICE_COLUMN, "end.weight", "end.level")
    )
    start_level = F.lag("level", default=0.0).over(
        Window.partitionBy(series_key).orderBy(SLICE_COLUMN)
    )
    return _linear_scan(slice_ends, [series_key], [SLICE_COLUMN]).select(
        series_key, SLICE_COLUMN, start_level.alias("start")
    )

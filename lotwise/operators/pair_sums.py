"""Compute sums over the shared lots of every sensor pair without self-joining the readings.

A lot with 600 sensors has about 180,000 pairs, so a self-join would fan out the largest table hundreds
of times. Instead, each task runs block matrix multiplications on its lots and emits one row of partial
sums per sensor pair. The subsequent shuffle scales with the number of sensors, not lots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.readings import filter_finite, z_score
from lotwise.plans.joins import lookup
from lotwise.plans.scratch import checkpoint

# Each task holds six square matrices of this dimension. Larger sensor sets are processed in tiles.
TILE_SENSORS = 1024
BLOCK_LOTS = 512

SUMS = ("n_lots", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def _compute_partial_sums(lot_vectors: DataFrame, tile: int) -> DataFrame:
    """Compute per-partition sums for each observed pair of sensor indices, given one row per lot and tile pair."""

    def to_dense(
        rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, n_rows: int
    ):
        """Return the used column indices, their zero-filled score matrix and its presence mask."""
        used = np.zeros(tile, dtype=bool)
        used[columns] = True
        dense_columns = (np.cumsum(used) - 1)[columns]
        values, mask = np.zeros((2, n_rows, used.sum()))
        values[rows, dense_columns], mask[rows, dense_columns] = scores, 1.0
        return np.flatnonzero(used), values, mask

    def add_block(
        sums: np.ndarray, block: pa.RecordBatch, tiles: tuple[int, int]
    ) -> None:
        rows = block["places"].value_parent_indices().to_numpy()
        tile_ids, columns = np.divmod(block["places"].flatten().to_numpy(), tile)
        scores = block["scores"].flatten().to_numpy()
        dense_tiles = {
            tile_id: to_dense(
                *(array[tile_ids == tile_id] for array in (rows, columns, scores)),
                len(block),
            )
            for tile_id in set(tiles)
        }
        (used_a, a, mask_a), (used_b, b, mask_b) = (
            dense_tiles[tile_id] for tile_id in tiles
        )
        factors = (
            (mask_a, mask_b),
            (a, mask_b),
            (mask_a, b),
            (a * a, mask_b),
            (mask_a, b * b),
            (a, b),
        )
        for total, (left, right) in zip(sums, factors):
            total[np.ix_(used_a, used_b)] += left.T @ right

    def to_record_batch(sums: np.ndarray, tiles: tuple[int, int]) -> pa.RecordBatch:
        a, b = np.nonzero(np.triu(sums[0], 1) if tiles[0] == tiles[1] else sums[0])
        sensor_indices = {
            "place_a": a + tiles[0] * tile,
            "place_b": b + tiles[1] * tile,
        }
        return pa.record_batch(
            sensor_indices | {name: total[a, b] for name, total in zip(SUMS, sums)}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_tiles, sums = None, None
        for batch in batches:
            tile_pairs = np.column_stack(
                [batch["tile_a"].to_numpy(), batch["tile_b"].to_numpy()]
            )
            boundaries = (
                np.flatnonzero((tile_pairs[1:] != tile_pairs[:-1]).any(axis=1)) + 1
            )
            starts = np.union1d(
                boundaries, np.arange(0, len(batch), BLOCK_LOTS)
            ).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                tiles = tuple(tile_pairs[start].tolist())
                if tiles != current_tiles:
                    if current_tiles is not None:
                        yield to_record_batch(sums, current_tiles)
                    current_tiles = tiles
                    sums = np.zeros((len(SUMS), tile, tile))
                add_block(sums, batch[start:end], tiles)
        if current_tiles is not None:
            yield to_record_batch(sums, current_tiles)

    schema = ", ".join(
        ["place_a bigint", "place_b bigint", *(f"{name} double" for name in SUMS)]
    )
    return lot_vectors.mapInArrow(aggregate_partition, schema)


def compute_pair_sums(
    readings: DataFrame, baselines: DataFrame, tile: int = TILE_SENSORS
) -> DataFrame:
    """Compute the ``SUMS`` of z-scores over the shared lots of each sensor pair (``id_a``, ``id_b``).

    Each pair appears once, with the higher-volume sensor as ``id_a``. Only sensors in ``baselines`` are included.
    """
    by_count_desc = Window.orderBy(F.desc("base_count"), "sensor_id")
    indexed_sensors = checkpoint(
        baselines.withColumn("place", F.row_number().over(by_count_desc) - 1)
    )
    n_sensors = max(indexed_sensors.count(), 1)
    tile = min(tile, n_sensors)

    sensor_tile = (F.col("place") / tile).cast("int")
    lot_vectors = (
        lookup(
            filter_finite(readings).select("lot_id", "sensor_id", "value"),
            indexed_sensors,
            "sensor_id",
        )
        .withColumn(
            "other_tile",
            F.explode(F.sequence(F.lit(0), F.lit(math.ceil(n_sensors / tile) - 1))),
        )
        .groupBy(
            "lot_id",
            F.least(sensor_tile, "other_tile").alias("tile_a"),
            F.greatest(sensor_tile, "other_tile").alias("tile_b"),
        )
        .agg(F.collect_list(F.struct("place", z_score().alias("score"))).alias("cells"))
        .selectExpr(
            "tile_a", "tile_b", "cells.place AS places", "cells.score AS scores"
        )
    )
    # Lots with the same least frequent sensor have similar sensor sets, so sorting by it reduces columns per block.
    sorted_vectors = lot_vectors.sortWithinPartitions(
        "tile_a", "tile_b", F.array_max("places")
    )

    sensor_ids = indexed_sensors.select("place", "sensor_id")
    return (
        _compute_partial_sums(sorted_vectors, tile)
        .groupBy("place_a", "place_b")
        .agg(*(F.sum(name).alias(name) for name in SUMS))
        .join(sensor_ids.toDF("place_a", "id_a"), "place_a")
        .join(sensor_ids.toDF("place_b", "id_b"), "place_b")
        .select("id_a", "id_b", *SUMS)
    )

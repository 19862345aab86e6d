"""Delete lots and sensors, cascading to their readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.rates import percent
from lotwise.operators.health import UNRELIABLE_NULL_PCT, count_readings_by_sensor
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import broadcast_if_small
from lotwise.plans.scratch import checkpoint
from lotwise.schema import DELETE_REQUESTS, LOT_ORIGINS, LOTS, READINGS, SENSORS, Table
from lotwise.sources.warehouse import Draft, Snapshot, Warehouse

# Rows removed by the last delete that changed data, so summaries can be updated without scanning the remaining rows.
REMOVED_READINGS = Table.of(
    "removed_readings", sensor_id="bigint", value="double", pass_fail="smallint"
)
REMOVED_SENSORS = Table.of("removed_sensors", sensor_id="bigint")
LAST_DELETION_PROPERTY = "last_deletion"


def requested_ids(requests: DataFrame, column: str) -> DataFrame:
    return requests.select(column).dropna().distinct()


def _record_removals(draft: Draft, requests: DataFrame) -> None:
    """Record the deleted sensors, and the deleted lots' readings with their pass/fail results."""
    snapshot = draft.base
    requests = requests.unionByName(
        DELETE_REQUESTS.empty(draft.spark), allowMissingColumns=True
    )
    lots, sensors = (
        snapshot.find(table, requested_ids(requests, table.id))
        for table in (LOTS, SENSORS)
    )
    lot_results = checkpoint(lots.select("lot_id", "pass_fail"))
    readings = snapshot.find(READINGS, lot_results.select("lot_id")).join(
        broadcast_if_small(lot_results), "lot_id"
    )
    draft.replace(REMOVED_READINGS, readings)
    draft.replace(REMOVED_SENSORS, sensors)
    draft.marks[LAST_DELETION_PROPERTY] = draft.version


def cascade_delete(warehouse: Warehouse, requests: DataFrame) -> Snapshot:
    """Delete rows matching a ``lot_id`` or ``sensor_id`` in ``requests``, which may have either column or both.

    Null, unknown and duplicate ids are ignored. The tables are committed atomically, so readers
    never see orphaned readings.
    """
    draft = warehouse.draft()
    ids_to_delete = [
        requested_ids(requests, table.id)
        for table in (LOTS, SENSORS)
        if table.id in requests.columns
    ]
    delete_tasks = [
        partial(draft.delete, table, *key_sets)
        for table in (READINGS, LOTS, LOT_ORIGINS, SENSORS)
        if (
            key_sets := [
                ids for ids in ids_to_delete if ids.columns[0] in table.columns
            ]
        )
    ]
    run_concurrently(warehouse.spark, *delete_tasks)
    if draft.paths != draft.base.paths:
        _record_removals(draft, requests)
    return draft.publish()


def drop_unreliable_sensors(
    warehouse: Warehouse, max_null_pct: float = UNRELIABLE_NULL_PCT
) -> DataFrame:
    """Delete sensors whose rounded null rate exceeds ``max_null_pct`` and return before/after stats per step."""
    sensors, _, readings = warehouse.model()
    counts = checkpoint(count_readings_by_sensor(sensors, readings))
    is_retained = F.coalesce(F.col("null_pct") <= max_null_pct, F.lit(True))
    cascade_delete(warehouse, counts.filter(~is_retained).select("sensor_id"))

    def sum_retained(column: str) -> Column:
        return F.sum(F.when(is_retained, F.col(column)).otherwise(0))

    return counts.groupBy("process_step").agg(
        F.count("*").alias("sensors_before"),
        F.count_if(is_retained).alias("sensors_after"),
        F.sum("n_rows").alias("rows_before"),
        sum_retained("n_rows").alias("rows_after"),
        percent(F.sum("n_nulls"), F.sum("n_rows")).alias("null_pct_before"),
        percent(sum_retained("n_nulls"), sum_retained("n_rows")).alias(
            "null_pct_after"
        ),
    )

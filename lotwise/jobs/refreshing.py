"""Incrementally maintained summary tables.

The caller assigns each change an increasing number. The number is published with the summary, so a
refresh that is retried after an interruption is skipped and nothing is double-counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.moments import Moments
from lotwise.functions.values import is_finite, passed
from lotwise.jobs.deleting import (
    LAST_DELETION_PROPERTY,
    REMOVED_READINGS,
    REMOVED_SENSORS,
)
from lotwise.model import Model
from lotwise.operators import yields
from lotwise.operators.checks import any_of
from lotwise.operators.readings import get_readings_for_lots
from lotwise.plans.joins import lookup, prune_scan
from lotwise.plans.scratch import checkpoint
from lotwise.schema import LOTS, READINGS, Table
from lotwise.sources.warehouse import Draft, Snapshot, Warehouse

DAILY_YIELD = Table.of(
    "daily_yield",
    measure_date="date",
    total_lots="bigint",
    pass_count="bigint",
    fail_count="bigint",
    yield_pct="double",
)

VERDICT_CLASSES = ("pass", "fail")

# Per class, ``peak`` is the largest m2 since the statistics were last fully recomputed from the readings.
SENSOR_MOMENTS = Table.of(
    "sensor_moments",
    sensor_id="bigint",
    sensor_code="string",
    n_nulls="bigint",
    **{
        f"{verdict}_{stat}": "bigint" if stat == "n" else "double"
        for verdict in VERDICT_CLASSES
        for stat in (*Moments._fields, "peak")
    },
)

# When deletions reduce m2 below this fraction of its peak, the remainder is mostly rounding error.
MIN_REMAINING_FRACTION = 1e-4

APPLIED_DELETION_PROPERTY = "sensor_moments_deletion"


def _refresh(
    draft: Draft,
    table: Table,
    change_no: int,
    apply_change: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    if draft.marks.get(table.name, change_no - 1) >= change_no:
        return draft.base
    draft.replace(table, apply_change(draft.read(table)))
    draft.marks[table.name] = change_no
    return draft.publish()


def add_to_daily_yield(
    warehouse: Warehouse, change_no: int, new_lots: DataFrame
) -> Snapshot:
    """Add newly loaded lots to the daily yield by measurement date, however late they arrive."""

    def add_lots(stored: DataFrame) -> DataFrame:
        new_counts = yields.count_lots_by_day(new_lots)
        return yields.build_daily_report(
            stored.select(*new_counts.columns).unionByName(new_counts)
        )

    return _refresh(warehouse.draft(), DAILY_YIELD, change_no, add_lots)


def diff_daily_yield(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare the daily yield in two snapshots, marking each day as inserted, updated or unchanged."""
    columns = ("measure_date", "total_lots", "yield_pct")
    old = (
        before.read(DAILY_YIELD)
        .select(*columns)
        .toDF("measure_date", "old_total_lots", "old_yield_pct")
    )
    old_total = F.col("old_total_lots")
    action = F.when(old_total == 0, "inserted").when(
        old_total != F.col("total_lots"), "updated"
    )
    return (
        old.join(after.read(DAILY_YIELD).select(*columns), "measure_date", "right")
        .fillna(0, ["old_total_lots"])
        .withColumn("action", action.otherwise("unchanged"))
    )


def _measure(labelled_readings: DataFrame) -> DataFrame:
    """Aggregate each sensor's null count and pass/fail class moments into ``delta_...`` columns."""
    moments = [
        column
        for verdict, in_class in zip(VERDICT_CLASSES, (passed(), ~passed()))
        for column in Moments.aggregate(
            F.when(in_class & is_finite(), F.col("value"))
        ).named(f"delta_{verdict}")
    ]
    null_count = F.count_if(F.isnull("value")).alias("delta_nulls")
    return labelled_readings.groupBy("sensor_id").agg(null_count, *moments)


def _apply_stats_delta(stored: DataFrame, delta: DataFrame, sign: int) -> DataFrame:
    """Add ``delta`` to the stored statistics, or subtract it if ``sign`` is -1."""
    columns = [
        (F.zeroifnull("n_nulls") + sign * F.zeroifnull("delta_nulls")).alias("n_nulls")
    ]
    for verdict in VERDICT_CLASSES:
        old = Moments.read(verdict)
        change = Moments.read(f"delta_{verdict}")
        new = old.plus(change) if sign > 0 else old.minus(change)
        columns += [
            *new.named(verdict),
            F.greatest(f"{verdict}_peak", new.m2).alias(f"{verdict}_peak"),
        ]
    return stored.join(delta, "sensor_id", "left").select(
        "sensor_id", "sensor_code", *columns
    )


def _add_lot_stats(stored: DataFrame, batch: Model) -> DataFrame:
    sensors = batch.sensors.select("sensor_id", "sensor_code")
    stats = sensors.join(stored.drop("sensor_code"), "sensor_id", "left")
    return _apply_stats_delta(
        stats,
        _measure(
            get_readings_for_lots(
                batch.lots.select("lot_id", "pass_fail"), batch.readings
            )
        ),
        +1,
    )


def add_to_sensor_stats(warehouse: Warehouse, change_no: int, batch: Model) -> Snapshot:
    """Add the new lots' readings to the sensor statistics. ``batch`` holds all sensors and only the new lots."""
    return _refresh(
        warehouse.draft(),
        SENSOR_MOMENTS,
        change_no,
        lambda stored: _add_lot_stats(stored, batch),
    )


def remove_from_sensor_stats(
    warehouse: Warehouse, change_no: int, snapshot: Snapshot
) -> Snapshot:
    """Update sensor statistics from the snapshot returned by ``cascade_delete``, unless already applied.

    Only the deleted readings are read, and their moments are subtracted. If they accounted for nearly all of a
    sensor's variance (e.g. a spike in a stable sensor), only that sensor is recomputed from its remaining readings.
    """
    draft = warehouse.draft()
    deletion_id = snapshot.marks.get(LAST_DELETION_PROPERTY)
    already_applied = draft.marks.get(APPLIED_DELETION_PROPERTY) == deletion_id
    lost_precision = any_of(
        (F.col(f"{verdict}_n") > 0)
        & (F.col(f"{verdict}_m2") < MIN_REMAINING_FRACTION * F.col(f"{verdict}_peak"))
        for verdict in VERDICT_CLASSES
    )

    def apply_deletion(stored: DataFrame) -> DataFrame:
        if already_applied:
            return stored
        remaining = stored.join(
            snapshot.read(REMOVED_SENSORS), "sensor_id", "left_anti"
        )
        updated = checkpoint(
            _apply_stats_delta(remaining, _measure(snapshot.read(REMOVED_READINGS)), -1)
        )
        to_recompute = updated.filter(lost_precision)
        if to_recompute.isEmpty():
            return updated
        candidates = prune_scan(snapshot.read(READINGS), to_recompute, "sensor_id")
        readings = lookup(
            candidates, to_recompute.select("sensor_id"), "sensor_id", "left_semi"
        )
        batch = Model(to_recompute, snapshot.read(LOTS), readings)
        return updated.filter(~lost_precision).unionByName(
            _add_lot_stats(SENSOR_MOMENTS.empty(warehouse.spark), batch)
        )

    draft.marks[APPLIED_DELETION_PROPERTY] = deletion_id
    return _refresh(draft, SENSOR_MOMENTS, change_no, apply_deletion)


def stored_sensor_stats(snapshot: Snapshot) -> DataFrame:
    """Return each sensor's counts, class means and overall standard deviation, using only the stored moments."""
    pass_moments, fail_moments = map(Moments.read, VERDICT_CLASSES)
    combined = pass_moments.plus(fail_moments)
    return snapshot.read(SENSOR_MOMENTS).select(
        "sensor_code",
        combined.n.alias("n_values"),
        "n_nulls",
        pass_moments.average().alias("avg_pass"),
        fail_moments.average().alias("avg_fail"),
        combined.deviation().alias("std_all"),
    )

"""Compute per-sensor pass and fail means from readings and verdicts that arrive in any order.

A stream-stream join cannot retract a match when a verdict is corrected. Readings are therefore
pre-aggregated per test (lot code and measurement time), and a batch reclassifies only the tests whose
verdict it changed. A reading without a verdict is pending and has a null ``pass_fail``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators.readings import filter_finite
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import broadcast_if_small, lookup
from lotwise.plans.picking import get_latest_messages, union_all
from lotwise.plans.scratch import Workspace, new_workspace
from lotwise.schema import FAIL, LABELS, LOT_FEED, PASS, Table
from lotwise.sources.warehouse import Draft, Warehouse
from lotwise.streaming.runner import deduplicate_messages, start_warehouse_stream

TEST_KEY = ["lot_code", "measure_time"]

TEST_VERDICTS = Table("test_verdicts", LOT_FEED.fields, key=tuple(TEST_KEY)).in_layers()
TEST_SUMS = replace(
    Table.of(
        "test_sums",
        lot_code="string",
        measure_time="timestamp_ntz",
        sensor_code="string",
        n="bigint",
        total="double",
    ),
    ordered_by="lot_code",
)
# ``removed`` is the sum of the absolute amounts that corrections have subtracted from ``total``.
CLASS_SUMS = Table.of(
    "class_sums",
    key=("sensor_code",),
    sensor_code="string",
    pass_fail="smallint",
    n="bigint",
    total="double",
    removed="double",
)
LIVE_SENSOR_STATS = Table.of(
    "live_sensor_stats",
    sensor_code="string",
    n_pass="bigint",
    n_fail="bigint",
    n_pending="bigint",
    avg_pass="double",
    avg_fail="double",
)

# A total below this fraction of ``removed`` has lost too much precision to cancellation and is recomputed.
MIN_REMAINING_FRACTION = 1e-5


def _build_class_deltas(test_sums: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build deltas that add each test's sums to its verdict class."""
    labeled_sums = test_sums.join(
        verdicts.select(*TEST_KEY, "pass_fail"), TEST_KEY, "left"
    )
    return CLASS_SUMS.conform(labeled_sums.withColumn("removed", F.lit(0.0)))


def _build_reclassification_deltas(
    test_sums: DataFrame, old_verdicts: DataFrame, new_verdicts: DataFrame
) -> DataFrame:
    """Build deltas that retract test sums from their old class and add them to their new one."""
    changed = new_verdicts.join(
        old_verdicts.select(*TEST_KEY, F.col("pass_fail").alias("was")),
        TEST_KEY,
        "left",
    )
    changed = changed.filter(~F.col("pass_fail").eqNullSafe(F.col("was")))
    n, total = F.col("n"), F.col("total")

    def build_delta(*values: Column) -> Column:
        return F.struct(
            *(value.alias(name) for name, value in zip(CLASS_SUMS.columns[1:], values))
        )

    retraction = build_delta(F.col("was"), -n, -total, F.abs(total))
    addition = build_delta(F.col("pass_fail"), n, total, F.lit(0.0))
    return test_sums.join(broadcast_if_small(changed), TEST_KEY).select(
        "sensor_code", F.inline(F.array(retraction, addition))
    )


def _aggregate_deltas(*deltas: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n", "total", "removed"))
    return (
        union_all(deltas)
        .groupBy("sensor_code", "pass_fail")
        .agg(*sum_exprs)
        .filter(F.col("n") > 0)
    )


def _compute_sensor_stats(class_sums: DataFrame) -> DataFrame:
    def sum_for_label(label: int | None, column: str) -> Column:
        return F.sum(F.when(F.col("pass_fail").eqNullSafe(label), F.col(column)))

    return class_sums.groupBy("sensor_code").agg(
        F.zeroifnull(sum_for_label(PASS, "n")).alias("n_pass"),
        F.zeroifnull(sum_for_label(FAIL, "n")).alias("n_fail"),
        F.zeroifnull(sum_for_label(None, "n")).alias("n_pending"),
        (sum_for_label(PASS, "total") / sum_for_label(PASS, "n")).alias("avg_pass"),
        (sum_for_label(FAIL, "total") / sum_for_label(FAIL, "n")).alias("avg_fail"),
    )


def _apply_batch(draft: Draft, workspace: Workspace, batch: DataFrame) -> None:
    batch = workspace.keep(batch)
    readings = batch.filter(F.isnotnull("sensor_code"))
    sums = readings.groupBy(*TEST_KEY, "sensor_code").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    verdicts = LOT_FEED.conform(batch.filter(F.isnotnull("pass_fail")))
    old_verdicts = workspace.keep(
        draft.find(TEST_VERDICTS, verdicts.select(*TEST_KEY).distinct())
    )
    new_sums, new_verdicts = run_concurrently(
        draft.spark,
        lambda: draft.append(TEST_SUMS, sums),
        lambda: draft.merge(
            TEST_VERDICTS,
            get_latest_messages(old_verdicts.unionByName(verdicts), TEST_KEY),
        ),
    )

    deltas = [
        _build_class_deltas(
            new_sums, draft.find(TEST_VERDICTS, new_sums.select(*TEST_KEY).distinct())
        )
    ]
    if draft.base.has(TEST_SUMS):
        deltas.append(
            _build_reclassification_deltas(
                draft.base.find(TEST_SUMS, new_verdicts.select(*TEST_KEY)),
                old_verdicts,
                new_verdicts,
            )
        )
    class_sums = draft.replace(
        CLASS_SUMS, _aggregate_deltas(draft.read(CLASS_SUMS), *deltas)
    )
    is_imprecise = F.isnotnull("pass_fail") & (
        F.abs("total") < MIN_REMAINING_FRACTION * F.col("removed")
    )
    sensors_to_recompute = class_sums.filter(is_imprecise).select("sensor_code")
    if not sensors_to_recompute.isEmpty():
        affected_sums = lookup(
            draft.read(TEST_SUMS), sensors_to_recompute, "sensor_code", "left_semi"
        )
        draft.merge(
            CLASS_SUMS,
            _aggregate_deltas(
                _build_class_deltas(affected_sums, draft.read(TEST_VERDICTS))
            ),
        )
    draft.replace(LIVE_SENSOR_STATS, _compute_sensor_stats(draft.read(CLASS_SUMS)))


def start_sensor_stats(
    reading_feed: DataFrame,
    lot_feed: DataFrame,
    sensors: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``LIVE_SENSOR_STATS`` from the reading and lot feeds.

    Each reading is assigned the verdict of the latest message with the same lot code and measurement time.
    """
    valid_readings = filter_finite(reading_feed).join(
        broadcast_if_small(sensors.select("sensor_code")), "sensor_code", "left_semi"
    )
    readings = deduplicate_messages(
        valid_readings.select("msg_id", *TEST_KEY, "sensor_code", "value")
    ).drop("msg_id")
    verdicts = lot_feed.dropna(subset=TEST_KEY).filter(F.col("pass_fail").isin(*LABELS))

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with new_workspace(warehouse.spark) as workspace:
            _apply_batch(draft, workspace, batch)

    combined_feed = readings.unionByName(verdicts, allowMissingColumns=True)
    return start_warehouse_stream(
        "sensor_stats", combined_feed, warehouse, process_batch, interval=interval
    )

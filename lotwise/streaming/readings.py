"""Live views of the reading feed: current values, step health, limit alarms and measurement runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.functions.dates import truncate_to_day
from lotwise.functions.rates import percent
from lotwise.functions.values import nan_to_null
from lotwise.model import Model
from lotwise.operators.limits import SIGMAS
from lotwise.operators.readings import (
    filter_finite,
    compute_passing_baselines,
    with_sensor_metadata,
    with_verdicts,
    z_score,
)
from lotwise.plans.joins import broadcast_if_small
from lotwise.plans.picking import aggregate_latest_messages
from lotwise.plans.scratch import new_workspace
from lotwise.schema import READING_FEED, Table
from lotwise.sources.warehouse import Draft, Warehouse
from lotwise.streaming.runner import deduplicate_messages, start_warehouse_stream

LIVE_READINGS = READING_FEED.extended("live_readings").in_layers()
STEP_HEALTH = Table.of(
    "live_step_health",
    key=("measure_date", "process_step"),
    measure_date="date",
    process_step="string",
    n_messages="bigint",
    n_missing="bigint",
    null_pct="double",
    unreliable="boolean",
)
ALARM_LIMITS = Table.of(
    "alarm_limits", sensor_code="string", base_mean="double", base_spread="double"
)
LIMIT_ALARMS = READING_FEED.extended("limit_alarms", z_score="double")
LOT_RUNS = Table.of(
    "lot_runs",
    key=("lot_code",),
    lot_code="string",
    run_start="timestamp_ntz",
    run_end="timestamp_ntz",
    n_messages="bigint",
    n_missing="bigint",
    null_pct="double",
).in_layers()


def _message_counts() -> list[Column]:
    return [
        F.count("*").alias("n_messages"),
        F.count_if(nan_to_null().isNull()).alias("n_missing"),
    ]


def start_latest_readings(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest message per lot and sensor into ``LIVE_READINGS``, even if its value is missing."""
    valid_messages = feed.dropna(subset=READING_FEED.required).withColumn(
        "value", nan_to_null()
    )
    latest = aggregate_latest_messages(valid_messages, READING_FEED.key)

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        draft.merge(LIVE_READINGS, batch)

    return start_warehouse_stream(
        "latest_readings", latest, warehouse, upsert_batch, "update", interval
    )


def start_step_health(
    feed: DataFrame,
    sensors: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each step's daily missing rate into ``STEP_HEALTH``, flagging rates above 50% as unreliable."""
    step_readings = (
        feed.filter(F.isnotnull("measure_time"))
        .join(
            broadcast_if_small(sensors.select("sensor_code", "process_step")),
            "sensor_code",
        )
        .select(
            "msg_id", truncate_to_day().alias("measure_date"), "process_step", "value"
        )
    )
    health = (
        deduplicate_messages(step_readings)
        .groupBy(*STEP_HEALTH.key)
        .agg(*_message_counts())
        .withColumn("null_pct", percent("n_missing", "n_messages"))
        .withColumn("unreliable", 2 * F.col("n_missing") > F.col("n_messages"))
    )

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        draft.merge(STEP_HEALTH, batch)

    return start_warehouse_stream(
        "step_health", health, warehouse, upsert_batch, "update", interval
    )


def set_alarm_limits(warehouse: Warehouse, model: Model) -> None:
    """Store each sensor's baseline from passing lots, so that alarm limits are stable across restarts."""
    baselines = compute_passing_baselines(with_verdicts(model.readings, model.lots))
    draft = warehouse.draft()
    draft.replace(ALARM_LIMITS, with_sensor_metadata(baselines, model.sensors))
    draft.publish()


def start_limit_alarms(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    sigmas: float = SIGMAS,
) -> StreamingQuery:
    """Append each reading more than ``sigmas`` standard deviations from its baseline to ``LIMIT_ALARMS`` once.

    Deduplication runs after the threshold filter, so the state store holds only the ids of alarms.
    """
    snapshot = warehouse.snapshot()
    if not snapshot.has(ALARM_LIMITS):
        raise LookupError(
            f"{warehouse.root} has no alarm limits yet; call set_alarm_limits first"
        )
    alarms = (
        filter_finite(feed)
        .join(broadcast_if_small(snapshot.read(ALARM_LIMITS)), "sensor_code")
        .select(*feed.columns, z_score().alias("z_score"))
        .filter(F.abs("z_score") > sigmas)
    )

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        draft.append(LIMIT_ALARMS, batch)

    return start_warehouse_stream(
        "limit_alarms",
        deduplicate_messages(alarms),
        warehouse,
        append_batch,
        interval=interval,
    )


def _merge_runs(partial_runs: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each lot's partial runs that overlap or are at most ``gap_minutes`` apart."""
    lot_window = Window.partitionBy("lot_code").orderBy("run_start", "run_end")
    max_prev_end = F.max("run_end").over(
        lot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_runs.withColumn(
            "opens",
            F.col("run_start")
            > max_prev_end + F.make_dt_interval(mins=F.lit(gap_minutes)),
        )
        .withColumn("run_no", F.count_if("opens").over(lot_window))
        .groupBy("lot_code", "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_missing").alias("n_missing"),
        )
        .withColumn("null_pct", percent("n_missing", "n_messages"))
    )


def start_lot_runs(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each lot's measurements into ``LOT_RUNS``; a gap of more than ``gap_minutes`` ends a run.

    Spark's session windows would need a watermark, or else emit every run in every batch. Instead,
    messages are pre-aggregated into time buckets of ``gap_minutes``, since a bucket cannot span two
    runs, and the buckets are merged with the stored runs of their lots. Each lot's window partition
    therefore has only a few rows per day, regardless of how often the lot is measured.
    """
    minute_of_day = F.hour("measure_time") * 60 + F.minute("measure_time")
    bucket_keys = [
        truncate_to_day().alias("day"),
        F.floor(minute_of_day / gap_minutes).alias("slot"),
    ]
    run_bounds = [
        F.min("measure_time").alias("run_start"),
        F.max("measure_time").alias("run_end"),
    ]

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        with new_workspace(warehouse.spark) as workspace:
            buckets = (
                batch.groupBy("lot_code", *bucket_keys)
                .agg(*run_bounds, *_message_counts())
                .drop("day", "slot")
            )
            buckets = workspace.keep(buckets)
            stored_runs = draft.find(
                LOT_RUNS, buckets.select("lot_code").distinct()
            ).select(*buckets.columns)
            draft.merge(
                LOT_RUNS, _merge_runs(stored_runs.unionByName(buckets), gap_minutes)
            )

    messages = feed.dropna(subset=["lot_code", "measure_time"]).select(
        "msg_id", "lot_code", "measure_time", "value"
    )
    return start_warehouse_stream(
        "lot_runs",
        deduplicate_messages(messages),
        warehouse,
        upsert_batch,
        interval=interval,
    )

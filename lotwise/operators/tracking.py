"""Catalogue queries, a dataset overview and single-lot lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import truncate_to_day
from lotwise.functions.rates import percent
from lotwise.functions.values import passed
from lotwise.model import Model
from lotwise.plans.ordering import sort_and_number


def build_overview(model: Model) -> DataFrame:
    """Return a single-row summary of the row counts, date range and overall yield."""
    lot_summary = model.lots.agg(
        F.count("*").alias("n_lots"),
        F.count_if(passed()).alias("pass_lots"),
        truncate_to_day(F.min("measure_time")).alias("start_date"),
        truncate_to_day(F.max("measure_time")).alias("end_date"),
    )
    return lot_summary.select(
        model.sensors.agg(F.count("*")).scalar().alias("n_sensors"),
        "n_lots",
        model.readings.agg(F.count("*")).scalar().alias("n_readings"),
        "start_date",
        "end_date",
        "pass_lots",
        (F.col("n_lots") - F.col("pass_lots")).alias("fail_lots"),
        percent("pass_lots", "n_lots").alias("yield_pct"),
    )


def count_sensors_per_step(sensors: DataFrame) -> DataFrame:
    """Count the sensors in each step, including those without readings, in descending order of count."""
    counts = sensors.groupBy("process_step").agg(F.count("*").alias("sensor_count"))
    return counts.orderBy(F.desc("sensor_count"), "process_step")


def list_process_steps(sensors: DataFrame) -> DataFrame:
    """Return the distinct process steps in sorted order."""
    return sensors.select("process_step").distinct().orderBy("process_step")


def get_lot_status(lots: DataFrame) -> DataFrame:
    """Return each lot with its verdict as a boolean flag and as a PASS or FAIL label."""
    label = F.when(passed(), "PASS").otherwise("FAIL")
    return lots.select("lot_id", "lot_code", "measure_time", "pass_fail").withColumns(
        {"is_pass": passed(), "status_label": label}
    )


def list_lots(lots: DataFrame) -> DataFrame:
    """Return all lots sorted lexicographically by code, each with its row number."""
    projected = lots.select("lot_code", "measure_time", "pass_fail")
    numbered = sort_and_number(projected, ["lot_code"], "list_position")
    return numbered.select(
        "list_position", *projected.columns, passed().alias("is_pass")
    )


def get_lot_info(lots: DataFrame, lot_code: str | None = None) -> DataFrame:
    """Return the status of one lot, by default the first in code order. An unknown code returns no rows."""
    status = get_lot_status(lots)
    if lot_code is None:
        return status.orderBy("lot_code").limit(1)
    return status.filter(F.col("lot_code") == lot_code)


def lot_readings(
    model: Model, lot_code: str | None = None, step: str | None = None
) -> DataFrame:
    """Return one lot's timestamp, verdict and readings, including nulls, optionally filtered to one step.

    The lot id is collected first so it can be pushed down to the readings scan as a literal, which
    lets Parquet skip the row groups of other lots; a join would read them all.
    """
    lot = get_lot_info(model.lots, lot_code)
    lot_ids = [row.lot_id for row in lot.select("lot_id").take(1)]
    sensors = (
        model.sensors
        if step is None
        else model.sensors.filter(F.col("process_step") == step)
    )
    return (
        model.readings.filter(F.col("lot_id").isin(lot_ids))
        .select("lot_id", "sensor_id", "value")
        .join(get_lot_status(model.lots), "lot_id")
        .join(sensors, "sensor_id")
        .select(
            "lot_code",
            "measure_time",
            "status_label",
            "sensor_code",
            "process_step",
            "value",
        )
        .orderBy("sensor_code")
    )

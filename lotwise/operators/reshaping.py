"""Reshape wide-format file rows into sensors, lots and long-format readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.values import passed
from lotwise.plans.joins import broadcast_if_small
from lotwise.sources.wide_csv import parse_cell_value, extract_sensor_cells

# Placeholder steps and units, assigned round-robin until the sensor feed provides the real metadata.
DEFAULT_STEPS = (
    "Photolithography",
    "Etching",
    "CVD",
    "PVD",
    "CMP",
    "Ion Implantation",
    "Diffusion",
    "Cleaning",
    "Metrology",
    "Annealing",
    "Doping",
    "Inspection",
)
DEFAULT_UNITS = ("Celsius", "mTorr", "sccm", "mW", "kV", "rpm", "sec", "ratio")


def build_default_sensors(files: DataFrame) -> DataFrame:
    """Build a default sensor for each ``position`` up to the width of the widest accepted file."""

    def assign_round_robin(choices: tuple[str, ...]) -> Column:
        return F.get(F.lit(list(choices)), (F.col("position") - 1) % len(choices))

    positions = (
        files.agg(F.max("n_sensors").cast("int").alias("width"))
        .filter(F.col("width") > 0)
        .select(F.explode(F.sequence(F.lit(1), "width")).alias("position"))
    )
    return positions.select(
        "position",
        codes.sensor_code("position").alias("sensor_code"),
        codes.sensor_name("position").alias("sensor_name"),
        assign_round_robin(DEFAULT_STEPS).alias("process_step"),
        assign_round_robin(DEFAULT_UNITS).alias("unit"),
    )


def build_new_lots(
    loadable_lines: DataFrame, last_id: int = 0, last_number: int = 0
) -> DataFrame:
    """Add ``lot_id``, ``lot_code`` and ``is_pass`` to loadable lines, continuing the id and code sequences."""
    row_number = F.col("number")
    return loadable_lines.withColumns(
        {
            "lot_id": row_number + last_id,
            "lot_code": codes.lot_code(row_number + last_number),
            "is_pass": passed(),
        }
    )


def unpivot_readings(
    lot_lines: DataFrame, sensor_ids: DataFrame, last_id: int = 0
) -> DataFrame:
    """Unpivot each new lot's ``line`` into one reading per cell, including missing values.

    ``sensor_ids`` maps each ``position`` to a ``sensor_id``. Reading ids are derived from the cumulative
    cell count of earlier lines, so they are contiguous without sorting the readings.
    """
    cells = lot_lines.select(
        "lot_id",
        "measure_time",
        "cells_before",
        F.posexplode(extract_sensor_cells()).alias("index", "cell"),
    ).withColumn("position", F.col("index") + 1)
    return cells.join(broadcast_if_small(sensor_ids), "position").select(
        (F.col("cells_before") + F.col("position") + last_id).alias("id"),
        "lot_id",
        "sensor_id",
        parse_cell_value(F.col("cell")).alias("value"),
        "measure_time",
    )

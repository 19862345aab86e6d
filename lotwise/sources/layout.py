"""Partitioning and sort orders that enable data skipping in place of database indexes.

==================  ====================================================================
Lookup              Data skipping strategy
==================  ====================================================================
readings by time    partitioned by month
readings by sensor  subpartitioned by sensor group, with rows sorted by sensor
readings by lot     pruned to the lot's reading months, then by ``lot_id`` page statistics
lots by time        partitioned by month
lots by verdict     rows sorted by verdict, then time
sensors by step     rows sorted by step
==================  ====================================================================

Unpartitioned files are scanned by every lookup, so results stay complete no matter which job modifies the
warehouse. Running ``cluster_new_files`` restores lookup performance.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_count_distinct,
    bitmap_word_index,
)
from lotwise.functions.dates import fab_time_literal, format_month, truncate_to_month
from lotwise.functions.values import row_count_aggs
from lotwise.model import Model
from lotwise.operators.readings import get_readings_for_lots, with_verdicts
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import lookup
from lotwise.plans.scratch import checkpoint
from lotwise.schema import LOTS, MODEL_TABLES, READINGS, SENSORS, Table
from lotwise.sources.filesystem import file_paths_to_df
from lotwise.sources.tables import read_parquet, read_table, table_path
from lotwise.sources.warehouse import Draft, Snapshot

SENSOR_GROUPS = 4

# Maps each lot to the months of its readings, which may differ from the lot's own month.
LOT_MONTHS = Table.of("lot_months", lot_id="bigint", reading_month="date")
CLUSTERED_TABLES = (*MODEL_TABLES, LOT_MONTHS)

PARTITION_COLUMNS = {
    SENSORS: (),
    LOTS: ("month",),
    READINGS: ("month", "sensor_group"),
    LOT_MONTHS: (),
}
SORT_ORDERS = {
    SENSORS: ("process_step", "sensor_id"),
    LOTS: ("pass_fail", "measure_time", "lot_id"),
    READINGS: ("sensor_id", "lot_id"),
    LOT_MONTHS: ("lot_id",),
}


def _write_clustered(table: Table, rows: DataFrame, path: str) -> str:
    """Write partitioned, sorted Parquet and return its path. Skewed months and sensors are split across tasks.

    AQE handles the skew when rebalancing readings. Range partitioning, which ends in a unique key, costs an extra scan.
    """
    partition_exprs = {
        "month": truncate_to_month(),
        "sensor_group": F.pmod("sensor_id", F.lit(SENSOR_GROUPS)),
    }
    sort_cols = (*PARTITION_COLUMNS[table], *SORT_ORDERS[table])
    rows = table.conform(rows).withColumns(
        {name: partition_exprs[name] for name in PARTITION_COLUMNS[table]}
    )
    use_rebalance = (
        table is READINGS
        and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    )
    shuffled = (
        rows.hint("rebalance", *PARTITION_COLUMNS[table])
        if use_rebalance
        else rows.repartitionByRange(*sort_cols)
    )
    shuffled.sortWithinPartitions(*sort_cols).write.partitionBy(
        *PARTITION_COLUMNS[table]
    ).parquet(path)
    return path


def _get_lot_months(readings: DataFrame) -> DataFrame:
    return readings.select(
        "lot_id", truncate_to_month().alias("reading_month")
    ).distinct()


def _get_input_files(rows: DataFrame) -> DataFrame:
    """Return a scan's input files in a ``file`` column. A filter on ``_metadata`` would be evaluated per row."""
    return file_paths_to_df(rows.sparkSession, rows.inputFiles())


def _folder(table: Table, partition_col: str) -> Column:
    """Extract a partition value from the ``file`` path, or null if the file is unpartitioned."""
    partition_pattern = "/".join(f"{name}=([^/]+)" for name in PARTITION_COLUMNS[table])
    value = F.regexp_extract(
        "file",
        rf"/{partition_pattern}/[^/]+\z",
        1 + PARTITION_COLUMNS[table].index(partition_col),
    )
    return value.try_cast("date" if partition_col == "month" else "int")


def cluster_new_files(draft: Draft) -> None:
    """Rewrite files from other jobs into the clustered layout, skipping those that are already partitioned."""
    if draft.has(READINGS) and not draft.has(LOT_MONTHS):
        draft.append(
            LOT_MONTHS, _get_lot_months(draft.read(READINGS)).orderBy("lot_id")
        )

    def write(table: Table, rows: DataFrame) -> str:
        if table is READINGS and draft.base.has(LOT_MONTHS):
            draft.append(LOT_MONTHS, _get_lot_months(rows).orderBy("lot_id"))
        return _write_clustered(table, rows, draft.new_path(table))

    def cluster(table: Table) -> None:
        files = _get_input_files(draft.read(table))
        unclustered_files = (
            files.filter(_folder(table, "month").isNull())
            if PARTITION_COLUMNS[table]
            else files
        )
        draft.exchange(table, unclustered_files, partial(write, table))

    if existing_tables := [table for table in MODEL_TABLES if draft.has(table)]:
        run_concurrently(
            draft.spark, *(partial(cluster, table) for table in existing_tables)
        )


class ClusteredTables:
    """Tables in the clustered layout, with lookups that apply the partition pruning Spark cannot infer."""

    def __init__(self, read_fn: Callable[[Table], DataFrame], has_lot_months: bool):
        self._read = read_fn
        self._has_lot_months = has_lot_months

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> ClusteredTables:
        return cls(partial(read_table, spark, data_dir), True)

    @classmethod
    def of_snapshot(cls, snapshot: Snapshot) -> ClusteredTables:
        """Open a snapshot of a loaded warehouse. Its files are immutable, so all lookups share one file listing."""
        return cls(cache(snapshot.read), snapshot.has(LOT_MONTHS))

    @classmethod
    def write(cls, model: Model, data_dir: str) -> ClusteredTables:
        """Write the three model tables to a new data directory in the clustered layout, preserving all rows."""
        spark = model.lots.sparkSession
        tables = model.by_table() | {LOT_MONTHS: _get_lot_months(model.readings)}
        writes = (
            partial(_write_clustered, table, rows, table_path(data_dir, table))
            for table, rows in tables.items()
        )
        run_concurrently(spark, *writes)
        return cls.of_folder(spark, data_dir)

    def model(self) -> Model:
        return Model(*map(self._read, MODEL_TABLES))

    def _search(
        self, table: Table, partition_filter: Column, row_filter: Column
    ) -> DataFrame:
        rows = self._read(table)
        selected_files = (
            _get_input_files(rows)
            .filter(F.coalesce(partition_filter, F.lit(True)))
            .collect()
        )
        if len(selected_files) < len(rows.inputFiles()):
            rows = read_parquet(
                rows.sparkSession, table, *(unquote(row.file) for row in selected_files)
            )
        return rows.filter(row_filter)

    def between(
        self, table: Table, start: datetime | date | str, end: datetime | date | str
    ) -> DataFrame:
        """Return the lots or readings measured from ``start`` (inclusive) to ``end`` (exclusive)."""
        time = F.col("measure_time")
        start = fab_time_literal(start)
        end = fab_time_literal(end)
        month_filter = _folder(table, "month").between(
            truncate_to_month(start), truncate_to_month(end)
        )
        return self._search(table, month_filter, (time >= start) & (time < end))

    def readings_of_sensor(self, *sensor_ids: int) -> DataFrame:
        group = _folder(READINGS, "sensor_group")
        group_filter = group.isNull() | group.isin(
            {sensor_id % SENSOR_GROUPS for sensor_id in sensor_ids}
        )
        return self._search(
            READINGS, group_filter, F.col("sensor_id").isin(list(sensor_ids))
        )

    def readings_of_sensors_with(self, column: str, value: str) -> DataFrame:
        """Return readings by ``sensor_code`` or ``process_step``. Collects at most one id per catalogued sensor."""
        matching_sensors = (
            self._read(SENSORS)
            .filter(F.col(column) == value)
            .select("sensor_id")
            .collect()
        )
        return self.readings_of_sensor(*(row.sensor_id for row in matching_sensors))

    def readings_of_lot(self, lot_id: int | None) -> DataFrame:
        """Return all readings for a lot, including those whose timestamp differs from the lot's."""
        lot_filter = F.col("lot_id") == F.lit(lot_id)
        month = _folder(READINGS, "month")
        if not self._has_lot_months:
            return self._read(READINGS).filter(lot_filter)
        months = [
            row.reading_month
            for row in self._read(LOT_MONTHS).filter(lot_filter).collect()
        ]
        return self._search(READINGS, month.isNull() | month.isin(months), lot_filter)

    def readings_with_verdict(self, pass_fail: int) -> DataFrame:
        lots = checkpoint(
            self._read(LOTS).filter(F.col("pass_fail") == pass_fail).select("lot_id")
        )
        return READINGS.conform(get_readings_for_lots(lots, self._read(READINGS)))


def census(model: Model) -> DataFrame:
    """Count readings per month and process step, to verify that a rewrite neither lost nor added rows.

    Lots and sensors are counted in separate aggregations. Two distinct counts in one aggregate would
    make Spark expand every reading into three rows.
    """
    group_cols = ["month", "process_step"]
    steps = model.sensors.select("sensor_id", "process_step")
    readings = lookup(model.readings, steps, "sensor_id").withColumn(
        "month", truncate_to_month()
    )
    totals = (
        with_verdicts(readings, model.lots)
        .groupBy(*group_cols, bitmap_word_index("lot_id"))
        .agg(
            *row_count_aggs(),
            F.count_if("failed").alias("n_fail_rows"),
            bitmap_count_distinct(bitmap_bit_mask("lot_id")).alias("n_lots"),
            F.min("measure_time").alias("first_time"),
            F.max("measure_time").alias("last_time"),
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_nulls", "n_fail_rows", "n_lots")
            ),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )
    return (
        totals.join(
            readings.groupBy(*group_cols).agg(
                F.count_distinct("sensor_id").alias("n_sensors")
            ),
            group_cols,
        )
        .withColumn("month", format_month())
        .select(
            *group_cols,
            "n_rows",
            "n_nulls",
            "n_fail_rows",
            "n_lots",
            "n_sensors",
            "first_time",
            "last_time",
        )
    )

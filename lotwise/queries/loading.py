"""Queries that load wide CSV files into the sensors, lots and readings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.jobs import loading
from lotwise.operators import reshaping
from lotwise.operators.health import count_readings_by_lot
from lotwise.operators.readings import denormalize_readings
from lotwise.plans.scratch import checkpoint
from lotwise.queries.shared import (
    NULL_COUNT_EXPR,
    create_empty_warehouse,
    create_working_copy,
)
from lotwise.schema import LOT_ORIGINS, WIDE_LINES
from lotwise.sources import wide_csv
from lotwise.sources.tables import read_table

FILES_CTE = r"""parsed AS (
    SELECT *, string_split(line, ',') AS fields, line_no = min(line_no) OVER w AS is_header,
           string_split(arg_min(line, line_no) OVER w, ',') AS header
    FROM (
        FROM wide_lines WINDOW f AS (PARTITION BY file_name)
        QUALIFY line <> '' OR (max(line) OVER f = '' AND line_no = min(line_no) OVER f)
    ) WINDOW w AS (PARTITION BY file_name)
), judged AS (
    SELECT file_name, line_no, is_header, fields, fields[2:-2] AS cells,
           try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS measure_time,
           CASE WHEN len(header) < 3 OR header[1] <> 'Time' OR header[-1] <> 'Pass/Fail'
                    THEN if(is_header, 'header', NULL)
                WHEN is_header THEN NULL
                WHEN len(fields) <> len(header) THEN 'width'
                WHEN measure_time::VARCHAR IS DISTINCT FROM fields[1] THEN 'time'
                WHEN fields[-1] NOT IN ('-1', '1', '-1.0', '1.0') THEN 'label'
                WHEN NOT list_bool_and([
                    regexp_full_match(
                        cell, '|NaN|NA|N/A|null|-?inf|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                    ) FOR cell IN cells
                ]) THEN 'cell'
           END AS fault
    FROM parsed
), sound AS (
    SELECT * FROM judged QUALIFY count(fault) OVER (PARTITION BY file_name) = 0
), loaded AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS k, fields[-1]::DOUBLE::SMALLINT AS pass_fail,
           [if(cell IN ('', 'NaN', 'NA', 'N/A', 'null'), NULL, cell)::DOUBLE FOR cell IN cells] AS readings
    FROM sound WHERE NOT is_header
)"""


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_csv.validate_lines(
        checkpoint(
            wide_csv.extract_line_metadata(read_table(spark, data_dir, WIDE_LINES))
        )
    )


def load_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming files, report where and why any would be rejected, and quarantine invalid lines."""
    audit = loading.audit_files(
        create_empty_warehouse(spark), read_table(spark, data_dir, WIDE_LINES)
    )
    return audit.drop("n_sensors")


FILE_AUDIT_SQL = f"""
WITH {FILES_CTE}
SELECT file_name, count(*) FILTER (NOT is_header) AS data_lines, count(fault) AS bad_lines,
       min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line, arg_min(fault, line_no) AS first_fault,
       bad_lines = 0 AS accepted
FROM (SELECT DISTINCT file_name FROM wide_lines) LEFT JOIN judged USING (file_name) GROUP BY file_name
"""


def build_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sensors table with placeholder metadata from the valid file with the most columns."""
    sensors = reshaping.build_default_sensors(
        wide_csv.validate_files(_read_validated_lines(spark, data_dir))
    )
    return sensors.select(
        F.col("position").cast("bigint").alias("sensor_id"), *sensors.columns[1:]
    )


DEFAULT_SENSORS_SQL = f"""
WITH {FILES_CTE}
SELECT k AS sensor_id, printf('S%03d', k) AS sensor_code, printf('Sensor %03d', k) AS sensor_name,
       {list(reshaping.DEFAULT_STEPS)}[(k - 1) % 12 + 1] AS process_step,
       {list(reshaping.DEFAULT_UNITS)}[(k - 1) % 8 + 1] AS unit
FROM (SELECT unnest(generate_series(1, max(len(cells)))) AS k FROM sound)
"""


def build_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive lot IDs and codes to loadable lines, keeping the file and line number for lineage."""
    validated_lines = _read_validated_lines(spark, data_dir)
    loadable_lines = wide_csv.get_loadable_lines(
        validated_lines, checkpoint(wide_csv.validate_files(validated_lines))
    )
    return reshaping.build_new_lots(loadable_lines).select(
        "lot_id",
        "lot_code",
        "measure_time",
        "pass_fail",
        "is_pass",
        "file_name",
        "line_no",
    )


NUMBERED_LOTS_SQL = f"""
WITH {FILES_CTE}
SELECT k AS lot_id, printf('LOT%05d', k) AS lot_code, measure_time, pass_fail, pass_fail = -1 AS is_pass,
       file_name, line_no
FROM loaded
"""


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid files into a new warehouse and return the published readings with their business keys."""
    warehouse = create_empty_warehouse(spark)
    loading.load_lines(warehouse, read_table(spark, data_dir, WIDE_LINES))
    return denormalize_readings(warehouse.model()).drop("process_step")


LOADED_READINGS_SQL = f"""
WITH {FILES_CTE}
SELECT printf('LOT%05d', k) AS lot_code, printf('S%03d', generate_subscripts(readings, 1)) AS sensor_code,
       unnest(readings) AS value, measure_time, pass_fail
FROM loaded
"""


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, a retry and a duplicate load, reconciling row counts after each."""
    return loading.simulate_recovery(
        create_empty_warehouse(spark), read_table(spark, data_dir, WIDE_LINES)
    )


RESTART_COUNTS_SQL = f"""
WITH {FILES_CTE}, expected(table_name, expected_count) AS (
    SELECT 'sensors', coalesce(max(len(cells)), 0) FROM sound
    UNION ALL SELECT 'lots', count(*) FROM loaded
    UNION ALL SELECT 'sensor_data', coalesce(sum(len(cells)), 0)::BIGINT FROM loaded
)
SELECT attempt, table_name, ['rolled_back', 'committed', 'refused'][attempt] AS outcome,
       if(attempt = 1, 0, expected_count) AS row_count, expected_count, row_count = expected_count AS matches
FROM (SELECT *, unnest(generate_series(1, 3)) AS attempt FROM expected)
"""


def append_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid files to a copy of the stored tables and return each lot's reading and null counts."""
    warehouse = create_working_copy(spark, data_dir)
    loading.load_lines(warehouse, read_table(spark, data_dir, WIDE_LINES), append=True)
    _, lots, readings = warehouse.model()
    return (
        count_readings_by_lot(lots, readings)
        .join(warehouse.read(LOT_ORIGINS), "lot_id", "left")
        .withColumn("is_new", F.isnotnull("file_name"))
        .select(
            "lot_id",
            "lot_code",
            "measure_time",
            "pass_fail",
            "is_new",
            "n_rows",
            "n_nulls",
        )
    )


LOTS_AFTER_APPEND_SQL = f"""
WITH {FILES_CTE}
SELECT lot_id, lot_code, measure_time, pass_fail, false AS is_new,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_nulls, 0) AS n_nulls
FROM lots LEFT JOIN (SELECT lot_id, count(*) AS n_rows, {NULL_COUNT_EXPR} AS n_nulls FROM sensor_data GROUP BY ALL)
USING (lot_id)
UNION ALL
SELECT k + (SELECT coalesce(max(lot_id), 0) FROM lots),
       printf('LOT%05d', k + (
           SELECT coalesce(max(lot_code[4:]::BIGINT), 0) FROM lots WHERE lot_code SIMILAR TO 'LOT[0-9]+'
       )),
       measure_time, pass_fail, true, len(readings), len(readings) - list_count(readings)
FROM loaded
"""


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload a copy of the stored tables after one failed attempt, returning row counts for each stage."""
    return loading.simulate_reload(
        create_working_copy(spark, data_dir), read_table(spark, data_dir, WIDE_LINES)
    )


RELOAD_SIZES_SQL = f"""
WITH {FILES_CTE}, width AS (SELECT max(len(cells)) AS n FROM sound)
SELECT unnest(['before', 'stopped']) AS stage, (SELECT count(*) FROM sensors) AS n_sensors, count(*) AS n_lots,
       (SELECT count(*) FROM sensor_data) AS n_readings, (SELECT {NULL_COUNT_EXPR} FROM sensor_data) AS n_nulls,
       count(*) FILTER (pass_fail <> -1) AS fail_lots, (SELECT max(sensor_id) FROM sensors) AS max_sensor_id,
       max(lot_id) AS max_lot_id
FROM lots
UNION ALL
SELECT unnest(['reloaded', 'repeated']), coalesce((FROM width), 0), count(*), coalesce(sum(len(readings)), 0)::BIGINT,
       coalesce(sum(len(readings) - list_count(readings)), 0)::BIGINT, count(*) FILTER (pass_fail <> -1),
       (FROM width), max(k)
FROM loaded
"""

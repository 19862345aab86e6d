"""Scratch warehouse helpers and DuckDB SQL fragments shared by the query modules."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lotwise.plans.scratch import make_scratch_path
from lotwise.schema import MODEL_TABLES, Table
from lotwise.sources.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, make_scratch_path(spark, "warehouse"))


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Copy the given tables (default: all three model tables) into a new warehouse that a job can modify."""
    return Warehouse.copy_of(
        spark, data_dir, make_scratch_path(spark, "warehouse"), tables or MODEL_TABLES
    )


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to two decimal places.

    Rounding uses integer arithmetic because DuckDB divides even decimals as doubles.
    """
    return f"((20000 * ({numerator})::BIGINT + ({denominator})::BIGINT) // (2 * nullif(({denominator})::BIGINT, 0)) / 100)"


def stddev_sql(column: str) -> str:
    return f"if(count({column}) > 1 AND min({column}) = max({column}), 0, stddev_samp({column}))"


PASS_COUNT_EXPR = "count(*) FILTER (pass_fail = -1)"
NULL_COUNT_EXPR = "count(*) FILTER (value IS NULL)"

VALUES_CTE = """vals AS (
    SELECT sensor_id, sensor_code, process_step, lot_id, lot_code, value, pass_fail <> -1 AS failed,
           d.measure_time, l.measure_time AS lot_time
    FROM sensor_data d JOIN sensors USING (sensor_id) JOIN lots l USING (lot_id)
    WHERE isfinite(value)
)"""

PASSING_BASELINE_CTE = """baseline AS (
    SELECT sensor_code, avg(value) AS mean, stddev_samp(value) AS sd
    FROM vals WHERE NOT failed GROUP BY ALL HAVING count(*) >= 30 AND min(value) < max(value)
)"""

NEWEST_FIRST = "ORDER BY received_at DESC, msg_id DESC"

LATEST_VERDICTS_CTE = f"""verdicts AS (
    SELECT * FROM lot_feed
    WHERE length(lot_code) <= 20 AND measure_time IS NOT NULL AND pass_fail IN (-1, 1)
    QUALIFY row_number() OVER (PARTITION BY lot_code {NEWEST_FIRST}) = 1
)"""


def daily_yield_sql(lots_table: str) -> str:
    return f"""
    SELECT measure_time::DATE AS measure_date, count(*) AS total_lots, {PASS_COUNT_EXPR} AS pass_count,
           count(*) FILTER (pass_fail = 1) AS fail_count, {percent_sql(PASS_COUNT_EXPR, "count(*)")} AS yield_pct
    FROM {lots_table} GROUP BY ALL ORDER BY measure_date
    """


def moving_yield_ctes(lots_table: str) -> str:
    """Build the CTEs ``moving`` (daily moving average yield in basis points) and ``events`` (yield excursions)."""
    return f"""moving AS (
        SELECT *, lag(level) OVER (ORDER BY measure_date) AS previous
        FROM (
            SELECT *, (2 * sum((yield_pct * 100)::BIGINT) OVER w + count(*) OVER w)
                      // (2 * count(*) OVER w) AS level
            FROM ({daily_yield_sql(lots_table)}) WINDOW w AS (ORDER BY measure_date ROWS 2 PRECEDING)
        )
    ), events AS (
        SELECT measure_date AS event_date, level / 100 AS rolling_3d, previous / 100 AS prev_rolling_3d,
               (level - previous) / 100 AS drop_pct
        FROM moving WHERE level - previous < -500
    )"""

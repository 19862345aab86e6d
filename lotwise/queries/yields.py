"""Queries for yield trends and root cause analysis of yield excursions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import reports
from lotwise.operators import excursions, yields
from lotwise.plans.scratch import make_scratch_path
from lotwise.queries.shared import (
    NULL_COUNT_EXPR,
    PASS_COUNT_EXPR,
    VALUES_CTE,
    daily_yield_sql,
    moving_yield_ctes,
    percent_sql,
)
from lotwise.schema import LOT_FEED, LOTS
from lotwise.sources.tables import read_model, read_table

_YIELD_PCT = percent_sql(PASS_COUNT_EXPR, "count(*)")
_MOVING_YIELD_CTES = moving_yield_ctes("lots")


def yield_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, pass and fail counts and yield across all lots."""
    return yields.compute_overall_yield(read_table(spark, data_dir, LOTS))


YIELD_OVERALL_SQL = f"""
SELECT count(*) AS total_lots, {PASS_COUNT_EXPR} AS pass_lots, total_lots - pass_lots AS fail_lots,
       {_YIELD_PCT} AS yield_pct
FROM lots
"""


def yield_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield of lots measured in August 2008."""
    return yields.compute_yield_in_range(
        read_table(spark, data_dir, LOTS), "2008-08-01", "2008-09-01"
    )


YIELD_IN_RANGE_SQL = f"""
SELECT count(*) AS total_lots, {PASS_COUNT_EXPR} AS pass_lots, {_YIELD_PCT} AS yield_pct
FROM lots WHERE strftime(measure_time, '%Y-%m') = '2008-08'
"""


def yield_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, pass and fail counts and yield per production day."""
    return yields.compute_daily_yield(read_table(spark, data_dir, LOTS))


YIELD_BY_DAY_SQL = daily_yield_sql("lots")


def yield_first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily yield for the first ten production days."""
    return yields.get_first_days(read_table(spark, data_dir, LOTS))


YIELD_FIRST_DAYS_SQL = f"{YIELD_BY_DAY_SQL} LIMIT 10"


def yield_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the lowest yield."""
    return yields.get_worst_days(read_table(spark, data_dir, LOTS))


YIELD_WORST_DAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY yield_pct, measure_date) AS day_rank, * EXCLUDE (fail_count)
FROM ({YIELD_BY_DAY_SQL}) ORDER BY day_rank LIMIT 10
"""


def yield_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and pass counts and yield per calendar month."""
    return yields.compute_monthly_yield(read_table(spark, data_dir, LOTS))


YIELD_BY_MONTH_SQL = f"""
SELECT strftime(measure_time, '%Y-%m') AS month, count(*) AS total_lots, {PASS_COUNT_EXPR} AS pass_lots,
       {_YIELD_PCT} AS yield_pct
FROM lots GROUP BY ALL ORDER BY month
"""


def yield_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's yield, the previous month's yield and the change in percentage points."""
    return yields.compute_month_over_month(read_table(spark, data_dir, LOTS)).drop(
        "total_lots", "pass_lots"
    )


YIELD_MONTH_OVER_MONTH_SQL = f"""
WITH months AS ({YIELD_BY_MONTH_SQL})
SELECT this.month, this.yield_pct, earlier.yield_pct AS prev_month_yield,
       round(this.yield_pct - earlier.yield_pct, 2) AS yield_change
FROM months this ASOF LEFT JOIN months earlier ON this.month > earlier.month
ORDER BY this.month
"""


def yield_best_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the lowest and highest yield."""
    return yields.get_best_and_worst_month(read_table(spark, data_dir, LOTS))


YIELD_BEST_WORST_MONTH_SQL = f"""
SELECT first(month ORDER BY yield_pct, month) AS worst_month, min(yield_pct) AS worst_yield_pct,
       first(month ORDER BY yield_pct DESC, month) AS best_month, max(yield_pct) AS best_yield_pct
FROM ({YIELD_BY_MONTH_SQL})
"""


def yield_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend with the overall yield and the best and worst months, and export it as CSV."""
    return reports.yield_trend(
        read_table(spark, data_dir, LOTS), make_scratch_path(spark, "reports")
    )


YIELD_TREND_REPORT_SQL = f"""
WITH extremes AS ({YIELD_BEST_WORST_MONTH_SQL})
SELECT month, total_lots, yield_pct, yield_change, (SELECT {_YIELD_PCT} FROM lots) AS overall_yield_pct,
       month = (SELECT worst_month FROM extremes) AS is_worst,
       month = (SELECT best_month FROM extremes) AS is_best
FROM ({YIELD_BY_MONTH_SQL}) JOIN ({YIELD_MONTH_OVER_MONTH_SQL}) USING (month, yield_pct)
ORDER BY month
"""


def yield_by_half_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lot count, yield and percentage-point change per half-year."""
    return yields.compute_half_year_yield(read_table(spark, data_dir, LOTS))


YIELD_BY_HALF_YEAR_SQL = f"""
SELECT printf('H%d %d', half % 2 + 1, half // 2) AS period, total_lots, yield_pct,
       round(yield_pct - lag(yield_pct) OVER (ORDER BY half), 2) AS change_pct
FROM (
    SELECT 2 * year(measure_time) + month(measure_time) // 7 AS half, count(*) AS total_lots,
           {_YIELD_PCT} AS yield_pct
    FROM lots GROUP BY ALL
)
ORDER BY half
"""


def yield_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling average of daily yield over the last three production days."""
    return yields.rolling(read_table(spark, data_dir, LOTS))


YIELD_ROLLING_SQL = f"""
WITH {_MOVING_YIELD_CTES}
SELECT measure_date AS day, total_lots AS lots, yield_pct, level / 100 AS rolling_3d FROM moving ORDER BY day
"""


def yield_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when the three-day rolling yield dropped by more than five percentage points."""
    return yields.detect_excursions(read_table(spark, data_dir, LOTS))


YIELD_EXCURSIONS_SQL = (
    f"WITH {_MOVING_YIELD_CTES} SELECT * FROM events ORDER BY event_date"
)


def yield_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a p-chart of daily yield, flagging days below the lower control limit for their lot count."""
    return yields.build_control_chart(read_table(spark, data_dir, LOTS))


YIELD_CONTROL_CHART_SQL = f"""
SELECT measure_date, total_lots, yield_pct,
       greatest(0, 100 * p - 300 * sqrt(p * (1 - p) / total_lots)) AS lower_limit_pct,
       100 * pass_count / total_lots < lower_limit_pct AS out_of_control
FROM (SELECT *, (SELECT {PASS_COUNT_EXPR} / count(*) FROM lots) AS p FROM ({YIELD_BY_DAY_SQL}))
ORDER BY measure_date
"""


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly first-pass yield with final yield after retests and corrections."""
    return yields.compute_first_pass_yield(
        read_table(spark, data_dir, LOTS), read_table(spark, data_dir, LOT_FEED)
    )


FIRST_PASS_YIELD_SQL = f"""
SELECT strftime(times[1], '%Y-%m') AS month, count(*) AS total_lots,
       count(*) FILTER (labels[1] > labels[-1]) AS recovered_lots,
       count(*) FILTER (labels[1] < labels[-1]) AS downgraded_lots,
       {percent_sql("count(*) FILTER (labels[1] = -1)", "total_lots")} AS first_pass_yield_pct,
       {percent_sql("count(*) FILTER (labels[-1] = -1)", "total_lots")} AS final_yield_pct
FROM (
    SELECT list(pass_fail ORDER BY turn, received_at, msg_id) AS labels,
           list(measure_time ORDER BY turn, received_at, msg_id) AS times
    FROM (SELECT *, 1 AS turn FROM lots UNION ALL BY NAME SELECT *, 2 AS turn FROM lot_feed)
    WHERE length(lot_code) <= 20 AND measure_time IS NOT NULL AND pass_fail IN (-1, 1)
    GROUP BY lot_code
)
GROUP BY month ORDER BY month
"""


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group excursions at most a week apart into episodes and count the affected lots."""
    return excursions.find_excursion_episodes(read_table(spark, data_dir, LOTS))


EXCURSION_EPISODES_SQL = f"""
WITH {_MOVING_YIELD_CTES}, openings AS (
    SELECT event_date AS start_date FROM events e
    WHERE NOT EXISTS (FROM events p WHERE e.event_date - p.event_date BETWEEN 1 AND 7)
), episodes AS (
    SELECT start_date, max(event_date) AS end_date, count(*) AS n_events
    FROM events ASOF JOIN openings ON event_date >= start_date GROUP BY ALL
)
SELECT start_date, end_date, n_events, arg_min(previous, measure_date) / 100 AS rolling_before,
       min(level) / 100 AS lowest_rolling, sum(total_lots)::BIGINT AS total_lots,
       sum(fail_count)::BIGINT AS fail_lots
FROM episodes JOIN moving ON measure_date BETWEEN start_date AND end_date
GROUP BY ALL ORDER BY start_date
"""


def excursion_suspect_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sensors that deviated most from their baseline on each excursion day."""
    return excursions.rank_suspect_sensors(read_model(spark, data_dir))


EXCURSION_SUSPECT_SENSORS_SQL = f"""
WITH {_MOVING_YIELD_CTES}, {VALUES_CTE}, normal AS (
    SELECT sensor_code, avg(value) AS base_mean, stddev_samp(value) AS sd
    FROM vals ANTI JOIN events ON lot_time::DATE = event_date
    GROUP BY ALL HAVING count(*) >= 30 AND min(value) < max(value)
), scored AS (
    SELECT event_date, sensor_code, count(*) AS n_values, avg(value) AS day_mean, base_mean,
           abs(day_mean - base_mean) * sqrt(n_values) / sd AS score
    FROM vals JOIN events ON lot_time::DATE = event_date JOIN normal USING (sensor_code)
    GROUP BY event_date, sensor_code, base_mean, sd
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY score DESC, sensor_code) AS suspect_rank,
       * EXCLUDE (event_date)
FROM scored QUALIFY suspect_rank <= 3 ORDER BY event_date, suspect_rank
"""


def excursion_step_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each step's null rate on an excursion day with the preceding week."""
    return excursions.compare_step_null_rates(read_model(spark, data_dir))


EXCURSION_STEP_FAULTS_SQL = f"""
WITH {_MOVING_YIELD_CTES}, steps AS (
    SELECT l.measure_time::DATE AS day, process_step, count(*) AS n, {NULL_COUNT_EXPR} AS missing
    FROM sensor_data JOIN sensors USING (sensor_id) JOIN lots l USING (lot_id) GROUP BY ALL
)
SELECT event_date, s.process_step, s.n AS n_rows, {percent_sql("s.missing", "s.n")} AS null_pct,
       coalesce(sum(p.n), 0)::BIGINT AS prior_rows,
       {percent_sql("sum(p.missing)", "sum(p.n)")} AS prior_null_pct
FROM events JOIN steps s ON s.day = event_date
LEFT JOIN steps p ON p.process_step = s.process_step AND s.day - p.day BETWEEN 1 AND 7
GROUP BY ALL ORDER BY event_date, s.process_step
"""

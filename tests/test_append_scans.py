"""Tests that appends scan few existing readings and validate new readings in a single pass."""

from __future__ import annotations

import pytest
from lotwise.jobs import loading
from lotwise.schema import READINGS, WIDE_LINES
from lotwise.sources.warehouse import FILE_COUNT_THRESHOLD
from tests.regular import EARLY
from tests.support import make_df, scanned_rows


def test_load_scans_readings_once(spark, warehouse, small_tasks):
    n_lots, n_sensors = 50, 400
    lines = [
        f"Time{',x' * n_sensors},Pass/Fail",
        *[f"{EARLY}{',1' * n_sensors},-1"] * n_lots,
    ]
    with scanned_rows(spark) as counts:
        report = loading.load_lines(
            warehouse,
            make_df(spark, WIDE_LINES, [("a", *line) for line in enumerate(lines)]),
        )
    assert report.rows_added[READINGS.name] == n_lots * n_sensors
    assert n_lots * n_sensors <= sum(counts) < 1.5 * n_lots * n_sensors


def test_last_id_avoids_full_scan(spark, warehouse):
    draft = warehouse.draft()
    ids = spark.range(10_000, numPartitions=FILE_COUNT_THRESHOLD)
    draft.append(
        READINGS,
        ids.selectExpr(
            "id", "id lot_id", "1 sensor_id", "0.5 value", f"'{EARLY}' measure_time"
        ),
    )
    with scanned_rows(spark) as counts:
        assert draft.last_id(READINGS) == 9_999
    assert sum(counts) < 5_000


@pytest.mark.parametrize(
    ("ids", "largest"),
    [
        ("-1 - id", -1),
        ("id % 7", 6),
        ("if(id < 50, id, NULL)", 49),
        ("bigint(NULL)", 0),
    ],
)
def test_last_id_handles_descending_duplicate_and_null_ids(
    spark, warehouse, ids, largest
):
    draft = warehouse.draft()
    df = spark.range(100, numPartitions=FILE_COUNT_THRESHOLD)
    draft.append(
        READINGS,
        df.selectExpr(
            f"{ids} AS id", *(f"NULL AS {name}" for name in READINGS.columns[1:])
        ),
    )
    assert draft.last_id(READINGS) == largest

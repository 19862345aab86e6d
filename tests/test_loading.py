"""Tests for loading synthetic CSV files from disk: ordering, rejection, reruns and export round trips."""

from __future__ import annotations

import gzip
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lotwise import read_model, read_table
from lotwise.jobs import deleting, loading
from lotwise.operators import tracking
from lotwise.schema import LOT_ORIGINS, LOTS, READINGS, SENSORS, WIDE_LINES
from lotwise.sources import exports, wide_csv
from tests.awkward import FILES, VALID_LINE, HEADER, DST_GAP_TIME
from tests.support import (
    assert_same_frames,
    make_df,
    collect_sorted_tuples,
    write_csv_files,
)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, FILES | {"notes.txt": ["not a measurement file"]}
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        scanned = wide_csv.scan_folder(spark, input_dir)
        assert scanned.select("split").distinct().count() > 5
        lines = collect_sorted_tuples(wide_csv.number_lines(scanned))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == sorted(
        (name, i + 1, line)
        for name, text in FILES.items()
        for i, line in enumerate(text)
    )


def test_loads_valid_files_and_reports_invalid_files(spark, warehouse, tmp_path):
    files = {
        "2.csv": [HEADER, "2008-01-01 08:00:00,0,NaN,-1"],
        "10.csv": ["Time,a,b,c,Pass/Fail", "2008-02-01 08:00:00,1e3,,-inf,1.0"],
        "bad.csv": [HEADER, VALID_LINE, "2008-01-01 08:00:00,abc,1,-1"],
    }
    report = loading.load_folder(
        warehouse, write_csv_files(tmp_path / "in", files, line_end="\r\n")
    )
    assert report.rows_added == {"sensors": 3, "lots": 2, "sensor_data": 5}
    assert collect_sorted_tuples(report.kept_out) == [("bad.csv", 2, 1, 3, "cell")]

    sensors, lots, readings = warehouse.model()
    assert collect_sorted_tuples(lots, "lot_id", "lot_code", "is_pass") == [
        (1, "LOT00001", False),
        (2, "LOT00002", True),
    ]
    assert collect_sorted_tuples(readings, "id", "lot_id", "sensor_id", "value") == [
        (1, 1, 1, 1000.0),
        (2, 1, 2, None),
        (3, 1, 3, -math.inf),
        (4, 2, 1, 0.0),
        (5, 2, 2, None),
    ]
    assert all(row.created_at for df in (sensors, lots) for row in df.collect())
    quarantined = collect_sorted_tuples(
        warehouse.read(loading.QUARANTINED_FILES), "line_no", "line", "fault"
    )
    assert quarantined == list(zip((1, 2, 3), files["bad.csv"], (None, None, "cell")))

    with pytest.raises(loading.AlreadyLoadedError):
        loading.load_folder(warehouse, str(tmp_path / "in"))
    assert warehouse.latest_version() == 1


def test_empty_directory_adds_no_rows(warehouse, tmp_path):
    report = loading.load_folder(
        warehouse, write_csv_files(tmp_path / "in", {}), append=True
    )
    assert report.rows_added == {"sensors": 0, "lots": 0, "sensor_data": 0}


def test_loads_gzip_files(warehouse, tmp_path):
    (tmp_path / "lots.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}\n".encode())
    )
    assert loading.load_folder(warehouse, str(tmp_path)).rows_added["lots"] == 1


def test_supports_custom_headers_and_timestamp_format(spark, warehouse):
    text = ["Stamp,a,Result", "19/10/2008 00:30,1,-1", "10/19/2008 00:30,1,-1"]
    lines = [
        (name, i, line)
        for name, end in (("good", 2), ("swapped", 3))
        for i, line in enumerate(text[:end])
    ]
    day_first_format = wide_csv.WideFormat("Stamp", "Result", "dd/MM/yyyy HH:mm")
    report = loading.load_lines(
        warehouse, make_df(spark, WIDE_LINES, lines), file_format=day_first_format
    )
    assert collect_sorted_tuples(warehouse.read(LOTS), "measure_time") == [
        (DST_GAP_TIME,)
    ]
    assert collect_sorted_tuples(report.kept_out, "file_name", "first_fault") == [
        ("swapped", "time")
    ]


def test_delete_cascades_to_lot_origins(spark, warehouse):
    lines = [
        ("a.csv", i, line)
        for i, line in enumerate([HEADER, VALID_LINE, VALID_LINE], start=1)
    ]
    loading.load_lines(warehouse, make_df(spark, WIDE_LINES, lines))
    deleting.cascade_delete(warehouse, spark.sql("SELECT 2L AS lot_id"))
    assert collect_sorted_tuples(warehouse.read(LOT_ORIGINS)) == [(1, "a.csv", 2)]


def test_audit_quarantines_raw_invalid_lines_without_loading(spark, warehouse, awkward):
    audit = loading.audit_files(warehouse, read_table(spark, awkward, WIDE_LINES))
    invalid_lines = warehouse.read(loading.INVALID_LINES)
    assert invalid_lines.count() == audit.agg(F.sum("bad_lines")).first()[0]
    width_errors = collect_sorted_tuples(
        invalid_lines.filter("file_name = 'widths.csv'"), "line_no", "line", "fault"
    )
    assert width_errors == [
        (5, " ", "width"),
        (7, "x,1,-1", "width"),
        (9, VALID_LINE + ",", "width"),
    ]
    assert not warehouse.snapshot().has(SENSORS)


def test_full_size_file_loads_all_readings_and_balances_sensors_across_steps(
    spark, warehouse, tmp_path
):
    line = "2008-07-19 11:55:00," + "3.25," * 589 + ",-1"
    input_dir = write_csv_files(
        tmp_path / "in",
        {"fab.csv": ["Time," + "s," * 590 + "Pass/Fail"] + [line] * 1567},
    )
    report = loading.load_folder(warehouse, input_dir)
    assert report.rows_added == {
        "sensors": 590,
        "lots": 1567,
        "sensor_data": 1567 * 590,
    }
    model = warehouse.model()
    assert [
        row.sensor_count
        for row in tracking.count_sensors_per_step(model.sensors).collect()
    ] == [50] * 2 + [49] * 10
    assert tracking.lot_readings(model, "LOT00001", "Photolithography").count() == 50


def test_export_round_trip_preserves_values(spark, warehouse, awkward, tmp_path):
    def get_non_null_readings(model):
        truncated_time = F.substring(F.col("measure_time").cast("string"), 1, 19).alias(
            "time"
        )
        readings = model.readings.dropna().join(
            model.lots.select("lot_id", "pass_fail"), "lot_id"
        )
        return readings.select(
            "sensor_id", truncated_time, "pass_fail", F.col("value").cast("string")
        )

    original = read_model(spark, awkward)
    exports.export_wide(original, str(tmp_path / "wide"))
    report = loading.load_folder(warehouse, str(tmp_path / "wide"))
    assert (
        report.kept_out.isEmpty() and report.rows_added["lots"] == original.lots.count()
    )
    assert_same_frames(
        get_non_null_readings(warehouse.model()), get_non_null_readings(original)
    )


def test_every_input_file_is_loaded_or_reported(warehouse, tmp_path):
    well_formed = (
        "a.csv",
        "_b.csv",
        "c.Csv",
        "d +%20.csv",
        "day=1/lots.csv",
        "day=2/lots.csv",
        "day=2/.e.csv",
        "f.txt",
    )
    files = dict.fromkeys(well_formed, [HEADER, VALID_LINE]) | {
        "g.csv": [],
        "_SUCCESS": [],
    }
    input_dir = write_csv_files(tmp_path / "in [1] é", files)
    ignored = [
        ("_b.csv", "hidden"),
        ("day=2/.e.csv", "hidden"),
        ("f.txt", "not_csv"),
        ("g.csv", "empty"),
    ]
    loaded = ["a.csv", "c.Csv", "d +%20.csv", "day=1/lots.csv", "day=2/lots.csv"]
    assert (
        collect_sorted_tuples(
            loading.load_folder(warehouse, input_dir).kept_out,
            "file_name",
            "first_fault",
        )
        == ignored
    )
    assert collect_sorted_tuples(
        warehouse.read(LOT_ORIGINS), "lot_id", "file_name"
    ) == list(enumerate(loaded, start=1))

    rerun = loading.load_folder(warehouse, input_dir, append=True)
    assert rerun.rows_added == {"sensors": 0, "lots": 0, "sensor_data": 0}
    already_loaded = [(name, "loaded_before") for name in loaded]
    assert collect_sorted_tuples(rerun.kept_out, "file_name", "first_fault") == sorted(
        ignored + already_loaded
    )

    next_day_dir = write_csv_files(
        tmp_path / "tue", {"a.csv": [HEADER, "2008-03-02 10:00:00,3,4,1"]}
    )
    assert (
        loading.load_folder(warehouse, next_day_dir, append=True).rows_added["lots"]
        == 1
    )


def test_standard_csv_supports_quoted_fields_and_any_column_order(warehouse, tmp_path):
    files = {
        "a.csv": [
            '\ufeff"Pass/Fail","flow, ""inlet""",Time,heat',
            '1,"2.5","2008-03-01 10:00:00",""',
            "",
        ],
        "comma.csv": [HEADER, '2008-03-01 10:00:00,"1,5",2,-1'],
        "short.csv": [HEADER, '""'],
        "twice.csv": ["Time,Time,a,Pass/Fail"],
    }
    input_dir = write_csv_files(tmp_path / "in", files, line_end="\r\n")
    assert loading.load_folder(warehouse, input_dir).rows_added["lots"] == 0

    report = loading.load_folder(
        warehouse,
        input_dir,
        file_format=wide_csv.WideFormat(ordinary=True),
        replace=True,
    )
    expected_errors = [
        ("comma.csv", "cell"),
        ("short.csv", "width"),
        ("twice.csv", "header"),
    ]
    assert (
        collect_sorted_tuples(report.kept_out, "file_name", "first_fault")
        == expected_errors
    )
    assert collect_sorted_tuples(warehouse.read(READINGS), "sensor_id", "value") == [
        (1, 2.5),
        (2, None),
    ]
    assert collect_sorted_tuples(warehouse.read(LOTS), "measure_time", "pass_fail") == [
        (datetime(2008, 3, 1, 10), 1)
    ]
    assert (files["comma.csv"][1],) in collect_sorted_tuples(
        warehouse.read(loading.QUARANTINED_FILES), "line"
    )

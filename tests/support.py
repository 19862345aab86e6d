"""Helpers for building small test tables and comparing query results with reference SQL."""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotwise.schema import (
    DELETE_REQUESTS,
    FEED_TABLES,
    MODEL_TABLES,
    SENSOR_LIMITS,
    WIDE_LINES,
    Table,
)

ALL_TABLES = (*MODEL_TABLES, *FEED_TABLES, WIDE_LINES, DELETE_REQUESTS, SENSOR_LIMITS)

LISTENER_WAIT_MS = 300_000

ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_folder(size: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def make_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of the non-derived columns, filling omitted trailing values with null."""
    schema = pa.schema(
        [
            (field.name, ARROW_TYPES[field.type])
            for field in table.fields
            if not field.derived
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return table.conform(
        spark.createDataFrame(make_arrow_table(table, rows), table.read_schema)
    )


def write_data_dir(data_dir: Path, tables: dict[Table, Iterable[Sequence]]) -> str:
    """Write every table as Parquet and return the directory. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def write_csv_files(
    output_dir: Path, files: dict[str, list[str]], line_end: str = "\n"
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(output_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False, slack: float = 1e-9
) -> None:
    """Assert equal column names, types and rows. Doubles use absolute tolerance ``slack`` and relative 1e-9."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                slack,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_idx, 1).to_pylist()
                == expected.slice(mismatch_idx, 1).to_pylist()
            )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches DuckDB's output for ``sql``.

    Row order is checked only if the SQL ends with ORDER BY. Queries that round to four decimal places get a
    wider tolerance because the engines may round in opposite directions.
    """
    is_ordered = re.search(r"ORDER BY [^()]*\Z", sql) is not None
    slack = 1.01e-4 if ", 4)" in sql else 1e-7
    assert_same_rows(result.toArrow(), query_duckdb(data_dir, sql), is_ordered, slack)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_rows(actual.toArrow(), expected.toArrow())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def event_log(spark: SparkSession) -> Iterator[list[bytes]]:
    """Capture Spark events, including all plans and tasks, as JSON lines. The yielded list is filled on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(LISTENER_WAIT_MS)
        sc.addSparkListener(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty(LISTENER_WAIT_MS)
            sc.removeSparkListener(listener)
            listener.stop()
        events += (Path(log_dir) / "log").read_bytes().splitlines()


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Count the rows each stage reads from files. The yielded list is filled on exit."""
    counts, by_stage = [], Counter()
    with event_log(spark) as events:
        yield counts
    for event in map(json.loads, events):
        if "Task Metrics" in event:
            by_stage[event["Stage ID"]] += event["Task Metrics"]["Input Metrics"][
                "Records Read"
            ]
    counts += by_stage.values()


def get_task_metrics(events: list[bytes], category: str, name: str) -> list[int]:
    """Return the named metric for each task in an ``event_log``."""
    return [
        event["Task Metrics"][category][name]
        for event in map(json.loads, events)
        if "Task Metrics" in event
    ]


def get_shuffle_records_read(events: list[bytes]) -> list[int]:
    """Return the number of shuffle records read by each task in an ``event_log``."""
    return get_task_metrics(events, "Shuffle Read Metrics", "Total Records Read")

"""CSV exports: small human-readable reports and wide-format files for the loader."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions.values import passed
from lotwise.model import Model
from lotwise.plans.joins import lookup
from lotwise.schema import SENSORS
from lotwise.sources.filesystem import Folder, escape_glob
from lotwise.sources.wide_csv import LABEL_HEADER, TIME_HEADER, extract_sensor_cells

log = logging.getLogger(__name__)

_TIMESTAMP_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_CSV_TEXT_OPTIONS = {
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class WideExportResult(NamedTuple):
    """Counts of timestamps truncated to whole seconds and of sensor codes with escaped commas or line breaks."""

    times_cut: int
    codes_changed: int


def _safe_file_name(report_name: str) -> str:
    """Return a CSV file name, percent-encoded to prevent path traversal and keep Spark from treating it as hidden."""
    return re.sub(
        r"\A[_.]",
        lambda match: f"%{ord(match[0]):02X}",
        f"{quote(report_name, safe='')}.csv",
    )


def export_report(
    report_df: DataFrame, out_dir: str, name: str, replace: bool = False
) -> str:
    """Write a report as the CSV file ``<name>.csv`` with a header, and return its path.

    Row order is preserved and nulls become empty fields. The write is atomic and overwrites an existing file only
    if ``replace`` is set. A single task writes the file, so use this for small results, such as those bounded by
    the number of dates or sensors.
    """
    folder = Folder(report_df.sparkSession, str(out_dir))
    with folder.temporary_child(".pending") as staging_dir:
        report_df.coalesce(1).write.csv(
            f"{staging_dir}/rows", header=True, escape='"', **_CSV_TEXT_OPTIONS
        )
        folder.move_in(
            f"{escape_glob(staging_dir)}/rows/part-*", _safe_file_name(name), replace
        )
    return f"{out_dir}/{_safe_file_name(name)}"


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read an exported report as string columns with a 1-based ``line_no``. Empty fields become null."""
    path = escape_glob(f"{out_dir}/{_safe_file_name(name)}")
    df = spark.read.csv(path, header=True, escape='"', multiLine=True, lineSep="\n")
    # A multiLine CSV is not splittable, so a single task numbers the rows in order.
    return df.withColumn("line_no", F.monotonically_increasing_id() + 1)


def _escape_header_field(code: str) -> str:
    return re.sub("[,\r\n]", lambda match: quote(match.group()), code)


def _with_column_numbers(sensors_df: DataFrame) -> DataFrame:
    return sensors_df.withColumn(
        "column_no", F.row_number().over(Window.orderBy("sensor_id"))
    )


def _format_wide_line(n_columns: int) -> Column:
    """Build a lot's CSV line from its sorted non-empty ``cells``, padding the gaps with commas."""

    def get_column_no(index: Column) -> Column:
        return F.coalesce(F.get("cells", index)["column_no"], F.lit(0))

    def with_leading_commas(cell: Column, index: Column) -> Column:
        commas = F.repeat(F.lit(","), cell["column_no"] - get_column_no(index - 1))
        return F.concat(
            commas,
            F.replace(cell["value"].cast("string"), F.lit("Infinity"), F.lit("inf")),
        )

    return F.concat_ws(
        "",
        F.substring(F.col("measure_time").cast("string"), 1, _TIMESTAMP_SECONDS_LENGTH),
        F.transform("cells", with_leading_commas),
        F.repeat(F.lit(","), n_columns + 1 - get_column_no(F.array_size("cells") - 1)),
        F.col("pass_fail").cast("string"),
    )


def export_wide(model: Model, path: str) -> WideExportResult:
    """Write CSV files, each with a header, with one line per lot and one column per sensor in sensor ID order.

    Lines are built as strings, so the cost scales with the number of readings rather than lots times
    sensors. The format has no quoting, so commas and line breaks in sensor codes are percent-encoded.
    Timestamps are truncated to whole seconds.
    """
    sensor_table = (
        _with_column_numbers(model.sensors)
        .orderBy("column_no")
        .select("sensor_id", "sensor_code", "column_no")
        .toArrow()
    )
    columns_df = model.sensors.sparkSession.createDataFrame(sensor_table)
    codes = sensor_table["sensor_code"].to_pylist()
    values_df = model.readings.filter(F.isnotnull("value")).select(
        "lot_id", "sensor_id", "value"
    )
    cells_df = (
        lookup(values_df, columns_df.select("sensor_id", "column_no"), "sensor_id")
        .groupBy("lot_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("column_no", "value"))).alias("cells")
        )
    )
    header = ",".join([TIME_HEADER, *map(_escape_header_field, codes), LABEL_HEADER])
    lines_df = model.lots.join(cells_df, "lot_id", "left").select(
        _format_wide_line(len(codes)).alias(header)
    )
    # Use a separator longer than any sensor code so the writer never quotes the single column or its header.
    separator = "|" * (SENSORS.max_lengths["sensor_code"] + 1)
    lines_df.write.csv(
        str(path), header=True, sep=separator, escapeQuotes=False, **_CSV_TEXT_OPTIONS
    )

    n_truncated = model.lots.filter(
        F.length(F.col("measure_time").cast("string")) > _TIMESTAMP_SECONDS_LENGTH
    ).count()
    result = WideExportResult(
        n_truncated, sum(_escape_header_field(code) != code for code in codes)
    )
    log.info("exported to %s, cutting %d times and changing %d codes", path, *result)
    return result


def _explode_non_empty_cells(lines_df: DataFrame) -> DataFrame:
    """Return ``column_no``, ``value`` and the line's ``pass_fail`` for every non-empty cell.

    To profile an export in a single pass, also emit marker rows with null values: one per lot for column 0, and one
    per sensor column in each header.

    Exports are very sparse, so instead of splitting lines, this finds non-empty fields as runs of
    non-comma bytes. A field's column number is the number of commas before it on its line.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data_lines = batch["line"].drop_null().cast(pa.large_binary())
            header_column_nos = [
                np.arange(1, width + 1)
                for width in batch["header_width"].drop_null().to_pylist()
            ]
            marker_column_nos = np.concatenate(
                [np.zeros(len(data_lines), np.int64), *header_column_nos]
            )
            nulls = pa.nulls(len(marker_column_nos), pa.float64())
            yield pa.record_batch(
                {"column_no": marker_column_nos, "value": nulls, "pass_fail": nulls}
            )
            if not len(data_lines):
                continue

            line_offsets = np.frombuffer(
                data_lines.buffers()[1],
                np.int64,
                len(data_lines) + 1,
                8 * data_lines.offset,
            )
            raw_bytes = np.frombuffer(data_lines.buffers()[2], np.uint8)[
                line_offsets[0] : line_offsets[-1]
            ]
            in_field = raw_bytes != ord(",")
            starts, ends = (
                np.flatnonzero(np.diff(in_field, prepend=False)).reshape(-1, 2).T
            )
            offsets = np.append(0, np.cumsum(ends - starts))
            fields = pa.LargeStringArray.from_buffers(
                len(starts), *map(pa.py_buffer, (offsets, raw_bytes[in_field]))
            )

            line_bounds = np.searchsorted(starts, line_offsets - line_offsets[0])
            time_indices = line_bounds[:-1]
            label_indices = line_bounds[1:] - 1
            cell_indices = np.delete(
                np.arange(len(fields)), np.append(time_indices, label_indices)
            )
            line_indices = np.searchsorted(time_indices, cell_indices) - 1
            commas_before = starts - offsets[:-1]
            yield pa.record_batch(
                {
                    "column_no": commas_before[cell_indices]
                    - commas_before[time_indices[line_indices]],
                    "value": fields.take(cell_indices).cast(pa.float64()),
                    "pass_fail": fields.take(label_indices)
                    .cast(pa.float64())
                    .take(line_indices),
                }
            )

    is_header = F.col("line").startswith(f"{TIME_HEADER},")
    is_header_with_sensors = is_header & (
        F.col("line") != f"{TIME_HEADER},{LABEL_HEADER}"
    )
    binary_lines_df = lines_df.select(
        F.when(~is_header, F.concat("line", F.lit(",")).cast("binary")).alias("line"),
        F.when(is_header_with_sensors, F.size(extract_sensor_cells())).alias(
            "header_width"
        ),
    )
    return binary_lines_df.mapInArrow(
        parse_batches, "column_no bigint, value double, pass_fail double"
    )


def profile_wide(sensors_df: DataFrame, path: str) -> DataFrame:
    """Profile a wide export, returning non-empty and empty cell counts and min/max values per sensor column."""
    lines_df = sensors_df.sparkSession.read.text(escape_glob(str(path))).toDF("line")
    profiles_df = (
        _explode_non_empty_cells(lines_df)
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.count_if(~passed()).alias("n_fail_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    n_lots = F.sum(F.when(F.col("column_no") == 0, F.col("n_rows")).otherwise(0)).over(
        Window.partitionBy()
    )
    in_header = F.col("n_rows") > F.col("n_values")
    return (
        profiles_df.withColumn("n_empty", n_lots - F.col("n_values"))
        .filter(in_header)
        .join(_with_column_numbers(sensors_df), "column_no")
        .select(
            "sensor_code",
            "column_no",
            "n_values",
            "n_empty",
            "n_fail_values",
            "min_value",
            "max_value",
        )
    )

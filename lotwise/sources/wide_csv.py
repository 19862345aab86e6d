"""Read and validate wide measurement CSVs: a header, then one line per lot with its time, sensor cells and verdict.

Every comma is a delimiter, with no quoting or trimming. Column counts vary between files and a lot is
identified only by its position, so files are read as a table of lines: ``file_name``, ``line_no``, ``line``.
``file_name`` is relative to the input directory. Large files are split across tasks like any other text input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lotwise.functions.dates import parse_fab_time
from lotwise.plans.joins import broadcast_if_small, lookup
from lotwise.plans.ordering import with_running_totals, with_slices
from lotwise.plans.scratch import checkpoint
from lotwise.sources.filesystem import Folder, escape_glob, list_files

# File format: the fixed header names and the valid values for timestamps, verdicts and sensor cells.
TIME_HEADER = "Time"
LABEL_HEADER = "Pass/Fail"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LABEL_TOKENS = ("-1", "1", "-1.0", "1.0")
MISSING_TOKENS = ("", "NaN", "NA", "N/A", "null")
INFINITE_TOKENS = ("inf", "-inf")
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

FILE_PATTERN = "*.[cC][sS][vV]{,.gz}"
FILE_EXTENSION_PATTERN = r"\.(?i:csv)(\.gz)?\z"
LINE_ORDER_COLUMNS = ("file_name", "line_no")

# Matches an invalid sensor cell between two commas, with one search per line and no backtracking.
_INVALID_CELL_PATTERN = (
    rf",(?!(?:{'|'.join((NUMBER_PATTERN, *MISSING_TOKENS, *INFINITE_TOKENS))}),)[^,]*+,"
)

# Matches one quoted or unquoted CSV field and its trailing comma.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


@dataclass(frozen=True)
class WideFormat:
    """Tool-specific format options: the time and verdict header names and a Spark datetime pattern.

    The pattern is never inferred, since that could silently swap days and months. When ``ordinary`` is
    set, fields may be quoted, and the time and verdict columns are resolved by name in any position.
    """

    time_header: str = TIME_HEADER
    label_header: str = LABEL_HEADER
    time_format: str | None = None
    ordinary: bool = False

    def time_of(self, field: Column) -> Column:
        if self.time_format:
            return parse_fab_time(field, self.time_format)
        return F.when(field.rlike(TIME_PATTERN), field.try_cast("timestamp_ntz"))


STANDARD_FORMAT = WideFormat()


def relative_file_path(folder: Folder, uri: Column | str) -> Column:
    """Convert Spark's percent-encoded file URI to a path relative to ``folder``."""
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
    )
    return F.substr(path, F.lit(len(folder.inner_path.rstrip("/")) + 2))


def _read_lines_with_metadata(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    text = reader.text(
        escape_glob(folder.path), pathGlobFilter=FILE_PATTERN, recursiveFileLookup=True
    )
    return text.select(
        relative_file_path(folder, "_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files in ``folder`` as raw lines for ``number_lines``."""
    return _read_lines_with_metadata(spark.read, Folder(spark, str(folder)))


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same lines as ``scan_folder``. Files must be complete on arrival, so move them in atomically."""
    # By default, Spark ignores files that are more than a week older than the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _read_lines_with_metadata(reader, Folder(spark, str(folder)))


def unread_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``reason`` for each entry from which ``scan_folder`` reads no lines.

    The reason is ``hidden`` for names starting with _ or a dot, such as partially written files, and otherwise
    ``not_csv`` or ``empty``. Only ``_SUCCESS`` markers are omitted.
    """
    root = Folder(spark, str(folder))
    hidden_names = [
        name for name in root.hidden_entries() if name.rpartition("/")[2] != "_SUCCESS"
    ]
    # Zero-byte files produce no rows in a scan, but still appear in its input files.
    non_empty = list_files(spark, root.path)
    input_files = spark.createDataFrame(
        pa.table({"file": pa.array(non_empty.inputFiles(), pa.string())})
    )
    file_name = relative_file_path(root, "file").alias("file_name")
    reason = F.when(~F.col("file_name").rlike(FILE_EXTENSION_PATTERN), "not_csv").when(
        F.isnull("length"), "empty"
    )
    visible = input_files.select(file_name).join(
        non_empty.select(file_name, "length"), "file_name", "left"
    )
    hidden = spark.createDataFrame(
        pa.table({"file_name": pa.array(hidden_names, pa.string())})
    )
    return (
        visible.select("file_name", reason.alias("reason"))
        .dropna()
        .union(hidden.select("*", F.lit("hidden")))
    )


def number_lines(
    raw_lines: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Assign each line its ``line_no`` within the file without shuffling the text.

    Each task numbers the lines of its split in order, and the line counts of earlier splits give the
    offset. The task-local ids are not stable across reads, so ``materialize`` must persist them.
    """
    lines = materialize(
        raw_lines.withColumn("sequence", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("n_lines"), F.max("sequence").alias("last"))
        .select(
            "file_name", "split", (cumulative_lines - F.col("last")).alias("offset")
        )
    )
    line_no = F.col("sequence") + F.col("offset")
    return lookup(lines, offsets, ["file_name", "split"]).select(
        "file_name", line_no.alias("line_no"), "line"
    )


def _parse_csv_fields() -> Column:
    """Split ``line`` into unquoted fields. Embedded commas, which are never valid in a cell, become semicolons."""

    def unquote_field(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        return F.when(is_quoted, F.replace(inner, F.lit(","), F.lit(";"))).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(_CSV_FIELD_PATTERN)),
        unquote_field,
    )


def normalize_lines(lines: DataFrame, file_format: WideFormat) -> DataFrame:
    """Normalize general CSV lines to the strict format: unquoted, with the time first and the verdict last.

    Invalid lines remain invalid. Newlines inside quoted fields are not supported and cause width errors.
    """
    header_numbers = (
        lines.filter("line != ''")
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
    )

    def unique_index(name: str) -> Column:
        is_unique = F.size(F.array_remove("fields", name)) == F.size("fields") - 1
        return F.when(is_unique, F.array_position("fields", name) - 1).cast("int")

    headers = (
        lines.join(
            broadcast_if_small(header_numbers), list(LINE_ORDER_COLUMNS), "left_semi"
        )
        .withColumn("fields", _parse_csv_fields())
        .select(
            "file_name",
            F.size("fields"),
            unique_index(file_format.time_header),
            unique_index(file_format.label_header),
        )
        .toDF("file_name", "width", "time_at", "label_at")
    )
    time_index = F.col("time_at")
    label_index = F.col("label_at")
    cells = F.filter(
        "fields", lambda _, index: (index != time_index) & (index != label_index)
    )
    matches_header = (
        (F.size("fields") == F.col("width"))
        & time_index.isNotNull()
        & label_index.isNotNull()
    )
    line = (
        F.when(F.col("line") == "", "")
        .when(
            matches_header,
            F.concat_ws(
                ",", F.get("fields", time_index), cells, F.get("fields", label_index)
            ),
        )
        .otherwise(F.array_join(F.array_repeat(F.lit("?"), F.size("fields")), ","))
    )
    parsed = lookup(lines, checkpoint(headers), "file_name", "left").withColumn(
        "fields", _parse_csv_fields()
    )
    return parsed.select(*LINE_ORDER_COLUMNS, line.alias("line"))


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute a 128-bit ``digest`` of each file's lines and line numbers, independent of row processing order."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (0, 1))
    return lines.groupBy("file_name").agg(
        F.format_string("%016x%016x", *hashes).alias("digest")
    )


def extract_line_metadata(
    lines: DataFrame, file_format: WideFormat = STANDARD_FORMAT
) -> DataFrame:
    """Extract the metadata needed to validate and number each line, at about 1% of the line's size."""
    line = F.col("line")
    first = F.substring_index(line, ",", 1)
    last = F.substring_index(line, ",", -1)
    n_cells = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) - 1
    return lines.select(
        *LINE_ORDER_COLUMNS,
        (line == "").alias("is_empty"),
        n_cells.alias("n_cells"),
        ((first == file_format.time_header) & (last == file_format.label_header)).alias(
            "has_header_ends"
        ),
        file_format.time_of(first).alias("measure_time"),
        F.when(last.isin(*LABEL_TOKENS), last.cast("double").cast("smallint")).alias(
            "pass_fail"
        ),
        line.rlike(_INVALID_CELL_PATTERN).alias("has_bad_cell"),
    )


def validate_lines(line_metadata: DataFrame) -> DataFrame:
    """Add ``is_data`` and ``fault``, the line's first validation error: header, width, time, label or cell.

    Empty lines are ignored, unless a file has only empty lines, in which case the first is an invalid header.
    Lines after an invalid header are not validated.
    """
    non_empty_line_no = F.when(~F.col("is_empty"), F.col("line_no"))
    is_header = F.col("has_header_ends") & (F.col("n_cells") > 0)
    headers = line_metadata.groupBy("file_name").agg(
        F.coalesce(F.min(non_empty_line_no), F.min("line_no")).alias("header_no"),
        F.min_by("n_cells", non_empty_line_no).alias("header_cells"),
        F.coalesce(F.min_by(is_header, non_empty_line_no), F.lit(False)).alias(
            "header_ok"
        ),
    )
    is_data = ~F.col("is_empty") & (F.col("line_no") > F.col("header_no"))
    fault = (
        F.when(
            ~F.col("header_ok"),
            F.when(F.col("line_no") == F.col("header_no"), "header"),
        )
        .when(~is_data, None)
        .when(F.col("n_cells") != F.col("header_cells"), "width")
        .when(F.isnull("measure_time"), "time")
        .when(F.isnull("pass_fail"), "label")
        .when(F.col("has_bad_cell"), "cell")
    )
    return lookup(line_metadata, headers, "file_name", "left").select(
        *LINE_ORDER_COLUMNS,
        "n_cells",
        "measure_time",
        "pass_fail",
        is_data.alias("is_data"),
        fault.alias("fault"),
    )


def validate_files(validated_lines: DataFrame) -> DataFrame:
    """Return one row per file with its line counts, first error, and whether it is ``accepted`` for loading."""
    bad_line_no = F.when(F.isnotnull("fault"), F.col("line_no"))
    is_valid = F.count("fault") == 0
    return validated_lines.groupBy("file_name").agg(
        F.count_if("is_data").alias("data_lines"),
        F.count("fault").alias("bad_lines"),
        F.min(bad_line_no).alias("first_bad_line"),
        F.min_by("fault", bad_line_no).alias("first_fault"),
        is_valid.alias("accepted"),
        F.when(is_valid, F.greatest(F.max("n_cells"), F.lit(0))).alias("n_sensors"),
    )


def get_loadable_lines(validated_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the data lines of accepted files, with a sequential ``number`` and ``cells_before`` in file order."""
    accepted_files = files.filter("accepted").select("file_name")
    lines = lookup(
        validated_lines.filter("is_data"), accepted_files, "file_name", "left_semi"
    )
    counts = {"lines": F.lit(1), "cells": F.col("n_cells")}
    return (
        with_running_totals(
            with_slices(lines, LINE_ORDER_COLUMNS, like=validated_lines),
            [],
            LINE_ORDER_COLUMNS,
            counts,
        )
        .withColumn("number", F.col("lines_before") + 1)
        .select(
            *LINE_ORDER_COLUMNS, "number", "cells_before", "measure_time", "pass_fail"
        )
    )


def extract_sensor_cells(line: Column | str = "line") -> Column:
    """Return a line's sensor cells as an array: every field except the first and last."""
    return F.split(F.regexp_extract(line, r"(?s),(.*),", 1), ",")


def parse_cell_value(cell: Column) -> Column:
    """Parse a valid cell as a double. Missing values become null; zero and infinity are preserved."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell.cast("double"))

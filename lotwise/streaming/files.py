"""Ingest wide measurement files as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.jobs.loading import SKIPPED_FILES, load_into_draft
from lotwise.operators.health import count_readings_by_lot
from lotwise.plans.scratch import new_workspace
from lotwise.schema import LOT_ORIGINS, Table
from lotwise.sources import wide_csv
from lotwise.sources.filesystem import Folder, list_files
from lotwise.sources.warehouse import Draft, Snapshot, Warehouse
from lotwise.streaming.runner import start_warehouse_stream

PROCESSED_FILES = Table.of("picked_up_files", file_name="string", modified="timestamp")


def _find_skipped_files(snapshot: Snapshot, csv_folder: str) -> DataFrame:
    """Return the files the stream skips: unreadable files and those ``changed`` after they were processed."""
    spark = snapshot.spark
    file_name = wide_csv.relative_file_path(
        Folder(spark, str(csv_folder)), "file"
    ).alias("file_name")
    current_files = list_files(spark, csv_folder).select(
        file_name, F.col("modified").alias("now")
    )
    changed_files = current_files.join(
        snapshot.read(PROCESSED_FILES), "file_name"
    ).filter("now != modified")
    return wide_csv.unread_files(spark, csv_folder).union(
        changed_files.select("file_name", F.lit("changed"))
    )


def start_file_loader(
    csv_folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int | None = None,
    file_format: wide_csv.WideFormat = wide_csv.STANDARD_FORMAT,
) -> StreamingQuery:
    """Append lots and readings from valid files, add sensors for new columns, and quarantine invalid files.

    Spark never splits a file across micro-batches, so each batch is a regular load with full validation.
    Each path is processed only once, so a corrected file must arrive under a new name. ``SKIPPED_FILES``
    is refreshed at startup and on every batch with the skipped files and the reason for each.
    """

    def load_batch(draft: Draft, raw_lines: DataFrame) -> None:
        def materialize_and_track_files(rows: DataFrame) -> DataFrame:
            materialized = workspace.keep(rows)
            draft.append(
                PROCESSED_FILES,
                materialized.select(*PROCESSED_FILES.columns).distinct(),
            )
            return materialized

        with new_workspace(warehouse.spark) as workspace:
            load_into_draft(
                draft,
                wide_csv.number_lines(raw_lines, materialize_and_track_files),
                file_format,
            )
        draft.replace(SKIPPED_FILES, _find_skipped_files(draft, csv_folder))

    initial_draft = warehouse.draft()
    skipped_files = _find_skipped_files(initial_draft, csv_folder)
    if not skipped_files.exceptAll(initial_draft.read(SKIPPED_FILES)).isEmpty():
        initial_draft.replace(SKIPPED_FILES, skipped_files)
        initial_draft.publish()
    line_stream = wide_csv.stream_folder(warehouse.spark, csv_folder, files_per_batch)
    return start_warehouse_stream(
        "file_loader", line_stream, warehouse, load_batch, interval=interval
    )


def get_loaded_lots(snapshot: Snapshot) -> DataFrame:
    """Return every lot loaded from a file, with its source file, line number and reading counts."""
    _, lots, readings = snapshot.model()
    return (
        count_readings_by_lot(lots, readings)
        .join(snapshot.read(LOT_ORIGINS), "lot_id")
        .select(
            "file_name",
            "line_no",
            "lot_id",
            "measure_time",
            "pass_fail",
            "n_rows",
            "n_nulls",
        )
    )

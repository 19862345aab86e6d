"""Load wide measurement files into a warehouse. Each file is loaded atomically and at most once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.codes import parse_lot_number
from lotwise.functions.values import passed
from lotwise.model import Model
from lotwise.operators import reshaping
from lotwise.operators.audit import (
    IntegrityError,
    Size,
    measure,
    reconcile_counts,
    require_sound,
)
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import broadcast_if_small, lookup
from lotwise.plans.picking import union_all
from lotwise.plans.scratch import Workspace, checkpoint, new_workspace
from lotwise.schema import (
    LOT_ORIGINS,
    LOTS,
    MODEL_TABLES,
    READINGS,
    SENSORS,
    WIDE_LINES,
    Table,
)
from lotwise.sources import wide_csv
from lotwise.sources.warehouse import Draft, Warehouse
from lotwise.sources.wide_csv import STANDARD_FORMAT, WideFormat

log = logging.getLogger(__name__)

ReadingsFilter = Callable[[DataFrame], DataFrame]

FILE_AUDIT = Table.of(
    "file_audit",
    file_name="string",
    data_lines="bigint",
    bad_lines="bigint",
    first_bad_line="bigint",
    first_fault="string",
    accepted="boolean",
    n_sensors="bigint",
)
FILE_LOG = Table(
    "file_log",
    FILE_AUDIT.extended("file_log", digest="string").fields,
    ("file_name", "digest"),
)
SKIPPED_FILES = Table.of("unread_files", file_name="string", reason="string")
INVALID_LINES = WIDE_LINES.extended("faulty_lines", fault="string")
QUARANTINED_FILES = WIDE_LINES.extended("quarantined_files", fault="string")

# Each line unpivots into hundreds of readings, so write tasks are sized by cell count rather than bytes.
MIN_CELLS_PER_TASK = 100_000
MAX_CELLS_PER_TASK = 20_000_000


class AlreadyLoadedError(RuntimeError):
    """Raised when an initial load targets a warehouse that already has tables."""


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: the committed ``version``, the rows added per table, and the files not loaded.

    A file's ``first_fault`` is a line validation error, ``loaded_before``, or a reason from ``wide_csv.unread_files``.
    """

    version: int
    rows_added: dict[str, int]
    kept_out: DataFrame


def _validate_lines(
    lines: DataFrame, workspace: Workspace, file_format: WideFormat
) -> DataFrame:
    return workspace.keep(
        wide_csv.validate_lines(
            workspace.keep(wide_csv.extract_line_metadata(lines, file_format))
        )
    )


def _count_accepted_rows(files: DataFrame) -> dict[str, int]:
    """Return the expected row count for each table, based on the accepted files."""
    n_cells = F.col("data_lines") * F.col("n_sensors")
    totals = files.filter("accepted").agg(
        F.max("n_sensors"), F.sum("data_lines"), F.sum(n_cells)
    )
    return {
        table.name: n_rows or 0 for table, n_rows in zip(MODEL_TABLES, totals.first())
    }


def _union_skipped_files(rejected: DataFrame, skipped: DataFrame) -> DataFrame:
    return rejected.unionByName(
        skipped.toDF("file_name", "first_fault"), allowMissingColumns=True
    )


def _join_line_text(validated: DataFrame, lines: DataFrame) -> DataFrame:
    errors = broadcast_if_small(validated.select(*wide_csv.LINE_ORDER_COLUMNS, "fault"))
    return lines.join(errors, list(wide_csv.LINE_ORDER_COLUMNS))


class BatchLoader:
    """Load one batch of files into a draft. No changes are visible until the draft is committed.

    Validation and numbering use lightweight line metadata. The raw text is reread only to unpivot or
    quarantine it. A file is skipped if one with the same name and content was already accepted.
    A file with a known name but different content is treated as new and loaded in full.

    ``screen`` is called on the new readings before they are written. It may modify values or raise to abort the load.
    """

    def __init__(
        self,
        draft: Draft,
        lines: DataFrame,
        workspace: Workspace,
        file_format: WideFormat = STANDARD_FORMAT,
        screen: ReadingsFilter | None = None,
    ):
        digests = wide_csv.compute_file_digests(lines)
        already_loaded = FILE_LOG.empty(draft.spark).select("file_name")
        if draft.has(FILE_LOG):
            digests = workspace.keep(digests)
            already_loaded = checkpoint(
                draft.find(FILE_LOG, digests).filter("accepted").select("file_name")
            )
            lines = lookup(lines, already_loaded, "file_name", "left_anti")
        self._draft = draft
        self._given_lines = lines
        self._workspace = workspace
        self._screen = screen
        self._lines = (
            workspace.keep(wide_csv.normalize_lines(lines, file_format))
            if file_format.ordinary
            else lines
        )
        self._judged = _validate_lines(self._lines, workspace, file_format)
        self.files = draft.merge(
            FILE_LOG, wide_csv.validate_files(self._judged).join(digests, "file_name")
        )
        rejected = self.files.filter(~F.col("accepted")).drop(
            "accepted", "n_sensors", "digest"
        )
        self.kept_out = _union_skipped_files(
            rejected, already_loaded.select("file_name", F.lit("loaded_before"))
        )

    @cached_property
    def expected(self) -> dict[str, int]:
        return _count_accepted_rows(self.files)

    @cached_property
    def _last_lot(self) -> dict[str, int]:
        """The maximum stored lot id and lot number. The table is scanned only if another job modified it last."""
        snapshot = self._draft.base
        if not self._draft.has(LOTS):
            return {"last_id": 0, "last_number": 0}
        max_exprs = {
            "last_id": F.max("lot_id"),
            "last_number": F.max(parse_lot_number()),
        }
        max_values = snapshot.read(LOTS).agg(
            *(F.zeroifnull(expr).alias(name) for name, expr in max_exprs.items())
        )
        cached = snapshot.recall(LOTS)
        return (
            cached if cached.keys() == max_exprs.keys() else max_values.first().asDict()
        )

    @cached_property
    def _lots(self) -> DataFrame:
        loadable = wide_csv.get_loadable_lines(self._judged, self.files)
        return self._workspace.keep(
            reshaping.build_new_lots(loadable, **self._last_lot)
        )

    @cached_property
    def _sensor_ids(self) -> DataFrame:
        """The mapping from ``position`` to ``sensor_id``. Call ``write_sensors`` first."""
        positions = reshaping.build_default_sensors(self.files).select(
            "position", "sensor_code"
        )
        sensors = positions.join(self._draft.read(SENSORS), "sensor_code")
        return self._workspace.keep(sensors.select("position", "sensor_id"))

    def _readings_size(self) -> Size:
        """Return size stats for the new readings. Lot and reading ids are contiguous, so only scan sensor ids."""
        n_cells = self.expected[READINGS.name]
        n_lots = self.expected[LOTS.name]
        return Size(
            n_cells,
            {
                "id": n_cells,
                "lot_id": n_lots,
                **measure(self._sensor_ids, "sensor_id").spans,
            },
        )

    def write_quarantine(self) -> None:
        """Quarantine all lines of the rejected files, tagging each invalid line with its error."""
        rejected = lookup(
            self._judged,
            self.files.filter("NOT accepted").select("file_name"),
            "file_name",
            "left_semi",
        )
        self._draft.delete(QUARANTINED_FILES, self.files.select("file_name"))
        self._draft.append(
            QUARANTINED_FILES, _join_line_text(rejected, self._given_lines)
        )

    def write_sensors(self) -> DataFrame:
        """Insert a sensor for each position whose code is new. The row count is bounded by the cells per line."""
        new_sensors = reshaping.build_default_sensors(self.files).join(
            self._draft.read(SENSORS), "sensor_code", "anti"
        )
        sensor_id = F.row_number().over(Window.orderBy("position")).cast(
            "bigint"
        ) + self._draft.last_id(SENSORS)
        sensors_with_ids = new_sensors.withColumns(
            {"sensor_id": sensor_id, "created_at": F.localtimestamp()}
        )
        return self._draft.append(SENSORS, sensors_with_ids)

    def write_lots(self) -> DataFrame:
        self._draft.append(LOT_ORIGINS, self._lots)
        lots = self._draft.append(
            LOTS, self._lots.withColumn("created_at", F.localtimestamp())
        )
        self._draft.remember(
            LOTS,
            **{
                name: last + self.expected[LOTS.name]
                for name, last in self._last_lot.items()
            },
        )
        return lots

    def write_readings(self) -> DataFrame:
        """Write readings partitioned by lot range so lot lookups skip other files. Call ``write_sensors`` first."""
        n_cells = self.expected[READINGS.name]
        n_cores = self._draft.spark.sparkContext.defaultParallelism
        n_partitions = max(
            min(n_cores, n_cells // MIN_CELLS_PER_TASK),
            1 + n_cells // MAX_CELLS_PER_TASK,
        )
        partition_id = F.expr(f"int(cells_before div {1 + n_cells // n_partitions})")
        numbered = self._lines.join(
            broadcast_if_small(self._lots), list(wide_csv.LINE_ORDER_COLUMNS)
        )
        lot_lines = numbered.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("lot_id")

        last_id = self._draft.last_id(READINGS)
        readings = reshaping.unpivot_readings(lot_lines, self._sensor_ids, last_id)
        written = self._draft.append(
            READINGS, self._screen(readings) if self._screen else readings
        )
        self._draft.remember(READINGS, last_id=last_id + n_cells)
        return written

    def run(self) -> dict[str, int]:
        """Write all tables, validate the written data, and return the number of rows added to each table."""
        spark = self._draft.spark
        # Readings depend on sensor ids and lot numbers, so compute those first.
        sensors, *_ = run_concurrently(
            spark, self.write_sensors, lambda: self._lots, lambda: self.expected
        )
        lots, readings, n_sensors, _ = run_concurrently(
            spark,
            self.write_lots,
            self.write_readings,
            sensors.count,
            self.write_quarantine,
        )
        counts = require_sound(
            Model(self._draft.read(SENSORS), lots, readings),
            {READINGS: self._readings_size()},
        )
        if any(
            counts[table.name] != self.expected[table.name]
            for table in (LOTS, READINGS)
        ):
            raise IntegrityError(f"wrote {counts}, but the files hold {self.expected}")
        return counts | {SENSORS.name: n_sensors}


def _open_draft(warehouse: Warehouse, append: bool, replace: bool) -> Draft:
    draft = warehouse.draft()
    if append and replace:
        raise ValueError("a load either appends or replaces")
    if replace:
        draft.clear()
    elif not append and draft.has(LOTS):
        raise AlreadyLoadedError(
            f"{warehouse.root} is loaded already; append to it or replace it"
        )
    return draft


def load_into_draft(
    draft: Draft,
    lines: DataFrame,
    file_format: WideFormat = STANDARD_FORMAT,
    screen: ReadingsFilter | None = None,
) -> LoadReport:
    """Load the valid files in ``lines`` into a draft. The caller is responsible for committing it."""
    with new_workspace(draft.spark) as workspace:
        loader = BatchLoader(draft, lines, workspace, file_format, screen)
        rows_added = loader.run()
    log.info(
        "adding %s to version %d of %s", rows_added, draft.version, draft.warehouse.root
    )
    return LoadReport(draft.version, rows_added, loader.kept_out)


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    append: bool = False,
    file_format: WideFormat = STANDARD_FORMAT,
    replace: bool = False,
    screen: ReadingsFilter | None = None,
) -> LoadReport:
    """Load the valid files in ``lines`` and commit sensors, lots and readings atomically.

    An initial load requires an empty warehouse. With ``append``, lot ids and codes continue from the existing ones.
    With ``replace``, the next version contains only this load and ids restart at 1.
    """
    draft = _open_draft(warehouse, append, replace)
    report = load_into_draft(draft, lines, file_format, screen)
    draft.publish()
    return report


def load_folder(
    warehouse: Warehouse,
    csv_folder: str,
    append: bool = False,
    file_format: WideFormat = STANDARD_FORMAT,
    replace: bool = False,
) -> LoadReport:
    """Load a folder recursively, with the semantics of ``load_lines``. Every file is either loaded or reported."""
    spark = warehouse.spark
    draft = _open_draft(warehouse, append, replace)
    with new_workspace(spark) as workspace:
        lines = wide_csv.number_lines(
            wide_csv.scan_folder(spark, csv_folder), workspace.keep
        )
        report = load_into_draft(draft, lines, file_format)
    skipped = draft.replace(SKIPPED_FILES, wide_csv.unread_files(spark, csv_folder))
    draft.publish()
    return LoadReport(
        report.version,
        report.rows_added,
        _union_skipped_files(report.kept_out, skipped),
    )


def audit_files(
    warehouse: Warehouse, lines: DataFrame, file_format: WideFormat = STANDARD_FORMAT
) -> DataFrame:
    """Perform a dry run: commit each file's validation result and raw invalid lines without loading any data."""
    draft = warehouse.draft()
    with new_workspace(warehouse.spark) as workspace:
        validated = _validate_lines(lines, workspace, file_format)
        run_concurrently(
            warehouse.spark,
            lambda: draft.replace(FILE_AUDIT, wide_csv.validate_files(validated)),
            lambda: draft.replace(
                INVALID_LINES,
                _join_line_text(validated.filter(F.isnotnull("fault")), lines),
            ),
        )
    return draft.publish().read(FILE_AUDIT)


class _InjectedFailure(RuntimeError):
    """Simulates an arbitrary failure during a load."""


def _inject_failure(readings: DataFrame) -> DataFrame:
    raise _InjectedFailure


def simulate_recovery(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Demonstrate on an empty warehouse that loads are safe to retry on its underlying storage.

    The first attempt fails with lots written but not readings, the second succeeds, and the third repeats the
    same load. After each attempt, the row counts visible to readers are reconciled with the source files.
    """
    attempts = []
    for screen in (_inject_failure, None, None):
        try:
            load_lines(warehouse, lines, screen=screen)
            outcome = "committed"
        except _InjectedFailure:
            outcome = "rolled_back"
        except AlreadyLoadedError:
            outcome = "refused"
        attempts.append((outcome, warehouse.model()))

    expected = _count_accepted_rows(warehouse.read(FILE_LOG))
    return union_all(
        reconcile_counts(model, expected)
        .withColumns(
            {"attempt": F.lit(attempt).cast("bigint"), "outcome": F.lit(outcome)}
        )
        .select(
            "attempt", "table_name", "outcome", "row_count", "expected_count", "matches"
        )
        for attempt, (outcome, model) in enumerate(attempts, start=1)
    )


def _sizes(stage: str, model: Model) -> DataFrame:
    table_stats = [
        model.sensors.agg(
            F.count("*").alias("n_sensors"), F.max("sensor_id").alias("max_sensor_id")
        ),
        model.lots.agg(
            F.count("*").alias("n_lots"),
            F.count_if(~passed()).alias("fail_lots"),
            F.max("lot_id").alias("max_lot_id"),
        ),
        model.readings.agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.isnull("value")).alias("n_nulls"),
        ),
    ]
    metric_names = (
        "n_sensors",
        "n_lots",
        "n_readings",
        "n_nulls",
        "fail_lots",
        "max_sensor_id",
        "max_lot_id",
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_stats
    )
    return combined.agg(
        F.lit(stage).alias("stage"), *(F.max(name).alias(name) for name in metric_names)
    )


def simulate_reload(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Run three full reloads, injecting a failure into the first, and return table stats before and after each."""
    stages = {"before": warehouse.model()}
    for stage, screen in (
        ("stopped", _inject_failure),
        ("reloaded", None),
        ("repeated", None),
    ):
        with suppress(_InjectedFailure):
            load_lines(warehouse, lines, replace=True, screen=screen)
        stages[stage] = warehouse.model()
    return union_all(_sizes(stage, model) for stage, model in stages.items())

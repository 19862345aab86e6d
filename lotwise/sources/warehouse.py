"""Versioned Parquet tables with atomic multi-table commits.

A job writes new files alongside the existing ones, validates them, and commits by publishing a small
manifest that lists every table's files. Readers use the latest manifest, so a job that fails midway
leaves no visible changes and needs no cleanup. Files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.model import Model
from lotwise.plans.joins import (
    broadcast_if_small,
    build_pushdown_filter,
    prune_scan,
    split_by_bitmap,
    sparse_join,
)
from lotwise.plans.picking import union_all
from lotwise.plans.scratch import checkpoint
from lotwise.schema import MODEL_TABLES, READINGS, Table
from lotwise.sources.filesystem import Folder, file_paths_to_df, list_files
from lotwise.sources.tables import read_parquet, table_path

SMALL_FILE_BYTES = 16 * 1024 * 1024
STREAM_MARKER_PREFIX = "stream:"

# With at least this many files, reading one up front is cheap compared with a full scan.
FILE_COUNT_THRESHOLD = 10

# A key lookup in a sorted table reads about one Parquet page per layer.
SORTED_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "100"}

# Readings account for nearly all warehouse storage, and scattered updates rewrite all of their files.
COMPRESSION = {READINGS: "zstd"}

ScanFilter = Callable[[DataFrame], DataFrame]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _with_layer_column(table: Table) -> Table:
    return table.extended(table.name, layer="int")


def _with_file_path(scan: DataFrame) -> DataFrame:
    return scan.withColumn("file", F.col("_metadata.file_path"))


def _match_files_by_keys(located: DataFrame, keys: DataFrame) -> DataFrame:
    return sparse_join(located, keys, keys.columns, "left_semi").select("file")


def _find_files_with_keys(scan: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Return the files containing any of the keys, using a pruned scan of only the key columns."""
    matches = (
        _match_files_by_keys(
            prune_scan(_with_file_path(scan), keys, keys.columns[0]), keys
        )
        for keys in key_sets
    )
    return union_all(matches).distinct()


def _split_files(uris: Sequence[str], files: DataFrame) -> tuple[list[str], list[str]]:
    """Split ``uris`` into those listed in ``files`` and the rest."""
    listed_paths = {urlparse(row.file).path for row in files.collect()}
    matched, unmatched = [], []
    for uri in uris:
        (matched if urlparse(uri).path in listed_paths else unmatched).append(uri)
    return matched, unmatched


class Snapshot:
    """The tables as of one version; version 0 is the empty warehouse.

    ``marks`` holds metadata that jobs commit along with their changes, such as the last batch applied,
    so that a restarted job knows exactly where to resume.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        paths: dict[str, list[str]],
        marks: dict,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.paths = paths
        self.marks = marks

    def has(self, table: Table) -> bool:
        return bool(self.paths.get(table.name))

    def _top_rows(
        self, table: Table, paths: Sequence[str], scan_filter: ScanFilter | None = None
    ) -> DataFrame:
        """For each key that passes ``scan_filter``, return its rows from the latest given layer containing it."""
        rows = read_parquet(self.spark, _with_layer_column(table), *paths)
        rows = rows if scan_filter is None else scan_filter(rows)
        if len(paths) > 1:
            rank = F.rank().over(
                Window.partitionBy(*table.key).orderBy(F.desc("layer"))
            )
            rows = rows.withColumn("layer", rank).filter("layer = 1")
        return table.conform(rows)

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never written."""
        paths = self.paths.get(table.name, ())
        if not table.layered or len(paths) < 2:
            return read_parquet(self.spark, table, *paths)
        delta_rows = self._top_rows(table, paths[1:])
        delta_keys = broadcast_if_small(delta_rows.select(*table.key).distinct())
        base_rows = read_parquet(self.spark, table, paths[0])
        return delta_rows.unionByName(
            base_rows.join(delta_keys, list(table.key), "left_anti")
        )

    def _around(self, table: Table, keys: DataFrame, sieved: bool) -> DataFrame:
        column = keys.columns[0]
        pushdown_filter = build_pushdown_filter(
            keys, column, is_ordered=column == table.ordered_by
        )

        def prune(rows: DataFrame) -> DataFrame:
            rows = rows.filter(pushdown_filter)
            return split_by_bitmap(rows, keys, column)[0] if sieved else rows

        return (
            self._top_rows(table, self.paths[table.name], prune)
            if table.layered
            else prune(self.read(table))
        )

    def find(
        self, table: Table, keys: DataFrame, candidates: DataFrame | None = None
    ) -> DataFrame:
        """Return the table's rows that match any of the ``keys``.

        A filter on the first key column is pushed down, so a table sorted by it is read only in the relevant ranges.
        Pass a saved result of ``Snapshot.candidates`` for these keys as ``candidates`` to skip the scan entirely.
        """
        if not self.has(table):
            return self.read(table)
        rows = (
            self._around(table, keys, sieved=False)
            if candidates is None
            else candidates
        )
        return sparse_join(rows, keys, keys.columns, "left_semi").select(*table.columns)

    def candidates(
        self, table: Table, keys: DataFrame, column: str, located: bool = False
    ) -> DataFrame:
        """Prefilter the table for a join to ``keys`` on ``column``. Unlike ``find``, this may return false positives.

        ``keys`` is evaluated several times, so checkpoint it first if it is expensive. For the stored rows of an
        unlayered table, set ``located`` to include the source ``file`` column.
        """
        if not self.has(table):
            return self.read(table)
        rows = self._around(table, keys.select(column), sieved=True)
        return _with_file_path(rows) if located else rows

    def files(self, table: Table) -> DataFrame:
        """List the ``file`` and ``length`` of an existing table's files without opening them."""
        return list_files(self.spark, *self.paths[table.name]).select("file", "length")

    def recall(self, table: Table) -> dict:
        """Return the metadata saved by ``Draft.remember``, or an empty dict if the table has changed since."""
        metadata = self.marks.get(f"about:{table.name}", {})
        return (
            metadata["facts"] if metadata.get("newest") == self._newest(table) else {}
        )

    def _newest(self, table: Table) -> str:
        """Return the basename of the table's last path. Every change to the table produces a new, unique one."""
        return self.paths[table.name][-1].rpartition("/")[2] if self.has(table) else ""

    def model(self) -> Model:
        return Model(*map(self.read, MODEL_TABLES))

    def last_id(self, table: Table) -> int:
        """Return the maximum id in use, or 0 if the table is empty."""
        if not self.has(table):
            return 0
        if "last_id" in (stats := self.recall(table)):
            return stats["last_id"]
        rows, max_id = self.read(table), F.max(table.id)
        if (
            not table.layered
            and len(files := rows.inputFiles()) >= FILE_COUNT_THRESHOLD
        ):
            # Any file's max id is a lower bound for data skipping. Ids increase, so the last file's skips the most.
            lower_bound = (
                read_parquet(self.spark, table, unquote(max(files)))
                .agg(max_id)
                .first()[0]
            )
            rows = (
                rows
                if lower_bound is None
                else rows.filter(F.col(table.id) >= lower_bound)
            )
        return rows.agg(max_id).first()[0] or 0


class Draft(Snapshot):
    """The next, uncommitted version. Its changes are visible only to the draft itself.

    ``base`` is the snapshot it started from, and ``grown`` is the set of tables it has added files to.
    Different tables may be modified concurrently from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.warehouse, base.version + 1, dict(base.paths), dict(base.marks)
        )
        self.base = base
        self.grown: set[Table] = set()

    def new_path(self, table: Table) -> str:
        return f"{self.warehouse.root}/{table.name}/{uuid.uuid4().hex}"

    def _write(self, table: Table, rows: DataFrame) -> str:
        path = self.new_path(table)
        rows = table.conform(rows)
        if table.layered:
            rows = rows.withColumn("layer", F.lit(len(self.paths.get(table.name, ()))))
        if table.ordered_by:
            # Checkpoint so that range sampling does not recompute the input. The hash splits hot keys.
            partitioned = checkpoint(rows).repartitionByRange(
                table.ordered_by, F.xxhash64(*table.columns)
            )
            partitioned.sortWithinPartitions(table.ordered_by).write.options(
                **SORTED_PARQUET_OPTIONS
            ).parquet(path)
        else:
            rows.write.parquet(path, compression=COMPRESSION.get(table))
        return path

    def clear(self) -> None:
        """Drop all tables and metadata, except the markers that track committed streaming batches."""
        self.paths = {}
        self.marks = {
            name: value
            for name, value in self.marks.items()
            if name.startswith(STREAM_MARKER_PREFIX)
        }

    def remember(self, table: Table, **facts: object) -> None:
        """Save metadata about the table's current state so that later jobs can avoid a scan."""
        self.marks[f"about:{table.name}"] = {
            "newest": self._newest(table),
            "facts": facts,
        }

    def _add(self, table: Table, path: str) -> DataFrame:
        self.paths[table.name] = [*self.paths.get(table.name, ()), path]
        self.grown.add(table)
        return read_parquet(self.spark, table, path)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return them as written."""
        return self._add(table, self._write(table, rows))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as written."""
        # Clear the paths first so that, in a layered table, the new rows become the base layer.
        self.paths[table.name] = []
        self.paths[table.name] = [self._write(table, rows)]
        return self.read(table)

    def merge(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by the table's key and return them as written."""
        path = self._write(table, rows)
        if not table.layered:
            self.delete(table, read_parquet(self.spark, table, path).select(*table.key))
        return self._add(table, path)

    def exchange(
        self, table: Table, files: DataFrame, write_fn: Callable[[DataFrame], str]
    ) -> None:
        """Replace the given files of an unlayered table with the path that ``write_fn`` writes their rows to.

        ``files`` must be distinct. It is collected, but is no larger than the listing Spark holds to plan a table scan.
        """
        if table.layered:
            raise ValueError(f"{table.name} is layered, and changes only by merges")
        touched, untouched = _split_files(self.read(table).inputFiles(), files)
        if touched:
            output_path = write_fn(
                read_parquet(self.spark, table, *map(unquote, touched))
            )
            self.paths[table.name] = [*map(unquote, untouched), output_path]

    def _rewrite(
        self,
        table: Table,
        files: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.exchange(table, files, lambda rows: self._write(table, transform(rows)))

    def _files_to_update(
        self, table: Table, key_sets: Sequence[DataFrame], candidates: DataFrame | None
    ) -> DataFrame:
        """Like ``_find_files_with_keys``, but avoid scanning files that already have a match in ``candidates``."""
        scan = self.read(table)
        matched, remaining = [], scan.inputFiles()
        for keys in key_sets:
            if candidates is not None and remaining:
                new_matches, remaining = _split_files(
                    remaining, _match_files_by_keys(candidates, keys).distinct()
                )
                matched += new_matches
        if not matched:
            return _find_files_with_keys(scan, *key_sets)
        files = file_paths_to_df(self.spark, matched)
        if remaining:
            files = files.union(
                _find_files_with_keys(
                    read_parquet(self.spark, table, *map(unquote, remaining)), *key_sets
                )
            )
        return files

    def delete(self, table: Table, *key_sets: DataFrame) -> None:
        """Delete the rows that match any key set on all of that set's columns."""
        if not self.has(table):
            return

        def drop_matching_rows(rows: DataFrame) -> DataFrame:
            for keys in key_sets:
                rows = sparse_join(rows, keys, keys.columns, "left_anti")
            return rows

        self._rewrite(
            table,
            _find_files_with_keys(self.read(table), *key_sets),
            drop_matching_rows,
        )

    def update(self, table: Table, changes: DataFrame, on: str) -> None:
        """Update matching rows with the non-key columns of ``changes``, which must be unique on the join key ``on``."""
        self.update_all(table, {on: changes})

    def update_all(
        self,
        table: Table,
        updates: Mapping[str, DataFrame],
        candidates: DataFrame | None = None,
    ) -> None:
        """Apply an ``update`` for each join key in order, rewriting each file at most once.

        ``candidates`` is a saved result of ``Snapshot.candidates`` with ``located=True``. It reduces scanning
        and does not affect the result.
        """
        if not self.has(table) or not updates:
            return

        def apply_updates(rows: DataFrame) -> DataFrame:
            for on, changes in updates.items():
                aliases = {
                    name: f"_new_{name}" for name in changes.columns if name != on
                }
                source = changes.withColumnsRenamed(aliases).withColumn(
                    "_matched", F.lit(True)
                )
                values = {
                    name: F.when(F.col("_matched"), F.col(aliases[name])).otherwise(
                        F.col(name)
                    )
                    for name in aliases
                }
                rows = (
                    sparse_join(rows, source, [on], "left")
                    .withColumns(values)
                    .select(*table.columns)
                )
            return rows

        files = self._files_to_update(
            table, [changes.select(on) for on, changes in updates.items()], candidates
        )
        self._rewrite(table, files, apply_updates)

    def compact(self, table: Table) -> None:
        """Compact accumulated small files or layers without changing the table's contents.

        The base layer is rewritten only once the delta layers reach half its row count.
        """
        if not self.has(table):
            return
        if not table.layered:
            small_files = (
                self.files(table)
                .filter(F.col("length") < SMALL_FILE_BYTES)
                .select("file")
            )
            self._rewrite(
                table,
                small_files,
                lambda rows: rows if table.ordered_by else rows.hint("rebalance"),
            )
            return
        paths = self.paths[table.name]
        n_base_rows, n_delta_rows = (
            read_parquet(self.spark, table, *part).count()
            for part in (paths[:1], paths[1:])
        )
        n_retained_layers = int(2 * n_delta_rows < n_base_rows)
        self.paths[table.name] = paths[:n_retained_layers]
        self.append(table, self._top_rows(table, paths[n_retained_layers:]))

    def publish(self) -> Snapshot:
        """Commit all changes atomically. Raises ``FileExistsError`` if another job committed this version first."""
        # Store internal paths relative to the warehouse root so that the warehouse can be moved or copied.
        root = f"{self.warehouse.root}/"
        paths = {
            name: [path.removeprefix(root) for path in table_paths]
            for name, table_paths in self.paths.items()
        }
        manifest = json.dumps({"paths": paths, "marks": self.marks}, indent=1)
        self.warehouse.manifests.create_text(_manifest_name(self.version), manifest)
        return self.warehouse.snapshot(self.version)


class Warehouse:
    """A directory of versioned tables that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, str(root)).path
        self.manifests = Folder(spark, f"{self.root}/_versions")

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str,
        tables: Sequence[Table] = MODEL_TABLES,
    ) -> Warehouse:
        """Create a warehouse as a shallow clone of a data directory's tables.

        The clone references the source files until a job rewrites them, so its cost does not depend on
        data size. The source directory is never modified.
        """
        warehouse = cls(spark, root)
        source = Folder(spark, str(data_dir)).path
        draft = Draft(warehouse.snapshot(0))
        draft.paths = {table.name: [table_path(source, table)] for table in tables}
        draft.publish()
        return warehouse

    def latest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so an exponential search avoids listing them all."""
        version, step = 0, 1
        while step:
            if self.manifests.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest snapshot by default."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.manifests.read_text(_manifest_name(version)))
        paths = {
            name: [
                path if urlparse(path).scheme else f"{self.root}/{path}"
                for path in table_paths
            ]
            for name, table_paths in manifest["paths"].items()
        }
        return Snapshot(self, version, paths, manifest["marks"])

    def unused_files(self, keep_versions: int = 1) -> DataFrame:
        """List the ``file`` and ``length`` of data files not referenced by the latest ``keep_versions`` versions.

        They are safe to delete while no job is writing. Deletion is left to the owner of the directory.
        """
        latest = self.latest_version()
        snapshots = map(
            self.snapshot, range(max(latest - max(keep_versions, 1), 0) + 1, latest + 1)
        )
        live_paths = {
            path
            for snapshot in snapshots
            for paths in snapshot.paths.values()
            for path in paths
        }
        all_files = list_files(self.spark, self.root).select("file", "length")
        return (
            all_files.join(list_files(self.spark, *live_paths), "file", "left_anti")
            if live_paths
            else all_files
        )

    def draft(self) -> Draft:
        return Draft(self.snapshot())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def model(self) -> Model:
        return self.snapshot().model()

"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark reads ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the files visible to Spark, with their URI (``file``), ``length`` and ``modified`` time."""
    files_df = spark.read.load(
        [escape_glob(str(path)) for path in paths],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.select("_metadata.file_path", "length", "modificationTime").toDF(
        "file", "length", "modified"
    )


def file_paths_to_df(spark: SparkSession, file_paths: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``file`` column from the given paths."""
    return spark.createDataFrame(pa.table({"file": pa.array(file_paths, pa.string())}))


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._to_path = self._hadoop.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(self._to_path(path)).toString()

    @property
    def inner_path(self) -> str:
        """The path without its scheme and host."""
        return self._to_path(self.path).toUri().getPath()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.child(name)))

    def hidden_entries(self) -> list[str]:
        """Recursively list the files and folders that Spark ignores because their names start with ``_`` or ``.``."""
        hidden_paths = []
        level_glob = escape_glob(self.path)
        while len(self._files.globStatus(self._to_path(level_glob)) or ()):
            statuses = (
                self._files.globStatus(self._to_path(f"{level_glob}/[_.]*")) or ()
            )
            hidden_paths += [
                status.getPath().toString().removeprefix(f"{self.path}/")
                for status in statuses
            ]
            level_glob += "/[^_.]*"
        return hidden_paths

    def move_in(self, file_pattern: str, name: str, replace: bool = False) -> None:
        """Atomically rename the single file matching ``file_pattern`` to ``name`` in this folder."""
        if not replace and self.has(name):
            raise FileExistsError(f"{self.child(name)} already exists")
        (source,), target = self._files.globStatus(
            self._to_path(file_pattern)
        ), self._to_path(self.child(name))
        # Use the raw local file system to avoid a checksum sidecar, which cannot be replaced in the same rename.
        fs = (
            self._files.getRawFileSystem()
            if self.path.startswith("file:")
            else self._files
        )
        if self.has(name) and fs.getFileStatus(target).isDirectory():
            raise IsADirectoryError(self.child(name))
        if not fs.rename(source.getPath(), target):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = (
                self._hadoop.Options.Rename.OVERWRITE
                if replace
                else self._hadoop.Options.Rename.NONE
            )
            context = self._hadoop.FileContext.getFileContext(
                target.toUri(), fs.getConf()
            )
            context.rename(source.getPath(), target, options)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a hidden temporary file and renaming it."""
        temp_path = self._to_path(self.child(f".{uuid.uuid4().hex}.pending"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(self.child(name))
        ):
            raise FileExistsError(self.child(name))

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subfolder, yield its path, and delete only that subfolder on exit."""
        temp_dir = self._to_path(self.child(f"{prefix}-{uuid.uuid4().hex}"))
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

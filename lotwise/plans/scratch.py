"""Store intermediate results in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.filesystem import Folder, escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lotwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/lotwise-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Use for results that are read several times."""
    get_checkpoint_dir(rows.sparkSession)
    # toDF assigns new expression ids, which Spark needs to join the result to its own source when AQE is disabled.
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each action's shuffle files as soon as it finishes, for the duration of the block.

    A job with several materialized steps then needs local disk for only its largest step, not all steps combined.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@dataclass(frozen=True)
class Workspace:
    """A per-job directory for intermediate results."""

    spark: SparkSession
    path: str

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back, which also gives Spark their actual size."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def new_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace under the checkpoint directory and delete it on exit."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child(
        "lotwise-work"
    ) as path:
        yield Workspace(spark, path)

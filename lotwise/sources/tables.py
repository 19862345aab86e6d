"""Read tables from a data directory, where each is a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.model import Feeds, Model
from lotwise.schema import FEED_TABLES, MODEL_TABLES, Table
from lotwise.sources.filesystem import escape_glob


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet with the table's declared schema to avoid a schema inference job."""
    if not paths:
        return table.empty(spark)
    # Disable partition discovery for multiple paths, since each may have its own directory structure.
    reader = spark.read.schema(table.read_schema).option(
        "recursiveFileLookup", len(paths) > 1
    )
    return table.conform(reader.parquet(*map(escape_glob, paths)))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from the data directory, including its derived columns."""
    return read_parquet(spark, table, table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_model(spark: SparkSession, data_dir: str) -> Model:
    """Read the sensors, lots and readings tables from the data directory."""
    return Model(*read_tables(spark, data_dir, *MODEL_TABLES))


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(*read_tables(spark, data_dir, *FEED_TABLES))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(table.read_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file as a glob; this one matches either a file or a directory.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{table.name}.parquet}}")

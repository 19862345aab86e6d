"""Expose the model in the Spark SQL catalog as three tables and three views."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.model import Model
from lotwise.plans.picking import union_all
from lotwise.schema import MODEL_TABLES, Table
from lotwise.sources.filesystem import Folder

DEFAULT_NAMESPACE = "lotwise"


class View(NamedTuple):
    name: str
    description: str
    query: str


# ``{prefix}`` is the namespace followed by a dot, or an empty string for temporary views.
VIEWS = (
    View(
        "v_lot_full",
        "Every lot with its verdict as a flag and as a label",
        """
        SELECT lot_id, lot_code, measure_time, pass_fail, pass_fail = -1 AS is_pass,
               if(pass_fail = -1, 'PASS', 'FAIL') AS status_label
        FROM {prefix}lots
        """,
    ),
    View(
        "v_yield_by_day",
        "Lots, passes, failures and yield of every production day",
        """
        SELECT *, total_lots - pass_count AS fail_count,
               double(round(100.0 * pass_count / total_lots, 2)) AS yield_pct
        FROM (
            SELECT date(measure_time) AS measure_date, count(*) AS total_lots,
                   count_if(pass_fail = -1) AS pass_count
            FROM {prefix}lots
            GROUP BY ALL
        )
        ORDER BY measure_date
        """,
    ),
    View(
        "v_sensor_stats",
        "Counts, passing and failing means, and spread of every sensor",
        """
        WITH failing AS (
            SELECT lot_id, true AS failed FROM {prefix}lots WHERE pass_fail <> -1
        ), judged AS (
            SELECT *, if(abs(value) < double('inf'), value, NULL) AS x
            FROM {prefix}sensor_data LEFT JOIN failing USING (lot_id)
        ), profiles AS (
            SELECT sensor_id, count(value) AS n_values, count_if(value IS NULL) AS n_missing,
                   avg(if(failed, NULL, x)) AS passing_mean, avg(if(failed, x, NULL)) AS failing_mean,
                   if(count(x) > 1 AND min(x) = max(x), 0, stddev_samp(x)) AS spread
            FROM judged
            GROUP BY sensor_id
        )
        SELECT sensor_code, process_step,
               coalesce(n_values, 0) AS n_readings, coalesce(n_missing, 0) AS n_nulls,
               round(passing_mean, 4) AS avg_pass, round(failing_mean, 4) AS avg_fail,
               round(spread, 4) AS std_all
        FROM {prefix}sensors LEFT JOIN profiles USING (sensor_id)
        """,
    ),
)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop_catalog_objects(spark: SparkSession, names: list[str]) -> None:
    """Drop the named tables and views. Raise if any is a managed table, since dropping it would delete its data."""
    table_types = {
        name: spark.catalog.getTable(name).tableType
        for name in names
        if spark.catalog.tableExists(name)
    }
    if managed_tables := [
        name for name, table_type in table_types.items() if table_type == "MANAGED"
    ]:
        raise ValueError(
            f"dropping {', '.join(managed_tables)} would delete data; choose another namespace"
        )
    for name, table_type in table_types.items():
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _build_create_table_sql(
    name: str, table: Table, location: str, lot_buckets: int | None
) -> str:
    column_defs = ", ".join(
        f"{field.name} {f'varchar({field.max_length})' if field.max_length else field.type}"
        f" COMMENT {_quote_literal(field.description)}"
        for field in table.fields
    )
    is_bucketed = lot_buckets and "lot_id" in table.columns
    bucket_clause = (
        f"CLUSTERED BY (lot_id) SORTED BY (lot_id) INTO {int(lot_buckets)} BUCKETS"
        if is_bucketed
        else ""
    )
    return (
        f"CREATE TABLE {name} ({column_defs}) USING parquet {bucket_clause}"
        f" COMMENT {_quote_literal(table.description)} LOCATION {_quote_literal(location)}"
    )


def create_model(
    model: Model,
    location: str,
    namespace: str = DEFAULT_NAMESPACE,
    lot_buckets: int | None = None,
) -> None:
    """Drop and recreate the tables and views in ``namespace``, with their descriptions as comments.

    Data is written to a new directory under ``location``; files from earlier runs are retained. If
    ``lot_buckets`` is set, lots and readings are both bucketed by ``lot_id``, so Spark can join them
    and group readings by lot without a shuffle.
    """
    spark = model.lots.sparkSession
    prefix = f"{_quote_identifier(namespace)}."
    root = Folder(spark, str(location))
    run_dir = root.child(uuid.uuid4().hex)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(root.path)}"
    )
    _drop_catalog_objects(
        spark, [prefix + relation.name for relation in (*VIEWS, *MODEL_TABLES)]
    )

    for table, df in model.by_table().items():
        spark.sql(
            _build_create_table_sql(
                prefix + table.name, table, f"{run_dir}/{table.name}", lot_buckets
            )
        )
        if lot_buckets and "lot_id" in table.columns:
            df = df.repartition(lot_buckets, "lot_id")
        table.conform(df).write.insertInto(prefix + table.name)
    for name, description, query in VIEWS:
        spark.sql(
            f"CREATE VIEW {prefix}{name} COMMENT {_quote_literal(description)} AS {query.format(prefix=prefix)}"
        )


def read_catalog_model(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> Model:
    """Read the tables written by ``create_model`` into a ``Model`` for use with any operator."""
    return Model(
        *(
            spark.table(f"{_quote_identifier(namespace)}.{table.name}")
            for table in MODEL_TABLES
        )
    )


def describe_model(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return the relation type, columns and row count of each model table and view in the catalog."""

    def describe_relation(name: str, relation_type: str) -> DataFrame:
        df = spark.table(f"{_quote_identifier(namespace)}.{name}")
        return df.agg(
            F.lit(name).alias("relation_name"),
            F.lit(relation_type).alias("kind"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    table_summaries = [describe_relation(table.name, "table") for table in MODEL_TABLES]
    return union_all(
        table_summaries + [describe_relation(view.name, "view") for view in VIEWS]
    )


def register_model(model: Model) -> None:
    """Register the model's tables and views as session-scoped temporary views, without writing data."""
    for table, df in model.by_table().items():
        table.conform(df).createOrReplaceTempView(table.name)
    for view in VIEWS:
        model.lots.sparkSession.sql(
            view.query.format(prefix="")
        ).createOrReplaceTempView(view.name)


def _to_sql_parameter(value: object) -> object:
    """Convert naive datetimes (fab time) to TIMESTAMP_NTZ so Spark does not apply the system time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return value


def run_sql(
    model: Model, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL against the model's tables and views. ``:name`` parameters are bound, never interpolated."""
    register_model(model)
    sql_args = {
        name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
    }
    return model.lots.sparkSession.sql(sql, args=sql_args)

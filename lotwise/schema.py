"""Table definitions.

Read schemas, integrity checks, catalog tables and database tables are all derived from these, so
each constraint is defined once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

PASS = -1
FAIL = 1
LABELS = (PASS, FAIL)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts code points; ``derived`` is a SQL expression over other columns."""

    name: str
    type: str
    description: str = ""
    required: bool = False
    max_length: int | None = None
    derived: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is the business key used for upserts.

    If ``ordered_by`` is set, the warehouse range-partitions the table by that column. A ``layered`` table uses
    merge-on-read: merges append new layers instead of rewriting existing files.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    description: str = ""
    ordered_by: str | None = None
    layered: bool = False

    @classmethod
    def of(cls, name: str, key: tuple[str, ...] = (), **column_types: str) -> Table:
        """Build a table definition from column names and types, without column constraints."""
        return cls(
            name,
            tuple(
                Field(column, data_type) for column, data_type in column_types.items()
            ),
            key,
        )

    def extended(self, name: str, **column_types: str) -> Table:
        """Return a new table definition with the given columns appended."""
        return Table(
            name, self.fields + Table.of(name, **column_types).fields, self.key
        )

    def in_layers(self) -> Table:
        """Return a merge-on-read copy of this definition, suited to frequent small upserts."""
        return replace(self, ordered_by=self.key[0], layered=True)

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def read_schema(self) -> str:
        """The DDL schema for reading files. Derived columns are recomputed, so files may omit them."""
        return ", ".join(
            f"{field.name} {field.type}" for field in self.fields if not field.derived
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns, in order and cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({field.derived or field.name} AS {field.type}) AS {field.name}"
                for field in self.fields
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in self.fields
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)


SENSORS = Table(
    "sensors",
    (
        Field("sensor_id", "bigint", "Surrogate key", required=True),
        Field(
            "sensor_code",
            "string",
            "Business code, like S001",
            required=True,
            max_length=20,
        ),
        Field("sensor_name", "string", "Display name", required=True, max_length=100),
        Field(
            "process_step",
            "string",
            "Station that holds the sensor",
            required=True,
            max_length=50,
        ),
        Field("unit", "string", "Unit of the readings, if known", max_length=20),
        Field("created_at", "timestamp_ntz", "When the sensor entered the catalogue"),
    ),
    key=("sensor_code",),
    description="The sensor catalogue",
)

LOTS = Table(
    "lots",
    (
        Field("lot_id", "bigint", "Surrogate key, in load order", required=True),
        Field(
            "lot_code",
            "string",
            "Business code, like LOT00001",
            required=True,
            max_length=20,
        ),
        Field(
            "measure_time",
            "timestamp_ntz",
            "When the lot was measured, in fab time",
            required=True,
        ),
        Field(
            "pass_fail",
            "smallint",
            f"Verdict: {PASS} is pass and {FAIL} is fail",
            required=True,
        ),
        Field(
            "is_pass",
            "boolean",
            "True when the lot passed",
            derived=f"pass_fail = {PASS}",
        ),
        Field("created_at", "timestamp_ntz", "When the lot was loaded"),
    ),
    key=("lot_code",),
    description="Batches of wafers, each with one verdict",
)

READINGS = Table(
    "sensor_data",
    (
        Field("id", "bigint", "Surrogate key", required=True),
        Field("lot_id", "bigint", "The lot that was measured", required=True),
        Field("sensor_id", "bigint", "The sensor that was to read it", required=True),
        Field("value", "double", "The reading; null when the sensor missed it"),
        Field(
            "measure_time",
            "timestamp_ntz",
            "Copy of the time of the lot",
            required=True,
        ),
    ),
    key=("lot_id", "sensor_id"),
    description="Readings in long form, at most one row per lot and sensor",
)

MODEL_TABLES = (SENSORS, LOTS, READINGS)


def _build_feed_table(name: str, key: tuple[str, ...], *payload_columns: str) -> Table:
    """Define a message feed whose key and payload fields inherit the target table's constraints."""
    model_fields = {
        field.name: field for table in MODEL_TABLES for field in table.fields
    }
    fields = (model_fields[column] for column in key + payload_columns)
    return Table(
        name,
        (Field("msg_id", "bigint"), *fields, Field("received_at", "timestamp_ntz")),
        key,
    )


SENSOR_FEED = _build_feed_table(
    "sensor_feed", ("sensor_code",), "sensor_name", "process_step", "unit"
)
LOT_FEED = _build_feed_table("lot_feed", ("lot_code",), "measure_time", "pass_fail")
READING_FEED = _build_feed_table(
    "reading_feed", ("lot_code", "sensor_code"), "value", "measure_time"
)
FEED_TABLES = (SENSOR_FEED, LOT_FEED, READING_FEED)

WIDE_LINES = Table.of("wide_lines", file_name="string", line_no="bigint", line="string")

LOT_ORIGINS = Table.of(
    "lot_origins", lot_id="bigint", file_name="string", line_no="bigint"
)

SENSOR_LIMITS = Table.of(
    "sensor_limits",
    sensor_id="bigint",
    lower_spec="double",
    upper_spec="double",
    valid_from="timestamp_ntz",
)

DELETE_REQUESTS = Table.of(
    "delete_requests",
    request_id="bigint",
    lot_id="bigint",
    sensor_id="bigint",
    requested_at="timestamp_ntz",
)

"""DataFrame containers for the three stored tables and their three source feeds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from lotwise.schema import FEED_TABLES, MODEL_TABLES, Table


class Model(NamedTuple):
    """Sensors, lots and their readings.

    Analyses assume the schema constraints hold: keys are unique, and readings reference existing lots and sensors.
    Use ``operators.audit`` to validate tables from untrusted sources.
    """

    sensors: DataFrame
    lots: DataFrame
    readings: DataFrame

    def by_table(self) -> dict[Table, DataFrame]:
        return dict(zip(MODEL_TABLES, self))


class Feeds(NamedTuple):
    """Incoming messages. Rows that share a ``msg_id`` are duplicate deliveries of the same message."""

    sensors: DataFrame
    lots: DataFrame
    readings: DataFrame

    def by_table(self) -> dict[Table, DataFrame]:
        return dict(zip(FEED_TABLES, self))

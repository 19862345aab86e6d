"""Resolve the business keys of incoming readings to surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.values import nan_to_null
from lotwise.plans.joins import lookup

RESOLVED = "ok"


class UnknownCodeError(LookupError):
    """Raised when a reading references an unknown lot or sensor code."""


def resolve_keys(
    feed: DataFrame,
    sensors: DataFrame,
    lots: DataFrame,
    strict: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate reading messages, convert NaN to null, and add ``lot_id``, ``sensor_id`` and ``status``.

    An unknown code gives a null id and the status ``unknown_lot`` or ``unknown_sensor``; with
    ``strict`` it raises ``UnknownCodeError`` instead. Repeatedly measured monitor lots skew ``lot_code``,
    so the joins use ``lookup``. ``like`` is a cheaper DataFrame with the same hot keys, used to detect skew.
    """
    messages = feed.distinct().withColumn("value", nan_to_null())
    for key_map in (
        sensors.select("sensor_code", "sensor_id"),
        lots.select("lot_code", "lot_id"),
    ):
        messages = lookup(
            messages,
            key_map,
            key_map.columns[0],
            "left",
            like=feed if like is None else like,
        )
    status = F.when(F.isnull("lot_id"), "unknown_lot").when(
        F.isnull("sensor_id"), "unknown_sensor"
    )
    resolved = messages.withColumn("status", status.otherwise(RESOLVED))

    if strict and (bad_row := resolved.filter(F.col("status") != RESOLVED).first()):
        raise UnknownCodeError(
            f"message {bad_row.msg_id} is {bad_row.status}: lot {bad_row.lot_code!r}, sensor {bad_row.sensor_code!r}"
        )
    return resolved

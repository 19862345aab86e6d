"""Tests for integrity checks, using deliberately invalid tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from lotwise import read_model
from lotwise.operators import keys
from lotwise.queries.integrity import MODEL_AUDIT_SQL
from lotwise.schema import LOTS, READING_FEED, READINGS, SENSORS
from tests.support import make_df, write_data_dir

MONDAY = datetime(2008, 1, 7)
TUESDAY = datetime(2008, 1, 8)

INVALID_TABLES = {
    SENSORS: [
        (1, "S001", "Gauge", "CVD"),
        (1, "S001", "Gauge", "CVD"),
        (2, "S" * 21, "Gauge", "CVD"),
        (None, None, "Gauge", "CVD"),
        (None, None, "Gauge", "CVD", "u" * 21),
    ],
    LOTS: [
        (1, "LOT1", MONDAY, -1),
        (1, "LOT2", TUESDAY, 0),
        (2, "LOT2", None, None),
        (3, "L" * 21, MONDAY, 1),
        (65, "lot1", MONDAY, 1),
    ],
    READINGS: [
        *[(63, 1, 1, 1.0, MONDAY)] * 3,
        (-1, 2, 1, None, MONDAY),
        (127, 3, 2, 1.0, TUESDAY),
        (5, 9, 9, 1.0, MONDAY),
        (6, 3, 66, 1.0, MONDAY),
        (None, None, 1, 1.0, None),
        (None, None, 1, 1.0, None),
    ],
}


@pytest.fixture
def damaged(tmp_path):
    return write_data_dir(tmp_path, INVALID_TABLES)


def test_strict_key_resolution_raises_on_unknown_code(spark, sample):
    sensors, lots, _ = read_model(spark, sample)
    feed = make_df(
        spark,
        READING_FEED,
        [(1, "LOT00001", "S001", 0.0), (2, "LOT00001", "s001", 0.0)],
    )
    assert (
        keys.resolve_keys(feed.filter("msg_id = 1"), sensors, lots, strict=True).count()
        == 1
    )
    with pytest.raises(keys.UnknownCodeError, match="message 2 is unknown_sensor"):
        keys.resolve_keys(feed, sensors, lots, strict=True)

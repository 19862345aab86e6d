"""Tests that an upsert too large to broadcast avoids a full shuffle of readings and lots."""

from __future__ import annotations

from lotwise.plans import joins
from lotwise.queries import changes
from lotwise.schema import READING_FEED, READINGS
from tests.regular import LATE, N_LOTS, generate_dense_tables
from tests.support import (
    assert_matches_sql,
    event_log,
    get_shuffle_records_read,
    write_data_dir,
)


def test_upsert_limits_shuffle_to_affected_lots(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LISTED_IDS", 1)
    monkeypatch.setattr(joins, "MAX_LISTED_RANGES", 1)
    tables = generate_dense_tables()
    del tables[READINGS][3]
    tables[READING_FEED] = [
        (lot, f"L{lot}", "S3", -1.0, LATE, LATE) for lot in range(0, N_LOTS + 1, 100)
    ]
    input_dir = write_data_dir(tmp_path, tables)
    with event_log(spark) as events:
        assert_matches_sql(
            changes.upsert_readings(spark, input_dir),
            input_dir,
            changes.MERGED_READINGS_SQL,
        )
    assert sum(get_shuffle_records_read(events)) < N_LOTS

"""Synthetic tables for tests that measure a job's data movement in rows."""

from __future__ import annotations

from datetime import datetime

from lotwise.schema import LOTS, READINGS, SENSORS, Table

N_LOTS, N_SENSORS = 2_000, 10
N_READINGS = N_LOTS * N_SENSORS
EARLY = datetime(2008, 1, 1)
LATE = datetime(2008, 1, 2)


def generate_dense_tables() -> dict[Table, list[tuple]]:
    """Generate tables with one reading per (lot, sensor). Sensor IDs are sparse, and the first sensor is constant."""
    lot_sensor_pairs = (
        (lot, sensor) for lot in range(N_LOTS) for sensor in range(N_SENSORS)
    )
    return {
        SENSORS: [
            (100 * sensor, f"S{sensor}", "name", "step") for sensor in range(N_SENSORS)
        ],
        LOTS: [
            (lot, f"L{lot}", EARLY, 1 if lot % 7 == 0 else -1) for lot in range(N_LOTS)
        ],
        READINGS: [
            (
                reading_id,
                lot,
                100 * sensor,
                float(sensor and reading_id * 7919 % 1801),
                EARLY,
            )
            for reading_id, (lot, sensor) in enumerate(lot_sensor_pairs)
        ],
    }

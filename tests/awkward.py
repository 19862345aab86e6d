"""A small fab dataset that covers the edge cases the schema allows.

All data is synthetic, including the deliberately malformed lines and codes.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta

from lotwise.schema import (
    DELETE_REQUESTS,
    LOT_FEED,
    LOTS,
    READING_FEED,
    READINGS,
    SENSOR_FEED,
    SENSOR_LIMITS,
    SENSORS,
    WIDE_LINES,
    Table,
)

N_LOTS = 1200
FIRST_LOT_ID = 2**40
# This time does not exist in the test session's time zone: DST moved clocks from 00:00 to 01:00.
DST_GAP_TIME = datetime(2008, 10, 19, 0, 30)
NON_BMP_CHAR = "\U0001d538"
ABSENT = "no row"

HEADER = "Time,a,b,Pass/Fail"
VALID_LINE = "2008-03-01 10:00:00,1,2,-1"

FILES = {
    "B.csv": [
        "",
        HEADER,
        "",
        VALID_LINE,
        VALID_LINE,
        "2008-10-19 00:30:00,,NaN,1.0",
        "",
    ],
    "a.csv": [
        "Time,,,,,,,Pass/Fail",
        "2008-02-29 23:59:59,NA,N/A,null,inf,-inf,0,-1.0",
    ],
    "b [1]+é.csv": [
        "Time,x,y,z,w,Pass/Fail",
        "1969-12-31 23:59:59,+4.25,.5,5.,-2.5E-3,1",
    ],
    f"{NON_BMP_CHAR}.csv": [
        "Time,x,Pass/Fail",
        *(f"2009-01-01 00:00:{i % 60:02d},{i},-1" for i in range(150)),
    ],
    "ﬁ.csv": [HEADER, VALID_LINE],
    "only_header.csv": ["Time," + "s," * 30 + "Pass/Fail"],
    "only_blank.csv": ["", ""],
    "no_header.csv": [VALID_LINE, "junk"],
    "no_sensors.csv": ["Time,Pass/Fail", "2008-03-01 10:00:00,-1"],
    "lower_header.csv": ["time," + "s," * 40 + "Pass/Fail"],
    "repeated_header.csv": [HEADER, VALID_LINE, HEADER],
    "widths.csv": [HEADER, VALID_LINE, " ", "x,1,-1", VALID_LINE + ","],
    "times.csv": [
        HEADER,
        *(
            f"{time},junk,2,0"
            for time in (
                "2009-02-29 10:00:00",
                "2008-3-1 10:00:00",
                "2008-03-01T10:00:00",
                "2008-03-01 24:00:00",
                "2008-03-01 23:59:60",
                "2008-03-01 10:00:00 ",
                "0000-01-01 00:00:00",
                "",
            )
        ),
    ],
    "labels.csv": [
        HEADER,
        *(
            f"2008-03-01 10:00:00,junk,2,{label}"
            for label in ("0", "+1", "1.00", "", " 1")
        ),
    ],
    "cells.csv": [
        HEADER,
        VALID_LINE,
        *(
            f"2008-03-01 10:00:00,1,{cell},1"
            for cell in (
                "nan",
                "+inf",
                "Infinity",
                "12.5f",
                "1.2.3",
                " 1",
                "1e",
                ".",
                "0x10",
                "١",
                '"1"',
            )
        ),
    ],
}


def _generate_sensors() -> list[tuple]:
    steps = ("Photolithography", "Etching", "etching", "Etching ", "")
    rows = [
        (
            i,
            f"S{i:03d}",
            f'Gauge "{i}", bay',
            steps[i % 5],
            None if i % 4 else "°C",
            DST_GAP_TIME,
        )
        for i in range(1, 23)
    ]
    return [
        *rows,
        (23, "S1000", NON_BMP_CHAR * 100, "Etching"),
        (30, "S001 ", "Code with a trailing space", "Etching"),
        (2**35, NON_BMP_CHAR * 17 + ',+"', "Never read", "Packaging"),
    ]


def _lots(rng: random.Random) -> list[tuple]:
    """Generate lots with skewed times: a third share one timestamp, and some months have no lots."""
    start_dates = [
        datetime(2008, 6, 25),
        datetime(2008, 7, 28),
        datetime(2008, 12, 26),
        datetime(2009, 4, 25),
    ]
    rows = []
    for i in range(N_LOTS):
        time = rng.choice(start_dates) + timedelta(
            days=rng.randrange(14), microseconds=rng.choice([0, -1, 7])
        )
        time = DST_GAP_TIME if i % 3 == 0 else time
        failed = rng.random() < (0.6 if time.day % 5 == 0 else 0.2)
        load_time = (
            None if i % 50 == 0 else time + timedelta(days=rng.choice([1, 1, 1, 200]))
        )
        lot_number = 1 if i == 0 else 99_500 + i
        rows.append(
            (
                FIRST_LOT_ID + 3 * i,
                f"LOT{lot_number:05d}",
                time,
                1 if failed else -1,
                load_time,
            )
        )
    return [*rows, (7, "MONITOR-9999999", DST_GAP_TIME, -1)]


def _generate_lot_values(rng: random.Random, i: int, failed: bool) -> list:
    """Generate one lot's value for each sensor, ordered by sensor id."""
    x, y = rng.gauss(1.2 * failed, 1), rng.gauss(0, 1)
    correlated_values = [
        x * math.cos(0.33 * step) + y * math.sin(0.33 * step)
        for step in (3, 0, 4, 1, 2)
    ]
    return [
        *(None if rng.random() < 0.15 else value for value in correlated_values),
        None if rng.random() < 0.1 else 7 - 3 * x + rng.gauss(0, 0.01),
        0.1,
        0.0 if i % 2 else -0.0,
        1e6 + rng.gauss(0, 1),
        float(rng.randrange(3)),
        1e9 if i == 5 else 0.3,
        None,
        None if i % 2 else rng.gauss(5, 1),
        None if i % 5 else rng.gauss(5, 1),
        rng.choice([math.inf, -math.inf]) if i % 97 == 0 else rng.gauss(0, 1e-4),
        None if 300 < i < 800 else rng.gauss(i / 100, 1),
        rng.paretovariate(0.9),
        rng.gauss(3, 1) if i % 10 == 0 else ABSENT,
        2.7 if i % 10 == 0 else rng.gauss(0, 1),
        ABSENT if failed else rng.gauss(2, 1),
        4.5 if i == 0 else ABSENT,
        500 + y / 100 if i % 7 == 0 else rng.gauss(0, 1),
        y + rng.gauss(0, 0.1) if i % 7 == 0 else ABSENT,
    ]


def _generate_readings(rng: random.Random, lots: list[tuple]) -> Iterator[tuple]:
    for i, (lot_id, _, time, verdict, *_) in enumerate(lots[: N_LOTS - 10]):
        for sensor_id, value in enumerate(
            _generate_lot_values(rng, i, verdict == 1), start=1
        ):
            if value is not ABSENT:
                yield 2**33 + 100 * i + sensor_id, lot_id, sensor_id, value, time


def _generate_messages(rng: random.Random, payloads: list[tuple]) -> list[tuple]:
    """Generate messages with out-of-order ids, tied arrival times and some duplicate deliveries."""
    ids = rng.sample(range(10**6), len(payloads))
    base_time = datetime(2009, 6, 1)
    rows = [
        (i, *payload, base_time + timedelta(seconds=rng.randrange(9)))
        for i, payload in zip(ids, payloads)
    ]
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 20


def _generate_limits(rng: random.Random) -> list[tuple]:
    """Generate missing, equal and inverted limits, an unknown sensor, duplicates and a revision at the shared lot time."""
    start_times = [
        datetime(2008, 1, 1),
        datetime(2008, 8, 1),
        DST_GAP_TIME,
        datetime(2009, 1, 1),
        datetime(2030, 1, 1),
    ]
    lows = [None, math.nan, -math.inf, -1.0, 0.0, 0.1, 3.0]
    highs = [None, math.inf, 0.0, 0.1, 1.0, 2.0, 6.0]
    rows = [
        (sensor_id, rng.choice(lows), rng.choice(highs), start_time)
        for sensor_id in (*range(1, 22), 30, 404)
        for start_time in rng.sample(start_times, rng.randint(1, 5))
    ]
    return rows + rows[::4]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)
    sensors, lots = _generate_sensors(), _lots(rng)
    edge_case_codes = [
        None,
        "",
        " ",
        "x' OR '1'='1",
        NON_BMP_CHAR * 20,
        NON_BMP_CHAR * 21,
    ]
    lot_codes = (
        [lot[1] for lot in lots[:30] + lots[-12:]]
        + [f"NEW{i}" for i in range(60)]
        + edge_case_codes
    )
    sensor_codes = [sensor[1] for sensor in sensors] + [
        "s001",
        "S900",
        "S901",
        *edge_case_codes,
    ]
    gap_offsets = [timedelta(minutes=minutes) for minutes in (-61, -30, 0, 30)] + [
        timedelta(hours=1, microseconds=1)
    ]
    day_offsets = [timedelta(days=day) for day in range(1, 9)]
    times = [
        None,
        lots[1][2],
        *(DST_GAP_TIME + offset for offset in gap_offsets + day_offsets),
    ]
    choice = rng.choice

    sensor_feed = [
        (
            choice(sensor_codes[8:]),
            choice(["A", "", None, "n" * 101]),
            choice(["CVD", "s" * 50, "s" * 51]),
            choice(edge_case_codes),
        )
        for _ in range(120)
    ]
    lot_feed = [
        (choice(lot_codes), choice(times), choice([-1, -1, -1, 1, 1, 0, None]))
        for _ in range(500)
    ]
    reading_feed = [
        (
            choice(["LOT00001", choice(lot_codes), choice([*lot_codes, "LOST"])]),
            choice([*sensor_codes, "S999"]),
            choice(
                [None, math.nan, math.inf, 0.1, *(rng.gauss(0, 3) for _ in range(4))]
            ),
            choice(times),
        )
        for _ in range(1500)
    ]
    delete_requests = [
        (lots[5][0], None),
        (lots[5][0], None),
        (lots[8][0], 2),
        (None, None),
        (404, 404),
        (None, 30),
    ]
    return {
        SENSORS: sensors,
        LOTS: lots,
        READINGS: list(_generate_readings(rng, lots)),
        SENSOR_FEED: _generate_messages(
            rng, [*sensor_feed, sensors[0][1:5], sensors[3][1:4] + (None,)]
        ),
        LOT_FEED: _generate_messages(rng, [*lot_feed, lots[40][1:4]]),
        READING_FEED: _generate_messages(rng, reading_feed),
        WIDE_LINES: [
            (name, 2 * i + 1, line)
            for name, lines in FILES.items()
            for i, line in enumerate(lines)
        ][::-1],
        DELETE_REQUESTS: [
            (i, *ids, DST_GAP_TIME) for i, ids in enumerate(delete_requests)
        ]
        * 2,
        SENSOR_LIMITS: _generate_limits(rng),
    }

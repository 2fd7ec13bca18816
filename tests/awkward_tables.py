"""Synthetic test tables with edge cases and deliberately malformed records."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from curbline.schemas import COORDINATES, TRIP_COLUMNS
from tests.support import INF, NAN, SCHEMAS, append_table_file, june_datetime, make_trip

HEADER = ",".join(TRIP_COLUMNS)
REGIONS = [
    ("k3", 0, -73.995, 40.725),
    ("k3", 1, -73.955, 40.79),
    ("k3", 2, -73.79, 40.65),
]

EDGE_CASE_VALUES = {
    "id": ["id7", "ID7", "id7 ", "é", "e\u0301", "Ａ", "\U0001f695", "", "x" * 3000],
    "vendor_id": [None, -1, 2**40],
    "pickup_datetime": [
        None,
        datetime(2016, 3, 13, 2, 30),
        datetime(2016, 11, 6, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2016, 2, 29),
        datetime(2016, 7, 5, 8),
        datetime(2016, 6, 23, 23, 59, 59, 999999),
    ],
    "dropoff_datetime": [None, june_datetime(1)],
    "passenger_count": [None, 0, -1, 9],
    "pickup_longitude": [None, NAN, INF, 0.0, -74.03, -73.75, -74.030001],
    "pickup_latitude": [None, NAN, -INF, 40.63, 40.85, 40.850001],
    "dropoff_longitude": [None, NAN, -74.03, -73.749999],
    "dropoff_latitude": [None, NAN, 40.85, 40.629999],
    "store_and_fwd_flag": [None, "", " n"],
    "trip_duration": [None, 0, -5, 179, 180, 21600, 21601, 2**62],
}
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "NaN",
        " NaN ",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "+7",
        "-0",
        "7.",
        ".5",
    ],
    *[
        "612.5",
        "3000000000",
        "9" * 20,
        "٣",
        "1\t",
        "two",
        "1 2",
        "+",
        '"',
        '""',
        '"a""b"',
    ],
    *[
        '"1,2"',
        '" 5 "',
        '"5"x',
        'a"b',
        ' "a,b"',
        "2016-02-30 00:00:00",
        "2016-06-01 24:00:00",
    ],
    *[
        "2016-06-01",
        "2016-06-01T08:00:00",
        "2016-06-01 08:00:00.1234567",
        "2016-06-01 08:00:60",
    ],
    *[
        "2016-03-13 02:30:00.25",
        "2016-6-1 08:00:00",
        "6/1/2016 8:00",
        "2016-06-01 08 o'clock",
    ],
    *[
        "06/01/2016 08:00",
        "6/31/2016 8:00",
        "6/1/2016 24:00",
        "6/1/16 8:00",
        "6/1/2016 8:5",
    ],
]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    trips = [_random_trip(rng, trip_no) for trip_no in range(900)]
    trips += [
        _random_trip(rng, rng.randrange(900)) | {column: value}
        for column, values in EDGE_CASE_VALUES.items()
        for value in values * 2
    ]
    trips += [
        make_trip(**dict.fromkeys(COORDINATES, value))
        for value in (None, NAN, 0.0, INF)
    ]
    trips += [
        make_trip(dropoff_longitude=-73.99, dropoff_latitude=lat)
        for lat in (40.73, 40.7300001)
    ]
    trips += [make_trip(id="resent")] * (len(trips) // 2)
    rng.shuffle(trips)
    for start in range(3):
        append_table_file(folder, "trips", trips[start::3])

    updates = [
        rng.choice(trips)
        | {"update_id": n, "sent_at": june_datetime(rng.randint(1, 3))}
        | {"id": f"id{rng.randrange(800, 990)}"}
        for n in range(300)
    ]
    append_table_file(
        folder,
        "trip_updates",
        [*updates, make_trip(id="ID7", update_id=-1, sent_at=june_datetime(1))],
    )

    readings = _random_readings(rng)
    append_table_file(
        folder,
        "weather",
        [(-row_no, *reading) for row_no, reading in enumerate(readings)],
    )
    append_table_file(folder, "weather_lines", _make_weather_lines(readings))
    append_table_file(folder, "trip_lines", _make_trip_lines(trips))
    append_table_file(folder, "landmarks", _random_landmarks(rng))
    fine_centers = [("fine", 100 - 3 * n, *_random_point(rng)) for n in range(20)]
    duplicate_center = ("fine", -4, *fine_centers[0][2:])
    outlier_center = ("fine", 500, -60.0, 30.0)
    append_table_file(
        folder,
        "zone_centers",
        [
            *REGIONS[::-1],
            *fine_centers,
            duplicate_center,
            outlier_center,
            ("one", 9, -74.0, 40.7),
        ],
    )


def write_empty_tables(folder: Path) -> None:
    for table in SCHEMAS:
        append_table_file(folder, table, [])
    append_table_file(folder, "zone_centers", [*REGIONS, ("fine", 1, -74.0, 40.7)])


def _random_point(rng: random.Random) -> tuple[float, float]:
    centers = (
        [(-73.99, 40.73)] * 4
        + [(-73.96, 40.78)] * 3
        + [(-73.87, 40.78), (-73.79, 40.65)]
    )
    lon, lat = rng.choice(centers)
    return rng.gauss(lon, 0.008), rng.gauss(lat, 0.008)


def _random_trip(rng: random.Random, trip_no: int) -> dict:
    start = _random_point(rng)
    end = _random_point(rng)
    pickup_time = june_datetime(1, 0) + timedelta(seconds=rng.randrange(30 * 86400))
    distance_degrees = abs(start[0] - end[0]) + abs(start[1] - end[1])
    duration_seconds = int(200 + 9000 * distance_degrees * rng.uniform(1, 2))
    return make_trip(
        id=f"id{trip_no}",
        vendor_id=rng.randint(1, 2),
        pickup_datetime=pickup_time,
        dropoff_datetime=pickup_time + timedelta(seconds=duration_seconds),
        passenger_count=rng.randint(1, 4),
        trip_duration=duration_seconds,
        **dict(zip(COORDINATES, (*start, *end), strict=True)),
    )


def _random_readings(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choice([None, NAN, INF]) if rng.random() < 0.03 else value

    hours = [f"6/{day}/2016 {hour}:00" for day in range(1, 31) for hour in range(24)]
    hours = rng.sample(hours, 680) + rng.choices(hours, k=80) + ["6/1/2016 12:00"] * 3
    hours += [
        "3/13/2016 2:00",
        "3/13/2016 3:00",
        "11/6/2016 1:00",
        "12/31/1969 23:00",
        None,
        "",
    ]
    hours += ["7/5/2016 8:00", "06/01/2016 12:00", "6/1/2016 12:00 "]
    hours += ["6/1/2016 12:51", "2/30/2016 0:00"]
    return [
        (
            hour,
            maybe_corrupt(rng.uniform(15, 30)),
            maybe_corrupt(rng.uniform(1000, 1020)),
            maybe_corrupt(rng.choice([0.0, 0.0, 0.0, -1.0, 2.5])),
        )
        for hour in hours
    ]


def _random_landmarks(rng: random.Random) -> list[tuple]:
    points = [_random_point(rng) for _ in range(30)] + [(-73.99, 40.73)] * 3
    points += [
        (None, 40.7),
        (-73.9, NAN),
        (INF, 40.7),
        (0.0, 0.0),
        (-73.99 + 360, 40.73),
    ]
    names = [" Pier 1 ", "Café", None]
    return [(n, rng.choice(names), "hotel", *point) for n, point in enumerate(points)]


def _lines_with_edge_case_fields(fields: list[str]) -> list[str]:
    return [
        ",".join([*fields[:position], edge_case, *fields[position + 1 :]])
        for position in range(len(fields))
        for edge_case in EDGE_CASE_FIELDS
    ]


def _to_csv_field(value: object) -> str:
    return "" if value is None else str(value)


def _make_trip_lines(trips: list[dict]) -> list[tuple]:
    valid_fields = [_to_csv_field(value) for value in make_trip().values()]
    line = ",".join(valid_fields)
    malformed_lines = [
        "",
        "   ",
        ",",
        "," * 10,
        line + ",",
        line[:40],
        line + line,
        '"' + 'ab,""' * 5000,
    ]
    files = {
        "a.csv": [
            HEADER,
            *(",".join(map(_to_csv_field, row.values())) for row in trips),
            HEADER,
        ],
        "b.csv": [
            HEADER.upper(),
            HEADER,
            HEADER.upper(),
            *malformed_lines,
            *_lines_with_edge_case_fields(valid_fields),
        ],
        "data_first.csv": [line, line, line.replace("id1", "id2")],
        "header_only.csv": [HEADER],
    }
    lines = [
        (name, *line)
        for name, body in files.items()
        for line in enumerate(body, start=1)
    ]
    return [*lines, ("no_line_one.csv", 5, line), ("no_line_one.csv", 8, HEADER)]


def _make_weather_lines(readings: list[tuple]) -> list[tuple]:
    def format_fields(hour, temperature, pressure, precipitation) -> list[str]:
        values = [
            hour,
            temperature,
            1,
            2,
            3,
            pressure,
            4,
            "N",
            5,
            6,
            precipitation,
            0.25,
            '"Haze, light"',
        ]
        return [_to_csv_field(value) for value in values]

    body = [",".join(format_fields(*reading)) for reading in readings]
    body += ["Stamp,Air", "STAMP,AIR", "", "  ", "6/2/2016 3:00,17"]
    body += _lines_with_edge_case_fields(format_fields("6/9/2016 4:00", 20, 1010, 0))
    return [("station.csv", *line) for line in enumerate(["Stamp,Air", *body], start=3)]

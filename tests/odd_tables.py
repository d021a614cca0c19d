"""Small input tables with a high rate of edge cases. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from punctual.sources.tables import COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

INVALID_TIMES = (
    None,
    "",
    "8:05:00",
    " 08:05:00",
    "08:05:00 ",
    "08:05:00\n",
    "\t08:05:00",
    "08:05",
    "08.05.00",
    "--:--:--",
    "０８:05:00",
    "-8:05:00",
    "0008:0005:0000",
    "00008:05:00",
    "08:05:00:00",
)
NAMES = (
    "Plain",
    "",
    " padded ",
    None,
    'Quote "Q", comma',
    "back\\slash\\",
    "Ünïcödé 🚋",
    "two\nlines",
    "x" * 9000,
)
HOUR_STRINGS = (
    "02:00:00",
    "09:00:00",
    "09:30:15",
    "23:00:00",
    "24:00:00",
    "9:00:00",
    "09:60:00",
    None,
)
CONDITIONS = ("Clear", "Clear ", "clear", "Rain, Gusts", "", "Unknown", "Ⅷ", "😀", None)

# Covers year boundaries, both daylight saving time transitions, and dates equidistant from the 15th.
DATES = tuple(
    dt.date.fromisoformat(text)
    for text in (
        "2022-06-01",
        "2024-12-14",
        "2024-12-31",
        "2025-01-01",
        "2025-01-13",
        "2025-01-17",
        "2025-03-09",
        "2025-07-04",
        "2025-11-02",
        "2025-12-31",
        "2028-02-29",
    )
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as Parquet, filling missing columns with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in COLUMNS[name].items()
            ]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_rows(table_name: str, *rows: tuple) -> list[dict]:
    """Convert tuples in the table's column order to row dicts for ``write_tables``."""
    return [dict(zip(COLUMNS[table_name], row)) for row in rows]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "stops": _generate_stops(rng),
        "routes": make_rows(
            "routes",
            ("7", "Red", 1),
            ("007", "red", 3),
            ("T", None, 0),
            ("R", "Red", 2),
            ("N", "", None),
            ("idle", "Idle", 1),
        ),
        "trips": make_rows(
            "trips",
            *[
                (
                    trip_id,
                    ["7", "007", "T", "R", "N", "gone"][trip_id % 6],
                    rng.choice([0, 1, None]),
                )
                for trip_id in range(14)
            ],
        ),
        "transfers": make_rows(
            "transfers",
            (1, 2),
            (2, 1),
            (1, 2),
            (3, 3),
            (4, None),
            (None, None),
            (None, 5),
            (64, 900),
            (9, 8),
            (7, 8),
            (7, 10),
            (-1, 10),
        ),
        "stop_times": _generate_stop_times(rng),
        "stop_visits": _visits(rng),
        "weather_hours": _generate_weather(rng),
        "weather_responses": _generate_responses(rng),
    }
    return {**tables, "feed_lines": _generate_feed_lines(rng, tables)}


def _generate_stops(rng: random.Random) -> list[dict]:
    edge_cases = [
        (41.8781, -87.6298),
        (0, 0),
        (None, -87.6),
        (41.9, None),
        (None, None),
        (90, 180),
        (1e-5, -120),
    ]
    coordinates = (
        edge_cases
        + [(41.9, -87.7)] * 2
        + [(rng.uniform(41.6, 42.1), rng.uniform(-88, -87.5)) for _ in range(53)]
    )
    return make_rows(
        "stops",
        *[
            (stop_id, NAMES[stop_id % len(NAMES)], *lat_lon)
            for stop_id, lat_lon in enumerate(coordinates)
        ],
    )


def _generate_call(rng: random.Random, trip_id: int, stop_sequence: int) -> dict:
    scheduled_time = f"{rng.choice([*range(28), 2, 2, 8, 8, 8, 99]):02d}:{rng.choice([0, 30, 60]):02d}:00"
    return {
        "trip_id": trip_id,
        "stop_id": 1 if rng.random() < 0.3 else rng.randrange(66),
        "stop_sequence": stop_sequence,
        "arrival_time": (
            rng.choice(INVALID_TIMES) if rng.random() < 0.15 else scheduled_time
        ),
        "departure_time": scheduled_time,
        "stop_headsign": rng.choice(NAMES[:-1]),
        "pickup_type": rng.choice([0, -1, None]),
        "shape_dist_traveled": rng.choice([0.0, 1e-5, 12.5, 2.5e7, None]),
    }


def _generate_stop_times(rng: random.Random) -> list[dict]:
    stop_times = [
        _generate_call(rng, trip_id, rng.randrange(-3, 40))
        for trip_id in range(1, 17)
        for _ in range(rng.choice([1, 4, 40]))
    ]
    isolated_trip = [
        {**_generate_call(rng, 99, stop_sequence), "stop_id": 200 + stop_sequence}
        for stop_sequence in range(3)
    ]
    return stop_times + isolated_trip + stop_times[:20] + [stop_times[0]] * 150


def _visits(rng: random.Random) -> list[dict]:
    trip_runs = [
        (rng.randrange(16), rng.choice(DATES), rng.choice([1, 2, 12, 30]))
        for _ in range(60)
    ]
    trip_runs.append((6, DATES[4], 400))
    visits = []
    for trip_id, date, num_visits in trip_runs:
        delay_probability = rng.choice([0.1, 0.25, 0.6])
        for _ in range(num_visits):
            stop_sequence = (
                rng.choice([-(2**31), 2**31 - 1])
                if rng.random() < 0.01
                else rng.randrange(num_visits)
            )
            delay = (
                rng.choice([6, 7, 700])
                if rng.random() < delay_probability
                else rng.choice([5, 0, 1, -4, None])
            )
            logged_at = dt.datetime.combine(date, dt.time()) + dt.timedelta(
                hours=rng.choices([9, 71, 72], [90, 9, 1])[0]
            )
            visits.append(
                dict(
                    _generate_call(rng, trip_id, stop_sequence),
                    service_date=date,
                    delay_minutes=delay,
                    logged_at=logged_at,
                )
            )
    visits += [
        {**visit, "delay_minutes": rng.choice([None, 9])}
        for visit in rng.sample(visits, 60)
    ]
    rng.shuffle(visits)
    return [
        {**visit, "visit_id": (index - 100) * 2**33}
        for index, visit in enumerate(visits)
    ]


def _generate_weather(rng: random.Random) -> list[dict]:
    all_hours = [
        dt.datetime.combine(date, dt.time(hour))
        for date in DATES[1:-2]
        for hour in range(24)
    ]
    sampled_hours = [hour for hour in all_hours if rng.random() < 0.6]
    return [
        {
            "obs_time": hour,
            "temp_c": rng.choice([-20.0, 0.0, -0.1, 12.3, 35.0, None]),
            "precip": rng.choice([0.0, 0.1, 5.0, 5.1, None]),
            "wind_speed": rng.choice([3.0, 20.0, 20.1, None]),
            "conditions": rng.choice(CONDITIONS),
        }
        for hour in sampled_hours
        if not dt.datetime(2024, 12, 31, 15) < hour < dt.datetime(2025, 1, 1, 2)
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    def generate_hour() -> dict | None:
        reading = {
            "datetime": rng.choice(HOUR_STRINGS),
            "temp": rng.choice([49.9, 50, -3, None]),
            "precip": rng.choice([0, 1.5, None]),
            "windspeed": rng.uniform(0, 30),
            "conditions": rng.choice(CONDITIONS),
            "icon": rng.choice(NAMES[:-1]),
            "extra": {"temp": [1]},
        }
        return (
            None
            if rng.random() < 0.1
            else {key: value for key, value in reading.items() if rng.random() < 0.9}
        )

    def generate_day() -> dict | None:
        date = rng.choice(
            ["2025-03-09", "2025-01-01", "2024-01-01", "2025-02-30", "2025-1-1", None]
        )
        day_record = {
            "datetime": date,
            "hours": [generate_hour() for _ in range(rng.randrange(6))],
        }
        return rng.choices([day_record, {}, None], [8, 1, 1])[0]

    responses = []
    for response_id in range(120):
        body = json.dumps(
            {"days": [generate_day() for _ in range(rng.randrange(4))]},
            indent=rng.choice([None, 1]),
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "[]",
            "{}",
            "Later",
            body[:-1],
            body[:-40],
            body + "}",
            body + " x",
            f"[{body}]",
        ]
        responses.append(
            {
                "response_id": response_id,
                "city": rng.choice(["metro", "metro", "Metro", "metro "]),
                "requested_hour": dt.datetime(2025, 3, 9, rng.choice([2, 9])),
                "fetched_at": dt.datetime(2025, 4, rng.choice([1, 2])),
                "status_code": rng.choices([200, 503, None], [8, 1, 1])[0],
                "body": (
                    malformed_bodies[response_id % len(malformed_bodies)]
                    if response_id < 3 * len(malformed_bodies)
                    else body
                ),
            }
        )
    return responses + responses[30:50]


def _generate_feed_lines(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    dirty_values = [
        "",
        "tbd",
        " 5",
        "+5",
        "5.",
        ".5",
        "1e3",
        "NaN",
        "3000000000",
        "007",
        "-0",
    ]
    lines = [
        {"feed_id": 9, "file_name": "agency.txt", "line_no": 1, "line": "agency_id"}
    ]
    for feed_id in range(4):
        for table in ("stops", "routes", "trips", "stop_times", "transfers"):
            if (feed_id, table) == (2, "routes"):
                continue
            header = [
                *COLUMNS[table],
                "note",
                *(["route_type"] if table != "routes" else []),
            ]
            if feed_id == 3:
                header.pop(1)
            rng.shuffle(header)
            records = [header]
            for row in tables[table] + tables[table][:3]:
                values = [
                    (
                        rng.choice(dirty_values)
                        if rng.random() < 0.04
                        else row.get(column, "n/a")
                    )
                    for column in header
                ]
                records.append(
                    rng.choices(
                        [values, values[:-1], [*values, ""], []], [47, 1, 1, 1]
                    )[0]
                )
            for line_no, record in enumerate(records, start=1):
                if (feed_id, table, line_no) != (2, "stops", 1):
                    bom = "\ufeff" if feed_id == 1 and line_no == 1 else ""
                    line = (
                        bom
                        + _format_csv_line(record, quote_all=feed_id == 1)
                        + ("\r" if feed_id % 2 else "")
                    )
                    lines.append(
                        {
                            "feed_id": feed_id,
                            "file_name": f"{table}.txt",
                            "line_no": line_no,
                            "line": line,
                        }
                    )
    rng.shuffle(lines)
    return lines


def _format_csv_line(values: list, quote_all: bool) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
        lineterminator="",
    ).writerow(values)
    return buffer.getvalue().replace("\n", " ")

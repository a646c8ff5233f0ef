"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skytypes.schema import FEATURES

NAN, INF = math.nan, math.inf
# Daylight saving time skips from 02:00 to 03:00 on this day in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
TYPICAL_VALUES = (950.0, 15.0, 180.0, 3.5, 190.0, 5.2, 55.0)
_FEATURE_SPREADS = (40.0, 8.0, 90.0, 2.0, 90.0, 3.0, 25.0)

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DOUBLE, _TIME = pa.float64(), pa.timestamp("us")
_FEATURE_TYPES = dict.fromkeys(FEATURES, _DOUBLE)
_FORM_TYPES = (_DOUBLE, pa.float32(), _INT, pa.decimal128(10, 2), _INT, _TEXT, _LONG)
SCHEMAS = {
    "readings": dict(reading_id=_LONG, station_id=_LONG, observed_at=_TIME)
    | _FEATURE_TYPES
    | dict(received_at=_TIME, status_note=_TEXT),
    "field_readings": dict(field_id=_LONG, station_id=_LONG, observed_at=_TIME)
    | dict(zip(FEATURES, _FORM_TYPES))
    | dict(wind_unit=_TEXT, crew=_TEXT),
    "export_lines": dict(line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT),
    "wind_profiles": dict(profile_id=_LONG, station_id=_LONG, observed_at=_TIME)
    | dict(speeds=pa.list_(_DOUBLE)),
    "stations": dict(
        station_id=_LONG, station_name=_TEXT, district=_TEXT, elevation_m=_INT
    ),
    "start_centers": dict(center_id=_LONG, set_name=_TEXT, cluster_no=_INT)
    | _FEATURE_TYPES,
    "run_requests": dict(request_id=_LONG, station_id=_LONG, column_list=_TEXT)
    | dict(
        convert_columns=_TEXT, input_units=_TEXT, output_units=_TEXT, num_clusters=_INT
    )
    | dict(iterations=_INT, init_mode=_TEXT, init_steps=_INT, random_state=_LONG),
}


def make_reading(
    reading_id, station_id, observed_at, values=TYPICAL_VALUES, received=None, note=None
):
    received = received or (observed_at or DST_GAP_TIME) + timedelta(seconds=9)
    return (reading_id, station_id, observed_at, *values, received, note)


def readings():
    """Return readings skewed to station 92, with a hot timestamp and a heavily duplicated row."""
    rng = random.Random(1)
    rows = []

    def random_features():
        return [
            round(rng.gauss(mean, stddev), 1)
            for mean, stddev in zip(TYPICAL_VALUES, _FEATURE_SPREADS)
        ]

    def add_reading(
        station_id, observed_at, values=None, delay=timedelta(seconds=9), note=None
    ):
        received = (observed_at or DST_GAP_TIME) + delay
        rows.append(
            make_reading(
                len(rows) - 5,
                station_id,
                observed_at,
                values or random_features(),
                received,
                note,
            )
        )

    for station_id, count in ((92, 90), (7, 40), (-3, 12), (999, 8)):
        for month, day in ((3, 9), (6, 30), (11, 2), (12, 27)):
            timestamp, values = datetime(2024, month, day, 20), random_features()
            for _ in range(count):
                timestamp += timedelta(minutes=rng.choice([5, 10, 30, 30, 60, 61]))
                values = (
                    random_features()
                    if rng.random() < 0.3
                    else [v + 0.1 for v in values]
                )
                delay_hours = rng.choice([0] * 12 + [-1, 24, 24.001, 900])
                add_reading(station_id, timestamp, values, timedelta(hours=delay_hours))
    for i, invalid_value in enumerate([None, NAN, INF, -INF] * 6):
        values = random_features()
        values[i % 7] = values[i % 3] = invalid_value
        add_reading(rng.choice([92, 7]), DST_GAP_TIME + timedelta(minutes=i), values)
    for row in rng.sample(rows, 30):
        values = random_features()[:6] + [rng.choice([40.0, None])]
        add_reading(
            row[1],
            row[2],
            values,
            row[-2] - row[2] + timedelta(days=rng.choice([0, 1, 130])),
        )
    for hour in range(30):
        add_reading(
            5, DST_GAP_TIME + timedelta(hours=hour), [0.1, 20.1] + random_features()[2:]
        )
        add_reading(
            6, DST_GAP_TIME + timedelta(hours=hour), [None] + random_features()[1:]
        )
    for _ in range(250):
        add_reading(92, DST_GAP_TIME)
    for offset in (-1, 0, 1):
        add_reading(92, DST_GAP_TIME + timedelta(hours=24, microseconds=offset))
    for station_id in (92, 92, 7, 8, None):
        add_reading(station_id, None, note="vane iced\nseit früh")
        add_reading(None, DST_GAP_TIME, note=" ")
    add_reading(1, datetime(1969, 12, 31, 23, 59, 59, 999999))
    add_reading(92, datetime(2024, 11, 3, 8, 30), [None] * 7)
    add_reading(
        92, datetime(2024, 11, 3, 9, 30), [500.0, 15.0, 999.0, 0.0, 0.0, 60.0, -1.0]
    )
    rows += rng.sample(rows, 40) + [rows[200]] * 500
    rng.shuffle(rows)
    return rows


def field_readings():
    speeds = [
        "7.5",
        " 7.5 ",
        "007.5",
        "-2",
        "calm",
        "12,5",
        "",
        None,
        "NaN",
        "1e3",
        "7.",
        ".5",
    ]
    speeds += ["+4", "１２", "7.5\n", "\t7", "7d", "9" * 400]
    unit_names = [
        "miles per hour",
        "MILES per Hour",
        "Meters Per Second",
        " miles per hour",
    ]
    unit_names += ["knots", "", None]
    rows = [
        (
            i // 2,
            92,
            DST_GAP_TIME,
            950.5,
            15.3,
            180,
            Decimal("3.25"),
            0,
            speed,
            55,
            unit,
            "null",
        )
        for i, (speed, unit) in enumerate((s, u) for s in speeds for u in unit_names)
    ]
    for index, edge_value in [(i, None) for i in range(1, 12)] + [
        (3, NAN),
        (3, INF),
        (4, NAN),
        (11, ""),
    ]:
        rows.append(rows[0][:index] + (edge_value,) + rows[0][index + 1 :])
    return rows + rows[:3]


def export_lines():
    valid_line = "92,2024-03-10 02:30:00,950.1,-3,180,3.5,190,5.2,55"
    timestamps = [
        "2024-02-30 00:00:00",
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-03-10",
    ]
    timestamps += [
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-1-1 00:00:00",
        "",
    ]
    timestamps += ["2024-01-01T00:00:00", "0000-01-01 00:00:00"]
    lines = [
        ",".join(["station_id", "observed_at", *FEATURES]),
        valid_line,
        valid_line,
        None,
        "",
        "  ",
    ]
    lines += [
        valid_line.replace(",", " , "),
        valid_line + ",",
        valid_line + "\n",
        valid_line + valid_line,
        valid_line[:30],
        "," * 9000,
    ]
    lines += [
        valid_line.replace("2024-03-10 02:30:00", timestamp) for timestamp in timestamps
    ]
    lines += [
        valid_line.replace("950.1", value)
        for value in ("", " ", "NaN", "1.2.3", "1e3", '"1"', "٣")
    ]
    lines += [
        valid_line.replace("92", value)
        for value in ("", "-1", "st92", "9" * 18, "1" * 19, "007")
    ]
    rows = [(i, "a.csv", i + 1, line) for i, line in enumerate(lines)]
    return rows + [(100, "no_header.csv", 1, valid_line), (101, "blank.csv", 1, None)]


def wind_profiles():
    rng = random.Random(2)
    profiles = [
        [0.0] + [round(rng.uniform(0, 20), 1) for _ in range(31)] for _ in range(40)
    ]
    profiles += [profiles[0]] * 30 + [None, [], profiles[1][:31], profiles[1] * 32]
    profiles += [
        profiles[2][:31] + [invalid_value] for invalid_value in (None, NAN, INF, -INF)
    ]
    return [(i, 92, DST_GAP_TIME, speeds) for i, speeds in enumerate(profiles)]


def stations():
    districts = {
        92: "Coast",
        7: "coast ",
        5: None,
        6: "Höhe",
        8: "Coast",
        1: "Höhe",
        404: "Coast",
    }
    return [
        (station_id, "Mast", district, None)
        for station_id, district in districts.items()
    ]


def start_centers():
    rng = random.Random(3)
    rows = []
    for set_name, num_clusters in (
        ("coarse", 4),
        ("base", 8),
        ("fine", 24),
        ("dense", 200),
    ):
        centers = [
            [round(rng.gauss(0, 0.8), 3) for _ in FEATURES] for _ in range(num_clusters)
        ]
        if num_clusters > 4:
            centers[2][0], centers[6] = 950.0, centers[3]
        rows += [
            (set_name, cluster_no, *center) for cluster_no, center in enumerate(centers)
        ]
    return [(i, *row) for i, row in enumerate(rows)]


def make_request(request_id, **overrides):
    defaults = dict(
        station_id=92,
        column_list=",".join(FEATURES),
        convert_columns="avg_wind_speed,max_wind_speed",
        input_units="meters per second",
        output_units="miles per hour",
        num_clusters=3,
        iterations=10,
        init_mode="k-means||",
        init_steps=5,
        random_state=7,
    )
    return (request_id, *(defaults | overrides).values())


def run_requests():
    """Return requests: IDs below 20 are runnable, 20-29 have no points, the rest are invalid."""
    return [
        make_request(1),
        make_request(2),
        make_request(
            3,
            column_list=" Relative_Humidity ,air_temp",
            convert_columns="AIR_TEMP,air_temp",
        ),
        make_request(
            4, station_id=5, iterations=None, init_steps=None, input_units=None
        ),
        make_request(
            5,
            station_id=6,
            column_list="air_temp",
            convert_columns=" ",
            init_mode="random",
        ),
        make_request(6, station_id=1, num_clusters=2**31 - 1, random_state=-(2**63)),
        make_request(
            7,
            station_id=7,
            input_units="MILES PER HOUR",
            output_units="Meters per Second",
        ),
        make_request(8, station_id=5, column_list="air_temp", convert_columns=None),
        make_request(9, station_id=-3, num_clusters=1, output_units="miles per hour "),
        make_request(20, station_id=None),
        make_request(21, station_id=6),
        make_request(22, station_id=404),
        make_request(30, column_list=None),
        make_request(31, column_list="air_temp,", convert_columns=None),
        make_request(32, column_list="air_temp,AIR_TEMP", convert_columns=None),
        make_request(33, column_list="air_temp,station_id", convert_columns=None),
        make_request(34, column_list="air_temp"),
        make_request(35, num_clusters=None),
        make_request(36, iterations=0),
        make_request(37, init_steps=-1),
        make_request(38, random_state=None),
        make_request(39, init_mode="Random"),
        make_request(40, init_mode=None),
    ]


def write_file(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **overrides: list[tuple]) -> str:
    """Write each table as three Parquet files, using the default rows unless overridden."""
    factories = (
        readings,
        field_readings,
        export_lines,
        wind_profiles,
        stations,
        start_centers,
    )
    tables = {
        factory.__name__: factory() for factory in (*factories, run_requests)
    } | overrides
    for table, rows in tables.items():
        for part in range(3):
            write_file(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                rows[part::3],
            )
    return str(data_dir)

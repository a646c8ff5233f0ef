"""Tests for sensor checks and wind summaries on small datasets with known faults."""

import math
from datetime import date, datetime, timedelta

from skytypes.plans import repair, sensor_checks, winds
from skytypes.schema import FEATURES
from tests import awkward

START_TIME = datetime(2024, 3, 10, 1)


def reading(reading_id, station_id=92, minutes=0, **overrides):
    values = (dict(zip(FEATURES, awkward.TYPICAL_VALUES)) | overrides).values()
    return awkward.make_reading(
        reading_id, station_id, START_TIME + timedelta(minutes=minutes), values
    )


def test_flags_only_out_of_range_values_as_implausible(spark, tmp_path):
    rows = [
        reading(1, relative_humidity=100.0, avg_wind_direction=0.0),
        reading(2, air_temp=math.nan, air_pressure=None),
        *[reading(3, air_temp=-math.inf, air_pressure=None)] * 2,
        reading(4, avg_wind_speed=2.0, max_wind_speed=90.0),
        reading(5, avg_wind_speed=6.0, max_wind_speed=5.0),
    ]
    implausible_df = sensor_checks.implausible_readings(
        spark, awkward.write_tables(tmp_path, readings=rows)
    )
    assert sorted(implausible_df.drop("station_id", "observed_at").collect()) == [
        (3, "air_temp", -math.inf, -50),
        (4, "max_wind_speed", 90, 80),
        (4, "max_wind_speed - avg_wind_speed", 88, 20),
        (5, "max_wind_speed - avg_wind_speed", -1, 0),
    ]


def make_series(station_id, count, interval_minutes, first=0, **constants):
    """Build evenly spaced readings in which all features vary except those in ``constants``."""
    return [
        reading(
            1000 * station_id + i,
            station_id,
            i * interval_minutes,
            **dict.fromkeys(FEATURES, i) | constants
        )
        for i in range(first, first + count)
    ]


def find_stuck_sensors(spark, data_dir, rows):
    stuck_df = sensor_checks.stuck_sensor_days(
        spark, awkward.write_tables(data_dir, readings=rows)
    )
    return sorted(stuck_df.collect())


def test_stuck_sensor_requires_minimum_reading_count_and_duration(spark, tmp_path):
    rows = [*make_series(1, 6, 24, air_temp=7.0), reading(7, 1, 30, air_temp=math.nan)]
    rows += [*make_series(2, 6, 23, air_temp=7.0), *make_series(3, 5, 60, air_temp=7.0)]
    rows += make_series(
        4, 9, 60, avg_wind_speed=0.0, relative_humidity=100.0, air_pressure=None
    )
    rows += make_series(5, 2, 120, air_temp=7.0) * 3 + make_series(
        6, 9, 121, air_temp=7.0
    )
    end_time = START_TIME + timedelta(hours=2)
    assert find_stuck_sensors(spark, tmp_path, rows) == [
        (1, START_TIME.date(), "air_temp", 7.0, 6, START_TIME, end_time)
    ]


def test_detects_stuck_sensor_within_a_day_and_across_midnight(spark, tmp_path):
    rows = (
        make_series(1, 5, 60)
        + make_series(1, 8, 60, first=5, air_temp=-1.0)
        + make_series(1, 5, 60, first=13)
    )
    rows += make_series(2, 20, 60) + make_series(2, 6, 60, first=20, air_pressure=900.0)
    assert [row[:5] for row in find_stuck_sensors(spark, tmp_path, rows * 2)] == [
        (1, date(2024, 3, 10), "air_temp", -1.0, 8),
        (2, date(2024, 3, 10), "air_pressure", 900.0, 6),
        (2, date(2024, 3, 11), "air_pressure", 900.0, 6),
    ]


def test_fills_short_gaps_and_interpolates_directions_along_shortest_arc(
    spark, tmp_path, reported
):
    missing_values = dict(
        air_temp=math.inf, avg_wind_direction=None, max_wind_direction=math.nan
    )
    rows = [
        reading(
            1, 92, 0, air_temp=10.0, avg_wind_direction=350.0, max_wind_direction=270.0
        ),
        reading(2, 92, 30),
        reading(3, 92, 30, **missing_values),
        reading(
            4, 92, 120, air_temp=14.0, avg_wind_direction=30.0, max_wind_direction=90.0
        ),
        reading(5, 92, 130, air_temp=None),
        reading(6, 92, 241),
    ]
    repaired_df = repair.fill_short_gaps(
        spark, awkward.write_tables(tmp_path, readings=rows)
    )
    result_df = repaired_df.filter("reading_id IN (2, 3, 5)").select(
        "reading_id", *missing_values, "filled_count"
    )
    assert sorted(result_df.collect()) == [(3, 11, 0, 315, 3), (5, None, 180, 190, 0)]
    assert (reported()["completed_rows"], reported()["incomplete_rows"]) == (1, 1)


def test_matches_field_form_to_nearest_reading_within_tolerance(
    spark, tmp_path, reported
):
    rows = [
        reading(i, 92, offset, air_temp=20.0 + i)
        for i, offset in enumerate([0, 0, 20, 200])
    ]
    timestamps = [
        START_TIME + timedelta(minutes=offset) for offset in (10, 50, 51, 170)
    ]
    forms = [(1, 92, timestamp, None, 20.0, *[None] * 7) for timestamp in timestamps]
    data_dir = awkward.write_tables(tmp_path, readings=rows, field_readings=forms)
    bias_rows = sensor_checks.station_sensor_bias(spark, data_dir).collect()
    assert bias_rows == [
        (92, "air_temp", 3, (1 + 2 + 3) / 3, math.sqrt((1 + 4 + 9) / 3))
    ]
    assert reported()["forms_without_reading"] == 1


def test_north_sector_wraps_around_zero_degrees(spark, tmp_path):
    directions = [348.74, 348.75, 360.0, 0.0, 11.24, 11.25, 999.0]
    rows = [
        reading(i, avg_wind_direction=degrees) for i, degrees in enumerate(directions)
    ]
    data_dir = awkward.write_tables(
        tmp_path, readings=[*rows, reading(9, avg_wind_speed=0.4)]
    )
    wind_rose_df = winds.cluster_wind_roses(
        spark, data_dir, centers=[[0.0] * len(FEATURES)]
    )
    counts = dict(wind_rose_df.select("sector", "n").collect())
    assert counts == {"NNW": 1, "N": 4, "NNE": 1, "unknown": 1, "calm": 1}

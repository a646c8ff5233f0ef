"""Tests that trailing-day windows shuffle most rows once and deduplicate across partitions."""

from datetime import datetime, timedelta

import pytest

from skytypes.frames import create_local_dataframe
from skytypes.operators import trailing
from skytypes.plans import scaling
from skytypes.plans.scaling_sql import TRAILING_DAY_VECTORS
from tests import awkward
from tests.comparing import assert_matches_sql
from tests.measuring import stages_run

SUNDAY = datetime(2024, 3, 10)


def make_series(station_id, start_time, interval, count):
    """Build synthetic readings at a fixed interval."""
    return [
        awkward.make_reading(
            station_id * 10_000 + i,
            station_id,
            start_time + i * interval,
            [float(i * i % 17)] * 7,
        )
        for i in range(count)
    ]


def test_each_reading_is_shuffled_about_once(spark, tmp_path):
    rows = [
        row for i in range(60) for row in make_series(i, SUNDAY, timedelta(hours=6), 56)
    ]
    data_dir = awkward.write_tables(tmp_path, readings=rows)
    with stages_run(spark) as stages:
        vectors_df = scaling.standardize_trailing_day(spark, data_dir)
        assert_matches_sql(vectors_df, data_dir, TRAILING_DAY_VECTORS)
    assert len(rows) <= sum(stage.shuffled_rows for stage in stages) < 1.3 * len(rows)


@pytest.mark.parametrize("busy_day", [-1, 0, 1], ids=["Saturday", "Sunday", "Monday"])
def test_trailing_windows_span_week_boundaries_and_skewed_days(
    spark, tmp_path, busy_day
):
    baseline_rows = make_series(1, SUNDAY - timedelta(days=9), timedelta(hours=2), 240)
    baseline_rows += make_series(2, datetime(1969, 12, 20), timedelta(hours=3), 200)
    burst_rows = make_series(
        3, SUNDAY + timedelta(days=busy_day), timedelta(minutes=1), 1400
    )
    burst_rows = [(row[0], 1, *row[2:]) for row in burst_rows]
    null_key_rows = [
        awkward.make_reading(1, None, SUNDAY),
        awkward.make_reading(2, 1, None),
    ]
    null_feature_rows = [awkward.make_reading(3, 1, SUNDAY, [None] * 7)]
    rows = (baseline_rows + burst_rows + null_key_rows + null_feature_rows) * 2 + [
        burst_rows[700]
    ] * 1000
    data_dir = awkward.write_tables(tmp_path, readings=rows)
    vectors_df = scaling.standardize_trailing_day(spark, data_dir)
    assert_matches_sql(vectors_df, data_dir, TRAILING_DAY_VECTORS)


@pytest.mark.parametrize(
    "distinct_by, histories", [([], [0, 0, 2, 2]), (["id"], [0, 1])]
)
def test_grouping_and_deduplication_are_null_safe(spark, distinct_by, histories):
    rows = [(None, None, SUNDAY, 1.0), (1, None, SUNDAY + timedelta(days=1), 2.0)] * 2
    df = create_local_dataframe(
        spark, rows, "id bigint, g bigint, t timestamp_ntz, v double"
    )
    vectors_df = trailing.standardize_trailing_day(
        df, ["v"], "g", "t", ["id"], None, distinct_by
    )
    assert sorted(row.history_rows for row in vectors_df.collect()) == histories

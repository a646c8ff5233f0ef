"""Sharded windows must match unsharded windows and distribute hot keys across shards."""

import itertools
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from skytypes.operators.sequences import (
    SeriesSpec,
    find_episodes,
    count_transitions,
    with_preceding_max,
)
from skytypes.operators.slices import SHARD, slice_groups
from skytypes.operators.trailing import standardize_trailing_day
from tests.brute_force import standardize
from tests.comparing import assert_same_rows

# Each case puts at least a third of the rows in one group, or on one sort key within a group.
SKEW_CASES = {
    "hot group": ("IF(id % 3 = 0, 7, id % 500)", "id * 31 % 9001"),
    "hot null group": ("IF(id % 3 = 0, NULL, id % 4)", "id * 31 % 9001"),
    "hot place": ("id % 2", "IF(id % 3 = 0, 4000, id)"),
    "hot null place": ("id % 2", "IF(id % 3 = 0, NULL, id)"),
    "all equal": ("0", "0"),
    "text and doubles": (
        "IF(id % 2 = 0, 'é', 'z')",
        "IF(id % 3 = 0, double('nan'), sin(id))",
    ),
}


def make_skewed_df(spark, case_name):
    group_expr, order_expr = SKEW_CASES[case_name]
    return spark.range(9000, numPartitions=32).selectExpr(
        f"{group_expr} AS g", f"{order_expr} AS t"
    )


@pytest.fixture(params=[1, 8, 200], ids=lambda count: f"{count} partitions")
def shuffle_partitions(spark, request):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("skew", SKEW_CASES)
def test_shard_size_is_bounded_under_skew(spark, skew):
    shard_counts_df = (
        slice_groups(make_skewed_df(spark, skew), ["g"], ["t"])
        .rows.groupBy("g", SHARD)
        .count()
    )
    assert shard_counts_df.agg(F.max("count")).first()[0] < 9000 / 8


def test_preceding_max_matches_unsharded_window(spark, shuffle_partitions):
    df = spark.range(9000).selectExpr(
        "IF(id % 2 = 0, 0, id % 90) AS g", "id AS t", "id + hash(id) % 999 AS v"
    )
    window = (
        Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn("m", F.max("v").over(window))
    assert_same_rows(
        with_preceding_max(df, "v", "m", ["g"], ["t"]).collect(), expected_df.collect()
    )


def test_episodes_and_transitions_span_shard_boundaries(spark, shuffle_partitions):
    df = spark.range(9000).selectExpr(
        "IF(id % 10 = 0, id % 70 + 1, 0) AS g",
        "TIMESTAMP_NTZ'2024-03-10' + make_dt_interval(0, id DIV 4000, 0, id DIV 2) AS t",
        "CASE WHEN id < 5000 THEN 1 WHEN id % 23 < 3 THEN 2 ELSE 1 END AS label",
        "hash(id) AS version",
        "sin(id) AS gust",
    )
    series = SeriesSpec("g", "t", "label", "version", timedelta(minutes=30))
    latest_by_key = {
        (row.g, row.t): row for row in df.sort("g", "t", "version").collect()
    }
    episodes, transitions = [], []
    for prev_row, row in itertools.pairwise([None, *latest_by_key.values()]):
        is_adjacent = (
            prev_row and prev_row.g == row.g and row.t - prev_row.t <= series.max_gap
        )
        if is_adjacent:
            transitions.append((prev_row.label, row.label))
        if not is_adjacent or prev_row.label != row.label:
            episodes.append([])
        episodes[-1].append(row)

    expected_episodes = [
        (e[0].g, e[0].t, e[-1].t, e[0].label, len(e), max(row.gust for row in e))
        for e in episodes
    ]
    assert_same_rows(find_episodes(df, series, "gust").collect(), expected_episodes)
    expected_counts = [(*pair, transitions.count(pair)) for pair in set(transitions)]
    assert_same_rows(count_transitions(df, series).collect(), expected_counts)


def test_trailing_day_standardization_matches_brute_force(spark, shuffle_partitions):
    """Cover three dense days, hot timestamps one day apart, a large offset and a stuck sensor."""
    seconds_expr = "CASE id % 6 WHEN 0 THEN 9000 WHEN 1 THEN 95400 ELSE id * 80 END"
    df = spark.range(3000, numPartitions=16).selectExpr(
        "id",
        "0 AS g",
        f"{seconds_expr} AS s",
        f"TIMESTAMP_NTZ'2024-03-09' + make_dt_interval(0, 0, 0, {seconds_expr}) AS t",
        "1e6 + sin(id) AS offset",
        f"IF({seconds_expr} < 500, 1e9, 0.1D) AS stuck",
    )
    columns = ["offset", "stuck"]
    rows = (
        standardize_trailing_day(df, columns, "g", "t", keep=["id"])
        .sort("id")
        .collect()
    )
    table = np.array(df.select("s", *columns).collect())
    assert len(rows) == len(table)
    for row, (event_time, *raw_features) in zip(rows, table):
        history = table[
            (table[:, 0] >= event_time - 86400) & (table[:, 0] < event_time), 1:
        ]
        assert row.history_rows == len(history)
        if len(history) < 2:
            assert row.features is None
        else:
            (expected,) = standardize(np.array([raw_features]), history)
            assert row.features == pytest.approx(expected, abs=1e-6)

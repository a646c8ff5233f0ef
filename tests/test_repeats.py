"""Only rows with duplicate keys are shuffled, and the result matches merging all rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from skytypes.frames import create_local_dataframe
from skytypes.operators import repeats
from skytypes.streaming import readings, readings_sql
from tests.comparing import assert_matches_sql, assert_same_rows

ROWS = [
    (1, "a", 1),
    (1, "a", 2),
    (1, "b", 4),
    (None, "a", 8),
    (None, "a", 16),
    (2, None, 32),
]
EXPECTED_SUMS = [(1, "a", 3), (1, "b", 4), (None, "a", 24), (2, None, 32)]
KEYS = ["station", "name"]


def add_up(rows):
    return rows.groupBy(KEYS).agg(F.sum("n").alias("n"))


def run_combine_repeated(spark, merge_fn):
    df = create_local_dataframe(spark, ROWS, "station bigint, name string, n bigint")
    duplicate_hashes = repeats.find_duplicate_key_hashes(df, KEYS)
    return repeats.merge_duplicates(df, KEYS, duplicate_hashes, merge_fn).collect()


def test_merges_only_duplicate_keys(spark):
    assert_same_rows(run_combine_repeated(spark, add_up), EXPECTED_SUMS)
    assert sorted(
        row.n for row in run_combine_repeated(spark, lambda rows: rows.limit(0))
    ) == [4, 32]


def test_hash_collisions_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_hash_of", lambda keys: xxhash64(keys[0]))
    assert_same_rows(run_combine_repeated(spark, add_up), EXPECTED_SUMS)


def test_merges_all_rows_when_duplicate_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_HASHES", 1)
    assert_same_rows(run_combine_repeated(spark, add_up), EXPECTED_SUMS)
    assert not run_combine_repeated(spark, lambda rows: rows.limit(0))


def test_stream_skips_aggregation_for_unique_readings(
    spark, awkward_dir, parquet_writes
):
    result_df = readings.stream_prepare_readings(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, readings_sql.DISTINCT_PREPARED_READINGS)
    ((plan, _),) = parquet_writes
    assert "BroadcastHashJoin LeftAnti" in plan and "BroadcastHashJoin LeftSemi" in plan

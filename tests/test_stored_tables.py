"""Tests for the tables jobs write alongside their results, including crash recovery and reruns."""

from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, trunc

from skytypes.plans import (
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiles,
    scaling,
)
from skytypes.plans.scaling_sql import SCALER_VERSIONS
from skytypes.sources.tables import read_table
from skytypes.storage.journal import Journal
from tests import awkward
from tests.comparing import assert_matches_sql
from tests.stopping import stop_at_commit


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path))


def test_transaction_is_invisible_until_committed(spark, journal):
    txn = journal.begin()
    txn.write("numbers", spark.range(3))
    with pytest.raises(FileNotFoundError):
        journal.read("numbers")
    assert journal.read("numbers", "id bigint").count() == 0
    txn.commit(note="é")
    assert (journal.read("numbers").count(), journal.latest().facts) == (
        3,
        {"note": "é"},
    )


def test_table_contains_last_overwrite_and_later_appends(spark, journal):
    for start_id, append in ((0, True), (10, False), (20, True), (30, True)):
        txn = journal.begin()
        txn.write("numbers", spark.range(start_id, start_id + 1), append)
        txn.commit()
    journal.begin().commit(note="a step without the table")
    assert sorted(row.id for row in journal.read("numbers").collect()) == [10, 20, 30]
    assert spark.read.parquet(*journal.current_folders()["numbers"]).count() == 3


def test_rejects_output_directory_of_another_job(spark, awkward_dir, tmp_path):
    profiles.standardize_wind_profiles(spark, awkward_dir, output=str(tmp_path))
    with pytest.raises(ValueError, match="holds profiles"):
        preparation.prepare_archive(spark, awkward_dir, output=str(tmp_path))


def test_second_concurrent_commit_fails(journal):
    first_txn = journal.begin()
    second_txn = journal.begin()
    first_txn.commit(writer=1)
    with pytest.raises(FileExistsError):
        second_txn.commit(writer=2)
    assert journal.latest().facts == {"writer": 1}


def test_merge_rewrites_only_affected_partitions(spark, journal):
    for changes_df in (spark.range(0, 25), spark.range(22, 32)):
        txn = journal.begin()
        txn.merge("numbers", changes_df, expr("id DIV 10"), lambda df: df.distinct())
        txn.commit()
    before, after = (commit.tables["numbers"].folders for commit in journal.commits())
    assert [
        partition for partition in after if after[partition] != before.get(partition)
    ] == ["2", "3"]
    assert sorted(row.id for row in journal.read("numbers").collect()) == list(
        range(32)
    )


def test_merge_never_overwrites_unread_partition(spark, journal):
    txn = journal.begin()
    txn.merge("numbers", spark.range(20), expr("id DIV 10"), lambda df: df)
    txn.commit()
    journal.begin().commit(note="a step without the table")
    with pytest.raises(RuntimeError, match="would lose"):
        journal.begin().merge(
            "numbers", spark.range(1), expr("id DIV 10"), lambda _: spark.range(11)
        )


def test_prepare_archive_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, journal, reported
):
    with stop_at_commit(1):
        preparation.prepare_archive(spark, awkward_dir, output=journal.root.path)
    for _ in range(2):
        preparation.prepare_archive(spark, awkward_dir, output=journal.root.path)
    prepared_df = journal.read("prepared")
    quarantined_rows = journal.read("quarantine").collect()

    assert_matches_sql(prepared_df, awkward_dir, preparation_sql.PREPARED_READINGS)
    assert all("/observed_month=" in path for path in prepared_df.inputFiles())
    assert (reported()["kept_rows"], reported()["dropped_rows"]) == (
        prepared_df.count(),
        len(quarantined_rows),
    )
    assert prepared_df.count() + len(quarantined_rows) == len(awkward.readings())
    for row in quarantined_rows:
        missing_columns = [
            name
            for name, value in row.asDict().items()
            if value is None or value != value
        ]
        assert row.missing_columns == ",".join(missing_columns) != ""


def test_forms_with_unknown_units_are_quarantined(spark, awkward_dir, journal):
    preparation.combine_field_and_station_readings(
        spark, awkward_dir, output=journal.root.path
    )
    unknown_units = (" miles per hour", "knots", "", None)
    expected = Counter(
        row[10] for row in awkward.field_readings() if row[10] in unknown_units
    )
    assert (
        Counter(row.wind_unit for row in journal.read("quarantine").collect())
        == expected
    )


@pytest.mark.parametrize(
    "job, sorted_by",
    [
        (preparation.combine_field_and_station_readings, [None, None]),
        (loading.load_export_files, [None, None, None]),
        (preparation.prepare_archive, [["observed_month"], None]),
    ],
)
def test_routes_rows_to_output_tables_without_sort_or_shuffle(
    spark, awkward_dir, parquet_writes, job, sorted_by
):
    job(spark, awkward_dir)
    assert [columns for _, columns in parquet_writes] == sorted_by
    assert not any("Sort" in plan or "Exchange" in plan for plan, _ in parquet_writes)


def test_invalid_profiles_are_quarantined(spark, awkward_dir, journal):
    valid_df = profiles.standardize_wind_profiles(
        spark, awkward_dir, output=journal.root.path
    )
    reason_counts = Counter(row.reason for row in journal.read("quarantine").collect())
    assert reason_counts["wrong length"] == 3 and reason_counts["infinite element"] == 2
    assert valid_df.count() + reason_counts.total() == len(awkward.wind_profiles())


def test_loading_export_lines_is_idempotent(spark, awkward_dir, journal, reported):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    loading.load_lines(journal, lines_df.filter("line_no < 9"))
    for _ in range(2):
        loaded_df = loading.load_export_files(
            spark, awkward_dir, output=journal.root.path
        )
    assert_matches_sql(loaded_df, awkward_dir, loading_sql.VALID_EXPORT_LINES)
    assert reported()["loaded_lines"] == reported()["rejected_lines"] == 0

    rejected_rows = journal.read("rejected").collect()
    assert journal.read("headers").count() == 2
    assert loaded_df.count() + 2 + len(rejected_rows) == len(awkward.export_lines())
    reasons = {(row.file_name, row.line_no): row.reason for row in rejected_rows}
    assert [reasons["a.csv", line_no] for line_no in (4, 8, 9, 13)] == [
        "empty line",
        "wrong number of fields",
        "bad relative_humidity",
        "bad observed_at",
    ]


def test_upsert_resumes_from_first_uncommitted_batch(spark, awkward_dir, journal):
    with stop_at_commit(3):
        loading.upsert_prepared_readings(spark, awkward_dir, output=journal.root.path)
    result_df = loading.upsert_prepared_readings(
        spark, awkward_dir, output=journal.root.path
    )

    assert_matches_sql(result_df, awkward_dir, loading_sql.CURRENT_READINGS)
    batches = [commit.facts["batch"] for commit in journal.commits()]
    assert batches == sorted(set(batches))
    null_key_rows = [row for row in awkward.readings() if None in row[1:3]]
    assert journal.read("quarantine").count() == len(null_key_rows)


def test_upsert_is_independent_of_batch_boundaries_and_order(
    spark, awkward_dir, journal
):
    readings_df = read_table(spark, awkward_dir, "readings")
    for bucket in (2, 0, 1, 2):
        loading.merge_readings(
            journal, readings_df.filter(f"pmod(reading_id, 3) = {bucket}"), "any"
        )
    assert_matches_sql(
        loading.read_current_readings(journal),
        awkward_dir,
        loading_sql.CURRENT_READINGS,
    )
    assert journal.read("quarantine").count() == sum(
        None in row[1:3] for row in awkward.readings()
    )


def test_add_months_handles_single_late_and_duplicate_months(
    spark, awkward_dir, journal
):
    readings_df = read_table(spark, awkward_dir, "readings")
    month = trunc(col("received_at").cast("date"), "month")
    march, july = date(2024, 3, 1), date(2024, 7, 1)
    for predicate in (
        month == july,
        month == march,
        month == july,
        ~month.isin(march, july),
    ):
        scaling.add_months(journal, readings_df.filter(predicate))
    assert len(journal.commits()) == 3
    assert_matches_sql(journal.read("versions"), awkward_dir, SCALER_VERSIONS)


@pytest.mark.parametrize(
    "job, expected",
    [
        (loading.upsert_prepared_readings, loading_sql.CURRENT_READINGS),
        (scaling.incremental_scaler_updates, SCALER_VERSIONS),
    ],
    ids=["upsert", "scaler"],
)
def test_incomplete_period_is_reprocessed(spark, awkward_dir, tmp_path, job, expected):
    initial_rows = [row for row in awkward.readings() if row[-2] < awkward.DST_GAP_TIME]
    output_dir = str(tmp_path / "output")
    job(
        spark,
        awkward.write_tables(tmp_path / "early", readings=initial_rows),
        output=output_dir,
    )
    assert_matches_sql(
        job(spark, awkward_dir, output=output_dir), awkward_dir, expected
    )

    commit_count = len(Journal(spark, output_dir).commits())
    job(spark, awkward_dir, output=output_dir)
    assert len(Journal(spark, output_dir).commits()) == commit_count


def write_readings_batch(base_dir, first_id, count=100):
    """Write input tables with distinct readings from one day, with IDs starting at ``first_id``."""
    rows = [
        awkward.make_reading(
            i, 92, awkward.DST_GAP_TIME + timedelta(seconds=i), [float(i)] * 7
        )
        for i in range(first_id, first_id + count)
    ]
    return awkward.write_tables(
        base_dir / f"delivery-{first_id}-{count}", readings=rows
    )


def test_distinct_batches_of_equal_size_are_both_upserted(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for first_id in (0, 100, 0):
        result_df = loading.upsert_prepared_readings(
            spark, write_readings_batch(tmp_path, first_id), output=output_dir
        )
    assert result_df.count() == 200 and len(Journal(spark, output_dir).commits()) == 2


def test_late_correction_stays_in_changes_table_until_compaction(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "output"))
    upsert = partial(loading.upsert_prepared_readings, spark, output=journal.root.path)
    upsert(write_readings_batch(tmp_path, 0))
    partition_dirs = journal.current_folders()["readings"]
    correction = awkward.make_reading(
        500, 92, awkward.DST_GAP_TIME, received=datetime(2024, 9, 1)
    )
    late_dir = awkward.write_tables(tmp_path / "late", readings=[correction])
    rows = upsert(late_dir).collect()
    assert sorted(row.reading_id for row in rows) == [*range(1, 100), 500]
    assert journal.current_folders()["readings"] == partition_dirs
    assert journal.read("readings_changes").count() == 1

    assert sorted(upsert(late_dir, compact=True).collect()) == sorted(rows)
    assert journal.read("readings_changes").count() == 0
    assert set(partition_dirs) < set(journal.superseded_folders())


def test_run_removes_only_its_own_superseded_directories(spark, tmp_path):
    previous_run = Journal(spark, str(tmp_path))
    current_run = Journal(spark, str(tmp_path))
    for journal in (previous_run, current_run, current_run):
        txn = journal.begin()
        txn.write("numbers", spark.range(3))
        txn.commit()
    current_run.remove_own_superseded()
    assert [Path(path).exists() for path in current_run.superseded_folders()] == [
        True,
        False,
    ]
    assert current_run.read("numbers").count() == 3


@pytest.mark.parametrize("count", [100, 150])
def test_rejects_changed_month_unless_replace_is_requested(spark, tmp_path, count):
    journal = Journal(spark, str(tmp_path / "output"))
    update_scaler = partial(
        scaling.incremental_scaler_updates, spark, output=journal.root.path
    )
    update_scaler(write_readings_batch(tmp_path, 0))
    changed_dir = write_readings_batch(tmp_path, 100, count)
    with pytest.raises(ValueError, match="2024-03-01 is stored with other rows"):
        update_scaler(changed_dir)
    update_scaler(changed_dir, replace=["2024-03-01"])
    version = update_scaler(changed_dir).filter("feature = 'air_temp'").first()
    assert (version.n, version.mean, len(journal.commits())) == (
        count,
        99.5 + count / 2,
        2,
    )

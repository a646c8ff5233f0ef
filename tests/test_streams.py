"""Tests that streaming results are unaffected by batching or crashes before or after a commit."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from skytypes.plans.common_sql import USABLE_READINGS
from skytypes.sources.tables import read_table
from skytypes.storage.journal import Journal
from skytypes.streaming import alerts, clusters, readings
from skytypes.streaming.feeds import FolderFeed, ReplayFeed
from tests import awkward
from tests.comparing import assert_matches_sql, run_sql
from tests.stopping import stop_at_commit
from tests.test_plain_sql import PLAIN_SQL


def make_one_file_per_batch_feed(data_dir):
    return FolderFeed(f"{data_dir}/readings.parquet", files_per_batch=1)


@pytest.mark.parametrize(
    "job",
    [
        readings.stream_prepare_readings,
        readings.stream_kept_counts,
        readings.stream_running_scaler,
        clusters.stream_cluster_totals,
        clusters.stream_hourly_cluster_counts,
        clusters.stream_latest_station_cluster,
    ],
)
def test_batches_are_processed_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, job
):
    settings = dict(
        output=str(tmp_path), feed=make_one_file_per_batch_feed(awkward_dir)
    )
    for commit_number, after_commit in ((2, False), (1, True)):
        with stop_at_commit(commit_number, after_commit):
            job(spark, awkward_dir, **settings)
    assert_matches_sql(job(spark, awkward_dir, **settings), awkward_dir, PLAIN_SQL[job])
    assert [
        commit.facts["batch_id"] for commit in Journal(spark, str(tmp_path)).commits()
    ] == [0, 1, 2]


def test_alerts_are_emitted_exactly_once_and_never_retracted(
    spark, awkward_dir, tmp_path
):
    job = alerts.stream_cluster_change_alerts
    output_dir = str(tmp_path / "output")
    feed = ReplayFeed(
        read_table(spark, awkward_dir, "readings"), "quarter", str(tmp_path / "feed")
    )
    for commit_number, after_commit in ((2, False), (2, True)):
        with stop_at_commit(commit_number, after_commit):
            job(spark, awkward_dir, output=output_dir, feed=feed)
    early_alerts = Journal(spark, output_dir).read("alerts").collect()
    final_df = job(spark, awkward_dir, output=output_dir, feed=feed)
    assert_matches_sql(final_df, awkward_dir, PLAIN_SQL[job])
    assert early_alerts and set(early_alerts) < set(final_df.collect())


def test_alerts_are_batched_and_pick_up_appended_readings(spark, awkward_dir, tmp_path):
    job = alerts.stream_cluster_change_alerts
    journal = Journal(spark, str(tmp_path / "output"))
    initial_alerts = job(spark, awkward_dir, output=journal.root.path).collect()
    arrival_times = [commit.facts["last_arrival"] for commit in journal.commits()]
    assert len(arrival_times) > 4 and arrival_times == sorted(arrival_times)

    representative_ids = {
        row.to_cluster: row.reading_id for row in initial_alerts
    }.values()
    feature_vectors = {
        row[0]: row[3:10] for row in awkward.readings() if row[0] in representative_ids
    }.values()
    new_rows = [
        awkward.make_reading(9000 + hour, 555, datetime(2026, 1, 1, hour), features)
        for hour, features in enumerate(feature_vectors)
    ]
    extended_dir = awkward.write_tables(
        tmp_path / "grown", readings=awkward.readings() + new_rows
    )
    assert (
        job(spark, extended_dir, output=journal.root.path).count()
        == len(initial_alerts) + len(new_rows) - 1
    )
    with pytest.raises(ValueError, match="have changed"):
        job(spark, awkward_dir, output=journal.root.path)


def test_alerts_reject_out_of_order_feed(spark, awkward_dir):
    with pytest.raises(Exception, match="out of order"):
        alerts.stream_cluster_change_alerts(
            spark, awkward_dir, feed=make_one_file_per_batch_feed(awkward_dir)
        )


def test_cluster_assignment_resumes_with_original_model(spark, tmp_path):
    data_dir = awkward.write_tables(tmp_path / "tables")
    settings = dict(
        output=str(tmp_path / "output"), feed=make_one_file_per_batch_feed(data_dir)
    )
    initial_rows = clusters.stream_assign_clusters(
        spark, data_dir, **settings
    ).collect()

    assigned_reading = next(
        row for row in awkward.readings() if row[0] == initial_rows[0].reading_id
    )
    new_rows = [
        (9001, *assigned_reading[1:]),
        awkward.make_reading(9002, 92, None, [1e6] * 7),
    ]
    awkward.write_file(
        tmp_path / "tables/readings.parquet/new.parquet", "readings", new_rows
    )
    resumed_df = clusters.stream_assign_clusters(spark, data_dir, **settings)
    assert resumed_df.count() == len(initial_rows) + 2
    assert resumed_df.filter("reading_id = 9001").first()[1:] == initial_rows[0][1:]


def test_late_arriving_points_are_reported(spark, awkward_dir, reported):
    clusters.stream_hourly_cluster_counts(
        spark, awkward_dir, feed=make_one_file_per_batch_feed(awkward_dir)
    )
    delays = run_sql(
        awkward_dir, f"SELECT received_at - observed_at FROM {USABLE_READINGS}"
    ).fetchall()
    late_delays = [
        delay for (delay,) in delays if delay and delay > timedelta(hours=24)
    ]
    assert reported()["late_points"] == len(late_delays) > 0


@pytest.mark.parametrize("compact_every", [1, 2])
def test_compaction_and_cleanup_preserve_counts(
    spark, awkward_dir, tmp_path, compact_every
):
    job = clusters.stream_hourly_cluster_counts
    settings = dict(
        feed=make_one_file_per_batch_feed(awkward_dir),
        compact_every=compact_every,
        clean_up=True,
    )
    hourly_counts_df = job(spark, awkward_dir, output=str(tmp_path), **settings)
    assert_matches_sql(hourly_counts_df, awkward_dir, PLAIN_SQL[job])
    assert not Path(Journal(spark, str(tmp_path)).superseded_folders()[0]).exists()

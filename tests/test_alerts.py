"""Tests that alerting needs few scans per micro-batch, regardless of its contents."""

from datetime import datetime

from skytypes.storage.journal import Journal
from skytypes.streaming.alerts import stream_cluster_change_alerts
from tests import awkward
from tests.measuring import stages_run

# Feature vectors for two synthetic weather types, and a cluster center for each.
LOW, HIGH = [0.0] * 7, [1.0] * 7
CENTERS = [[-1.0] * 7, [1.0] * 7]


def test_row_count_and_order_check_add_no_batch_scans(spark, tmp_path):
    rows = [
        awkward.make_reading(i, 1, datetime(2024, 1, 1, i), (LOW, HIGH)[i % 2])
        for i in range(6)
    ]
    data_dir = awkward.write_tables(tmp_path, readings=rows)
    with stages_run(spark) as stages:
        alerts_df = stream_cluster_change_alerts(spark, data_dir, centers=CENTERS)
    assert alerts_df.count() == 5
    # Three scans build the scaler and the feed, one caches the batch, and three read the cache.
    assert sum(stage.read_rows > 0 for stage in stages) <= 7


def test_duplicates_and_batches_without_valid_points_leave_state_unchanged(
    spark, tmp_path
):
    january, april, july, october = (
        datetime(2024, month, 2) for month in (1, 4, 7, 10)
    )
    rows = [
        awkward.make_reading(1, None, january, LOW, january),
        awkward.make_reading(2, 7, april, LOW, april),
        awkward.make_reading(3, 7, None, HIGH, july),
        awkward.make_reading(4, 7, july, [None] * 7, july),
        awkward.make_reading(5, 7, october, HIGH, october),
        awkward.make_reading(6, 7, january, LOW, october),
    ]
    data_dir = awkward.write_tables(tmp_path / "tables", readings=rows * 2)
    journal = Journal(spark, str(tmp_path / "output"))
    alerts_df = stream_cluster_change_alerts(
        spark, data_dir, output=journal.root.path, centers=CENTERS
    )
    assert alerts_df.collect() == [(5, 7, october, 0, 1)]
    assert journal.read("last_accepted").collect() == [(5, 7, october, october, 1)]
    april_key = ["2024-04-02T00:00:00.000000", 2]
    october_key = ["2024-10-02T00:00:00.000000", 6]
    assert [c.facts["last_arrival"] for c in journal.commits()] == [
        None,
        april_key,
        april_key,
        october_key,
    ]

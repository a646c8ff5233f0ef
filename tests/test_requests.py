import pytest

from skytypes.operators.kmeans import points as point_sets
from skytypes.plans import requests
from skytypes.storage.journal import Journal
from tests import awkward
from tests.brute_force import (
    assert_good_centers,
    close,
    sizes_and_costs,
    standardize,
    values,
)
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import stop_at_commit


def test_valid_requests_are_fitted_on_requested_station_and_columns(spark, data_dir):
    rows = requests.requested_cluster_runs(spark, data_dir).collect()
    results = {row.request_id: row for row in rows}
    run_requests = (
        "SELECT request_id, station_id, column_list, num_clusters FROM run_requests"
    )
    run_requests = run_sql(data_dir, run_requests).fetchall()
    assert len(results) == len(run_requests)
    for request_id, station_id, column_list, num_clusters in run_requests:
        result = results[request_id]
        if result.status != "done":
            assert result[2:] == (None,) * 4
            continue
        points = standardize(
            values(data_dir, f"station_id = {station_id}", column_list.split(","))
        )
        sizes, costs = sizes_and_costs(points, result.centers)
        assert (result.points, result.sizes) == (len(points), sizes.tolist())
        close(result.cost, costs.sum())
        assert_good_centers(result.centers, points, num_clusters, slack=2)


def test_resumed_run_records_statuses_and_rejection_reasons(
    spark, awkward_dir, tmp_path, caplog, reported
):
    settings = dict(output=str(tmp_path), requests_per_step=5)
    with stop_at_commit(3):
        requests.requested_cluster_runs(spark, awkward_dir, **settings)
    journal = Journal(spark, str(tmp_path))
    assert journal.read("results").filter("status = 'done'").count() == 5
    rows = requests.requested_cluster_runs(spark, awkward_dir, **settings).collect()

    request_ids = [request[0] for request in awkward.run_requests()]
    expected_statuses = [
        (i, "done" if i < 20 else "empty" if i < 30 else "invalid") for i in request_ids
    ]
    assert sorted(row[:2] for row in rows) == expected_statuses
    reasons = dict(journal.read("results").select("request_id", "reason").collect())
    assert all(bool(reasons[i]) == (i >= 30) for i in request_ids)
    assert "station_id" in reasons[33] and "random_state" in reasons[38]
    assert caplog.text.count("refused_request") == 11
    assert_same_rows(
        rows, requests.requested_cluster_runs(spark, awkward_dir).collect()
    )


def read_stored_statuses(spark, output):
    return sorted(row[:2] for row in Journal(spark, output).read("results").collect())


def test_oversized_request_stays_unfinished_without_blocking_others(
    spark, tmp_path, reported
):
    run_requests = [
        awkward.make_request(1),
        awkward.make_request(2, num_clusters=500),
        awkward.make_request(3),
    ]
    data_dir = awkward.write_tables(tmp_path, run_requests=run_requests)
    output = str(tmp_path / "output")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        requests.UnfinishedRequestsError
    ):
        patch.setattr(point_sets, "MAX_RESULT_VALUES", 1000)
        requests.requested_cluster_runs(spark, data_dir, output=output)
    assert read_stored_statuses(spark, output) == [(1, "done"), (3, "done")]
    assert reported()["unfinished_request"] == 2
    rows = sorted(
        requests.requested_cluster_runs(spark, data_dir, output=output).collect()
    )
    assert [row.status for row in rows] == ["done"] * 3
    close(rows[0].centers, rows[2].centers)


def test_standardization_overflow_does_not_block_other_requests(spark, tmp_path):
    extreme_readings = [
        awkward.make_reading(9000 + sign, 50, None, [sign * 1e308] * 7)
        for sign in (-1, 1)
    ]
    tables = dict(
        readings=awkward.readings() + extreme_readings * 2,
        run_requests=[awkward.make_request(1), awkward.make_request(2, station_id=50)],
    )
    data_dir = awkward.write_tables(tmp_path, **tables)
    output = str(tmp_path / "output")
    with pytest.raises(requests.UnfinishedRequestsError):
        requests.requested_cluster_runs(spark, data_dir, output=output)
    assert read_stored_statuses(spark, output) == [(1, "done")]


def test_cheap_requests_are_committed_before_expensive_request_is_interrupted(
    spark, tmp_path
):
    run_requests = [
        awkward.make_request(1, num_clusters=5000),
        awkward.make_request(2),
        awkward.make_request(-3),
    ]
    data_dir = awkward.write_tables(tmp_path, run_requests=run_requests)
    output = str(tmp_path / "output")
    with stop_at_commit(3):
        requests.requested_cluster_runs(spark, data_dir, output=output)
    assert read_stored_statuses(spark, output) == [(-3, "done"), (2, "done")]


def test_skipped_scaler_requests_are_stored_with_reasons(spark, awkward_dir, tmp_path):
    requests.requested_scalers(spark, awkward_dir, output=str(tmp_path))
    skip_reasons = dict(Journal(spark, str(tmp_path)).read("skipped").collect())
    assert sorted(skip_reasons) == [30, 31, 32, 33, 34]
    assert "repeats" in skip_reasons[32] and "avg_wind_speed" in skip_reasons[34]


@pytest.mark.parametrize(
    "job", [requests.requested_scalers, requests.requested_cluster_runs]
)
def test_empty_request_table_returns_no_rows(spark, tmp_path, job):
    assert job(spark, awkward.write_tables(tmp_path, run_requests=[])).count() == 0


def test_requests_on_empty_archive_are_empty_or_invalid(spark, empty_dir):
    rows = requests.requested_cluster_runs(spark, empty_dir).collect()
    assert {row.status for row in rows} == {"empty", "invalid"}

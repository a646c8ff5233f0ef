"""Per-month and per-station models must match brute-force fits on the same rows."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np

from skytypes.plans.drift import refit_on_drift
from skytypes.plans.dry_winds import station_dry_wind_days
from skytypes.plans.models import load_model
from skytypes.schema import FEATURES
from skytypes.storage.journal import Journal
from tests import awkward
from tests.brute_force import (
    assign_clusters,
    read_center_set,
    close,
    lloyd,
    standardize,
    values,
)
from tests.comparing import assert_same_rows
from tests.stopping import stop_at_commit


def epoch_day_sql(timestamp_expr: str) -> str:
    return f"({timestamp_expr}::DATE - DATE '1970-01-01')"


def date_from_epoch_day(epoch_day: float) -> date:
    return date(1970, 1, 1) + timedelta(days=epoch_day)


def expected_months_and_labels(data_dir):
    """Compute the expected monthly drift results and cluster labels by brute force."""
    month_expr = epoch_day_sql("date_trunc('month', received_at)")
    table = values(data_dir, columns=[month_expr, "reading_id", *FEATURES])
    months, labels, model = [], [], None

    def fit_model(month_start, rows):
        centers = lloyd(standardize(rows), read_center_set(data_dir, "base"))[-1]
        return (
            date_from_epoch_day(month_start),
            rows,
            centers,
            assign_clusters(standardize(rows), centers)[1].mean(),
        )

    for month_start in np.unique(table[:, 0]):
        ids, rows = (
            table[table[:, 0] == month_start, 1],
            table[table[:, 0] == month_start, 2:],
        )
        model_month, training_rows, centers, training_cost = model = model or fit_model(
            month_start, rows
        )
        clusters, costs = assign_clusters(standardize(rows, training_rows), centers)
        drifted = bool(costs.mean() > 1.5 * training_cost)
        months.append(
            (
                date_from_epoch_day(month_start),
                model_month,
                len(rows),
                costs.mean(),
                training_cost,
                drifted,
            )
        )
        labels += [
            (int(i), model_month, int(cluster)) for i, cluster in zip(ids, clusters)
        ]
        model = fit_model(month_start, rows) if drifted else model
    return months, labels


def test_refit_on_drift_handles_restarts_and_changed_months(spark, tmp_path):
    month_prefixes = ("2024-03", "2024-06", "2024-07", "2024-11")
    initial_rows = [
        row for row in awkward.readings() if str(row[-2]).startswith(month_prefixes)
    ]
    changed_rows = [
        row
        for row in initial_rows
        if row[-2].month < 7 or (row[-2].month, row[1]) == (7, 92)
    ]
    journal = Journal(spark, str(tmp_path / "output"))
    for name, rows in (("first", initial_rows), ("changed", changed_rows)):
        data_dir = awkward.write_tables(tmp_path / name, readings=rows)
        with stop_at_commit(2):
            refit_on_drift(spark, data_dir, output=journal.root.path)
        months, labels = expected_months_and_labels(data_dir)
        result_df = refit_on_drift(spark, data_dir, output=journal.root.path)
        assert_same_rows(result_df.collect(), months)
        assert_same_rows(journal.read("labels").drop("dist_sq").collect(), labels)
    assert len(journal.commits()) == 4 + 2 and load_model(spark, journal.root.path)


def test_model_is_reused_until_cost_exceeds_drift_threshold(spark, sample_dir):
    months, _ = expected_months_and_labels(sample_dir)
    assert {refitted for *_, refitted in months} == {True, False}
    assert_same_rows(refit_on_drift(spark, sample_dir).collect(), months)


def test_dry_wind_cluster_is_selected_per_station(spark, data_dir, reported):
    actual = station_dry_wind_days(spark, data_dir).collect()
    table = values(
        data_dir, columns=["station_id", epoch_day_sql("observed_at"), *FEATURES]
    )
    initial_centers = read_center_set(data_dir, "base")
    expected = []
    for station in np.unique(table[:, 0]).astype(int).tolist():
        days, rows = table[table[:, 0] == station, 1], table[table[:, 0] == station, 2:]
        centers = lloyd(standardize(rows), initial_centers)[-1]
        labels, _ = assign_clusters(standardize(rows), centers)
        candidates = [
            j
            for j in sorted(set(labels.tolist()))
            if min(centers[j, 3], -centers[j, 6]) > 0.3
        ]
        assert (station in reported()["stations_without_dry_wind"]) == (not candidates)
        if not candidates:
            continue
        dry_cluster, gusts_by_day = max(
            candidates, key=lambda j: centers[j, 3] - centers[j, 6]
        ), defaultdict(list)
        unscaled_center = rows.mean(axis=0) + centers[dry_cluster] * rows.std(
            axis=0, ddof=1
        )
        close(reported()["dry_wind_centers"][station], unscaled_center)
        for day, gust in zip(
            days[labels == dry_cluster], rows[labels == dry_cluster, 5]
        ):
            gusts_by_day[day].append(gust * 2.23694)
        expected += [
            (
                station,
                date_from_epoch_day(day),
                dry_cluster,
                len(gusts),
                max(gusts),
                len(gusts) / sum(days == day),
            )
            for day, gusts in gusts_by_day.items()
        ]
    assert expected
    assert_same_rows(actual, expected)


def test_empty_archive_returns_no_rows(spark, empty_dir):
    assert refit_on_drift(spark, empty_dir).count() == 0
    assert station_dry_wind_days(spark, empty_dir).count() == 0

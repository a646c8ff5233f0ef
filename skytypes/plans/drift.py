"""Drift detection and model retraining."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from skytypes.frames import create_local_dataframe
from skytypes.operators.kmeans.lloyd import Run, run_lloyd
from skytypes.operators.kmeans.model import ClusterModel
from skytypes.operators.periods import Period, collect_periods, take_valid_results
from skytypes.plans.common import standardized_points, read_usable_readings
from skytypes.sources.tables import Centers, SourceLike, read_centers
from skytypes.storage.journal import Journal

_LABELS_SCHEMA = "reading_id bigint, model_month date, cluster_no int, dist_sq double"
_MONTHS_SCHEMA = (
    "received_month date, model_month date, n bigint, cost double, training_cost double, "
    "refitted boolean"
)


def refit_on_drift(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    centers: Centers = "base",
    max_cost_ratio: float = 1.5,
) -> DataFrame:
    """Label the readings received each month with the active model, and refit it on cost drift.

    The initial scaler and centers are fit on the first month. If a month's mean cost exceeds
    ``max_cost_ratio`` times the training cost, a model fit on that month is used for later months.

    Each month is one commit that adds to ``labels`` and saves the next month's model. A rerun
    resumes from the first incomplete or changed month, or starts over if the settings differ.
    """
    journal = Journal.for_job(spark, output, "model-in-service")
    initial_centers = read_centers(spark, source, centers)
    readings = read_usable_readings(spark, source, ["reading_id", "received_at"])
    months = collect_periods(readings, "received_at", "month")
    settings = {"centers": initial_centers.tolist(), "max_cost_ratio": max_cost_ratio}

    txn = journal.begin()
    saved_results = txn.recall("months", [])
    results = (
        take_valid_results(saved_results, months)
        if txn.recall("settings") == settings
        else []
    )
    if len(results) < len(saved_results):
        txn.write_parts(
            "labels",
            create_local_dataframe(spark, [], _LABELS_SCHEMA),
            lit(""),
            _completed_month_names(months, results),
        )
        txn.commit(
            months=results,
            settings=settings,
            **(results[-1]["next"] if results else {}),
        )

    for month in months[len(results) :]:
        version = (
            results[-1]["next"]
            if results
            else _fit_model_version(month, initial_centers)
        )
        labels = _label_month(month, version)
        txn = journal.begin()
        txn.write_parts(
            "labels",
            labels,
            lit(month.start),
            keep=_completed_month_names(months, results),
        )
        row_count, mean_cost = (
            txn.read("labels", str(month.start)).agg(count("*"), avg("dist_sq")).first()
        )
        has_drifted = mean_cost > max_cost_ratio * version["training_cost"]
        outcome = [
            version["model_month"],
            row_count,
            mean_cost,
            version["training_cost"],
            has_drifted,
        ]
        next_version = (
            _fit_model_version(month, initial_centers) if has_drifted else version
        )
        results.append({"period": month.name, "outcome": outcome, "next": next_version})
        txn.commit(months=results, settings=settings, **next_version)

    rows = [
        (month.start, date.fromisoformat(result["outcome"][0]), *result["outcome"][1:])
        for month, result in zip(months, results)
    ]
    return create_local_dataframe(spark, rows, _MONTHS_SCHEMA)


def _completed_month_names(months: list[Period], results: list[dict]) -> list[str]:
    return [str(month.start) for month in months[: len(results)]]


def _fit_model_version(month: Period, initial_centers: np.ndarray) -> dict:
    with standardized_points(month.rows) as (scaler, points):
        (clustering,) = run_lloyd(points, [Run(initial_centers)])
    model = ClusterModel(scaler, clustering.centers).to_dict()
    return {
        "model_month": str(month.start),
        "model": model,
        "training_cost": clustering.mean_cost,
    }


def _label_month(month: Period, version: dict) -> DataFrame:
    model_month = lit(date.fromisoformat(version["model_month"])).alias("model_month")
    labelled_df = ClusterModel.from_dict(version["model"]).label(month.rows)
    return labelled_df.select("reading_id", model_month, "cluster_no", "dist_sq")

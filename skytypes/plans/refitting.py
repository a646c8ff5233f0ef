"""K-means jobs initialized from fixed centers, so results depend only on the input data."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth

from skytypes.frames import create_local_dataframe, iter_pages
from skytypes.operators.kmeans.lloyd import (
    DEFAULT_ITERATIONS,
    Run,
    evaluate_centers,
    run_lloyd,
    trace_convergence,
)
from skytypes.operators.kmeans.model import ClusterModel
from skytypes.operators.kmeans.points import PointSet
from skytypes.operators.periods import collect_periods, take_valid_results
from skytypes.operators.scaling import standardize_by_group
from skytypes.operators.statistics import summarize
from skytypes.plans.common import (
    CLUSTER_SCHEMA,
    get_or_create_model,
    standardized_points,
    read_usable_readings,
)
from skytypes.reporting import report
from skytypes.schema import FEATURES, TIME_ORDER
from skytypes.sources.tables import Centers, SourceLike, read_center_sets, read_centers
from skytypes.storage.journal import Journal

STATIONS_PER_STEP = 10_000


def kmeans_to_convergence(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    centers: Centers = "fine",
    iterations: int = 50,
) -> DataFrame:
    """Run a long k-means fit that checkpoints every iteration and resumes from the last one."""
    journal = Journal.for_job(spark, output, "long-fit")
    readings = read_usable_readings(spark, source)
    model = get_or_create_model(journal, source, centers, readings)
    run = Run(model.centers, max_iterations=iterations)
    if checkpoint := journal.latest():
        saved_centers = ClusterModel.from_dict(checkpoint.facts["model"]).centers
        run = replace(run, centers=saved_centers, **checkpoint.facts["progress"])

    def save_checkpoint(run: Run) -> None:
        journal.begin().commit(
            model=replace(model, centers=run.centers).to_dict(),
            progress={"iterations": run.iterations, "shift": run.shift},
        )

    vectors = model.scaler.transform(readings)
    with PointSet.of(vectors, len(FEATURES)).cached() as points:
        (clustering,) = run_lloyd(points, [run], after_iteration=save_checkpoint)
    rows = [(*row, clustering.iterations) for row in clustering.rows()]
    return create_local_dataframe(spark, rows, f"{CLUSTER_SCHEMA}, rounds int")


def kmeans_cost_by_round(
    spark: SparkSession,
    source: SourceLike,
    *,
    centers: Centers = "base",
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return the cost, center shift and reassignment count per iteration to assess convergence."""
    initial_centers = read_centers(spark, source, centers)
    with standardized_points(read_usable_readings(spark, source)) as (_, points):
        iteration_metrics = trace_convergence(points, initial_centers, iterations)
    schema = "round_no int, cost double, max_shift double, reassigned bigint"
    return create_local_dataframe(spark, iteration_metrics, schema)


def kmeans_holdout_cost(
    spark: SparkSession,
    source: SourceLike,
    *,
    center_sets: Sequence[str] = ("coarse", "base", "fine"),
    last_training_day: int = 24,
) -> DataFrame:
    """Return the mean training and holdout cost for each set of initial centers.

    Each month is split after ``last_training_day``, with the later days held out. The scaler is
    fitted on the training split only. The job fails if there are no usable training rows.
    """
    centers_by_name = read_center_sets(spark, source, center_sets)
    readings = read_usable_readings(spark, source, ["observed_at"])
    is_training = dayofmonth("observed_at") <= last_training_day
    with standardized_points(readings.filter(is_training), allow_empty=False) as (
        scaler,
        points,
    ):
        train_results = run_lloyd(
            points, [Run(centers) for centers in centers_by_name.values()]
        )
    test_points = PointSet.of(
        scaler.transform(readings.filter(~is_training)), len(FEATURES)
    )
    test_results = evaluate_centers(
        test_points, [train.centers for train in train_results]
    )
    return create_local_dataframe(
        spark,
        [
            (name, train.points, test.points, train.mean_cost, test.mean_cost)
            for name, train, test in zip(centers_by_name, train_results, test_results)
        ],
        "set_name string, train_points bigint, test_points bigint, train_cost double, "
        "test_cost double",
    )


def quarterly_warm_start(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    centers: Centers = "base",
) -> DataFrame:
    """Warm-start each quarter from the previous one, keeping cluster numbers stable to track drift.

    The model is checkpointed after each quarter. A rerun resumes from the first quarter that is
    unfinished or whose rows have changed. It reuses the first run's scaler so that all centers stay
    in the same units.
    """
    journal = Journal.for_job(spark, output, "quarters")
    readings = read_usable_readings(spark, source, TIME_ORDER)
    initial_model = get_or_create_model(journal, source, centers, readings)
    quarters = collect_periods(
        readings.filter("observed_at IS NOT NULL"), "observed_at", "quarter"
    )
    fits = take_valid_results(journal.begin().recall("quarters", []), quarters)
    for quarter in quarters[len(fits) :]:
        model = ClusterModel.from_dict(fits[-1]["model"]) if fits else initial_model
        with PointSet.of(
            model.scaler.transform(quarter.rows), len(FEATURES)
        ).cached() as points:
            (clustering,) = run_lloyd(points, [Run(model.centers)])
        fits.append(
            {
                "period": quarter.name,
                "model": replace(model, centers=clustering.centers).to_dict(),
                "sizes": clustering.sizes.tolist(),
                "shifts": np.linalg.norm(
                    clustering.centers - model.centers, axis=1
                ).tolist(),
            }
        )
        journal.begin().commit(quarters=fits, model=fits[-1]["model"])

    rows = [
        (quarter.start, cluster_no, *values)
        for quarter, fit in zip(quarters, fits)
        for cluster_no, values in enumerate(
            zip(fit["model"]["centers"], fit["sizes"], fit["shifts"])
        )
    ]
    cluster_schema = "cluster_no int, center array<double>, size bigint, shift double"
    return create_local_dataframe(
        spark, rows, f"observed_quarter date, {cluster_schema}"
    )


def per_station_kmeans(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    centers: Centers = "coarse",
    stations_per_step: int = STATIONS_PER_STEP,
) -> DataFrame:
    """Fit a separate scaler and k-means model for each station from the same initial centers.

    A station's points stay distributed across their input partitions regardless of its size, and
    each pass covers a batch of ``stations_per_step`` stations. Writes the ``scalers`` and
    ``clusters`` tables. A rerun reports the last saved station and resumes after it. Saved models
    are not refitted when new data arrives; use a new output directory to refit.
    """
    initial_centers = read_centers(spark, source, centers)
    readings = read_usable_readings(spark, source, ["station_id"]).filter(
        "station_id IS NOT NULL"
    )
    journal = Journal.for_job(spark, output, "station-models")
    return fit_each_station(journal, readings, initial_centers, stations_per_step)


def fit_each_station(
    journal: Journal,
    readings: DataFrame,
    initial_centers: np.ndarray,
    stations_per_step: int = STATIONS_PER_STEP,
) -> DataFrame:
    """Fit pending stations from usable readings and return the full ``clusters`` table.

    Progress is checkpointed in the journal's ``scalers`` and ``clusters`` tables.
    """
    spark = journal.spark
    if not journal.latest():
        step = journal.begin()
        step.write("scalers", summarize(readings, FEATURES, by=["station_id"]))
        step.commit(features=FEATURES)
    scalers = journal.read("scalers")
    if (last_station := journal.latest().facts.get("last_station")) is not None:
        report(saved_models_kept_up_to_station=last_station)
        scalers = scalers.filter(col("station_id") > last_station)

    schema = f"station_id bigint, {CLUSTER_SCHEMA}"
    for page in iter_pages(
        scalers.select("station_id"), "station_id", stations_per_step
    ):
        stations = [row.station_id for row in page]
        in_page = col("station_id").between(stations[0], stations[-1])
        vectors = standardize_by_group(
            readings.filter(in_page), FEATURES, "station_id", scalers.filter(in_page)
        )
        with PointSet.of(vectors, len(FEATURES), group="station_id").cached() as points:
            fits = run_lloyd(
                points, [Run(initial_centers, group=station) for station in stations]
            )
        rows = [
            (station, *row)
            for station, fit in zip(stations, fits)
            for row in fit.rows()
        ]
        step = journal.begin()
        step.write("clusters", create_local_dataframe(spark, rows, schema), append=True)
        step.commit(last_station=stations[-1])
    return journal.read("clusters", schema)

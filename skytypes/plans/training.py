"""Seeded k-means training jobs that learn weather types from the full archive."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from skytypes.frames import create_local_dataframe
from skytypes.operators.kmeans.fit import (
    RANDOM,
    KMeansSettings,
    select_best_run,
    fit,
    fit_each_cluster_count,
    fit_runs,
)
from skytypes.operators.kmeans.lloyd import evaluate_centers, run_lloyd
from skytypes.operators.kmeans.model import ClusterModel
from skytypes.operators.kmeans.points import PointSet
from skytypes.operators.kmeans.quality import compute_cluster_overlaps
from skytypes.operators.kmeans.sampling import WeightedSample
from skytypes.operators.kmeans.starts import (
    CandidateSearch,
    choose_initial_centers,
    find_candidates,
)
from skytypes.operators.kmeans.summary import build_coreset
from skytypes.plans.common import (
    build_cluster_table,
    standardized_points,
    read_standardized_readings,
    read_usable_readings,
)
from skytypes.reporting import report
from skytypes.schema import FEATURES
from skytypes.sources.tables import SourceLike, read_center_sets
from skytypes.storage.journal import Journal

MIN_DISTINCT_IN_SAMPLE = 100
# Uniform initialization would miss the same rare spikes in every run; two k-means|| steps find them.
FIVE_RUN_SETTINGS = KMeansSettings(clusters=8, seed=42, start_steps=2, runs=5)


def kmeans_random_start(
    spark: SparkSession,
    source: SourceLike,
    *,
    settings: KMeansSettings = KMeansSettings(clusters=8, seed=42, start_mode=RANDOM),
) -> DataFrame:
    """Fit k-means initialized from random distinct readings; return initial and final centers."""
    with standardized_points(read_usable_readings(spark, source)) as (_, points):
        (initial_centers,) = choose_initial_centers(points, [settings.search()])
        (clustering,) = run_lloyd(points, [settings.run_from(initial_centers)])
    return create_local_dataframe(
        spark,
        [
            (index, initial_centers[index].tolist(), *rest)
            for index, *rest in clustering.rows()
        ],
        "cluster_no int, start_center array<double>, center array<double>, size bigint, "
        "cost double",
    )


def kmeans_parallel_start(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    clusters: int = 64,
    steps: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Choose initial centers with k-means|| and save them as a model for later fits."""
    settings = KMeansSettings(clusters, seed, iterations=0, start_steps=steps)
    step = Journal.for_job(spark, output, "start").begin()
    with standardized_points(read_usable_readings(spark, source)) as (scaler, points):
        initial_clustering = fit(points, settings)
    step.commit(model=ClusterModel(scaler, initial_clustering.centers).to_dict())
    return build_cluster_table(spark, initial_clustering)


def kmeans_best_of_runs(
    spark: SparkSession,
    source: SourceLike,
    *,
    settings: KMeansSettings = FIVE_RUN_SETTINGS,
) -> DataFrame:
    """Fit several random restarts in shared passes over the data and flag the lowest-cost run."""
    with standardized_points(read_usable_readings(spark, source)) as (_, points):
        (runs,) = fit_runs(points, [(0, settings)])
    best = select_best_run(runs)
    return create_local_dataframe(
        spark,
        [
            (run_no, run.centers.tolist(), run.cost, run.points, run is best)
            for run_no, run in enumerate(runs)
        ],
        "run_no int, centers array<array<double>>, cost double, points bigint, is_best boolean",
    )


def kmeans_cluster_stability(
    spark: SparkSession,
    source: SourceLike,
    *,
    settings: KMeansSettings = FIVE_RUN_SETTINGS,
) -> DataFrame:
    """Measure how stable each cluster is across random initializations.

    Each non-empty cluster of the lowest-cost run is matched to the cluster that overlaps it most in
    every other run. An overlap near 1 means that both runs grouped the same points.
    """
    if settings.runs < 2:
        raise ValueError("stability needs at least two runs")
    _, vectors = read_standardized_readings(spark, source)
    with PointSet.of(vectors, len(FEATURES)).cached() as points:
        (runs,) = fit_runs(points, [(0, settings)])
    best = select_best_run(runs)
    overlaps = compute_cluster_overlaps(
        vectors, best.centers, [run.centers for run in runs if run is not best]
    )
    best_matches = overlaps.groupBy("cluster_no", "other_no").agg(
        F.max("overlap").alias("overlap")
    )
    stability = best_matches.groupBy("cluster_no").agg(
        avg("overlap").alias("mean_overlap"), F.min("overlap").alias("min_overlap")
    )
    return (
        build_cluster_table(spark, best)
        .drop("cost", "points")
        .join(stability, "cluster_no")
    )


def kmeans_elbow_curve(
    spark: SparkSession,
    source: SourceLike,
    *,
    settings: KMeansSettings = KMeansSettings(clusters=12, seed=42),
) -> DataFrame:
    """Compute the cost for each k up to ``settings.clusters``, to choose k by the elbow method."""
    with standardized_points(read_usable_readings(spark, source)) as (_, points):
        results = fit_each_cluster_count(points, settings)
    return create_local_dataframe(
        spark,
        [
            (
                k,
                result.centers.tolist(),
                result.sizes.tolist(),
                result.cost,
                result.points,
            )
            for k, result in enumerate(results, start=1)
        ],
        "k int, centers array<array<double>>, sizes array<bigint>, cost double, points bigint",
    )


def kmeans_on_sample(
    spark: SparkSession,
    source: SourceLike,
    *,
    rate: float = 0.1,
    settings: KMeansSettings = KMeansSettings(clusters=8, seed=42),
) -> DataFrame:
    """Fit on a weighted random sample, then evaluate cluster sizes and cost on all readings.

    Outliers are always sampled, with lower weights, so no spike is missed. Falls back to fitting on
    all readings if the sample has fewer than 100 distinct points. Reports the sample size, whether
    the sample was used, and if so the ratio of the true cost to the sample's estimate.
    """
    _, vectors = read_standardized_readings(spark, source)
    all_points = PointSet.of(vectors, len(FEATURES))
    sample = WeightedSample.of_standardized(vectors, len(FEATURES), rate, settings.seed)
    with sample.cached() as points:
        (distinct_points,) = find_candidates(
            points, [CandidateSearch(MIN_DISTINCT_IN_SAMPLE, settings.seed)]
        )
        has_enough_distinct = len(distinct_points) >= MIN_DISTINCT_IN_SAMPLE
        report(sample_points=points.size(), fitted_on_sample=has_enough_distinct)
        sample_result = fit(points, settings) if has_enough_distinct else None
    if not sample_result:
        with all_points.cached() as points:
            return build_cluster_table(spark, fit(points, settings))
    (full_result,) = evaluate_centers(all_points, [sample_result.centers])
    report(
        cost_ratio=full_result.cost / sample_result.cost if sample_result.cost else None
    )
    return build_cluster_table(
        spark, replace(full_result, iterations=sample_result.iterations)
    )


def kmeans_weighted_summary(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    size: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Build a weighted coreset of the archive for evaluating candidate centers cheaply.

    Saves the coreset as ``summary`` along with the scaler. For each set in ``start_centers``,
    reports the signed relative error of its cost on the coreset against its cost on all readings.
    """
    step = Journal.for_job(spark, output, "summary").begin()
    center_sets = read_center_sets(spark, source)
    scaler, vectors = read_standardized_readings(spark, source)
    coreset = build_coreset(vectors, len(FEATURES), size, seed)

    full_results = evaluate_centers(
        PointSet.of(vectors, len(FEATURES)), list(center_sets.values())
    )
    relative_errors = {
        name: coreset.cost(result.centers) / result.cost - 1 if result.cost else 0.0
        for name, result in zip(center_sets, full_results)
    }
    report(cost_errors=relative_errors)

    rows = zip(range(size), coreset.vectors.tolist(), coreset.weights.tolist())
    coreset_df = create_local_dataframe(
        spark, rows, "vector_no int, vector array<double>, weight double"
    )
    step.write("summary", coreset_df)
    step.commit(scaler=asdict(scaler), cost_errors=relative_errors)
    return coreset_df

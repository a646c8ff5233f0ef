"""Run the workflow for a table of requests, each with its own station, columns and settings.

Invalid requests are rejected with a reason and do not affect the others.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, expr, format_string

from skytypes.frames import collect_bounded, create_local_dataframe, iter_pages
from skytypes.functions import units
from skytypes.functions.sqltext import quoted
from skytypes.operators.kmeans.fit import KMeansSettings, fit_runs
from skytypes.operators.kmeans.lloyd import Clustering
from skytypes.operators.kmeans.points import (
    ModelsTooLargeError,
    PointSet,
    repartition_for_fit,
)
from skytypes.operators.request_rules import (
    HAS_LISTED_COLUMNS,
    column_list_error,
    get_allowed_columns,
    parse_requests,
    settings_error,
    with_finite_bits,
)
from skytypes.operators.scaling import standardize_by_group
from skytypes.operators.statistics import describe, pool_statistics, summarize
from skytypes.reporting import report
from skytypes.sources.tables import SourceLike, as_source, read_table
from skytypes.storage.journal import Journal
from skytypes.storage.workspace import snapshot

REQUESTS_PER_STEP = 256
# Work budget for all requests in one step, estimated as centers times passes.
WORK_PER_STEP = 20_000
_MAX_STATIONS_IN_FILTER = 10_000
_REJECTIONS_PER_PAGE = 10_000
_RESULT_SCHEMA = (
    "request_id bigint, status string, points bigint, centers array<array<double>>, "
    "sizes array<bigint>, cost double, reason string"
)


class UnfinishedRequestsError(ValueError):
    """Raised when some valid requests could not be fitted, after all other results are saved."""


class _Result(NamedTuple):
    request_id: int
    status: str
    points: int | None = None
    centers: list[list[float]] | None = None
    sizes: list[int] | None = None
    cost: float | None = None
    reason: str | None = None


def requested_scalers(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Compute per-request means and standard deviations after null filtering and unit conversion.

    Readings are scanned once regardless of the number of requests. They are pre-aggregated by
    station and combination of finite columns, and each request merges the aggregates that cover
    all its columns. Invalid requests are written to ``skipped`` and reported with their reason.
    """
    readings = as_source(source).read(spark, "readings")
    allowed_columns = get_allowed_columns(readings)
    requests = parse_requests(
        read_table(spark, source, "run_requests"), allowed_columns
    )
    requests = requests.withColumn("reason", column_list_error(allowed_columns))
    step = Journal.for_job(spark, output, "requested-scalers").begin()
    step.write(
        "skipped", requests.filter("reason IS NOT NULL").select("request_id", "reason")
    )
    step.commit()
    _report_rejected(step.read("skipped"))

    valid_requests = requests.filter("reason IS NULL")
    summaries = describe(
        _filter_requested_stations(
            with_finite_bits(readings, allowed_columns), valid_requests
        ),
        allowed_columns,
        by=["station_id", "finite_bits"],
        statistics=["mean", "scatter"],
    )
    factor = units.factor_column(col("input_units"), col("output_units"))
    conversion_count = expr("size(converted) - size(array_remove(converted, feature))")
    partials = (
        valid_requests.withColumn("feature", explode("listed"))
        .join(summaries, ["station_id", "feature"])
        .filter(HAS_LISTED_COLUMNS)
        .withColumn("scale", F.pow(factor, conversion_count))
        .select("request_id", "feature", "scale", "n", "mean", "scatter")
    )
    pooled = pool_statistics(partials, ["request_id", "feature"]).dropDuplicates(
        ["request_id", "feature"]
    )
    return pooled.selectExpr(
        "request_id", "feature", "n", "mean * scale AS mean", "std * scale AS std"
    )


def requested_cluster_runs(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    requests_per_step: int = REQUESTS_PER_STEP,
) -> DataFrame:
    """Validate requests and fit the valid ones. The status is ``invalid``, ``empty`` or ``done``.

    Requests run in ascending order of estimated work. Each batch of up to ``requests_per_step``
    shares its passes over the data and is appended to ``results`` in one step; an expensive request
    runs in its own batch. A rerun processes only requests without a result. Unit conversion is
    skipped because standardization cancels any scale factor.

    A valid request whose values overflow, or whose model exceeds the size limit, gets no result. It
    is reported, and :class:`UnfinishedRequestsError` is raised after all other results are saved.
    """
    readings = as_source(source).read(spark, "readings")
    allowed_columns = get_allowed_columns(readings)
    requests = parse_requests(
        read_table(spark, source, "run_requests"), allowed_columns
    )
    reason = coalesce(column_list_error(allowed_columns), settings_error())
    journal = Journal.for_job(spark, output, "requested-runs")
    saved_results = journal.read("results", _RESULT_SCHEMA)
    pending = requests.withColumn("reason", reason).join(
        saved_results, "request_id", "left_anti"
    )

    invalid_requests = pending.filter("reason IS NOT NULL").selectExpr(
        "request_id", "'invalid' AS status", "reason"
    )
    rejected = saved_results.limit(0).unionByName(
        invalid_requests, allowMissingColumns=True
    )
    step = journal.begin()
    step.write("results", rejected, append=True)
    step.commit()
    _report_rejected(step.read("results"))

    valid_requests = pending.filter("reason IS NULL")
    measurements = readings.select("station_id", *map(quoted, allowed_columns))
    requested_readings = snapshot(
        _filter_requested_stations(measurements, valid_requests)
    )
    unfinished_count = 0
    for batch in _batch_by_work(valid_requests, requests_per_step):
        results = _run_request_batch(requested_readings, allowed_columns, batch)
        unfinished_count += len(batch) - len(results)
        step = journal.begin()
        step.write(
            "results",
            create_local_dataframe(spark, results, _RESULT_SCHEMA),
            append=True,
        )
        step.commit()
    if unfinished_count:
        raise UnfinishedRequestsError(
            f"{unfinished_count} requests have no result in {journal.root.path}"
        )
    return journal.read("results").drop("reason")


def _batch_by_work(requests: DataFrame, max_size: int) -> Iterator[list[Row]]:
    """Yield batches of requests in ascending order of estimated work.

    Only a single-request batch may exceed ``WORK_PER_STEP``.
    """
    work = expr("bigint(num_clusters) * (bigint(iterations) + init_steps)")
    sort_key = format_string("%019d %019d", work, "request_id")
    for page in iter_pages(
        requests.withColumns({"work": work, "turn": sort_key}), "turn", max_size
    ):
        batch = []
        for request in page:
            if (
                batch
                and request.work + sum(queued.work for queued in batch) > WORK_PER_STEP
            ):
                yield batch
                batch = []
            batch.append(request)
        yield batch


def _run_request_batch(
    readings: DataFrame, allowed_columns: Sequence[str], requests: Sequence[Row]
) -> list[_Result]:
    """Fit a batch of valid requests, sharing one group of points per station and column set."""
    group_keys = dict.fromkeys(
        (request.station_id, request.listed_bits) for request in requests
    )
    group_ids = {key: group_id for group_id, key in enumerate(group_keys)}
    group_df = _select_group_rows(readings, allowed_columns, group_ids)
    summaries = summarize(group_df, allowed_columns, by=["grp"])
    scalers = {
        row.grp: row for row in collect_bounded(summaries, len(group_ids), "selections")
    }
    finite_scalers = {
        group_id: row
        for group_id, row in scalers.items()
        if np.isfinite(row.mean + row.std).all()
    }

    results, runnable, fit_specs = [], [], []
    for request in requests:
        group_id = group_ids[request.station_id, request.listed_bits]
        if group_id in finite_scalers:
            runnable.append(request)
            fit_specs.append(
                (group_id, _build_kmeans_settings(request, finite_scalers[group_id].n))
            )
        elif group_id in scalers:
            report(unfinished_request=request.request_id, reason="its values overflow")
        else:
            results.append(_Result(request.request_id, "empty"))

    scaler_df = create_local_dataframe(
        readings.sparkSession, finite_scalers.values(), summaries.schema
    )
    group_df = repartition_for_fit(
        group_df, sum(scaler.n for scaler in scalers.values())
    )
    vectors = standardize_by_group(group_df, allowed_columns, "grp", scaler_df)
    with PointSet.of(vectors, len(allowed_columns), group="grp").cached() as points:
        for request, fit in zip(runnable, _fit_all(points, fit_specs)):
            if fit:
                results.append(_build_success_result(request, fit, allowed_columns))
            else:
                report(
                    unfinished_request=request.request_id,
                    reason="its model is too large",
                )
    return results


def _select_group_rows(
    readings: DataFrame,
    allowed_columns: Sequence[str],
    group_ids: Mapping[tuple[int | None, int], int],
) -> DataFrame:
    """Select the usable rows for each (station, requested columns) pair, tagged with its group id.

    Unrequested columns are zero-filled, so they do not affect distances and all groups have
    vectors of the same dimension.
    """
    group_lookup = create_local_dataframe(
        readings.sparkSession,
        [(*key, group_id) for key, group_id in group_ids.items()],
        "station_id bigint, listed_bits bigint, grp bigint",
    )
    masked_exprs = [
        f"IF(getbit(listed_bits, {i}) = 1, {quoted(name)}, 0D) AS {quoted(name)}"
        for i, name in enumerate(allowed_columns)
    ]
    return (
        with_finite_bits(readings, allowed_columns)
        .filter(col("station_id").isin([station for station, _ in group_ids]))
        .join(broadcast(group_lookup), "station_id")
        .filter(HAS_LISTED_COLUMNS)
        .selectExpr("grp", *masked_exprs)
    )


def _build_kmeans_settings(request: Row, num_points: int) -> KMeansSettings:
    return KMeansSettings(
        clusters=min(request.num_clusters, num_points),
        seed=request.random_state,
        iterations=request.iterations,
        start_mode=request.init_mode,
        start_steps=request.init_steps,
    )


def _fit_all(
    points: PointSet, specs: Sequence[tuple[int, KMeansSettings]]
) -> list[Clustering | None]:
    """Fit the models together, recursively halving the batch if it is too large for one pass.

    A model that exceeds the size limit on its own has None as its result.
    """
    try:
        return [run for (run,) in fit_runs(points, specs)]
    except ModelsTooLargeError:
        mid = len(specs) // 2
        return (
            _fit_all(points, specs[:mid]) + _fit_all(points, specs[mid:])
            if mid
            else [None]
        )


def _build_success_result(
    request: Row, fit: Clustering, allowed_columns: Sequence[str]
) -> _Result:
    centers = fit.centers[
        :, [allowed_columns.index(name) for name in request.listed]
    ].tolist()
    return _Result(
        request.request_id, "done", fit.points, centers, fit.sizes.tolist(), fit.cost
    )


def _report_rejected(rejected: DataFrame) -> None:
    for page in iter_pages(
        rejected.select("request_id", "reason"), "request_id", _REJECTIONS_PER_PAGE
    ):
        for request_id, reason in page:
            report(refused_request=request_id, reason=reason)


def _filter_requested_stations(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to the requested stations for predicate pushdown, unless the IN list is too long."""
    stations = (
        requests.select("station_id").distinct().take(_MAX_STATIONS_IN_FILTER + 1)
    )
    if len(stations) > _MAX_STATIONS_IN_FILTER:
        return readings
    return readings.filter(col("station_id").isin([row.station_id for row in stations]))

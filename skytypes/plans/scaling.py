"""Fit and apply scalers over the whole archive."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, str_to_map, struct

from skytypes.frames import collect_bounded, create_local_dataframe
from skytypes.functions.clock import MAX_PERIODS, is_before, period_start
from skytypes.functions.moments import mean_sql, scatter_sql
from skytypes.operators import trailing
from skytypes.operators.conversion import Conversion
from skytypes.operators.periods import content_digest
from skytypes.operators.scaling import Scaler, standardize_by_group
from skytypes.operators.statistics import describe, pool_statistics
from skytypes.operators.vectors import unpack_vector, usable_rows
from skytypes.plans.common import (
    read_readings,
    read_standardized_readings,
    read_usable_readings,
)
from skytypes.reporting import report
from skytypes.schema import FEATURES, HAS_STATION_AND_TIME, READING_KEYS, VECTOR
from skytypes.sources.tables import SourceLike
from skytypes.storage.journal import Journal


def feature_mean_std(
    spark: SparkSession, source: SourceLike, *, conversion: Conversion = Conversion()
) -> DataFrame:
    """Compute each feature's mean and sample standard deviation over all usable readings.

    Wind speeds are converted to mph by default.
    """
    return describe(conversion.apply(read_usable_readings(spark, source)), FEATURES)


def standardize_archive(
    spark: SparkSession, source: SourceLike, *, details: bool = False
) -> DataFrame:
    """Standardize all usable readings with one global scaler.

    If ``details`` is set, also report the scaler's means and standard deviations.
    """
    scaler, vectors = read_standardized_readings(spark, source, ["reading_id"])
    if details:
        report(means=scaler.means, stds=scaler.stds)
    return vectors.select("reading_id", VECTOR)


def standardize_per_station(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Standardize readings per station to remove the effects of altitude and exposure."""
    readings = read_usable_readings(spark, source, ["station_id", "reading_id"])
    vectors = standardize_by_group(readings, FEATURES, "station_id")
    return vectors.select("station_id", "reading_id", VECTOR)


def standardize_trailing_day(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Standardize deduplicated readings against their station's trailing 24-hour window.

    The vectors capture short-term change rather than seasonality, and use no future data.
    """
    readings = read_readings(spark, source, READING_KEYS, where=HAS_STATION_AND_TIME)
    usable_readings = usable_rows(readings, FEATURES)
    return trailing.standardize_trailing_day(
        usable_readings,
        FEATURES,
        key="station_id",
        time="observed_at",
        keep=["reading_id"],
        proxy=readings,
        distinct_by=["reading_id"],
    )


def monthly_feature_drift(
    spark: SparkSession, source: SourceLike, *, frozen_at: str = "2024-04-01"
) -> DataFrame:
    """Measure monthly feature drift against a scaler fitted on readings before ``frozen_at``."""
    readings = read_usable_readings(spark, source, ["observed_at"])
    is_baseline = is_before("observed_at", frozen_at)
    scaler = Scaler.fit(readings.filter(is_baseline), FEATURES, allow_empty=True)
    vectors = scaler.transform(readings.filter(~is_baseline & lit(scaler.rows > 0)))
    month = period_start("observed_at", "month").alias("observed_month")
    z_scores = unpack_vector(vectors.select(month, VECTOR), VECTOR, FEATURES)
    drift = describe(
        z_scores, FEATURES, ["observed_month"], ["mean", "std", "beyond_three"]
    )
    return drift.drop("feature_no").withColumnsRenamed(
        {"mean": "z_mean", "std": "z_std"}
    )


def incremental_scaler_updates(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    replace: Sequence[str] = (),
) -> DataFrame:
    """Update and return monthly scaler versions, each covering all rows received by month end.

    ``replace`` lists the months, such as ``2024-03-01``, whose stored summaries may be overwritten.
    """
    journal = Journal.for_job(spark, output, "scaler-versions")
    add_months(
        journal, read_readings(spark, source, ["reading_id", "received_at"]), replace
    )
    return journal.read("versions")


def add_months(
    journal: Journal, readings: DataFrame, replace: Sequence[str] = ()
) -> None:
    """Upsert summaries for whole months of received readings, in any order.

    ``versions`` is rebuilt from the stored monthly summaries, so earlier readings are never
    rescanned. A stored month may be reloaded unchanged or with later arrivals appended. Any other
    change raises ``ValueError`` unless the month is listed in ``replace``.
    """
    step = journal.begin()
    stored = step.recall("months", {})
    summaries = dict(stored)
    for month, prefix_digest, summary in _summarize_months(readings, stored):
        if (
            month in stored
            and prefix_digest != stored[month]["digest"]
            and month not in replace
        ):
            raise ValueError(
                f"the month {month} is stored with other rows; name it in `replace`"
            )
        if summary.digest != stored.get(month, {}).get("digest"):
            summaries[month] = summary.asDict()
    if step.previous and summaries == stored:
        return
    partials = [
        (date.fromisoformat(month), feature, summary["n"], mean, scatter)
        for month, summary in summaries.items()
        for feature, mean, scatter in zip(
            FEATURES, summary["means"], summary["scatters"]
        )
    ]
    schema = (
        "received_month date, feature string, n bigint, mean double, scatter double"
    )
    monthly_stats = create_local_dataframe(journal.spark, partials, schema)
    step.write(
        "versions", pool_statistics(monthly_stats, ["feature"], up_to="received_month")
    )
    step.commit(months=summaries)


def _summarize_months(readings: DataFrame, stored: Mapping[str, dict]) -> list[Row]:
    """Collect a (month, prefix digest, summary) row for each month of ``received_at``.

    The prefix digest covers rows up to the month's watermark, its last stored arrival time.
    """
    month = period_start("received_at", "month").cast("string")
    watermark_str = lit(
        ",".join(
            f"{name}={summary['last_arrival']}" for name, summary in stored.items()
        )
    )
    watermarks = str_to_map(watermark_str, lit(","), lit("=")).cast(
        "map<string, timestamp_ntz>"
    )
    summary = struct(
        content_digest().alias("digest"),
        F.max("received_at").cast("string").alias("last_arrival"),
        count("*").alias("n"),
        expr(f"array({', '.join(map(mean_sql, FEATURES))}) AS means"),
        expr(f"array({', '.join(map(scatter_sql, FEATURES))}) AS scatters"),
    )
    converted = Conversion().apply(usable_rows(readings, FEATURES))
    prefix_digest = content_digest(col("received_at") <= watermarks[month])
    return collect_bounded(
        converted.groupBy(month).agg(prefix_digest, summary), MAX_PERIODS, "months"
    )

"""Archive profiling: row numbers, counts, missing values, percentiles and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from skytypes.functions.missing import all_present, missing_field_names
from skytypes.operators.cleaning import get_fields
from skytypes.operators.correlation import pairwise_correlations, principal_components
from skytypes.operators.numbering import ROW_NUMBER, with_row_number
from skytypes.operators.statistics import percentiles
from skytypes.plans.common import read_readings, read_usable_readings
from skytypes.schema import FEATURES, READING_KEYS, TIME_ORDER
from skytypes.sources.tables import SourceLike, read_table


def archive_row_numbers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign consecutive row numbers to all readings in time order, null timestamps last."""
    readings = read_table(spark, source, "readings", READING_KEYS)
    return with_row_number(readings, TIME_ORDER)


def every_tenth_reading(
    spark: SparkSession, source: SourceLike, *, step: int = 10
) -> DataFrame:
    """Downsample each station's series by keeping every ``step``-th row in time order."""
    readings = read_readings(
        spark, source, READING_KEYS, where="station_id IS NOT NULL"
    )
    numbered_df = with_row_number(readings, TIME_ORDER, group_by=["station_id"])
    sampled_df = numbered_df.filter(col(ROW_NUMBER) % step == 0)
    return sampled_df.select(
        "station_id", ROW_NUMBER, "reading_id", "observed_at", *FEATURES
    )


def station_counts_and_first_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each registered station's total and feature-complete row counts and first reading."""
    readings = read_readings(spark, source, READING_KEYS)
    first_reading = F.min(struct(isnull("observed_at"), *TIME_ORDER))
    station_stats = readings.groupBy("station_id").agg(
        count("*").alias("row_count"),
        count_if(all_present(get_fields(readings, FEATURES))).alias("kept_count"),
        first_reading.alias("first"),
    )
    stations = read_table(spark, source, "stations")
    return stations.join(station_stats, "station_id", "left").selectExpr(
        "station_id",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(kept_count, 0) AS kept_count",
        "first.reading_id AS first_reading_id",
        "first.observed_at AS first_observed_at",
    )


def missing_value_patterns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each combination of missing features per station, to explain dropped rows."""
    readings = read_readings(spark, source, ["station_id"])
    pattern = missing_field_names(get_fields(readings, FEATURES)).alias("pattern")
    counts = readings.groupBy("station_id", pattern).agg(count("*").alias("n"))
    station_total = F.sum("n").over(Window.partitionBy("station_id"))
    return counts.withColumn("share", col("n") / station_total)


def approx_feature_quantiles(
    spark: SparkSession,
    source: SourceLike,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate feature percentiles per station to reveal skew and outliers that distort a mean."""
    readings = read_usable_readings(spark, source, ["station_id"]).filter(
        "station_id IS NOT NULL"
    )
    return percentiles(readings, FEATURES, "station_id", percents, rank_error)


def feature_correlations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the Pearson correlation of each feature pair.

    Highly correlated features are effectively counted twice in clustering.
    """
    return pairwise_correlations(read_usable_readings(spark, source), FEATURES)


def feature_principal_components(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Run PCA to find the effective dimensionality and the axes for plotting weather types."""
    return principal_components(read_usable_readings(spark, source), FEATURES)

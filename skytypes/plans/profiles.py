"""Jobs for wind profiles: preassembled high-dimensional vectors with one speed per height."""

from pyspark.sql import DataFrame, SparkSession

from skytypes.operators.kmeans.fit import KMeansSettings, cluster_vectors
from skytypes.operators.scaling import Scaler
from skytypes.operators.vectors import unpack_vector, vector_error
from skytypes.plans.common import build_cluster_table
from skytypes.reporting import report
from skytypes.schema import VECTOR
from skytypes.sources.tables import SourceLike, read_table
from skytypes.storage.journal import Journal

NUM_HEIGHTS = 32


def standardize_wind_profiles(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    heights: int = NUM_HEIGHTS,
    details: bool = False,
) -> DataFrame:
    """Standardize the usable profiles independently at each height.

    Profiles with the wrong length or missing values are never truncated or padded; they go to
    ``quarantine`` with the reason. With ``details``, report the means and standard deviations.
    """
    profiles = _read_and_validate_profiles(spark, source, heights)
    txn = Journal.for_job(spark, output, "profiles").begin()
    txn.write("quarantine", profiles.filter("reason IS NOT NULL"))
    txn.commit()

    columns = [f"speed_{height}" for height in range(heights)]
    usable_df = unpack_vector(profiles.filter("reason IS NULL"), "speeds", columns)
    scaler = Scaler.fit(usable_df, columns, allow_empty=True)
    if details:
        report(means=scaler.means, stds=scaler.stds)
    return scaler.transform(usable_df).select("profile_id", VECTOR)


def wind_profile_clusters(
    spark: SparkSession,
    source: SourceLike,
    *,
    heights: int = NUM_HEIGHTS,
    settings: KMeansSettings = KMeansSettings(clusters=50, seed=42),
) -> DataFrame:
    """Cluster the usable profiles without scaling and report the number of unusable profiles."""
    profiles = _read_and_validate_profiles(spark, source, heights)
    usable_df = profiles.filter("reason IS NULL").withColumnRenamed("speeds", VECTOR)
    clustering = cluster_vectors(usable_df, heights, settings)
    report(unusable_vectors=profiles.count() - clustering.points)
    return build_cluster_table(spark, clustering)


def _read_and_validate_profiles(
    spark: SparkSession, source: SourceLike, heights: int
) -> DataFrame:
    profiles = read_table(spark, source, "wind_profiles")
    return profiles.withColumn("reason", vector_error("speeds", heights))

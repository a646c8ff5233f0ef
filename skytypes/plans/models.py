"""Model training, persistence and scoring."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skytypes.functions.clock import is_before
from skytypes.operators.conversion import Conversion
from skytypes.operators.kmeans.fit import KMeansSettings, fit
from skytypes.operators.kmeans.lloyd import Run, run_lloyd
from skytypes.operators.kmeans.model import ClusterModel
from skytypes.operators.vectors import usable_rows
from skytypes.plans.common import (
    build_cluster_table,
    read_readings,
    standardized_points,
)
from skytypes.schema import FEATURES
from skytypes.sources.tables import Centers, SourceLike, read_centers
from skytypes.storage.journal import Journal
from skytypes.storage.workspace import resolve_output_folder


def network_weather_clusters(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    conversion: Conversion = Conversion(),
    settings: KMeansSettings = KMeansSettings(clusters=12, seed=42),
) -> DataFrame:
    """Run the full pipeline over all stations, saving the model and each reading's cluster label.

    The model and the ``labels`` table are committed atomically, so they always match.
    """
    txn = Journal.for_job(spark, output, "network-model").begin()
    readings = read_readings(spark, source, ["reading_id"])
    with standardized_points(conversion.apply(usable_rows(readings, FEATURES))) as (
        scaler,
        points,
    ):
        clustering = fit(points, settings)
    model = ClusterModel(scaler, clustering.centers, conversion)
    txn.write("labels", model.label(readings).select("reading_id", "cluster_no"))
    txn.commit(
        model=model.to_dict(), sizes=clustering.sizes.tolist(), cost=clustering.cost
    )
    return build_cluster_table(spark, clustering)


def score_with_saved_model(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    centers: Centers = "base",
    trained_before: str = "2024-07-01",
) -> DataFrame:
    """Train on past readings, save to ``<output>/model``, then reload and score later readings."""
    output_folder = resolve_output_folder(spark, output, "scoring")
    readings = read_readings(spark, source, ["reading_id", "observed_at"])
    is_training = is_before("observed_at", trained_before)
    train_model(
        readings.filter(is_training),
        read_centers(spark, source, centers),
        f"{output_folder}/model",
    )
    return score_readings(
        readings.filter(~is_training),
        f"{output_folder}/model",
        f"{output_folder}/scores",
    )


def train_model(
    readings: DataFrame, initial_centers: np.ndarray, model_folder: str
) -> None:
    """Fit and save a scaler and k-means centers. Raises an error if there are no usable rows."""
    usable_df = usable_rows(readings, FEATURES)
    with standardized_points(usable_df, allow_empty=False) as (scaler, points):
        (clustering,) = run_lloyd(points, [Run(initial_centers)])
    model = ClusterModel(scaler, clustering.centers)
    Journal(readings.sparkSession, model_folder).begin().commit(model=model.to_dict())


def load_model(spark: SparkSession, model_folder: str) -> ClusterModel:
    """Load the latest model saved in ``model_folder`` by any job."""
    latest_commit = Journal(spark, model_folder).latest()
    if not latest_commit or "model" not in latest_commit.facts:
        raise FileNotFoundError(f"no model is saved in {model_folder}")
    return ClusterModel.from_dict(latest_commit.facts["model"])


def score_readings(
    readings: DataFrame, model_folder: str, output: str | None = None
) -> DataFrame:
    """Label the usable readings using only a saved model, and write the ``labels`` table.

    Raises an error if ``readings`` is missing any of the model's feature columns.
    """
    model = load_model(readings.sparkSession, model_folder)
    txn = Journal.for_job(readings.sparkSession, output, "scores").begin()
    txn.write(
        "labels", model.label(readings).select("reading_id", "cluster_no", "dist_sq")
    )
    txn.commit(model=model.to_dict())
    return txn.read("labels")

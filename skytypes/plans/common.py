"""Helpers shared across jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skytypes.frames import create_local_dataframe
from skytypes.operators.kmeans.assign import with_nearest
from skytypes.operators.kmeans.lloyd import Clustering
from skytypes.operators.kmeans.model import ClusterModel
from skytypes.operators.kmeans.points import PointSet
from skytypes.operators.scaling import Scaler
from skytypes.operators.vectors import usable_rows
from skytypes.reporting import report
from skytypes.schema import FEATURES
from skytypes.sources.tables import Centers, SourceLike, read_centers, read_table
from skytypes.storage.journal import Journal

CLUSTER_SCHEMA = "cluster_no int, center array<double>, size bigint, cost double"


def read_readings(
    spark: SparkSession,
    source: SourceLike,
    extra_columns: Sequence[str] = (),
    where: str | None = None,
) -> DataFrame:
    """Read ``extra_columns`` and the feature columns from the readings table."""
    return read_table(spark, source, "readings", [*extra_columns, *FEATURES], where)


def read_usable_readings(
    spark: SparkSession, source: SourceLike, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return usable_rows(read_readings(spark, source, extra_columns), FEATURES)


def read_standardized_readings(
    spark: SparkSession, source: SourceLike, extra_columns: Sequence[str] = ()
) -> tuple[Scaler, DataFrame]:
    """Fit a scaler on all usable readings and return it with the standardized readings."""
    readings = read_usable_readings(spark, source, extra_columns)
    scaler = Scaler.fit(readings, FEATURES, allow_empty=True)
    return scaler, scaler.transform(readings)


def get_or_create_model(
    journal: Journal,
    source: SourceLike,
    centers: Centers,
    readings: DataFrame | None = None,
) -> ClusterModel:
    """Load the job's model, or create it from ``centers`` and a scaler fit on all usable readings.

    The model is saved in the job's folder, so a resumed job uses the same scaling even if the
    archive has grown. Resuming with different centers raises ``ValueError``. Pass ``readings`` if
    the job has already read them.
    """
    spark = journal.spark
    initial_centers = read_centers(spark, source, centers)
    model_journal = Journal(spark, (journal.root / "model").path)
    if not model_journal.latest():
        readings = read_readings(spark, source) if readings is None else readings
        scaler = Scaler.fit(usable_rows(readings, FEATURES), FEATURES, allow_empty=True)
        model_journal.begin().commit(
            model=ClusterModel(scaler, initial_centers).to_dict()
        )
    model = ClusterModel.from_dict(model_journal.latest().facts["model"])
    if not np.array_equal(model.centers, initial_centers):
        raise ValueError(f"{journal.root.path} belongs to a run with other centers")
    return model


def read_labelled_readings(
    spark: SparkSession,
    source: SourceLike,
    centers: Centers,
    extra_columns: Sequence[str] = (),
) -> tuple[ClusterModel, DataFrame]:
    """Standardize the usable readings, label them by ``centers``, and return the model and rows."""
    cluster_centers = read_centers(spark, source, centers)
    scaler, vectors = read_standardized_readings(spark, source, extra_columns)
    return ClusterModel(scaler, cluster_centers), with_nearest(vectors, cluster_centers)


@contextmanager
def standardized_points(
    rows: DataFrame, columns: Sequence[str] = FEATURES, allow_empty: bool = True
) -> Iterator[tuple[Scaler, PointSet]]:
    """Yield a scaler fit on ``rows`` and the standardized points, cached within the context."""
    scaler = Scaler.fit(rows, columns, allow_empty)
    with PointSet.of(scaler.transform(rows), len(columns)).cached() as points:
        yield scaler, points


def build_cluster_table(spark: SparkSession, clustering: Clustering) -> DataFrame:
    """Return one row per cluster with its center, size, cost and the total point count."""
    report(cost=clustering.cost, iterations=clustering.iterations)
    rows = [(*row, clustering.points) for row in clustering.rows()]
    return create_local_dataframe(spark, rows, f"{CLUSTER_SCHEMA}, points bigint")

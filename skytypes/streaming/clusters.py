"""Streaming jobs that track the weather types of incoming readings.

The scaler is fitted on the archive when a job first starts and is saved with the centers in the
output folder, so a resumed job labels readings with the same model.
"""

from dataclasses import replace
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from skytypes.frames import cached, create_local_dataframe
from skytypes.functions.clock import hour_start
from skytypes.operators.kmeans.model import ClusterModel
from skytypes.operators.kmeans.points import TotalsRequest, PointSet
from skytypes.operators.lookup import join_lookup
from skytypes.operators.selection import get_latest_per_key
from skytypes.plans.common import get_or_create_model, read_readings
from skytypes.reporting import report
from skytypes.schema import (
    FEATURES,
    HAS_STATION_AND_TIME,
    READING_KEYS,
    TIME_ORDER,
    VECTOR,
)
from skytypes.sources.tables import Centers, SourceLike, read_table
from skytypes.storage.journal import Commit, Journal, Step
from skytypes.storage.keyed import KeyedTable
from skytypes.streaming.batches import publish_totals, store_batches
from skytypes.streaming.feeds import Feed, FolderFeed, ReplayFeed


def stream_assign_clusters(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: FolderFeed | None = None,
    centers: Centers = "base",
) -> DataFrame:
    """Label incoming readings and append them to the Parquet table ``<output>/labels``."""
    feed = feed or FolderFeed.of_archive(source)
    journal = Journal.for_job(spark, output, "streamed-labels")
    labelled_df = get_or_create_model(journal, source, centers).label(feed.open(spark))
    labels_df = labelled_df.select(*READING_KEYS, "cluster_no", "dist_sq")
    table_path = (journal.root / "labels").path
    checkpoint_path = (journal.root / "checkpoint").path
    writer = labels_df.writeStream.format("parquet")
    feed.run(writer.options(path=table_path, checkpointLocation=checkpoint_path))
    return spark.read.schema(labels_df.schema).parquet(table_path)


def stream_cluster_totals(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: Feed | None = None,
    centers: Centers = "base",
) -> DataFrame:
    """Maintain the running size and cost of each cluster of a fixed model, including empty ones."""
    feed = feed or FolderFeed.of_archive(source)
    journal = Journal.for_job(spark, output, "cluster-totals")
    model = get_or_create_model(journal, source, centers)
    totals_df = (
        model.label(feed.open(spark))
        .groupBy("cluster_no")
        .agg(count("*").alias("size"), F.sum("dist_sq").alias("cost"))
    )
    zero_rows = [(cluster_no, 0, 0.0) for cluster_no in range(len(model.centers))]
    zeros_df = create_local_dataframe(spark, zero_rows, totals_df.schema)
    return publish_totals(
        totals_df,
        feed,
        journal,
        finish=lambda df: _sum_by_key(df.union(zeros_df), ["cluster_no"]),
    )


def stream_hourly_cluster_counts(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: Feed | None = None,
    centers: Centers = "base",
    max_delay_hours: float = 24,
    compact_every: int = 200,
    clean_up: bool = False,
) -> DataFrame:
    """Maintain ``hours``: the point count and cost per district, observation hour and cluster.

    Lateness depends only on a reading's own event and arrival times. A watermark would make it
    depend on batch boundaries, so each batch writes partial counts instead, which are compacted
    into the monthly partitions every ``compact_every`` batches. ``clean_up`` then deletes this
    run's superseded files. Reports the running count of points dropped as late.
    """
    feed = feed or FolderFeed.of_archive(source)
    journal = Journal.for_job(spark, output, "hourly-counts")
    labelled_df = get_or_create_model(journal, source, centers).label(feed.open(spark))
    is_on_time = col("received_at") - col("observed_at") <= timedelta(
        hours=max_delay_hours
    )
    points_df = labelled_df.filter("observed_at IS NOT NULL").select(
        "station_id",
        when(is_on_time, hour_start("observed_at")).alias("hour_start"),
        "cluster_no",
        lit(1).alias("n"),
        col("dist_sq").alias("cost"),
    )
    keys = ["district", "hour_start", "cluster_no"]
    hours_table = KeyedTable(
        "hours", keys, "hour_start", combine=lambda df: _sum_by_key(df, keys)
    )

    def write_batch(step: Step, batch_df: DataFrame) -> None:
        committed_batches = step.recall("batch_id", -1) + 1
        if clean_up and committed_batches % compact_every == 0:
            journal.remove_own_superseded()
        districts_df = read_table(spark, source, "stations").select(
            "station_id", "district"
        )
        per_station_df = _sum_by_key(
            batch_df, ["station_id", "hour_start", "cluster_no"]
        )
        enriched_df = join_lookup(
            per_station_df, districts_df, "station_id", "left"
        ).drop("station_id")
        with cached(hours_table.combine(enriched_df)) as counts_df:
            late_count = (
                counts_df.filter("hour_start IS NULL").agg(F.sum("n")).first()[0] or 0
            )
            write_counts = (
                hours_table.add
                if (committed_batches + 1) % compact_every
                else hours_table.compact
            )
            write_counts(step, counts_df.filter("hour_start IS NOT NULL"))
        step.facts["late_points"] = late_count + step.recall("late_points", 0)
        report(**step.facts)

    store_batches(points_df, feed, journal, write_batch)
    schema = "district string, hour_start timestamp_ntz, cluster_no int, n bigint, cost double"
    return hours_table.read(journal, schema)


def stream_latest_station_cluster(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: Feed | None = None,
    centers: Centers = "base",
) -> DataFrame:
    """Upsert each station's latest observation into ``stations``, ignoring older late arrivals."""
    feed = feed or FolderFeed.of_archive(source)
    journal = Journal.for_job(spark, output, "latest-clusters")
    labelled_df = get_or_create_model(journal, source, centers).label(feed.open(spark))
    points_df = labelled_df.filter(HAS_STATION_AND_TIME).select(
        "station_id", *TIME_ORDER, "cluster_no", "dist_sq"
    )

    def upsert(step: Step, batch_df: DataFrame) -> None:
        existing_df = journal.read("stations", points_df.schema)
        step.write(
            "stations",
            get_latest_per_key(batch_df.union(existing_df), ["station_id"], TIME_ORDER),
        )

    store_batches(points_df, feed, journal, upsert)
    return journal.read("stations", points_df.schema)


def stream_kmeans_updates(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: Feed | None = None,
    centers: Centers = "base",
) -> DataFrame:
    """Update each center after every batch to the running mean of the points assigned to it.

    A center's ``weight`` counts those points, and earlier batches are never read again. The model
    is saved after each batch. By default the archive is replayed month by month.
    """
    journal = Journal.for_job(spark, output, "moving-centers")
    archive_df = (
        None if feed else read_readings(spark, source, ["reading_id", "received_at"])
    )
    initial_model = get_or_create_model(journal, source, centers, archive_df)
    feed = feed or ReplayFeed(
        archive_df, "month", (journal.root / "replay").path, FEATURES
    )

    def load_state(commit: Commit | None) -> tuple[np.ndarray, np.ndarray]:
        if not commit:
            return initial_model.centers.copy(), np.zeros(
                len(initial_model.centers), dtype=int
            )
        model = ClusterModel.from_dict(commit.facts["model"])
        return model.centers, np.array(commit.facts["weights"])

    def update_centers(step: Step, batch_df: DataFrame) -> None:
        current_centers, weights = load_state(step.previous)
        (totals,) = PointSet.of(batch_df, len(FEATURES)).totals(
            [TotalsRequest(current_centers)]
        )
        sums = weights[:, None] * current_centers + totals.sums
        weights = weights + totals.sizes
        has_new_points = totals.sizes > 0
        current_centers[has_new_points] = (
            sums[has_new_points] / weights[has_new_points, None]
        )
        step.facts.update(
            model=replace(initial_model, centers=current_centers).to_dict(),
            weights=weights.tolist(),
        )

    store_batches(
        initial_model.standardize(feed.open(spark)).select(VECTOR),
        feed,
        journal,
        update_centers,
    )
    final_centers, weights = load_state(journal.latest())
    rows = zip(range(len(final_centers)), final_centers.tolist(), weights.tolist())
    return create_local_dataframe(
        spark, rows, "cluster_no int, center array<double>, weight bigint"
    )


def _sum_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)

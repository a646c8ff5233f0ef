"""Streaming jobs that clean, count and compute statistics for incoming readings."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, greatest, lit

from skytypes.frames import cached
from skytypes.functions.missing import all_present
from skytypes.operators.cleaning import drop_incomplete, get_fields, filter_finite
from skytypes.operators.conversion import Conversion
from skytypes.operators.repeats import merge_duplicates, find_duplicate_key_hashes
from skytypes.operators.statistics import describe
from skytypes.schema import FEATURES, READING_KEYS
from skytypes.sources.tables import SourceLike
from skytypes.storage.journal import Commit, Journal, Step
from skytypes.streaming.batches import publish_totals, store_batches
from skytypes.streaming.feeds import Feed, FolderFeed

MAX_BROADCAST_IDS = 2_000_000


def stream_prepare_readings(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Clean and convert incoming readings, and append each ID to ``readings`` exactly once.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict an ID from a state
    store. Batches are deduplicated against the output table instead.
    """
    feed = feed or FolderFeed.of_archive(source)
    journal = Journal.for_job(spark, output, "streamed-readings")
    complete_df = drop_incomplete(feed.open(spark).select(*READING_KEYS, *FEATURES))
    store_batches(Conversion().apply(complete_df), feed, journal, _append_new_readings)
    return journal.read("readings", complete_df.schema)


def _append_new_readings(step: Step, batch: DataFrame) -> None:
    """Deduplicate a batch and append the readings that are not already stored.

    IDs roughly increase with arrival, so only the few up to the highest stored ID need a lookup.
    """
    keys = ["reading_id"]
    max_stored_id = step.recall("highest_id")
    with cached(find_duplicate_key_hashes(batch, keys)) as duplicate_hashes_df:
        new_df = merge_duplicates(
            batch, keys, duplicate_hashes_df, lambda df: df.dropDuplicates(keys)
        )
        if max_stored_id is not None:
            candidates_df = batch.select("reading_id").filter(
                col("reading_id") <= max_stored_id
            )
            candidate_count, min_id = candidates_df.selectExpr(
                "count(*)", "min(reading_id)"
            ).first()
            if candidate_count:
                existing_df = _read_stored_from_id(step.journal, min_id)
                if candidate_count <= MAX_BROADCAST_IDS:
                    existing_df = existing_df.join(
                        broadcast(candidates_df), "reading_id", "left_semi"
                    )
                new_df = new_df.join(existing_df, "reading_id", "left_anti")
        step.write("readings", new_df, append=True)
    max_id_expr = greatest(F.max("reading_id"), lit(max_stored_id))
    step.facts["highest_id"] = step.read("readings").agg(max_id_expr).first()[0]


def _read_stored_from_id(journal: Journal, min_id: int) -> DataFrame:
    """Read stored readings with IDs of at least ``min_id``, skipping batches that end below it."""

    def reaches_min_id(commit: Commit) -> bool:
        return (
            commit.facts["highest_id"] is not None
            and commit.facts["highest_id"] >= min_id
        )

    recent_commits = itertools.takewhile(reaches_min_id, journal.history())
    return journal.read("readings", history=recent_commits).filter(
        col("reading_id") >= min_id
    )


def stream_kept_counts(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain running counts of total and complete rows per station to detect failing sensors."""
    feed = feed or FolderFeed.of_archive(source)
    readings_df = feed.open(spark)
    counts_df = readings_df.groupBy("station_id").agg(
        count("*").alias("row_count"),
        count_if(all_present(get_fields(readings_df, FEATURES))).alias("kept_count"),
        F.max("received_at").alias("last_received_at"),
    )
    return publish_totals(
        counts_df, feed, Journal.for_job(spark, output, "kept-counts")
    )


def stream_running_scaler(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Each station's running means and deviations of usable readings, speeds in miles per hour."""
    feed = feed or FolderFeed.of_archive(source)
    readings_df = filter_finite(feed.open(spark), FEATURES).filter(
        "station_id IS NOT NULL"
    )
    scalers_df = describe(
        Conversion().apply(readings_df), FEATURES, ["station_id"]
    ).drop("feature_no")
    return publish_totals(
        scalers_df, feed, Journal.for_job(spark, output, "running-scalers")
    )

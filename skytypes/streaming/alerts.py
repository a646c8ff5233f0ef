"""Alerts for changes in a station's weather type."""

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct, when

from skytypes.frames import cached
from skytypes.operators.sequences import with_preceding_max
from skytypes.plans.common import get_or_create_model, read_readings
from skytypes.schema import HAS_STATION_AND_TIME, READING_KEYS
from skytypes.sources.tables import Centers, SourceLike
from skytypes.storage.journal import Journal, Step
from skytypes.streaming.batches import store_batches
from skytypes.streaming.feeds import Feed, ReplayFeed

_ALERTS_SCHEMA = (
    "reading_id bigint, station_id bigint, observed_at timestamp_ntz, from_cluster int, "
    "to_cluster int"
)
_ARRIVAL_ORDER = ["is_new", "received_at", "reading_id"]
# Sort key whose maximum is the last accepted point: the latest observation, with ties broken by
# earliest arrival. The middle fields reverse the arrival order to break those ties.
_RECENCY = """struct(
    observed_at,
    NOT is_new AS is_stored,
    TIMESTAMP_NTZ'1970-01-01 00:00:00' - received_at AS earliness,
    ~reading_id AS lowness,
    cluster_no
)"""


def stream_cluster_change_alerts(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    feed: Feed | None = None,
    centers: Centers = "base",
    period: str = "quarter",
) -> DataFrame:
    """Append to ``alerts`` whenever a station's cluster changes between consecutive readings.

    Readings are processed in arrival order. A reading observed no later than its station's last
    accepted reading is ignored as late or replayed. Each batch is sorted by arrival, and the job
    fails if a batch starts before the last processed arrival. Archive files have no guaranteed
    order, so by default the archive is replayed one ``period`` at a time.
    """
    journal = Journal.for_job(spark, output, "alerts")
    archive_df = (
        None if feed else read_readings(spark, source, [*READING_KEYS, "received_at"])
    )
    model = get_or_create_model(journal, source, centers, archive_df)
    feed = feed or ReplayFeed(archive_df, period, (journal.root / "replay").path)
    labelled_df = model.label(feed.open(spark))
    points_df = labelled_df.select(*READING_KEYS, "received_at", "cluster_no")
    store_batches(
        points_df.filter(HAS_STATION_AND_TIME), feed, journal, _alert_on_changes
    )
    return journal.read("alerts", _ALERTS_SCHEMA)


def _alert_on_changes(step: Step, batch: DataFrame) -> None:
    """Append alerts for a batch's cluster changes and save each station's last accepted point.

    A per-key stateful function would process a station's whole batch in one task. Expressing the
    rule as a running maximum lets it be computed in chunks.
    """
    state_df = step.journal.read("last_accepted", batch.schema)
    points_df = batch.selectExpr("*", "true AS is_new").union(
        state_df.selectExpr("*", "false")
    )
    with cached(points_df):
        metrics = _store_last_accepted(step, points_df)
        _require_later_arrivals(step, metrics["earliest"], metrics["latest"])
        ranked_df = points_df.withColumn("recency", expr(_RECENCY))
        with_previous_df = with_preceding_max(
            ranked_df,
            "recency",
            "last",
            ["station_id"],
            _ARRIVAL_ORDER,
            metrics["points"],
        )
        accepted_df = with_previous_df.filter("observed_at > last.observed_at")
        alerts_df = accepted_df.filter("cluster_no != last.cluster_no").selectExpr(
            *READING_KEYS, "last.cluster_no AS from_cluster", "cluster_no AS to_cluster"
        )
        step.write("alerts", alerts_df.distinct(), append=True)


def _store_last_accepted(step: Step, points_df: DataFrame) -> dict:
    """Write each station's last accepted point and return metrics observed in the same pass.

    The metrics are the number of ``points`` and the ``earliest`` and ``latest`` new arrivals.
    """
    arrival = when(col("is_new"), struct("received_at", "reading_id"))
    stations_df = points_df.groupBy("station_id").agg(
        max_by(struct(*points_df.drop("is_new").columns), expr(_RECENCY)).alias("last"),
        count("*").alias("points"),
        F.min(arrival).alias("earliest"),
        F.max(arrival).alias("latest"),
    )
    stations_df = stations_df.observe(
        observation := Observation(),
        coalesce(F.sum("points"), lit(0)).alias("points"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
    step.write("last_accepted", stations_df.select("last.*"))
    return observation.get


def _require_later_arrivals(
    step: Step, earliest: Row | None, latest: Row | None
) -> None:
    """Raise if the batch starts before the arrival high-water mark; otherwise advance the mark."""
    batch_start, batch_end = (
        row and [row.received_at.isoformat(timespec="microseconds"), row.reading_id]
        for row in (earliest, latest)
    )
    last_arrival = step.recall("last_arrival")
    if batch_start and last_arrival and batch_start < last_arrival:
        raise ValueError(
            f"the feed is out of order: the arrival {batch_start} comes after {last_arrival}"
        )
    step.facts["last_arrival"] = batch_end or last_arrival

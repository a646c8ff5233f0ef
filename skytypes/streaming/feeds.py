"""Streaming sources for readings, which also control how long the query runs."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from skytypes.functions.clock import period_start
from skytypes.operators.periods import content_digest
from skytypes.schema import READINGS_SCHEMA
from skytypes.sources.tables import Files, SourceLike, as_source
from skytypes.storage.journal import Journal


class Feed(Protocol):
    def open(self, spark: SparkSession) -> DataFrame:
        """Return the readings as a streaming DataFrame."""

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query and block until the feed ends."""

    def batch_done(self, batch_id: int) -> None:
        """Called after a batch is committed, and again for the last batch when a job resumes."""


@dataclass(frozen=True)
class FolderFeed(Feed):
    """A feed that streams Parquet files as they appear in a folder.

    Without a trigger ``interval`` such as ``"1 minute"``, the feed ends after processing the files
    available at startup. A backlog is split into batches by ``files_per_batch`` if set, or else by
    ``bytes_per_batch``. If neither is set, it is processed as a single batch.
    """

    path: str
    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = 1 << 40

    @classmethod
    def of_archive(cls, source: SourceLike) -> "FolderFeed":
        """Create a feed over the files of the ``readings`` table."""
        files = as_source(source)
        if not isinstance(files, Files) or files.format != "parquet":
            raise ValueError("only a Parquet archive can be its own feed; name a feed")
        # A glob pattern also matches a single file, which the file stream source otherwise rejects.
        return cls(files.path("{readings}"))

    def open(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(READINGS_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.parquet(self.path)

    def run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class ReplayFeed(Feed):
    """A feed that replays a stored table in arrival order, one batch per ``received_at`` period.

    The selected ``columns`` are staged once in a folder per period, with any number of files; other
    columns are read as null. After each batch, the next folder is moved to the stream's input path.

    Recreating the feed for the same ``folder`` stages only new arrivals. It raises ``ValueError``
    if previously staged arrivals have changed, since they can no longer be replayed in order.
    """

    def __init__(
        self,
        readings: DataFrame,
        period: str,
        folder: str,
        columns: Sequence[str] = ("*",),
    ):
        journal = Journal(readings.sparkSession, folder)
        step = journal.begin()
        staged_until = lit(step.recall("last_arrival")).cast("timestamp_ntz")
        is_new = staged_until.isNull() | (col("received_at") > staged_until)
        staged_digest, digest, last_arrival = readings.agg(
            content_digest(~is_new),
            content_digest(),
            F.max("received_at").cast("string"),
        ).first()
        if staged_digest != step.recall("digest", staged_digest):
            raise ValueError(f"the arrivals that {folder} has played back have changed")
        batch_folders = step.recall("deliveries", [])
        if digest != staged_digest:
            staging_folder = f"waiting-{uuid.uuid4().hex[:8]}"
            arrival_period = period_start("received_at", period).alias("period")
            new_df = readings.filter(is_new).select(*columns, arrival_period)
            new_df.write.parquet(
                (journal.root / staging_folder).path, partitionBy="period"
            )
            names = (journal.root / staging_folder).names()
            batch_folders += [
                f"{staging_folder}/{name}"
                for name in names
                if name.startswith("period=")
            ]
            step.commit(
                deliveries=batch_folders, digest=digest, last_arrival=last_arrival
            )
        self._deliveries = [journal.root / name for name in batch_folders]
        self._inbox = journal.root / "inbox"

    def open(self, spark: SparkSession) -> DataFrame:
        self._inbox.make_folder()
        self._deliver(0)
        reader = spark.readStream.schema(READINGS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._inbox.path)

    def run(self, writer: DataStreamWriter) -> None:
        query = writer.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def batch_done(self, batch_id: int) -> None:
        self._deliver(batch_id + 1)

    def _deliver(self, batch_id: int) -> None:
        if batch_id < len(self._deliveries) and self._deliveries[batch_id].exists():
            self._deliveries[batch_id].move_to(self._inbox / f"{batch_id:06d}")

"""Calendar periods of readings, with content digests for change detection."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when, xxhash64

from skytypes.frames import collect_bounded
from skytypes.functions.clock import MAX_PERIODS, period_start


@dataclass(frozen=True)
class Period:
    """A calendar period beginning on ``start``, with its ``rows`` and their content digest."""

    start: date
    digest: str
    rows: DataFrame

    @property
    def name(self) -> str:
        return f"{self.start} {self.digest}"


def content_digest(condition: Column | None = None) -> Column:
    """Return an aggregate that fingerprints readings, independent of row order and partitioning.

    Only ``reading_id`` is hashed, since rows with the same ID are exact duplicates.
    """
    hashes = xxhash64("reading_id").cast("decimal(28, 0)")
    hashes = hashes if condition is None else when(condition, hashes)
    return concat_ws(":", count(hashes), F.sum(hashes))


def collect_periods(readings: DataFrame, time_col: str, period: str) -> list[Period]:
    """Return the periods that contain readings, oldest first. ``time_col`` must have no nulls."""
    first_day = period_start(time_col, period)
    reading_id = col("reading_id")
    stats_df = readings.groupBy(first_day).agg(
        content_digest(), F.min(reading_id), F.max(reading_id)
    )
    # IDs roughly increase with time, so an ID range filter lets the scan skip other periods.
    return [
        Period(
            start,
            digest,
            readings.filter(reading_id.between(min_id, max_id) & (first_day == start)),
        )
        for start, digest, min_id, max_id in sorted(
            collect_bounded(stats_df, MAX_PERIODS, "periods")
        )
    ]


def take_valid_results(
    results: Sequence[dict], periods: Sequence[Period]
) -> list[dict]:
    """Return the results before the first changed ``period``, since later ones depend on it."""
    pairs = takewhile(
        lambda pair: pair[0]["period"] == pair[1].name, zip(results, periods)
    )
    return [result for result, _ in pairs]

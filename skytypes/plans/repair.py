"""Impute missing values in readings that null filtering would otherwise drop."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from skytypes.functions.missing import all_finite, finite_sql
from skytypes.operators.selection import get_latest_per_key
from skytypes.operators.sequences import with_nearest_values
from skytypes.plans.common import read_readings
from skytypes.reporting import report
from skytypes.schema import FEATURES, HAS_STATION_AND_TIME, WIND_DIRECTIONS
from skytypes.sources.tables import SourceLike
from skytypes.storage.journal import Journal
from skytypes.storage.workspace import snapshot

_KEYS = ["station_id", "observed_at", "reading_id"]


def fill_short_gaps(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    max_gap_minutes: int = 120,
) -> DataFrame:
    """Interpolate missing features from a station's neighboring readings, and write ``repaired``.

    A value is filled if the previous and next finite values are at most ``max_gap_minutes`` apart,
    and is null otherwise. Wind directions are interpolated along the shorter arc. Readings are
    deduplicated by station and timestamp, keeping the highest id. Reports how many rows became
    complete and how many remain incomplete.
    """
    readings = read_readings(spark, source, _KEYS, where=HAS_STATION_AND_TIME)
    deduplicated = snapshot(get_latest_per_key(readings, _KEYS[:2], ["reading_id"]))
    finite_values = deduplicated.selectExpr(
        *_KEYS,
        *(
            f"IF({finite_sql(f)}, struct(observed_at, {f} AS value), NULL) AS {f}"
            for f in FEATURES
        ),
    )
    max_gap = timedelta(minutes=max_gap_minutes)
    fill_exprs = [
        f"coalesce({f}.value, {_interpolated_sql(f, max_gap)}) AS {f}" for f in FEATURES
    ]
    count_sql = " + ".join(
        f"int({f} IS NULL AND {_is_short_gap_sql(f, max_gap)})" for f in FEATURES
    )
    with_neighbors = with_nearest_values(
        finite_values, FEATURES, ["station_id"], ["observed_at"]
    )

    step = Journal.for_job(spark, output, "repaired").begin()
    step.write(
        "repaired",
        with_neighbors.selectExpr(*_KEYS, *fill_exprs, f"{count_sql} AS filled_count"),
    )
    is_complete = all_finite(FEATURES)
    counts = step.read("repaired").select(
        count_if(is_complete & (col("filled_count") > 0)).alias("completed_rows"),
        count_if(~is_complete).alias("incomplete_rows"),
    )
    step.facts.update(counts.first().asDict())
    step.commit()
    report(**step.facts)
    return step.read("repaired")


def _is_short_gap_sql(feature: str, max_gap: timedelta) -> str:
    span = f"{feature}_after.observed_at - {feature}_before.observed_at"
    return f"coalesce({span} <= INTERVAL {max_gap.total_seconds():f} SECONDS, false)"


def _interpolated_sql(feature: str, max_gap: timedelta) -> str:
    before = f"{feature}_before"
    after = f"{feature}_after"
    # Casting an interval truncates to whole seconds, so scale it first to keep microseconds.
    elapsed_us, span_us = (
        f"bigint(({end} - {before}.observed_at) * 1000000)"
        for end in ("observed_at", f"{after}.observed_at")
    )
    delta = f"({after}.value - {before}.value)"
    if feature in WIND_DIRECTIONS:
        arc = f"(180 - pmod(180 - {delta}, 360))"
        angle = f"pmod({before}.value + {arc} * {elapsed_us} / {span_us}, 360)"
        value = f"IF({angle} >= 360 - 1e-6, 0D, {angle})"
    else:
        value = f"{before}.value + {delta} * ({elapsed_us} / {span_us})"
    return f"IF({_is_short_gap_sql(feature, max_gap)}, {value}, NULL)"

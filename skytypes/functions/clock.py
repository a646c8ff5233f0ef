"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc

from skytypes.functions.sqltext import quoted

# Number of months in years 1 to 9999, an upper bound on any list of months or quarters.
MAX_PERIODS = 12 * 9999


def period_start(column: str, period: str) -> Column:
    """Return the first day of the timestamp's ``week``, ``month``, ``quarter`` or ``year``."""
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    return trunc(col(quoted(column)).cast("date"), period)


def is_before(column: str, cutoff: str) -> Column:
    """Check whether the timestamp is before a cutoff such as ``2024-07-01``; null for null input."""
    return col(quoted(column)) < lit(cutoff).cast("timestamp_ntz")


def hour_start(column: str) -> Column:
    return expr(
        f"{_midnight_sql(column)} + make_dt_interval(0, hour({quoted(column)}))"
    )


def micros_of_day(column: str) -> Column:
    """Return microseconds since midnight. Intervals cast to whole seconds, hence the multiplier."""
    return expr(f"bigint(({quoted(column)} - {_midnight_sql(column)}) * 1000000)")


def _midnight_sql(column: str) -> str:
    return f"CAST(date({quoted(column)}) AS timestamp_ntz)"

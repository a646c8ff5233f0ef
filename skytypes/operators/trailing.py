"""Standardize each row against its trailing 24-hour window.

A sliding window frame would re-aggregate each row's history, which is quadratic in the rows per
day. Instead, note that the history of a row at 14:00 is yesterday from 14:00 on plus today before
14:00. So every row is emitted twice, under its own day and as a *carryover* row (``_echo``) under
the next day, and both kinds are sorted by time of day. A row's history is then the original rows
before it and the carryover rows after it: two running aggregates that take linear time and need
no subtraction.

All days in a series' week share a partition, so each row is shuffled once and its carryover is
generated after the shuffle. Only carryover rows that cross into the next week, and those of days
large enough to be sliced, are shuffled separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    desc,
    explode,
    expr,
    lag,
    lit,
    pmod,
    when,
)

from skytypes.frames import get_shuffle_partitions
from skytypes.functions import moments
from skytypes.functions.clock import micros_of_day
from skytypes.functions.moments import Summary
from skytypes.functions.sqltext import quoted
from skytypes.operators.slices import SHARD, SLICE, Sliced, slice_groups
from skytypes.schema import VECTOR

_DAY_KEYS = ("_series", "_day")
# Window partition keys. Including _task lets the windows run without an extra shuffle.
_PARTITION_KEYS = (*_DAY_KEYS, SHARD, "_task")
_IS_CARRYOVER_SQL = "_place % 2 = 1 AS _echo"
# The two halves of the trailing window, each with its row predicate and sort direction.
_WINDOW_HALVES = {"_echoes": ("_echo", "DESC"), "_today": ("NOT _echo", "ASC")}


def standardize_trailing_day(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    time: str,
    keep: Sequence[str],
    proxy: DataFrame | None = None,
    distinct_by: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``history_rows`` and standardized vector.

    A row's history is its key's rows from exactly 24 hours before it up to, but not including,
    its own time. The vector is null if the history has fewer than two rows. Timestamps must be
    timezone-naive and non-null, and the columns must be finite doubles. ``proxy`` is a cheaper
    table with similar keys and times, used to sample slice boundaries. Rows that match on
    ``distinct_by``, a subset of ``keep``, must be exact duplicates and are counted once.
    """
    positioned = _with_day_position(df, key, time).select(
        *_DAY_KEYS, "_place", *keep, *columns
    )
    proxy = (
        None
        if proxy is None
        else _with_carryover_rows(_with_day_position(proxy, key, time))
    )
    sliced = slice_groups(
        _with_carryover_rows(positioned), _DAY_KEYS, ["_place"], proxy
    )
    if sliced.has_cuts:
        large_day_rows, small_day_rows = _split_by_sliced_days(positioned, sliced)
        # Slices are aggregated before they are sorted, so deduplicate them up front.
        large_day_rows = (
            large_day_rows.dropDuplicates(list(distinct_by))
            if distinct_by
            else large_day_rows
        )
        sliced = sliced.applied_to(_with_carryover_rows(large_day_rows))
        entries = _repartition_entries(small_day_rows, sliced.rows)
    else:
        entries = _repartition_entries(positioned)
    if distinct_by:
        entries = _deduplicate_entries(entries, distinct_by)

    width = len(columns)
    input_columns = list(map(quoted, (*keep, *columns)))
    entries = entries.selectExpr("*", _IS_CARRYOVER_SQL)
    result = _add_half_window_summaries(entries, "_echoes", columns, mixed=True).filter(
        "NOT _echo"
    )
    if sliced.has_cuts:
        result = sliced.join_per_slice(result, _summarize_other_slices(sliced, columns))
        merged_exprs = _merge_summaries("_echoes", "_other", "_echoes", width)
        result = result.selectExpr(
            *_PARTITION_KEYS, "_place", *input_columns, *merged_exprs
        )
    result = _add_half_window_summaries(result, "_today", columns, mixed=False)
    result = result.selectExpr(
        *input_columns, *_merge_summaries("_echoes", "_today", "_history", width)
    )

    history = _get_summaries("_history", width)
    z_scores = [
        moments.z_score_sql(quoted(column), summary.mean, summary.std())
        for column, summary in zip(columns, history)
    ]
    return result.selectExpr(
        *map(quoted, keep),
        f"bigint({history[0].n}) AS history_rows",
        f"IF({history[0].n} > 1, array({', '.join(z_scores)}), NULL) AS {VECTOR}",
    )


def _with_day_position(df: DataFrame, key: str, time: str) -> DataFrame:
    """Add ``_series``, ``_day`` and ``_place``, an even-valued sort position within the day."""
    return df.withColumns(
        {
            "_series": col(key),
            "_day": col(time).cast("date"),
            "_place": 2 * micros_of_day(time),
        }
    )


def _with_carryover_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Copy all rows, or those matching ``condition``, to the next day at the odd ``_place + 1``."""
    offsets = (
        lit([0, 1])
        if condition is None
        else when(condition, lit([0, 1])).otherwise(lit([0]))
    )
    shifted = {
        "_day": date_add("_day", "_step"),
        "_place": col("_place") + col("_step"),
    }
    return df.withColumn("_step", explode(offsets)).withColumns(shifted).drop("_step")


def _split_by_sliced_days(df: DataFrame, sliced: Sliced) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fall in or carry over to a sliced day, and the rest."""
    days = sliced.cut_groups().selectExpr(
        "_series AS _busy_series",
        "explode(array(_day, date_sub(_day, 1))) AS _busy_day",
    )
    days = broadcast(days)
    join_condition = expr("_series <=> _busy_series AND _day = _busy_day")
    return df.join(days, join_condition, "left_semi"), df.join(
        days, join_condition, "left_anti"
    )


def _repartition_entries(
    df: DataFrame, sliced_entries: DataFrame | None = None
) -> DataFrame:
    """Partition rows, their carryovers and any sliced entries by their day's or shard's ``_task``."""
    df = df.selectExpr(
        "*",
        f"int(NULL) AS {SLICE}",
        f"int(NULL) AS {SHARD}",
        "weekday(_day) < 6 AS _echo_later",
    )
    entries = _with_carryover_rows(df, ~col("_echo_later"))
    if sliced_entries is not None:
        entries = entries.union(
            sliced_entries.withColumn("_echo_later", lit(False))[entries.columns]
        )
    # Assign a series' weeks round-robin; hashing would put several large weeks in one partition.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    week = "coalesce(datediff(trunc(_day, 'week'), DATE'1970-01-05') DIV 7, 0)"
    entries = entries.withColumn(
        "_task", expr(f"int(pmod(hash(_series, {SHARD}) + {week}, {num_partitions}))")
    )
    return _with_carryover_rows(
        entries.repartitionById(num_partitions, "_task"), col("_echo_later")
    )


def _deduplicate_entries(entries: DataFrame, distinct_by: Sequence[str]) -> DataFrame:
    """Drop duplicate entries, which are adjacent in the sort the carryover window already needs.

    Row order within a timestamp affects floating-point rounding. Ties follow the partitioning of
    ``dropDuplicates``, so deduplicating here or upstream gives the same rounding.
    """
    dedup_keys = list(map(quoted, distinct_by))
    partition_id = pmod(
        F.hash(*dedup_keys), lit(get_shuffle_partitions(entries.sparkSession))
    )
    window = Window.partitionBy(*_PARTITION_KEYS).orderBy(
        desc("_place"), partition_id, *dedup_keys
    )
    is_duplicate = lit(True)
    for name in ("_place", *dedup_keys):
        is_duplicate &= lag(name).over(window).eqNullSafe(col(name))
    return (
        entries.withColumn("_is_copy", is_duplicate)
        .filter("NOT _is_copy")
        .drop("_is_copy")
    )


def _add_half_window_summaries(
    df: DataFrame, half: str, columns: Sequence[str], mixed: bool
) -> DataFrame:
    """Add running summaries for one half of each row's trailing window, within the row's slice.

    Masking the other half's entries widens every row, so it is only done when ``mixed`` indicates
    that ``df`` contains both halves.
    """
    predicate, direction = _WINDOW_HALVES[half]
    window = (
        f"PARTITION BY {', '.join(_PARTITION_KEYS)} ORDER BY _place {direction} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    count, values = "count(*)", list(map(quoted, columns))
    if mixed:
        count, values = f"count_if({predicate})", [
            f"IF({predicate}, {v}, NULL)" for v in values
        ]
    summaries = [
        moments.running_summary(f"{count} OVER ({window})", value, window)
        for value in values
    ]
    return df.selectExpr("*", *_alias_summaries(half, summaries))


def _summarize_other_slices(sliced: Sliced, columns: Sequence[str]) -> DataFrame:
    """For each slice, summarize original rows in earlier slices and carryovers in later ones."""
    width = len(columns)
    totals = [
        Summary("count(*)", moments.mean_sql(c), moments.scatter_sql(c))
        for c in columns
    ]
    grouped = (
        sliced.cut_rows()
        .selectExpr("*", _IS_CARRYOVER_SQL)
        .groupBy(*_DAY_KEYS, SLICE, "_echo")
    )
    partials = grouped.agg(*map(expr, _alias_summaries("_part", totals)))
    for half, (predicate, direction) in _WINDOW_HALVES.items():
        base_window = (
            f"PARTITION BY {', '.join(_DAY_KEYS)} ORDER BY {SLICE} {direction}"
        )
        window = f"{base_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        masked = [
            Summary(*(f"IF({predicate}, {value}, NULL)" for value in summary))
            for summary in _get_summaries("_part", width)
        ]
        pivots = [
            f"first({summary.mean}, true) OVER ({base_window}) AS {half}_pivot{i}"
            for i, summary in enumerate(masked)
        ]
        pooled = [
            moments.pool_summaries(s, f"{half}_pivot{i}", window)
            for i, s in enumerate(masked)
        ]
        partials = partials.selectExpr("*", *pivots).selectExpr(
            "*", *_alias_summaries(half, pooled)
        )
    merged_exprs = _merge_summaries("_echoes", "_today", "_other", width)
    return partials.filter("NOT _echo").selectExpr(SLICE, *merged_exprs)


def _get_summaries(prefix: str, width: int) -> list[Summary]:
    """Return references to the summary columns that :func:`_alias_summaries` named with a prefix."""
    count_col = f"{prefix}_n"
    return [
        Summary(count_col, f"{prefix}_mean{i}", f"{prefix}_scatter{i}")
        for i in range(width)
    ]


def _alias_summaries(prefix: str, summaries: Sequence[Summary]) -> list[str]:
    """Build prefixed select expressions for each feature's summary, with one shared count."""
    exprs = [f"{summaries[0].n} AS {prefix}_n"]
    for i, summary in enumerate(summaries):
        exprs.append(f"{summary.mean} AS {prefix}_mean{i}")
        exprs.append(f"{summary.scatter} AS {prefix}_scatter{i}")
    return exprs


def _merge_summaries(
    left_prefix: str, right_prefix: str, output_prefix: str, width: int
) -> list[str]:
    pairs = zip(_get_summaries(left_prefix, width), _get_summaries(right_prefix, width))
    return _alias_summaries(
        output_prefix, [moments.merge_summaries(a, b) for a, b in pairs]
    )

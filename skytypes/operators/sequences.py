"""Window operators that compare each row with the preceding rows in its series.

Long series are processed in slices. Only the rows at slice boundaries need a second pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from skytypes.operators.selection import get_latest_per_key
from skytypes.operators.slices import SHARD, SLICE, Sliced, slice_groups
from skytypes.storage.workspace import snapshot


@dataclass(frozen=True)
class SeriesSpec:
    """Definition of a labelled time series. The key, time and label must not be null.

    Rows are deduplicated by key and time, keeping the highest ``version``. Two rows are
    *neighbors* if they are consecutive in a series and at most ``max_gap`` apart.
    """

    key: str
    time: str
    label: str
    version: str
    max_gap: timedelta

    def within_slice(self) -> WindowSpec:
        """Return a per-slice window that reuses the sort order produced by deduplication."""
        return Window.partitionBy(self.key, SHARD).orderBy(self.time)

    def neighbor_label(self, window: WindowSpec, start: str, end: str) -> Column:
        """Return the previous row's label, or null if the gap to this row exceeds ``max_gap``."""
        is_within_gap = col(start) - lag(end).over(window) <= lit(self.max_gap)
        return when(is_within_gap, lag(self.label).over(window))


def count_transitions(
    df: DataFrame, series: SeriesSpec, proxy: DataFrame | None = None
) -> DataFrame:
    """Count label transitions between neighbors, as ``from_label``, ``to_label`` and ``n``.

    ``proxy`` is a cheaper table with similar keys and times, used to sample slice boundaries.
    """
    key = series.key
    time = series.time
    label = series.label
    sliced = _with_previous_label(df, series, [], proxy)
    boundary = when(col("_border"), struct(key, time, "_opens"))
    counts = sliced.rows.groupBy("_neighbor", label, boundary.alias("border")).count()
    if sliced.has_cuts:
        counts = snapshot(counts)
        boundary_rows = counts.filter("border IS NOT NULL").select(
            "border.*", label, "count"
        )
        previous_label = series.neighbor_label(
            Window.partitionBy(key).orderBy(time), time, time
        )
        cross_slice_counts = boundary_rows.withColumn(
            "_neighbor", previous_label
        ).filter("_opens")
        counts = counts.unionByName(cross_slice_counts, allowMissingColumns=True)
    return (
        counts.filter("_neighbor IS NOT NULL")
        .groupBy(col("_neighbor").alias("from_label"), col(label).alias("to_label"))
        .agg(F.sum("count").alias("n"))
    )


def find_episodes(
    df: DataFrame, series: SeriesSpec, peak: str, proxy: DataFrame | None = None
) -> DataFrame:
    """Sessionize each series into episodes: maximal runs of neighbors with the same label.

    Returns each episode's key, ``started_at``, ``ended_at``, label, row count ``n`` and the
    maximum of the ``peak`` column. See :func:`count_transitions` for ``proxy``.
    """
    key, label = series.key, series.label

    def sessionize(
        intervals: DataFrame, group_by: Sequence[str], window: WindowSpec
    ) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        episode_id = count_if(~col("_neighbor").eqNullSafe(col(label))).over(
            running_window
        )
        return (
            intervals.withColumn("_chain", episode_id)
            .groupBy(*group_by, "_chain", label)
            .agg(
                F.min("started_at").alias("started_at"),
                F.sum("n").alias("n"),
                *(
                    F.max(name).alias(name)
                    for name in ("ended_at", peak, "_opens", "_border")
                ),
            )
            .drop("_chain", SHARD)
        )

    sliced = _with_previous_label(df, series, [peak], proxy)
    time = col(series.time)
    row_intervals = sliced.rows.withColumns(
        {"started_at": time, "ended_at": time, "n": lit(1)}
    )
    episodes = sessionize(row_intervals, [key, SHARD], series.within_slice())
    if sliced.has_cuts:
        episodes = snapshot(episodes)
        key_window = Window.partitionBy(key).orderBy("started_at")
        previous_label = when(
            col("_opens"), series.neighbor_label(key_window, "started_at", "ended_at")
        )
        boundary_episodes = episodes.filter("_border").withColumn(
            "_neighbor", previous_label
        )
        episodes = episodes.filter("NOT _border").unionByName(
            sessionize(boundary_episodes, [key], key_window)
        )
    return episodes.select(key, "started_at", "ended_at", label, "n", peak)


def with_preceding_max(
    df: DataFrame,
    value_col: str,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` over the preceding rows in each group.

    Rows that tie on ``order_by`` may or may not count as preceding one another. Pass
    ``row_count``, if known, to avoid an extra scan.
    """
    sliced = slice_groups(df, group_by, order_by, row_count=row_count)
    preceding_window = sliced.window().rowsBetween(Window.unboundedPreceding, -1)
    result = sliced.rows.withColumn(output_col, F.max(value_col).over(preceding_window))
    if sliced.has_cuts:
        slice_maxima = (
            sliced.cut_rows()
            .groupBy(SLICE, *group_by)
            .agg(F.max(value_col).alias(value_col))
        )
        prior_maxima = slice_maxima.select(
            SLICE, F.max(value_col).over(sliced.earlier_slices()).alias("_carried")
        )
        result = sliced.join_per_slice(result, prior_maxima).withColumn(
            output_col, greatest(output_col, "_carried")
        )
    return result.select(*df.columns, output_col)


def with_nearest_values(
    df: DataFrame,
    value_cols: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_after``: the previous and next non-null values.

    Only rows whose values are null may tie on ``order_by``. ``df`` is scanned several times.
    """
    sliced = slice_groups(df, group_by, order_by)
    directions = [("before", "lag", max_by), ("after", "lead", min_by)]
    specs = [
        (f"{column}_{suffix}", column, *funcs)
        for column in value_cols
        for suffix, *funcs in directions
    ]
    result = sliced.rows.withColumns(
        {
            name: _first_non_null(offset_fn, column, sliced.window())
            for name, column, offset_fn, _ in specs
        }
    )
    if sliced.has_cuts:
        sort_key = struct(*order_by)
        group_window = Window.partitionBy(*group_by).orderBy(SLICE)
        boundary_aggs = [
            agg_fn(column, when(isnotnull(column), sort_key)).alias(name)
            for name, column, _, agg_fn in specs
        ]
        fill_exprs = [
            _first_non_null(offset_fn, n, group_window).alias(f"_{n}")
            for n, _, offset_fn, _ in specs
        ]
        fill_values = (
            sliced.cut_rows()
            .groupBy(SLICE, *group_by)
            .agg(*boundary_aggs)
            .select(SLICE, *fill_exprs)
        )
        result = sliced.join_per_slice(result, fill_values)
        result = result.withColumns(
            {name: coalesce(name, f"_{name}") for name, *_ in specs}
        )
    return result.select(*df.columns, *(name for name, *_ in specs))


def _first_non_null(offset_fn: str, column: str, window: WindowSpec) -> Column:
    return expr(f"{offset_fn}({column}) IGNORE NULLS").over(window)


def _with_previous_label(
    df: DataFrame,
    series: SeriesSpec,
    extra_cols: Sequence[str],
    proxy: DataFrame | None,
) -> Sliced:
    """Deduplicate by key and time, then add the previous label and boundary flags per slice.

    ``_neighbor`` is the preceding neighbor's label, ``_opens`` flags a slice's first row, and
    ``_border`` flags the first and last rows of each slice in a series that was split.
    """
    key, time = series.key, series.time
    projected = df.select(key, time, series.version, series.label, *extra_cols)
    sliced = slice_groups(projected, [key], [time], proxy)
    # A skewed timestamp deduplicates to one row, so its slice needs no sharding.
    result = sliced.rows.select(*projected.columns, col(SLICE).alias(SHARD))
    if not sliced.has_crowds:
        # With no skewed keys to reduce map-side, the aggregate and window can share one shuffle.
        result = result.repartition(key, SHARD)
    window = series.within_slice()
    is_first = lag(time).over(window).isNull()
    is_last = lead(time).over(window).isNull()
    result = get_latest_per_key(
        result, [key, SHARD, time], [series.version]
    ).withColumns(
        {
            "_neighbor": series.neighbor_label(window, time, time),
            "_opens": is_first,
            "_border": col(SHARD).isNotNull() & (is_first | is_last),
        }
    )
    return replace(sliced, rows=result)

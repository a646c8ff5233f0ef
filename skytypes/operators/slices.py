"""Split large groups into contiguous slices, so that no window sorts a large group in one task.

Slice boundaries are quantiles of a small sample of the keys, so they adapt to skew: a high-volume
station, day or single timestamp is split as finely as needed. Operators run their window within
each slice, then correct the results at the boundaries using a table with one or two rows per
slice. The sample affects only load balancing; results don't depend on it.

If station 92 has boundaries at 08:00, 12:00, 12:00, 12:00 and 17:00, its rows get these IDs::

    time                  slice   shard
    up to 08:00             1       1
    then before 12:00       3       3
    exactly 12:00           5     5 or 7     a *skewed* key
    then up to 17:00        9       9
    later                  10      10

``repartitionByRange`` doesn't work here: it samples new boundaries in every job, so two passes
wouldn't agree on them, and a window over its partitions would shuffle the rows again.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    spark_partition_id,
    when,
)

from skytypes.frames import create_local_dataframe, get_shuffle_partitions
from skytypes.functions.sqltext import pushdown_barrier_sql, quoted
from skytypes.operators.selection import asc_nulls_last

# Slice ID. Increases with the sort order and is unique across groups. Null in unsplit groups.
SLICE = "_slice"
# Like SLICE, except that a skewed key, whose rows alone fill several tasks, has several shards.
SHARD = "_shard"
# Whether the row's key is skewed. If so, its slice contains no other key.
SKEWED = "_crowded"

MAX_BOUNDARIES = 1 << 15
# Each boundary ends one slice and may also start the last slice of its group.
MAX_SLICES = 2 * MAX_BOUNDARIES
# Slices are hash-partitioned, so each partition needs many of them to balance the load.
_SLICES_PER_PARTITION = 15
_SAMPLES_PER_SLICE = 16
# Each range spans several slices so that their sampling errors average out.
_MIN_RANGE_BOUNDARIES = 4


@dataclass(frozen=True)
class Sliced:
    """A DataFrame with SLICE, SHARD and SKEWED columns, plus its sampled slice boundaries."""

    rows: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]
    # A single row with the boundary array, and for each boundary the number of later duplicates.
    cut_keys: DataFrame
    repeats: Sequence[int]

    @property
    def cuts(self) -> int:
        return len(self.repeats)

    @property
    def has_cuts(self) -> bool:
        return self.cuts > 0

    @property
    def has_crowds(self) -> bool:
        return any(self.repeats)

    def applied_to(self, df: DataFrame) -> "Sliced":
        """Slice another DataFrame at the same boundaries."""
        return _slice_at_boundaries(
            df, self.group_by, self.order_by, self.cut_keys, self.repeats
        )

    def cut_groups(self) -> DataFrame:
        """Return each boundary's group key. MAX_BOUNDARIES keeps this small enough to broadcast."""
        fields = [f"group{i} AS {quoted(name)}" for i, name in enumerate(self.group_by)]
        return self.cut_keys.selectExpr("inline(cuts)").selectExpr(*fields)

    def window(self) -> WindowSpec:
        """Return an ordered window over each shard or unsplit group."""
        return Window.partitionBy(*self.group_by, SHARD).orderBy(
            *asc_nulls_last(self.order_by)
        )

    def ranges(self) -> tuple[int, Column]:
        """Bucket ungrouped rows into even, contiguous shard ranges; return (count, range ID)."""
        num_ranges = min(
            get_shuffle_partitions(self.rows.sparkSession),
            self.cuts // _MIN_RANGE_BOUNDARIES + 1,
        )
        return num_ranges, expr(
            f"int(coalesce({SHARD}, 0) * {num_ranges} DIV {2 * self.cuts + 1})"
        )

    def cut_rows(self) -> DataFrame:
        """Return the rows of the split groups. They span at most MAX_SLICES slices or shards."""
        return self.rows.filter(col(SLICE).isNotNull())

    def earlier_slices(self) -> WindowSpec:
        """Return a window over a group's preceding slices, for a table with one row per slice."""
        group_window = Window.partitionBy(*self.group_by).orderBy(SLICE)
        return group_window.rowsBetween(Window.unboundedPreceding, -1)

    @staticmethod
    def join_per_slice(df: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Left-join one row per slice. MAX_SLICES keeps that table small enough to broadcast."""
        return df.join(broadcast(per_slice), SLICE, "left")


def slice_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    proxy: DataFrame | None = None,
    row_count: int | None = None,
) -> Sliced:
    """Cut the groups that are large for ``spark.sql.shuffle.partitions``. No row moves yet.

    ``proxy`` is a table with about the same keys that is cheaper to sample than ``df``. A caller
    that knows the sampled table's ``row_count`` saves a pass over it.
    """
    keys = (df if proxy is None else proxy).selectExpr(
        f"{_sort_key_sql(group_by, order_by)} AS key"
    )
    return _slice_at_boundaries(
        df, group_by, order_by, *_sample_boundaries(keys, len(group_by), row_count)
    )


def _slice_at_boundaries(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    boundaries_df: DataFrame,
    repeats: Sequence[int],
) -> Sliced:
    if not repeats:
        result = df.selectExpr(
            "*", f"int(NULL) AS {SLICE}", f"int(NULL) AS {SHARD}", f"false AS {SKEWED}"
        )
        return Sliced(result, group_by, order_by, boundaries_df, repeats)

    sort_key = _sort_key_sql(group_by, order_by)
    boundaries = boundaries_df.scalar()
    result = _search_boundaries(
        df.selectExpr("*", f"{sort_key} AS _key"), boundaries, len(repeats)
    )
    # Odd slices end at a boundary; even slices run to the end of their group.
    slice_id = (
        f"CASE WHEN {_same_group_sql('_key', '_upper', len(group_by))} THEN 2 * _below + 1 "
        f"WHEN {_same_group_sql('_key', '_lower', len(group_by))} THEN 2 * _below END"
    )
    shard_id, is_skewed = slice_id, "false"
    if any(repeats):
        # Slices between duplicate boundaries would be empty, so reuse them as that key's shards.
        shard_counts = create_local_dataframe(
            df.sparkSession, [(repeats,)], "repeats array<int>"
        ).scalar()
        result = result.withColumns(
            {"_shards": get(shard_counts, "_below"), "_partition": spark_partition_id()}
        )
        is_skewed = "(_key <=> _upper AND _shards > 0)"
        slice_id = f"{slice_id} + IF({is_skewed}, 2, 0)"
        # Golden-ratio hashing spreads any number of input partitions evenly across the shards.
        shard_id = f"{slice_id} + IF({is_skewed}, 2 * int(_partition * 0.618034D % 1 * _shards), 0)"
    slice_columns = pushdown_barrier_sql(
        f"{slice_id} AS {SLICE}", f"{shard_id} AS {SHARD}", f"{is_skewed} AS {SKEWED}"
    )
    result = result.selectExpr(*map(quoted, df.columns), slice_columns)
    return Sliced(result, group_by, order_by, boundaries_df, repeats)


def _sample_boundaries(
    keys: DataFrame, num_group_fields: int, row_count: int | None
) -> tuple[DataFrame, list[int]]:
    """Return an array of evenly spaced sampled keys, and each key's number of later duplicates."""
    spark = keys.sparkSession
    num_rows = keys.count() if row_count is None else row_count
    # With more slices than rows per slice, boundary handling would cost more than a slice does.
    num_slices = min(
        get_shuffle_partitions(spark) * _SLICES_PER_PARTITION,
        math.isqrt(num_rows) + 1,
        MAX_BOUNDARIES,
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = keys.sample(fraction=sample_size / max(num_rows, sample_size), seed=0)

    quantiles = f"filter(sort_array(collect_list(key)), (k, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0)"
    # A group containing only one quantile is about one slice long, so leave it unsplit.
    has_neighbor_in_group = " OR ".join(
        _same_group_sql("k", f"get(spaced, i {sign} 1)", num_group_fields)
        for sign in "-+"
    )
    boundaries_df = (
        sample.selectExpr(f"slice({quantiles}, 1, {MAX_BOUNDARIES}) AS spaced")
        .selectExpr(f"filter(spaced, (k, i) -> {has_neighbor_in_group}) AS cuts")
        .selectExpr(
            "cuts", "transform(cuts, (k, i) -> k <=> get(cuts, i + 1)) AS equals_next"
        )
    )
    table = boundaries_df.toArrow()
    equals_next = table["equals_next"][0].as_py()
    repeats = [0] * len(equals_next)
    for i in reversed(range(len(repeats))):
        if equals_next[i]:
            repeats[i] = repeats[i + 1] + 1
    return (
        spark.createDataFrame(table.select(["cuts"]), boundaries_df.schema[:1]),
        repeats,
    )


def _search_boundaries(
    df: DataFrame, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add the number of boundaries ``_below`` each ``_key``, and its lower and upper boundaries.

    The binary search is unrolled so that it runs in generated code. The boundaries stay a scalar
    subquery, because as a column they might be copied into every row.
    """
    num_below, key = col("_below"), col("_key")
    df = df.selectExpr("*", "0 AS _below")
    for power in reversed(range(num_boundaries.bit_length())):
        is_below_key = get(boundaries, expr(f"_below + {2**power - 1}")) < key
        next_index = when(is_below_key, expr(f"_below + {2**power}"))
        df = df.withColumn("_below", coalesce(next_index, num_below))
    return df.withColumns(
        {"_lower": get(boundaries, num_below - 1), "_upper": get(boundaries, num_below)}
    )


def _sort_key_sql(group_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Return SQL for a struct that sorts by group, then ascending with nulls last."""
    fields = [f"{quoted(name)} AS group{i}" for i, name in enumerate(group_by)]
    for i, name in enumerate(order_by):
        fields += [f"{quoted(name)} IS NULL AS null{i}", f"{quoted(name)} AS value{i}"]
    return f"struct({', '.join(fields)})"


def _same_group_sql(key: str, boundary: str, num_group_fields: int) -> str:
    """Return a SQL predicate checking that the boundary exists and is in the key's group."""
    conditions = [
        f"{key}.group{i} <=> {boundary}.group{i}" for i in range(num_group_fields)
    ]
    return f"({' AND '.join([f'{boundary} IS NOT NULL', *conditions])})"

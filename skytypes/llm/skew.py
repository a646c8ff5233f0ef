"""Salting and partitioning helpers for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, pmod, xxhash64

from skytypes.frames import (
    collect_bounded,
    create_local_dataframe,
    get_shuffle_partitions,
)

MAX_LOAD_KEYS = 1 << 20


def salt_column(df: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` into a deterministic salt with one value per shuffle partition."""
    return pmod(xxhash64(*columns), lit(get_shuffle_partitions(df.sparkSession))).cast(
        "int"
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join on ``key``, salting the rows of ``df`` by the ``salt_by`` column.

    Rows of ``lookup_df`` are replicated only for the salts that occur with their key, so rare keys
    add no unnecessary copies. ``df`` is read twice.
    """
    salted_df = df.withColumn("_lane", salt_column(df, salt_by))
    replicated_df = salted_df.select(key, "_lane").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_lane"]).drop("_lane")


def with_balanced_partitions(
    df: DataFrame,
    key: str,
    loads: dict[int, int],
    row_hash: Column,
    partition_size: int,
    output_column: str,
) -> DataFrame:
    """Add a partition id as ``output_column``, splitting cumulative load every ``partition_size``.

    Adjacent keys share a partition, and a hot key is distributed over several by ``row_hash``.
    """
    spans, start = [], 0
    for value, load in sorted(loads.items()):
        spans.append((value, start, load))
        start += load
    spans_df = create_local_dataframe(
        df.sparkSession, spans, f"{key} int, _start long, _load long"
    )
    offset = col("_start") + pmod(row_hash, col("_load"))
    assigned_df = df.join(broadcast(spans_df), key).withColumn(
        output_column, floor(offset / partition_size)
    )
    return assigned_df.drop("_start", "_load")


def collect_loads_by_key(df: DataFrame, key: str, load: Column) -> dict[int, int]:
    """Collect the total load per key. ``key`` may have up to ``MAX_LOAD_KEYS`` distinct values."""
    totals_df = df.groupBy(key).agg(F.sum(load))
    return dict(collect_bounded(totals_df, MAX_LOAD_KEYS, f"values of {key}"))

"""Joins between a large, possibly skewed table and a lookup table with unique keys."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from skytypes.frames import get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
# Keys with at least this fraction of the rows are salted across all shuffle partitions.
_HOT_KEY_SHARE = 0.001
_SALT_COLUMN = "_salt"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: Literal["inner", "left"] = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_key``.

    A lookup table with at most ``max_broadcast_rows`` rows is broadcast to avoid shuffling ``df``.
    A larger one uses a sort-merge join with hot keys salted.
    """
    spark = df.sparkSession
    lookup_head = lookup_df.limit(max_broadcast_rows + 1).toArrow()
    if lookup_head.num_rows <= max_broadcast_rows:
        return df.join(
            broadcast(spark.createDataFrame(lookup_head, lookup_df.schema)),
            join_key,
            how,
        )

    hot_keys = df.stat.freqItems([join_key], _HOT_KEY_SHARE).first()[0]
    is_hot = col(join_key).isNull() | col(join_key).isin(hot_keys)
    num_salts = when(is_hot, get_shuffle_partitions(spark)).otherwise(1)
    salted_df = df.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [join_key, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)

"""Helpers for moving small, bounded datasets to and from the driver, and for scoped caching."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = str | StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid running Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def iter_pages(df: DataFrame, key: str, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of up to ``page_size`` rows ordered by ``key``, which must be unique and non-null."""
    remaining_df = df
    while page := remaining_df.orderBy(key).limit(page_size).collect():
        yield page
        if len(page) < page_size:
            return
        remaining_df = df.filter(col(key) > page[-1][key])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()

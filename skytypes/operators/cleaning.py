"""Drop rows with missing values. All functions also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from skytypes.functions.missing import all_finite, all_present
from skytypes.functions.sqltext import quoted


def get_fields(df: DataFrame, columns: Sequence[str]) -> list[StructField]:
    return df.selectExpr(*map(quoted, columns)).schema.fields


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column, regardless of column type."""
    return df.filter(all_present(df.schema.fields))


def filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns."""
    return df.filter(all_finite(columns))

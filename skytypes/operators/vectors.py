"""Convert between feature columns and vectors of doubles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_max, col, expr, size, when
from pyspark.sql.types import DoubleType, NumericType, StringType

from skytypes.functions.sqltext import quoted
from skytypes.functions.text import plain_decimal
from skytypes.operators.cleaning import get_fields, filter_finite
from skytypes.operators.selection import require_columns
from skytypes.schema import VECTOR


def cast_to_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric and string columns to double. Strings that aren't plain decimals become null."""
    require_columns(df, columns)
    casts = {}
    for field in get_fields(df, columns):
        if isinstance(field.dataType, StringType):
            casts[field.name] = plain_decimal(col(quoted(field.name)))
        elif not isinstance(field.dataType, NumericType):
            raise ValueError(f"{field.simpleString()} is neither a number nor text")
        elif not isinstance(field.dataType, DoubleType):
            casts[field.name] = col(quoted(field.name)).cast("double")
    return df.withColumns(casts) if casts else df


def usable_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and keep the rows where all of them are finite."""
    return filter_finite(cast_to_doubles(df, columns), columns)


def assemble_vector(columns: Sequence[str]) -> Column:
    return expr(f"array({', '.join(map(quoted, columns))})")


def assemble(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to usable rows and assemble the columns, in order, into a feature vector."""
    return usable_rows(df, columns).withColumn(VECTOR, assemble_vector(columns))


def unpack_vector(
    df: DataFrame, vector_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Add one double column for each element of a vector column."""
    element_exprs = [
        f"double({quoted(vector_col)}[{position}]) AS {quoted(name)}"
        for position, name in enumerate(output_cols)
    ]
    return df.selectExpr("*", *element_exprs)


def vector_error(vector_col: str, width: int) -> Column:
    """Return a preassembled vector's validation error, or null if it has ``width`` finite values."""
    values = col(quoted(vector_col))
    # NaN sorts above infinity, and array_contains returns null if there is a null but no match.
    is_finite = (array_max(values) < math.inf) & ~array_contains(values, -math.inf)
    return (
        when(values.isNull(), "no vector")
        .when(size(values) != width, "wrong length")
        .when(is_finite, None)
        .when(array_contains(values, math.nan), "NaN element")
        .when(is_finite.isNull(), "null element")
        .otherwise("infinite element")
    )

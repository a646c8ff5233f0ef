"""Predicates for missing values.

A value is *present* unless it is null or NaN. It is *finite* if it is present and not infinite.
Cleaning requires present values; statistics and clustering require finite ones.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from skytypes.functions.sqltext import quoted


def finite_sql(column: str) -> str:
    """Build a null-safe SQL predicate that checks whether a numeric column is finite.

    Spark orders NaN above infinity, so the comparison also rejects NaN.
    """
    name = quoted(column)
    return f"({name} IS NOT NULL AND abs(double({name})) < double('inf'))"


def all_finite(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(map(finite_sql, columns)) or "true")


def all_present(fields: Iterable[StructField]) -> Column:
    """Check that no field is missing. Null checks are kept separate to allow predicate pushdown."""
    return expr(" AND ".join(map(_present_sql, fields)) or "true")


def missing_field_names(fields: Iterable[StructField]) -> Column:
    """Return the comma-separated names of a row's missing fields; empty for a complete row."""
    names = [when(expr(f"NOT {_present_sql(field)}"), field.name) for field in fields]
    return concat_ws(",", *names)


def _present_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return f"({name} IS NOT NULL AND NOT isnan({name}))"
    return f"({name} IS NOT NULL)"

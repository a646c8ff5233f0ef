"""Parse and validate user-submitted run settings.

Column names in a request ignore case and surrounding whitespace. A set of columns is also encoded
as a bitmask, with bit i for the i-th allowed column, so rows can be matched with one predicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    size,
    when,
)

from skytypes.functions.missing import finite_sql
from skytypes.functions.sqltext import text
from skytypes.functions.text import parse_name_list
from skytypes.operators.kmeans.fit import DEFAULT_START_STEPS, START_MODES
from skytypes.operators.kmeans.lloyd import DEFAULT_ITERATIONS

# True where a reading, joined with a request, is finite in every column that the request lists.
HAS_LISTED_COLUMNS = "finite_bits & listed_bits = listed_bits"

_MAX_MASK_BITS = 63


def get_allowed_columns(readings: DataFrame) -> list[str]:
    """Return the lowercased names of the double columns, which a request may list."""
    names = [
        name.lower() for name, data_type in readings.dtypes if data_type == "double"
    ]
    if len(names) > _MAX_MASK_BITS:
        raise ValueError(
            f"requests can choose among at most {_MAX_MASK_BITS} double columns"
        )
    return names


def with_finite_bits(readings: DataFrame, allowed_columns: Sequence[str]) -> DataFrame:
    """Add ``finite_bits``, a bitmask of the columns in which a reading is finite."""
    return readings.withColumn(
        "finite_bits", _build_bitmask([finite_sql(name) for name in allowed_columns])
    )


def parse_requests(requests: DataFrame, allowed_columns: Sequence[str]) -> DataFrame:
    """Fill in defaults and add the ``listed`` and ``converted`` arrays and ``listed_bits``."""
    defaults = {"iterations": DEFAULT_ITERATIONS, "init_steps": DEFAULT_START_STEPS}
    list_columns = {"listed": "column_list", "converted": "convert_columns"}
    is_listed = [f"array_contains(listed, {text(name)})" for name in allowed_columns]
    return (
        requests.fillna(defaults)
        .withColumns(
            {
                name: parse_name_list(col(source))
                for name, source in list_columns.items()
            }
        )
        .withColumn("listed_bits", _build_bitmask(is_listed))
    )


def column_list_error(allowed_columns: Sequence[str]) -> Column:
    """Return the first validation error in a parsed request's column lists, or null if valid."""
    unknown = array_except("listed", lit(list(allowed_columns)))
    unlisted = array_except("converted", "listed")

    def format_error(message: str, names: Column) -> Column:
        return format_string(f"{message} '%s'", array_join(names, "', '"))

    return (
        when(size("listed") == 0, "column_list is empty")
        .when(
            size(unknown) > 0,
            format_error("column_list names no measurement in", unknown),
        )
        .when(
            size(array_distinct("listed")) < size("listed"),
            "column_list repeats a name",
        )
        .when(
            size(unlisted) > 0,
            format_error("convert_columns names the unlisted", unlisted),
        )
    )


def settings_error() -> Column:
    """Return the first error in a parsed request's clustering settings, or null if valid."""
    rules = {
        "num_clusters must be positive": col("num_clusters") > 0,
        "iterations must be positive": col("iterations") > 0,
        "init_steps must be positive": col("init_steps") > 0,
        "random_state is missing": isnotnull("random_state"),
        f"init_mode must be one of {START_MODES}": col("init_mode").isin(*START_MODES),
    }
    return coalesce(
        *(when(~rule.eqNullSafe(True), message) for message, rule in rules.items())
    )


def _build_bitmask(predicates: Sequence[str]) -> Column:
    return expr(
        " + ".join(
            f"IF({predicate}, {1 << i}L, 0L)" for i, predicate in enumerate(predicates)
        )
    )

"""Select and validate columns, and select rows by sort order."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from skytypes.functions.sqltext import quoted


def select_list(
    df: DataFrame, columns: str | Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Select columns and SQL expressions, given as a sequence or a comma-separated string.

    The ``keep`` columns are appended. Raises ValueError for an empty list or an unknown column.
    """
    select_sql = columns if isinstance(columns, str) else ", ".join(columns)
    if not select_sql.strip():
        raise ValueError("the column list is empty")
    try:
        # Wrap in struct(...) so Spark's parser separates list commas from function call commas.
        selected = df.select(expr(f"struct({select_sql})").alias("_listed"), *keep)
    except AnalysisException as error:
        raise ValueError(
            f"cannot select {select_sql!r}: {error.getMessage()}"
        ) from error
    return selected.select("_listed.*", *map(quoted, selected.columns[1:]))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ValueError if any column is missing. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name.lower() not in available]:
        raise ValueError(f"the input lacks the columns {missing}")


def asc_nulls_last(order_by: Sequence[str]) -> list[Column]:
    """Return the project's standard sort order: ascending with nulls last."""
    return [F.asc_nulls_last(quoted(name)) for name in order_by]


def first_row(df: DataFrame, order_by: Sequence[str] = ()) -> Row | None:
    """Return the first row by ``order_by`` (any row if omitted), or None if ``df`` is empty."""
    return (df.orderBy(*asc_nulls_last(order_by)) if order_by else df).first()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate so that skewed keys are reduced map-side, before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_struct = F.max(struct(*map(quoted, (*order_by, *other_columns))))
    latest = df.groupBy(*keys).agg(max_struct.alias("_last"))
    return latest.select(*keys, "_last.*").select(*map(quoted, df.columns))

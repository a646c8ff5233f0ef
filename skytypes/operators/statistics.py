"""Summary statistics for columns of finite doubles. Each is one aggregation, combined map-side."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from skytypes.functions import moments
from skytypes.functions.sqltext import number, quoted, text

_STATISTICS = {
    "mean": moments.mean_sql,
    "std": moments.std_sql,
    "scatter": moments.scatter_sql,
    "min_value": lambda column: f"min({quoted(column)})",
    "max_value": lambda column: f"max({quoted(column)})",
    "beyond_three": lambda column: f"count_if(abs({quoted(column)}) > 3)",
}


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    statistics: Sequence[str] = ("mean", "std"),
) -> DataFrame:
    """Return one row per group with its count ``n`` and each statistic as a per-column array."""
    agg_exprs = [
        expr(f"array({', '.join(map(_STATISTICS[statistic], columns))}) AS {statistic}")
        for statistic in statistics
    ]
    return df.groupBy(*by).agg(expr("count(*) AS n"), *agg_exprs)


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    statistics: Sequence[str] = ("mean", "std"),
) -> DataFrame:
    """Return one row per non-empty group and column: feature, feature_no, n and the statistics."""
    summaries = summarize(df, columns, by, statistics).filter("n > 0")
    exploded = summaries.selectExpr("*", _explode_features_sql(columns))
    stat_exprs = [f"{statistic}[feature_no] AS {statistic}" for statistic in statistics]
    return exploded.selectExpr(
        *map(quoted, by), "feature", "feature_no", "n", *stat_exprs
    )


def pool_statistics(
    partials: DataFrame, by: Sequence[str], up_to: str | None = None
) -> DataFrame:
    """Replace partial ``n``, ``mean`` and ``scatter`` with the group's ``n``, ``mean`` and ``std``.

    With ``up_to``, the statistics are cumulative in that column's order. Each partial aggregate
    summarizes many rows, so the window partitions are small.
    """
    window = f"PARTITION BY {', '.join(map(quoted, by))}"
    if up_to:
        window += f" ORDER BY {quoted(up_to)}"
    pooled = moments.pool_summaries(
        moments.Summary("n", "mean", "scatter"), "_pivot", window
    )
    other_columns = [
        quoted(name)
        for name in partials.columns
        if name not in ("n", "mean", "scatter")
    ]
    return partials.selectExpr(
        "*", f"first(mean) OVER ({window}) AS _pivot"
    ).selectExpr(
        *other_columns,
        f"{pooled.n} AS n",
        f"{pooled.mean} AS mean",
        f"{pooled.std()} AS std",
    )


def percentiles(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return the row count and percentile ``estimate`` per group, ``feature`` and ``percent``.

    The estimate is a value from the group, within ``rank_error * n`` ranks of the exact percentile.
    """
    probabilities = f"array({', '.join(number(percent / 100) for percent in percents)})"
    # In small groups Spark's sketch can be off by twice the error that its accuracy suggests.
    accuracy = math.ceil(2 / rank_error)
    sketches = [
        f"percentile_approx({quoted(column)}, {probabilities}, {accuracy})"
        for column in columns
    ]
    return (
        df.groupBy(by)
        .agg(expr("count(*) AS n"), expr(f"array({', '.join(sketches)}) AS estimates"))
        .selectExpr("*", _explode_features_sql(columns))
        .select("*", posexplode(lit(list(percents))).alias("place", "percent"))
        .select(
            by,
            "feature",
            "percent",
            "n",
            expr("estimates[feature_no][place] AS estimate"),
        )
    )


def _explode_features_sql(columns: Sequence[str]) -> str:
    return (
        f"posexplode(array({', '.join(map(text, columns))})) AS (feature_no, feature)"
    )

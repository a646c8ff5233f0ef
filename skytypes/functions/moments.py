"""SQL expressions for means and standard deviations, from raw values or partial aggregates.

A summary holds a count, a mean and a *scatter*, the sum of squared deviations from the mean. Every
formula guarantees that constant input has exactly that constant as its mean and exactly zero
scatter. Otherwise rounding error would give a stuck sensor a standard deviation of 1e-14, and
dividing by it would amplify noise into a feature.
"""

from typing import NamedTuple

from skytypes.functions.sqltext import quoted


class Summary(NamedTuple):
    """SQL expressions for the count, mean and scatter of a set of values."""

    n: str
    mean: str
    scatter: str

    def std(self) -> str:
        """Return SQL for the sample standard deviation; 0 for a single value."""
        return f"IF({self.n} > 1, sqrt({self.scatter} / ({self.n} - 1)), 0D)"

    def or_zeros(self) -> "Summary":
        """Coalesce the null fields of an empty summary to zero."""
        return Summary(*(f"coalesce(double({expr}), 0D)" for expr in self))


def mean_sql(column: str) -> str:
    """Return a SQL aggregate for the mean of a column."""
    name = quoted(column)
    return f"IF(min({name}) = max({name}), min({name}), avg({name}))"


def std_sql(column: str) -> str:
    """Return a SQL aggregate for the sample standard deviation of a column; 0 for a single row."""
    name = quoted(column)
    return f"IF(min({name}) = max({name}), 0D, stddev_samp({name}))"


def scatter_sql(column: str) -> str:
    """Return a SQL aggregate for a column's sum of squared deviations from the mean."""
    name = quoted(column)
    return f"IF(min({name}) = max({name}), 0D, var_pop({name}) * count({name}))"


def z_score_sql(value: str, mean: str, std: str) -> str:
    return f"IF({std} = 0, 0D, ({value} - {mean}) / {std})"


def running_summary(n: str, value: str, window: str) -> Summary:
    """Summarize the ``n`` non-null values in a window frame."""
    variance = f"var_pop({value}) OVER ({window})"
    mean = f"IF({variance} = 0, max({value}) OVER ({window}), sum({value}) OVER ({window}) / {n})"
    return Summary(n, mean, f"({variance} * {n})")


def merge_summaries(a: Summary, b: Summary) -> Summary:
    """Merge two summaries using the Chan-Golub-LeVeque update. Either may be empty.

    The formula avoids nulls and branches so that the generated code stays small enough for JIT
    compilation, even when it is repeated for every feature.
    """
    a, b = a.or_zeros(), b.or_zeros()
    n = f"({a.n} + {b.n})"
    delta = f"({b.mean} - {a.mean})"
    shift = f"({delta} * coalesce(try_divide({b.n}, {n}), 0D))"
    scatter = f"({a.scatter} + {b.scatter} + {shift} * {a.n} * {delta})"
    return Summary(n, f"({a.mean} + {shift})", scatter)


def pool_summaries(partial: Summary, pivot: str, window: str) -> Summary:
    """Merge the partial summaries in a window frame.

    ``pivot`` is a column that holds the mean of one of those summaries and is constant across rows.
    Centering the sums on it avoids losing precision to a large common offset.
    """
    delta = f"({partial.mean} - {pivot})"
    n = f"coalesce(sum({partial.n}) OVER ({window}), 0)"
    shift = f"try_divide(sum({partial.n} * {delta}) OVER ({window}), {n})"
    sum_sq = f"sum({partial.scatter} + {partial.n} * {delta} * {delta}) OVER ({window})"
    return Summary(
        n, f"({pivot} + {shift})", f"greatest({sum_sq} - {n} * {shift} * {shift}, 0D)"
    )

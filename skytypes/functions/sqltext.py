"""Helpers for building Spark SQL strings.

Wide expressions are built as strings and parsed once: each Column operation is a call into the
JVM, and hundreds of them take longer than a short job.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pushdown_barrier_sql(*exprs: str) -> str:
    """Wrap ``expression AS name`` columns in one select expression that blocks predicate pushdown.

    Spark pushes a downstream filter below a projection by inlining the column expressions and all
    their dependencies, which can multiply their size. Using a generator prevents that.
    """
    return f"inline(array(struct({', '.join(exprs)})))"

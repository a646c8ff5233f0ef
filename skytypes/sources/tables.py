"""Table sources backed by files or the Spark catalog."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytypes.frames import collect_bounded
from skytypes.functions.sqltext import quoted
from skytypes.operators.selection import require_columns
from skytypes.schema import FEATURES
from skytypes.storage.workspace import snapshot

MAX_START_CENTERS = 100_000

# The name of a set in ``start_centers``, or explicit centers in standardized units.
Centers = str | np.ndarray | Sequence[Sequence[float]]


class Source(ABC):
    """Base class for data sources that provide tables by name."""

    # Whether repeated scans return the same rows without adding load to an external system.
    repeatable: ClassVar[bool] = True

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all rows of a table."""

    def rows_where(
        self, spark: SparkSession, table: str, column: str, value: int
    ) -> DataFrame:
        """Read the rows of a table where ``column`` equals ``value``."""
        return self.read(spark, table).filter(col(quoted(column)) == value)


# A source, or the path to a directory of Parquet tables.
SourceLike = str | Source


@dataclass(frozen=True)
class Files(Source):
    """A directory in which each table is a file or subdirectory named ``<table>.<format>``."""

    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.{self.format}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.load(self.path(table), self.format, **self.options)


@dataclass(frozen=True)
class Catalog(Source):
    """Tables and views registered in the Spark catalog, optionally within a namespace."""

    namespace: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(f"{self.namespace}.{table}" if self.namespace else table)


def as_source(source: SourceLike) -> Source:
    return source if isinstance(source, Source) else Files(str(source))


def read_table(
    spark: SparkSession,
    source: SourceLike,
    table: str,
    columns: Sequence[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Read a table, optionally filtered and projected, as a DataFrame that is safe to rescan.

    Results from non-repeatable sources are snapshotted, so a job should read each table only once.
    """
    source = as_source(source)
    df = source.read(spark, table)
    if where:
        df = df.filter(where)
    if columns:
        require_columns(df, columns)
        df = df.selectExpr(*map(quoted, columns))
    return df if source.repeatable else snapshot(df)


def read_center_sets(
    spark: SparkSession, source: SourceLike, names: Sequence[str] | None = None
) -> dict[str, np.ndarray]:
    """Read the named ``start_centers`` sets (default: all) as matrices with cluster i in row i."""
    df = read_table(spark, source, "start_centers").select(
        "set_name", "cluster_no", *FEATURES
    )
    if names is not None:
        df = df.filter(col("set_name").isin(*names))
    center_sets = defaultdict(list)
    for name, cluster_no, *center in sorted(
        collect_bounded(df, MAX_START_CENTERS, "centers")
    ):
        if cluster_no != len(center_sets[name]):
            raise ValueError(
                f"the centers of set {name!r} are not numbered 0, 1, 2, ..."
            )
        center_sets[name].append(center)
    if unknown := [name for name in names or () if name not in center_sets]:
        raise ValueError(f"start_centers lacks the sets {unknown}")
    return {
        name: np.array(center_sets[name], dtype=float) for name in names or center_sets
    }


def read_centers(
    spark: SparkSession, source: SourceLike, centers: Centers
) -> np.ndarray:
    """Resolve a ``start_centers`` set name or explicit centers to a matrix, one center per row."""
    if isinstance(centers, str):
        return read_center_sets(spark, source, [centers])[centers]
    matrix = np.array(centers, dtype=float)
    if matrix.ndim != 2 or not matrix.size or not np.isfinite(matrix).all():
        raise ValueError("centers must be one or more vectors of finite numbers")
    return matrix

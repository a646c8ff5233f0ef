"""Convert columns from one unit to another."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from skytypes.functions import units
from skytypes.functions.sqltext import quoted
from skytypes.operators.selection import require_columns
from skytypes.schema import WIND_SPEEDS


@dataclass(frozen=True)
class Conversion:
    """A unit conversion: the columns to convert and their source and target units.

    ``columns`` is a sequence or a comma-separated string. Whitespace around column names is ignored
    and unit names are case-insensitive. Strict mode rejects unknown units and duplicate columns.
    Otherwise, an unknown unit gives a factor of 1, and a column is multiplied once per occurrence.
    """

    columns: str | Sequence[str] = WIND_SPEEDS
    from_unit: str = units.METERS_PER_SECOND
    to_unit: str = units.MILES_PER_HOUR
    strict: bool = True

    def __post_init__(self) -> None:
        if "" in self.names:
            raise ValueError(f"empty column name in {self.columns!r}")
        if not self.strict:
            return
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError(f"repeated column in {self.columns!r}")
        for unit in (self.from_unit, self.to_unit):
            if unit.lower() not in units.UNITS:
                raise ValueError(f"unknown unit {unit!r}; choose from {units.UNITS}")

    @property
    def names(self) -> list[str]:
        raw_names = self.columns
        if isinstance(raw_names, str):
            raw_names = raw_names.rstrip(",").split(",") if raw_names.strip() else []
        return [name.strip() for name in raw_names]

    @property
    def factor(self) -> float:
        return units.factor(self.from_unit, self.to_unit)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their converted values as doubles, preserving nulls and NaN."""
        return multiply_columns(df, self.names, lit(self.factor))


def multiply_columns(
    df: DataFrame, columns: Sequence[str], factor: Column
) -> DataFrame:
    """Replace each column with its value multiplied by ``factor``, which may vary by row."""
    require_columns(df, columns)
    for name in columns:
        df = df.withColumn(name, col(quoted(name)) * factor)
    return df

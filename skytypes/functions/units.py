"""Wind speed unit conversions. Unit names are case-insensitive and are not trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from skytypes.functions.text import ascii_lower

METERS_PER_SECOND = "meters per second"
MILES_PER_HOUR = "miles per hour"
UNITS = (METERS_PER_SECOND, MILES_PER_HOUR)

# Multipliers keyed by (from_unit, to_unit). They are not exact inverses of each other.
CONVERSION_FACTORS = {
    (METERS_PER_SECOND, MILES_PER_HOUR): 2.23694,
    (MILES_PER_HOUR, METERS_PER_SECOND): 0.44704,
}


def factor(from_unit: str, to_unit: str) -> float:
    """Return the conversion factor between two units; 1 if they are equal or either is unknown."""
    return CONVERSION_FACTORS.get((from_unit.lower(), to_unit.lower()), 1.0)


def factor_column(from_unit: Column, to_unit: Column) -> Column:
    """Like :func:`factor`, but with units read from columns. Returns 1 if either unit is null."""
    source = ascii_lower(from_unit)
    target = ascii_lower(to_unit)
    cases = [
        when((source == source_name) & (target == target_name), multiplier)
        for (source_name, target_name), multiplier in CONVERSION_FACTORS.items()
    ]
    return coalesce(*cases, lit(1.0))


def is_known_unit(unit: Column) -> Column:
    return unit.isNotNull() & ascii_lower(unit).isin(*UNITS)

"""Strict parsing of manually entered text. Malformed input returns null instead of raising."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import array, split, translate, trim, when

# Spark's casts alone are too lenient: they accept 'NaN', '1e3', '7d' and dates without a time.
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_IDENTIFIER_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def plain_decimal(text: Column) -> Column:
    """Parse a double from digits with an optional minus sign and optional fractional part."""
    return _cast_matching(text, _DECIMAL_PATTERN, "double")


def plain_identifier(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint."""
    return _cast_matching(text, _IDENTIFIER_PATTERN, "bigint")


def plain_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``timestamp_ntz``."""
    return _cast_matching(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters never map to ASCII ones."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_name_list(text: Column) -> Column:
    """Split a comma-separated list into trimmed, lowercase names; empty for null or blank text."""
    names = split(trim(ascii_lower(text)), " *, *")
    return when(trim(text) != "", names).otherwise(array())


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))

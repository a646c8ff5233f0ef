"""Parse CSV export lines against a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, split, trim, when
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType

from skytypes.functions.text import plain_decimal, plain_identifier, plain_time

_FIELD_PARSERS = {
    LongType(): plain_identifier,
    TimestampNTZType(): plain_time,
    DoubleType(): plain_decimal,
}


def parse_lines(lines: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Parse each line into the schema's typed columns and add a rejection ``reason`` column.

    Fields are comma-separated and unquoted, and surrounding spaces are ignored. A nullable field
    may be empty. ``reason`` is null for valid lines.
    """
    # Cap the split at one extra field, however long a malformed line is.
    tokenized = lines.withColumn("_fields", split(text_col, ",", len(schema) + 1))
    tokens = {field.name: get("_fields", index) for index, field in enumerate(schema)}
    parsed = tokenized.withColumns(
        {f.name: _FIELD_PARSERS[f.dataType](tokens[f.name]) for f in schema}
    )

    reason = when(coalesce(trim(text_col), lit("")) == "", "empty line")
    reason = reason.when(size("_fields") != len(schema), "wrong number of fields")
    for field in schema:
        is_invalid = col(field.name).isNull()
        if field.nullable:
            is_invalid &= trim(tokens[field.name]) != ""
        reason = reason.when(is_invalid, f"bad {field.name}")
    return parsed.withColumn("reason", reason).drop("_fields")

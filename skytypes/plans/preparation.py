"""Table-level data cleaning and unit conversion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from skytypes.functions import units
from skytypes.functions.clock import period_start
from skytypes.functions.missing import all_finite, all_present, missing_field_names
from skytypes.operators.cleaning import drop_incomplete
from skytypes.operators.conversion import Conversion, multiply_columns
from skytypes.operators.selection import first_row
from skytypes.operators.vectors import cast_to_doubles, assemble, assemble_vector
from skytypes.reporting import report
from skytypes.schema import FEATURES, READING_KEYS, TIME_ORDER, VECTOR, WIND_SPEEDS
from skytypes.sources.tables import SourceLike, as_source, read_table
from skytypes.storage.journal import Journal


def drop_incomplete_rows(
    spark: SparkSession,
    source: SourceLike,
    *,
    table: str = "field_readings",
    details: bool = False,
) -> DataFrame:
    """Drop rows with a null or NaN in any column. With ``details``, report the remaining count."""
    complete_df = drop_incomplete(read_table(spark, source, table))
    if details:
        report(kept_rows=complete_df.count())
    return complete_df


def convert_wind_to_mph(
    spark: SparkSession,
    source: SourceLike,
    *,
    conversion: Conversion = Conversion(),
    details: bool = False,
) -> DataFrame:
    """Convert the wind speed columns of all readings. With ``details``, report the first row."""
    converted_df = conversion.apply(read_table(spark, source, "readings"))
    if details:
        report(first_converted=first_row(converted_df, TIME_ORDER))
    return converted_df


def convert_field_wind_to_mps(
    spark: SparkSession, source: SourceLike, *, to_unit: str = units.METERS_PER_SECOND
) -> DataFrame:
    """Convert field wind speeds from each row's ``wind_unit``. Unknown units use a factor of 1."""
    field_readings = read_table(
        spark, source, "field_readings", ["field_id", "wind_unit", *WIND_SPEEDS]
    )
    field_readings = cast_to_doubles(field_readings, WIND_SPEEDS)
    factor = units.factor_column(col("wind_unit"), lit(to_unit))
    speeds = field_readings.select(
        "field_id", "wind_unit", factor.alias("factor"), *WIND_SPEEDS
    )
    return multiply_columns(speeds, WIND_SPEEDS, col("factor"))


def field_feature_vectors(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assemble field readings into vectors of doubles and report the number of unusable rows."""
    field_readings = read_table(
        spark, source, "field_readings", ["field_id", *FEATURES]
    )
    field_readings = cast_to_doubles(field_readings, FEATURES)
    report(rows_without_vector=field_readings.filter(~all_finite(FEATURES)).count())
    return assemble(field_readings, FEATURES).select("field_id", VECTOR)


def combine_field_and_station_readings(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Write station and field readings as one table of vectors in miles per hour.

    The table is ``combined``. Forms in an unknown unit go to ``quarantine`` with their unit and
    unconverted values, and unusable rows in a known unit are dropped.
    """

    def read_with_common_schema(
        table: str, source_name: str, id_column: str, unit: Column
    ) -> DataFrame:
        df = cast_to_doubles(as_source(source).read(spark, table), FEATURES)
        return df.select(
            lit(source_name).alias("source"),
            col(id_column).alias("source_id"),
            "station_id",
            "observed_at",
            unit.alias("wind_unit"),
            units.is_known_unit(unit).alias("is_known"),
            units.factor_column(unit, lit(units.MILES_PER_HOUR)).alias("factor"),
            *FEATURES,
        )

    station_readings = read_with_common_schema(
        "readings", "station", "reading_id", lit(units.METERS_PER_SECOND)
    )
    field_readings = read_with_common_schema(
        "field_readings", "field", "field_id", col("wind_unit")
    )
    combined_df = station_readings.unionByName(field_readings).filter(
        ~col("is_known") | all_finite(FEATURES)
    )
    converted_df = multiply_columns(combined_df, WIND_SPEEDS, col("factor"))
    columns = ["source", "source_id", "station_id", "observed_at", VECTOR]

    txn = Journal.for_job(spark, output, "combined").begin()
    txn.write_routed(
        converted_df.withColumn(VECTOR, assemble_vector(FEATURES)),
        when(col("is_known"), "combined").otherwise("quarantine"),
        {"combined": columns, "quarantine": [*columns, "wind_unit"]},
    )
    txn.commit()
    report(quarantined_rows=txn.read("quarantine").count())
    return txn.read("combined")


def prepare_archive(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    conversion: Conversion = Conversion(),
) -> DataFrame:
    """Write the archive as a cleaned table in miles per hour, in folders by month.

    The table is ``prepared``. Rows that lack their id, station, time or a feature go to
    ``quarantine`` unconverted, with their ``missing_columns``. Neither needs a shuffle, and a
    rerun supersedes both together.
    """
    readings = read_table(spark, source, "readings", [*READING_KEYS, *FEATURES])
    is_complete = col("is_kept")
    validated_df = readings.withColumn(
        "is_kept", all_present(readings.schema)
    ).withColumns(
        {
            "missing_columns": when(~is_complete, missing_field_names(readings.schema)),
            "observed_month": when(is_complete, period_start("observed_at", "month")),
        }
    )
    factor = when(is_complete, conversion.factor).otherwise(1.0)

    txn = Journal.for_job(spark, output, "prepared").begin()
    txn.write_routed(
        multiply_columns(validated_df, conversion.names, factor),
        when(is_complete, "prepared").otherwise("quarantine"),
        {
            "prepared": [*readings.columns, "observed_month"],
            "quarantine": [*readings.columns, "missing_columns"],
        },
        partition_by=["observed_month"],
    )
    prepared_df = txn.read("prepared")
    counts = {
        "kept_rows": prepared_df.count(),
        "dropped_rows": txn.read("quarantine").count(),
    }
    txn.commit(**counts)
    report(**counts)
    return prepared_df

"""Idempotent batch ingestion into stored tables."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, when

from skytypes.frames import cached
from skytypes.functions.missing import all_present
from skytypes.operators.cleaning import get_fields
from skytypes.operators.conversion import Conversion
from skytypes.operators.periods import collect_periods
from skytypes.operators.selection import get_latest_per_key
from skytypes.reporting import report
from skytypes.schema import EXPORT_RECORD_SCHEMA, FEATURES, WIND_SPEEDS
from skytypes.sources.exports import parse_lines
from skytypes.sources.tables import SourceLike, read_table
from skytypes.storage.journal import Journal
from skytypes.storage.keyed import KeyedTable

_LINE_KEY = ["file_name", "line_no"]
_REPORT_KEY = ["station_id", "observed_at"]
_VERSION_ORDER = ["received_at", "reading_id"]
_REPORTS_TABLE = KeyedTable(
    "readings",
    _REPORT_KEY,
    "observed_at",
    combine=lambda rows: get_latest_per_key(rows, _REPORT_KEY, _VERSION_ORDER),
)


def load_export_files(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Load CSV export lines into typed rows and quarantine malformed lines."""
    journal = Journal.for_job(spark, output, "exports")
    load_lines(journal, read_table(spark, source, "export_lines"))
    return journal.read("loaded").drop(*_LINE_KEY)


def load_lines(journal: Journal, lines: DataFrame) -> None:
    """Append each new line to ``loaded``, ``headers`` or ``rejected``.

    Lines are keyed by file name and line number. Rejected lines include the raw text and a reason.
    """
    table_columns = {
        "loaded": ["line_id", *EXPORT_RECORD_SCHEMA.names, *_LINE_KEY],
        "headers": ["line_id", *_LINE_KEY, "line_text"],
        "rejected": ["line_id", *_LINE_KEY, "line_text", "reason"],
    }
    if journal.latest():
        loaded_keys, header_keys, rejected_keys = (
            journal.read(name).select(_LINE_KEY) for name in table_columns
        )
        lines = lines.join(
            loaded_keys.union(header_keys).union(rejected_keys), _LINE_KEY, "left_anti"
        )
    parsed_df = parse_lines(lines, "line_text", EXPORT_RECORD_SCHEMA)
    is_valid = isnull("reason")
    target_table = (
        when(is_valid, "loaded")
        .when(col("line_no") == 1, "headers")
        .otherwise("rejected")
    )

    txn = journal.begin()
    with cached(
        parsed_df.withColumn("line_text", when(~is_valid, col("line_text")))
    ) as cached_df:
        txn.write_routed(cached_df, target_table, table_columns, append=True)
    counts = {
        f"{name}_lines": txn.read(name).count() for name in ("loaded", "rejected")
    }
    txn.commit(**counts)
    report(**counts)


def upsert_prepared_readings(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    period: str = "quarter",
    compact: bool = False,
) -> DataFrame:
    """Upsert one cleaned, converted row per station and timestamp, batched by arrival period.

    A period is skipped only if exactly the same rows were already merged, so an interrupted run
    resumes at the first incomplete period and a later run picks up new or changed batches. With
    ``compact``, pending deltas are then compacted into the monthly partitions.
    """
    journal = Journal.for_job(spark, output, "current-readings")
    readings = read_table(
        spark, source, "readings", [*_REPORT_KEY, *_VERSION_ORDER, *FEATURES]
    )
    merged_batch_ids = {commit.facts.get("batch") for commit in journal.history()}
    for batch in collect_periods(readings, "received_at", period):
        if batch.name not in merged_batch_ids:
            merge_readings(journal, batch.rows, batch.name)
    if not journal.latest():
        merge_readings(journal, readings.limit(0), "empty")
    if compact:
        _REPORTS_TABLE.compact(txn := journal.begin())
        txn.commit()
    return read_current_readings(journal)


def merge_readings(journal: Journal, readings: DataFrame, batch_id: str) -> None:
    """Merge one batch of inserts, updates and deletes, keeping the last report received per key.

    Only the batch's rows are written. If the latest report is missing a feature, it is kept as a
    tombstone so that replaying an older report cannot restore the key. Rows without a station or
    timestamp go to ``quarantine``, unless an earlier batch already quarantined them.

    The batch is read once. Row order must be deterministic across task retries, as for file scans.
    """
    has_key = all_present(get_fields(readings, _REPORT_KEY))
    is_removed = ~all_present(get_fields(readings, FEATURES))
    batch_df = readings.select(*_REPORT_KEY, *_VERSION_ORDER, *FEATURES)
    # Salt null-key rows with a unique id so they are not deduplicated and do not skew the shuffle.
    salted_df = batch_df.withColumn(
        "_apart", when(~has_key, monotonically_increasing_id())
    )
    latest_df = get_latest_per_key(
        salted_df, [*_REPORT_KEY, "_apart"], _VERSION_ORDER
    ).drop("_apart")
    reports = _convert_wind_speeds_where(latest_df, has_key).withColumn(
        "is_removed", is_removed
    )
    null_key_ids = when(~has_key, col("reading_id"))
    id_range = Observation()
    reports = reports.observe(
        id_range,
        F.min(null_key_ids).alias("lowest"),
        F.max(null_key_ids).alias("highest"),
    )
    txn = journal.begin()
    _REPORTS_TABLE.add(txn, reports, keyless="last_keyless")

    input_columns = [col(field.name).cast(field.dataType) for field in batch_df.schema]
    null_key_df = txn.read("last_keyless").select(input_columns)
    # Filter on the id range so the scan can skip most previously quarantined data.
    in_range = col("reading_id").between(
        id_range.get["lowest"], id_range.get["highest"]
    )
    quarantined_df = journal.read("quarantine", batch_df.schema).filter(in_range)
    quarantined_ids = quarantined_df.select("reading_id").distinct()
    txn.write(
        "quarantine",
        null_key_df.join(quarantined_ids, "reading_id", "left_anti"),
        append=True,
    )
    txn.commit(batch=batch_id)


def _convert_wind_speeds_where(df: DataFrame, condition: Column) -> DataFrame:
    """Convert wind speeds in rows matching ``condition``, leaving other rows unchanged."""
    raw_columns = {f"_raw_{name}": col(name) for name in WIND_SPEEDS}
    speed_columns = {
        name: when(condition, col(name)).otherwise(col(f"_raw_{name}"))
        for name in WIND_SPEEDS
    }
    return (
        Conversion()
        .apply(df.withColumns(raw_columns))
        .withColumns(speed_columns)
        .drop(*raw_columns)
    )


def read_current_readings(journal: Journal) -> DataFrame:
    """Read the table maintained by :func:`merge_readings` as of its last committed batch."""
    active_df = _REPORTS_TABLE.read(journal).filter("NOT is_removed")
    return active_df.select(*_REPORT_KEY, "reading_id", *FEATURES)

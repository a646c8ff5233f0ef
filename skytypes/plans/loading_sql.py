"""Reference SQL for the jobs in :mod:`skytypes.plans.loading`."""

from skytypes.plans.common_sql import (
    ALL_PRESENT,
    FEATURE_COLUMNS,
    CONVERT_TO_MPH,
    format_per_feature,
)

_VALID_LINE_PATTERN = (
    r" *[0-9]{1,18} *"
    r", *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *"
    r"(, *(-?[0-9]+(\.[0-9]+)?)? *){7}"
)

VALID_EXPORT_LINES = f"""
SELECT line_id,
    TRY_CAST(trim(fields[1]) AS BIGINT) AS station_id,
    try_strptime(trim(fields[2]), '%Y-%m-%d %H:%M:%S') AS observed_at,
    {format_per_feature("TRY_CAST(trim(fields[{i} + 3]) AS DOUBLE) AS {f}")}
FROM (
    SELECT line_id, string_split(line_text, ',') AS fields
    FROM export_lines
    WHERE regexp_full_match(line_text, '{_VALID_LINE_PATTERN}')
)
WHERE year(observed_at) > 0
"""

CURRENT_READINGS = f"""
SELECT station_id, observed_at, reading_id, {FEATURE_COLUMNS}
FROM (
    SELECT DISTINCT ON (station_id, observed_at) * {CONVERT_TO_MPH}
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
    ORDER BY received_at DESC, reading_id DESC
)
WHERE {ALL_PRESENT}
"""

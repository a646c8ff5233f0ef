"""Reference SQL for the deterministic job in :mod:`skytypes.plans.requests`."""

from skytypes.plans.common_sql import format_per_feature, unpivot_features, std


def _parse_column_list(expr: str) -> str:
    return f"list_transform(string_split(lower({expr}), ','), lambda name: trim(name, ' '))"


REQUESTED_SCALERS = f"""
WITH parsed AS (
    SELECT request_id, station_id, {_parse_column_list("column_list")} AS listed,
        CASE WHEN trim(convert_columns, ' ') != '' THEN {_parse_column_list("convert_columns")} ELSE [] END
            AS converted,
        CASE lower(input_units) || '>' || lower(output_units)
            WHEN 'meters per second>miles per hour' THEN 2.23694
            WHEN 'miles per hour>meters per second' THEN 0.44704
            ELSE 1
        END AS factor
    FROM run_requests
), requested_values AS (
    SELECT request_id, feature,
        value * pow(factor, len(list_filter(converted, lambda name: name = feature))) AS value
    FROM parsed JOIN ({unpivot_features("readings")}) USING (station_id)
    WHERE list_has_all([{format_per_feature("'{f}'")}], listed)
        AND list_unique(listed) = len(listed)
        AND list_has_all(listed, converted)
        AND list_contains(listed, feature)
        AND {format_per_feature("(isfinite({f}) OR NOT list_contains(listed, '{f}'))", " AND ")}
)
SELECT request_id, feature, count(*) AS n, avg(value) AS mean, {std("value")} AS std
FROM requested_values
GROUP BY ALL
"""

"""Shared fragments of the reference SQL for jobs with exact results.

Each ``*_sql`` module expresses in DuckDB SQL what the corresponding jobs compute with their default
settings, favoring clarity over scalability. Tests compare job output against these queries.
"""

from collections.abc import Sequence

from skytypes.schema import FEATURES, WIND_SPEEDS


def format_per_feature(
    template: str, separator: str = ", ", names: Sequence[str] = FEATURES
) -> str:
    """Format the template with each feature's name ``{f}`` and 0-based index ``{i}``, then join."""
    return separator.join(template.format(f=name, i=i) for i, name in enumerate(names))


def plain_decimal(expr: str) -> str:
    is_decimal = f"regexp_full_match({expr}, ' *-?[0-9]+(\\.[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def std(expr: str, over: str = "") -> str:
    is_constant = f"min({expr}) {over} = max({expr}) {over}"
    return f"CASE WHEN {is_constant} THEN 0 ELSE stddev_samp({expr}) {over} END"


def z_score(expr: str, over: str = "OVER ()", fitted_on: str = "true") -> str:
    """Return SQL for the z-score of ``expr`` relative to the window rows matching ``fitted_on``."""
    fit_expr = f"CASE WHEN {fitted_on} THEN {expr} END"
    return f"coalesce(({expr} - avg({fit_expr}) {over}) / nullif({std(fit_expr, over)}, 0), 0)"


def z_vector(over: str = "OVER ()", fitted_on: str = "true") -> str:
    return f"[{format_per_feature(z_score('{f}', over, fitted_on))}]"


def unpivot_features(rows: str) -> str:
    """Return SQL that unpivots each row into one row per feature with its name, index and value."""
    columns = "*, '{f}' AS feature, {i} AS feature_no, {f} AS value"
    return format_per_feature(f"SELECT {columns} FROM {rows}", UNION_ALL)


def nearest_center(set_name: str) -> str:
    """Return SQL for the set's nearest center to ``z``, as a struct of dist_sq and cluster_no."""
    diff = "(z[{i} + 1] - center[{i} + 1])"
    dist_sq = format_per_feature(f"coalesce({diff} * {diff}, 0)", " + ")
    return f"(SELECT min(struct_pack(dist_sq := {dist_sq}, cluster_no)) FROM {center_set(set_name)})"


def center_set(set_name: str) -> str:
    centers = f"SELECT cluster_no, [{FEATURE_COLUMNS}] AS center FROM start_centers"
    return f"({centers} WHERE set_name = '{set_name}')"


def assign_clusters(set_name: str = "base", rows: str | None = None) -> str:
    """Return SQL that adds dist_sq and cluster_no to rows with a vector column ``z``.

    ``rows`` defaults to the standardized usable readings.
    """
    assignments = f"SELECT *, {nearest_center(set_name)} AS best FROM {rows or STANDARDIZED_READINGS}"
    return f"(SELECT * EXCLUDE best, best.* FROM ({assignments}))"


UNION_ALL = " UNION ALL "
FEATURE_COLUMNS = format_per_feature("{f}")
ALL_FINITE = format_per_feature("isfinite({f})", " AND ")
ALL_PRESENT = format_per_feature("{f} IS NOT NULL AND NOT isnan({f})", " AND ")
CONVERT_TO_MPH = (
    f"REPLACE ({format_per_feature('{f} * 2.23694::DOUBLE AS {f}', names=WIND_SPEEDS)})"
)
ORDER_BY_TIME = "ORDER BY observed_at NULLS LAST, reading_id"

USABLE_READINGS = f"(SELECT * FROM readings WHERE {ALL_FINITE})"
USABLE_READINGS_IN_MPH = f"(SELECT * {CONVERT_TO_MPH} FROM {USABLE_READINGS})"
STANDARDIZED_READINGS = f"(SELECT *, {z_vector()} AS z FROM {USABLE_READINGS})"
LATEST_REPORTS = """(
    SELECT * FROM readings WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY reading_id DESC) = 1
)"""

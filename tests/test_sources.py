"""Tests for reading station data from files, the catalog and an embedded database."""

import traceback
from dataclasses import replace

import pytest

from skytypes.functions.missing import finite_sql
from skytypes.jobs import JOBS
from skytypes.schema import FEATURES, READING_KEYS
from skytypes.sources.tables import Files, read_center_sets, read_table
from tests.brute_force import close
from tests.comparing import explain_plan

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
# Dummy test credentials; the embedded database accepts any user and password.
USER = "made_up_user"
PASSWORD = "made-up-password"


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    """Return database-compatible readings, including one with a null JDBC partition column."""
    feature_exprs = [
        f"IF({finite_sql(name)}, {name}, NULL) AS {name}" for name in FEATURES
    ]
    key_exprs = ["nullif(reading_id, 3) AS reading_id", *READING_KEYS[1:]]
    return read_table(spark, awkward_dir, "readings").selectExpr(
        *key_exprs, *feature_exprs
    )


class NonRepeatableFiles(Files):
    repeatable = False


@pytest.mark.parametrize(
    "job, settings, unused",
    [
        ("cluster_transitions", {}, "received_at"),
        ("kmeans_to_convergence", {"iterations": 1}, "reading_id"),
        ("requested_cluster_runs", {}, "observed_at"),
    ],
)
def test_non_repeatable_source_is_checkpointed_once_with_column_pruning(
    spark, awkward_dir, checkpointed_plans, job, settings, unused
):
    result_df = JOBS[job](spark, NonRepeatableFiles(awkward_dir), **settings)
    plans = [*checkpointed_plans, explain_plan(result_df)]
    (scan_plan,) = [plan for plan in plans if "/readings.parquet" in plan]
    assert "status_note" not in scan_plan and unused not in scan_plan


def test_rejects_unknown_center_set(spark, awkward_dir):
    with pytest.raises(ValueError, match="finest"):
        read_center_sets(spark, awkward_dir, ["base", "finest"])

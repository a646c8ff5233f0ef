"""Tests that an upsert reads each batch once and quarantines rows unmodified."""

from datetime import timedelta

from skytypes.plans import loading, loading_sql
from skytypes.schema import READINGS_SCHEMA
from skytypes.sources.tables import read_table
from skytypes.storage.journal import Journal
from tests import awkward
from tests.awkward import DST_GAP_TIME
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import stages_run


def test_batch_is_read_once(spark, tmp_path):
    rows = [
        awkward.make_reading(i, 92, DST_GAP_TIME + timedelta(seconds=i))
        for i in range(100)
    ]
    data_dir = awkward.write_tables(tmp_path / "tables", readings=rows)
    readings_df = read_table(spark, data_dir, "readings")
    with stages_run(spark) as stages:
        loading.merge_readings(
            Journal(spark, str(tmp_path / "output")), readings_df, "first"
        )
    assert sum(stage.read_rows for stage in stages) == len(rows)


def test_quarantine_preserves_duplicates_and_units_of_null_key_rows(spark, tmp_path):
    # Synthetic readings with a null station ID, a null timestamp or both.
    null_key_rows = [awkward.make_reading(1, None, DST_GAP_TIME)] * 3 + [
        awkward.make_reading(2, None, DST_GAP_TIME),
        awkward.make_reading(3, 92, None, [None] * 7),
        awkward.make_reading(4, None, None, [awkward.NAN] * 7),
    ]
    rows = null_key_rows + [awkward.make_reading(5, 92, DST_GAP_TIME)] * 2
    data_dir = awkward.write_tables(tmp_path / "tables", readings=rows)
    readings_df = read_table(spark, data_dir, "readings")
    journal = Journal(spark, str(tmp_path / "output"))
    for batch_df in (readings_df.limit(0), readings_df, readings_df):
        loading.merge_readings(journal, batch_df, "any")
    quarantine_df = journal.read("quarantine").select(READINGS_SCHEMA.names[:-1])
    assert_same_rows(quarantine_df.collect(), [row[:-1] for row in null_key_rows])
    assert_matches_sql(
        loading.read_current_readings(journal), data_dir, loading_sql.CURRENT_READINGS
    )

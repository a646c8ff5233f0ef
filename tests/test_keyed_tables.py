"""Reading a keyed table merges only the rows that require it."""

from datetime import datetime, timedelta

from pyspark.sql.functions import count

from skytypes.frames import create_local_dataframe
from skytypes.operators import repeats
from skytypes.storage.journal import Journal
from skytypes.storage.keyed import KeyedTable
from tests.comparing import assert_same_rows


def test_read_merges_only_duplicate_keys_in_overlapping_batches(
    spark, tmp_path, monkeypatch
):
    def count_versions(df):
        return df.groupBy("time").agg(count("*").alias("versions"))

    monkeypatch.setattr(repeats, "MAX_BROADCAST_HASHES", 10)
    journal = Journal(spark, str(tmp_path))
    table = KeyedTable("reports", ["time"], "time", count_versions)
    month_rows = [
        (datetime(2024, 4, 1) + timedelta(hours=hour), 0) for hour in range(50)
    ]
    for batch in (month_rows[:1], month_rows):
        step = journal.begin()
        table.add(
            step,
            create_local_dataframe(spark, batch, "time timestamp_ntz, versions bigint"),
        )
        step.commit()
    assert_same_rows(
        table.read(journal).collect(), [(datetime(2024, 4, 1), 2), *month_rows[1:]]
    )

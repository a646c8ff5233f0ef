"""A merge-on-read table with one row per key, whose write cost depends only on the batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from skytypes.frames import Schema
from skytypes.functions.clock import period_start
from skytypes.functions.missing import all_present
from skytypes.operators.cleaning import get_fields
from skytypes.operators.repeats import (
    can_broadcast,
    merge_duplicates,
    key_hashes,
    find_duplicate_key_hashes,
)
from skytypes.storage.journal import Journal, Step
from skytypes.storage.workspace import snapshot


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by the month of ``time``, which must be one of the ``keys``.

    Rows for an existing partition are staged in ``<name>_changes`` until compaction.
    ``combine`` must reduce rows to one per key, regardless of their order or batching.
    """

    name: str
    keys: Sequence[str]
    time: str
    combine: Callable[[DataFrame], DataFrame]

    def add(self, step: Step, df: DataFrame, keyless: str | None = None) -> None:
        """Write a batch with one row per key, without reading or rewriting existing rows.

        If ``keyless`` names a table, the same write routes rows with a missing key to it.
        """
        month = period_start(self.time, "month")
        if keyless:
            month = when(all_present(get_fields(df, self.keys)), month)
        step.add_parts(self.name, df, month, self._changes, keyless)

    def compact(self, step: Step, df: DataFrame | None = None) -> None:
        """Merge the pending changes, and ``df`` if given, into the affected monthly partitions."""
        changes_df = step.journal.read(self._changes, None if df is None else df.schema)
        changes_df = changes_df if df is None else changes_df.unionByName(df)
        step.merge(
            self.name, changes_df, period_start(self.time, "month"), self.combine
        )
        step.write(self._changes, changes_df.limit(0))

    def read(self, journal: Journal, schema: Schema | None = None) -> DataFrame:
        """Read the current rows, merging only the keys that have pending changes.

        Once an early row creates a partition, the rest of that month is staged as changes. If the
        changed keys are too many to broadcast, they are narrowed down to the duplicate keys.
        """
        history = list(journal.history())
        base_df = journal.read(self.name, schema, history)
        changes_df = journal.read(self._changes, base_df.schema, history)
        all_df = base_df.unionByName(changes_df)
        hashes_df = key_hashes(changes_df, self.keys)
        if not can_broadcast(hashes_df):
            hashes_df = snapshot(find_duplicate_key_hashes(all_df, self.keys))
        return merge_duplicates(all_df, self.keys, hashes_df, self.combine)

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

"""A commit log for a job's output folder, in which each step is committed atomically.

A step writes plain Parquet tables to its own folder, and then a small JSON commit file that
lists them::

    output/step-00000000-1f0c9a2e/labels/part-*.parquet
    output/commits/00000000.json

Readers resolve tables through the commit files, so they never see uncommitted data, and a rerun
resumes from the latest commit. Files are never overwritten. A run deletes only superseded folders
that it wrote itself, and only on request. An output folder supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytypes.frames import Schema, collect_bounded, create_local_dataframe
from skytypes.functions.clock import MAX_PERIODS
from skytypes.functions.sqltext import quoted
from skytypes.reporting import report
from skytypes.storage.files import Location
from skytypes.storage.workspace import resolve_output_folder

_PARTITION_COLUMN = "part"
# The folder name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredTable:
    """Metadata for one table write: the schema and each partition's folder in the journal.

    The write replaces the rows of earlier steps unless ``appended`` is set.
    """

    schema: dict
    folders: dict[str, str]
    appended: bool = False


@dataclass(frozen=True)
class Commit:
    """A committed step: its tables and small metadata (``facts``) such as a model or batch ID."""

    number: int
    job: str | None
    tables: dict[str, StoredTable]
    facts: dict[str, Any]


class Journal:
    """The commit log of one output folder."""

    def __init__(self, spark: SparkSession, folder: str, job: str | None = None):
        self.spark = spark
        self.job = job
        self.root = Location(spark, folder)
        self.own_folders: set[str] = set()
        self._known_steps = 0

    @classmethod
    def for_job(cls, spark: SparkSession, output: str | None, job: str) -> "Journal":
        """Open the journal in ``output``, or in a new shared folder if none is given.

        Raises ``ValueError`` if another job has written to the folder.
        """
        journal = cls(spark, resolve_output_folder(spark, output, job), job)
        if (latest := journal.latest()) and latest.job not in (None, job):
            raise ValueError(f"{output} holds {latest.job}, not {job}")
        report(output=journal.root.path)
        return journal

    def history(self) -> Iterator[Commit]:
        """Iterate over the commits, newest first, loading each one lazily."""
        while self.commit_file(self._known_steps).exists():
            self._known_steps += 1
        return map(self._load, reversed(range(self._known_steps)))

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self.history())[::-1]

    def latest(self) -> Commit | None:
        return next(self.history(), None)

    def begin(self) -> "Step":
        return Step(self, self.latest())

    def read(
        self,
        name: str,
        schema: Schema | None = None,
        history: Iterable[Commit] | None = None,
    ) -> DataFrame:
        """Read a table's committed rows, optionally using only the commits in ``history``.

        A missing table is read as empty if ``schema`` is given, and raises an error otherwise.
        """
        writes = list(
            _current_writes(name, self.history() if history is None else history)
        )
        if not writes and schema:
            return create_local_dataframe(self.spark, [], schema)
        if not writes:
            raise FileNotFoundError(
                f"no finished step in {self.root.path} wrote {name!r}"
            )
        folders = [folder for table in writes for folder in table.folders.values()]
        return self.read_folders(writes[0].schema, folders)

    def read_folders(self, schema: dict, folders: Sequence[str]) -> DataFrame:
        fields = StructType.fromJson(schema)
        paths = [(self.root / folder).path for folder in folders]
        return (
            self.spark.read.schema(fields)
            .parquet(*paths)
            .selectExpr(*map(quoted, fields.names))
        )

    def current_folders(self) -> dict[str, list[str]]:
        """Return the Parquet folders that make up each table, for use by external tools."""
        history = list(self.history())
        return {
            name: [
                (self.root / folder).path
                for table in _current_writes(name, history)
                for folder in table.folders.values()
            ]
            for name in sorted({name for commit in history for name in commit.tables})
        }

    def superseded_folders(self) -> list[str]:
        """Return the committed Parquet folders that no table references any longer."""
        committed_paths = {
            (self.root / folder).path
            for commit in self.history()
            for table in commit.tables.values()
            for folder in table.folders.values()
        }
        return sorted(committed_paths.difference(*self.current_folders().values()))

    def remove_own_superseded(self) -> None:
        """Delete the superseded folders that were written through this instance.

        A read that started before they were superseded may fail.
        """
        for path in self.own_folders.intersection(self.superseded_folders()):
            Location(self.spark, path).remove()
            self.own_folders.remove(path)

    def last_write(self, name: str) -> StoredTable | None:
        return next(_current_writes(name, self.history()), None)

    def commit_file(self, number: int) -> Location:
        return self.root / f"commits/{number:08d}.json"

    def _load(self, number: int) -> Commit:
        payload = json.loads(self.commit_file(number).read_text())
        tables = {
            name: StoredTable(**fields) for name, fields in payload["tables"].items()
        }
        return Commit(number, payload["job"], tables, payload["facts"])


def _current_writes(name: str, history: Iterable[Commit]) -> Iterator[StoredTable]:
    """Yield a table's writes, newest first, up to and including its latest overwrite."""
    for commit in history:
        if table := commit.tables.get(name):
            yield table
            if not table.appended:
                return


class Step:
    """A write transaction whose tables are not visible to readers until :meth:`commit`."""

    def __init__(self, journal: Journal, previous: Commit | None):
        self.journal = journal
        self.previous = previous
        self.facts: dict[str, Any] = {}
        self._number = previous.number + 1 if previous else 0
        self._folder = f"step-{self._number:08d}-{uuid.uuid4().hex[:8]}"
        self._tables: dict[str, StoredTable] = {}

    def recall(self, key: str, default: Any = None) -> Any:
        """Return a metadata value from the previous commit, or ``default`` in the first step."""
        return self.previous.facts[key] if self.previous else default

    def write(self, name: str, df: DataFrame, append: bool = False) -> None:
        """Overwrite a table with ``df``, or append to it if ``append`` is set."""
        folder = self._save(name, df, partition_by=())
        self._tables[name] = StoredTable(df.schema.jsonValue(), {"": folder}, append)

    def write_routed(
        self,
        df: DataFrame,
        target_table: Column,
        table_columns: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
        append: bool = False,
    ) -> None:
        """Write each row to one of several tables.

        ``target_table`` gives each row's table name, and ``table_columns`` maps each table to its
        columns. Each table is partitioned by the ``partition_by`` columns that it contains.

        Tables are written separately because a single write would make Spark sort all rows in
        each task. ``df`` is therefore evaluated once per table and must be deterministic.
        """
        for name, columns in table_columns.items():
            table_df = df.filter(target_table == name).select(*columns)
            folder = self._save(
                name, table_df, [key for key in partition_by if key in columns]
            )
            self._tables[name] = StoredTable(
                table_df.schema.jsonValue(), {"": folder}, append
            )

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        partition_expr: Column,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge changes into the committed table, rewriting only the affected partitions.

        ``partition_expr`` maps a row's key to a non-null month or bucket number. ``combine`` takes
        the union of the affected partitions and the changes, and returns the merged rows.
        ``changes_df`` is evaluated twice and must be deterministic.
        """
        last_write = self.journal.last_write(name)
        folders = dict(last_write.folders) if last_write else {}
        if folders:
            partitions_df = (
                changes_df.select(partition_expr.alias(_PARTITION_COLUMN))
                .distinct()
                .selectExpr(f"string({_PARTITION_COLUMN})")
            )
            affected = [
                row[0]
                for row in collect_bounded(partitions_df, MAX_PERIODS, "table parts")
            ]
            if stale_folders := [
                folders.pop(value) for value in affected if value in folders
            ]:
                changes_df = self.journal.read_folders(
                    last_write.schema, stale_folders
                ).unionByName(changes_df)
        merged_df = combine(changes_df)
        new_folders = self._save_parts(name, merged_df, partition_expr)
        if conflicts := sorted(new_folders.keys() & folders.keys()):
            raise RuntimeError(
                f"the parts {conflicts} of {name!r} would lose their stored rows"
            )
        self._tables[name] = StoredTable(
            merged_df.schema.jsonValue(), folders | new_folders
        )

    def add_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        overflow_table: str,
        null_table: str | None = None,
    ) -> None:
        """Add new partitions to a table, and append rows for existing ones to ``overflow_table``.

        If ``null_table`` is given, it is overwritten with the rows whose partition value is null.
        """
        last_write = self.journal.last_write(name)
        folders = last_write.folders if last_write else {}
        schema = df.schema.jsonValue()
        new_folders = self._save_parts(name, df, partition_expr)
        if null_table:
            folder = new_folders.pop(_NULL_PARTITION, None)
            self._tables[null_table] = StoredTable(
                schema, {"": folder} if folder else {}
            )
        self._tables[name] = StoredTable(schema, new_folders | folders)
        overflow_folders = {
            value: folder for value, folder in new_folders.items() if value in folders
        }
        self._tables[overflow_table] = StoredTable(
            schema, overflow_folders, appended=True
        )

    def write_parts(
        self, name: str, df: DataFrame, partition_expr: Column, keep: Iterable[str]
    ) -> None:
        """Overwrite a table with its existing partitions in ``keep`` plus those of ``df``."""
        last_write = self.journal.last_write(name)
        folders = {value: last_write.folders[value] for value in keep}
        folders |= self._save_parts(name, df, partition_expr)
        self._tables[name] = StoredTable(df.schema.jsonValue(), folders)

    def read(self, name: str, *partitions: str) -> DataFrame:
        """Read a table written by this step, optionally limited to the given partitions."""
        table = self._tables[name]
        folders = [
            table.folders[partition] for partition in partitions or table.folders
        ]
        return self.journal.read_folders(table.schema, folders)

    def commit(self, **facts: Any) -> None:
        """Commit the step. Fails if another writer has committed since the step began."""
        commit = Commit(
            self._number, self.journal.job, self._tables, self.facts | facts
        )
        temp_file = self.journal.root / self._folder / "commit.json"
        temp_file.write_text(json.dumps(asdict(commit)))
        (self.journal.root / "commits").make_folder()
        temp_file.move_to(self.journal.commit_file(self._number))
        self.journal.own_folders.update(
            (self.journal.root / folder).path
            for table in self._tables.values()
            for folder in table.folders.values()
            if folder.startswith(self._folder)
        )

    def _save_parts(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> dict[str, str]:
        parent = self._save(
            name, df.withColumn(_PARTITION_COLUMN, partition_expr), [_PARTITION_COLUMN]
        )
        return {
            child.removeprefix(f"{_PARTITION_COLUMN}="): f"{parent}/{child}"
            for child in (self.journal.root / parent).names()
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _save(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"{self._folder}/{name}"
        df.write.parquet(
            (self.journal.root / folder).path, partitionBy=list(partition_by) or None
        )
        return folder

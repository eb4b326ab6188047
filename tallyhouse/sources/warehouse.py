"""Versioned Parquet tables with atomic commits.

    <root>/<table>/<write id>/   immutable Parquet files written by Spark
    <root>/_routed/<write id>/   the same, from a single-pass write to multiple tables
    <root>/_published/<n>.json   commit record listing each table's folders after commit n

Readers only see folders listed in a commit record, which is written last. So failed jobs expose no
data, multi-table commits are atomic, old versions stay readable, and restores and appends copy no
data. Only one application may write to a warehouse at a time; any number may read.
"""

import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id

from tallyhouse.errors import SchemaMismatchError, TallyhouseError, UnknownVersionError
from tallyhouse.functions.columns import quote_identifier
from tallyhouse.functions.dates import utc_now
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.partitioned import MAX_CONCURRENT_WRITERS, write_partitioned
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.views import drop_view, create_or_replace_view

_PARTITION_COLUMN = "part_of"
_DEFAULT_PARTITION = "all"
_ROUTED = "_routed"


@dataclass(frozen=True)
class Version:
    """Metadata for one version of a table.

    `columns` maps names to SQL types and `folders` maps partitions to their data folders.
    `partition_by` is a low-cardinality SQL expression over the columns, such as a month.
    `properties` holds writer-defined metadata, such as a load's high-water mark.
    If `starts_history` is set, earlier versions can no longer be read or restored.
    """

    columns: dict[str, str]
    folders: dict[str, list[str]]
    partition_by: str | None = None
    properties: dict = field(default_factory=dict)
    operation: str = "WRITE"
    restored_from: int | None = None
    starts_history: bool = False
    # The remaining fields are set on commit.
    number: int | None = None
    committed_at: str | None = None
    entry: int | None = None

    def amended(
        self, added: dict[str, list[str]], dropped: Collection[str] = ()
    ) -> "Version":
        """Return a new version without the `dropped` partitions and with the `added` folders."""
        folders = {
            name: paths for name, paths in self.folders.items() if name not in dropped
        }
        for name, new_folders in added.items():
            folders[name] = folders.get(name, []) + new_folders
        operation = "MERGE" if dropped else "APPEND"
        return Version(
            self.columns, folders, self.partition_by, self.properties, operation
        )

    def changed_since(self, earlier: "Version") -> list[str]:
        """Return the partitions whose files differ between the two versions."""
        names = self.folders.keys() | earlier.folders.keys()
        return sorted(
            name
            for name in names
            if self.folders.get(name) != earlier.folders.get(name)
        )


@dataclass(frozen=True)
class WarehouseSnapshot:
    """State at one commit: table versions, last batch id per stream, and tables per database."""

    tables: dict[str, Version] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    databases: dict[str, list[str]] = field(default_factory=dict)


class Warehouse:
    """The tables under one root folder; without a root, a temporary warehouse in scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_path(spark, "warehouse"))
        self._journal = Journal(spark, self.folder.path_of("_published"))
        self._turn_to_publish = threading.Lock()

    def tables(self) -> list[str]:
        return sorted(self._latest().tables)

    def history(self, table: str) -> Iterator[Version]:
        """Yield the table's versions, newest first."""
        version = self._latest().tables.get(table)
        while version is not None:
            yield version
            if version.starts_history:
                return
            version = self._before(version.entry).tables.get(table)

    def version(
        self, table: str, number: int | None = None, as_of: datetime | None = None
    ) -> Version:
        """Return the current version, version `number`, or the latest one committed by `as_of`."""
        for version in self.history(table):
            within_cutoff = (
                as_of is None or datetime.fromisoformat(version.committed_at) <= as_of
            )
            if within_cutoff and number in (None, version.number):
                return version
        number_suffix = "" if number is None else f" {number}"
        as_of_suffix = "" if as_of is None else f" published by {as_of}"
        raise UnknownVersionError(
            f"table {table} has no version{number_suffix}{as_of_suffix}"
        )

    def read(
        self, table: str, number: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read the table snapshot selected by `version`. Later writes don't affect the result."""
        return self.rows(self.version(table, number, as_of))

    def rows(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version, optionally limited to the given partitions."""
        paths = self.paths(version, partitions)
        schema = ", ".join(
            f"{quote_identifier(name)} {dtype}"
            for name, dtype in version.columns.items()
        )
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def paths(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a version's data paths, optionally limited to the given partitions."""
        return [
            self.folder.path_of(folder)
            for partition, folders in version.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for table, version in self._latest().tables.items():
            self.rows(version).createOrReplaceTempView(table)

    def overwrite(self, table: str, rows: DataFrame, **options) -> DataFrame:
        """Overwrite one table in its own commit and read it back; see `Draft.overwrite`."""
        with self.publishing() as draft:
            draft.overwrite(table, rows, **options)
        return draft.read(table)

    def draft(self) -> "Draft":
        """Create a draft that isn't committed automatically; see `Draft.take_over`."""
        return Draft(self, self._latest())

    @contextmanager
    def publishing(self, at: datetime | None = None) -> Iterator["Draft"]:
        """Stage writes in a draft and commit them atomically if the block exits without an error.

        `at` overrides the commit timestamp, which defaults to now. It must not precede that of a
        table's previous version, as this would change the results of time travel queries.
        """
        draft = self.draft()
        yield draft
        if draft.written or draft.batches or draft.databases:
            with self._turn_to_publish:
                self._publish(draft, at)

    def _publish(self, draft: "Draft", at: datetime | None) -> None:
        entry = len(self._journal)
        latest = self._before(entry)
        tables = dict(latest.tables)
        commit_time = at or utc_now()
        for table, version in draft.written.items():
            previous = latest.tables.get(table)
            min_time = (
                datetime.fromisoformat(previous.committed_at)
                if previous
                else commit_time
            )
            if at and at < min_time:
                raise TallyhouseError(
                    f"table {table} has a version of {min_time}, after {at}"
                )
            tables[table] = replace(
                version,
                number=previous.number + 1 if previous else 0,
                committed_at=max(commit_time, min_time).isoformat(),
                entry=entry,
            )
        databases = latest.databases | draft.databases
        snapshot = WarehouseSnapshot(tables, latest.batches | draft.batches, databases)
        self._journal.write(entry, asdict(snapshot))
        self._update_catalog(draft, snapshot)

    def _update_catalog(self, draft: "Draft", snapshot: WarehouseSnapshot) -> None:
        for database, registered_tables in snapshot.databases.items():
            for table in set(draft.base.databases.get(database, ())) - set(
                registered_tables
            ):
                drop_view(self.spark, database, table)
            changed_tables = (
                snapshot.tables if database in draft.databases else draft.written
            )
            for table in changed_tables.keys() & registered_tables:
                version = snapshot.tables[table]
                folders = [
                    folder for group in version.folders.values() for folder in group
                ]
                create_or_replace_view(
                    self.spark,
                    database,
                    table,
                    self.folder.uri(),
                    folders,
                    version.columns,
                )

    def _latest(self) -> WarehouseSnapshot:
        return self._before(len(self._journal))

    def _before(self, entry: int) -> WarehouseSnapshot:
        if entry == 0:
            return WarehouseSnapshot()
        record = self._journal.read(entry - 1)
        tables = {
            table: Version(**version) for table, version in record["tables"].items()
        }
        return WarehouseSnapshot(tables, record["batches"], record.get("databases", {}))


class Draft:
    """An uncommitted transaction. Its reads see the base snapshot plus its own staged writes."""

    def __init__(self, warehouse: Warehouse, base: WarehouseSnapshot):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.base = base
        self.written: dict[str, Version] = {}
        self.batches: dict[str, int] = {}
        self.databases: dict[str, list[str]] = {}

    def has(self, table: str) -> bool:
        return table in self.written or table in self.base.tables

    def version(self, table: str) -> Version:
        if not self.has(table):
            raise UnknownVersionError(f"table {table} has no version")
        return self.written.get(table) or self.base.tables[table]

    def properties(self, table: str) -> dict:
        """Return the table's properties, or an empty dict if the table doesn't exist yet."""
        return self.version(table).properties if self.has(table) else {}

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        return self.warehouse.rows(self.version(table), partitions)

    def read_added(self, table: str) -> DataFrame:
        """Read only the rows that this draft has written to the table."""
        version = self.version(table)
        base = self.base.tables.get(table, Version({}, {}))
        added = {
            name: [
                folder for folder in folders if folder not in base.folders.get(name, ())
            ]
            for name, folders in version.folders.items()
        }
        return self.warehouse.rows(Version(version.columns, added))

    def read_near(self, table: str, keys: DataFrame) -> DataFrame:
        """Read only the partitions that could contain `keys`, from a table partitioned by key."""
        return self.read(table, self.partitions_of(table, keys))

    def partitions_of(self, table: str, rows: DataFrame) -> list[str]:
        """Return the names of the table partitions that `rows` map to."""
        partitions = rows.select(
            partition_name(self.version(table).partition_by)
        ).distinct()
        return sorted(row[0] for row in partitions.collect())

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        merge_schema: bool = False,
    ) -> None:
        """Replace all of the table's rows and clear its properties.

        The schema must match the table's unless `merge_schema` is set. In that case new columns
        are added at the end, and columns missing from `rows` stay in the table and read as null.
        Each task writes a file per partition it holds, so use `repartition_for_write` first if the
        rows aren't clustered by partition.
        """
        columns = self._fit(table, rows, merge_schema)
        folders = self._write(table, rows, partition_by)
        self.written[table] = Version(columns, folders, partition_by)

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows and read just those back. `partition_by` only applies to a new table."""
        columns = self._fit(table, rows)
        current = (
            self.version(table)
            if self.has(table)
            else Version(columns, {}, partition_by)
        )
        added = self._write(table, rows, current.partition_by)
        self.written[table] = current.amended(added)
        return self.warehouse.rows(Version(columns, added))

    def replace_partitions(
        self, table: str, partitions: Collection[str], rows: DataFrame
    ) -> None:
        """Drop `partitions` from the table and append `rows`, leaving all other files unchanged."""
        self._fit(table, rows)
        current = self.version(table)
        added = self._write(table, rows, current.partition_by)
        self.written[table] = current.amended(added, dropped=partitions)

    def route(
        self,
        rows: DataFrame,
        destination: Column,
        columns: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
    ) -> None:
        """Write several unpartitioned tables in one pass, overwriting them unless `append` is set.

        `destination` names each row's table, and `columns` gives each table's columns. The files
        contain the columns of all the tables, so set large columns to null where they are unused.
        """
        schemas = {
            table: self._fit(table, rows.select(*names))
            for table, names in columns.items()
        }
        all_columns = dict.fromkeys(
            name for names in columns.values() for name in names
        )
        routed = rows.withColumn(_PARTITION_COLUMN, destination).select(
            _PARTITION_COLUMN, *all_columns
        )
        subfolders = self._write_partitions(routed, f"{_ROUTED}/{uuid.uuid4().hex}")
        for table in columns:
            added = (
                {_DEFAULT_PARTITION: [subfolders[table]]} if table in subfolders else {}
            )
            if append and self.has(table):
                self.written[table] = self.version(table).amended(added)
            else:
                self.written[table] = Version(schemas[table], added)

    def restore(self, table: str, number: int) -> None:
        """Restore an earlier version as a new version that references the same files."""
        target_version = self.warehouse.version(table, number)
        self.written[table] = replace(
            target_version,
            operation="RESTORE",
            restored_from=number,
            starts_history=False,
        )

    def retire_history(self, table: str) -> None:
        """Expire all versions before this draft's, so they can no longer be read or restored."""
        self.written[table] = replace(self.written[table], starts_history=True)

    def offer(self, database: str, tables: Collection[str]) -> None:
        """Register exactly these tables as views in a Spark catalog database.

        Every later commit refreshes the views to point at the new versions.
        """
        self.databases[database] = sorted(tables)

    def take_over(self, staged_draft: "Draft") -> None:
        """Merge in the overwrites staged in advance by another draft, to commit with this one."""
        self.written.update(staged_draft.written)

    def set_properties(self, table: str, **properties) -> None:
        """Set JSON-serializable properties on a table that this draft has written."""
        version = self.written[table]
        self.written[table] = replace(
            version, properties=version.properties | properties
        )

    def claim_batch(self, stream: str, batch_id: int) -> bool:
        """Record a stream's batch id in this draft; return False if it was already committed.

        Only the last batch is ever replayed. A lower id means that the stream lost its checkpoint
        and restarted from 0. That raises an error, as skipping those batches would lose rows.
        """
        last_batch_id = self.base.batches.get(stream, -1)
        if batch_id < last_batch_id:
            raise TallyhouseError(
                f"stream {stream} is at batch {batch_id}, behind {last_batch_id}"
            )
        if batch_id == last_batch_id:
            return False
        self.batches[stream] = batch_id
        return True

    def _fit(
        self, table: str, rows: DataFrame, merge_schema: bool = False
    ) -> dict[str, str]:
        """Validate the schema of `rows` against the table and return the resulting table schema."""
        incoming = dict(rows.dtypes)
        existing = self.version(table).columns if self.has(table) else incoming
        to_check = (
            existing.keys() & incoming.keys()
            if merge_schema
            else existing.keys() | incoming.keys()
        )
        mismatched = sorted(
            name for name in to_check if existing.get(name) != incoming.get(name)
        )
        if mismatched:
            raise SchemaMismatchError(
                f"columns {mismatched} don't match those of table {table}"
            )
        return existing | incoming

    def _write(
        self, table: str, rows: DataFrame, partition_by: str | None
    ) -> dict[str, list[str]]:
        folder = f"{table}/{uuid.uuid4().hex}"
        if partition_by is None:
            rows.write.parquet(self.warehouse.folder.path_of(folder))
            return {_DEFAULT_PARTITION: [folder]}
        with_partition = rows.withColumn(
            _PARTITION_COLUMN, partition_name(partition_by)
        )
        subfolders = self._write_partitions(with_partition, folder)
        return {name: [subfolder] for name, subfolder in subfolders.items()}

    def _write_partitions(self, rows: DataFrame, folder: str) -> dict[str, str]:
        write_partitioned(
            rows, _PARTITION_COLUMN, self.warehouse.folder.path_of(folder)
        )
        return _list_partition_dirs(self.warehouse.folder, folder)


def partition_name(partition_by: str | None) -> Column:
    """Return a column expression for each row's partition name."""
    if partition_by is None:
        return lit(_DEFAULT_PARTITION)
    return expr(f"coalesce(string({partition_by}), 'none')")


def repartition_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows so small partitions get one file and large ones are split across tasks."""
    if partition_by is None:
        return rows
    with_partition = rows.withColumn(_PARTITION_COLUMN, partition_name(partition_by))
    return with_partition.hint("rebalance", _PARTITION_COLUMN).drop(_PARTITION_COLUMN)


def needs_repartition(stored_df: DataFrame, partition_by: str | None) -> bool:
    """Return whether any task spans enough table partitions to need `repartition_for_write`."""
    if partition_by is None:
        return False
    task_partitions = stored_df.select(
        spark_partition_id().alias("task"), partition_name(partition_by)
    )
    return (
        not task_partitions.distinct()
        .groupBy("task")
        .count()
        .filter(f"count >= {MAX_CONCURRENT_WRITERS}")
        .isEmpty()
    )


def _list_partition_dirs(root: Folder, write_dir: str) -> dict[str, str]:
    """Return the directories created by a partitioned write, keyed by partition name."""
    prefix = f"{_PARTITION_COLUMN}="
    return {
        unquote(name.removeprefix(prefix)): f"{write_dir}/{name}"
        for name in root.names(write_dir)
        if name.startswith(prefix)
    }

"""Parquet tables with atomic multi-table commits.

A load has to add requests, quarantine rows and record its progress atomically, which plain Parquet
appends cannot do. Every write therefore goes to a new directory, and a small numbered commit file lists
the directories that make up each table::

    ROOT/commits/00000007.json
    ROOT/service_requests/write=00000007-000-1f3a.../stored_month=2024-01-01/part-....parquet

All row data is read and written by Spark. A failed job leaves uncommitted directories, which
readers never see. Nothing is deleted, so readers of an earlier commit are unaffected.
A store supports one writer at a time; a writer fails if its commit number already exists.
"""

import copy
import itertools
import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import month_of
from kerbline.operators.keys import BatchKeyFilter, last_per_key
from kerbline.schema import to_ddl
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.scratch import create_scratch_dir
from kerbline.sources.tables import empty_table

logger = logging.getLogger(__name__)

# A table accumulates this many change sets, or this many small writes, before they are compacted.
MAX_PARTS = 16
SMALL_WRITE_BYTES = 64 * 2**20

# Up to this size, joining the full table is faster than pre-filtering it by the batch's keys.
SMALL_TABLE_BYTES = 32 * 2**20


class MissingTable(LookupError):
    """Raised when the requested table does not exist in the store."""


@dataclass
class TableMetadata:
    """Per-table metadata stored in a commit. Parts are mapped from name to size in bytes."""

    types: dict[str, str]
    key: list[str] = field(default_factory=list)
    month_column: str | None = (
        None  # Files are partitioned by the month of this column.
    )
    sort_by: list[str] = field(default_factory=list)
    linked: dict[str, int] = field(
        default_factory=dict
    )  # Read-only external Parquet paths.
    writes: dict[str, int] = field(default_factory=dict)
    changes: dict[str, int] = field(
        default_factory=dict
    )  # Upserts that supersede earlier rows with the same key.
    revision: int = 0  # The commit that last changed the table.
    bookmark: int | None = None  # High-water mark of the job that loads the table.
    last_batch: str | None = (
        None  # The stream and micro-batch that last changed the table.
    )
    counted_parts: list[str] = field(
        default_factory=list
    )  # The parts covered by the cached row count.
    counted_rows: int = 0

    @property
    def parts(self) -> dict[str, int]:
        return self.linked | self.writes | self.changes

    @property
    def size(self) -> int:
        return sum(self.parts.values())

    @property
    def is_worth_narrowing(self) -> bool:
        return (
            self.size > SMALL_TABLE_BYTES
            and bool(self.key)
            and self.types[self.key[0]] == "bigint"
        )


class Snapshot:
    """A view of all tables in a store as of one commit."""

    def __init__(self, store: "Store", commit_number: int, state: Mapping):
        self.store = store
        self.number = commit_number
        self.tables = {name: TableMetadata(**table) for name, table in state.items()}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self, name: str, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read a table. The date bounds only prune month partitions; the caller must still filter the rows."""
        table = self._table(name)
        rows = self._base_rows(name, first_day, last_day).drop("write")
        if not table.changes:
            return rows
        changes = self._scan(name, table.changes, table.types)
        if table.is_worth_narrowing and len(table.key) == 1:
            rows = BatchKeyFilter(changes, table.key[0]).remove_from(rows)
        else:
            rows = rows.join(changes, table.key, "left_anti")
        return self._latest_changes(name).unionByName(rows)

    def versions(self, name: str) -> DataFrame:
        """Return all row versions, including superseded ones, with a ``write`` column to order by. Needs no shuffle."""
        table = self._table(name)
        return self._base_rows(name).union(
            self._scan(name, table.changes, table.types).select(*table.types, "write")
        )

    def matching(self, name: str, batch: DataFrame) -> DataFrame:
        """Return the rows needed to join a table with ``batch`` on its key. May include non-matching rows."""
        table = self._table(name)
        if not table.is_worth_narrowing:
            return self.read(name)
        rows = BatchKeyFilter(batch, table.key[0]).narrow(self.versions(name))
        return (
            last_per_key(rows, table.key, ["write"]) if table.changes else rows
        ).drop("write")

    def file_types(self, name: str) -> list[tuple[str, str]]:
        """Return the schema from a table's Parquet footers, which may differ from the one declared in the commit."""
        table = self._table(name)
        non_empty_parts = [part for part, size in table.parts.items() if size]
        paths = [
            part if part in table.linked else self._folder(name, part)
            for part in non_empty_parts
        ]
        if not paths:
            return list(table.types.items())
        return self.store.spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).dtypes

    def unused_folders(self) -> list[str]:
        """List the directories of failed or superseded writes up to this commit.

        They are safe to delete once no reader uses an older commit.
        """
        referenced = {write for table in self.tables.values() for write in table.parts}
        writes = {
            path: path.rsplit("=", 1)[1]
            for path in self.store.files.paths(self._folder("*", "*"))
        }
        return [
            path
            for path, write in writes.items()
            if write not in referenced and int(write[:8]) <= self.number
        ]

    def _table(self, name: str) -> TableMetadata:
        if name not in self.tables:
            raise MissingTable(f"{self.store.root} has no table {name!r}")
        return self.tables[name]

    def _folder(self, name: str, write: str) -> str:
        return f"{self.store.root}/{name}/write={write}"

    def _scan(
        self, name: str, writes: Collection[str], types: Mapping[str, str]
    ) -> DataFrame:
        types = {**types, "write": "string", "stored_month": "date"}
        if not writes:
            return empty_table(self.store.spark, types)
        reader = self.store.spark.read.schema(to_ddl(types)).option(
            "basePath", f"{self.store.root}/{name}"
        )
        return reader.parquet(*(self._folder(name, write) for write in writes))

    def _base_rows(
        self, name: str, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        table = self.tables[name]
        rows = self._scan(name, table.writes, table.types)
        if table.month_column and first_day:
            rows = rows.filter(F.col("stored_month") >= first_day.replace(day=1))
        if table.month_column and last_day:
            rows = rows.filter(F.col("stored_month") <= last_day)
        rows = rows.select(*table.types)
        if table.linked:
            rows = rows.union(
                self.store.spark.read.schema(to_ddl(table.types)).parquet(*table.linked)
            )
        return rows.withColumn("write", F.lit(""))

    def _latest_changes(self, name: str) -> DataFrame:
        table = self.tables[name]
        changes = self._scan(name, table.changes, table.types)
        if len(table.changes) > 1:
            changes = last_per_key(changes, table.key, ["write"])
        return changes.select(*table.types)


class Transaction(Snapshot):
    """A pending commit. Reads within the transaction see its own uncommitted writes."""

    def __init__(self, store: "Store", commit_number: int, state: Mapping):
        super().__init__(store, commit_number, state)
        self._write_numbers = itertools.count()

    def ensure(
        self,
        name: str,
        types: Mapping[str, str],
        key: Sequence[str] = (),
        month_column: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            name,
            TableMetadata(
                dict(types),
                list(key),
                month_column,
                list(sort_by),
                revision=self.number,
            ),
        )

    def add_columns(self, name: str, types: Mapping[str, str]) -> None:
        """Add missing columns to a table's schema. They read as null from files written without them."""
        table = self._table(name)
        table.types |= {
            column: data_type
            for column, data_type in types.items()
            if column not in table.types
        }

    def row_count(self, name: str) -> int:
        """Return the row count. It is cached in the commit so that later appends can be counted incrementally."""
        table = self._table(name)
        new_writes = [
            write for write in table.writes if write not in table.counted_parts
        ]
        if table.parts.keys() != {*table.counted_parts, *new_writes}:
            table.counted_rows = self.read(name).count()
        elif new_writes:
            table.counted_rows += self._scan(name, new_writes, table.types).count()
        table.counted_parts = list(table.parts)
        return table.counted_rows

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def link(self, name: str, path: str) -> None:
        """Add existing Parquet data to a table without moving it. Later changes never modify ``path``."""
        table = self._table(name)
        fs = FileSystem(self.store.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        table.linked[fs.qualified(path)] = fs.total_bytes(path)
        table.revision = self.number

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return them as written.

        Columns outside the table's schema, such as source metadata, appear only in the returned rows.
        """
        write = self._write(name, rows)
        self._merge_small_writes(name)
        self.tables[name].writes |= write
        return self._as_written(name, write, rows)

    def append_new(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append only the rows whose ``key`` is not already in the table, which makes the append idempotent."""
        if name in self:
            rows = rows.join(self.matching(name, rows), list(key), "left_anti")
        self.ensure(name, dict(rows.dtypes), key)
        return self.append(name, rows)

    def upsert(self, name: str, rows: DataFrame) -> DataFrame:
        """Like :meth:`append`, but each row replaces the stored row with its key. Keys must be unique and non-null.

        Only the given rows are written, so the cost scales with the batch size rather than the table size.
        """
        table = self._table(name)
        if not table.key:
            raise ValueError(f"table {name!r} has no key")
        if not table.parts:
            return self.append(name, rows)
        if len(table.changes) >= MAX_PARTS:
            self._fold_changes(name)
        write = self._write(name, rows)
        table.changes |= write
        return self._as_written(name, write, rows)

    def replace(self, name: str, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite a table with ``rows``, creating it if needed.

        Pass ``rebalance=False`` to avoid a shuffle when the rows are already evenly partitioned by month.
        """
        write = self._write(name, rows, rebalance)
        table = self.tables[name]
        table.linked, table.writes, table.changes = {}, write, {}

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables, running their Spark jobs concurrently."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.store.spark)(self.replace),
                    name,
                    rows,
                )
                for name, rows in tables.items()
            ]
        for future in futures:
            future.result()

    def _write(
        self, name: str, rows: DataFrame, rebalance: bool = True
    ) -> dict[str, int]:
        """Write rows to a new directory, which is not yet part of the table, and return its name and size."""
        types = dict(rows.dtypes)
        self.ensure(name, types)
        table = self.tables[name]
        mismatched = {
            column: expected
            for column, expected in table.types.items()
            if types.get(column) != expected
        }
        if mismatched:
            raise ValueError(
                f"rows for table {name!r} lack the columns {to_ddl(mismatched)}"
            )
        partition_columns = []
        if table.month_column:
            partition_columns = ["stored_month"]
            rows = rows.withColumn("stored_month", month_of(table.month_column))
            if rebalance:
                # Rebalancing coalesces small months into a few files and splits skewed months across tasks.
                rows = rows.hint("rebalance", *partition_columns)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.sort_by)
        write = f"{self.number:08d}-{next(self._write_numbers):03d}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_columns).parquet(self._folder(name, write))
        table.revision = self.number
        return {write: self.store.files.total_bytes(self._folder(name, write))}

    def _as_written(
        self, name: str, write: Collection[str], rows: DataFrame
    ) -> DataFrame:
        return self._scan(name, write, dict(rows.dtypes)).select(*rows.columns)

    def _merge_small_writes(self, name: str) -> None:
        """Compact small writes so that the table does not accumulate one directory per small batch."""
        table = self.tables[name]
        small_writes = [
            write for write, size in table.writes.items() if size < SMALL_WRITE_BYTES
        ]
        if len(small_writes) >= MAX_PARTS:
            compacted = self._write(
                name, self._scan(name, small_writes, table.types).select(*table.types)
            )
            table.writes = {
                write: size
                for write, size in table.writes.items()
                if write not in small_writes
            } | compacted

    def _fold_changes(self, name: str) -> None:
        """Compact the change sets into one, or rewrite the whole table once they reach a quarter of its size."""
        table = self.tables[name]
        if 4 * sum(table.changes.values()) >= table.size:
            self.replace(name, self.read(name))
        else:
            table.changes = self._write(name, self._latest_changes(name))


class Store:
    """A directory of tables on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._last_seen = self.files.count(f"{self.root}/commits/*.json")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in a scratch directory that is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark, "store"))

    def snapshot(self) -> Snapshot:
        return Snapshot(self, *self._latest_commit())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically. Nothing is committed if the block raises."""
        commit_number, state = self._latest_commit()
        transaction = Transaction(self, commit_number + 1, copy.deepcopy(state))
        yield transaction
        new_state = {name: asdict(table) for name, table in transaction.tables.items()}
        changed_tables = [
            name for name in state | new_state if state.get(name) != new_state.get(name)
        ]
        if changed_tables:
            self.files.create_text(
                self._commit_path(transaction.number), json.dumps(new_state, indent=1)
            )
            logger.info(
                "Commit %d of %s changed %s",
                transaction.number,
                self.root,
                ", ".join(changed_tables),
            )

    def _latest_commit(self) -> tuple[int, dict]:
        commit_number = self._last_seen
        while self.files.exists(self._commit_path(commit_number + 1)):
            commit_number += 1
        self._last_seen = commit_number
        return commit_number, (
            json.loads(self.files.read_text(self._commit_path(commit_number)))
            if commit_number
            else {}
        )

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:08d}.json"

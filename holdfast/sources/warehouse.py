"""Commit Parquet tables atomically so that readers never see partial writes.

A job writes its rows to new directories, validates them, and then adds a small manifest file that
lists the directories of every table. Readers use the latest manifest, so a job's tables and
progress markers are committed atomically. No data is ever overwritten or deleted:

    <root>/_manifests/000000001/000000001007.json
    <root>/<table>/part=<id>/[<partition column>=<value>/]*.parquet
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.frames import create_empty_df, bloom_prefilter, union
from holdfast.schema import CheckConstraint, Table
from holdfast.sources.checked_write import check_unique, write_checked
from holdfast.sources.extract import Extract, TableSource
from holdfast.sources.files import FileSystem

# Number of appended parts that triggers compaction in batch jobs.
LOOSE_PARTS = 32

_MANIFEST_DIR = "_manifests"
# Manifests are sharded into subdirectories, so finding the latest lists only the last shard.
_MANIFESTS_PER_SHELF = 1000
_ADDED, _WHOLE = "added", "whole"
_publish_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same table first. The job is safe to retry."""


@dataclass
class _TableLocation:
    """Location of a table's data: the listed directories plus, unless replaced, the source."""

    folders: list[str] = field(default_factory=list)
    replaced: bool = False
    last_key: int | None = None


@dataclass
class _Manifest:
    number: int = 0
    source: str | None = None
    tables: dict[str, _TableLocation] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, content: str) -> _Manifest:
        values = json.loads(content)
        tables = {
            name: _TableLocation(**entry)
            for name, entry in values.pop("tables").items()
        }
        return cls(tables=tables, **values)


class Warehouse:
    """The tables stored under `root`.

    If `source` is given, each table starts with the data in that directory, which is read in place
    and never modified. The source is saved in the manifest, so later readers need only the root.
    """

    def __init__(
        self, spark: SparkSession, root: str, source: str | None = None
    ) -> None:
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._source = source and FileSystem(spark, source).qualified(source)
        self._manifests = f"{self.root}/{_MANIFEST_DIR}"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all committed tables, isolated from later commits."""
        return Snapshot(self, self._latest())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        base = self._latest()
        updated = deepcopy(base)
        txn = Transaction(self, updated)
        yield txn
        if updated != base and not txn.discarded:
            with _publish_lock:
                while not self._publish(base, updated):
                    continue
            if txn.afterwards:
                txn.afterwards(self)

    def unlisted_folders(self) -> list[str]:
        """List superseded or orphaned directories, which can be expired once no job uses them."""
        tables = self._latest().tables
        unreferenced = []
        for name in self.files.names(self.root, "[a-z]*"):
            table_dir, active = f"{self.root}/{name}", set(
                tables.get(name, _TableLocation()).folders
            )
            for part in self.files.names(table_dir, "part=*"):
                subdirs = [
                    f"{part}/{child}"
                    for child in self.files.names(f"{table_dir}/{part}", "*=*")
                ]
                data_dirs = subdirs if active.intersection(subdirs) else [part]
                unreferenced += [
                    f"{table_dir}/{path}" for path in data_dirs if path not in active
                ]
        return unreferenced

    def _latest(self) -> _Manifest:
        manifest = _Manifest()
        for shard in self.files.names_backwards(self._manifests, "[0-9]*"):
            shard_dir = f"{self._manifests}/{shard}"
            if name := next(self.files.names_backwards(shard_dir, "*.json"), None):
                manifest = _Manifest.parse(self.files.read_text(f"{shard_dir}/{name}"))
                break
        manifest.source = self._source or manifest.source
        return manifest

    def _publish(self, base: _Manifest, updated: _Manifest) -> bool:
        manifest = self._latest()
        _merge_changed_entries(base.tables, updated.tables, manifest.tables)
        _merge_changed_entries(base.marks, updated.marks, manifest.marks)
        manifest.number += 1
        content = json.dumps(asdict(manifest), indent=1)
        shard_dir = f"{self._manifests}/{manifest.number // _MANIFESTS_PER_SHELF:09d}"
        return self.files.create_text(
            shard_dir, f"{manifest.number:012d}.json", content
        )


def _merge_changed_entries(base: dict, updated: dict, latest: dict) -> None:
    """Merge a job's changes into `latest`, preserving concurrent commits. Raise on conflict."""
    for name, value in updated.items():
        if value != base.get(name):
            if latest.get(name) != base.get(name):
                raise ConcurrentWriteError(
                    f"another job changed {name} in the meantime"
                )
            latest[name] = value


def open_tables(spark: SparkSession, directory: str) -> TableSource:
    """Open `directory` as a warehouse snapshot if it has manifests, otherwise as an extract."""
    if FileSystem(spark, directory).exists(f"{directory}/{_MANIFEST_DIR}"):
        return Warehouse(spark, directory).snapshot()
    return Extract(spark, directory)


class Snapshot(TableSource):
    """A view of the tables and progress markers in one manifest."""

    def __init__(self, warehouse: Warehouse, manifest: _Manifest) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._manifest = manifest
        self._source = (
            open_tables(self.spark, manifest.source) if manifest.source else None
        )
        self._source_keys: dict[str, int | None] = {}

    def read(self, table: Table) -> DataFrame:
        data_dirs = self._stored(table).folders
        if not self.reads_source(table):
            return self._scan(table, data_dirs)
        source_df = self._source.read(table)
        return (
            union([source_df, self._scan(table, data_dirs)]) if data_dirs else source_df
        )

    def has(self, table: Table) -> bool:
        return self.folder_count(table) > 0 or self.reads_source(table)

    def reads_source(self, table: Table) -> bool:
        """Return whether any of the table's rows are still read from the source directory."""
        if self._source is None or self._stored(table).replaced:
            return False
        return self._source.has(table)

    def folder_count(self, table: Table) -> int:
        return len(self._stored(table).folders)

    def mark(self, name: str) -> Any:
        """Return the progress marker last recorded under `name`, or None."""
        return self._manifest.marks.get(name)

    def last_key(self, table: Table) -> int:
        """Return the highest serial key the table has ever held, or 0 if there is none."""
        if table.name not in self._source_keys and self.reads_source(table):
            source_df = self._source.read(table)
            high_water_mark = self._stored(table).last_key
            if high_water_mark is not None:
                # The source may have grown. Parquet statistics let the scan skip its older rows.
                source_df = source_df.where(col(table.serial) > high_water_mark)
            self._source_keys[table.name] = source_df.agg(F.max(table.serial)).first()[
                0
            ]
        return self._greatest_key(table) or 0

    def _greatest_key(self, table: Table, new_key: int | None = None) -> int | None:
        candidates = (
            self._stored(table).last_key,
            self._source_keys.get(table.name),
            new_key,
        )
        return max((key for key in candidates if key is not None), default=None)

    def _stored(self, table: Table) -> _TableLocation:
        return self._manifest.tables.get(table.name, _TableLocation())

    def _scan(self, table: Table, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return create_empty_df(self.spark, table)
        table_dir = f"{self._warehouse.root}/{table.name}"
        reader = self.spark.read.schema(f"{table.ddl}, part string").option(
            "basePath", table_dir
        )
        return reader.parquet(
            *(f"{table_dir}/{path}" for path in data_dirs)
        ).selectExpr(table.columns)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after commit."""

    discarded = False
    # Post-commit callback.
    afterwards: Callable[[Warehouse], None] | None = None

    def append(
        self, table: Table, df: DataFrame, rivals: DataFrame | None = None
    ) -> DataFrame:
        """Append `df` to the table and return the written rows.

        Existing keys already looked up in this transaction can be passed as `rivals` to avoid a
        scan in the uniqueness check. They must include every existing key that also occurs in `df`.
        """
        return self._write(table, df, _ADDED, beside=self._stored(table), rivals=rivals)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(table, df, _WHOLE, beside=_TableLocation(replaced=True))

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Collection
    ) -> DataFrame:
        """Overwrite the partitions in `values` with `df`, leaving the others unchanged."""
        partition_col = table.partition_by
        if self.reads_source(table):
            raise ValueError(f"{table.name} must be stored by {partition_col} first")
        suffixes = tuple(f"/{partition_col}={value}" for value in values)
        retained = [
            path for path in self._stored(table).folders if not path.endswith(suffixes)
        ]
        constrained = table.checking(
            CheckConstraint.one_of(partition_col, tuple(map(str, values)))
        )
        return self._write(
            constrained, df, _WHOLE, beside=_TableLocation(retained, replaced=True)
        )

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        if self.has(table):
            self._manifest.tables[table.name] = _TableLocation(
                [], True, self._greatest_key(table)
            )

    def compact(self, table: Table, min_parts: int = 2) -> None:
        """Merge uncompacted parts if there are at least `min_parts`. The rows are unchanged."""
        location = self._stored(table)
        appended = [
            path for path in location.folders if path.startswith(f"part={_ADDED}")
        ]
        if len({path.split("/")[0] for path in appended}) >= min_parts:
            retained = _TableLocation(
                [path for path in location.folders if path not in appended],
                location.replaced,
            )
            self._write(
                table.unchecked(), self._scan(table, appended), _WHOLE, beside=retained
            )

    def set_mark(self, name: str, value: Any) -> None:
        """Set a JSON-serializable progress marker, committed together with the rows it covers."""
        self._manifest.marks[name] = value

    def discard(self) -> None:
        """Abort the transaction so that nothing is committed."""
        self.discarded = True

    def _write(
        self,
        table: Table,
        df: DataFrame,
        part_type: str,
        beside: _TableLocation,
        rivals: DataFrame | None = None,
    ) -> DataFrame:
        """Write `df` to a new part and point the table at that part plus the data in `beside`."""
        part = f"part={part_type}-{uuid4().hex}"
        path = f"{self._warehouse.root}/{table.name}/{part}"
        write_stats = write_checked(df, table, path)
        new_dirs = [part] if write_stats.rows else []
        if table.partition_by:
            partitions = self._warehouse.files.names(path, f"{table.partition_by}=*")
            new_dirs = [f"{part}/{partition}" for partition in partitions]
        written_df = self._scan(table, new_dirs)
        if table.unique and write_stats.rows:
            if rivals is None:
                rivals = bloom_prefilter(
                    self._same_partitions(table, new_dirs), written_df, table.unique
                )
            check_unique(table, written_df, rivals, part_type == _ADDED)
        self._manifest.tables[table.name] = _TableLocation(
            beside.folders + new_dirs,
            beside.replaced,
            self._greatest_key(table, write_stats.last_key),
        )
        return written_df

    def _same_partitions(self, table: Table, new_dirs: list[str]) -> DataFrame:
        """Return the existing rows that could share a unique key with the rows in `new_dirs`."""
        if not table.partition_by:
            return self.read(table)
        values = [path.rpartition("=")[2] for path in new_dirs]
        return self.read(table).where(
            col(table.partition_by).cast("string").isin(values)
        )

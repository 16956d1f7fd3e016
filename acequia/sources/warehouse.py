"""Publish Parquet tables with atomic commits.

Overwriting a Parquet directory exposes partial writes and destroys data that an upsert is still reading.
Instead, every write goes to a new directory, and a small versioned JSON commit file lists the directories in
each table. All writes in a transaction become visible atomically. Files are never deleted.

Only one process may write to a warehouse at a time. Its threads may write different tables concurrently.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acequia.operators.dedupe import DedupeSpec
from acequia.runtime import HIGH_COMPRESSION_CODEC, create_literal_df, make_scratch_path
from acequia.sources import files

log = logging.getLogger(__name__)

UNPARTITIONED = "all"

# Appends are compacted only when a table or partition exceeds this number of directories.
LOOSE_FOLDERS = 8

# Maps partition -> directory -> row count, with directories ordered oldest first.
DirectoryRowCounts = dict[str, dict[str, int]]

_commit_lock = threading.Lock()


@dataclass(frozen=True)
class TableLayout:
    """A partition expression (integer SQL derived from a date, such as its year) and the sort order within files."""

    partition: str
    order: Sequence[str] = ()

    def touched(self) -> Column:
        """Return an aggregate of the distinct partition values. They derive from dates, so the set is bounded."""
        return F.collect_set(F.expr(self.partition))


class Snapshot:
    """A warehouse's tables and key-value metadata (``notes``) as of one commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = _find_latest_version(spark, root)
        manifest = (
            json.loads(files.read_text(spark, _get_commit_path(root, self.version)))
            if self.version
            else {}
        )
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self.tables[name]["schema"])

    def row_count(self, name: str) -> int:
        """Return a table's row count from commit metadata. Only merge-on-read tables require a scan."""
        if self.tables[name]["reduction"]:
            return self.read(name).count()
        return _count_rows(self.tables[name]["folders"])

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        partition_dirs = self.tables[name]["folders"] if name in self.tables else {}
        if partitions is not None and UNPARTITIONED in partition_dirs:
            raise ValueError(f"{name} is not partitioned")
        selected = partition_dirs if partitions is None else map(str, partitions)
        return [
            f"{self.root}/{path}"
            for partition in selected
            for path in partition_dirs.get(partition, [])
        ]

    def read(
        self,
        name: str,
        if_absent: StructType | str | None = None,
        partitions: Collection[int] | None = None,
        reduced: bool = True,
    ) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with the schema ``if_absent``, if given.

        Tables written by ``Transaction.fold`` are merged on read unless ``reduced`` is False.
        """
        schema = self.schema(name) if name in self.tables else if_absent
        if schema is None:
            raise FileNotFoundError(f"No table {name} in {self.root}")
        paths = self.folders(name, partitions)
        return (
            self._scan(name, paths, reduced)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _scan(self, name: str, paths: Sequence[str], reduced: bool = True) -> DataFrame:
        df = self.spark.read.schema(self.schema(name)).parquet(*paths)
        dedupe_config = self.tables[name]["reduction"]
        return (
            DedupeSpec(**dedupe_config)(df)
            if reduced and dedupe_config and len(paths) > 1
            else df
        )


class Transaction(Snapshot):
    """A snapshot that can be changed. It reads its own writes; nobody else sees them before the commit."""

    def _set(
        self,
        name: str,
        schema: StructType,
        dirs: DirectoryRowCounts,
        dedupe_config: dict | None = None,
    ) -> None:
        self.tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "folders": dirs,
            "reduction": dedupe_config,
        }

    def _write(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> DirectoryRowCounts:
        relative_path = f"tables/{name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{relative_path}"
        if layout:
            # Rebalancing avoids small files while still splitting a large partition across several tasks.
            df = df.withColumn("part", F.expr(layout.partition)).hint(
                "rebalance", "part"
            )
            sorted_df = df.sortWithinPartitions("part", *layout.order)
            sorted_df.write.parquet(
                path, partitionBy="part", compression=HIGH_COMPRESSION_CODEC
            )
            counts = (
                self.spark.read.schema(df.schema)
                .parquet(path)
                .groupBy("part")
                .count()
                .collect()
            )
            written_dirs = {
                str(part): {f"{relative_path}/part={part:d}": count}
                for part, count in counts
            }
        else:
            df.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
            written_dirs = {
                UNPARTITIONED: {
                    relative_path: self.spark.read.schema(df.schema)
                    .parquet(path)
                    .count()
                }
            }
        log.info("%s: wrote %d rows", name, _count_rows(written_dirs))
        return written_dirs

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if name not in self.tables:
            self._set(
                name,
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                {},
            )

    def add_columns(self, name: str, schema: StructType) -> None:
        """Add missing columns to a table's schema without rewriting files. Existing rows read them as null."""
        current_schema = self.schema(name)
        metadata = self.tables[name]
        new_fields = [
            field for field in schema if field.name not in current_schema.names
        ]
        self._set(
            name,
            StructType([*current_schema, *new_fields]),
            metadata["folders"],
            metadata["reduction"],
        )

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> int:
        """Overwrite a table's data and schema, and return the number of rows written."""
        self._set(name, df.schema, self._write(name, df, layout))
        log.info(
            "%s: now has %d rows of %d columns",
            name,
            self.row_count(name),
            len(df.columns),
        )
        return self.row_count(name)

    def append(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> int:
        """Append rows by column name, creating the table if needed, and return the number of rows appended."""
        self.create(name, df.schema)
        schema = self.schema(name)
        partition_dirs = dict(self.tables[name]["folders"])
        written_dirs = self._write(name, df.select(*schema.names).to(schema), layout)
        for partition, new_dirs in written_dirs.items():
            if any(new_dirs.values()):
                partition_dirs[partition] = self._compacted(
                    name, partition_dirs.get(partition, {}) | new_dirs
                )
        self.tables[name] = self.tables[name] | {"folders": partition_dirs}
        return _count_rows(written_dirs)

    def fold(self, name: str, df: DataFrame, dedupe_spec: DedupeSpec) -> None:
        """Upsert without reading the table: rows are reduced to one per key, appended, and merged on read."""
        deduped_df = dedupe_spec(df)
        self.create(name, deduped_df.schema)
        self.tables[name] = self.tables[name] | {"reduction": asdict(dedupe_spec)}
        self.append(name, deduped_df)

    def _compacted(self, name: str, row_counts: dict[str, int]) -> dict[str, int]:
        if not (to_compact := _select_dirs_to_compact(row_counts)):
            return row_counts
        merged = self._write(
            name, self._scan(name, [f"{self.root}/{path}" for path in to_compact])
        )
        return {
            path: count for path, count in row_counts.items() if path not in to_compact
        } | merged[UNPARTITIONED]


class Warehouse:
    """A directory of committed tables. ``root`` defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else make_scratch_path(spark, "warehouse")
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table from the latest commit."""
        return self.snapshot().read(name, if_absent)

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> DataFrame:
        """Overwrite a table in its own transaction and return the stored result."""
        with self.transaction() as transaction:
            transaction.replace(name, df, layout)
        return transaction.read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction whose table and metadata changes commit atomically on exit, unless the block raises."""
        transaction = Transaction(self.spark, self.root)
        base_tables = dict(transaction.tables)
        base_notes = dict(transaction.notes)
        yield transaction
        if (base_tables, base_notes) == (transaction.tables, transaction.notes):
            return
        with _commit_lock:
            latest = self.snapshot()
            manifest = {
                "tables": _apply_changes(
                    latest.tables, base_tables, transaction.tables
                ),
                "notes": _apply_changes(latest.notes, base_notes, transaction.notes),
            }
            files.write_text_atomic(
                self.spark,
                _get_commit_path(self.root, latest.version + 1),
                json.dumps(manifest),
            )


def _get_commit_path(root: str, version: int) -> str:
    return f"{root}/commits/{version:012d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest commit version by exponential search, relying on versions being consecutive from 1."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _get_commit_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _count_rows(partition_dirs: DirectoryRowCounts) -> int:
    return sum(sum(row_counts.values()) for row_counts in partition_dirs.values())


def _select_dirs_to_compact(row_counts: Mapping[str, int]) -> list[str]:
    """Select the oldest directory that is no larger than all newer ones combined, plus those newer directories.

    A row is therefore rewritten only when the data around it doubles, and the directory count stays logarithmic.
    """
    sizes = list(row_counts.values())
    start_indices = [
        i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
    ]
    return (
        list(row_counts)[start_indices[0] :]
        if start_indices and len(row_counts) > LOOSE_FOLDERS
        else []
    )


def _apply_changes(latest: dict, base: dict, updated: dict) -> dict:
    changes = {
        name: value for name, value in updated.items() if base.get(name) != value
    }
    if conflicts := [name for name in changes if latest.get(name) != base.get(name)]:
        raise RuntimeError(
            f"Changed by another transaction in the meantime: {', '.join(conflicts)}"
        )
    return latest | changes

"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A change is committed by creating a small manifest,
``_versions/<number>.json``, that lists each table's directories. Stored data is never modified or
deleted, so a failed load does not affect readers and needs no cleanup.

A location without manifests is read as version 0, whose tables are its ``<name>.parquet`` entries.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from starmart.model import MART_TABLES, Table
from starmart.sources.filesystem import FileSystem
from starmart.workspace import new_output_path

VERSIONS_DIR = "_versions"
# Key in ``marks`` for the version that last rebuilt the mart and so reassigned its surrogate keys.
GENERATION = "generation"


class MissingTableError(LookupError):
    """Raised when a requested table does not exist at a location."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. Rerun the job against the latest snapshot."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of the tables at ``root``, unaffected by later commits.

    ``marks`` holds the version's progress markers, such as a stream's last committed batch.
    """

    spark: SparkSession
    root: str
    version: int
    folders: Mapping[str, Sequence[str]]
    marks: Mapping[str, int]

    def read(self, table: Table) -> DataFrame:
        return _scan(self.spark, table, self.folders_of(table.name))

    def read_or_empty(self, table: Table) -> DataFrame:
        return _scan(self.spark, table, self.folders.get(table.name, ()))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the merged schema of its files, which may be an older schema."""
        return self.spark.read.option("mergeSchema", True).parquet(
            *self.folders_of(name)
        )

    def added_since(self, baseline: "Snapshot", table: Table) -> DataFrame:
        """Read the rows written to ``table`` after ``baseline``, without scanning older files."""
        return self.since(baseline, table).read(table)

    def since(self, baseline: "Snapshot", table: Table) -> "Snapshot":
        """Return a copy with ``table`` restricted to the data written after ``baseline``."""
        baseline_paths = set(baseline.folders.get(table.name, ()))
        return self._with(
            table,
            (p for p in self.folders.get(table.name, ()) if p not in baseline_paths),
        )

    def keeping(
        self, table: Table, predicate: Callable[[dict[str, str]], bool]
    ) -> "Snapshot":
        """Return a copy with ``table`` pruned to partitions whose values satisfy ``predicate``."""
        return self._with(
            table,
            (
                p
                for p in self.folders_of(table.name)
                if predicate(parse_partition_values(p))
            ),
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        mart_tables = {table.name: table for table in MART_TABLES}
        for name in self.folders:
            df = (
                self.read(mart_tables[name])
                if name in mart_tables
                else self.read_as_stored(name)
            )
            df.createOrReplaceTempView(f"`{name}`")

    def folders_of(self, name: str) -> Sequence[str]:
        if name not in self.folders:
            raise MissingTableError(f"There is no table {name} at {self.root}")
        return self.folders[name]

    def _with(self, table: Table, paths: Iterable[str]) -> "Snapshot":
        return replace(self, folders={**self.folders, table.name: tuple(paths)})


class Draft:
    """Changes staged on top of a snapshot, invisible to readers until ``publish`` commits them."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.folders = {name: list(paths) for name, paths in base.folders.items()}
        self.marks = dict(base.marks)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table, creating it if needed, and return the written rows."""
        spark = self.base.spark
        output_path = self._unused_folder(table)
        partition_exprs = (
            f"{expr} AS {column}" for column, expr in table.parts.items()
        )
        rows.selectExpr(*table.columns, *partition_exprs).write.partitionBy(
            *table.parts
        ).parquet(output_path)
        written_paths = FileSystem(spark, output_path).partitions(
            output_path, table.parts
        )
        if not written_paths and not self.folders.get(table.name):
            # Write one unpartitioned file so that an empty table retains its schema.
            return self.append(replace(table, parts={}), _scan(spark, table, []))
        self.folders.setdefault(table.name, []).extend(written_paths)
        return _scan(spark, table, written_paths)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``rows``, which may be derived from the table itself."""
        self.folders[table.name] = []
        return self.append(table, rows)

    def drop_parts(
        self, table: Table, partition_col: str, values: Iterable[str | int]
    ) -> None:
        """Drop the given partitions from a table without rewriting its other files."""
        dropped_values = set(map(str, values))
        paths = self.folders.get(table.name, ())
        self.folders[table.name] = [
            p
            for p in paths
            if parse_partition_values(p).get(partition_col) not in dropped_values
        ]

    def publish(self) -> Snapshot:
        """Atomically commit all staged changes as the next version."""
        spark = self.base.spark
        root = self.base.root
        version = self.base.version + 1
        relative_paths = {
            name: [path.removeprefix(f"{root}/") for path in paths]
            for name, paths in self.folders.items()
        }
        manifest = json.dumps(
            {"tables": relative_paths, "marks": self.marks}, indent=1, sort_keys=True
        )
        try:
            FileSystem(spark, root).create_text(_version_file(root, version), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {version} of {root} already exists"
            ) from error
        table_paths = {name: tuple(paths) for name, paths in self.folders.items()}
        return Snapshot(spark, root, version, table_paths, dict(self.marks))

    def _unused_folder(self, table: Table) -> str:
        return f"{self.base.root}/{table.name}/{uuid.uuid4().hex}"


def open_snapshot(
    spark: SparkSession, location: str, version: int | None = None
) -> Snapshot:
    """Open the given ``version`` of the tables at ``location``, defaulting to the latest."""
    fs = FileSystem(spark, str(location))
    root = fs.qualify(str(location))
    if version is None:
        matches = (
            re.fullmatch(r"(\d+)\.json", name)
            for name in fs.names(f"{root}/{VERSIONS_DIR}")
        )
        version = max((int(match[1]) for match in matches if match), default=0)
    if version == 0:
        parquet_names = [name for name in fs.names(root) if name.endswith(".parquet")]
        table_paths = {
            name.removesuffix(".parquet"): (f"{root}/{name}",) for name in parquet_names
        }
        return Snapshot(spark, root, 0, table_paths, {})
    manifest = json.loads(fs.read_text(_version_file(root, version)))
    table_paths = {
        name: tuple(path if ":/" in path else f"{root}/{path}" for path in paths)
        for name, paths in manifest["tables"].items()
    }
    return Snapshot(spark, root, version, table_paths, manifest["marks"])


def shallow_clone(
    source: Snapshot, tables: Iterable[Table], target: str | None = None
) -> Snapshot:
    """Clone ``tables`` to ``target``, where they can be written to without affecting ``source``.

    Data files are immutable, so the clone shares them and its cost is independent of data size.
    Tables that already exist at ``target`` are preserved, so a job can resume there. ``target``
    defaults to a new directory in the shared scratch space.
    """
    target_snapshot = open_snapshot(
        source.spark, target or new_output_path(source.spark, "mart")
    )
    missing_tables = [
        table.name for table in tables if table.name not in target_snapshot.folders
    ]
    if not missing_tables:
        return target_snapshot
    draft = Draft(target_snapshot)
    draft.folders.update(
        {name: list(source.folders_of(name)) for name in missing_tables}
    )
    return draft.publish()


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse the Hive-style partition values in ``path``, such as ``{"ano": "2021"}``."""
    segments = takewhile(lambda segment: "=" in segment, reversed(path.split("/")))
    return dict(segment.split("=", 1) for segment in segments)


def _version_file(root: str, version: int) -> str:
    return f"{root}/{VERSIONS_DIR}/{version:010d}.json"


def _scan(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    if paths:
        return spark.read.schema(table.ddl).parquet(*paths)
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {column}"
        for column, sql_type in table.types.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")

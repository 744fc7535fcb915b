"""A directory of Parquet tables with atomic, multi-table commits.

Overwriting Parquet in place leaves a partial table when a job fails, and retrying an append
duplicates rows. Instead, every write goes to a new directory, and a job commits by adding one
small release manifest that lists the directories of each table::

    ROOT/totals/write=3f2a.../year=2020/part-....parquet
    ROOT/_releases/7.json

Readers use the latest release. Nothing is overwritten or deleted.
"""

import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from kerbline.sources.files import Folder
from kerbline.sources.inputs import to_ddl
from kerbline.sources.scratch import create_scratch_folder

Mode = Literal["append", "replace"]
CommitMarkers = Mapping[str, str | int | None]

_NUM_HASH_BUCKETS = 8
_RELEASE_LOCK = threading.Lock()


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and physical layout of a warehouse table.

    ``partition_by`` columns must be integers and get one directory per value. A ``hash_by`` column
    is hash-partitioned instead, which suits free text: ``''`` and null would otherwise collide as
    partition values. Rows with the same ``cluster_by`` values are colocated, and files are sorted
    by ``sort_by``, so lookups can skip files and pages using Parquet statistics.

    ``provenance`` columns record row lineage. They are null unless a write supplies them, and only
    ``read_with_provenance`` returns them. One named ``written`` defaults to the release number.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    hash_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    provenance: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True, eq=False)
class TableWrite:
    """A pending table write. A replace can target one ``partition``, such as ``year=2023``."""

    table: Table
    rows: DataFrame
    mode: Mode
    partition: str | None = None

    def __post_init__(self):
        if self.mode not in ("append", "replace"):
            raise ValueError(f"mode must be 'append' or 'replace', not {self.mode!r}")
        actual_types = dict(self.rows.dtypes)
        invalid_columns = [
            name
            for name, dtype in self.table.columns.items()
            if actual_types.get(name) != dtype
        ]
        if invalid_columns:
            raise ValueError(
                f"columns missing or of the wrong type for {self.table.name}: {invalid_columns}"
            )


class ConcurrentChangeError(RuntimeError):
    """Raised when a concurrent job has modified a table or marker that this commit depends on."""


class Warehouse:
    """A snapshot of the tables under ``root``, as of the latest release when it was opened.

    Reads are pinned to that release until ``publish`` or ``refresh``, so they are consistent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = Folder(spark, f"{self.root}/_releases")
        self.release = 0
        self.refresh()

    def refresh(self) -> "Warehouse":
        """Advance the snapshot to the latest release."""
        self.release, self._tables, self._marks, self._changed = self._newest_release()
        self._tables_read: set[str] = set()
        return self

    def exists(self) -> bool:
        """Return whether any release has been published."""
        return self.release > 0

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._tables

    def mark(self, name: str) -> str | int | None:
        """Return the commit marker that an earlier ``publish`` recorded under ``name``."""
        return self._marks.get(name)

    def changed_at(self, name: str) -> int:
        """Return the last release to change this table's rows or set this marker, or 0 if none."""
        return self._changed.get(name, 0)

    def paths(self, table: Table) -> list[str]:
        """Return the table's data directories."""
        return [
            f"{self.root}/{table.name}/{data_dir}"
            for data_dir in self._tables.get(table.name, [])
        ]

    def unused_folders(self) -> list[str]:
        """Return the directories not referenced by this release, including in-progress writes."""
        unreferenced = []
        for name, data_dirs in self._tables.items():
            folder = Folder(self.spark, f"{self.root}/{name}")
            referenced = {data_dir.partition("/")[0] for data_dir in data_dirs}
            unreferenced += [
                f"{folder.path}/{entry}"
                for entry in folder.names()
                if entry not in referenced
            ]
        return unreferenced

    def read(self, table: Table, **filters: object) -> DataFrame:
        """Read the rows matching the equality ``filters``. A table not yet written is empty."""
        df = self._scan(table)
        for name, value in filters.items():
            df = df.filter(col(name) == lit(value))
            if name == table.hash_by:
                df = df.filter(col("hash") == _hash_bucket(lit(value)))
        return df.selectExpr(*_quote_identifiers(table.columns))

    def read_with_provenance(self, table: Table) -> DataFrame:
        """Read the full table, including its provenance columns."""
        return self._scan(table).selectExpr(
            *_quote_identifiers([*table.columns, *table.provenance])
        )

    def publish(
        self,
        writes: Sequence[TableWrite],
        markers: CommitMarkers | None = None,
        emptied: Sequence[Table] = (),
        same_rows: bool = False,
    ) -> None:
        """Run the writes in parallel, then commit them and the ``markers`` atomically.

        The ``emptied`` tables are truncated in the same release. A job that only reorganises stored
        data passes ``same_rows``, so that other jobs do not treat the release as a data change.

        A job records its progress in a marker and checks it to make retries idempotent. Jobs may
        run concurrently. A commit fails if another job has changed a marker that this job sets, or
        a table that this job both reads and writes.
        """
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), write)
                for write in writes
            ]
            staged_writes = [
                (write, future.result()) for write, future in zip(writes, futures)
            ]
        try:
            with _RELEASE_LOCK:
                while not self._release(
                    staged_writes, markers or {}, emptied, same_rows
                ):
                    continue
        finally:
            self.refresh()

    def consolidate(self, table: Table) -> None:
        """Compact the small files that repeated appends have left in a table."""
        self.publish(
            [TableWrite(table, self.read_with_provenance(table), "replace")],
            same_rows=True,
        )

    def _scan(self, table: Table) -> DataFrame:
        self._tables_read.add(table.name)
        data_dirs = self._tables.get(table.name)
        internal_columns = {
            "write": "string",
            **({"hash": "int"} if table.hash_by else {}),
        }
        schema = {**table.columns, **table.provenance, **internal_columns}
        if not data_dirs:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{data_dir}" for data_dir in data_dirs])

    def _write(self, write: TableWrite) -> str:
        table = write.table
        write_dir = f"write={uuid.uuid4().hex}"
        supplied_provenance = [
            column for column in table.provenance if column in write.rows.columns
        ]
        columns = _quote_identifiers([*table.columns, *supplied_provenance])
        if "written" in table.provenance and "written" not in supplied_provenance:
            columns.append(f"{self.release + 1}L AS written")
        df = write.rows.selectExpr(*columns)
        partition_columns = list(table.partition_by)
        if table.hash_by:
            df = df.withColumn("hash", _hash_bucket(col(table.hash_by)))
            partition_columns.append("hash")
        if partition_columns or table.cluster_by:
            # Unlike repartition, rebalance splits a skewed key across tasks.
            df = df.hint("rebalance", *partition_columns, *table.cluster_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sort_by)
        path = f"{self.root}/{table.name}/{write_dir}"
        df.write.partitionBy(*partition_columns).parquet(path, compression="zstd")
        return write_dir

    def _release(
        self,
        staged_writes: list[tuple[TableWrite, str]],
        markers: CommitMarkers,
        emptied: Sequence[Table],
        same_rows: bool,
    ) -> bool:
        """Try to commit the next manifest. Return False if another job claimed its number first."""
        latest_release, tables, committed_markers, changed_at = self._newest_release()
        modified_tables = {table.name for table in emptied} | {
            write.table.name for write, _ in staged_writes
        }
        conflicts = [
            n
            for n in self._tables_read & modified_tables
            if tables.get(n) != self._tables.get(n)
        ]
        conflicts += [
            name for name in markers if committed_markers.get(name) != self.mark(name)
        ]
        if conflicts:
            raise ConcurrentChangeError(
                f"{conflicts} changed while this job ran; run it again"
            )
        tables |= {table.name: [] for table in emptied}
        for write, write_dir in staged_writes:
            name = write.table.name
            tables[name] = [*self._kept(write, tables.get(name, [])), write_dir]
        changed_at |= dict.fromkeys(
            [*markers, *([] if same_rows else modified_tables)], latest_release + 1
        )
        manifest = {
            "tables": tables,
            "marks": {**committed_markers, **markers},
            "changed": changed_at,
        }
        return self._releases.create_text(
            f"{latest_release + 1}.json", json.dumps(manifest, indent=1)
        )

    def _kept(self, write: TableWrite, data_dirs: list[str]) -> list[str]:
        """Return the table's existing data directories that are retained after a write."""
        if write.partition is None:
            return data_dirs if write.mode == "append" else []
        retained_dirs = []
        for data_dir in data_dirs:
            folder = Folder(self.spark, f"{self.root}/{write.table.name}/{data_dir}")
            if folder.holds(write.partition):
                retained_dirs += [
                    f"{data_dir}/{name}" for name in folder.names() if "=" in name
                ]
            else:
                retained_dirs.append(data_dir)
        return [
            data_dir
            for data_dir in retained_dirs
            if not data_dir.endswith(f"/{write.partition}")
        ]

    def _newest_release(
        self,
    ) -> tuple[int, dict[str, list[str]], CommitMarkers, dict[str, int]]:
        # Release numbers are contiguous, so an exponential search finds the latest in few probes.
        release, step = self.release, 1
        while step:
            if self._releases.holds(f"{release + step}.json"):
                release, step = release + step, step * 2
            else:
                step //= 2
        if release == 0:
            return 0, {}, {}, {}
        manifest = json.loads(self._releases.read_text(f"{release}.json"))
        return (
            release,
            manifest["tables"],
            manifest["marks"],
            manifest.get("changed", {}),
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch storage that lasts until the application ends."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path)


def _hash_bucket(value: Column) -> Column:
    return pmod(xxhash64(value), lit(_NUM_HASH_BUCKETS)).cast("int")


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]

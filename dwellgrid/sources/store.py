"""Storage for a job's result tables, with atomic commits across tables.

Overwriting a Parquet folder in place exposes partial data and loses the table if the job fails.
Instead, Spark writes every change to a new folder, and a small numbered commit file then lists the
folders that make up each table. Readers use the latest commit. Nothing is overwritten, and a
store supports one writer at a time.
"""

import json
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellgrid.sources.files import HadoopFolder
from dwellgrid.sources.scratch import COMPRESSION, create_scratch_folder

# Once a partition has this many folders in a tier, they are compacted into one in the next tier.
FOLDERS_PER_TIER = 16

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``partition`` is a SQL expression for each row's partition date. Partitions can be read and
    replaced independently. A table with a ``key`` is updated by appending newer versions of
    individual rows. The key must determine the partition date.
    """

    name: str
    schema: str
    partition: str | None = None
    key: tuple[str, ...] = ()

    @property
    def file_schema(self) -> str:
        """The on-disk schema, including the versioning columns of a keyed table."""
        return (
            f"{self.schema}, commit_no bigint, is_removed boolean"
            if self.key
            else self.schema
        )


@dataclass
class Snapshot:
    """A store's tables as of one commit, with the job's commit metadata in ``facts``."""

    spark: SparkSession
    folder: HadoopFolder
    number: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return table.name in self.tables

    def dates_since(self, table: Table, start_date: str) -> list[str]:
        """Return the table's partition dates on or after ``start_date``, as strings."""
        return sorted(
            date for date in self.tables.get(table.name, {}) if date >= start_date
        )

    def dates_among(self, table: Table, dates: Collection[str]) -> list[str]:
        """Return the subset of ``dates`` for which the table has a partition."""
        return sorted(self.tables.get(table.name, {}).keys() & dates)

    def read(
        self,
        table: Table,
        dates: Collection[str] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table or the given date partitions; the result is empty if it was never written.

        ``among`` holds values of some or all key columns. Rows are filtered by a semi join against
        it before any further processing.
        """

        def load_partitions(partitions: Iterable[list[str]]) -> DataFrame:
            df = self._load(table, [path for paths in partitions for path in paths])
            if among is None:
                return df
            return df.join(among, among.columns, "left_semi").select(df.columns)

        partitions = self._folders(table, dates)
        if not table.key:
            return load_partitions(partitions)
        # A partition written only once has one version of each row, so it needs no shuffle.
        df = load_partitions(paths for paths in partitions if len(paths) == 1)
        if updated_partitions := [paths for paths in partitions if len(paths) > 1]:
            df = df.union(
                _get_latest_records(table, load_partitions(updated_partitions))
            )
        return df.filter("NOT is_removed").drop("commit_no", "is_removed")

    def history(self, table: Table, dates: Collection[str] | None = None) -> DataFrame:
        """Return all rows in the table's files, including superseded versions."""
        return self._load(
            table, [path for paths in self._folders(table, dates) for path in paths]
        )

    def folders_in_use(self) -> set[str]:
        """Return the folders referenced by any table in this snapshot."""
        partitions = (
            paths for by_date in self.tables.values() for paths in by_date.values()
        )
        return {path for paths in partitions for path in paths}

    def _folders(self, table: Table, dates: Collection[str] | None) -> list[list[str]]:
        partitions = self.tables.get(table.name, {})
        return [
            partitions[date]
            for date in sorted(partitions)
            if dates is None or date in dates
        ]

    def _load(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            # The filter lets the optimiser prune every join and union with this empty DataFrame.
            return self.spark.createDataFrame([], table.file_schema).filter("false")
        return self.spark.read.schema(table.file_schema).parquet(
            *map(self.folder.child, paths)
        )


class Transaction(Snapshot):
    """Pending changes on top of ``base``. It reads its own writes; others see them on commit."""

    def __init__(self, base: Snapshot):
        tables, metadata = deepcopy((base.tables, base.facts))
        super().__init__(base.spark, base.folder, base.number + 1, tables, metadata)
        self.base = base
        self.written: set[str] = set()
        self._attempt = f"{self.number:08d}-{uuid4().hex[:8]}"

    def append(self, table: Table, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Append ``df``, projected to the table schema. Return the saved rows and partition dates.

        For a keyed table, this is an upsert.
        """
        if table.key:
            df = df.withColumns(
                {"commit_no": F.lit(self.number), "is_removed": F.lit(False)}
            )
        written = self._write(table, df)
        return self._load(table, written.values()).drop(
            "commit_no", "is_removed"
        ), list(written)

    def replace(
        self, table: Table, df: DataFrame, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the whole table or the given date partitions, and return the saved rows."""
        partitions = self.tables.get(table.name, {})
        for date in list(partitions if dates is None else dates):
            partitions.pop(date, None)
        saved_df, _ = self.append(table, df)
        return saved_df

    def revise(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the ``old_df`` rows of a keyed table with ``new_df``, writing only the diff."""
        row = F.struct(*old_df.columns)
        combined_df = old_df.select(*table.key, row.alias("old")).unionByName(
            new_df.select(*table.key, row.alias("new")), allowMissingColumns=True
        )
        agg_exprs = (
            F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")
        )
        changes = (
            combined_df.groupBy(*table.key)
            .agg(*agg_exprs)
            .filter(~F.equal_null("old", "new"))
        )
        versions = changes.withColumn("row", F.coalesce("new", "old"))
        self.amend(table, versions.select("row.*", F.isnull("new").alias("is_removed")))

    def amend(self, table: Table, changes: DataFrame) -> None:
        """Upsert ``changes`` by key, treating rows flagged ``is_removed`` as deletes."""
        self._write(table, changes.withColumn("commit_no", F.lit(self.number)))

    def commit(self) -> None:
        """Atomically publish this transaction's writes and metadata.

        Folders orphaned by failed attempts at the same commit are moved to ``_abandoned``.
        """
        manifest = json.dumps({"tables": self.tables, "facts": self.facts}, indent=1)
        temp_path = f"_commits/draft-{uuid4().hex}"
        self.folder.publish_text(_get_commit_path(self.number), manifest, temp_path)
        for path in self.folder.matching(f"[^_]*/{self.number:08d}-*-tier*"):
            if self._attempt not in path:
                self.folder.rename(path, f"_abandoned/{path}")

    def _write(self, table: Table, df: DataFrame, tier: int = 0) -> dict[str, str]:
        batch_path = f"{table.name}/{self._attempt}-{uuid4().hex[:8]}-tier{tier}"
        schema = StructType.fromDDL(table.file_schema)
        df = df.select(schema.names).to(schema)
        if table.partition is None:
            df.write.parquet(self.folder.child(batch_path), compression=COMPRESSION)
            written = {_DEFAULT_PARTITION: batch_path}
        else:
            output_df = df.withColumn(_PARTITION_COLUMN, F.expr(table.partition))
            writer = output_df.write.partitionBy(_PARTITION_COLUMN)
            writer.parquet(self.folder.child(batch_path), compression=COMPRESSION)
            written = self.folder.partitions(batch_path, _PARTITION_COLUMN)
        self.written.update(written.values())
        partitions = self.tables.setdefault(table.name, {})

        # Tiered compaction rewrites each row only a logarithmic number of times.
        paths_to_compact = []
        for date, path in written.items():
            paths = partitions.setdefault(date, [])
            paths.append(path)
            if sum(f"-tier{tier}" in path for path in paths) >= FOLDERS_PER_TIER:
                paths_to_compact += paths[-FOLDERS_PER_TIER:]
                del paths[-FOLDERS_PER_TIER:]
        if paths_to_compact:
            self._write(
                table,
                _get_latest_records(table, self._load(table, paths_to_compact)),
                tier + 1,
            )
        return written


class TableStore:
    """Versioned tables in a job's output folder. Uses a temporary folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = HadoopFolder(
            spark, path or create_scratch_folder(spark, "results")
        )
        self._written: set[str] = set()

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        commit_no = _find_latest_commit(self.folder)
        manifest = (
            json.loads(self.folder.read_text(_get_commit_path(commit_no)))
            if commit_no
            else {}
        )
        return Snapshot(self.spark, self.folder, commit_no, **manifest)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.current().read(table)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an error."""
        txn = Transaction(self.current())
        yield txn
        txn.commit()
        self._written |= txn.written

    def release_superseded(self) -> None:
        """Delete folders written by this instance that the latest commit no longer references.

        Call this only when no readers of older snapshots remain, e.g. periodically alongside a
        running stream.
        """
        for path in self._written.copy() - self.current().folders_in_use():
            self.folder.remove(path)
            self._written.discard(path)


def _get_latest_records(table: Table, df: DataFrame) -> DataFrame:
    if not table.key:
        return df
    version_rank = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(F.desc("commit_no"))
    )
    return df.withColumn("age", version_rank).filter("age = 1").drop("age")


def _get_commit_path(commit_no: int) -> str:
    return f"_commits/{commit_no:08d}.json"


def _find_latest_commit(folder: HadoopFolder) -> int:
    """Binary search for the latest commit; numbers are contiguous, so no listing is needed."""
    low, high = 0, 1
    while folder.has(_get_commit_path(high)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        if folder.has(_get_commit_path(mid)):
            low = mid
        else:
            high = mid
    return low

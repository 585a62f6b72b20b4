"""Partitioned Parquet tables with atomic, versioned writes.

Overwriting Parquet in place loses rows if the job fails midway, and cannot empty a partition. Each write is
therefore a regular ``partitionBy`` write to a new directory, committed on success by a small numbered JSON
manifest that lists the table's current directories. Data files are never modified or deleted, so previously
read DataFrames stay valid. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barforge.functions.dates import month_start, utc_date
from barforge.sources.constraints import enforce_constraints
from barforge.sources.filesystem import create_text, exists, list_names, read_text

# Partitions averaging at least this many files are compacted on their next rewrite.
_COMPACTION_FILE_THRESHOLD = 8


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column name and the expression that computes its value.

    If set, ``reach`` is used instead of ``value`` for partition pruning, where one row may map to several partitions.
    """

    name: str
    value: Callable[[], Column]
    reach: Callable[[], Column] | None = None


UNPARTITIONED = Partitioning("part", lambda: F.lit("all"))
BY_TRADE_MONTH = Partitioning("trade_month", lambda: month_start(F.col("trade_date")))


def by_month_and_symbol(num_buckets: int) -> Partitioning:
    """Partition by trade month and symbol hash bucket, e.g. ``2024-03-01_5of16``.

    For partition pruning, a null symbol matches every bucket of its month.
    """
    if num_buckets == 1:
        return BY_TRADE_MONTH

    def format_partition(bucket: Column) -> Column:
        return F.concat(
            month_start(F.col("trade_date")),
            F.lit("_"),
            bucket + 1,
            F.lit(f"of{num_buckets}"),
        )

    def partition_expr() -> Column:
        return format_partition(by_hash("symbol", num_buckets).value())

    def pruning_expr() -> Column:
        month_partitions = F.transform(
            F.sequence(F.lit(0), F.lit(num_buckets - 1)), format_partition
        )
        return F.explode(
            F.when(F.col("symbol").isNull(), month_partitions).otherwise(
                F.array(partition_expr())
            )
        )

    return Partitioning("month_bucket", partition_expr, pruning_expr)


def get_partition_month(partition: str) -> str:
    """Return the first day of the trade month from a bar table's partition value."""
    return partition.partition("_")[0]


def get_partition_bucket_count(partition: str) -> int:
    """Return the number of buckets per month from a bar table's partition value."""
    return int(partition.partition("of")[2] or 1)


def by_utc_month(timestamp_col: str) -> Partitioning:
    return Partitioning(
        "utc_month", lambda: month_start(utc_date(F.col(timestamp_col)))
    )


def by_utc_day(timestamp_col: str) -> Partitioning:
    return Partitioning("utc_day", lambda: utc_date(F.col(timestamp_col)))


def by_hash(column: str, num_buckets: int) -> Partitioning:
    return Partitioning(
        "bucket", lambda: F.pmod(F.xxhash64(column), F.lit(num_buckets))
    )


@dataclass(frozen=True)
class TableVersion:
    """A manifest of each partition's directories as of version ``number``.

    For a derived table, ``built_from`` records the version of its source table.
    """

    number: int = 0
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    built_from: int | None = None


@dataclass
class StoredTable:
    """A versioned Parquet table stored at ``location``.

    ``initial`` is the path of existing Parquet data that seeds the table. It is never modified; the first write
    copies it in along with its own changes. If ``constrained`` is set, writes with duplicate keys or nulls in
    required columns are rejected. ``after_write`` is called after each commit.

    Spark sizes write tasks by compressed bytes, which makes them too large for highly compressible data.
    ``task_rows`` sets the approximate number of rows each upsert task may sort.
    """

    spark: SparkSession
    location: str
    columns: StructType | str
    key: Sequence[str]
    partitioning: Partitioning = UNPARTITIONED
    initial: str | None = None
    constrained: bool = False
    max_folders: int = 32
    after_write: Callable[["StoredTable"], object] | None = None
    task_rows: int | None = None

    @cached_property
    def schema(self) -> StructType:
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )

    def current(self) -> TableVersion:
        """Return the latest version, or version 0 if nothing has been committed."""

        def is_uncommitted(version_number: int) -> bool:
            return not exists(self.spark, self._version_file(version_number))

        upper_bound = next(filter(is_uncommitted, (2**power for power in count())))
        return self._version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def partitions_written_since(self, version_number: int) -> set[str]:
        """Return the partitions that were added, rewritten or emptied after the given version."""
        before = self._version(version_number).folders
        after = self.current().folders
        return {
            name
            for name in before.keys() | after.keys()
            if before.get(name) != after.get(name)
        }

    def create(self) -> None:
        """Create the table if it does not exist, either empty or from its seed data."""
        version = self.current()
        if not version.number:
            self._write(self._read(version), version, kept={})

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the partitions that the ``touched`` rows map to.

        Seed data is not partitioned yet and is always read in full.
        """
        version = self.current()
        if touched is None or not version.folders or self.partitioning is UNPARTITIONED:
            return self._read(version)
        return self._read(version, self._partitions_of(touched))

    def read_written_since(self, version_number: int) -> DataFrame:
        """Read the partitions that changed after the given version."""
        return self._read(self.current(), self.partitions_written_since(version_number))

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return (
            self.spark.range(0)
            .selectExpr(*[_build_cast_expr("NULL", column) for column in self.schema])
            .filter("false")
        )

    def overwrite(self, df: DataFrame, built_from: int | None = None) -> None:
        """Replace all rows."""
        self._write(df, self.current(), kept={}, built_from=built_from)

    def rewrite(
        self,
        touched: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        built_from: int | None = None,
        added: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions that ``touched`` maps to by applying ``transform``; other partitions are not read.

        ``transform`` must pass rows from other partitions through unchanged, because it receives the whole table
        on the first write. If it only filters, pass the new rows as ``added``: the retained rows are then copied
        without a shuffle, unless the partitions have enough files to need compaction.
        """
        version = self.current()
        partitions = self._partitions_of(touched) if version.number else None
        if version.number and not partitions:
            return
        retained_dirs = {
            name: dirs
            for name, dirs in version.folders.items()
            if name not in partitions
        }
        existing_df = self._read(version, partitions)
        if added is None:
            num_tasks = (
                ceil(
                    existing_df.select().union(touched.select()).count()
                    / self.task_rows
                )
                if self.task_rows
                else 1
            )
            self._write(
                transform(existing_df),
                version,
                retained_dirs,
                built_from,
                least_tasks=num_tasks,
            )
        elif partitions and len(
            existing_df.inputFiles()
        ) < _COMPACTION_FILE_THRESHOLD * len(partitions):
            self._write(
                added, version, retained_dirs, built_from, copied=transform(existing_df)
            )
        else:
            self._write(
                transform(existing_df).unionByName(added),
                version,
                retained_dirs,
                built_from,
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing existing rows with the same key. A key must not move between partitions."""
        df = self._conform(df)
        # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast millions of them.
        keys_df = df.select(*self.key).hint("merge")
        self.rewrite(
            df,
            lambda existing_df: existing_df.join(
                keys_df, list(self.key), "left_anti"
            ).unionByName(df),
        )

    def append(self, df: DataFrame, built_from: int | None = None) -> None:
        """Append rows. Existing files are rewritten only to compact partitions fragmented by many appends."""
        if self.initial:
            self.create()
        version = self.current()
        retained_dirs = {
            name: dirs
            for name, dirs in version.folders.items()
            if len(dirs) < self.max_folders
        }
        fragmented_df = self._read(
            version, version.folders.keys() - retained_dirs.keys()
        )
        self._write(
            self._conform(df).unionByName(fragmented_df),
            version,
            retained_dirs,
            built_from or version.built_from,
        )

    def insert_new(self, df: DataFrame, built_from: int | None = None) -> None:
        """Append the rows whose key does not already exist in their partition."""
        # Running the semi join first lets Spark broadcast a small batch instead of shuffling the existing keys.
        matched_df = self.read(touched=df).join(df, list(self.key), "left_semi")
        self.append(df.join(matched_df, list(self.key), "left_anti"), built_from)

    def superseded_folders(self) -> list[str]:
        """List directories the current version does not reference, for a retention job to expire while no writer runs."""
        referenced_dirs = {
            folder for dirs in self.current().folders.values() for folder in dirs
        }
        write_dirs = list_names(self.spark, self.path("data"))
        all_dirs = [
            folder
            for write_dir in write_dirs
            for folder in self._folders_in(f"data/{write_dir}").values()
        ]
        return [
            self.path(folder) for folder in all_dirs if folder not in referenced_dirs
        ]

    def path(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def _version(self, version_number: int) -> TableVersion:
        return (
            TableVersion(
                **json.loads(read_text(self.spark, self._version_file(version_number)))
            )
            if version_number
            else TableVersion()
        )

    def _version_file(self, version_number: int) -> str:
        return self.path(f"versions/{version_number:08d}.json")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        # Safe to collect: the result is bounded by the date range or the bucket count.
        pruning_expr = self.partitioning.reach
        partitions_df = df.select(
            pruning_expr() if pruning_expr else self.partitioning.value().cast("string")
        ).distinct()
        return {value for (value,) in partitions_df.collect()}

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[_build_cast_expr(f"`{column.name}`", column) for column in self.schema]
        )

    def _read(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        if not version.number and self.initial:
            return self.spark.read.schema(self.schema).parquet(self.initial)
        selected_partitions = [
            name for name in version.folders if partitions is None or name in partitions
        ]
        return self._load(
            [folder for name in selected_partitions for folder in version.folders[name]]
        )

    def _load(self, dirs: Collection[str]) -> DataFrame:
        if not dirs:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(*map(self.path, dirs))

    def _folders_in(self, write: str) -> dict[str, str]:
        return {
            name.partition("=")[2]: f"{write}/{name}"
            for name in list_names(self.spark, self.path(write))
        }

    def _write(
        self,
        df: DataFrame,
        base_version: TableVersion,
        kept: Mapping[str, Sequence[str]],
        built_from: int | None = None,
        copied: DataFrame | None = None,
        least_tasks: int = 1,
    ) -> None:
        version_number = base_version.number + 1
        partition_col = self.partitioning.name
        write_dir = f"data/{version_number:08d}-{uuid.uuid4().hex[:8]}"
        df = self._conform(df).withColumn(partition_col, self.partitioning.value())
        if least_tasks > 1:
            df = df.repartitionByRange(least_tasks, partition_col, *self.key)
        elif self.partitioning is not UNPARTITIONED:
            # Unlike repartition, the rebalance hint splits a skewed partition across as many tasks as needed.
            df = df.hint("rebalance", partition_col)
        if copied is not None:
            df = df.unionByName(
                self._conform(copied).withColumn(
                    partition_col, self.partitioning.value()
                )
            )
        if self.partitioning is not UNPARTITIONED:
            df = df.sortWithinPartitions(partition_col, *self.key)
        df.write.partitionBy(partition_col).parquet(
            self.path(write_dir), compression="zstd"
        )

        new_dirs = self._folders_in(write_dir)
        partition_dirs = {
            **kept,
            **{
                name: [*kept.get(name, ()), folder] for name, folder in new_dirs.items()
            },
        }
        version = TableVersion(version_number, partition_dirs, built_from)
        if self.constrained:
            enforce_constraints(self._read(version, new_dirs), self.schema, self.key)
        create_text(
            self.spark, self._version_file(version_number), json.dumps(asdict(version))
        )
        if self.after_write:
            self.after_write(self)


def overwrite_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``location`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, location, df.schema, key=())
    table.overwrite(df)
    return table.read()


def _build_cast_expr(value: str, column: StructField) -> str:
    return f"CAST({value} AS {column.dataType.simpleString()}) AS `{column.name}`"

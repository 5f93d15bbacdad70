"""Tables stored as plain Parquet directories, overwritten in full or by partition.

New files are staged and committed only once all of them are complete, so a failed write leaves the existing data
readable, and a table can be overwritten by a query that reads it. This relies on Spark's dynamic partition overwrite,
so even a table that is only ever overwritten in full has one partition, ``snapshot=latest``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.session import default_settings
from funnelhouse.sources.storage import Folder

Partitions = Iterable[date | int | str]

SNAPSHOT, LATEST = "snapshot", "latest"

# Writer options for hashes and other string IDs, which Snappy compresses poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Target partition size when rebalancing before a write. Sorting a partition takes about five times as much memory.
WRITE_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}

_WRITE_SETTINGS = {
    **WRITE_PARTITION_SETTINGS,
    # Small writes are dominated by the cost of opening files, so keep them parallelised across cores too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Each write task sorts its rows, which are over ten times larger in memory than in Parquet.
    "spark.sql.files.maxPartitionBytes": "16m",
}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins and unions with it."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in StructType.fromDDL(schema)
    ]
    return spark.range(0).limit(0).select(*null_columns)


def limit_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing within the context to one task per core, instead of Spark's one task per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of a day or month column as strings. Low cardinality keeps the result small."""
    return [
        value
        for (value,) in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    ]


def write_table(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back. ``options`` are passed to the writer."""
    if SNAPSHOT in map(str.lower, df.columns):
        raise ValueError(
            f"rename the column {SNAPSHOT}; the folder of the table at {path} has that name"
        )
    spark = df.sparkSession
    schema = df.schema.toNullable().toDDL()
    table = PartitionedTable(
        spark,
        path,
        f"{schema}, {SNAPSHOT} string",
        SNAPSHOT,
        rebalance=False,
        options=options,
    )
    table.replace(df.withColumn(SNAPSHOT, F.lit(LATEST)), [LATEST])
    table.keep_schema(LATEST)
    return spark.read.schema(schema).parquet(latest_snapshot(path))


def latest_snapshot(path: str) -> str:
    """Return the Parquet data directory of a table written by `write_table`."""
    return f"{path}/{SNAPSHOT}={LATEST}"


def has_table(spark: SparkSession, path: str) -> bool:
    return Folder(spark, latest_snapshot(path)).exists()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(latest_snapshot(path))


@dataclass(frozen=True)
class PartitionedTable:
    """A table with Hive-style ``column=value`` partitions; values are dates, numbers or simple strings.

    Columns are resolved against ``schema`` (Spark DDL) by name, never by position. Files are sorted by
    ``sort_columns`` to enable data skipping for filters on those columns. Disable ``rebalance`` when the input
    is already split into well-sized tasks that each write to few partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str
    sort_columns: tuple[str, ...] = ()
    rebalance: bool = True
    options: Mapping[str, str | int] = field(default_factory=dict)

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> PartitionedTable | None:
        """Infer the table stored at ``path``, if any, typing its partition column as a string."""
        partition = min(
            (name for name in Folder(spark, path).names() if "=" in name), default=None
        )
        if partition is None:
            return None
        column = partition.partition("=")[0]
        schema = spark.read.parquet(f"{path}/{partition}").schema.toDDL()
        return cls(
            spark,
            path,
            f"{schema}, {column} string",
            column,
            rebalance=column != SNAPSHOT,
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _subfolder(self, partition: str) -> str:
        return f"{self.partition_column}={partition}"

    def stored_partitions(self, candidates: Partitions | None = None) -> list[str]:
        """Return the sorted partition values that have a directory, optionally restricted to ``candidates``."""
        prefix = self._subfolder("")
        existing = {
            name.removeprefix(prefix)
            for name in self._folder.names()
            if name.startswith(prefix)
        }
        return sorted(
            existing if candidates is None else existing & set(map(str, candidates))
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others. Missing paths read as empty."""
        if partitions is None:
            paths = [self.path] if self._folder.exists() else []
        else:
            paths = [
                f"{self.path}/{self._subfolder(name)}"
                for name in self.stored_partitions(partitions)
            ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        with limit_listing_tasks(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return df.select(*self._fields.names)

    def without_shuffle(self) -> PartitionedTable:
        """Return a copy of this table definition that skips the rebalance shuffle on write."""
        return replace(self, rebalance=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._swap_in(df, self.stored_partitions())

    def replace(self, df: DataFrame, partitions: Partitions) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``, leaving other partitions unchanged."""
        partition_values = sorted(set(map(str, partitions)))
        filtered_df = df.filter(
            F.col(self.partition_column).cast("string").isin(partition_values)
        )
        self._swap_in(filtered_df, self.stored_partitions(partition_values))

    def keep_schema(self, partition: date | str) -> None:
        """Write an empty ``partition`` if the table has none, so that any Parquet reader can infer the schema."""
        if not self.stored_partitions():
            self._empty(str(partition))

    def _swap_in(self, df: DataFrame, target_partitions: list[str]) -> None:
        """Write ``df``, then truncate the target partitions that received no rows.

        Dynamic partition overwrite skips those partitions, so they are detected by an old file still being present.
        The operation is idempotent and can be retried after an interruption at any point.
        """
        old_files = {
            partition: self._any_file(partition) for partition in target_partitions
        }
        self._write(df)
        for partition, old_file in old_files.items():
            if old_file and self._folder.exists(old_file):
                self._empty(partition)

    def _empty(self, partition: str) -> None:
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition_column)
        empty_df.write.mode("overwrite").parquet(
            f"{self.path}/{self._subfolder(partition)}"
        )

    def _any_file(self, partition: str) -> str | None:
        subfolder = self._subfolder(partition)
        data_files = (
            name
            for name in self._folder.names(subfolder)
            if not name.startswith(("_", "."))
        )
        return next((f"{subfolder}/{name}" for name in data_files), None)

    def _in_writing_tasks(self, df: DataFrame) -> DataFrame:
        df = df.select([f"`{name}`" for name in self._fields.names])
        # Rebalancing produces one file per small partition and splits skewed partitions across tasks.
        return df.hint("rebalance", self.partition_column) if self.rebalance else df

    def _write(self, df: DataFrame) -> None:
        df = self._in_writing_tasks(df).sortWithinPartitions(
            self.partition_column, *self.sort_columns
        )
        writer = df.write.mode("overwrite").options(
            **self.options, partitionOverwriteMode="dynamic"
        )
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.partitionBy(self.partition_column).parquet(self.path)

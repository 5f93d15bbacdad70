"""A keyed, merge-on-read Parquet table that a stream updates exactly once per micro-batch.

Parquet files are immutable, and rewriting the table for every batch would not scale. Instead, each batch writes
a delta directory with only the changed keys, and readers merge the deltas. Every second batch also compacts the
previous delta into its own, every fourth the previous three batches, and so on: after n batches a reader merges at
most log2(n) deltas, and each row has been rewritten at most that many times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.sources.storage import Folder
from funnelhouse.sources.tables import PartitionedTable, Partitions, empty_dataframe

_VERSION, _DELETED = "_version", "_deleted"
_COMPLETE = "_COMPLETE"


def _folders_for_version(version: int) -> list[int]:
    """Return the deltas that make up ``version``. For 13, these are 13, 12 (batches 9-12) and 8 (batches 1-8)."""
    return [version, *_folders_for_version(version & (version - 1))] if version else []


@dataclass(frozen=True)
class UpsertTable:
    """A versioned table with one row per ``key``, compared null-safely. Version n is the table after n batches.

    Each column takes its latest value, unless ``folds`` defines an aggregate to merge its values. Set
    ``partition_column`` to one of the key columns, such as a day, to enable partition pruning on read.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    folds: Mapping[str, Column] = field(default_factory=dict)
    partition_column: str | None = None

    def latest_version(self) -> int:
        versions = [
            int(name)
            for name in Folder(self.spark, self.path).names()
            if name.isdigit()
        ]
        return next(filter(self._is_complete, sorted(versions, reverse=True)), 0)

    def live_folders(self) -> list[str]:
        """Return the directories needed for reads and to replay the last batch. Retention may expire older ones."""
        latest = self.latest_version()
        return [
            f"{self.path}/{delta_id}"
            for delta_id in sorted(
                {
                    *_folders_for_version(latest),
                    *_folders_for_version(max(latest - 1, 0)),
                }
            )
        ]

    def partitions(self, version: int) -> set[str]:
        """Return the partitions that may contain rows at ``version``."""
        return {
            name
            for delta_id in _folders_for_version(version)
            for name in self._partitioned(delta_id).stored_partitions()
        }

    def read(
        self, version: int | None = None, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read ``version`` (by default the latest committed one), optionally restricted to ``partitions``."""
        delta_ids = _folders_for_version(
            self.latest_version() if version is None else version
        )
        if not delta_ids:
            return empty_dataframe(self.spark, self.schema)
        delta_dfs = [self._read_folder(delta_id, partitions) for delta_id in delta_ids]
        df = delta_dfs[0] if len(delta_dfs) == 1 else self._merge(delta_dfs)
        return df.filter(~F.col(_DELETED)).drop(_VERSION, _DELETED)

    def upsert(
        self, version: int, updates_df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Create ``version`` from the previous one: upsert ``updates_df`` and delete keys found only in ``replacing``.

        Safe to retry after a failure: an uncommitted version is rewritten, and a committed one is left intact
        for its readers. ``replacing`` is only supported for tables without ``folds``.
        """
        if replacing is not None and self.folds:
            raise ValueError("rows of a table with folds cannot be replaced")
        if self._is_complete(version + 1):
            raise RuntimeError(
                f"{self.path} is past version {version}; was its stream's checkpoint lost?"
            )
        if self._is_complete(version):
            # Force evaluation, because a stateful stream commits its state only when the batch is computed.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            self._write(version, self._changes(version, updates_df, replacing))

    def _is_complete(self, version: int) -> bool:
        return Folder(self.spark, self.path).exists(f"{version}/{_COMPLETE}")

    def _changes(
        self, version: int, updates_df: DataFrame, replacing: DataFrame | None
    ) -> DataFrame:
        """Build the delta for ``version``. Tombstones are kept only while an older delta may contain their keys."""
        compacted_ids = set(_folders_for_version(version - 1)) - set(
            _folders_for_version(version)
        )
        delta_dfs = [self._read_folder(delta_id) for delta_id in sorted(compacted_ids)]
        columns = StructType.fromDDL(self.schema).names
        if replacing is not None:
            delta_dfs.append(
                replacing.select(
                    *columns,
                    F.lit(True).alias(_DELETED),
                    F.lit(version).alias(_VERSION),
                )
            )
        delta_dfs.append(
            updates_df.select(
                *columns,
                F.lit(False).alias(_DELETED),
                F.lit(version + 1).alias(_VERSION),
            )
        )

        merged_df = self._merge(delta_dfs)
        return (
            merged_df.filter(~F.col(_DELETED))
            if _folders_for_version(version) == [version]
            else merged_df
        )

    def _write(self, version: int, delta_df: DataFrame) -> None:
        if self.partition_column:
            self._partitioned(version).overwrite(delta_df)
        else:
            delta_df.write.mode("overwrite").parquet(f"{self.path}/{version}")
        Folder(self.spark, self.path).write_text(f"{version}/{_COMPLETE}", "")

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {_DELETED} boolean"

    def _partitioned(self, delta_id: int) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.path}/{delta_id}",
            self._stored_schema,
            self.partition_column,
        )

    def _read_folder(
        self, delta_id: int, partitions: Partitions | None = None
    ) -> DataFrame:
        if self.partition_column:
            df = self._partitioned(delta_id).read(partitions)
        else:
            df = self.spark.read.schema(self._stored_schema).parquet(
                f"{self.path}/{delta_id}"
            )
        return df.withColumn(_VERSION, F.lit(delta_id))

    def _merge(self, delta_dfs: list[DataFrame]) -> DataFrame:
        columns = StructType.fromDDL(self._stored_schema).names
        latest_values = {
            name: F.max_by(name, _VERSION) for name in columns if name not in self.key
        }
        agg_exprs = [
            expr.alias(name) for name, expr in {**latest_values, **self.folds}.items()
        ]
        return (
            reduce(DataFrame.unionByName, delta_dfs)
            .groupBy(*self.key)
            .agg(*agg_exprs)
            .select(*columns)
        )

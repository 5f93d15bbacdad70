"""Base classes for streaming jobs, with shared startup logic and checkpoints stored alongside their tables."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelhouse.session import default_settings
from funnelhouse.sources.tables import WRITE_PARTITION_SETTINGS
from funnelhouse.sources.upserts import UpsertTable

STREAM_SETTINGS = {
    **WRITE_PARTITION_SETTINGS,
    # State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let AQE coalesce a small cached batch into a few partitions instead of as many as the largest batch needs.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

BATCH_TIME = "_batch_time"


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch start time as a column. Spark checkpoints it, so it is unchanged when a batch is replayed."""
    return df.withColumn(BATCH_TIME, F.current_timestamp())


def is_new() -> Column:
    """Return a streaming aggregate that is true for groups first seen in this batch. Requires `with_batch_time`."""
    return F.min(BATCH_TIME) == F.max(BATCH_TIME)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``root`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def sinks(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def start(
        self, raw_df: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every``. If it is omitted, process the available data and stop."""
        trigger = (
            {"processingTime": f"{every.total_seconds():f} seconds"}
            if every
            else {"availableNow": True}
        )
        with default_settings(self.spark, STREAM_SETTINGS):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/progress/{name}"
                )
                for name, sink in self.sinks(raw_df).items()
            ]

    def catch_up(self, raw_df: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        queries = self.start(raw_df)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into `UpsertTable`s; ``table`` is its output table."""

    table: UpsertTable

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Select only needed columns, as Spark cannot prune past foreachBatch."""

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write ``version`` of each of the job's tables. After a failure, this is retried with the same arguments."""
        self.table.upsert(version, batch_df)

    def sinks(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.prepare(raw_df).writeStream.outputMode("update")
        return {
            "upsert": writer.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1)
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()

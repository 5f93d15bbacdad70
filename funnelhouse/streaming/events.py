"""Streaming ingestion of export files into the events table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse import schemas
from funnelhouse.cleaning.events import (
    accepted_events,
    rejected_events,
    flatten_with_rejects,
)
from funnelhouse.sources.tables import PartitionedTable
from funnelhouse.sources.web_export import SHARD
from funnelhouse.streaming.job import StreamJob


class EventsLoad(StreamJob):
    """Appends each row to its date partition, however late, and quarantines rows without a parseable date.

    Write tasks sort their rows by date, so rows are first rebalanced by date into fixed-size partitions. Spark reads
    only the files committed to the file sink's metadata log, so output from a failed attempt is never visible.
    Quarantined rows go to the null date partition, so a single scan of the export produces both outputs.
    """

    def sinks(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = (
            flatten_with_rejects(raw_df)
            .drop(SHARD)
            .hint("rebalance", "event_date")
            .writeStream.partitionBy("event_date")
        )
        return {
            "events": writer.format("parquet").option("path", f"{self.root}/events")
        }

    def read(self) -> DataFrame:
        return accepted_events(self._sifted())

    def rejected(self) -> DataFrame:
        return rejected_events(self._sifted())

    def _sifted(self) -> DataFrame:
        schema = f"{schemas.EVENTS}, rejected struct<{schemas.REJECTED_EVENTS}>"
        return PartitionedTable(
            self.spark, f"{self.root}/events", schema, "event_date"
        ).read()

"""Variants of the events table: one deduplicated, and one that falls back to intraday shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse import schemas
from funnelhouse.cleaning.events import flatten_rows
from funnelhouse.functions.events import VISITOR_ID, event_fingerprint
from funnelhouse.periods import Period
from funnelhouse.sources.tables import PartitionedTable
from funnelhouse.sources.web_export import (
    INTRADAY_PREFIX,
    SHARD,
    is_final,
    is_intraday,
    shard_day,
    shard_names,
)

# Approximate number of events each deduplication task holds in memory, regardless of export size.
EVENTS_PER_TASK = 250_000


def deduplicated_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        f"{schemas.EVENTS}, first_shard string, copies bigint",
        "event_date",
    )


def deduplicate_events(export: DataFrame) -> DataFrame:
    """Return one flattened row per event, with its ``first_shard`` and number of ``copies``.

    Duplicates match on every field, including those dropped by flattening. A fingerprint represents those
    fields, keeping page URLs and other large parameters out of the shuffle. Duplicates are rare, so
    map-side aggregation would buffer each task's entire input without shrinking the shuffle.
    """
    events = flatten_rows(
        export.filter(is_final()),
        keep=[SHARD, event_fingerprint().alias("fingerprint")],
    )
    # Cast to int because min() over a string requires a sort-based aggregation.
    first_shard = F.lpad(F.min(F.col(SHARD).cast("int")).cast("string"), 8, "0")
    num_partitions = max(
        export.count() // EVENTS_PER_TASK + 1,
        export.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        events.repartition(num_partitions, "fingerprint")
        .groupBy(*events.drop(SHARD).columns)
        .agg(first_shard.alias("first_shard"), F.count("*").alias("copies"))
        .drop("fingerprint")
    )


def merged_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table partitioned by shard day. Rows are distributed by size, so no task sorts its entire input."""
    schema = f"{schemas.EVENTS}, is_provisional boolean, shard_day string"
    return PartitionedTable(spark, path, schema, "shard_day")


def merge_intraday(
    export: DataFrame, table: PartitionedTable, period: Period | None = None
) -> None:
    """Load each day's final shard, falling back to its intraday shard, optionally limited to ``period``.

    The table is partitioned by shard day, so a final shard overwrites the same day's intraday data.
    """
    if period is not None:
        period_shards = [
            prefix + day
            for day in shard_names(period)
            for prefix in ("", INTRADAY_PREFIX)
        ]
        export = export.filter(F.col(SHARD).isin(period_shards))
    # At most two shard names per day are collected to the driver.
    available_shards = {
        name
        for (name,) in export.select(SHARD)
        .distinct()
        .filter(is_final() | is_intraday())
        .collect()
    }
    days = {name.removeprefix(INTRADAY_PREFIX) for name in available_shards}
    selected_events = export.filter(
        F.col(SHARD).isin(
            [day if day in available_shards else INTRADAY_PREFIX + day for day in days]
        )
    )
    metadata_cols = [
        F.col(SHARD).startswith(INTRADAY_PREFIX).alias("is_provisional"),
        shard_day().alias("shard_day"),
    ]
    table.replace(flatten_rows(selected_events, keep=metadata_cols), days)


def provisional_summary(merged_events: DataFrame) -> DataFrame:
    """Count events, provisional events and distinct visitors per date and event name."""
    return merged_events.groupBy("event_date", "event_name").agg(
        F.count("*").alias("events"),
        F.count_if("is_provisional").alias("provisional_events"),
        F.count_distinct(VISITOR_ID).alias("visitors"),
    )

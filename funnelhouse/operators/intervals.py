"""Sessionise events per key using an inactivity gap."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import round_down
from funnelhouse.functions.times import to_micros
from funnelhouse.operators.timeline import AggregateFn


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    aggs: Mapping[str, AggregateFn],
) -> DataFrame:
    """Merge each key's ``start_ts``..``end_ts`` intervals that overlap or are at most ``gap`` apart.

    Columns in ``aggs`` are aggregated, and ``session_number`` starts at 1 for each key. A single task processes
    all of a key's intervals, so pass `bucket_events` output or sessions, which have a bounded row count per day.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts")
    previous_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.unix_micros("start_ts") - F.unix_micros(
        previous_max_end
    ) <= to_micros(gap)
    return (
        intervals.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_number", F.sum("_opens").over(window))
        .groupBy(*keys, "session_number")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *[agg_fn(name).alias(name) for name, agg_fn in aggs.items()],
        )
    )


def bucket_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggs: Mapping[str, AggregateFn],
) -> DataFrame:
    """Aggregate each key's events into one interval per ``gap``-wide time bucket, since they share a session.

    This bounds the row count by the time range, even for hot keys.
    """
    return (
        events.groupBy(
            *keys, round_down(F.unix_micros(time_col), to_micros(gap)).alias("_slot")
        )
        .agg(
            F.min(time_col).alias("start_ts"),
            F.max(time_col).alias("end_ts"),
            *[agg_fn(name).alias(name) for name, agg_fn in aggs.items()],
        )
        .drop("_slot")
    )


def sessionise(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggs: Mapping[str, AggregateFn],
) -> DataFrame:
    """Split each key's events into sessions wherever inactivity exceeds ``gap``; see `merge_intervals`."""
    return merge_intervals(
        bucket_events(events, keys, time_col, gap, aggs), keys, gap, aggs
    )

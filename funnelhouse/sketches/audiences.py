"""Approximate channel reach and audience overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.events import (
    SESSION_START,
    VISITOR_ID,
    channel,
    has_visitor,
    has_event_name,
)
from funnelhouse.sources.tables import PartitionedTable

# HyperLogLog with 2^14 registers: at most 16 kB, standard error 0.8%.
REACH_PRECISION = 14

# Theta sketches with 2^16 entries: at most 1 MB, standard error 0.4% of the union. Unlike HyperLogLog
# they can be intersected.
OVERLAP_PRECISION = 16

SUMMARY_SCHEMA = "event_date date, channel string, sessions bigint, visitors binary"


def _sessions_with_channel(events: DataFrame) -> DataFrame:
    # Hash the visitor ID first because sketches ignore empty strings.
    sessions = events.filter(has_event_name(SESSION_START) & has_visitor())
    visits = sessions.select(
        "event_date",
        channel().alias("channel"),
        F.xxhash64(VISITOR_ID).alias("visitor"),
    )
    return visits.filter(F.col("channel").isNotNull())


def summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, SUMMARY_SCHEMA, "event_date")


def daily_summaries(events: DataFrame) -> DataFrame:
    """Compute the session count and a HyperLogLog sketch of visitors per date and channel."""
    return (
        _sessions_with_channel(events)
        .groupBy("event_date", "channel")
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg("visitor", REACH_PRECISION).alias("visitors"),
        )
    )


def reach(summaries: DataFrame) -> DataFrame:
    """Roll up `daily_summaries` into weekly, monthly and overall sessions and estimated visitors per channel."""
    period_start = F.when(
        F.col("grain") != "all",
        F.call_function("trunc", F.col("event_date"), F.col("grain")),
    )
    return (
        summaries.withColumn("grain", F.explode(F.lit(["week", "month", "all"])))
        .groupBy("grain", period_start.alias("period_start"), "channel")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_users"),
        )
    )


def overlap(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of the ``top_n`` channels by sessions."""
    # Pre-aggregate by date to limit skew, or one task would merge a dominant channel's sketches from every input split.
    top_channels = (
        _sessions_with_channel(events)
        .groupBy("channel", "event_date")
        .agg(
            F.count("*").alias("sessions"),
            F.theta_sketch_agg("visitor", OVERLAP_PRECISION).alias("visitors"),
        )
        .groupBy("channel")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.theta_union_agg("visitors", OVERLAP_PRECISION).alias("visitors"),
        )
        .orderBy(F.desc("sessions"), "channel")
        .limit(top_n)
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.visitors", "b.visitors", OVERLAP_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.visitors", "b.visitors")
    )
    return (
        top_channels.agg(
            F.collect_list(F.struct("channel", "visitors")).alias("channels")
        )
        .withColumn("a", F.explode("channels"))
        .withColumn("b", F.explode("channels"))
        .filter(F.col("a.channel") < F.col("b.channel"))
        .select(
            F.col("a.channel").alias("channel_a"),
            F.col("b.channel").alias("channel_b"),
            union_size.alias("approx_union"),
            F.least(intersection_size, union_size).alias("approx_shared"),
        )
    )

"""The daily channel funnel: sessions, users, purchasers, orders and conversion rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import (
    SESSION_START,
    VISITOR_ID,
    channel,
    has_event_name,
    is_order,
)
from funnelhouse.functions.numbers import safe_divide, total


def funnel_input(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union the session start events with the purchases table."""
    return events.filter(has_event_name(SESSION_START)).unionByName(purchases)


def funnel_members(events: DataFrame) -> DataFrame:
    """Return the distinct users, purchasers and orders per date and channel, with their event counts.

    All three distinct counts share one scan and one aggregation. The member id is part of the grouping
    key, so a skewed channel is distributed across all tasks.
    """
    roles = F.when(has_event_name(SESSION_START), F.lit(["user"])).otherwise(
        F.lit(["purchaser", "order"])
    )
    member_id = F.when(F.col("role") == "order", F.col("transaction_id")).otherwise(
        F.col(VISITOR_ID)
    )
    return (
        events.filter(has_event_name(SESSION_START) | is_order())
        .withColumns({"event_dt": F.col("event_date"), "channel": channel()})
        .withColumn("role", F.explode(roles))
        .groupBy("event_dt", "channel", "role", member_id.alias("member"))
        .agg(F.count("*").alias("events"))
    )


def funnel_from_members(members: DataFrame) -> DataFrame:
    """Aggregate funnel members to one row per date and channel.

    A null channel is unknown and may cover several channels, so its sessions and purchases go in
    separate rows to avoid computing a conversion rate between them.
    """
    is_user = F.col("role") == "user"
    return with_rates(
        members.groupBy(
            "event_dt", "channel", (F.col("channel").isNull() & is_user).alias("_apart")
        )
        .agg(
            total(F.when(is_user, F.col("events"))).alias("sessions"),
            F.count(F.when(is_user, F.col("member"))).alias("users"),
            F.count(F.when(F.col("role") == "purchaser", F.col("member"))).alias(
                "purchasers"
            ),
            F.count_if(F.col("role") == "order").alias("orders"),
        )
        .drop("_apart")
    )


def with_rates(counts: DataFrame) -> DataFrame:
    rates = {
        "conv_rate_users": safe_divide("purchasers", "users"),
        "conv_rate_sessions": safe_divide("orders", "sessions"),
    }
    return counts.withColumns(rates)


def channel_funnel(events: DataFrame) -> DataFrame:
    """Build the funnel from all given events. Purchases do not require a session, so rates can exceed 1."""
    return funnel_from_members(funnel_members(events))

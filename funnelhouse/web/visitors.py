"""Visitor session, funnel and retention reports. Events may be heavily skewed towards one visitor id."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.events import (
    CHECKOUT,
    LEAD_FORM,
    PAGE_VIEW,
    SESSION_START,
    VISITOR_ID,
    channel,
    has_visitor,
    has_event_name,
    is_order,
)
from funnelhouse.functions.numbers import safe_divide
from funnelhouse.functions.ordering import earliest
from funnelhouse.operators.intervals import sessionise
from funnelhouse.operators.skew import group_join

SESSION_GAP = timedelta(minutes=30)


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionise events by inactivity gap alone, returning each session's depth, entry channel and outcome."""
    event_metrics = events.filter(has_visitor()).withColumns(
        {
            "events": F.lit(1),
            "page_views": has_event_name(PAGE_VIEW).cast("int"),
            "entry": F.when(
                channel().isNotNull(), F.struct("event_ts", channel().alias("channel"))
            ),
            "purchased": is_order(),
        }
    )
    agg_funcs = {
        "events": F.sum,
        "page_views": F.sum,
        "entry": F.min,
        "purchased": F.max,
    }
    return sessionise(event_metrics, [VISITOR_ID], "event_ts", gap, agg_funcs).select(
        VISITOR_ID,
        "start_ts",
        "end_ts",
        "session_number",
        "events",
        "page_views",
        F.col("entry.channel").alias("entry_channel"),
        "purchased",
    )


def first_visits(events: DataFrame) -> DataFrame:
    """Return the first session's time and channel, and any ``last_order_ts``, for each visitor with a session."""
    first_visit = earliest("event_ts", "channel", among=has_event_name(SESSION_START))
    return (
        events.filter(has_visitor() & (has_event_name(SESSION_START) | is_order()))
        .withColumn("channel", channel())
        .groupBy(VISITOR_ID)
        .agg(
            first_visit["event_ts"].alias("visited_ts"),
            first_visit["channel"].alias("channel"),
            F.max(F.when(is_order(), F.col("event_ts"))).alias("last_order_ts"),
        )
        .dropna(subset="visited_ts")
    )


def step_funnel(events: DataFrame) -> DataFrame:
    """Count visitors who reach session, lead form, checkout and purchase in order, by first-touch channel.

    The funnel is evaluated from both ends: it is complete if the first form after the first visit comes no
    later than the last checkout before the last order.
    """
    event_ts = F.col("event_ts")
    is_form = has_event_name(LEAD_FORM)
    mid_funnel_events = events.filter(
        has_visitor() & has_event_name(LEAD_FORM, CHECKOUT)
    ).select(VISITOR_ID, "event_name", "event_ts")
    visitor_steps = group_join(
        first_visits(events),
        mid_funnel_events.distinct(),
        [VISITOR_ID],
        F.min(F.when(is_form & (event_ts >= F.col("visited_ts")), event_ts)).alias(
            "form_ts"
        ),
        F.max(F.when(~is_form, event_ts)).alias("last_checkout_ts"),
        F.max(F.when(~is_form & (event_ts <= F.col("last_order_ts")), event_ts)).alias(
            "last_paid_checkout_ts"
        ),
    )
    return (
        visitor_steps.groupBy("channel")
        .agg(
            F.count("*").alias("visitors"),
            F.count("form_ts").alias("lead_visitors"),
            F.count_if(F.col("last_checkout_ts") >= F.col("form_ts")).alias(
                "checkout_visitors"
            ),
            F.count_if(F.col("last_paid_checkout_ts") >= F.col("form_ts")).alias(
                "purchase_visitors"
            ),
        )
        .withColumn("completion_rate", safe_divide("purchase_visitors", "visitors"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly visitor retention, with cohorts defined by first-seen week."""
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return (
        events.filter(has_visitor())
        .select(VISITOR_ID, F.trunc("event_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(VISITOR_ID)))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_visitors", "cohort_size"))
    )

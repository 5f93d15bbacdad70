"""Extract marketing touches and build visitor journeys from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import (
    SESSION_START,
    VISITOR_ID,
    channel,
    has_visitor,
    has_event_name,
)
from funnelhouse.operators.skew import lookup_join
from funnelhouse.operators.timeline import with_previous
from funnelhouse.session import materialise


def extract_touches(events: DataFrame) -> DataFrame:
    """Return the distinct session starts that have a visitor and a ``channel``; ``at`` is in epoch microseconds."""
    session_starts = events.filter(has_event_name(SESSION_START) & has_visitor())
    touches = session_starts.select(
        VISITOR_ID, F.unix_micros("event_ts").alias("at"), channel().alias("channel")
    )
    return touches.filter(F.col("channel").isNotNull()).distinct()


def build_journey_steps(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each visitor's touches up to their first order, collapsing consecutive touches on the same channel.

    ``previous`` is the previous step's channel, or null for the first step. ``converted`` is true if the
    visitor has an order.
    """
    first_orders = orders.groupBy(VISITOR_ID).agg(
        F.min(F.unix_micros("order_ts")).alias("ordered_at")
    )
    journeys = (
        lookup_join(touches, first_orders, [VISITOR_ID], "left")
        .filter(F.col("ordered_at").isNull() | (F.col("at") <= F.col("ordered_at")))
        .select(*touches.columns, F.isnotnull("ordered_at").alias("converted"))
    )
    steps = with_previous(
        materialise(journeys, "journeys"), [VISITOR_ID], "at", "channel", "previous"
    )
    return steps.filter(~F.col("channel").eqNullSafe(F.col("previous")))

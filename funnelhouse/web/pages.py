"""Page-level reports. These read the raw export because the events table has no page URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.cleaning.events import flatten_rows
from funnelhouse.functions.events import (
    LEAD_FORM,
    PAGE_VIEW,
    SESSION_START,
    VISITOR_ID,
    has_visitor,
    has_event_name,
    is_order,
    get_event_parameter,
)
from funnelhouse.functions.numbers import safe_divide
from funnelhouse.operators.intervals import sessionise
from funnelhouse.sources.web_export import is_final
from funnelhouse.web.visitors import SESSION_GAP


def page() -> Column:
    """Return a raw event's page URL without the query string and fragment, which hold click ids and tags."""
    return F.substring_index(
        F.substring_index(get_event_parameter("page_location"), "#", 1), "?", 1
    )


def landing_pages(export: DataFrame) -> DataFrame:
    """Count the sessions that bounced, submitted a form or purchased, per landing page (null if unknown).

    A bounce is a session with at most one page view and no other activity.
    """
    metrics = {
        "landing": (F.min, F.when(F.isnotnull("page"), F.struct("event_ts", "page"))),
        "page_views": (F.sum, has_event_name(PAGE_VIEW).cast("int")),
        "engaged": (F.max, ~has_event_name(SESSION_START, PAGE_VIEW)),
        "sent_form": (F.max, has_event_name(LEAD_FORM)),
        "purchased": (F.max, is_order()),
    }
    events = flatten_rows(
        export.filter(has_visitor() & is_final()), keep=[page().alias("page")]
    )
    event_metrics = events.withColumns(
        {name: expr for name, (_, expr) in metrics.items()}
    )
    return (
        sessionise(
            event_metrics,
            [VISITOR_ID],
            "event_ts",
            SESSION_GAP,
            {name: agg_func for name, (agg_func, _) in metrics.items()},
        )
        .groupBy(F.col("landing.page").alias("landing_page"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(~F.col("engaged") & (F.col("page_views") <= 1)).alias("bounces"),
            F.count_if("sent_form").alias("lead_sessions"),
            F.count_if("purchased").alias("purchase_sessions"),
        )
        .withColumn("conv_rate", safe_divide("purchase_sessions", "sessions"))
    )

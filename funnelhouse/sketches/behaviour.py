"""Approximate time-to-purchase percentiles and detection of visitors with unusually high event counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import VISITOR_ID, has_visitor, is_order
from funnelhouse.functions.times import seconds_to_hours, seconds_between
from funnelhouse.operators.skew import group_join
from funnelhouse.web.visitors import first_visits

# A frequent-items sketch of this size has a count error below 0.05% of the total item count.
TRACKED_VISITORS = 6000


def time_to_purchase(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the buyer count and approximate percentiles of hours to purchase per first-visit channel."""
    purchases = (
        events.filter(has_visitor() & is_order())
        .select(VISITOR_ID, "event_ts")
        .distinct()
    )
    buyers = first_visits(events).filter(F.col("last_order_ts") >= F.col("visited_ts"))
    seconds_to_purchase = F.when(
        F.col("event_ts") >= F.col("visited_ts"),
        seconds_between("visited_ts", "event_ts"),
    )
    estimates = F.percentile_approx("wait", [pct / 100 for pct in percentiles])
    return (
        group_join(
            buyers, purchases, [VISITOR_ID], F.min(seconds_to_purchase).alias("wait")
        )
        .groupBy("channel")
        .agg(
            F.count("*").alias("buyers"),
            *[
                seconds_to_hours(estimates[index]).alias(f"p{pct}_hours")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def frequent_visitors(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find monthly heavy hitters: all visitors above ``min_share`` of the month's events, and none below half of that.

    Keep ``min_share`` above 0.2% so that the sketch error stays within this margin.
    """
    cutoff_share = min_share * 0.75
    max_items_tracked = F.lit(TRACKED_VISITORS)
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    return (
        events.filter(has_visitor())
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            F.call_function(
                "approx_top_k_accumulate", F.col(VISITOR_ID), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy(F.trunc("event_date", "month").alias("event_month"))
        .agg(
            F.sum("events").alias("month_events"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
        .select(
            "event_month",
            "month_events",
            F.inline(candidates).alias(VISITOR_ID, "approx_events"),
        )
        .filter(F.col("approx_events") >= F.col("month_events") * cutoff_share)
        .select("event_month", VISITOR_ID, "month_events", "approx_events")
    )

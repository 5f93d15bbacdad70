"""Orders and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import VISITOR_ID, channel, is_order
from funnelhouse.functions.numbers import total
from funnelhouse.functions.ordering import earliest

LEDGER_SCHEMA = """
    transaction_id string, order_ts timestamp_ltz, order_date date, user_pseudo_id string, channel string,
    currency string, value double, reports bigint, last_report_ts timestamp_ltz
"""

# Columns taken from an order's earliest event, in tie-breaking order.
ORDER_DETAILS = ("order_date", VISITOR_ID, "channel", "currency", "value")


def merge_orders(ledger: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate ledger rows to one row per order."""
    detail_cols = ("order_ts", *ORDER_DETAILS, *extra_cols)
    return (
        ledger.groupBy("transaction_id")
        .agg(
            earliest(*detail_cols).alias("first"),
            F.sum("reports").alias("reports"),
            F.max("last_report_ts").alias("last_report_ts"),
        )
        .select(
            "transaction_id",
            *[f"first.{name}" for name in detail_cols],
            "reports",
            "last_report_ts",
        )
    )


def build_order_ledger(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per order id from its earliest event, as reloading a receipt page sends duplicates.

    ``extra_cols`` lists additional columns to take from that event.
    """
    ledger_cols = {
        "order_ts": F.col("event_ts"),
        "order_date": F.col("event_date"),
        "channel": channel(),
        "reports": F.lit(1),
        "last_report_ts": F.col("event_ts"),
    }
    return merge_orders(events.filter(is_order()).withColumns(ledger_cols), *extra_cols)


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by currency, month and channel, with subtotals. Never sums across currencies."""
    grain = (
        F.when(F.grouping("order_month") == 1, "currency")
        .when(F.grouping("channel") == 1, "month")
        .otherwise("channel")
    )
    group_cols = ["currency", "order_month", "channel"]
    metrics = {
        "orders": F.count("*"),
        "valued_orders": F.count("value"),
        "revenue": total("value"),
        "avg_order_value": F.avg("value"),
    }
    return (
        orders.withColumns(
            {
                "currency": F.upper("currency"),
                "order_month": F.trunc("order_date", "month"),
            }
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("grain", *group_cols, *metrics)
    )

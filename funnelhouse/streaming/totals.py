"""Simple streaming aggregations. Their state is no larger than their output, so it is kept in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.cleaning.events import flatten_events
from funnelhouse.functions.events import (
    CHECKOUT,
    SESSION_START,
    channel,
    has_event_name,
    is_order,
)
from funnelhouse.sources.upserts import UpsertTable
from funnelhouse.streaming.job import UpsertJob
from funnelhouse.web.orders import LEDGER_SCHEMA, build_order_ledger

TRAFFIC_SCHEMA = "window_start timestamp_ltz, channel string, sessions bigint, checkouts bigint, purchases bigint"


class OrderLedger(UpsertJob):
    """Maintains one row per order. A late-arriving event with an earlier timestamp overwrites the order's details."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = UpsertTable(
            spark, f"{self.root}/orders", LEDGER_SCHEMA, ["transaction_id"]
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return build_order_ledger(flatten_events(raw_df))


class SlidingTraffic(UpsertJob):
    """Counts sessions, checkouts and purchases per channel over a one-hour window that slides every 15 minutes."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = UpsertTable(
            spark, f"{self.root}/traffic", TRAFFIC_SCHEMA, ["window_start", "channel"]
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        metric_conditions = {
            "sessions": has_event_name(SESSION_START),
            "checkouts": has_event_name(CHECKOUT),
            "purchases": is_order(),
        }
        return (
            flatten_events(raw_df)
            .filter(has_event_name(SESSION_START, CHECKOUT) | is_order())
            .groupBy(
                F.window("event_ts", "60 minutes", "15 minutes"),
                channel().alias("channel"),
            )
            .agg(
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in metric_conditions.items()
                ]
            )
            .select(
                F.col("window.start").alias("window_start"),
                "channel",
                *metric_conditions,
            )
        )

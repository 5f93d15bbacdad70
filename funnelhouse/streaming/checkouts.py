"""Alerts for checkouts that are not followed by a purchase within 24 hours.

The 24-hour window covers the rest of the checkout's UTC day and the start of the next. Tracking each visitor's
first and last purchase per day is therefore sufficient, and avoids an event-level join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.cleaning.events import flatten_events
from funnelhouse.functions.events import (
    CHECKOUT,
    PURCHASE,
    VISITOR_ID,
    channel,
    has_visitor,
    has_event_name,
)
from funnelhouse.functions.times import DAY, utc_epoch_day
from funnelhouse.operators.skew import lookup_join
from funnelhouse.session import cached
from funnelhouse.sources.tables import collect_partition_values
from funnelhouse.sources.upserts import UpsertTable
from funnelhouse.streaming.job import UpsertJob

# One row per checkout, one per visitor and day for purchases, and one per day for all other events.
ACTIVITY_SCHEMA = """
    day int, event_name string, user_pseudo_id string, checkout_ts timestamp_ltz,
    channel string, first_at bigint, last_at bigint
"""
ACTIVITY_KEY = ("day", "event_name", VISITOR_ID, "checkout_ts")

ALERTS_SCHEMA = (
    "user_pseudo_id string, checkout_ts timestamp_ltz, channel string, day int"
)


def _with_adjacent_days(days: set[int], offset: int) -> set[int]:
    return days | {day + offset for day in days}


class AbandonedCheckouts(UpsertJob):
    """Emits an alert once any event is over 24 hours past the checkout. A late-arriving purchase retracts it."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        merge_aggs = {
            "channel": F.min("channel"),
            "first_at": F.min("first_at"),
            "last_at": F.max("last_at"),
        }
        self.activity = UpsertTable(
            spark,
            f"{self.root}/activity",
            ACTIVITY_SCHEMA,
            ACTIVITY_KEY,
            merge_aggs,
            "day",
        )
        self.table = UpsertTable(
            spark,
            f"{self.root}/alerts",
            ALERTS_SCHEMA,
            ["day", VISITOR_ID, "checkout_ts"],
            partition_column="day",
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        is_checkout_or_purchase = has_visitor() & has_event_name(CHECKOUT, PURCHASE)
        is_checkout = has_visitor() & has_event_name(CHECKOUT)
        return flatten_events(raw_df).select(
            utc_epoch_day("event_ts").alias("day"),
            F.when(is_checkout_or_purchase, F.col("event_name")).alias("event_name"),
            F.when(is_checkout_or_purchase, F.col(VISITOR_ID)).alias(VISITOR_ID),
            F.when(is_checkout, F.col("event_ts")).alias("checkout_ts"),
            F.when(is_checkout, channel()).alias("channel"),
            F.unix_micros("event_ts").alias("at"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        activity_df = batch_df.groupBy(*ACTIVITY_KEY, "channel").agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at")
        )
        with cached(activity_df):
            batch_days = collect_partition_values(activity_df, "day")
            self.activity.upsert(version, activity_df)
        # Checkouts whose window was still open fall on the previous version's last day or the day before it.
        affected_days = _with_adjacent_days(
            {*map(int, batch_days), *self._last_day(version - 1)}, -1
        )
        self.table.upsert(
            version,
            self._alerts(version, affected_days),
            replacing=self.table.read(version - 1, affected_days),
        )

    def _alerts(self, version: int, days: set[int]) -> DataFrame:
        checkouts_df = self.activity.read(version, days).filter(
            has_event_name(CHECKOUT)
        )
        purchases_df = self.activity.read(version, _with_adjacent_days(days, 1)).filter(
            has_event_name(PURCHASE)
        )
        null_micros = F.lit(None).cast("bigint")
        stacked_bounds = F.stack(
            F.lit(2),
            "day",
            "last_at",
            null_micros,
            F.col("day") - 1,
            null_micros,
            "first_at",
        )
        purchase_bounds_df = (
            purchases_df.select(
                VISITOR_ID,
                stacked_bounds.alias("day", "last_that_day", "first_next_day"),
            )
            .groupBy(VISITOR_ID, "day")
            .agg(
                F.max("last_that_day").alias("last_that_day"),
                F.min("first_next_day").alias("first_next_day"),
            )
        )
        checkout_micros = F.unix_micros("checkout_ts")
        is_converted = (F.col("last_that_day") >= checkout_micros) | (
            F.col("first_next_day") <= checkout_micros + DAY
        )
        is_expired = self._latest_event(version) > checkout_micros + DAY
        return lookup_join(
            checkouts_df, purchase_bounds_df, [VISITOR_ID, "day"], "left"
        ).filter(is_expired & ~is_converted.eqNullSafe(True))

    def _last_day(self, version: int) -> list[int]:
        """Return the latest event's day as a one-element list, or an empty list if there are no events."""
        return sorted(map(int, self.activity.partitions(version)))[-1:]

    def _latest_event(self, version: int) -> Column:
        return (
            self.activity.read(version, self._last_day(version))
            .agg(F.max("last_at"))
            .scalar()
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

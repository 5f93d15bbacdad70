"""The daily channel funnel, with distinct counts that stay exact across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.cleaning.events import flatten_events
from funnelhouse.functions.events import (
    SESSION_START,
    VISITOR_ID,
    channel,
    has_event_name,
    is_order,
)
from funnelhouse.functions.numbers import total
from funnelhouse.sources.upserts import UpsertTable
from funnelhouse.streaming.job import UpsertJob, is_new, with_batch_time
from funnelhouse.web.funnel import with_rates

_DISTINCT_COUNTS = ("users", "purchasers", "orders")
_SCHEMA = """
    event_dt date, channel string, is_unknown_traffic boolean,
    sessions bigint, users bigint, purchasers bigint, orders bigint
"""


class ChannelFunnel(UpsertJob):
    """Increments the stored counts by the users, purchasers and orders first seen in each batch.

    Spark's state store deduplicates them by key, so a batch's cost depends on its size, not on how late its data is.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        # Sessions arrive as running totals, and the distinct counts as increments.
        merge_aggs = {"sessions": F.max("sessions")} | {
            metric: F.sum(metric) for metric in _DISTINCT_COUNTS
        }
        key_columns = ["event_dt", "channel", "is_unknown_traffic"]
        self.table = UpsertTable(
            spark, f"{self.root}/funnel", _SCHEMA, key_columns, merge_aggs
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        metric = F.col("figure")
        is_session = has_event_name(SESSION_START)
        metrics = F.when(is_session, F.lit(["sessions", "users"])).otherwise(
            F.lit(["purchasers", "orders"])
        )
        distinct_key = F.when(metric == "orders", F.col("transaction_id")).when(
            metric != "sessions", F.col(VISITOR_ID)
        )
        return (
            with_batch_time(flatten_events(raw_df).filter(is_session | is_order()))
            .withColumn("figure", F.explode(metrics))
            .groupBy(
                F.col("event_date").alias("event_dt"),
                channel().alias("channel"),
                metric,
                distinct_key.alias("member"),
            )
            .agg(F.count("*").alias("events"), is_new().alias("is_new"))
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        metric = F.col("figure")
        is_new_key = F.col("is_new") & F.isnotnull("member")
        # For each date, the null channel has one row for sessions and a separate row for purchases.
        is_unknown_traffic = F.isnull("channel") & metric.isin("sessions", "users")
        updates_df = batch_df.groupBy(
            "event_dt", "channel", is_unknown_traffic.alias("is_unknown_traffic")
        ).agg(
            total(F.when(metric == "sessions", F.col("events"))).alias("sessions"),
            *(
                F.count_if((metric == name) & is_new_key).alias(name)
                for name in _DISTINCT_COUNTS
            ),
        )
        self.table.upsert(version, updates_df)

    def read(self) -> DataFrame:
        return with_rates(self.table.read().drop("is_unknown_traffic"))

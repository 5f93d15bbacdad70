"""Incremental sessionisation that extends and merges visitor sessions as events arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.cleaning.events import flatten_events
from funnelhouse.functions.events import VISITOR_ID, has_visitor, is_order
from funnelhouse.functions.times import utc_epoch_day
from funnelhouse.operators.intervals import merge_intervals, bucket_events
from funnelhouse.session import cached
from funnelhouse.sources.tables import collect_partition_values
from funnelhouse.sources.upserts import UpsertTable
from funnelhouse.streaming.job import UpsertJob
from funnelhouse.web.visitors import SESSION_GAP

SESSIONS_SCHEMA = """
    user_pseudo_id string, start_ts timestamp_ltz, end_ts timestamp_ltz, events bigint, purchases bigint,
    end_day int
"""

# Sentinel partition for the rare sessions that cross more than one midnight, regardless of their end day.
_LONG_SESSIONS = -(2**31)

_COUNTS = {"events": F.sum, "purchases": F.sum}


class WebSessions(UpsertJob):
    """Maintains one row per session, including open sessions.

    Spark's session windows emit a session only after the watermark has closed it, so this job uses the table as
    its state instead. Each batch reads only the affected day partitions and recomputes only its visitors' sessions.
    """

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, root)
        self.gap = gap
        self.table = UpsertTable(
            spark,
            f"{self.root}/sessions",
            SESSIONS_SCHEMA,
            [VISITOR_ID, "end_day", "end_ts"],
            partition_column="end_day",
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        visitor_events_df = flatten_events(raw_df).filter(has_visitor())
        return visitor_events_df.select(
            VISITOR_ID,
            "event_ts",
            F.lit(1).alias("events"),
            is_order().cast("int").alias("purchases"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(
            bucket_events(batch_df, [VISITOR_ID], "event_ts", self.gap, _COUNTS)
        ) as new_intervals_df:
            existing_df = self._within_reach(new_intervals_df, version - 1)
            sessions_df = merge_intervals(
                new_intervals_df.unionByName(existing_df.drop("end_day")),
                [VISITOR_ID],
                self.gap,
                _COUNTS,
            )
            is_long_session = utc_epoch_day("end_ts") - utc_epoch_day("start_ts") > 1
            end_day = F.when(is_long_session, _LONG_SESSIONS).otherwise(
                utc_epoch_day("end_ts")
            )
            self.table.upsert(
                version,
                sessions_df.withColumn("end_day", end_day),
                replacing=existing_df,
            )

    def _within_reach(self, new_intervals_df: DataFrame, version: int) -> DataFrame:
        days = F.sequence(
            utc_epoch_day(F.col("start_ts") - self.gap),
            utc_epoch_day(F.col("end_ts") + self.gap) + 1,
        )
        affected_days = (
            collect_partition_values(
                new_intervals_df.select(F.explode(days).alias("day")), "day"
            )
            if version
            else []
        )
        candidates_df = self.table.read(version, [*affected_days, _LONG_SESSIONS])
        return candidates_df.join(
            new_intervals_df.select(VISITOR_ID).distinct(), VISITOR_ID, "left_semi"
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("end_day")

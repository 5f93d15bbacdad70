"""Predefined approximate queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.inputs import Inputs
from funnelhouse.session import scratch_folder
from funnelhouse.sketches import audiences, behaviour


def approx_channel_reach(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Store a sketch per date and channel, then merge them to estimate weekly, monthly and overall visitors."""
    summaries = audiences.summary_table(
        spark, table_path or scratch_folder(spark, "reach-summaries")
    )
    summaries.overwrite(audiences.daily_summaries(Inputs(spark, data_dir).events()))
    return audiences.reach(summaries.read())


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap for each pair of the top ten channels.

    The greater the overlap, the less incremental reach the second channel provides.
    """
    return audiences.overlap(Inputs(spark, data_dir).events())


def approx_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from first visit to first purchase, per acquisition channel.

    Use these to decide how long to wait before evaluating a channel's campaign.
    """
    return behaviour.time_to_purchase(Inputs(spark, data_dir).events())


def approx_frequent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots and hard-coded browser IDs: visitors with over 1% of a month's events.

    The result has one row per month and visitor. Left undetected, these visitors distort all per-user metrics.
    """
    return behaviour.frequent_visitors(Inputs(spark, data_dir).events())

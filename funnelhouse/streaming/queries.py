"""Entry points that run the streaming jobs on an input directory.

Each processes the available files and returns its output table. Pass the same ``root`` again to resume from the
checkpoint and process only new files; without a ``root``, the job starts afresh in the shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.inputs import Inputs
from funnelhouse.periods import DEFAULT_RUN_DATE
from funnelhouse.session import scratch_folder
from funnelhouse.streaming.checkouts import AbandonedCheckouts
from funnelhouse.streaming.crm import FirstContacts, LeadProfiles, union_crm_streams
from funnelhouse.streaming.events import EventsLoad
from funnelhouse.streaming.funnel import ChannelFunnel
from funnelhouse.streaming.job import StreamJob
from funnelhouse.streaming.sessions import WebSessions
from funnelhouse.streaming.totals import OrderLedger, SlidingTraffic


def _over_export(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    return job_cls(spark, root or scratch_folder(spark, "stream")).catch_up(
        Inputs(spark, data_dir).export_stream()
    )


def stream_ga_events_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append new export files to the events table with exactly-once semantics."""
    return _over_export(EventsLoad, spark, data_dir, root)


def stream_channel_funnel(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the daily channel funnel, correcting past dates for late-arriving events."""
    return _over_export(ChannelFunnel, spark, data_dir, root)


def stream_order_ledger(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert purchase events into the order ledger, which has one row per order."""
    return _over_export(OrderLedger, spark, data_dir, root)


def stream_web_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionise visitor events, extending and merging sessions as late events arrive."""
    return _over_export(WebSessions, spark, data_dir, root)


def stream_sliding_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count sessions, checkouts and purchases per channel over a one-hour window that slides every 15 minutes.

    Returns one row per window and channel with activity, for live monitoring of campaign launches or outages.
    """
    return _over_export(SlidingTraffic, spark, data_dir, root)


def stream_abandoned_checkouts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find checkouts that were not followed by a purchase within 24 hours.

    The alerts feed recovery campaigns, so a late-arriving purchase retracts its visitor's alerts.
    """
    return _over_export(AbandonedCheckouts, spark, data_dir, root)


def stream_lead_profiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert new touches into the lead profiles table, which has one row per lead."""
    job = LeadProfiles(spark, root or scratch_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).leads_stream())


def stream_first_contact(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Match each recent enrolment to its first contact, updating the match as enrolments and touches arrive."""
    inputs = Inputs(spark, data_dir)
    job = FirstContacts(spark, root or scratch_folder(spark, "stream"), as_of)
    return job.catch_up(
        union_crm_streams(inputs.enrolments_stream(), inputs.leads_stream())
    )

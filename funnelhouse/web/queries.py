"""Predefined web reports over an input folder. Reports that write a table store it at ``table_path``, if given."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.inputs import Inputs
from funnelhouse.periods import DEFAULT_RUN_DATE, REPORTING_START, Period
from funnelhouse.plans.views import ranking_period
from funnelhouse.session import scratch_folder
from funnelhouse.sources.tables import write_table
from funnelhouse.web import channels, orders, pages, spend, variants, visitors
from funnelhouse.web.funnel import channel_funnel


def ga_events_dedup(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write and return a deduplicated events table.

    Returns one row per event, with the first shard that contained it and its number of occurrences.
    """
    table = variants.deduplicated_table(
        spark, table_path or scratch_folder(spark, "events-deduplicated")
    )
    table.overwrite(variants.deduplicate_events(Inputs(spark, data_dir).export()))
    return table.read()


def ga_intraday_merge(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write an events table that uses intraday shards where final ones are missing; return its summary.

    This trades accuracy for freshness, so the summary counts provisional events per date and event name.
    """
    table = variants.merged_table(
        spark, table_path or scratch_folder(spark, "events-merged")
    )
    variants.merge_intraday(Inputs(spark, data_dir).export(), table)
    return variants.provisional_summary(table.read())


def order_ledger(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write and return the orders table: one row per order id.

    Reloading a receipt page duplicates its order event, so revenue and attribution are computed from this table.
    """
    return write_table(
        orders.build_order_ledger(Inputs(spark, data_dir).events()),
        table_path or scratch_folder(spark, "orders"),
    )


def channel_cost_per_enrolment(
    spark: SparkSession,
    data_dir: str,
    rates: Mapping[str, float] = spend.EXCHANGE_RATES,
) -> DataFrame:
    """Compute cost per lead, cost per enrolment and return on ad spend by channel and campaign.

    Amounts are converted to BRL at ``rates``. Unconvertible charges and orders add no amount and count as unpriced.
    """
    inputs = Inputs(spark, data_dir)
    return spend.acquisition_costs(
        inputs.ad_spend(), inputs.events(), inputs.enrolments(), rates
    )


def channel_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and average order value per currency, month and channel, with subtotals.

    ``grain`` identifies the aggregation level. Orders are deduplicated and never summed across currencies.
    """
    return orders.revenue_rollup(
        orders.build_order_ledger(Inputs(spark, data_dir).events())
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, leads, orders and conversion per campaign.

    Campaigns are ranked by orders within their channel, which is where they compete for budget.
    """
    return channels.campaign_metrics(Inputs(spark, data_dir).events())


def utm_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether sessions' UTM tags match their attributed channel.

    Returns one row per channel. The most frequent conflicting tag usually identifies the mistagged link.
    """
    return channels.utm_agreement(Inputs(spark, data_dir).events())


def channel_true_conversion(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank channels by distinct-visitor conversion rate over the last 31 days.

    The dashboard's ranking sums daily users, which understates conversion for channels with returning visitors.
    """
    return channels.unique_user_conversion(
        Inputs(spark, data_dir).events(), ranking_period(as_of)
    )


def channel_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct users and purchasers per channel over a rolling 30-day window.

    Returns one row per date and channel with a session. Unlike a sum of daily counts, it counts each visitor once.
    """
    return channels.rolling_reach(Inputs(spark, data_dir).events())


def channel_traffic_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag the days on which a channel's sessions spike or drop.

    Every date of every active channel gets a row and a flag, so that broken tracking shows as a drop.
    """
    funnel = channel_funnel(Inputs(spark, data_dir).events())
    return channels.traffic_anomalies(funnel, Period(REPORTING_START, as_of))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise events with a 30-minute inactivity timeout.

    Returns each session's depth, entry channel and outcome. Midnight and session start events do not split sessions.
    """
    return visitors.sessions(Inputs(spark, data_dir).events())


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, bounces, lead sessions and purchase sessions by landing page."""
    return pages.landing_pages(Inputs(spark, data_dir).export())


def web_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered funnel from session to purchase, by first-touch channel.

    Shows where each channel's visitors drop off. A step counts only if it follows the previous step.
    """
    return visitors.step_funnel(Inputs(spark, data_dir).events())


def visitor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly visitor retention, with cohorts defined by first-seen week.

    Returns one row per cohort and week with at least one active visitor. Weeks start on Monday.
    """
    return visitors.cohort_retention(Inputs(spark, data_dir).events())

"""Reports that combine web and CRM data. An order's id matches its enrolment's business key."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.crm.enrolments import first_applications
from funnelhouse.functions.contacts import brand_label
from funnelhouse.functions.events import SESSION_START, has_event_name
from funnelhouse.functions.numbers import safe_divide
from funnelhouse.functions.times import seconds_between
from funnelhouse.periods import Period
from funnelhouse.web.orders import build_order_ledger

UNTRACKED = "(untracked)"


def reconcile_orders(orders: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return one row per order id in the web or CRM data, with its match status and timestamp difference."""
    web = orders.select(
        F.col("transaction_id").alias("order_id"), "order_ts", "reports"
    )
    crm = (
        enrolments.filter(F.col("business_key").isNotNull())
        .groupBy(F.col("business_key").alias("order_id"))
        .agg(F.min("inscricao_ts").alias("inscricao_ts"), F.count("*").alias("rows"))
    )
    status = (
        F.when(F.isnull("rows"), "web_only")
        .when(F.isnull("reports"), "crm_only")
        .otherwise("both")
    )
    return web.join(crm, "order_id", "full").select(
        "order_id",
        status.alias("status"),
        "order_ts",
        F.zeroifnull("reports").alias("web_reports"),
        "inscricao_ts",
        F.zeroifnull("rows").alias("crm_rows"),
        seconds_between("inscricao_ts", "order_ts").alias("seconds_apart"),
    )


def channels_per_brand(
    orders: DataFrame, enrolments: DataFrame, period: Period
) -> DataFrame:
    """Count enrolments in ``period`` by brand and web order channel, with each channel's share of the brand."""
    channel = F.when(F.isnull("transaction_id"), UNTRACKED).otherwise(F.col("channel"))
    return (
        first_applications(enrolments, "brand_name")
        .filter(period.contains("inscricao_dt"))
        .join(orders, F.col("business_key") == F.col("transaction_id"), "left")
        .groupBy(brand_label(), channel.alias("channel"))
        .agg(F.count("*").alias("enrolments"))
        .withColumn(
            "share_of_brand",
            safe_divide(
                "enrolments", F.sum("enrolments").over(Window.partitionBy("brand_name"))
            ),
        )
    )


def daily_overview(
    events: DataFrame, enrolments: DataFrame, leads: DataFrame, period: Period
) -> DataFrame:
    """Return funnel counts and the rolling 30-day ratio of enrolments to new leads for every date in ``period``."""
    first_touches = (
        leads.filter("email_is_valid")
        .groupBy("email_normalized")
        .agg(F.min("dt_lead_dt").alias("day"))
    )
    dates_by_metric = {
        "sessions": events.filter(has_event_name(SESSION_START)).select("event_date"),
        "lead_touches": leads.select("dt_lead_dt"),
        "new_leads": first_touches.select("day"),
        "web_orders": build_order_ledger(events).select("order_date"),
        "enrolments": first_applications(enrolments).select("inscricao_dt"),
    }
    date_spine = events.sparkSession.range(len(period), numPartitions=1).select(
        F.date_add(F.lit(period.first), F.col("id").cast("int"))
    )
    metric_dfs = [
        dates.toDF("funnel_date").withColumn("figure", F.lit(name))
        for name, dates in {**dates_by_metric, "calendar": date_spine}.items()
    ]
    last_30_days = Window.orderBy(F.unix_date("funnel_date")).rangeBetween(-29, 0)
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("funnel_date")
        .agg(
            *[
                F.count_if(F.col("figure") == name).alias(name)
                for name in dates_by_metric
            ]
        )
        .filter(period.extended_back(29).contains("funnel_date"))
        .withColumn(
            "enrolments_per_lead_30d",
            safe_divide(
                F.sum("enrolments").over(last_30_days),
                F.sum("new_leads").over(last_30_days),
            ),
        )
        .filter(period.contains("funnel_date"))
    )

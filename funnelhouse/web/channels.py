"""Channel and campaign reports.

Distinct visitor counts group by visitor first, which distributes a skewed channel across all tasks.
Window partitions contain at most one row per date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.events import (
    LEAD_FORM,
    SESSION_START,
    VISITOR_ID,
    channel,
    has_visitor,
    has_event_name,
    is_order,
)
from funnelhouse.functions.numbers import safe_divide, total
from funnelhouse.operators.ranking import with_rank
from funnelhouse.periods import Period

UTM_CLASSES = ("untagged", "incomplete", "agreeing", "case_only", "conflicting")


def _sessions_and_orders(events: DataFrame) -> DataFrame:
    is_session = has_event_name(SESSION_START)
    filtered_events = events.filter(has_visitor() & (is_session | is_order()))
    return filtered_events.select(
        channel().alias("channel"),
        VISITOR_ID,
        "event_date",
        is_session.alias("is_session"),
    )


def campaign_metrics(events: DataFrame) -> DataFrame:
    """Compute sessions, leads, orders and conversion per campaign, ranked by orders within each channel."""
    campaign_keys = ("source", "medium", "campaign")
    funnel_step = F.when(
        has_event_name(SESSION_START, LEAD_FORM), F.col("event_name")
    ).when(is_order(), "order")

    def count_visitors(role: str) -> Column:
        return F.count(F.when(F.col("role") == role, F.col("member")))

    roles = F.when(is_order(), F.lit(["purchaser", "order"])).otherwise(
        F.array(funnel_step)
    )
    member_id = F.when(F.col("role") == "order", F.col("transaction_id")).when(
        F.col("role").isNotNull(), F.col(VISITOR_ID)
    )
    metrics_df = (
        events.withColumn("role", F.explode(roles))
        .groupBy(*campaign_keys, "role", member_id.alias("member"))
        .agg(
            F.min("event_date").alias("first"),
            F.max("event_date").alias("last"),
            F.count("*").alias("events"),
        )
        .groupBy(*campaign_keys)
        .agg(
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            total(F.when(F.col("role") == SESSION_START, F.col("events"))).alias(
                "sessions"
            ),
            count_visitors(SESSION_START).alias("users"),
            count_visitors(LEAD_FORM).alias("lead_users"),
            count_visitors("purchaser").alias("purchasers"),
            F.count_if(F.col("role") == "order").alias("orders"),
        )
        .withColumn("conv_rate_users", safe_divide("purchasers", "users"))
    )
    return with_rank(metrics_df, ["source", "medium"], "orders", "rank_in_channel")


def utm_agreement(events: DataFrame) -> DataFrame:
    """Count each channel's sessions by how well their UTM tags match the attributed source and medium."""
    no_source = F.isnull("utm_source")
    no_medium = F.isnull("utm_medium")
    utm_class = (
        F.when(no_source & no_medium, "untagged")
        .when(no_source | no_medium, "incomplete")
        .when(
            (F.col("utm_source") == F.col("source"))
            & (F.col("utm_medium") == F.col("medium")),
            "agreeing",
        )
        .when(
            (F.lower("utm_source") == F.lower("source"))
            & (F.lower("utm_medium") == F.lower("medium")),
            "case_only",
        )
        .otherwise("conflicting")
    )
    conflict = F.when(
        F.col("verdict") == "conflicting", F.concat_ws("/", "utm_source", "utm_medium")
    )
    most_frequent = F.min(
        F.when(F.col("conflict").isNotNull(), F.struct(-F.col("count"), "conflict"))
    )
    return (
        events.filter(has_event_name(SESSION_START))
        .withColumn("verdict", utm_class)
        .groupBy(channel().alias("channel"), "verdict", conflict.alias("conflict"))
        .count()
        .groupBy("channel")
        .agg(
            F.sum("count").alias("sessions"),
            *[
                total(F.when(F.col("verdict") == name, F.col("count"))).alias(name)
                for name in UTM_CLASSES
            ],
            most_frequent["conflict"].alias("top_conflict"),
        )
    )


def unique_user_conversion(events: DataFrame, period: Period) -> DataFrame:
    """Rank channels by the share of their distinct users in ``period`` who purchased through the same channel."""
    conversion_rates = (
        _sessions_and_orders(events.filter(period.contains("event_date")))
        .distinct()
        .groupBy("channel", VISITOR_ID)
        .agg(
            F.count_if("is_session").alias("days"),
            F.bool_or(~F.col("is_session")).alias("bought"),
        )
        .filter(F.col("days") > 0)
        .groupBy("channel")
        .agg(
            F.count("*").alias("users"),
            F.sum("days").alias("user_days"),
            F.count_if("bought").alias("purchasers"),
        )
        .withColumn("conv_rate", safe_divide("purchasers", "users"))
    )
    return with_rank(conversion_rates, [], "conv_rate", "rate_rank")


def rolling_reach(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Count exact distinct users and purchasers per channel over a rolling window ending on each session date.

    Each active day emits a +1 delta for the visitor, and a -1 delta after ``window_days`` or on their next
    active day, whichever comes first. This produces two rows per active day regardless of the window
    length, and the counts are running sums of the deltas.
    """
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("channel", VISITOR_ID, "is_session").orderBy("event_date")
    )
    deltas = F.stack(F.lit(2), "event_date", F.lit(1), "leaves", F.lit(-1)).alias(
        "event_dt", "change"
    )
    cumulative_window = Window.partitionBy("channel").orderBy("event_dt")
    is_session = F.col("is_session")
    return (
        _sessions_and_orders(events)
        .distinct()
        .withColumn(
            "leaves", F.least(next_active_date, F.date_add("event_date", window_days))
        )
        .select("channel", "is_session", deltas)
        .groupBy("event_dt", "channel")
        .agg(
            total(F.when(is_session, F.col("change"))).alias("users"),
            total(F.when(~is_session, F.col("change"))).alias("purchasers"),
            F.bool_or(is_session & (F.col("change") == 1)).alias("has_session"),
        )
        .withColumns(
            {
                f"{name}_{window_days}d": F.sum(name).over(cumulative_window)
                for name in ("users", "purchasers")
            }
        )
        .filter(F.col("has_session") & F.col("channel").isNotNull())
        .drop("users", "purchasers", "has_session")
        .withColumn(
            f"conv_rate_{window_days}d",
            safe_divide(f"purchasers_{window_days}d", f"users_{window_days}d"),
        )
    )


def traffic_anomalies(
    funnel: DataFrame,
    period: Period,
    baseline_days: int = 14,
    factor: float = 2,
    margin: int = 20,
) -> DataFrame:
    """Compare each active channel's daily sessions in ``period`` with a trailing median baseline.

    A day is a spike if its sessions exceed ``factor`` times the baseline plus ``margin``, and a drop if the
    reverse holds. Dates without a funnel row count as zero sessions, so an outage shows as a drop.
    """
    extended_period = period.extended_back(baseline_days)
    sessions_by_offset = F.map_from_entries(
        F.collect_list(
            F.struct(F.datediff("event_dt", F.lit(extended_period.first)), "sessions")
        )
    )
    daily_sessions = F.transform(
        F.sequence(F.lit(0), F.lit(len(extended_period) - 1)),
        lambda offset: F.coalesce(F.try_element_at("by_offset", offset), F.lit(0)),
    )
    sorted_lookback = F.sort_array(F.slice("series", F.col("day") + 1, baseline_days))
    baseline = (
        sorted_lookback[(baseline_days - 1) // 2] + sorted_lookback[baseline_days // 2]
    ) / 2
    anomaly_flag = (
        F.when(F.col("sessions") > F.col("baseline") * factor + margin, "spike")
        .when(F.col("baseline") > F.col("sessions") * factor + margin, "drop")
        .otherwise("normal")
    )
    # Each channel explodes to one row per date after the shuffle, so small partitions must not be coalesced.
    num_partitions = funnel.sparkSession.sparkContext.defaultParallelism
    return (
        funnel.filter(
            extended_period.contains("event_dt")
            & F.col("channel").isNotNull()
            & (F.col("sessions") > 0)
        )
        .repartition(num_partitions, "channel")
        .groupBy("channel")
        .agg(
            sessions_by_offset.alias("by_offset"),
            F.max("event_dt").alias("last_active"),
        )
        .filter(F.col("last_active") >= period.first)
        .withColumn("series", daily_sessions)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(len(period) - 1))))
        .select(
            F.date_add(F.lit(period.first), F.col("day")).alias("event_dt"),
            "channel",
            F.get("series", F.col("day") + baseline_days).alias("sessions"),
            baseline.alias("baseline"),
        )
        .withColumn("flag", anomaly_flag)
    )

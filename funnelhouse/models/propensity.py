"""Predict which recent visitors with no prior purchase will purchase in the next two weeks."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import (
    CHECKOUT,
    ITEM_VIEW,
    LEAD_FORM,
    PAGE_VIEW,
    SESSION_START,
    VISITOR_ID,
    has_visitor,
    has_event_name,
    is_order,
)
from funnelhouse.models.logistic import Features, LogisticModel
from funnelhouse.periods import Period
from funnelhouse.session import materialise

ACTIVE_DATES = 30
HORIZON = timedelta(days=14)
TRAINING_CUTOFFS = 3
COUNTED_EVENTS = (SESSION_START, PAGE_VIEW, ITEM_VIEW, LEAD_FORM, CHECKOUT)


def prospects(events: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return activity metrics and the purchase label per cutoff for recently active visitors with no prior purchase.

    All cutoffs are computed in a single aggregation by visitor.
    """

    def activity_as_of(cutoff: date) -> Column:
        is_recent = Period.ending(cutoff, ACTIVE_DATES).contains("event_date")
        return F.struct(
            F.lit(cutoff).alias("cutoff"),
            F.datediff(
                F.lit(cutoff), F.max(F.when(is_recent, F.col("event_date")))
            ).alias("idle_days"),
            *[
                F.count_if(is_recent & has_event_name(name)).alias(name)
                for name in COUNTED_EVENTS
            ],
            F.bool_or(is_recent & F.isnotnull("user_id")).alias("signed_in"),
        )

    days_to_purchase = F.datediff("first_purchase", "cutoff")
    return (
        events.filter(has_visitor())
        .groupBy(VISITOR_ID)
        .agg(
            F.min(F.when(is_order(), F.col("event_date"))).alias("first_purchase"),
            F.array(*map(activity_as_of, cutoffs)).alias("views"),
        )
        .select(VISITOR_ID, "first_purchase", F.inline("views"))
        .filter(
            F.isnotnull("idle_days")
            & (F.isnull("first_purchase") | (days_to_purchase > 0))
        )
        .withColumn(
            "purchased_14d", (days_to_purchase <= HORIZON.days).eqNullSafe(True)
        )
        .drop("first_purchase")
    )


def activity_features() -> Features:
    """Return the feature expressions. Counts are scaled to [0, 1] so that bots cannot dominate the fit."""
    return {
        "idle_weeks": F.col("idle_days") / 7,
        "log_idle_days": F.log1p("idle_days"),
        "signed_in": F.col("signed_in"),
        **{
            name: F.round(F.col(name) / (F.col(name) + 1), 1) for name in COUNTED_EVENTS
        },
    }


def score_visitors(
    events: DataFrame, cutoff: date, training_cutoffs: int = TRAINING_CUTOFFS
) -> DataFrame:
    """Score the `prospects` at ``cutoff``, training on earlier cutoffs whose labels were known by then.

    Training uses ``training_cutoffs`` cutoffs, two weeks apart. More cutoffs add examples, but from an older season.
    """
    cutoffs = [cutoff - HORIZON * offset for offset in range(training_cutoffs + 1)]
    df = materialise(prospects(events, cutoffs), "prospects")
    features = activity_features()
    model = LogisticModel.fit(
        df.filter(F.col("cutoff") < cutoff),
        features,
        F.col("purchased_14d"),
        penalty=0.25,
    )
    return df.filter(F.col("cutoff") == cutoff).select(
        VISITOR_ID, "purchased_14d", model.probability(features).alias("score")
    )

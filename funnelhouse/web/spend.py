"""Acquisition costs and return on ad spend."""

from collections.abc import Mapping
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import LEAD_FORM, VISITOR_ID, channel, has_event_name
from funnelhouse.functions.numbers import safe_divide, total
from funnelhouse.web.orders import build_order_ledger

# BRL per unit of each supported currency.
EXCHANGE_RATES = {"BRL": 1.0, "USD": 5.8}


def convert_to_brl(amount_col: str, rates: Mapping[str, float]) -> Column:
    """Convert ``amount_col`` to BRL; return null if the row's ``currency`` has no rate or the amount is not finite."""
    rate_map = F.create_map(
        *(
            F.lit(item)
            for currency, rate in rates.items()
            for item in (currency.upper(), float(rate))
        )
    )
    return F.when(
        F.abs(amount_col) < inf,
        F.col(amount_col) * F.try_element_at(rate_map, F.upper("currency")),
    )


def priced_spend(
    spend: DataFrame, rates: Mapping[str, float] = EXCHANGE_RATES
) -> DataFrame:
    """Deduplicate ad spend records and derive their channel and ``cost_brl``."""
    cost = convert_to_brl("cost", rates).alias("cost_brl")
    return spend.distinct().select(
        "spend_date", channel().alias("channel"), "campaign", cost
    )


def acquisition_costs(
    spend: DataFrame,
    events: DataFrame,
    enrolments: DataFrame,
    rates: Mapping[str, float] = EXCHANGE_RATES,
) -> DataFrame:
    """Compute leads, enrolments, cost, revenue and their ratios at campaign and channel ``grain``.

    Spend, orders and lead forms are unioned before aggregation, so keys found in only one source are preserved.
    """
    enrolled = enrolments.select(
        F.col("business_key").alias("transaction_id"), F.lit(True).alias("enrolled")
    )
    orders = build_order_ledger(events, "campaign").join(
        enrolled.distinct(), "transaction_id", "left"
    )
    facts = [
        priced_spend(spend, rates).withColumn("unpriced", F.isnull("cost_brl")),
        orders.select(
            "channel",
            "campaign",
            "enrolled",
            convert_to_brl("value", rates).alias("revenue_brl"),
        ).withColumn("unpriced", F.isnull("revenue_brl")),
        events.filter(has_event_name(LEAD_FORM)).select(
            channel().alias("channel"), "campaign", F.col(VISITOR_ID).alias("lead")
        ),
    ]
    grain = F.when(F.grouping("campaign") == 1, "channel").otherwise("campaign")
    metrics = {
        "leads": F.count_distinct("lead"),
        "enrolments": F.count("enrolled"),
        # Round to avoid dividing by a floating-point residual when a credit cancels out a charge.
        "cost_brl": F.round(total("cost_brl"), 6),
        "revenue_brl": total("revenue_brl"),
        "unpriced_rows": F.count_if("unpriced"),
    }
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), facts)
        .groupingSets([["channel", "campaign"], ["channel"]], "channel", "campaign")
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(
            "grain",
            "channel",
            "campaign",
            *metrics,
            safe_divide("cost_brl", "leads").alias("cost_per_lead"),
            safe_divide("cost_brl", "enrolments").alias("cost_per_enrolment"),
            F.when(F.col("cost_brl") > 0, safe_divide("revenue_brl", "cost_brl")).alias(
                "return_on_spend"
            ),
        )
    )

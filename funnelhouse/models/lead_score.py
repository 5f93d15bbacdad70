"""Predict the probability that a new lead enrols within 30 days, using only its first form submission."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.crm.leads import (
    addressable_touches,
    converted_within,
    with_conversions,
)
from funnelhouse.functions.contacts import email_domain
from funnelhouse.functions.ordering import earliest
from funnelhouse.functions.times import DAY, HOUR, utc_date
from funnelhouse.models.logistic import WEIGHT_DECIMALS, Features, LogisticModel
from funnelhouse.operators.skew import adaptive_join
from funnelhouse.periods import Period
from funnelhouse.session import materialise

HOURS_PER_BAND = 3

# Pseudocount of conversions that shrinks a domain's rate toward the rate predicted from the form features.
PRIOR_CONVERSIONS = 2


def first_forms(enrolments: DataFrame, leads: DataFrame, as_of: date) -> DataFrame:
    """Return each lead's first-touch attributes and ``converted_30d`` label. Ties go to the more complete form."""
    missing_flags = {
        "lacks_phone": F.isnull("phone_e164"),
        "lacks_surname": ~F.col("name_clean").contains(" ").eqNullSafe(True),
    }
    forms = (
        addressable_touches(leads, as_of)
        .withColumns(missing_flags)
        .groupBy("email_normalized")
        .agg(earliest("dt_lead", *missing_flags).alias("first"))
        .select(
            "email_normalized",
            F.col("first.dt_lead").alias("first_touch_ts"),
            *[f"first.{x}" for x in missing_flags],
        )
    )
    return with_conversions(forms, enrolments, as_of).select(
        F.sha2("email_normalized", 256).alias("email_hash"),
        "first_touch_ts",
        converted_within(30).alias("converted_30d"),
        utc_date("first_touch_ts").alias("first_date"),
        email_domain(),
        *missing_flags,
    )


def form_features() -> Features:
    band = F.floor(
        F.pmod(F.unix_micros("first_touch_ts"), F.lit(DAY)) / (HOURS_PER_BAND * HOUR)
    )
    return {
        "lacks_phone": F.col("lacks_phone"),
        "lacks_surname": F.col("lacks_surname"),
        "weekend": F.weekday("first_date") >= 5,
        **{
            f"from {n * HOURS_PER_BAND}:00 UTC": band == n
            for n in range(24 // HOURS_PER_BAND)
        },
    }


def score_leads(
    enrolments: DataFrame,
    leads: DataFrame,
    training_period: Period,
    scoring_period: Period,
    as_of: date,
) -> DataFrame:
    """Train on leads first seen in ``training_period`` and score those first seen in ``scoring_period``.

    ``training_period`` must not start before the enrolment history, or earlier leads are labelled as not converted.
    A logistic regression scores the form, then each e-mail domain's smoothed rate offsets the log odds.
    """
    forms = materialise(first_forms(enrolments, leads, as_of), "first-forms")
    features = form_features()
    examples = forms.filter(training_period.contains("first_date"))
    model = LogisticModel.fit(examples, features, F.col("converted_30d"))
    observed = F.count_if("converted_30d")
    expected = F.sum(model.probability(features))
    offset = F.round(
        F.log((observed + PRIOR_CONVERSIONS) / (expected + PRIOR_CONVERSIONS)),
        WEIGHT_DECIMALS,
    )
    domain_offsets = examples.groupBy("domain").agg(offset.alias("shift"))
    return adaptive_join(
        forms.filter(scoring_period.contains("first_date")),
        domain_offsets,
        ["domain"],
        "left",
    ).select(
        "email_hash",
        "first_touch_ts",
        "converted_30d",
        model.probability(features, F.zeroifnull("shift")).alias("score"),
    )

"""Predefined model queries over an input directory.

Scores and forecasts cover a period whose outcome is known by the as-of date. Actuals are returned alongside
the predictions, so each result also serves as a holdout evaluation.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.inputs import Inputs
from funnelhouse.models import (
    forecast,
    lead_score,
    linkage,
    media_mix,
    propensity,
    segments,
)
from funnelhouse.periods import DEFAULT_RUN_DATE, REPORTING_START, Period

# Start of the CRM's enrolment history; its lead touch history goes further back.
ENROLMENT_HISTORY_START = date(2024, 4, 1)


def lead_conversion_score(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    train_from: date = ENROLMENT_HISTORY_START,
) -> DataFrame:
    """Predict the probability that each of last month's new leads enrols within 30 days.

    Training starts at ``train_from``, since enrolments were not recorded for older leads. It ends a month before
    the scored month so that the training labels have time to mature.
    """
    inputs = Inputs(spark, data_dir)
    scoring_period = Period.month_before(as_of)
    training_period = Period(
        train_from, Period.month_before(scoring_period.first).first - timedelta(days=1)
    )
    return lead_score.score_leads(
        inputs.enrolments(), inputs.leads(), training_period, scoring_period, as_of
    )


def visitor_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_RUN_DATE - propensity.HORIZON,
    training_cutoffs: int = propensity.TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict the probability that each recent visitor with no prior purchase buys within two weeks of ``cutoff``.

    Used to rank visitors for remarketing. Scores use only events up to the cutoff, and the model is trained on
    visitors from ``training_cutoffs`` earlier cutoffs, two weeks apart.
    """
    return propensity.score_visitors(
        Inputs(spark, data_dir).events(), cutoff, training_cutoffs
    )


def enrolment_forecast(
    spark: SparkSession,
    data_dir: str,
    last_known: date = DEFAULT_RUN_DATE - timedelta(days=22),
) -> DataFrame:
    """Return forecast and actual daily enrolments per brand for the two weeks after ``last_known``.

    The mean of the preceding four weeks is included as a baseline for evaluating the forecast.
    """
    return forecast.forecast_enrolments(
        Inputs(spark, data_dir).enrolments(), last_known
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into six segments by browsing activity and funnel depth."""
    return segments.segment_visitors(Inputs(spark, data_dir).events())


def learned_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each enrolment with no exact match to its most likely lead, using learned match weights."""
    inputs = Inputs(spark, data_dir)
    return linkage.link_records(inputs.enrolments(), inputs.leads())


def media_mix_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Decompose daily enrolments into calendar effects and the contribution of each channel's spend.

    Unlike attribution, this includes enrolments that the site never tracked. The last two weeks are held out.
    """
    inputs = Inputs(spark, data_dir)
    period = Period(REPORTING_START, as_of)
    return media_mix.decompose_enrolments(
        inputs.ad_spend(), inputs.enrolments(), period, as_of - timedelta(days=14)
    )

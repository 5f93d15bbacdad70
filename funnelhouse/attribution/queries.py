"""Built-in attribution reports over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.attribution import credit, markov, paths
from funnelhouse.attribution.touches import build_journey_steps, extract_touches
from funnelhouse.inputs import Inputs
from funnelhouse.web.orders import build_order_ledger


def _load_touches_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = Inputs(spark, data_dir).events()
    return extract_touches(events), build_order_ledger(events)


def first_last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's first, last and last non-direct channel in the 30 days before it.

    First touch shows which channels acquire applicants; last touch shows which ones convert them.
    """
    return credit.first_and_last_touch(*_load_touches_and_orders(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per channel under linear and time-decay attribution.

    Each model's credit sums to the order count. Orders without touches are credited to the null channel.
    """
    return credit.multi_touch_credit(*_load_touches_and_orders(spark, data_dir))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel sequences that lead to a first order, with their conversion rates.

    Returns one row per path with at least one conversion, such as ``google/cpc > newsletter/email``.
    """
    return paths.converting_paths(
        build_journey_steps(*_load_touches_and_orders(spark, data_dir))
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's removal effect: the relative drop in conversion probability when it is removed.

    Unlike first-touch and last-touch attribution, this model also uses non-converting journeys.
    """
    return markov.removal_effects(
        build_journey_steps(*_load_touches_and_orders(spark, data_dir))
    )

"""Forecast daily enrolments per brand as the product of a level, a weekday factor and a damped trend.

Most brands have only a few enrolments a day, too few to estimate their own seasonality or trend. The trend is
therefore pooled across brands, and each brand's weekday shares are shrunk toward the pooled shares.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.contacts import brand_label
from funnelhouse.functions.numbers import total
from funnelhouse.session import materialise

BASELINE_WEEKS = 4

# Weekly exponential decay factors for the level and the weekday shares, applied over the full history.
LEVEL_DECAY = 0.6
WEEKDAY_DECAY = 0.9

# Fraction of recent weekly growth that is expected to continue.
TREND_DAMPING = 0.5

# Pseudocount of enrolments used to shrink estimates toward a neutral prior.
PRIOR_ENROLMENTS = 100


def _counts_per_brand(
    enrolments: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Return each brand's weekly ``level`` and count arrays: recent ``weeks``, decayed ``weekdays``, days ``ahead``."""
    age_days = F.datediff(F.lit(cutoff_date), "inscricao_dt")
    age_weeks = F.when(age_days >= 0, F.floor(age_days / 7))

    def count_by_bucket(
        bucket: Column, n_buckets: int, weight: Column | int = 1
    ) -> Column:
        return F.array(
            *[
                total(F.when(bucket == index, F.col("count") * weight))
                for index in range(n_buckets)
            ]
        )

    def decay_weight(decay: float) -> Column:
        # Cast to decimal so the sum does not depend on aggregation order.
        return F.pow(F.lit(decay), age_weeks).cast("decimal(13, 12)")

    return (
        enrolments.filter(
            F.col("inscricao_dt") <= cutoff_date + timedelta(days=horizon_days)
        )
        .groupBy(brand_label(), "inscricao_dt")
        .count()
        .groupBy("brand_name")
        .agg(
            (
                total(F.col("count") * decay_weight(LEVEL_DECAY)) * (1 - LEVEL_DECAY)
            ).alias("level"),
            count_by_bucket(age_weeks, BASELINE_WEEKS).alias("weeks"),
            count_by_bucket(F.weekday("inscricao_dt"), 7, decay_weight(WEEKDAY_DECAY))
            .cast("array<double>")
            .alias("weekdays"),
            count_by_bucket(-age_days - 1, horizon_days).alias("ahead"),
        )
    )


def _sum_elements(array_col: str, positions: range) -> Column:
    return sum(F.col(array_col)[position] for position in positions)


def forecast_enrolments(
    enrolments: DataFrame, cutoff_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``forecast`` per recently active brand and date after ``cutoff_date``.

    The baseline is the daily mean of the last four weeks. Enrolments after the cutoff only affect ``actual``.
    """
    brands = materialise(
        _counts_per_brand(enrolments, cutoff_date, horizon_days), "brand-counts"
    )
    history_total = _sum_elements("weekdays", range(7))
    last_fortnight, previous_fortnight, *pooled_shares = brands.agg(
        *[
            total(_sum_elements("weeks", weeks)) + PRIOR_ENROLMENTS
            for weeks in (range(2), range(2, 4))
        ],
        *[
            (total(F.col("weekdays")[day]) + PRIOR_ENROLMENTS / 7)
            / (total(history_total) + PRIOR_ENROLMENTS)
            for day in range(7)
        ],
    ).first()

    level = F.col("level")
    level_age = 0.5 + LEVEL_DECAY / (1 - LEVEL_DECAY)
    weekly_growth = (last_fortnight / previous_fortnight) ** (TREND_DAMPING / 2)
    trend = F.pow(F.lit(weekly_growth), level_age + F.col("day") / 7)
    weekday = F.weekday("forecast_date")
    weekday_prior = PRIOR_ENROLMENTS * 7
    share = (
        F.get("weekdays", weekday)
        + F.get(F.lit(pooled_shares), weekday) * weekday_prior
    ) / (history_total + weekday_prior)
    return (
        brands.withColumn(
            "baseline",
            _sum_elements("weeks", range(BASELINE_WEEKS)) / (BASELINE_WEEKS * 7),
        )
        .filter(F.col("baseline") > 0)
        .select("*", F.posexplode("ahead").alias("day", "actual"))
        .withColumn("forecast_date", F.date_add(F.lit(cutoff_date), F.col("day") + 1))
        .select(
            "brand_name",
            "forecast_date",
            "actual",
            "baseline",
            (level * share * trend).alias("forecast"),
        )
    )

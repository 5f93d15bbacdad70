"""Media mix model that decomposes daily enrolments into a calendar baseline and per-channel spend contributions.

Each channel has one *response curve* per combination of adstock (carryover) and saturation. The model is a weighted
sum of curves and calendar terms, fitted by non-negative least squares. The solution uses at most as many curves as
there are training days, regardless of the number of channels. Spark therefore scores all curves against the
residual and the best few are added to a small fit on the driver, repeating until no curve would improve the fit.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import total
from funnelhouse.periods import Period
from funnelhouse.session import materialise
from funnelhouse.web.spend import EXCHANGE_RATES, priced_spend

# Candidate fractions of a day's effect that carry over to the next day.
ADSTOCK_RATES = (0.0, 0.5, 0.8)

# Candidate half-saturation points, as multiples of a channel's mean adstocked spend.
HALF_SATURATIONS = (1.0, 4.0)

_CURVES_PER_PASS = 200
_TOLERANCE = 1e-7


def decompose_enrolments(
    spend: DataFrame,
    enrolments: DataFrame,
    period: Period,
    last_training_date: date,
    rates: Mapping[str, float] = EXCHANGE_RATES,
) -> DataFrame:
    """Return the baseline and per-channel ``contribution`` for each date in ``period``, with the ``actual`` count.

    Each business key is counted once, on its earliest date. Enrolments after ``last_training_date`` only affect
    ``actual``. Contributions are associations, not causal effects: channels with collinear spend cannot be separated.
    """
    first_dates = (
        enrolments.dropna(subset="business_key")
        .groupBy("business_key")
        .agg(F.min("inscricao_dt").alias("day"))
    )
    counts = dict(
        first_dates.filter(period.contains("day")).groupBy("day").count().collect()
    )
    actual = [counts.get(day, 0) for day in period]
    n_training = len(Period(period.first, min(last_training_date, period.last)))

    channels = materialise(
        _build_response_curves(priced_spend(spend, rates), period, n_training),
        "spend-curves",
    )
    calendar = _calendar_terms(period, n_training)
    calendar_weights, weights = _fit(
        channels, calendar[:n_training], np.array(actual[:n_training], dtype=float)
    )

    spark = spend.sparkSession
    weights_df = spark.createDataFrame(
        list(weights.items()), "fitted string, weights map<int, double>"
    )
    weighted = channels.join(
        F.broadcast(weights_df), F.col("channel").eqNullSafe(F.col("fitted")), "left"
    )
    terms = F.map_values(
        F.transform_values(
            "weights",
            lambda curve_index, weight: weight
            * F.col("curves")[curve_index][F.col("day")],
        )
    )
    contribution = F.zeroifnull(_array_sum(terms)).alias("contribution")
    by_channel = weighted.select("*", F.posexplode("costs").alias("day", "cost_brl"))
    by_channel = by_channel.select(
        "day", F.lit("spend").alias("component"), "channel", "cost_brl", contribution
    )
    baseline = spark.range(1).select(
        F.posexplode(_array_literal(calendar @ calendar_weights)).alias(
            "day", "contribution"
        )
    )
    baseline = baseline.withColumns(
        {"component": F.lit("baseline"), "cost_brl": F.lit(0.0)}
    )
    return by_channel.unionByName(baseline, allowMissingColumns=True).select(
        F.date_add(F.lit(period.first), "day").alias("funnel_date"),
        "component",
        "channel",
        "cost_brl",
        F.get(F.lit(actual), "day").cast("bigint").alias("actual"),
        "contribution",
    )


def non_negative_least_squares(
    design_matrix: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares with the Lawson-Hanson active-set method."""
    weights = np.zeros(design_matrix.shape[1])
    norms = np.linalg.norm(design_matrix, axis=0).clip(min=_TOLERANCE)
    while (
        gains := design_matrix.T @ (target - design_matrix @ weights) / norms
    ).max() > _TOLERANCE * np.linalg.norm(target):
        is_free = (weights > 0) | (np.arange(len(weights)) == gains.argmax())
        while True:
            trial = np.zeros_like(weights)
            trial[is_free] = np.linalg.lstsq(
                design_matrix[:, is_free], target, rcond=None
            )[0]
            negative = np.flatnonzero(trial < 0)
            if not len(negative):
                break
            steps = weights[negative] / (weights - trial)[negative]
            weights += steps.min() * (trial - weights)
            is_free[negative[steps.argmin()]] = False
        weights = trial
    return weights


def _array_literal(values: np.ndarray) -> Column:
    return F.expr(
        f"array({', '.join(f'{value!r}D' for value in values.tolist())})"
    ).cast("array<double>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _build_response_curves(
    spend: DataFrame, period: Period, n_training: int
) -> DataFrame:
    """Build each channel's daily ``costs`` and response ``curves`` over the period. Adstock includes all earlier spend."""
    day = F.datediff("spend_date", F.lit(period.first)).alias("day")
    daily_spend = spend.groupBy("channel", day).agg(
        F.round(total("cost_brl"), 6).alias("cost")
    )
    entries = F.sort_array(
        F.collect_list(F.when(F.col("day") < len(period), F.struct("day", "cost")))
    )
    days = F.sequence(F.lit(0), F.lit(len(period) - 1))
    history = F.col("history")

    def apply_adstock(rate: float) -> Column:
        def adstock_at(current_day: Column) -> Column:
            spend_to_date = F.map_filter(
                history, lambda spend_day, cost: (spend_day <= current_day) & (cost > 0)
            )
            return _array_sum(
                F.map_values(
                    F.transform_values(
                        spend_to_date,
                        lambda spend_day, cost: cost
                        * F.pow(rate, current_day - spend_day),
                    )
                )
            )

        return F.transform(days, adstock_at)

    def apply_saturation(index: int, multiple: float) -> Column:
        adstock = F.col("stocks")[index]
        mean_adstock = F.col("usual")[index]
        return F.transform(
            adstock,
            lambda amount: F.zeroifnull(
                F.try_divide(amount, amount + multiple * mean_adstock)
            ),
        )

    mean_adstocks = F.transform(
        "stocks",
        lambda adstock: _array_sum(F.slice(adstock, 1, n_training))
        / max(n_training, 1),
    )
    curves = [
        apply_saturation(index, multiple)
        for index in range(len(ADSTOCK_RATES))
        for multiple in HALF_SATURATIONS
    ]
    costs = F.transform(
        days, lambda current_day: F.zeroifnull(F.try_element_at(history, current_day))
    )
    return (
        daily_spend.groupBy("channel")
        .agg(F.map_from_entries(entries).alias("history"))
        .withColumn("stocks", F.array(*map(apply_adstock, ADSTOCK_RATES)))
        .withColumn("usual", mean_adstocks)
        .select("channel", costs.alias("costs"), F.array(*curves).alias("curves"))
    )


def _calendar_terms(period: Period, n_training: int) -> np.ndarray:
    """Build weekday indicators and rising and falling linear trends that are held constant after the training dates."""
    weekdays = np.array([day.weekday() for day in period])[:, None] == np.arange(7)
    trend = np.minimum(np.arange(len(period)) / max(n_training - 1, 1), 1)
    return np.column_stack([weekdays, trend, 1 - trend])


def _fit(
    channels: DataFrame, calendar: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Fit the model and return the calendar weights and the positive curve weights by channel and curve index."""
    training_curves = F.transform(
        "curves", lambda curve: F.slice(curve, 1, len(target))
    )
    curves = channels.select(
        "channel", F.posexplode(training_curves).alias("number", "curve")
    )
    norm = F.sqrt(_array_sum(F.transform("curve", lambda value: value * value)))
    selected: dict[tuple, list[float]] = {}
    while True:
        design_matrix = np.column_stack([calendar, *selected.values()])
        coefs = non_negative_least_squares(design_matrix, target)
        weights = {
            key: weight
            for key, weight in zip(selected, coefs[calendar.shape[1] :].tolist())
            if weight > 0
        }
        dot_product = _array_sum(
            F.zip_with(
                "curve",
                _array_literal(target - design_matrix @ coefs),
                lambda value, residual: value * residual,
            )
        )
        gains = curves.withColumn("gain", F.try_divide(dot_product, norm))
        candidates = gains.filter(
            F.col("gain") > 10 * _TOLERANCE * float(np.linalg.norm(target))
        )
        top_curves = candidates.orderBy(F.desc("gain"), "channel", "number").take(
            _CURVES_PER_PASS
        )
        if not top_curves:
            break
        selected = {key: selected[key] for key in weights} | {
            (row.channel, row.number): row.curve for row in top_curves
        }

    by_channel: dict[str | None, dict[int, float]] = {}
    for (channel, curve_index), weight in weights.items():
        by_channel.setdefault(channel, {})[curve_index] = weight
    return coefs[: calendar.shape[1]], by_channel

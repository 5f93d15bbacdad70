"""Markov-chain attribution based on each channel's removal effect.

Let N = (I - P)^-1 be the fundamental matrix, where N[i, j] is the expected number of visits to state j from
state i. The probability of converting via channel c is the probability of reaching it, N[start, c] / N[c, c],
times the probability of converting from it, N[c, converted]. Removing the channel loses exactly that amount,
so one matrix inverse covers all channels. Since the chain is estimated from complete journeys, N[start, c] is
the mean number of steps into c per journey.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import VISITOR_ID
from funnelhouse.functions.numbers import safe_divide, total
from funnelhouse.operators.chains import STATES_PER_BLOCK, expected_visits
from funnelhouse.operators.skew import adaptive_join
from funnelhouse.session import materialise

# Channel names always contain a slash, so this state name cannot collide with one.
CONVERTED = "converted"


def removal_effects(
    steps: DataFrame, block_states: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return, for each channel, the conversion probability without it, its removal effect and attributed conversions."""
    transitions = materialise(_count_transitions(steps), "moves")
    converting_steps = F.when(F.col("converted"), F.col("steps"))
    n_journeys, n_conversions = (
        transitions.filter(F.isnull("previous"))
        .agg(total("steps"), total(converting_steps))
        .first()
    )
    channel_totals = transitions.groupBy("channel").agg(
        F.sum("journeys").alias("journeys"), F.sum("steps").alias("steps")
    )
    visits = expected_visits(
        materialise(
            _transition_probabilities(transitions, channel_totals), "transitions"
        ),
        CONVERTED,
        block_states,
    )

    def visits_to(state: Column) -> Column:
        return total(F.when(F.col("target") == state, F.col("p")))

    loss_per_step = safe_divide(
        visits_to(F.lit(CONVERTED)), visits_to(F.col("origin"))
    ).alias("per_step")
    losses = channel_totals.join(
        visits.groupBy(F.col("origin").alias("channel")).agg(loss_per_step), "channel"
    )
    losses = losses.withColumn(
        "lost", F.least(F.col("steps") * F.col("per_step"), F.lit(n_conversions))
    )
    return losses.select(
        "channel",
        "journeys",
        safe_divide(n_conversions - F.col("lost"), F.lit(n_journeys)).alias(
            "p_without"
        ),
        safe_divide("lost", F.lit(n_conversions)).alias("removal_effect"),
        (safe_divide("lost", losses.agg(F.sum("lost")).scalar()) * n_conversions).alias(
            "attributed_conversions"
        ),
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count ``steps`` by previous channel, channel and outcome; ``journeys`` sums to each channel's distinct visitors."""
    transition_keys = ["previous", "channel", "converted"]
    is_transition = F.grouping(VISITOR_ID) == 1
    return (
        steps.groupingSets(
            [transition_keys, ["channel", VISITOR_ID]], *transition_keys, VISITOR_ID
        )
        .agg(
            F.when(is_transition, F.count("*")).otherwise(0).alias("steps"),
            (~is_transition).cast("int").alias("journeys"),
        )
        .groupBy(*transition_keys)
        .agg(F.sum("steps").alias("steps"), F.sum("journeys").alias("journeys"))
    )


def _transition_probabilities(
    transitions: DataFrame, channel_totals: DataFrame
) -> DataFrame:
    """Return the transition probability ``p`` from ``origin`` to ``target``. The remaining probability is drop-off.

    Every step into a channel is followed by a step out of it, so its transitions to conversion equal its inflow
    minus its outflow to other channels, over converting journeys. Zero-probability rows mark the entries of N
    to compute.
    """
    converting_transitions = transitions.filter("converted")
    flows = (
        transitions.select("previous", "channel", "steps")
        .union(converting_transitions.select("channel", F.lit(CONVERTED), "steps"))
        .union(
            converting_transitions.select("previous", F.lit(CONVERTED), -F.col("steps"))
        )
        .toDF("channel", "target", "flow")
        .dropna()
        .groupBy("channel", "target")
        .agg(F.sum("flow").alias("flow"))
    )
    flows_with_totals = adaptive_join(
        flows.filter("flow > 0"), channel_totals, ["channel"]
    )
    states = channel_totals.select("channel").union(
        transitions.sparkSession.range(1).select(F.lit(CONVERTED))
    )
    placeholders = states.select(
        F.explode(F.array_distinct(F.array("channel", F.lit(CONVERTED)))),
        "channel",
        F.lit(0.0),
    )
    return (
        flows_with_totals.select("channel", "target", safe_divide("flow", "steps"))
        .union(placeholders)
        .toDF("origin", "target", "p")
    )

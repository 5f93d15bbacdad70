from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from funnelhouse.attribution import credit, markov
from funnelhouse.attribution.touches import build_journey_steps, extract_touches
from funnelhouse.inputs import Inputs
from funnelhouse.web.orders import build_order_ledger
from tests.compare import assert_rows, run_reference_query
from tests.rows import at, event, write_inputs


def compute_removal_effects(spark, folder, **options):
    events = Inputs(spark, folder).events()
    return markov.removal_effects(
        build_journey_steps(extract_touches(events), build_order_ledger(events)),
        **options,
    )


def brute_force_removal_effects(journeys: list[dict]) -> list[tuple]:
    """Compute reference removal effects by solving the Markov chain with each channel removed in turn."""
    journey_counts = Counter(
        channel for journey in journeys for channel in set(journey["channels"])
    )
    states = ["start", *journey_counts, "converted", "lost"]
    transition_counts = np.zeros((len(states), len(states)))
    for journey in journeys:
        outcome = "converted" if journey["converted"] else "lost"
        for from_state, to_state in pairwise(["start", *journey["channels"], outcome]):
            transition_counts[states.index(from_state), states.index(to_state)] += 1

    def conversion_probability(removed_channel=None) -> float:
        transition_matrix = (
            transition_counts
            / transition_counts.sum(axis=1, keepdims=True).clip(min=1)
            * [state != removed_channel for state in states]
        )
        return float(np.linalg.inv(np.eye(len(states)) - transition_matrix)[0, -2])

    effects = {
        channel: 1 - conversion_probability(channel) / conversion_probability()
        for channel in journey_counts
    }
    conversions_per_effect = sum(journey["converted"] for journey in journeys) / sum(
        effects.values()
    )
    return [
        (
            channel,
            journey_counts[channel],
            conversion_probability(channel),
            effect,
            effect * conversions_per_effect,
        )
        for channel, effect in effects.items()
    ]


@pytest.mark.parametrize(
    "tables, block_states",
    [("sample_folder", markov.STATES_PER_BLOCK), ("messy_folder", 12)],
)
def test_removal_effects_match_brute_force(spark, request, tables, block_states):
    folder = request.getfixturevalue(tables)
    expected = brute_force_removal_effects(
        run_reference_query(folder, "visitor_journeys").to_pylist()
    )
    assert_rows(
        compute_removal_effects(spark, folder, block_states=block_states), expected
    )


def test_removal_effects_match_brute_force_with_long_tail_and_nearly_closed_cycle(
    spark, tmp_path
):
    journeys = {"bot": [f"ring{n % 40}/x" for n in range(4000)]}
    journeys |= {
        f"v{n}": ["hub/x", f"tail{n}/x", f"tail{(n * 7) % 90}/x", "hub/x", f"ring{n}/x"]
        for n in range(90)
    }
    rows = [
        event("purchase", "2025-03-20", visitor_id, order=visitor_id)
        for visitor_id in list(journeys)[::3]
    ]
    for visitor_id, channels in journeys.items():
        timestamps = (
            at("2025-03-10") + timedelta(minutes=step) for step in range(len(channels))
        )
        rows += [
            event("session_start", timestamp, visitor_id, channel)
            for timestamp, channel in zip(timestamps, channels)
        ]
    folder = write_inputs(tmp_path, ga_events=rows)
    expected = brute_force_removal_effects(
        run_reference_query(folder, "visitor_journeys").to_pylist()
    )
    assert_rows(compute_removal_effects(spark, folder, block_states=70), expected)


def test_removal_effect_is_null_without_conversions(spark, tmp_path):
    folder = write_inputs(
        tmp_path, ga_events=[event("session_start", "2025-03-01", channel="a/b")]
    )
    assert_rows(compute_removal_effects(spark, folder), [("a/b", 1, 0.0, None, None)])


def test_non_converting_channel_has_exactly_zero_removal_effect(spark, tmp_path):
    sessions = [
        event("session_start", "2025-03-01", channel, channel)
        for channel in ("good/x", "dead/x")
    ]
    folder = write_inputs(
        tmp_path,
        ga_events=[*sessions, event("purchase", "2025-03-01", "good/x", order="1")],
    )
    effects = compute_removal_effects(spark, folder).select("channel", "removal_effect")
    assert dict(effects.collect()) == {"good/x": 1, "dead/x": 0}


def test_lookback_window_is_inclusive_and_decay_half_life_is_one_week(spark, tmp_path):
    ordered_at = at("2025-03-20 12:00")
    microsecond = timedelta(microseconds=1)
    touch_ages = {
        "now/x": timedelta(0),
        "edge/x": credit.LOOK_BACK,
        "old/x": credit.LOOK_BACK + microsecond,
        "after/x": -microsecond,
    }
    rows = [
        event("session_start", ordered_at - age, channel=channel)
        for channel, age in touch_ages.items()
    ]
    rows += [
        event("purchase", ordered_at, order="1"),
        event("purchase", ordered_at, None, order="2"),
    ]
    events = Inputs(spark, write_inputs(tmp_path, ga_events=rows)).events()

    assert_rows(
        credit.first_and_last_touch(
            extract_touches(events), build_order_ledger(events)
        ),
        [("1", "edge/x", "now/x", "now/x", 2), ("2", None, None, None, 0)],
    )
    decay_weight = 0.5 ** (720 / 168)
    assert_rows(
        credit.multi_touch_credit(extract_touches(events), build_order_ledger(events)),
        [
            ("now/x", 1, 0.5, 1 / (1 + decay_weight)),
            ("edge/x", 1, 0.5, decay_weight / (1 + decay_weight)),
            (None, 1, 1.0, 1.0),
        ],
    )

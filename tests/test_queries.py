"""Check salted queries against their reference SQL, and queries without a SQL definition on empty input."""

import pytest

from funnelhouse.catalog import get_all_queries
from funnelhouse.definitions import has_definition
from funnelhouse.operators import skew
from tests.compare import assert_same_table, run_reference_query

QUERIES = get_all_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]


@pytest.mark.parametrize(
    "name",
    [
        "first_contact_per_enrolment",
        "crm_snapshot_diff",
        "web_step_funnel",
        "lead_cohort_conversion",
        "unconverted_lead_audience",
        "multi_touch_attribution",
        "conversion_paths",
        "golden_contact_records",
        "visitor_identity_stitching",
        "channel_true_conversion",
    ],
)
def test_query_matches_reference_with_salting_forced_and_broadcast_disabled(
    spark, messy_folder, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_table(
        QUERIES[name](session, messy_folder).toArrow(),
        run_reference_query(messy_folder, name),
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name not in (*QUERIES_WITH_DEFINITIONS, "media_mix_model")
    ],
)
def test_estimates_are_empty_for_empty_input(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).isEmpty()

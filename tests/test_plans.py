"""Test the physical plan properties that determine whether a query scales."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest

from funnelhouse.catalog import get_all_queries
from funnelhouse.cleaning.events import flatten_rows
from funnelhouse.inputs import Inputs
from funnelhouse.plans.loads import crm_window, web_window
from funnelhouse.web.funnel import channel_funnel


def plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "first_contact_per_enrolment",
        "lead_to_enrolment_time_view",
        "touches_before_enrolment",
        "email_typo_matches",
        "cross_brand_applicants",
        "channel_rolling_reach",
        "channel_traffic_anomalies",
        "marketing_funnel_daily",
        "web_step_funnel",
        "approx_channel_overlap",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_folder, name):
    operators = " ".join(
        get_plan_operators(get_all_queries()[name](spark, sample_folder))
    )
    assert "Scan" in operators and not re.search(
        "Cartesian|NestedLoop|Python|Pandas", operators
    )


def test_cleaning_does_not_shuffle(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    for df in (inputs.events(), inputs.leads(), inputs.enrolments()):
        assert set(get_plan_operators(df)) <= {
            "Scan",
            "ColumnarToRow",
            "Filter",
            "Project",
            "Generate",
        }


def test_date_filter_does_not_reparse_dates(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    window = crm_window(date(2025, 3, 31))
    for df, date_column in (
        (inputs.events(), "event_date"),
        (inputs.enrolments(), "inscricao_dt"),
    ):
        assert (
            plan(df.where(window.contains(date_column))).count("RLIKE")
            == plan(df).count("RLIKE")
            > 0
        )


def test_funnel_scans_once_and_prunes_nested_fields(spark, sample_folder):
    funnel = channel_funnel(Inputs(spark, sample_folder).events())
    (read_schema,) = re.findall("ReadSchema: (.*)", plan(funnel))
    assert "string_value" in read_schema and not re.search(
        "int_value|double_value|user_id|event_timestamp", read_schema
    )
    assert get_plan_operators(funnel).count("Exchange") == 2


def test_daily_load_pushes_down_shard_filter(spark, sample_folder):
    events = flatten_rows(
        Inputs(spark, sample_folder).export(web_window(date(2025, 3, 31)))
    )
    assert re.search(r"PushedFilters: .*In\(table_suffix, \[20250327,", plan(events))


def test_lead_timestamp_filter_is_pushed_down(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    window = crm_window(date(2025, 3, 31))
    touches = inputs.raw_leads().where(window.contains_instant("dt_lead"))
    assert "GreaterThanOrEqual(dt_lead," in plan(touches)
    assert (
        touches.count()
        == inputs.leads().where(window.contains("dt_lead_dt")).count()
        > 0
    )

"""Test how rerunning a query updates its persisted output table."""

import pytest

from funnelhouse.catalog import get_all_queries
from tests.compare import assert_rows, sorted_rows
from tests.rows import enrolment, event, lead, write_inputs

QUERIES = get_all_queries()


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a query on fresh inputs, always writing to the same destination."""
    destination = str(tmp_path_factory.mktemp("kept") / "table")

    def run_query(name: str, destination_param: str = "table_path", **rows):
        folder = write_inputs(tmp_path_factory.mktemp("input"), **rows)
        result = QUERIES[name](spark, folder, **{destination_param: destination})
        assert all(destination in file for file in result.inputFiles())
        return result

    return run_query


def test_final_shard_replaces_intraday_shard_for_same_date(run):
    def make_shard(suffix: str, visitor_ids: str) -> list[dict]:
        return [
            event("scroll", f"2025-03-{suffix[-2:]}", visitor_id, table_suffix=suffix)
            for visitor_id in visitor_ids
        ]

    select_exprs = ("day(event_date)", "events", "provisional_events")
    first_result = run(
        "ga_intraday_merge",
        ga_events=make_shard("20250330", "a") + make_shard("intraday_20250331", "abc"),
    )
    assert_rows(first_result.selectExpr(*select_exprs), [(30, 1, 0), (31, 3, 3)])
    second_result = run(
        "ga_intraday_merge",
        ga_events=make_shard("intraday_20250331", "abc") + make_shard("20250331", "ad"),
    )
    assert_rows(second_result.selectExpr(*select_exprs), [(30, 1, 0), (31, 2, 0)])


def test_enrolments_upsert_is_idempotent(run):
    previous_snapshot = [enrolment(key, "2025-03-01") for key in (1, 2, 3)]
    current_snapshot = [
        previous_snapshot[0],
        enrolment(2, "2025-03-02"),
        enrolment(4, "2025-03-01"),
    ]
    first_result = sorted_rows(
        run(
            "enrolments_upsert",
            crm_enrolments_prev=previous_snapshot,
            crm_enrolments=current_snapshot,
        )
    )
    assert [row[-1] for row in first_result] == [
        "initial",
        "updated",
        "deleted",
        "inserted",
    ]
    assert_rows(run("enrolments_upsert", crm_enrolments=current_snapshot), first_result)


def test_audience_export_overwrites_previous_export(run):
    leads = [lead("2025-03-01", f"{name}@mail.example") for name in "ab"]
    assert run("unconverted_lead_audience", "export_path", crm_leads=leads).count() == 2
    enrolments = [enrolment(1, "2025-03-02", "a@mail.example")]
    assert (
        run(
            "unconverted_lead_audience",
            "export_path",
            crm_leads=leads,
            crm_enrolments=enrolments,
        ).count()
        == 1
    )
    assert run("unconverted_lead_audience", "export_path").count() == 0


@pytest.mark.parametrize(
    "name",
    [
        "order_ledger",
        "ga_events_dedup",
        "golden_contact_records",
        "approx_channel_reach",
    ],
)
def test_full_refresh_removes_rows_from_previous_run(run, name):
    def make_source_rows(day: str) -> dict:
        events = [
            event(event_name, day, day, f"{day}/cpc", day)
            for event_name in ("session_start", "purchase")
        ]
        return {"ga_events": events, "crm_leads": [lead(day, f"{day}@mail.example")]}

    first_result, second_result = (
        str(sorted_rows(run(name, **make_source_rows(day))))
        for day in ("2025-02-01", "2025-03-01")
    )
    assert (
        "2025-02-01" in first_result
        and "2025-02-01" not in second_result
        and "2025-03-01" in second_result
    )


def test_long_chain_of_reused_phone_numbers_forms_one_cluster(spark, tmp_path):
    leads = [
        lead("2025-03-01", f"p{n // 2}@mail.example", f"119{(n + 1) // 2:08}")
        for n in range(1000)
    ]
    clusters = QUERIES["contact_identity_clusters"](
        spark, write_inputs(tmp_path, crm_leads=leads)
    )
    assert_rows(
        clusters.groupBy("cluster_id", "cluster_size").count(),
        [("e:p0@mail.example", 1001, 1001)],
    )

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from funnelhouse.catalog import get_all_queries
from funnelhouse.cli import main
from tests.compare import assert_rows, sorted_rows
from tests.rows import enrolment, event, lead, write_inputs


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("funnelhouse.cli.build_session", lambda: spark)
    return write_inputs(
        tmp_path / "input",
        ga_events=[event("session_start", day) for day in ("2025-05-01", "2025-06-01")],
        crm_leads=[lead("2025-06-01 10:00", "a@mail.example")],
        crm_enrolments=[enrolment(1, "2025-06-01 12:00:00", "a@mail.example")],
    )


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    query_names = [
        line.split()[0].rstrip(":")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert query_names == list(get_all_queries())


def test_query_accepts_only_known_parameters(folder, tmp_path):
    main(
        [
            "query",
            "top_channels_view",
            "--input",
            folder,
            "--set",
            "as_of=2025-05-02",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(pq.read_table(tmp_path / "out"), [("google/cpc", 1, 0, "0.00%")])
    with pytest.raises(SystemExit, match="it has: as_of"):
        main(
            ["query", "top_channels_view", "--input", folder, "--set", "day=2025-05-02"]
        )


def test_loaded_data_is_queryable_through_sql_views(folder, tmp_path):
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    main(
        [
            "daily",
            *warehouse_args,
            "--input",
            folder,
            "--run-date",
            "2025-06-01",
            "--store-views",
        ]
    )
    materialized_view = pq.read_table(
        tmp_path / "warehouse/delivery/top_channels_view/snapshot=latest",
        partitioning=None,
    )
    assert_rows(materialized_view, [("google/cpc", 1, 0, "0.00%")])
    main(
        [
            "catch-up",
            *warehouse_args,
            "--export",
            f"{folder}/ga_events.parquet",
            "--first=2025-05-02",
            "--last=2025-05-02",
        ]
    )
    statement = "SELECT *, (SELECT count(*) FROM events) AS events FROM lead_to_enrolment_time_view"
    main(
        [
            "sql",
            statement,
            *warehouse_args,
            "--as-of",
            "2025-06-01",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(
        pq.read_table(tmp_path / "out"),
        [("Alfa", 1, 2.0, 2.0, 2), ("Others", 1, 2.0, 2.0, 2)],
    )


def test_report_from_warehouse_matches_report_from_raw_inputs(spark, folder, tmp_path):
    main(["backfill", "--warehouse", f"{tmp_path}/warehouse", "--input", folder])
    run_report = partial(
        get_all_queries()["marketing_funnel_daily"], spark, as_of=date(2025, 6, 1)
    )
    assert_rows(run_report(f"{tmp_path}/warehouse"), sorted_rows(run_report(folder)))


def test_invalid_arguments_raise_instead_of_returning_empty_results(folder, tmp_path):
    warehouse_args = ["--warehouse", f"{tmp_path}/mistyped"]
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["sql", "SELECT count(*) FROM events", *warehouse_args])
    with pytest.raises(ValueError, match="after the last"):
        main(
            [
                "catch-up",
                *warehouse_args,
                "--export",
                folder,
                "--first=2025-05-02",
                "--last=2025-05-01",
            ]
        )
    with pytest.raises(SystemExit, match="cannot read as_of"):
        main(
            [
                "query",
                "top_channels_view",
                "--input",
                folder,
                "--set",
                "as_of=yesterday",
            ]
        )

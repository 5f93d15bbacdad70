"""Test erasure using synthetic personal data. Values belonging to the erased data subject are marked "gone"."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelhouse.catalog import get_all_queries
from funnelhouse.identity import erasure
from funnelhouse.plans import daily, views
from funnelhouse.plans.warehouse import Warehouse, drop_ingestion_ts
from funnelhouse.sources.tables import read_table
from tests.compare import assert_rows, sorted_rows
from tests.rows import enrolment, erasure_request, event, create_inputs, lead

RUN_DATE = date(2025, 3, 31)
TIME = "2025-03-30 12:00:00"
GONE_PHONE = "11900000001"
OTHER_PHONE = "11900000002"

TABLES = {
    "erasure_requests": [
        erasure_request(None, " GONE@mail.example"),
        erasure_request("2025-04-01", "other@mail.example"),
        erasure_request(TIME, "", ""),
    ],
    "crm_leads": [
        lead(TIME, "gone@mail.example", GONE_PHONE),
        lead(None, "gone@work.example"),
        lead(TIME, "other@mail.example", OTHER_PHONE),
        lead(TIME, "", ""),
    ],
    "crm_enrolments": [
        enrolment(1, TIME, "gone@work.example", f"+55 {GONE_PHONE}"),
        enrolment(2, "unreadable", "gone@mail.example"),
        enrolment(3, TIME, "other@mail.example"),
    ],
    "ga_events": [
        event("purchase", TIME, "gone-browser", order="1"),
        event("purchase", TIME, "family-browser", order="2", user_id="gone-account"),
        event("purchase", TIME, "family-browser", order="3", user_id="other-account"),
        event("scroll", TIME, "gone-browser", event_date=None),
        event("scroll", TIME, "gone-phone", user_id="gone-account"),
        *(
            event("session_start", TIME, browser)
            for browser in ("gone-browser", "family-browser")
        ),
    ],
}


@pytest.fixture
def inputs(spark, tmp_path):
    return create_inputs(spark, tmp_path / "input", **TABLES)


def loaded(inputs, root: Path) -> Warehouse:
    warehouse = Warehouse(inputs.spark, str(root))
    daily.run_daily(warehouse, daily.Sources.from_folder(inputs), RUN_DATE)
    return warehouse


def find_files_containing(folder: Path, *markers: str) -> list[Path]:
    files = (file for file in folder.rglob("*.parquet") if file.is_file())
    return [
        file
        for file in files
        if any(
            marker in str(pq.ParquetFile(file).read().to_pylist()) for marker in markers
        )
    ]


def test_erasure_removes_subject_pii_from_all_layers(spark, inputs, tmp_path):
    storage_root = tmp_path / "stored"
    warehouse = loaded(inputs, storage_root / "warehouse")
    ledger_path = str(storage_root / "elsewhere")
    get_all_queries()["golden_contact_records"](
        spark, warehouse.root, f"{warehouse.root}/derived/people"
    )
    get_all_queries()["order_ledger"](spark, warehouse.root, ledger_path)
    views.store_views(warehouse, RUN_DATE)
    assert (
        len({file.parents[1] for file in find_files_containing(storage_root, "gone")})
        == 12
    )

    report = erasure.erase(
        warehouse, inputs.erasure_requests(), RUN_DATE, [ledger_path]
    )
    assert find_files_containing(storage_root, "gone", GONE_PHONE) == []
    assert_rows(
        report.groupBy("table_name").sum("erased_rows", "rows_left"),
        [
            ("raw_leads", 2, 2),
            ("raw_enrolments", 2, 1),
            ("leads", 1, 2),
            ("enrolments", 1, 1),
            ("events", 4, 6),
            ("purchases", 2, 3),
        ],
    )
    assert_rows(
        read_table(spark, ledger_path).select("transaction_id", "user_pseudo_id"),
        [("1", None), ("2", None), ("3", "family-browser")],
    )
    assert_rows(
        read_table(spark, warehouse.delivery_path(views.TOP_CHANNELS_VIEW)),
        [("google/cpc", 1, 1, "100.00%")],
    )


def test_erasure_resumed_after_crm_deletion_still_anonymizes_web_rows(
    inputs, tmp_path, monkeypatch
):
    reference_warehouse = loaded(inputs, tmp_path / "whole")
    interrupted_warehouse = loaded(inputs, tmp_path / "stopped")
    expected = sorted_rows(
        erasure.erase(reference_warehouse, inputs.erasure_requests(), RUN_DATE)
    )
    original_rewrite = erasure._rewrite

    def fail_on_events_rewrite(table, plan):
        assert (
            "events" not in table.path.rpartition("/")[2]
        ), "a stop made up for the test"
        original_rewrite(table, plan)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="a stop"):
        patch.setattr(erasure, "_rewrite", fail_on_events_rewrite)
        erasure.erase(
            interrupted_warehouse,
            inputs.erasure_requests(),
            RUN_DATE,
            retry_delay=timedelta(0),
        )
    assert_rows(
        erasure.erase(interrupted_warehouse, inputs.erasure_requests(), RUN_DATE),
        expected,
    )
    for name, table in reference_warehouse.clean_tables().items():
        assert_rows(
            drop_ingestion_ts(interrupted_warehouse.clean_tables()[name].read()),
            sorted_rows(drop_ingestion_ts(table.read())),
        )


def test_erasure_rejects_nonexistent_extra_table(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="no table to erase from"):
        erasure.erase(
            Warehouse(spark, str(tmp_path)),
            inputs.erasure_requests(),
            RUN_DATE,
            [f"{tmp_path}/mistyped"],
        )

import os
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelhouse.periods import Period
from funnelhouse.plans import control, daily, drill, loads, refresh_drill, views
from funnelhouse.plans.warehouse import INGESTION_TS, Warehouse, drop_ingestion_ts
from funnelhouse.sources.deliveries import SchemaMismatch
from tests.compare import assert_rows, sorted_rows
from tests.rows import enrolment, event, create_inputs, lead, write_parquet_file

RUN_DATE = date(2025, 3, 31)
NO_DELAY = timedelta(0)


def build_daily_source_rows(marker: str, days: list[int]) -> dict[str, list[dict]]:
    timestamps = [f"2025-03-{day} 12:00:00" for day in days]
    events = [
        event(name, timestamp, marker, order="1")
        for timestamp in timestamps
        for name in ("session_start", "purchase")
    ]
    return {
        "crm_enrolments": [
            enrolment(1, timestamp, name=marker)
            for timestamp in (*timestamps, "unreadable")
        ],
        "crm_leads": [lead(timestamp, name=marker) for timestamp in timestamps],
        "ga_events": [*events, event("scroll", timestamps[-1], event_date=None)],
    }


@pytest.fixture
def inputs(spark, tmp_path):
    previous_snapshots = {
        f"{name}_prev": rows
        for name, rows in build_daily_source_rows("old", [26, 27, 29, 30]).items()
    }
    return create_inputs(
        spark,
        tmp_path / "input",
        **build_daily_source_rows("new", [26, 27, 30, 31]),
        **previous_snapshots,
    )


@pytest.fixture
def empty(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(empty, inputs):
    previous_inputs = inputs.previous
    loads.backfill_all(
        empty,
        previous_inputs.raw_enrolments(),
        previous_inputs.raw_leads(),
        previous_inputs.path("ga_events"),
    )
    return empty


def read_day_markers(table, column: str) -> list[tuple[int, str]]:
    rows = table.read().select(table.partition_column, column).distinct().collect()
    return sorted((partition_date.day, marker) for partition_date, marker in rows)


def read_clean_tables(warehouse) -> dict:
    return {
        name: sorted_rows(drop_ingestion_ts(table.read()))
        for name, table in warehouse.clean_tables().items()
    }


def test_daily_run_overwrites_reload_windows_and_is_idempotent(
    spark, warehouse, inputs
):
    sources = daily.Sources.from_folder(inputs)
    daily.run_daily(warehouse, sources, RUN_DATE)

    for table in (warehouse.enrolments, warehouse.leads):
        assert read_day_markers(table, "complete_name") == [
            (26, "old"),
            (27, "old"),
            (30, "new"),
            (31, "new"),
        ]
    for table in (warehouse.events, warehouse.purchases):
        assert read_day_markers(table, "user_pseudo_id") == [
            (26, "old"),
            (27, "new"),
            (30, "new"),
            (31, "new"),
        ]
    for table in warehouse.clean_tables().values():
        ingestion_ts_by_day = dict(read_day_markers(table, INGESTION_TS))
        assert (
            ingestion_ts_by_day[26] < ingestion_ts_by_day[30] == ingestion_ts_by_day[31]
        )
    assert_rows(
        warehouse.rejected_events.read().select("table_suffix", "reason"),
        [("20250331", "missing_date")],
    )
    assert spark.read.parquet(warehouse.rejected_enrolments_path).count() == 1
    assert_rows(
        spark.table(views.published_name(warehouse, views.TOP_CHANNELS_VIEW)),
        [("google/cpc", 4, 4, "100.00%")],
    )

    first_run_tables = read_clean_tables(warehouse)
    daily.run_daily(warehouse, sources, RUN_DATE)
    assert read_clean_tables(warehouse) == first_run_tables


def test_failed_run_skips_downstream_steps_and_resumes(warehouse, inputs, monkeypatch):
    sources = daily.Sources.from_folder(inputs)
    drill.fail_during_events_load(warehouse, sources, RUN_DATE)
    assert read_day_markers(warehouse.events, "user_pseudo_id") == [
        (26, "old"),
        (27, "new"),
        (29, "old"),
        (30, "old"),
    ]
    assert {
        marker for _, marker in read_day_markers(warehouse.purchases, "user_pseudo_id")
    } == {"old"}

    monkeypatch.setattr(loads, "load_leads", mock_load_leads := Mock())
    daily.run_daily(warehouse, sources, RUN_DATE, resume=True)
    assert read_day_markers(warehouse.purchases, "user_pseudo_id") == [
        (26, "old"),
        (27, "new"),
        (30, "new"),
        (31, "new"),
    ]
    mock_load_leads.assert_not_called()


def test_catch_up_resumes_from_failed_date(empty, inputs, monkeypatch):
    mock_load_events = Mock(side_effect=[None, OSError, OSError, None, None])
    monkeypatch.setattr(loads, "load_events", mock_load_events)
    args = (empty, inputs.path("ga_events"), date(2025, 3, 29), RUN_DATE)
    with pytest.raises(OSError):
        daily.catch_up(*args, retry_delay=NO_DELAY, runs_per_pass=1)
    daily.catch_up(*args, retry_delay=NO_DELAY, runs_per_pass=1)
    assert [call.args[-1].day for call in mock_load_events.call_args_list] == [
        29,
        30,
        30,
        30,
        31,
    ]


def test_batched_catch_up_matches_individual_runs(spark, empty, messy_folder, tmp_path):
    export_path = f"{messy_folder}/ga_events.parquet"
    run_dates = Period.ending(RUN_DATE, 5)
    for run_date in run_dates:
        loads.load_events(empty, export_path, run_date)
        loads.load_purchases(empty, run_date)
        loads.load_channel_funnel(empty, run_date)
    batched_warehouse = Warehouse(spark, str(tmp_path / "merged"))
    daily.catch_up(
        batched_warehouse, export_path, run_dates.first, run_dates.last, runs_per_pass=3
    )
    assert read_clean_tables(batched_warehouse) == read_clean_tables(empty)
    assert (
        batched_warehouse.rejected_events.read().count()
        == empty.rejected_events.read().count()
        > 0
    )


def test_catch_up_with_extended_range_skips_completed_dates_after_failure(
    spark, empty, messy_folder, tmp_path, monkeypatch
):
    export_path = f"{messy_folder}/ga_events.parquet"
    start_date = date(2025, 3, 21)
    original_load_funnel = loads.load_channel_funnel
    reference_warehouse = Warehouse(spark, str(tmp_path / "uninterrupted"))
    daily.catch_up(reference_warehouse, export_path, start_date, RUN_DATE)

    def fail_on_second_batch(warehouse, run_date, since, through):
        assert since == start_date, "a stop made up for the test"
        original_load_funnel(warehouse, run_date, since, through)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="a stop"):
        patch.setattr(loads, "load_channel_funnel", fail_on_second_batch)
        daily.catch_up(
            empty, export_path, start_date, date(2025, 3, 30), retry_delay=NO_DELAY
        )
    monkeypatch.setattr(
        loads, "load_events", mock_load_events := Mock(wraps=loads.load_events)
    )
    daily.catch_up(empty, export_path, start_date, RUN_DATE)
    assert [call.args[2:] for call in mock_load_events.call_args_list] == [
        (RUN_DATE, date(2025, 3, 28))
    ]
    assert read_clean_tables(empty) == read_clean_tables(reference_warehouse)


def test_backfilling_gap_preserves_data_from_later_runs(
    spark, empty, messy_folder, tmp_path
):
    export_path = f"{messy_folder}/ga_events.parquet"
    start_date = date(2025, 3, 27)
    reference_warehouse = Warehouse(spark, str(tmp_path / "in-order"))
    daily.catch_up(reference_warehouse, export_path, start_date, RUN_DATE)
    daily.catch_up(empty, export_path, RUN_DATE, RUN_DATE)
    daily.catch_up(empty, export_path, start_date, RUN_DATE)
    assert read_clean_tables(empty) == read_clean_tables(reference_warehouse)


@pytest.mark.parametrize(
    "file, dropped",
    [
        ("daily-2025-03-31.parquet", "table_suffix"),
        ("events_20250331.parquet", "event_date"),
        ("z.parquet", "user_id"),
    ],
)
def test_export_with_unknown_layout_or_schema_is_rejected(
    warehouse, tmp_path, file, dropped
):
    export_path = tmp_path / "export"
    original_rows = sorted_rows(warehouse.events.read())
    valid_file = (
        "events_20250330.parquet" if file.startswith("events_") else "part.parquet"
    )
    for name in (valid_file, file):
        write_parquet_file(
            export_path / name, "ga_events", [event("scroll", "2025-03-31")]
        )
    pq.write_table(
        pq.read_table(export_path / file).drop_columns(dropped), export_path / file
    )
    for load in (
        lambda: loads.load_events(warehouse, str(export_path), RUN_DATE),
        lambda: loads.backfill_events(warehouse, str(export_path)),
    ):
        with pytest.raises(SchemaMismatch, match=f"{dropped} is missing"):
            load()
    assert sorted_rows(warehouse.events.read()) == original_rows


def test_failed_backfill_or_renamed_column_preserves_existing_rows(warehouse, inputs):
    original_tables = read_clean_tables(warehouse)
    sources = inputs.raw_enrolments(), inputs.raw_leads(), inputs.path("ga_events")
    with pytest.raises(Exception, match=refresh_drill.OUTAGE_MESSAGE):
        loads.backfill_all(refresh_drill.interrupted(warehouse), *sources)
    leads = pq.read_table(inputs.path("crm_leads"))
    pq.write_table(
        leads.rename_columns({"dt_lead": "touched_at"}), inputs.path("crm_leads")
    )
    with pytest.raises(SchemaMismatch, match="dt_lead is missing"):
        loads.backfill_leads(warehouse, inputs.raw_leads())
    assert read_clean_tables(warehouse) == original_tables


@pytest.mark.parametrize(
    "load", [loads.backfill_events, lambda *args: loads.load_events(*args, RUN_DATE)]
)
def test_events_and_quarantine_share_one_scan_of_the_export(
    spark, empty, inputs, monkeypatch, load
):
    export_df = inputs.export()
    rows_scanned = spark.sparkContext.accumulator(0)
    count_row = F.udf(
        lambda: rows_scanned.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(loads, "read_export", lambda *_: export_df.filter(count_row()))
    load(empty, inputs.path("ga_events"))
    assert rows_scanned.value == export_df.count()
    assert empty.rejected_events.read().count() == 1 < empty.events.read().count()


def test_failed_step_is_retried_once_after_ten_minutes(empty, monkeypatch):
    monkeypatch.setattr(control, "time", mock_time := Mock())
    step = Mock(side_effect=[OSError, None])
    control.Run(empty, "run", resume=False).step("flaky", step)
    assert step.call_count == 2
    mock_time.sleep.assert_called_once_with(600)


def test_only_one_run_is_active_at_a_time(empty, inputs):
    with control.only_active_run(empty), pytest.raises(control.RunInProgress):
        daily.run_daily(empty, daily.Sources.from_folder(inputs), RUN_DATE)
    with control.only_active_run(empty):
        pass


def test_lock_from_killed_run_expires(empty):
    lock_file = Path(empty.runs_path, "active", "killed")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    with pytest.raises(control.RunInProgress), control.only_active_run(empty):
        pass
    os.utime(
        lock_file, (0, lock_file.stat().st_mtime - control.LEASE.total_seconds() - 1)
    )
    with control.only_active_run(empty):
        assert lock_file.exists()


def test_backfill_preserves_extreme_dates(spark, empty, tmp_path):
    timestamps = ["0205-03-01", "1582-10-10", "1899-12-31 23:00:00", "9999-12-31"]
    inputs = create_inputs(
        spark,
        tmp_path / "input",
        crm_enrolments=[enrolment(1, timestamp) for timestamp in timestamps],
    )
    loads.backfill_enrolments(empty, inputs.raw_enrolments())
    assert_rows(
        drop_ingestion_ts(empty.enrolments.read()), sorted_rows(inputs.enrolments())
    )

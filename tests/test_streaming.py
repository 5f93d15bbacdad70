"""Streaming jobs must match their reference SQL regardless of micro-batch boundaries or failure points."""

import os
from datetime import timedelta
from functools import partial
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from funnelhouse.inputs import Inputs
from funnelhouse.periods import DEFAULT_RUN_DATE
from funnelhouse.sources.deliveries import SchemaMismatch
from funnelhouse.sources.storage import Folder
from funnelhouse.streaming.checkouts import AbandonedCheckouts
from funnelhouse.streaming.crm import FirstContacts, LeadProfiles, union_crm_streams
from funnelhouse.streaming.events import EventsLoad
from funnelhouse.streaming.funnel import ChannelFunnel
from funnelhouse.streaming.sessions import WebSessions
from funnelhouse.streaming.totals import OrderLedger, SlidingTraffic
from tests import messy
from tests.compare import assert_rows, assert_same_table, run_reference_query, run_sql
from tests.rows import (
    SCHEMAS,
    SINGLE_TABLE_SCHEMAS,
    at,
    enrolment,
    event,
    lead,
    write_parquet_file,
)

JOBS = {
    "stream_channel_funnel": (ChannelFunnel, Inputs.export_stream),
    "stream_order_ledger": (OrderLedger, Inputs.export_stream),
    "stream_web_sessions": (WebSessions, Inputs.export_stream),
    "stream_sliding_traffic": (SlidingTraffic, Inputs.export_stream),
    "stream_abandoned_checkouts": (AbandonedCheckouts, Inputs.export_stream),
    "stream_lead_profiles": (LeadProfiles, Inputs.leads_stream),
    "stream_first_contact": (
        partial(FirstContacts, as_of=DEFAULT_RUN_DATE),
        lambda inputs, n_files: union_crm_streams(
            inputs.enrolments_stream(n_files), inputs.leads_stream(n_files)
        ),
    ),
}


class StreamingInputFolder:
    """An input folder that simulates a streaming source by appending one Parquet file at a time."""

    def __init__(self, spark, folder):
        self.inputs = Inputs(spark, str(folder))
        self.folder = folder
        self.files = 0
        for table in (*(f"{name}_prev" for name in SCHEMAS), *SINGLE_TABLE_SCHEMAS):
            write_parquet_file(folder / f"{table}.parquet", table, [])

    def deliver(self, table: str, rows: list[dict]) -> None:
        self.files += 1
        write_parquet_file(
            self.folder / f"{table}.parquet" / f"{self.files}.parquet", table, rows
        )

    def deliver_messy_part(self, part_index: int, parts: int = 4) -> None:
        for table, rows in messy.tables(seed=2).items():
            if table in SCHEMAS:
                Random(0).shuffle(rows)
                self.deliver(table, rows[part_index::parts])


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInputFolder(spark, tmp_path / "inbox")


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_reference_after_out_of_order_batches_and_crashes(
    spark, tmp_path, inbox, name
):
    make_job, read_stream = JOBS[name]
    inbox.deliver_messy_part(0)
    inbox.deliver_messy_part(1)

    failing_job = make_job(spark, str(tmp_path / "job"))
    original_apply = failing_job.apply

    def apply_and_crash(batch_df, version):
        original_apply(batch_df, version)
        assert version < 2, "a crash between writing the tables and recording the batch"

    failing_job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="a crash between"):
        failing_job.catch_up(read_stream(inbox.inputs, 1))

    inbox.deliver_messy_part(2)
    inbox.deliver_messy_part(3)
    original_write_text = Folder.write_text

    def crash_before_publishing(folder, file, content):
        assert not folder.exists(
            f"{failing_job.table.path}/3"
        ), "a crash between writing files and publishing them"
        original_write_text(folder, file, content)

    with patch.object(Folder, "write_text", crash_before_publishing):
        with pytest.raises(StreamingQueryException, match="publishing"):
            make_job(spark, str(tmp_path / "job")).catch_up(
                read_stream(inbox.inputs, 1)
            )
    assert failing_job.table.latest_version() == 2

    result_df = make_job(spark, str(tmp_path / "job")).catch_up(
        read_stream(inbox.inputs, 1)
    )
    assert failing_job.table.latest_version() == 4
    assert_same_table(result_df.toArrow(), run_reference_query(str(inbox.folder), name))


@pytest.mark.parametrize(
    "name",
    [
        "stream_channel_funnel",
        "stream_web_sessions",
        "stream_lead_profiles",
        "stream_first_contact",
    ],
)
def test_batch_with_late_row_reads_only_affected_partitions(
    spark, tmp_path, inbox, name
):
    def write_batch(timestamps: list[str], touch_time: str) -> None:
        inbox.deliver("ga_events", [event("session_start", ts) for ts in timestamps])
        inbox.deliver(
            "crm_leads",
            [
                lead(f"{ts[:10]} {touch_time}", f"{ts[:10]}@mail.example", "1")
                for ts in timestamps
            ],
        )
        inbox.deliver(
            "crm_enrolments",
            [enrolment(1, ts, f"{ts[:10]}@mail.example") for ts in timestamps],
        )

    make_job, read_stream = JOBS[name]
    job = make_job(spark, str(tmp_path / "job"))
    write_batch(["2025-01-05 12:00:00", "2025-02-10 12:00:00"], touch_time="10:00")
    write_batch(["2025-02-10 13:00:00", "2025-03-30 12:00:00"], touch_time="10:00")
    job.catch_up(read_stream(inbox.inputs, 1))

    # Corrupt every data file outside the partitions for the next batch's two dates, so reading one fails the test.
    partitions = {"day=2025-01-05", "day=2025-03-30", "end_day=20093", "end_day=20177"}
    backups = {
        file: file.read_bytes()
        for file in (tmp_path / "job").rglob("*.parquet")
        if file.parent.name not in partitions
    }
    for file in backups:
        file.write_text("not to be opened")
    write_batch(["2025-01-05 12:10:00", "2025-03-30 12:10:00"], touch_time="09:00")
    job.catch_up(read_stream(inbox.inputs, 1))
    for file, content in backups.items():
        file.write_bytes(content)
    assert backups and job.table.latest_version() == 3
    assert_same_table(
        job.read().toArrow(), run_reference_query(str(inbox.folder), name)
    )


def test_late_event_merges_into_multi_day_session(spark, tmp_path, inbox):
    job = WebSessions(spark, str(tmp_path / "job"))
    times = [at("2025-03-01") + timedelta(minutes=30 * n) for n in range(200)]
    inbox.deliver("ga_events", [event("scroll", ts) for ts in times[1:]])
    inbox.deliver("ga_events", [event("scroll", times[0])])
    assert_rows(
        job.catch_up(inbox.inputs.export_stream(files_per_batch=1)),
        [("v", times[0], times[-1], 200, 0)],
    )


def test_events_are_appended_exactly_once_when_batch_is_replayed(
    spark, tmp_path, inbox
):
    job = EventsLoad(spark, str(tmp_path / "job"))
    inbox.deliver_messy_part(0, parts=2)
    job.catch_up(inbox.inputs.export_stream())
    # Delete the checkpoint's commit log to force a batch replay, as after a crash.
    for commit_file in (tmp_path / "job" / "progress").glob("*/commits/*"):
        commit_file.unlink()
    inbox.deliver_messy_part(1, parts=2)

    actual = job.catch_up(inbox.inputs.export_stream()).toArrow()
    assert_same_table(
        actual, run_reference_query(str(inbox.folder), "stream_ga_events_load")
    )
    finalized_count = run_sql(
        str(inbox.folder), "SELECT 1 FROM ga_events WHERE length(table_suffix) = 8"
    ).num_rows
    assert job.rejected().count() == finalized_count - actual.num_rows > 0


@pytest.mark.parametrize(
    "table, stream",
    [("ga_events", Inputs.export_stream), ("crm_leads", Inputs.leads_stream)],
)
def test_stream_fails_to_start_on_schema_mismatch(inbox, table, stream):
    write_parquet_file(inbox.folder / f"{table}.parquet" / "1.parquet", "ad_spend", [])
    with pytest.raises(SchemaMismatch):
        stream(inbox.inputs)


def test_late_event_merges_two_sessions(spark, tmp_path, inbox):
    job = WebSessions(spark, str(tmp_path / "job"))
    inbox.deliver(
        "ga_events",
        [event("scroll", "2025-03-01 23:40"), event("scroll", "2025-03-02 00:40")],
    )
    assert job.catch_up(inbox.inputs.export_stream()).count() == 2
    inbox.deliver("ga_events", [])
    inbox.deliver("ga_events", [event("purchase", "2025-03-02 00:10", order="1")])
    merged_session = ("v", at("2025-03-01 23:40"), at("2025-03-02 00:40"), 3, 1)
    assert_rows(
        job.catch_up(inbox.inputs.export_stream(files_per_batch=1)), [merged_session]
    )


def test_alert_is_emitted_after_timeout_and_retracted_by_late_purchase(
    spark, tmp_path, inbox
):
    job = AbandonedCheckouts(spark, str(tmp_path / "job"))

    def count_alerts_after(*events) -> int:
        inbox.deliver("ga_events", list(events))
        return job.catch_up(inbox.inputs.export_stream()).count()

    assert (
        count_alerts_after(
            event("begin_checkout", "2025-03-01 10:00"),
            event("scroll", "2025-03-02 10:00", None),
        )
        == 0
    )
    assert count_alerts_after(event("scroll", "2025-03-09", None)) == 1
    assert count_alerts_after(event("purchase", "2025-03-02 10:00")) == 0


@pytest.mark.parametrize("make_job, rows", [(WebSessions, 2), (AbandonedCheckouts, 1)])
def test_stream_tolerates_far_future_timestamp(spark, tmp_path, inbox, make_job, rows):
    checkout = event("begin_checkout", "2025-03-01")
    inbox.deliver(
        "ga_events",
        [checkout | {"event_timestamp": checkout["event_timestamp"] * 1000}],
    )
    inbox.deliver("ga_events", [checkout])
    assert (
        make_job(spark, str(tmp_path / "job"))
        .catch_up(inbox.inputs.export_stream(1))
        .count()
        == rows
    )


def test_running_job_ingests_file_with_old_modification_time(spark, tmp_path, inbox):
    job = OrderLedger(spark, str(tmp_path / "job"))
    inbox.deliver("ga_events", [event("purchase", "2025-03-02", "later", order="1")])
    (query,) = job.start(
        inbox.inputs.export_stream(), every=timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        restored_file = tmp_path / "restored.parquet"
        write_parquet_file(
            restored_file,
            "ga_events",
            [event("purchase", "2025-03-01", "earlier", order="1")],
        )
        os.utime(restored_file, (1, 1))
        restored_file.rename(inbox.folder / "ga_events.parquet" / restored_file.name)
        # The first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read().select("user_pseudo_id", "reports"), [("earlier", 2)])

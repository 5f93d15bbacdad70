"""Tests for shuffle contents and per-task data volume in jobs that write tables."""

import re
from collections import Counter
from datetime import date, timedelta
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from funnelhouse.catalog import get_all_queries
from funnelhouse.identity import erasure
from funnelhouse.inputs import EXPORT
from funnelhouse.operators import sieve, skew
from funnelhouse.plans import loads
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.web import variants
from tests.compare import assert_rows
from tests.rows import enrolment, erasure_request, event, create_inputs, lead
from tests.test_plans import plan

TIME = "2025-03-30 12:00:00"


@pytest.fixture
def shuffled(monkeypatch):
    """Record the columns shuffled by each table's latest write, keyed by output folder."""
    columns_by_table = {}
    original_write = DataFrameWriter.parquet
    plan_lock = Lock()

    def record_and_write(writer, path):
        with plan_lock:
            exchanges = re.findall(
                r"^\(\d+\) Exchange\nInput (.*)", plan(writer._df), re.MULTILINE
            )
        columns_by_table["/".join(path.split("/")[-2:])] = set(
            re.findall(r"(\w+)#", " ".join(exchanges))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return columns_by_table


@pytest.fixture
def inputs(spark, tmp_path):
    # All personal data here is synthetic.
    people = {1: "ana", 2: "bia"}
    return create_inputs(
        spark,
        tmp_path / "input",
        crm_leads=[lead(TIME, f"{name}@mail.example") for name in people.values()],
        crm_enrolments=[
            enrolment(key, TIME, f"{name}@mail.example") for key, name in people.items()
        ],
        ga_events=[
            event("purchase", TIME, name, order=str(key))
            for key, name in people.items()
        ],
        erasure_requests=[erasure_request(TIME, "ana@mail.example")],
    )


@pytest.fixture
def warehouse(spark, inputs, tmp_path, shuffled):
    backfilled_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loads.backfill_all(
        backfilled_warehouse,
        inputs.raw_enrolments(),
        inputs.raw_leads(),
        inputs.path(EXPORT),
    )
    return backfilled_warehouse


def test_backfills_avoid_shuffling_cleaned_rows_and_use_zstd_compression(
    warehouse, shuffled, tmp_path
):
    assert shuffled["clean/events"] == set()
    for table in ("clean/leads", "clean/enrolments"):
        assert "email" in shuffled[table] and "email_hash" not in shuffled[table]
    files = (tmp_path / "warehouse" / "clean").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_erasure_shuffles_only_above_broadcast_threshold(
    warehouse, inputs, shuffled, monkeypatch, broadcast_bytes
):
    remaining_counts = {"leads": 1, "enrolments": 1, "events": 2, "purchases": 2}
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    report_df = erasure.erase(
        warehouse,
        inputs.erasure_requests(),
        date(2025, 3, 31),
        retry_delay=timedelta(0),
    )
    assert_rows(
        report_df.drop("data_date"),
        [(table, 1, count) for table, count in remaining_counts.items()],
    )
    assert_rows(
        warehouse.events.read().select("transaction_id", "user_pseudo_id"),
        [("1", None), ("2", "bia")],
    )
    assert_rows(warehouse.leads.read().select("email_raw"), [("bia@mail.example",)])
    assert {bool(shuffled[f"clean/{table}"]) for table in remaining_counts} == {
        broadcast_bytes == 0
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = sieve.build_bloom_filter(spark.range(0, 100_000, 10), "id")
    matched_df = sieve.with_bloom_match(
        spark.range(100_000), [F.col("id"), F.col("id") - 1], bloom_filter, "passed"
    ).filter("passed")
    assert matched_df.filter("id % 10 < 2").count() == 20_000
    assert matched_df.count() < 20_200


def test_deduplication_parallelism_scales_with_export_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(variants, "EVENTS_PER_TASK", 50, raising=False)
    events = [event("scroll", TIME, f"v{n}") for n in range(1000)]
    deduplicated_df = variants.deduplicate_events(
        create_inputs(spark, tmp_path, ga_events=events * 2).export()
    )
    partition_counts = (
        deduplicated_df.groupBy(F.spark_partition_id(), "copies").count().collect()
    )
    assert {row.copies for row in partition_counts} == {2} and sum(
        row["count"] for row in partition_counts
    ) == 1000
    assert max(row["count"] for row in partition_counts) <= 50


def measure_max_task_write_share(spark, tmp_path, query_name: str) -> float:
    """Return the largest fraction of a single-file export's rows written by one task, targeting 1 KB partitions."""
    events = [event("scroll", f"2025-03-{1 + n % 30:02}", f"v{n}") for n in range(3000)]
    inputs = create_inputs(spark, tmp_path / "input", ga_events=events)
    rows_per_task = Counter()
    session = spark.newSession()
    for config_key in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_key}", "1k")
    get_all_queries()[query_name](session, inputs.folder, str(tmp_path / "table"))
    for file in (tmp_path / "table").rglob("part-*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert rows_per_task.total() == len(events)
    return max(rows_per_task.values()) / len(events)


def test_streaming_load_distributes_large_file_across_write_tasks(spark, tmp_path):
    assert measure_max_task_write_share(spark, tmp_path, "stream_ga_events_load") < 0.5


def test_intraday_merge_distributes_large_file_across_write_tasks(spark, tmp_path):
    assert measure_max_task_write_share(spark, tmp_path, "ga_intraday_merge") < 0.5

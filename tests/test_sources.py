from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse import schemas
from funnelhouse.operators.reload import replace_period
from funnelhouse.periods import Period
from funnelhouse.session import materialise
from funnelhouse.sources import snapshots
from funnelhouse.sources.deliveries import (
    SchemaMismatch,
    find_incomplete_files,
    read_validated,
)
from funnelhouse.sources.tables import PartitionedTable, read_table, write_table
from funnelhouse.sources.upserts import UpsertTable
from funnelhouse.sources.web_export import read_export, stream_export
from funnelhouse.streaming.events import EventsLoad
from tests.compare import assert_rows, sorted_rows
from tests.rows import event, lead, write_parquet_file

DAYS = list(Period(date(2025, 3, 1), date(2025, 3, 5)))


def failing(df):
    return df.filter(F.raise_error("a failure made up for the test").isNull())


def extract(spark, tmp_path, rows, **options) -> int:
    source_path = tmp_path / f"source-{len(rows)}.parquet"
    write_parquet_file(source_path, "crm_leads", rows)
    connection = snapshots.ParquetConnection({"touches": str(source_path)})
    return snapshots.extract_snapshot(
        spark,
        connection,
        "SELECT * FROM touches;",
        str(tmp_path / "landing"),
        **options,
    )


def test_snapshot_is_written_unchanged_in_snappy_chunks(spark, tmp_path):
    rows = [lead("2025-03-01", "", None, " É\t")] * 4 + [lead(None)]
    assert extract(spark, tmp_path, rows, chunk_rows=2) == 5
    footers = [
        pq.read_metadata(file) for file in (tmp_path / "landing").rglob("*.parquet")
    ]
    assert sorted(footer.num_rows for footer in footers) == [1, 2, 2]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }
    assert_rows(
        read_table(spark, str(tmp_path / "landing")),
        sorted_rows(pq.read_table(tmp_path / "source-5.parquet")),
    )


def test_empty_source_overwrites_snapshot_and_preserves_schema(spark, tmp_path):
    extract(spark, tmp_path, [lead("2025-03-01")])
    assert extract(spark, tmp_path, []) == 0
    assert read_table(spark, str(tmp_path / "landing")).columns == [
        "nome",
        "email",
        "celular",
        "dt_lead",
    ]


@pytest.mark.parametrize(
    "extent, connections",
    [((1, 9, 250), "3"), ((1, 9, 10**9), "16"), ((None, None, 0), None)],
)
def test_jdbc_reads_are_chunked_and_range_partitioned(extent, connections):
    session = MagicMock()
    session.read.load.return_value.first.return_value = extent
    # The URL and password are dummy test values.
    database = snapshots.JdbcConnection(
        "jdbc:postgresql://crm.example/crm", {"password": "made-up"}, "id"
    )
    database.fetch(session, "SELECT * FROM touches", chunk_rows=100)
    options = session.read.load.call_args.kwargs
    assert (
        options["dbtable"] == "(SELECT * FROM touches) extracted"
        and options["fetchsize"] == "100"
    )
    assert options.get("numPartitions") == connections
    assert options["password"] == "made-up" and "made-up" not in repr(database)


@pytest.mark.parametrize(
    "columns, chosen",
    [("name string, Id long, seen date, n int", "seen"), ("name string", None)],
)
def test_jdbc_infers_partition_column_or_warns(spark, caplog, columns, chosen):
    session = MagicMock()
    session.read.load.return_value.schema = StructType.fromDDL(columns)
    session.read.load.return_value.first.return_value = (DAYS[0], DAYS[4], 250)
    snapshots.JdbcConnection("jdbc:postgresql://crm.example/crm").fetch(
        session, "SELECT * FROM touches", 100
    )
    assert session.read.load.call_args.kwargs.get("partitionColumn") == chosen
    assert ("single connection" in caplog.text) == (chosen is None)


@pytest.mark.parametrize(
    "columns",
    [["nome", "email", "celular"], ["nome", "email", "celular", "'soon' AS dt_lead"]],
)
def test_snapshot_schema_mismatch_leaves_raw_table_unchanged(spark, tmp_path, columns):
    valid_path, invalid_path, raw_path = (
        str(tmp_path / name) for name in ("good", "bad", "raw")
    )
    write_parquet_file(
        tmp_path / "source", "crm_leads", [lead("2025-03-01", "a@mail.example")]
    )
    source_df = spark.read.parquet(str(tmp_path / "source"))
    source_df.selectExpr("1 AS extra", *reversed(source_df.columns)).write.parquet(
        valid_path
    )
    source_df.selectExpr(*columns).write.parquet(invalid_path)

    snapshots.load_raw_table(spark, valid_path, raw_path, schemas.RAW_LEADS)
    with pytest.raises(SchemaMismatch, match="dt_lead"):
        snapshots.load_raw_table(spark, invalid_path, raw_path, schemas.RAW_LEADS)
    assert_rows(
        snapshots.read_raw_table(spark, raw_path, schemas.RAW_LEADS),
        sorted_rows(source_df),
    )


def test_corrupt_snapshot_preserves_raw_table_and_empty_snapshot_truncates_it(
    spark, tmp_path
):
    def load_snapshot(landing_dir: str):
        return snapshots.load_raw_table(
            spark, str(tmp_path / landing_dir), str(tmp_path / "raw"), schemas.RAW_LEADS
        )

    write_parquet_file(
        tmp_path / "landing" / "a.parquet", "crm_leads", [lead("2025-03-01")]
    )
    original_rows = sorted_rows(load_snapshot("landing"))
    (tmp_path / "landing" / "b.parquet").write_text("damage made up for the test")
    with pytest.raises(Exception, match="b.parquet"):
        load_snapshot("landing")
    assert_rows(
        snapshots.read_raw_table(spark, str(tmp_path / "raw"), schemas.RAW_LEADS),
        original_rows,
    )

    write_parquet_file(tmp_path / "empty" / "a.parquet", "crm_leads", [])
    assert load_snapshot("empty").isEmpty()


@pytest.mark.parametrize(
    "layout",
    ["events_{}/part.parquet", "table_suffix={}/part.parquet", "events_{}.parquet"],
)
def test_named_shards_are_pruned_and_streamed(spark, tmp_path, layout):
    export_dir = tmp_path / "export"
    for shard in ("20250228", "20250301", "20250303", "intraday_20250304"):
        file = export_dir / layout.format(shard)
        write_parquet_file(file, "ga_events", [event("scroll", "2025-03-01")])
        pq.write_table(pq.ParquetFile(file).read().drop_columns("table_suffix"), file)

    assert read_export(spark, str(export_dir)).count() == 4
    assert (
        EventsLoad(spark, str(tmp_path / "job"))
        .catch_up(stream_export(spark, str(export_dir)))
        .count()
        == 3
    )
    assert read_export(spark, str(export_dir), Period(DAYS[3], DAYS[4])).isEmpty()

    (export_dir / layout.format("20250228")).write_text(
        "made up for the test: not to be opened"
    )
    pruned_df = read_export(spark, str(export_dir), Period(DAYS[0], DAYS[4]))
    assert_rows(
        pruned_df.select("table_suffix", "event_name"),
        [("20250301", "scroll"), ("20250303", "scroll")],
    )


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = PartitionedTable(
        spark, str(tmp_path / "table"), "day date, value string", "day"
    )
    seeded_table.overwrite(
        spark.createDataFrame(
            [(day, "old") for day in (*DAYS[:3], DAYS[4], None)], seeded_table.schema
        )
    )
    return seeded_table


def test_replace_overwrites_or_clears_only_partitions_in_window(spark, table):
    window = Period(DAYS[1], DAYS[3])
    updates_df = spark.createDataFrame(
        [("new", DAYS[n]) for n in (0, 1, 3)], "value string, day date"
    )
    expected = [
        (DAYS[0], "old"),
        (DAYS[1], "new"),
        (DAYS[3], "new"),
        (DAYS[4], "old"),
        (None, "old"),
    ]
    assert_rows(replace_period(table.read(), updates_df, "day", window), expected)

    original_files = table.read([DAYS[0]]).inputFiles()
    for _ in range(2):
        table.replace(updates_df, window)
        assert_rows(table.read(), expected)
    assert table.read([DAYS[0]]).inputFiles() == original_files


def test_failed_replace_leaves_table_unchanged(spark, table):
    original_rows = sorted_rows(table.read())
    with pytest.raises(PySparkException):
        table.replace(
            failing(spark.createDataFrame([(DAYS[1], "new")], table.schema)), DAYS
        )
    assert_rows(table.read(), original_rows)


def test_task_retries_do_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        assert TaskContext.get().attemptNumber() > 0, "a failure made up for the test"

    df = spark.range(50_000).select(
        F.lit(DAYS[1]).alias("day"), F.col("id").cast("string").alias("value")
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    table.replace(flaky_df, DAYS[1:2])
    assert (
        table.read(DAYS[1:2]).count() == materialise(flaky_df, "test").count() == 50_000
    )


def test_failed_write_is_not_visible_and_table_supports_self_overwrite(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        write_table(spark.range(5).union(failing(spark.range(5))), str(tmp_path))
    rewritten_df = write_table(
        read_table(spark, str(tmp_path)).union(spark.range(7, 8)), str(tmp_path)
    )
    assert_rows(rewritten_df, [(0,), (1,), (7,)])


def test_overwrite_removes_all_existing_partitions(spark, table):
    table.overwrite(
        spark.createDataFrame([(DAYS[1], "new"), (DAYS[3], "new")], table.schema)
    )
    assert_rows(table.read(), [(DAYS[1], "new"), (DAYS[3], "new")])


def test_upserts_and_deletes_match_in_memory_reference(spark, tmp_path):
    schema = "day date, key string, value long"
    upsert_table = UpsertTable(
        spark, str(tmp_path), schema, ["day", "key"], partition_column="day"
    )
    rng, expected_state = Random(5), {}
    keys = [(day, key) for day in DAYS[:2] for key in (None, "a", "b")]

    def create_df(entries):
        return spark.createDataFrame(
            [(*key, value) for key, value in entries.items()], upsert_table.schema
        )

    for version in range(1, 8):
        updates = {key: rng.choice([None, version]) for key in rng.sample(keys, 2)}
        deletes = dict.fromkeys(rng.sample(keys, 2))
        expected_state = {
            key: value for key, value in expected_state.items() if key not in deletes
        } | updates
        upsert_table.upsert(version, create_df(updates), replacing=create_df(deletes))
        assert_rows(
            upsert_table.read(),
            [(*key, value) for key, value in expected_state.items()],
        )

    first_day_rows = [
        (*key, value) for key, value in expected_state.items() if key[0] == DAYS[0]
    ]
    assert_rows(upsert_table.read(partitions=DAYS[:1]), first_day_rows)
    assert {
        Path(file).parents[1].name for file in upsert_table.read().inputFiles()
    } == {"4", "6", "7"}
    assert [Path(folder).name for folder in upsert_table.live_folders()] == [
        "4",
        "6",
        "7",
    ]


def test_upsert_is_idempotent_for_replayed_or_retried_batches(spark, tmp_path):
    totals_table = UpsertTable(
        spark, str(tmp_path), "key string, n long", ["key"], {"n": F.sum("n")}
    )
    batch_df = spark.createDataFrame([("a", 1), ("a", 2)], totals_table.schema)
    for version in (1, 2, 2):
        totals_table.upsert(version, batch_df)
    with pytest.raises(PySparkException):
        totals_table.upsert(3, failing(batch_df))
    assert_rows(totals_table.read(), [("a", 6)])
    totals_table.upsert(3, batch_df)
    assert_rows(totals_table.read(), [("a", 9)])
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        totals_table.upsert(1, batch_df)


@pytest.mark.parametrize("dropped", ["name", "number", "cost", "day", "time"])
def test_missing_column_in_one_file_fails_schema_validation(spark, tmp_path, dropped):
    # The number deliberately equals the sentinel value used to detect a missing column.
    df = spark.sql(
        f"SELECT 'a' name, {2**63 - 1} number, 1D cost, current_date() day, timestamp(NULL) time"
    )
    folder = tmp_path / "a delivery"
    arrow_table = df.toArrow()
    folder.mkdir()
    for name in "abd":
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    schema = df.schema.toNullable().toDDL()
    assert read_validated(spark, str(folder), schema).count() == 3
    pq.write_table(arrow_table.drop_columns(dropped), folder / "c.parquet")
    with pytest.raises(SchemaMismatch, match=f"c.parquet: {dropped} is missing"):
        read_validated(spark, str(folder), schema)


def test_read_export_validates_every_file_in_shard(spark, tmp_path, messy_folder):
    shard_dir = tmp_path / "events_20250331"
    shard_dir.mkdir()
    arrow_table = pq.read_table(f"{messy_folder}/ga_events.parquet").drop_columns(
        "table_suffix"
    )
    pq.write_table(arrow_table, shard_dir / "a.parquet")
    pq.write_table(
        arrow_table.rename_columns({"event_date": "day"}), shard_dir / "b.parquet"
    )
    with pytest.raises(SchemaMismatch, match="event_date is missing"):
        read_export(spark, str(tmp_path))


def test_complete_file_is_validated_from_footer_only(spark, tmp_path):
    df = spark.sql(
        "SELECT 'a' name, 1L number, 1D cost, current_date() day, now() time"
    )
    file = tmp_path / "a"
    pq.write_table(df.toArrow(), file)
    # Corrupt the first page so that reading any row would fail.
    file.write_bytes(b"PAR1" + b"\xff" * 20 + file.read_bytes()[24:])
    assert list(find_incomplete_files(spark, df.schema, str(file))) == []
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.parquet(str(file)).collect()

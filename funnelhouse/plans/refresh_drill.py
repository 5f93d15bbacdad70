"""Fault-injection drill showing that the extract and backfills preserve the last good data after a bad delivery."""

import copy
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.events import VISITOR_ID
from funnelhouse.inputs import ENROLMENTS, EXPORT, LEADS, Inputs
from funnelhouse.plans import loads
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.session import in_parallel, materialise, scratch_folder
from funnelhouse.sources.deliveries import SchemaMismatch
from funnelhouse.sources.snapshots import ParquetConnection, extract_snapshot
from funnelhouse.sources.tables import COMPRESSION_OPTIONS, PartitionedTable, read_table
from funnelhouse.sources.web_export import SHARD

OUTAGE_MESSAGE = "refresh drill: the last writing task fails"

_LANDING = "landing"


def _with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition to ``df`` whose task starts after the others and fails."""
    failing_df = df.sparkSession.range(1, numPartitions=1).filter(
        F.isnull(F.raise_error(OUTAGE_MESSAGE))
    )
    return df.unionByName(failing_df.drop("id"), allowMissingColumns=True)


class _InterruptedConnection(ParquetConnection):
    def fetch(self, spark: SparkSession, query: str, chunk_rows: int) -> DataFrame:
        return _with_failing_task(super().fetch(spark, query, chunk_rows))


class _InterruptedTable(PartitionedTable):
    def _in_writing_tasks(self, df: DataFrame) -> DataFrame:
        return _with_failing_task(super()._in_writing_tasks(df))


def interrupted(warehouse: Warehouse) -> Warehouse:
    """Return a shallow copy of the warehouse in which every write to a clean table fails midway."""
    failing_warehouse = copy.copy(warehouse)
    for name, table in warehouse.clean_tables().items():
        setattr(
            failing_warehouse,
            name,
            _InterruptedTable(*(getattr(table, field.name) for field in fields(table))),
        )
    return failing_warehouse


def _land_snapshot(
    warehouse: Warehouse,
    day: Inputs,
    connection: type[ParquetConnection] = ParquetConnection,
) -> None:
    source = connection({ENROLMENTS: day.path(ENROLMENTS)})
    query = f"SELECT * FROM {ENROLMENTS}"
    extract_snapshot(day.spark, source, query, warehouse.landing_path(ENROLMENTS))


def _backfill_enrolments(warehouse: Warehouse, day: Inputs) -> None:
    loads.backfill_enrolments(warehouse, day.raw_enrolments())


def _backfill_leads(warehouse: Warehouse, day: Inputs) -> None:
    loads.backfill_leads(warehouse, day.raw_leads())


def _backfill_events(warehouse: Warehouse, day: Inputs) -> None:
    loads.backfill_events(warehouse, day.path(EXPORT))


@dataclass(frozen=True)
class _RefreshTarget:
    name: str
    source: str
    refresh: Callable[[Warehouse, Inputs], None]
    id_column: str
    renamed_field: str | None = None
    absent_field: str | None = None


_REFRESH_TARGETS = (
    _RefreshTarget(_LANDING, ENROLMENTS, _land_snapshot, "businesskey"),
    _RefreshTarget(
        "enrolments",
        ENROLMENTS,
        _backfill_enrolments,
        "business_key",
        "datainscricao",
        "email",
    ),
    _RefreshTarget("leads", LEADS, _backfill_leads, "lead_sk", "dt_lead", "email"),
    _RefreshTarget(
        "events", EXPORT, _backfill_events, VISITOR_ID, SHARD, "traffic_source.medium"
    ),
)


def simulate_bad_deliveries(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Seed a test ``warehouse`` from yesterday's inputs, then refresh it from invalid and valid variants of today's.

    Return one row per target and delivery, with the outcome and the target's resulting row and distinct ID counts.
    """
    reports = in_parallel(
        inputs.spark,
        *(
            partial(list, _run_refresh_scenarios(target, warehouse, inputs))
            for target in _REFRESH_TARGETS
        ),
    )
    return reduce(
        DataFrame.unionByName, (result_df for report in reports for result_df in report)
    )


def _run_refresh_scenarios(
    target: _RefreshTarget, warehouse: Warehouse, inputs: Inputs
) -> Iterator[DataFrame]:
    spark = inputs.spark
    is_landing = target.name == _LANDING

    def run_scenario(scenario: str, job: Callable[[], None]) -> DataFrame:
        outcome, missing_fields = "published", None
        try:
            job()
        except SchemaMismatch as error:
            outcome, missing_fields = "refused", ", ".join(error.missing)
        except (Py4JJavaError, PySparkException) as error:
            if OUTAGE_MESSAGE not in str(error):
                raise
            outcome = "failed"
        table = warehouse.clean_tables().get(target.name)
        target_df = (
            read_table(spark, warehouse.landing_path(ENROLMENTS))
            if is_landing
            else table.read()
        )
        labels = {
            "target": target.name,
            "delivery": scenario,
            "outcome": outcome,
            "missing_field": missing_fields,
        }
        label_cols = [
            F.lit(value).cast("string").alias(name) for name, value in labels.items()
        ]
        count_cols = F.count("*").alias("row_count"), F.count_distinct(
            target.id_column
        ).alias("distinct_ids")
        return materialise(target_df.agg(*label_cols, *count_cols), "drill-report")

    def stage_and_refresh(df: DataFrame) -> None:
        staged_inputs = Inputs(spark, scratch_folder(spark, "delivery"))
        df.write.options(**COMPRESSION_OPTIONS).parquet(
            staged_inputs.path(target.source)
        )
        target.refresh(warehouse, staged_inputs)

    target.refresh(warehouse, inputs.previous)
    source_df = spark.read.parquet(inputs.path(target.source))
    if is_landing:
        yield run_scenario(
            "interrupted",
            partial(_land_snapshot, warehouse, inputs, _InterruptedConnection),
        )
    else:
        column, _, nested_field = target.absent_field.partition(".")
        incomplete_df = (
            source_df.withColumn(column, F.col(column).dropFields(nested_field))
            if nested_field
            else source_df.drop(column)
        )
        yield run_scenario(
            "renamed",
            partial(
                stage_and_refresh,
                source_df.withColumnRenamed(target.renamed_field, "renamed"),
            ),
        )
        yield run_scenario("incomplete", partial(stage_and_refresh, incomplete_df))
        yield run_scenario(
            "interrupted", partial(target.refresh, interrupted(warehouse), inputs)
        )
    yield run_scenario(
        "reordered",
        partial(stage_and_refresh, source_df.select(source_df.columns[::-1])),
    )

"""Extract full CRM snapshots to a landing directory and load them into raw tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

from funnelhouse.sources.deliveries import read_validated
from funnelhouse.sources.tables import latest_snapshot, write_table

log = logging.getLogger(__name__)

CHUNK_ROWS = 100_000

_SPLITTABLE_TYPES = (IntegralType, DateType, TimestampType)


class Connection(Protocol):
    """A relational source that can execute a SQL query."""

    def fetch(self, spark: SparkSession, query: str, chunk_rows: int) -> DataFrame: ...


@dataclass(frozen=True)
class JdbcConnection:
    """A JDBC database source. The driver JAR must be on Spark's classpath.

    Reads are range-partitioned on ``split_column`` (by default, the query's first integer, date or timestamp column)
    across up to ``max_connections`` concurrent connections, each fetching rows in chunks through a cursor.
    The connections do not share a transaction, so read from a replica, run off-peak, or use a single connection.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    max_connections: int = 16

    def fetch(self, spark: SparkSession, query: str, chunk_rows: int) -> DataFrame:
        return self._read(
            spark,
            query,
            fetchsize=str(chunk_rows),
            **self._ranges(spark, query, chunk_rows),
        )

    def _read(self, spark: SparkSession, query: str, **options: str) -> DataFrame:
        jdbc_options = {
            **self.properties,
            "url": self.url,
            "dbtable": f"({query}) extracted",
            **options,
        }
        return spark.read.load(format="jdbc", **jdbc_options)

    def _splittable_column(self, spark: SparkSession, query: str) -> str | None:
        """Find a partition column. Only plain lowercase identifiers qualify, since quoting rules vary by database."""
        fields = self._read(spark, query).schema
        candidates = (
            column.name
            for column in fields
            if isinstance(column.dataType, _SPLITTABLE_TYPES)
        )
        return next(
            (name for name in candidates if name.isidentifier() and name.islower()),
            None,
        )

    def _ranges(
        self, spark: SparkSession, query: str, chunk_rows: int
    ) -> dict[str, str]:
        if self.max_connections == 1:
            return {}
        column = self.split_column or self._splittable_column(spark, query)
        if column is None:
            log.warning(
                "the query has no column to split by, so all of it is read over a single connection"
            )
            return {}
        bounds_query = f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT(*) AS n FROM ({query}) measured"
        lower_bound, upper_bound, row_count = self._read(spark, bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(
                min(math.ceil(row_count / chunk_rows), self.max_connections)
            ),
        }


@dataclass(frozen=True)
class ParquetConnection:
    """A source backed by Parquet dumps, keyed by table name. Spark batches the reads, so ``chunk_rows`` is unused."""

    tables: Mapping[str, str]

    def fetch(self, spark: SparkSession, query: str, chunk_rows: int) -> DataFrame:
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM parquet.`{path}`)"
            for name, path in self.tables.items()
        )
        return spark.sql(f"WITH {ctes} SELECT * FROM ({query})")


def extract_snapshot(
    spark: SparkSession,
    connection: Connection,
    query: str,
    landing_path: str,
    chunk_rows: int = CHUNK_ROWS,
) -> int:
    """Replace the snapshot at ``landing_path`` with the result of ``query``, and return its row count.

    Executors write Snappy-compressed Parquet with at most ``chunk_rows`` rows per file. The previous snapshot is kept
    until the new one is complete. An empty result produces an empty snapshot with the schema preserved.
    """
    df = connection.fetch(spark, query.strip().removesuffix(";"), chunk_rows)
    row_count = write_table(
        df, landing_path, maxRecordsPerFile=chunk_rows, compression="snappy"
    ).count()
    log.info("extracted %d rows to %s", row_count, landing_path)
    return row_count


def read_raw_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(latest_snapshot(path))


def load_raw_table(
    spark: SparkSession, landing_path: str, raw_path: str, schema: str
) -> DataFrame:
    """Replace the raw table with the landed snapshot, and return the table.

    A snapshot that does not match ``schema`` is rejected before anything is written. The existing table is also
    preserved if the load fails later, for example on a corrupt file.
    """
    return write_table(read_validated(spark, landing_path, schema), raw_path)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return row, null and distinct counts for each column in a single scan, even if the table is empty."""
    # Use epoch microseconds, since distinct timestamps can format to the same string when daylight saving time ends.
    columns = {
        name: F.unix_micros(name) if dtype == "timestamp" else F.col(name)
        for name, dtype in df.dtypes
    }
    # Add a zero-weight row of nulls so that every column is reported even for an empty table.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("rows")
    )
    return (
        df.withColumns(
            {name: column.cast("string") for name, column in columns.items()}
            | {"rows": F.lit(1)}
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .unpivot("rows", df.columns, "column_name", "value")
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("rows"))).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
    )

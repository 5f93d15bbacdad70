"""Readers for the web analytics export, which consists of daily shards of nested events.

A shard is named ``YYYYMMDD`` once it is final and ``intraday_YYYYMMDD`` until then.
"""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse import schemas
from funnelhouse.functions.text import is_eight_digits
from funnelhouse.periods import Period
from funnelhouse.session import in_parallel
from funnelhouse.sources.arrivals import read_file_stream
from funnelhouse.sources.deliveries import (
    find_incomplete_files,
    read_validated,
    require_fields,
)
from funnelhouse.sources.storage import Folder

SHARD = "table_suffix"
SHARD_PREFIX = "events_"
INTRADAY_PREFIX = "intraday_"

_SHARD_ENTRY_PATTERN = (
    rf"(?:{SHARD_PREFIX}|{SHARD}=)((?:[a-z]+_)?[0-9]{{8}})(?:\.parquet)?"
)


def shard_names(period: Period) -> list[str]:
    return [f"{day:%Y%m%d}" for day in period]


def is_final() -> Column:
    return is_eight_digits(F.col(SHARD))


def is_intraday() -> Column:
    return F.col(SHARD).startswith(INTRADAY_PREFIX) & is_eight_digits(shard_day())


def shard_day() -> Column:
    """Return the shard name without its intraday prefix."""
    return F.regexp_replace(SHARD, f"^{INTRADAY_PREFIX}", "")


def read_export(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Read all shards under ``path``, or only the final shards of ``period``. Missing shards are ignored.

    A shard may be a directory or file named ``events_<name>``, with or without ``.parquet``, a directory named
    ``table_suffix=<name>``, or rows with a ``table_suffix`` column. In every layout, unselected shards are pruned
    from the scan. Raises `SchemaMismatch` for any other layout, or if a selected shard lacks an expected field.
    """
    entries = _list_shard_entries(spark, path)
    if not entries:
        export_df = read_validated(spark, path, schemas.WEB_EXPORT)
        return (
            export_df
            if period is None
            else export_df.filter(F.col(SHARD).isin(shard_names(period)))
        )

    shard_paths = [
        f"{path}/{entry}"
        for entry, name in entries.items()
        if period is None or name in shard_names(period)
    ]
    expected_schema = StructType(
        [
            field
            for field in StructType.fromDDL(schemas.WEB_EXPORT)
            if field.name != SHARD
        ]
    )

    def validate_schema(shard_path: str) -> None:
        if spark.read.schema(expected_schema).parquet(shard_path).inputFiles():
            require_fields(
                spark.read.parquet(shard_path).schema, expected_schema, shard_path
            )

    in_parallel(
        spark, *(partial(validate_schema, shard_path) for shard_path in shard_paths)
    )
    export_df = spark.read.schema(schemas.WEB_EXPORT).parquet(*shard_paths)
    if export_df.inputFiles():
        for file_path in find_incomplete_files(spark, expected_schema, *shard_paths):
            validate_schema(file_path)
    return export_df.withColumn(SHARD, _shard_name_from_path())


def stream_export(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the shards under ``path`` as they arrive. At least one must already exist to detect the layout.

    Existing shards are validated as in `read_export`, so the stream does not start if the schema has drifted.
    """
    read_export(spark, path)
    if any(
        entry.startswith(SHARD_PREFIX) for entry in _list_shard_entries(spark, path)
    ):
        export_df = read_file_stream(
            spark, f"{path}/{SHARD_PREFIX}*", schemas.WEB_EXPORT, files_per_batch
        )
        return export_df.withColumn(SHARD, _shard_name_from_path())
    return read_file_stream(spark, path, schemas.WEB_EXPORT, files_per_batch)


def _list_shard_entries(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each shard file or directory under ``path`` to its shard name."""
    folder = Folder(spark, path)
    matches = (
        re.fullmatch(_SHARD_ENTRY_PATTERN, entry)
        for entry in ([] if folder.is_file() else sorted(folder.names()))
    )
    return {match[0]: match[1] for match in matches if match}


def _shard_name_from_path() -> Column:
    return F.regexp_extract(
        "_metadata.file_path", f"/{_SHARD_ENTRY_PATTERN}(?:/[^/]+)?$", 1
    )

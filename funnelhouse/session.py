"""Spark session configuration, DataFrame materialisation and caching, and concurrent execution of Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_PARALLEL_ACTIONS = 16

# These settings only improve performance and output readability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("funnelhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


_defaults_in_use: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding user-configured values.

    Each applied key is reference-counted and unset when the last context using it exits.
    """
    with _defaults_lock:
        managed_keys = [
            key
            for key in settings
            if _defaults_in_use[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _defaults_in_use[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _defaults_in_use[spark, key] -= 1
                if not _defaults_in_use[spark, key]:
                    del _defaults_in_use[spark, key]
                    spark.conf.unset(key)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory (``spark.checkpoint.dir``) shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates the lineage, and the result survives executor loss.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_measured(
    rows: DataFrame, prefix: str, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialise ``rows`` and return the DataFrame and the value of ``agg_expr`` observed during the write."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(observation, agg_expr.alias("value")), prefix
    )
    return materialised_df, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Wait for all actions to finish. If any fail, raise the first exception with a note for each additional failure.
    """
    with ThreadPoolExecutor(_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    exceptions = [future.exception() for future in futures if future.exception()]
    for exc in exceptions[1:]:
        exceptions[0].add_note(f"Also failed: {type(exc).__name__}: {exc}")
    return [future.result() for future in futures]

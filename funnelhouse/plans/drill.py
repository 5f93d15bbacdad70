"""Recovery drill that injects a mid-write failure into the daily run and then restarts it."""

import copy
from contextlib import suppress
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import DataFrame

from funnelhouse.plans.daily import Sources, run_daily
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.sources.tables import PartitionedTable, Partitions


class SimulatedOutage(RuntimeError):
    """Failure injected by the recovery drill."""


class _FailingTable(PartitionedTable):
    """A table that simulates a storage outage after replacing half of the requested partitions."""

    def replace(self, df: DataFrame, partitions: Partitions) -> None:
        partition_values = list(partitions)
        super().replace(df, partition_values[: len(partition_values) // 2])
        raise SimulatedOutage(f"recovery drill: stopped midway through {self.path}")


def fail_during_events_load(
    warehouse: Warehouse, sources: Sources, run_date: date
) -> None:
    """Execute a daily run whose events load and its retry both fail midway, leaving some partitions stale."""
    events = warehouse.events
    failing_warehouse = copy.copy(warehouse)
    failing_warehouse.events = _FailingTable(
        *(getattr(events, field.name) for field in fields(events))
    )
    with suppress(SimulatedOutage):
        run_daily(failing_warehouse, sources, run_date, retry_delay=timedelta(0))
        raise RuntimeError("the drill's outage did not stop the run")


def simulate_restart(warehouse: Warehouse, sources: Sources, run_date: date) -> None:
    """Interrupt a run and resume it. The resulting tables should match those of an uninterrupted run."""
    fail_during_events_load(warehouse, sources, run_date)
    run_daily(warehouse, sources, run_date, resume=True)

"""Overwrite a date range of a table, expressed as a pure function."""

from pyspark.sql import DataFrame

from funnelhouse.periods import Period


def replace_period(
    existing: DataFrame, incoming: DataFrame, date_col: str, period: Period
) -> DataFrame:
    """Return the ``incoming`` rows within ``period``, plus the ``existing`` rows outside it or with a null date."""
    in_period = period.contains(date_col)
    return existing.filter(~in_period.eqNullSafe(True)).unionByName(
        incoming.filter(in_period)
    )

"""Aggregate expressions that select the earliest or latest row per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nulls_last(*columns: str) -> list[Column]:
    return [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]


def earliest(
    time_column: str, *value_columns: str, among: Column | None = None
) -> Column:
    """Aggregate a group to its earliest row, as a struct of ``time_column`` and ``value_columns``.

    If ``among`` is given, only rows matching that condition are considered. Ties are broken by ``value_columns``
    in the order given, ascending with nulls last. Unlike a ranking window, this is partially aggregated before
    the shuffle, so even a skewed group sends its reducer only one row per map task.
    """
    row = F.struct(time_column, *_nulls_last(*value_columns))
    return F.min(row if among is None else F.when(among, row))


def latest(time_column: str, *value_columns: str) -> Column:
    """Aggregate a group to its latest row. As in `earliest`, ties are broken by ``value_columns`` ascending."""
    return F.min(
        F.struct(
            (-F.unix_micros(time_column)).alias("age"),
            time_column,
            *_nulls_last(*value_columns),
        )
    )

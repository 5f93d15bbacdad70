"""Joins for skewed data, where a few hot keys account for most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target rows per salt bucket. A key is split into at most MAX_PARTS buckets.
ROWS_PER_PART = 50_000
MAX_PARTS = 4096

# Bounds the broadcast size. Any key beyond this limit has under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000

MAX_BROADCAST_BYTES = 16 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, using its measured size rather than an estimate."""
    cell_sizes = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + 8
        for name in df.columns
    ]
    (size_bytes,) = df.agg(F.sum(sum(cell_sizes))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def adaptive_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` on null-safe keys to a ``lookup`` with few rows per key, letting AQE choose the strategy.

    Adaptive query execution broadcasts a lookup that is small at runtime, and otherwise splits skewed partitions.
    Splitting requires each side to have its own exchange, which the null-safe keys guarantee even if
    the lookup was just aggregated on the join keys. Unlike `lookup_join`, this scans ``rows`` only once.
    """
    return _null_safe_join(rows, lookup, on, how).drop(*map(_lookup_alias, on))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast: bool = False,
) -> DataFrame:
    """Join ``rows`` on null-safe keys to a ``lookup`` of any size with one row per key.

    Hot keys in ``rows`` are counted and salted, and only their lookup rows are replicated. This costs
    an extra scan of ``rows``, but distributes a hot key even if a single task produced all of its rows.

    The salt is a hash of the row, so partitioning is deterministic across task retries. Exact duplicates
    share a salt, so aggregate them first. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass
    the result of `fits_broadcast` as ``broadcast`` to avoid shuffling ``rows`` when the lookup is small enough.
    """
    if broadcast:
        return _null_safe_join(rows, F.broadcast(lookup), on, how).drop(
            *map(_lookup_alias, on)
        )
    return _salted_join(rows, lookup, on, how).drop(*map(_lookup_alias, on))


def group_join(
    lookup: DataFrame, rows: DataFrame, on: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each ``lookup`` row with ``aggregates`` over its matching ``rows``, salted as in `lookup_join`.

    The aggregates may reference columns from both sides. A salt bucket with no matching rows produces a row of
    nulls, so count a column of ``rows`` rather than ``*``.
    """
    joined = (
        _salted_join(rows, lookup, on, "right")
        .drop(*on)
        .withColumnsRenamed({_lookup_alias(name): name for name in on})
    )
    return joined.groupBy(*lookup.columns).agg(*aggregates)


def _lookup_alias(name: str) -> str:
    return f"_lookup_{name}"


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [
        F.col(name).eqNullSafe(F.col(_lookup_alias(name))) for name in on
    ]
    return rows.join(
        lookup.withColumnsRenamed({name: _lookup_alias(name) for name in on}),
        join_conditions,
        how,
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*on)
    salts_needed = F.least(F.ceil(F.col("count") / ROWS_PER_PART), F.lit(MAX_PARTS))
    hot_keys = F.broadcast(
        rows.groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(F.col("count") > ROWS_PER_PART)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", salts_needed.alias("_parts"))
    )
    is_hot = key_hash == F.col("_hot_key")
    num_salts = F.coalesce("_parts", F.lit(1))

    row_salt = F.pmod(F.xxhash64(*rows.columns), num_salts).alias("_salt")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    salted = rows.join(hot_keys, is_hot, "left").select(*rows.columns, row_salt)
    replicated = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, all_salts
    )
    # Force a sort-merge join: size estimates ignore exploded rows, so the planner could wrongly choose a broadcast.
    return _null_safe_join(salted, replicated.hint("merge"), [*on, "_salt"], how).drop(
        "_salt", _lookup_alias("_salt")
    )

"""Pre-filter rows, without a shuffle, against a set that is too large to broadcast.

Each member sets one bit in a fixed-size bitmap (a Bloom filter with one hash function). A value whose bit is unset
is definitely absent. Other values need an exact lookup: the false positive rate is about 3% per million members.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in the bitmap table, each holding one 64-bit word.
BITMAP_WORDS = 2**19


def _word(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BITMAP_WORDS))


def _bit_mask(hashed: Column) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(hashed, 58).cast("int"),
    )


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build the Bloom filter bitmap for the values in ``column``."""
    hashed = F.xxhash64(column)
    return df.groupBy(_word(hashed).alias("_word")).agg(
        F.bit_or(_bit_mask(hashed)).alias("_bits")
    )


def with_bloom_match(
    df: DataFrame, values: Iterable[Column], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``, which is false only if none of a row's ``values`` is in the set."""
    df = df.withColumn(output_col, F.lit(False))
    hashed = F.col("_hashed")
    for value in values:
        df = df.withColumn("_hashed", F.xxhash64(value))
        df = df.join(F.broadcast(bloom_filter), _word(hashed) == F.col("_word"), "left")
        is_set = F.zeroifnull("_bits").bitwiseAND(_bit_mask(hashed)) != 0
        df = df.withColumn(output_col, F.col(output_col) | is_set).drop(
            "_hashed", "_word", "_bits"
        )
    return df

"""Filter to rows where an expensive expression is not null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_parsed(df: DataFrame, output_col: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as ``output_col`` and keep the rows where it is not null.

    The optimiser would inline a plain projection into every downstream filter on the column, parsing each row
    several times and generating code too large for the JVM to compile. Wrapped in a generator, the expression is
    evaluated once, and only after the filters on other columns.
    """
    return df.withColumn(output_col, F.explode(F.array(parsed))).filter(
        F.col(output_col).isNotNull()
    )

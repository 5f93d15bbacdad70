"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.session import default_settings, materialise

# Key for joining results back to their documents. Works even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_of(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `ROW_KEY` columns followed by ``columns``."""
    return docs.select(doc_id(), F.xxhash64("text").alias("text_hash"), *columns)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files from executors as soon as it finishes."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialise_with_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` in the shared scratch folder and delete the shuffle files used to compute it."""
    with shuffle_cleanup(df.sparkSession):
        return materialise(df, label)

"""Streaming Parquet sources that process each file once."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.sources.deliveries import read_validated
from funnelhouse.sources.storage import Folder

# Process a backlog in micro-batches of this size, so that only one has to be rerun after a failure.
BYTES_PER_BATCH = 2**40


def read_validated_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_file_stream`, but validate existing files first so none with missing fields is marked as processed."""
    if spark.read.schema(schema).parquet(path).inputFiles():
        read_validated(spark, path, schema)
    return read_file_stream(spark, path, schema, files_per_batch)


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, which may be a directory, a glob or a single file."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if Folder(spark, path).is_file():
        # Spark streams only directories and globs, so convert the file path to a glob.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return reader.parquet(path)

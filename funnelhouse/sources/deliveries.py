"""Schema validation of source files before loading.

With an explicit schema, Spark reads a missing column as nulls. Without validation, a load would treat the source as
having no valid rows and empty its target table.
"""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Sentinels for primitive types. They lie outside the normal data range, so Parquet statistics can rule them out.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010fffd'",
    "bigint": f"{2**63 - 1}L",
    "double": "1E308D",
    "date": "DATE '9999-12-30'",
    "timestamp": "TIMESTAMP '9999-12-30 01:02:03Z'",
}


class SchemaMismatch(ValueError):
    """Raised when expected fields are absent from the source (listed in ``missing``) or have the wrong type."""

    def __init__(self, path: str, missing: list[str], type_mismatches: list[str]):
        errors = [f"{name} is missing" for name in missing] + type_mismatches
        super().__init__(f"refusing {path}: {'; '.join(errors)}")
        self.missing = missing


def read_validated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, or raise `SchemaMismatch`. Fields match by name; extra fields are ignored.

    Every file must have the primitive columns. Types and nested fields are checked in the first and last file by name.
    """
    df = (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )
    files = sorted(df.inputFiles())
    if len(files) > 1:
        require_fields(
            spark.read.option("basePath", path).parquet(unquote(files[-1])).schema,
            df.schema,
            path,
        )
    require_fields(spark.read.parquet(path).schema, df.schema, path)
    if files[1:-1]:
        for file in find_incomplete_files(spark, df.schema, path):
            require_fields(
                spark.read.option("basePath", path).parquet(file).schema,
                df.schema,
                file,
            )
    return df


def find_incomplete_files(
    spark: SparkSession, expected_schema: StructType, *paths: str
) -> Iterator[str]:
    """Find non-empty files that lack an expected primitive column, using one job regardless of the file count.

    Missing columns default to a sentinel that the query filters on, so complete files are skipped after reading only
    the footer. A file that actually contains the sentinel is a false positive, so confirm with `require_fields`.
    """
    fields = [
        field
        for field in expected_schema
        if field.dataType.simpleString() in _MISSING_COLUMN_SENTINELS
    ]
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in fields
    }
    read_fields = [
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": sentinels[f.name]})
        for f in fields
    ]
    has_sentinel = " OR ".join(
        f"`{name}` = {sentinel}" for name, sentinel in sentinels.items()
    )
    files = (
        spark.read.schema(StructType(read_fields))
        .parquet(*paths)
        .filter(has_sentinel)
        .select("_metadata.file_path")
    )
    return (unquote(file) for (file,) in files.distinct().toLocalIterator())


def require_fields(
    actual_schema: StructType, expected_schema: StructType, path: str
) -> None:
    """Raise `SchemaMismatch` if any expected field, including nested fields, is missing or has the wrong type."""
    actual = dict(_iter_leaf_fields(actual_schema))
    expected = dict(_iter_leaf_fields(expected_schema))
    missing = [name for name in expected if name not in actual]
    type_mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual.get(name, dtype) != dtype
    ]
    if missing or type_mismatches:
        raise SchemaMismatch(path, missing, type_mismatches)


def _iter_leaf_fields(
    dtype: DataType, field_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_leaf_fields(
                field.dataType, (*field_path, field.name.lower())
            )
    elif isinstance(dtype, ArrayType):
        yield from _iter_leaf_fields(dtype.elementType, field_path)
    else:
        yield ".".join(field_path), dtype.simpleString()

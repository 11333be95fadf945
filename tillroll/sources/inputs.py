"""Schema-enforcing readers for the invoice log, its incremental feed and the lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll import schemas
from tillroll.errors import MissingColumnsError
from tillroll.scale.joins import fits_broadcast
from tillroll.sources import defaults, folders, formats
from tillroll.sources.literals import create_literal_table

LOOKUP_BROADCAST_MAX_BYTES = 10 * 1024**2
# Relative tolerance for numeric casts, allowing for floating-point error such as 0.1 + 0.2 vs. 0.3.
FLOAT_TOLERANCE = 1e-14


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the columns in `schema` from a table, raising MissingColumnsError if any are missing.

    Columns are matched by name and extra columns are ignored. Columns stored with a different type
    are cast. The job fails if a value cannot be cast or would lose precision.
    """
    source_types = {
        field.name: field.dataType
        for field in formats.create_reader(spark, file_format).load(path).schema
    }
    missing_cols = [name for name in schema.names if name not in source_types]
    if missing_cols:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing_cols)}")

    read_schema = schemas.schema(
        **{name: _to_ntz_type(dtype) for name, dtype in source_types.items()}
    )
    df = (
        formats.create_reader(spark, file_format)
        .schema(read_schema)
        .load(path)
        .select(schema.names)
    )
    casts = {
        field.name: _cast_or_raise(field)
        for field in schema
        if field != read_schema[field.name]
    }
    return df.withColumns(casts) if casts else df


def read_log(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read the raw invoice log, which has eight columns and one row per invoice line."""
    return read_with_schema(spark, path, schemas.LOG, file_format)


def read_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the invoice lines delivered after the log cutoff, with their delivery ID and arrival timestamp."""
    return read_with_schema(spark, path, schemas.FEED, file_format)


class Lookups:
    """The three manually maintained lookup tables, from `<folder>/<name>.parquet` or the defaults if `folder` is None."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._folder = folder

    @cached_property
    def country_codes(self) -> DataFrame:
        return _broadcast_if_small(
            self._read("country_codes", schemas.COUNTRY_CODES, defaults.COUNTRY_CODES)
        )

    @cached_property
    def service_codes(self) -> DataFrame:
        return _broadcast_if_small(
            self._read("service_codes", schemas.SERVICE_CODES, defaults.SERVICE_CODES)
        )

    @cached_property
    def segment_catalog(self) -> DataFrame:
        return self._read(
            "segment_catalog", schemas.SEGMENT_CATALOG, defaults.SEGMENT_CATALOG
        )

    def _read(
        self, table_name: str, schema: StructType, default_rows: Sequence[Sequence]
    ) -> DataFrame:
        if self._folder is None:
            return create_literal_table(self._spark, default_rows, schema)
        return read_with_schema(
            self._spark, get_table_path(self._folder, table_name), schema
        )


def get_table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return folders.join(folder, f"{table_name}.parquet")


def _broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a small lookup table even if auto-broadcast is off. Joins are skewed: most lines share one country."""
    return (
        F.broadcast(lookup_df)
        if fits_broadcast(lookup_df, LOOKUP_BROADCAST_MAX_BYTES)
        else lookup_df
    )


def _to_ntz_type(dtype: DataType) -> DataType:
    return schemas.TIMESTAMP_NTZ if isinstance(dtype, TimestampType) else dtype


def _cast_or_raise(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if field.dataType == schemas.STRING:
        return text
    if isinstance(field.dataType, NumericType):
        # Tools that store nullable integers as floats write values like 17850.0, and NaN for null.
        text = F.regexp_replace(text, r"\.0\z", "")
    value = F.coalesce(
        text.try_cast(field.dataType), F.col(field.name).try_cast(field.dataType)
    )
    if isinstance(field.dataType, NumericType):
        source_value = text.try_cast("double")
        value = F.when(
            F.abs(value.cast("double") - source_value)
            <= F.abs(source_value) * FLOAT_TOLERANCE,
            value,
        )
    error_message = F.concat(
        F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), text
    )
    return F.when(
        ~text.isin("", "NaN"), F.coalesce(value, F.raise_error(error_message))
    )

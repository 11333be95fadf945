"""Parquet and CSV readers and writers, configured for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillroll.errors import InputError

FORMATS = ("parquet", "csv")
# CSV values may contain newlines, so each file is read by a single task. The "csv-lines" format
# assumes one record per line, which makes files splittable across tasks.
INPUT_FORMATS = (*FORMATS, "csv-lines")

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "parquet": {},
    # With the default nullValue (the empty string), Spark would also read a quoted "" as null. With
    # a sentinel that never occurs in the data, only unquoted empty fields are null.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}
# Readers rely on the _SUCCESS marker, so write it regardless of the cluster defaults.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "STATIC",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise InputError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return file_format


def create_reader(spark: SparkSession, file_format: str = "parquet") -> DataFrameReader:
    if file_format == "csv-lines":
        return create_reader(spark, "csv").option("multiLine", "false")
    return spark.read.format(validate_format(file_format)).options(
        **_READ_OPTIONS[file_format]
    )


def create_output_reader(
    spark: SparkSession, file_format: str = "parquet"
) -> DataFrameReader:
    """Create a reader for tables written by `replace`. The explicit lineSep preserves line breaks inside values."""
    return create_reader(spark, file_format).option("lineSep", "\n")


def replace(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the table at `path` with `df`.

    `path` must be the table's own directory, never the user's top-level output directory.
    """
    options = {**_OVERWRITE_OPTIONS, **_WRITE_OPTIONS[validate_format(file_format)]}
    df.write.save(
        str(path),
        file_format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        **options,
    )


def overwrite_and_reload(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at `path` using `replace` and read it back."""
    replace(df, path, file_format, partition_by)
    return (
        create_output_reader(df.sparkSession, file_format)
        .schema(df.schema)
        .load(str(path))
        .select(df.columns)
    )

"""Strict parser for raw CSV exports of invoice lines that gives every invalid record a rejection reason.

Spark's CSV reader tolerates malformed quotes and pads or truncates records, so it would accept corrupt lines.
Exports have one record per line, so they are read as text, which also makes large files splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources import folders

HEADER = ",".join(LINE_COLUMNS)
SKIPPED, ACCEPTED = "Skipped", "Accepted"
OUTCOMES = (SKIPPED, "BadShape", "MissingRequired", "BadValue", ACCEPTED)
REQUIRED_COLUMNS = ("InvoiceNo", "StockCode", "InvoiceDate")

# Matches a quoted (inner quotes doubled) or unquoted field and its trailing comma, anchored to the previous match.
# Possessive quantifiers prevent the regex engine from recursing on long input.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
# Accepted format for each non-string column; the capture group is the part that is cast.
_VALUE_PATTERNS = {
    "Quantity": r"(-?[0-9]+)",
    "InvoiceDate": r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})",
    "UnitPrice": r"(-?[0-9]+(?:\.[0-9]{1,3})?)",
    "CustomerID": r"([0-9]+)(?:\.0)?",
}


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read CSV files into one row per line, with FileName (relative to `folder`) and LineText."""
    lines_df = spark.read.text(
        str(folder), recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    # Spark reports the path as a URI, where "+" is literal and must not be decoded as a space.
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        path, F.lit(len(folders.get_absolute_path(spark, folder).rstrip("/")) + 2)
    )
    file_name = F.coalesce(
        F.nullif(relative_path, F.lit("")), F.substring_index(path, "/", -1)
    )
    return lines_df.select(
        file_name.alias("FileName"), F.col("value").alias("LineText")
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse LineText, adding the eight typed columns and an Outcome. Malformed input never raises an error."""
    line = F.col("LineText")
    split_df = lines_df.withColumn(
        "_fields",
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)),
    )
    text_cols = {name: F.col(f"_text{name}") for name in LINE_COLUMNS}
    unquoted_cols = {
        f"_text{name}": _unquote_field(F.get("_fields", index))
        for index, name in enumerate(LINE_COLUMNS)
    }
    typed_df = split_df.withColumns(unquoted_cols).withColumns(
        {name: _parse_field(name, text) for name, text in text_cols.items()}
    )

    is_well_formed = (F.size("_fields") == len(LINE_COLUMNS)) & (
        F.array_join("_fields", ",") == line
    )
    outcome = (
        F.when(line.isin("", HEADER), SKIPPED)
        .when(~is_well_formed, "BadShape")
        .when(
            F.greatest(*(text_cols[name].isNull() for name in REQUIRED_COLUMNS)),
            "MissingRequired",
        )
        .when(
            F.greatest(
                *(
                    text_cols[name].isNotNull() & F.isnull(name)
                    for name in _VALUE_PATTERNS
                )
            ),
            "BadValue",
        )
        .otherwise(ACCEPTED)
    )
    # Predicate pushdown would inline the expression into every filter, parsing each line dozens of times.
    # The explode acts as an optimization barrier.
    return typed_df.select(
        *lines_df.columns, *LINE_COLUMNS, F.explode(F.array(outcome)).alias("Outcome")
    )


def build_file_audit(records_df: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, given the output of `parse_records`."""
    outcome_counts = (
        F.count_if(F.col("Outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    return records_df.groupBy("FileName").agg(
        F.count("*").alias("LineCount"), *outcome_counts
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_field(name: str, text: Column) -> Column:
    if name not in _VALUE_PATTERNS:
        return text
    return F.regexp_extract(text, rf"\A{_VALUE_PATTERNS[name]}\z", 1).try_cast(
        schemas.LOG[name].dataType
    )

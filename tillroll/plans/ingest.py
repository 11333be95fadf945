"""Ingestion of raw invoice exports into a typed log, quarantining records that fail to parse."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import LINE_COLUMNS
from tillroll.sources import folders, formats
from tillroll.sources.invoice_files import ACCEPTED, SKIPPED, parse_records


class IngestResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def ingest(file_lines: DataFrame, output_dir: str) -> IngestResult:
    """Parse rows of FileName and LineText, write them to `<output_dir>/records` and read them back.

    Both tables are written in one pass, so they are published together: `Table=accepted` holds FileName and
    the eight typed columns, and can be used as the input log of a refresh; `Table=quarantine` holds
    FileName, LineText and Reason. Headers and empty lines are skipped.
    """
    records = parse_records(file_lines.select("FileName", "LineText")).filter(
        F.col("Outcome") != SKIPPED
    )
    is_accepted = F.col("Outcome") == ACCEPTED
    routed = records.select(
        "FileName",
        *LINE_COLUMNS,
        F.when(~is_accepted, F.col("LineText")).alias("LineText"),
        F.when(~is_accepted, F.col("Outcome")).alias("Reason"),
        F.when(is_accepted, "accepted").otherwise("quarantine").alias("Table"),
    )
    written = formats.overwrite_and_reload(
        routed, folders.join(output_dir, "records"), partition_by=["Table"]
    )
    return IngestResult(
        accepted=written.filter(F.col("Table") == "accepted").select(
            "FileName", *LINE_COLUMNS
        ),
        quarantined=written.filter(F.col("Table") == "quarantine").select(
            "FileName", "LineText", "Reason"
        ),
    )

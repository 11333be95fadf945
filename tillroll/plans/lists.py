"""Row-level exports for other teams: rejected lines for the back office, and contact lists for marketing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.cleaning import rejected_lines
from tillroll.operators.segments import campaign_audience
from tillroll.sources import folders, formats
from tillroll.sources.inputs import Lookups


def quarantine_rejects(
    log: DataFrame, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the raw lines that cleaning rejects, with reasons, to `<output_dir>/rejected_lines` and read them back."""
    return formats.overwrite_and_reload(
        rejected_lines(log), folders.join(output_dir, "rejected_lines"), file_format
    )


def export_audience(
    sales: DataFrame,
    rfm: DataFrame,
    lookups: Lookups,
    output_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the contact list to `<output_dir>/campaign_audience`, partitioned by Segment, and read it back."""
    audience = campaign_audience(
        sales, rfm, lookups.service_codes, lookups.segment_catalog
    )
    return formats.overwrite_and_reload(
        audience,
        folders.join(output_dir, "campaign_audience"),
        file_format,
        partition_by=["Segment"],
    )

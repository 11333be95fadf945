"""Access to the input tables in a data directory and the derived DataFrames that queries build on."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll import schemas
from tillroll.functions.lines import is_sale
from tillroll.operators import cleaning, rfm
from tillroll.plans.refresh import Refresh
from tillroll.sources.inputs import (
    Lookups,
    read_with_schema,
    read_feed,
    read_log,
    get_table_path,
)
from tillroll.sources.scratch import new_scratch_path, materialize_to_parquet
from tillroll.sources.warehouse import Warehouse


class Dataset:
    """Lazily loads each table on first access. Instances share no state."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir
        self.lookups = Lookups(spark, data_dir)

    @cached_property
    def log(self) -> DataFrame:
        return read_log(self.spark, get_table_path(self.folder, "invoice_lines"))

    @cached_property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.feed_path)

    @property
    def feed_path(self) -> str:
        return get_table_path(self.folder, "invoice_feed")

    @cached_property
    def file_lines(self) -> DataFrame:
        return read_with_schema(
            self.spark, get_table_path(self.folder, "invoice_files"), schemas.FILE_LINES
        )

    @property
    def distinct(self) -> DataFrame:
        """The log with exact duplicates removed and no other cleaning applied."""
        return cleaning.drop_exact_duplicates(self.log)

    @property
    def clean(self) -> DataFrame:
        """The cleaned lines, not materialized, for queries that read them once."""
        return cleaning.clean_transactions(self.log)

    @cached_property
    def account_lines(self) -> DataFrame:
        """The cleaned lines with StockCode and Description set to null, materialized for repeated reads."""
        return materialize_to_parquet(
            self.clean.withColumns(
                dict.fromkeys(["StockCode", "Description"], F.lit(None).cast("string"))
            )
        )

    @property
    def sales(self) -> DataFrame:
        """The cleaned sale lines."""
        return cleaning.normalise_stock_codes(self.distinct.filter(is_sale()))

    @property
    def sales_with_copies(self) -> DataFrame:
        """The sale lines without deduplication, which avoids a shuffle when duplicates cannot affect the result."""
        return cleaning.normalise_stock_codes(self.log.filter(is_sale()))

    @cached_property
    def scores(self) -> DataFrame:
        """Customer RFM scores and segments, for queries that need no other line-level data."""
        return rfm.customer_segments(self.sales)

    def refreshed(self, *stages: str, file_format: str = "parquet") -> Warehouse:
        """Build the tables of `stages` in a new scratch warehouse and return it."""
        warehouse = Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), file_format
        )
        Refresh(warehouse, self.lookups, self.log).run(stages)
        return warehouse


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final result to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )

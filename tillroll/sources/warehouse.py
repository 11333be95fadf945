"""Storage for the output of a refresh: fourteen tables with declared schemas and sort orders."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillroll import schemas
from tillroll.errors import MissingTableError
from tillroll.functions.exact import integer_divide
from tillroll.sources import folders, formats

# Fact tables are partitioned by month (yyyyMM) on this column. It is not part of the table schemas.
MONTH_PARTITION_COLUMN = "MonthYearKey"


@dataclass(frozen=True)
class Table:
    """Storage layout of a table. In `order`, a leading minus sorts that column descending."""

    folder: str
    schema: StructType
    order: tuple[str, ...] = ()
    # Data type of a wide table's pivoted columns, whose names depend on the data.
    cell_type: DataType | None = None
    by_month: bool = False

    def schema_of(self, columns: list[str]) -> StructType:
        declared_types = {column.name: column.dataType for column in self.schema}
        return schemas.schema(
            **{
                name: declared_types.get(name, self.cell_type or schemas.STRING)
                for name in columns
            }
        )

    def store(self, df: DataFrame, path: str, file_format: str) -> None:
        """Write `df` to `path` with the declared schema, sort order and partitioning."""
        output_df = df.to(self.schema_of(df.columns) if self.cell_type else self.schema)
        if self.order:
            output_df = output_df.orderBy(
                [
                    F.desc(name[1:]) if name.startswith("-") else F.asc(name)
                    for name in self.order
                ]
            )
        if self.by_month:
            output_df = output_df.withColumn(
                MONTH_PARTITION_COLUMN, integer_divide(F.col("DateKey"), 100)
            )
        formats.replace(
            output_df,
            path,
            file_format,
            [MONTH_PARTITION_COLUMN] if self.by_month else [],
        )


# Sort orders end in tie-breakers, which also let the sort spread a skewed leading key across tasks.
# The clean lines are already sorted by the deduplication shuffle.
TABLES = {
    "clean_retail": Table("clean", schemas.CLEAN),
    "customer_rfm": Table(
        "exports", schemas.CUSTOMER_RFM, ("-RFM_Score", "CustomerID")
    ),
    "country_revenue": Table(
        "exports", schemas.COUNTRY_REVENUE, ("-Revenue", "Country")
    ),
    "segment_by_country": Table(
        "exports", schemas.SEGMENT_BY_COUNTRY, ("Country", "-Revenue", "Segment")
    ),
    "product_affinity": Table(
        "exports",
        schemas.PRODUCT_AFFINITY,
        ("Segment", "-Revenue", "StockCode", "Description"),
    ),
    "cohort_counts": Table(
        "exports", schemas.COHORT_KEY, ("CohortMonth",), schemas.LONG
    ),
    "cohort_retention": Table(
        "exports", schemas.COHORT_KEY, ("CohortMonth",), schemas.DOUBLE
    ),
    "cohort_retention_long": Table(
        "exports", schemas.COHORT_LONG, ("CohortMonth", "MonthsElapsed")
    ),
    "dim_date": Table("model", schemas.DIM_DATE),
    "dim_customer": Table("model", schemas.DIM_CUSTOMER),
    "dim_segment": Table("model", schemas.SEGMENT_CATALOG),
    "dim_product": Table("model", schemas.DIM_PRODUCT),
    "fact_sales": Table("model", schemas.FACT, by_month=True),
    "fact_returns": Table("model", schemas.FACT, by_month=True),
}
MODEL_TABLES = tuple(name for name, table in TABLES.items() if table.folder == "model")


@dataclass(frozen=True)
class BuildMetadata:
    """Lineage of a table: its build ID, the build IDs of its `inputs`, and the number of `loads` it includes.

    A table written by another tool has no ID. `incoming` is the staging path of files not yet moved into the table.
    """

    id: str | None = None
    inputs: Mapping[str, str | None] = field(default_factory=dict)
    loads: int = 0
    incoming: str | None = None


class Warehouse:
    """The tables under `root`. Writes use `file_format`; reads detect each table's format.

    A table exists once Spark has written its _SUCCESS marker, which comes last. Deleting an old table is
    not atomic on every store and can leave a stale marker, so the table's `BuildMetadata`, stored outside
    its folder, is blank during an overwrite. Any other state is treated as an interrupted write and
    ignored. File modification times are never used, so the folder is safe to copy.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = str(root)
        self.file_format = formats.validate_format(file_format)

    def path(self, name: str) -> str:
        return folders.join(self.root, TABLES[name].folder, name)

    def build_of(self, name: str) -> BuildMetadata | None:
        """Return a table's build metadata, or None if the table is missing or partially written."""
        if not folders.is_file(self.spark, folders.join(self.path(name), "_SUCCESS")):
            return None
        metadata_json = folders.read_text(self.spark, self._record_path(name))
        if metadata_json is None:
            return BuildMetadata()
        return (
            BuildMetadata(**json.loads(metadata_json))
            if metadata_json.endswith("\n")
            else None
        )

    def has(self, name: str) -> bool:
        return (build := self.build_of(name)) is not None and not build.incoming

    def format_of(self, name: str) -> str | None:
        """Detect a table's file format, or return None if it has no data files."""
        for file_format in formats.FORMATS:
            if any(
                folders.has_glob_match(
                    self.spark, f"{self.path(name)}/{pattern}.{file_format}*"
                )
                for pattern in ("*", "*=*/*")
            ):
                return file_format
        return None

    def write(self, name: str, df: DataFrame, inputs: Sequence[str] = ()) -> None:
        """Overwrite a table with `df`, recording the upstream tables in `inputs` as its lineage."""
        input_builds = {source: self.build_of(source) for source in inputs}
        load_count = max((build.loads for build in input_builds.values()), default=0)
        folders.write_text(self.spark, self._record_path(name), "")
        TABLES[name].store(df, self.path(name), self.file_format)
        self._record(
            name,
            BuildMetadata(
                uuid.uuid4().hex,
                {source: build.id for source, build in input_builds.items()},
                load_count,
            ),
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` as the table's next load. Retry with the same rows to complete an interrupted append.

        Files are written to a staging folder and then moved in. The table counts as incomplete during the move.
        """
        build = self.build_of(name)
        staging_dir = build.incoming or f"_incoming/{uuid.uuid4().hex}"
        if not build.incoming:
            TABLES[name].store(
                df,
                folders.join(self.root, staging_dir),
                self.format_of(name) or self.file_format,
            )
            self._record(name, replace(build, incoming=staging_dir))
        folders.move_data_files(
            self.spark, folders.join(self.root, staging_dir), self.path(name)
        )
        self._record(name, replace(build, loads=build.loads + 1, incoming=None))

    def read(self, name: str, month: str | None = None) -> DataFrame:
        """Read a table with its declared schema. Wide tables take their column names from storage.

        If `month` (yyyy-MM) is given, fact tables are pruned to that month's partition.
        """
        table, path = TABLES[name], self.path(name)
        reader = formats.create_output_reader(
            self.spark, self._finished_format(name) or self.file_format
        )
        read_schema = (
            table.schema_of(reader.load(path).columns)
            if table.cell_type
            else table.schema
        )
        df = reader.option("enforceSchema", "false").schema(read_schema).load(path)
        if not table.by_month or MONTH_PARTITION_COLUMN not in df.columns:
            return df
        return (
            df.filter(F.col(MONTH_PARTITION_COLUMN) == int(month.replace("-", "")))
            if month
            else df
        ).drop(MONTH_PARTITION_COLUMN)

    def read_as_found(self, name: str) -> DataFrame:
        """Read a possibly malformed table with only the columns it has. Values that fail to cast become null."""
        if (file_format := self._finished_format(name)) is None:
            return self.read(name)
        reader = formats.create_output_reader(self.spark, file_format).option(
            "mode", "PERMISSIVE"
        )
        raw_df = reader.load(self.path(name)).drop(
            *[MONTH_PARTITION_COLUMN] * TABLES[name].by_month
        )
        mismatched_cols = (
            column
            for column in TABLES[name].schema_of(raw_df.columns)
            if column != raw_df.schema[column.name]
        )
        return raw_df.withColumns(
            {
                column.name: F.col(column.name).try_cast(column.dataType)
                for column in mismatched_cols
            }
        )

    def register_views(self) -> list[str]:
        """Register each fully written table as a temporary view of the same name, and return the names."""
        available_tables = [name for name in TABLES if self.has(name)]
        for name in available_tables:
            self.read(name).createOrReplaceTempView(name)
        return available_tables

    def _record_path(self, name: str) -> str:
        return folders.join(self.root, "_builds", name)

    def _record(self, name: str, build: BuildMetadata) -> None:
        folders.write_text(
            self.spark, self._record_path(name), json.dumps(asdict(build)) + "\n"
        )

    def _finished_format(self, name: str) -> str | None:
        if not self.has(name):
            raise MissingTableError(f"table {name} is missing from {self.root}")
        return self.format_of(name)

"""Parquet tables written incrementally in numbered loads, each committed atomically.

A load writes `<table>/load=<n>` for each table, followed by the commit marker `_loads/<n>`. Readers only
see committed loads, so a failure leaves the previous state intact and the next run rewrites load n.
Committed data is immutable. A journal supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources import buckets, folders, formats
from tillroll.sources.literals import create_literal_table

# Keyed and aggregate tables are compacted at this interval, which bounds the number of loads merged on read.
COMPACT_EVERY = 16
MAX_BUCKETS = 2048


@dataclass(frozen=True)
class JournalTable:
    """Definition of a journal table. By default, each load appends its rows.

    With a `key`, rows are upserted by that key. In a `snapshot` table, each load replaces all
    previous rows. An aggregate table provides an `add_up` function to merge rows across loads.

    A table used for lookups is bucketed by its lookup key, `searched_by`, and may also be
    partitioned by the `part` expression.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    snapshot: bool = False
    add_up: Callable[[DataFrame], DataFrame] | None = None
    searched_by: str | None = None
    part: Callable[[], Column] | None = None

    def first_needed(self, latest_load: int) -> int:
        """Return the earliest load needed to read the table as of `latest_load`. Older loads are superseded."""
        if self.snapshot:
            return latest_load
        return (
            latest_load - latest_load % COMPACT_EVERY if self.key or self.add_up else 0
        )


class Journal:
    """A set of tables under `root` that exposes committed loads to readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def load_count(self) -> int:
        """Return the number of committed loads. Loads are numbered from 0."""
        return folders.count_entries(
            self.spark, folders.join(self.root, "_loads"), "[0-9]*"
        )

    def read(
        self, table: JournalTable, loads: int | None = None, since: int = 0
    ) -> DataFrame:
        """Read a table as of its first `loads` loads (default: all committed), skipping those before `since`."""
        loads = self.load_count() if loads is None else loads
        if loads <= since:
            return self._no_rows(table)
        paths = [
            self.path(table, number)
            for number in range(max(since, table.first_needed(loads - 1)), loads)
        ]
        reader = self.spark.read.schema(table.schema).option(
            "basePath", folders.join(self.root, table.name)
        )
        df = reader.parquet(*paths)
        return (
            _get_latest_records(df, table.key) if table.key and len(paths) > 1 else df
        ).select(table.schema.names)

    def matching(self, table: JournalTable, lookup_df: DataFrame) -> DataFrame:
        """Return the rows of `table` whose `searched_by` key appears in `lookup_df`.

        Only the partitions that `lookup_df` maps to are read. The lookup keys are repartitioned to
        match the table's buckets, so the semi join does not shuffle the stored rows.
        """
        pattern = self.path(table, _build_glob_alternation(range(self.load_count())))
        if table.part:
            partition_values = (
                value
                for (value,) in lookup_df.select(table.part()).distinct().collect()
            )
            pattern = folders.join(
                pattern, f"part={_build_glob_alternation(partition_values)}"
            )
        if not folders.has_glob_match(self.spark, pattern):
            return self._no_rows(table)
        bucketed_df = buckets.read(
            self.spark, pattern, table.schema, table.searched_by, self.bucket_count()
        )
        keys_df = (
            lookup_df.select(table.searched_by)
            .distinct()
            .repartition(self.bucket_count(), table.searched_by)
        )
        return bucketed_df.join(
            keys_df.hint("shuffle_hash"), table.searched_by, "left_semi"
        )

    def settle_buckets(self, num_buckets: int) -> int:
        """Persist and return the bucket count, capped at `MAX_BUCKETS`. Call before the first load."""
        folders.write_text(
            self.spark,
            folders.join(self.root, "_buckets"),
            str(min(num_buckets, MAX_BUCKETS)),
        )
        return self.bucket_count()

    def bucket_count(self) -> int:
        return int(folders.read_text(self.spark, folders.join(self.root, "_buckets")))

    def path(self, table: JournalTable, load: int | str) -> str:
        return folders.join(self.root, table.name, f"load={load}")

    @contextmanager
    def new_load(self) -> Iterator[Load]:
        """Yield the next load and commit it if the block exits without an error."""
        load = Load(self, self.load_count())
        yield load
        folders.create_marker(
            self.spark, folders.join(self.root, "_loads", str(load.number))
        )

    def _no_rows(self, table: JournalTable) -> DataFrame:
        return create_literal_table(self.spark, [], table.schema).limit(0)


class Load:
    """An uncommitted load. It must write every table in its journal, even those with no new rows."""

    def __init__(self, journal: Journal, number: int):
        self.journal = journal
        self.number = number

    def before(self, table: JournalTable) -> DataFrame:
        """Read the table as it was before this load."""
        return self.journal.read(table, self.number)

    def write(self, table: JournalTable, df: DataFrame) -> None:
        """Write this load's rows to `table`. For a bucketed table, `df` should be partitioned by `searched_by`."""
        if 0 < self.number == table.first_needed(self.number):
            if table.key:
                existing_df = self.before(table).withColumn("load", F.lit(0))
                df = _get_latest_records(
                    df.withColumn("load", F.lit(self.number)).unionByName(existing_df),
                    table.key,
                )
            elif table.add_up:
                df = table.add_up(df.unionByName(self.before(table)))
        df = df.to(table.schema)
        path = self.journal.path(table, self.number)
        if table.searched_by:
            partition_cols = {"part": table.part()} if table.part else {}
            buckets.replace(
                df.withColumns(partition_cols),
                path,
                table.searched_by,
                self.journal.bucket_count(),
                [*partition_cols],
            )
        else:
            formats.replace(df, path)

    def after(self, table: JournalTable) -> DataFrame:
        """Read the table including the rows written by this load."""
        return self.journal.read(table, self.number + 1)

    def last_part(self, table: JournalTable) -> DataFrame:
        """Read the highest `part` partition that this load wrote to `table`."""
        spark = self.journal.spark
        path = self.journal.path(table, self.number)
        names = folders.list_entry_names(spark, path)
        if partition_values := [
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        ]:
            path = folders.join(path, f"part={max(partition_values)}")
        return spark.read.schema(table.schema).parquet(path)


def _get_latest_records(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc("load"))
    )
    return df.withColumn("_age", row_number).filter(F.col("_age") == 1)


def _build_glob_alternation(numbers: Iterable[int]) -> str:
    return f"{{{','.join(map(str, numbers))}}}"

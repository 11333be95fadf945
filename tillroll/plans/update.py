"""Incremental load of deliveries into all fourteen warehouse tables.

A journal inside the warehouse deduplicates incoming lines and maintains the running totals. Once a load
is committed to the journal, its lines are appended to the clean and fact tables. Scores, dimensions and
cohorts are overwritten from the journal. The country and product exports are rebuilt from the clean
table, since one sale can move every customer to another segment. Each table records how many loads it
includes, so a run interrupted at any point is completed by the next one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning, cohorts, model
from tillroll.plans import incremental
from tillroll.plans.incremental import Loader
from tillroll.plans.refresh import Refresh
from tillroll.scale.parallel import map_concurrently
from tillroll.sources import folders, formats
from tillroll.sources.journal import Journal
from tillroll.sources.scratch import checkpoint
from tillroll.sources.warehouse import Warehouse

LINE_TABLES = {
    "clean_retail": lambda clean: clean,
    "fact_sales": model.fact_sales,
    "fact_returns": model.fact_returns,
}
UPDATES = (
    incremental.extend_calendar,
    incremental.per_invoice(incremental.merge_customers, incremental.restate_cohorts),
    incremental.merge_products,
    incremental.report_deliveries,
)


def load_deliveries(refresh: Refresh, feed: DataFrame) -> DataFrame:
    """Incrementally update the tables to match a full refresh of the log and all deliveries so far.

    Only the first load needs the log, and it builds any missing tables. The checks and the report
    for every load are stored in the warehouse's `reports` directory. Returns this load's report,
    which is empty if there were no new lines.
    """
    warehouse = refresh.warehouse
    if warehouse.build_of("clean_retail") is None:
        refresh.run(["clean"])
    # Key the journal by build ID so that a clean table built from a different log gets a new journal.
    clean_build = warehouse.build_of("clean_retail")
    journal = Journal(
        warehouse.spark,
        folders.join(warehouse.root, "journal", clean_build.id or "foreign"),
    )
    unchanged_since_refresh = (
        clean_build.id and not clean_build.loads and not clean_build.incoming
    )
    clean = warehouse.read("clean_retail") if unchanged_since_refresh else None
    current_dim_names = [
        name
        for name in ("dim_customer", "dim_date")
        if unchanged_since_refresh and refresh.is_current(name)
    ]
    dimensions = {name: warehouse.read(name) for name in current_dim_names}
    loader = Loader(journal, refresh.log, refresh.lookups, UPDATES, clean, dimensions)
    loader.start()
    previous_load_count = journal.load_count()
    loader.load(feed)

    _append_loads(warehouse, journal)
    if not all(map(refresh.is_current, ("customer_rfm", "dim_segment"))):
        for report in (incremental.DELIVERY_CHECKS, incremental.LOAD_REPORT):
            path = folders.join(warehouse.root, "reports", report.name)
            formats.replace(journal.read(report), path, warehouse.file_format)
    shortcuts = {
        "customer_rfm": lambda: journal.read(incremental.DIM_CUSTOMER).filter(
            F.col("RFM_Score").isNotNull()
        ),
        "cohort_counts": lambda: cohorts.counts_from_cells(
            journal.read(incremental.COHORT_CELLS)
        ),
        "dim_customer": lambda: journal.read(incremental.DIM_CUSTOMER),
        "dim_date": lambda: journal.read(incremental.DIM_DATE),
        "dim_product": lambda: journal.read(incremental.DIM_PRODUCT),
    }
    replace(refresh, shortcuts=shortcuts).run(resume=True)
    return journal.read(incremental.LOAD_REPORT, since=previous_load_count)


def _append_loads(warehouse: Warehouse, journal: Journal) -> None:
    """Clean and sort each pending load once, then append it to every table that is missing it.

    As in a full refresh, the fact tables preserve the sort order.
    """
    applied_loads = {
        name: build.loads for name in LINE_TABLES if (build := warehouse.build_of(name))
    }
    for load_number in range(min(applied_loads.values()) + 1, journal.load_count()):
        lines = journal.read(incremental.SEEN_LINES, load_number + 1, since=load_number)
        # Unlike a stored table, a checkpoint preserves range partitioning, so each appended file is sorted.
        clean = checkpoint(
            cleaning.clean_distinct_lines(lines.drop("LineHash")).orderBy(
                *cleaning.DATE_SORT_COLUMNS
            )
        )
        _append_lines(
            warehouse,
            clean,
            [
                name
                for name, load_count in applied_loads.items()
                if load_count < load_number
            ],
        )


def _append_lines(
    warehouse: Warehouse, clean: DataFrame, table_names: list[str]
) -> None:
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.append(name, LINE_TABLES[name](clean)),
        table_names,
    )

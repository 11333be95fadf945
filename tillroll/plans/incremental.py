"""Incremental loading of deliveries on top of the log, producing the same tables as a full rebuild from both.

The log is load 0 of a journal that stores every distinct line, partitioned by month and bucketed. Later
loads scan only the months they have lines in, without shuffling that history. Every table is then
updated from the new lines and running totals. The new lines are recorded in the same load, so loading
is idempotent: replaying a delivery changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.errors import MissingTableError
from tillroll.functions.dates import month_index
from tillroll.functions.lines import has_customer
from tillroll.operators import cleaning, cohorts, deliveries, model, rfm
from tillroll.scale.copies import ColumnSample
from tillroll.scale.joins import skew_safe_semi_join
from tillroll.scale.parallel import map_concurrently, run_concurrently
from tillroll.schemas import (
    CENTS,
    BOOLEAN,
    INT,
    LINE_COLUMNS,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from tillroll.sources.inputs import Lookups
from tillroll.sources.journal import Journal, JournalTable, Load
from tillroll.sources.literals import create_literal_table
from tillroll.sources.scratch import checkpoint, materialize_to_parquet

logger = logging.getLogger(__name__)

FACT_SALES = JournalTable("fact_sales", schemas.FACT)
FACT_RETURNS = JournalTable("fact_returns", schemas.FACT)
DIM_CUSTOMER = JournalTable("dim_customer", schemas.DIM_CUSTOMER, snapshot=True)
DIM_PRODUCT = JournalTable("dim_product", schemas.DIM_PRODUCT, key=("StockCode",))
DIM_DATE = JournalTable("dim_date", schemas.DIM_DATE, snapshot=True)
COHORT_CELLS = JournalTable(
    "cohort_cells",
    schema(CohortMonth=STRING, MonthsElapsed=INT, ActiveCustomers=LONG),
    snapshot=True,
)
_CHECK_COUNT_COLUMNS = (
    "LineCount",
    "BadInvoices",
    "BadSaleSigns",
    "BadReturnSigns",
    "BadPrices",
    "LateLines",
)
DELIVERY_CHECKS = JournalTable(
    "delivery_checks",
    schema(
        LoadNo=INT,
        DeliveryID=LONG,
        **dict.fromkeys(_CHECK_COUNT_COLUMNS, LONG),
        Passed=BOOLEAN,
    ),
)
_LOAD_COUNT_COLUMNS = (
    "Received",
    "Repeated",
    "Rejected",
    "SalesAdded",
    "ReturnsAdded",
    "BackDated",
)
LOAD_REPORT = JournalTable(
    "load_report",
    schema(
        LoadNo=INT,
        DeliveryID=LONG,
        **dict.fromkeys(_LOAD_COUNT_COLUMNS, LONG),
        NetRevenueAdded=CENTS,
    ),
)

# State tables carried between loads.
SEEN_LINES = JournalTable(
    "seen_lines",
    schema(schemas.LOG, LineHash=LONG),
    searched_by="LineHash",
    part=lambda: F.coalesce(month_index("InvoiceDate"), F.lit(0)),
)
SEEN_ORDERS = JournalTable(
    "seen_orders", schema(CustomerID=LONG, InvoiceNo=STRING), searched_by="InvoiceNo"
)
LOG_HIGH_WATERMARK = JournalTable(
    "log_end", schema(InvoiceDate=TIMESTAMP_NTZ), snapshot=True
)
PURCHASE_TOTALS = JournalTable(
    "purchase_totals",
    schema(
        CustomerID=LONG,
        FirstPurchase=TIMESTAMP_NTZ,
        LastPurchase=TIMESTAMP_NTZ,
        Monetary=MONEY,
        Frequency=LONG,
    ),
    key=("CustomerID",),
)
COUNTRY_COUNTS = JournalTable(
    "country_tally",
    schema(
        CustomerID=LONG,
        Country=STRING,
        Lines=LONG,
        FirstSale=TIMESTAMP_NTZ,
        LastSale=TIMESTAMP_NTZ,
    ),
    add_up=model.add_country_tallies,
)
DESCRIPTION_COUNTS = JournalTable(
    "description_tally",
    schema(StockCode=STRING, Description=STRING, Lines=LONG),
    add_up=model.add_description_tallies,
)
ACTIVE_MONTHS = JournalTable(
    "active_months", schema(CustomerID=LONG, Month=INT), add_up=lambda months: months
)


@dataclass(frozen=True)
class Increment:
    """Inputs to one load: the raw `feed`, its lines `delivered` for the first time, and the `clean` lines to add.

    `dimensions` holds, by name, the dimension tables already built with these lines. If the lines are
    pre-aggregated, `weight` names the column with the number of source lines per row.
    """

    feed: DataFrame
    delivered: DataFrame
    clean: DataFrame
    lookups: Lookups
    dimensions: Mapping[str, DataFrame] = field(default_factory=dict)
    weight: str | None = None


Update = Callable[[Load, Increment], None]


def per_invoice(*updates: Update) -> Update:
    """Share one invoice-level aggregation of the new lines among `updates` that need no product or guest data."""

    def update_all(load: Load, new: Increment) -> None:
        invoices = checkpoint(
            cleaning.aggregate_by_invoice(new.clean.filter(has_customer()))
        )
        invoice_increment = replace(new, clean=invoices, weight="Lines")
        map_concurrently(
            load.journal.spark, lambda update: update(load, invoice_increment), updates
        )

    return update_all


def add_sales(load: Load, new: Increment) -> None:
    """Append the new sale lines, each with the DateKey of its own invoice date."""
    load.write(FACT_SALES, model.fact_sales(new.clean))


def add_returns(load: Load, new: Increment) -> None:
    """Append the new return lines, each with the DateKey of its own invoice date."""
    load.write(FACT_RETURNS, model.fact_returns(new.clean))


def extend_calendar(load: Load, new: Increment) -> None:
    """Extend the date dimension to cover the dates of the new lines."""
    if (calendar := new.dimensions.get(DIM_DATE.name)) is None:
        existing_dates = load.before(DIM_DATE).select(F.col("Date").cast(TIMESTAMP_NTZ))
        calendar = model.dim_date(new.clean.select("InvoiceDate").union(existing_dates))
    load.write(DIM_DATE, calendar)


def merge_purchase_totals(load: Load, new: Increment) -> None:
    """Upsert the purchase totals of customers with new sales."""
    sales = cleaning.sales(new.clean)
    totals = rfm.purchase_totals(sales).drop("Frequency")
    order_key = SEEN_ORDERS.schema.names
    orders = sales.filter(has_customer()).select(order_key).distinct()
    if load.number > 0:
        orders = orders.join(
            load.journal.matching(SEEN_ORDERS, orders), order_key, "left_anti"
        )
        existing_totals = load.before(PURCHASE_TOTALS).join(
            totals, "CustomerID", "left_semi"
        )
        totals = existing_totals.unionByName(totals, allowMissingColumns=True)
    load.write(
        SEEN_ORDERS, orders.repartition(load.journal.bucket_count(), "InvoiceNo")
    )
    # An order is recorded only by the first load it appears in, so each record increments Frequency by one.
    new_orders = load.journal.read(SEEN_ORDERS, load.number + 1, since=load.number)
    frequency_deltas = new_orders.select("CustomerID", F.lit(1).alias("Frequency"))
    load.write(
        PURCHASE_TOTALS,
        rfm.add_purchase_totals(
            totals.unionByName(frequency_deltas, allowMissingColumns=True)
        ),
    )


def merge_customers(load: Load, new: Increment) -> None:
    """Rescore all customers from their running totals, since one new sale can change every recency and rank."""
    run_concurrently(
        new.clean.sparkSession,
        lambda: merge_purchase_totals(load, new),
        lambda: load.write(COUNTRY_COUNTS, model.country_tally(new.clean, new.weight)),
    )
    if (customers := new.dimensions.get(DIM_CUSTOMER.name)) is None:
        scores = rfm.exact_scores(
            rfm.with_recency(checkpoint(load.after(PURCHASE_TOTALS)))
        )
        country_counts = model.add_country_tallies(load.after(COUNTRY_COUNTS))
        customers = model.customers_from_tally(
            country_counts, scores, new.lookups.country_codes
        )
    load.write(DIM_CUSTOMER, customers)


def merge_products(load: Load, new: Increment) -> None:
    """Upsert each stock code with new lines, resolving its name from its full description history."""
    new_counts = checkpoint(model.description_tally(new.clean))
    load.write(DESCRIPTION_COUNTS, new_counts)
    existing_counts = skew_safe_semi_join(
        load.before(DESCRIPTION_COUNTS), new_counts, "StockCode"
    )
    merged_counts = model.add_description_tallies(
        existing_counts.unionByName(new_counts)
    )
    load.write(
        DIM_PRODUCT,
        model.with_product_type(
            model.names_from_tally(merged_counts), new.lookups.service_codes
        ),
    )


def restate_cohorts(load: Load, new: Increment) -> None:
    """Recount only customers with a new active month. Late-arriving lines may move them to an earlier cohort."""
    existing = load.before(ACTIVE_MONTHS)
    added = checkpoint(
        cohorts.active_months(cleaning.sales(new.clean)).join(
            existing, existing.columns, "left_anti"
        )
    )
    load.write(ACTIVE_MONTHS, added)
    affected_history = existing.join(added, "CustomerID", "left_semi")
    retractions = cohorts.cohort_cells(affected_history).withColumn(
        "ActiveCustomers", -F.col("ActiveCustomers")
    )
    recomputed_cells = cohorts.cohort_cells(affected_history.unionByName(added))
    combined_cells = (
        load.before(COHORT_CELLS).unionByName(retractions).unionByName(recomputed_cells)
    )
    cells = combined_cells.groupBy(cohorts.CELL_KEY).agg(
        F.sum("ActiveCustomers").alias("ActiveCustomers")
    )
    load.write(COHORT_CELLS, cells.filter(F.col("ActiveCustomers") > 0))


def report_deliveries(load: Load, new: Increment) -> None:
    """Write the data quality checks and load statistics for each delivery."""
    dates = (
        load.before(LOG_HIGH_WATERMARK) if load.number else load.last_part(SEEN_LINES)
    )
    load.write(LOG_HIGH_WATERMARK, dates.agg(F.max("InvoiceDate").alias("InvoiceDate")))
    audit_columns = {"LoadNo": F.lit(load.number)}
    load.write(
        DELIVERY_CHECKS, deliveries.delivery_checks(new.feed).withColumns(audit_columns)
    )
    load.write(
        LOAD_REPORT,
        deliveries.load_report(
            new.feed, new.delivered, load.after(LOG_HIGH_WATERMARK)
        ).withColumns(audit_columns),
    )


ALL_UPDATES = (
    add_sales,
    add_returns,
    extend_calendar,
    per_invoice(merge_customers, restate_cohorts),
    merge_products,
)


@dataclass(frozen=True)
class Loader:
    """Maintains journal tables by applying `updates`. Every run needs the same `updates`; the first also needs `log`.

    If the log's persisted `clean` table is provided, the first run aggregates it instead of cleaning the log again.
    It also reuses the log's `dim_customer` and `dim_date` if they are present in `dimensions`.
    """

    journal: Journal
    log: DataFrame | None
    lookups: Lookups
    updates: Sequence[Update] = ALL_UPDATES
    clean: DataFrame | None = None
    dimensions: Mapping[str, DataFrame] = field(default_factory=dict)

    def start(self) -> None:
        """Run the initial load of the log's lines and tables, unless it has already run."""
        if self.journal.load_count() > 0:
            return
        if self.log is None:
            raise MissingTableError(
                "the first load needs the raw invoice log, to know which lines are repeats"
            )
        empty_feed = create_literal_table(self.journal.spark, [], schemas.FEED).limit(0)
        date_sample = ColumnSample(self.log, "InvoiceDate")
        # Use a multiple of the bucket count so that the deduplication shuffle also gives each task a single bucket.
        num_partitions = (
            date_sample.tasks
            - date_sample.tasks % self.journal.settle_buckets(date_sample.tasks)
        )
        lines = _with_line_hash(date_sample.without_crowds()).repartition(
            num_partitions, "LineHash"
        )
        with self.journal.new_load() as load:
            if (clean := self.clean) is None:
                load.write(SEEN_LINES, lines.distinct())
                clean = cleaning.clean_distinct_lines(load.after(SEEN_LINES))
            else:
                # Here the lines are only used for lookups, which duplicates do not affect.
                load.write(SEEN_LINES, lines)
            self._apply(
                load,
                self.updates,
                Increment(empty_feed, empty_feed, clean, self.lookups, self.dimensions),
            )

    def load(self, feed: DataFrame) -> DataFrame:
        """Apply deliveries as one load and return the previously unseen raw lines, each with its DeliveryID."""
        deduplicate = deliveries.first_arrivals
        _, incoming = run_concurrently(
            self.journal.spark,
            self.start,
            lambda: materialize_to_parquet(_with_line_hash(deduplicate(feed))),
        )
        new_lines = materialize_to_parquet(
            deliveries.filter_new_lines(
                incoming, self.journal.matching(SEEN_LINES, incoming)
            )
        )
        if new_lines.isEmpty():
            logger.info("no new lines for %s", self.journal.root)
        else:
            increment = Increment(
                feed, new_lines, cleaning.clean_distinct_lines(new_lines), self.lookups
            )
            with self.journal.new_load() as load:
                self._apply(load, [*self.updates, _write_seen_lines], increment)
        return new_lines.drop("LineHash")

    def _apply(self, load: Load, updates: Sequence[Update], new: Increment) -> None:
        map_concurrently(self.journal.spark, lambda update: update(load, new), updates)
        logger.info("wrote load %d of %s", load.number, self.journal.root)


def _with_line_hash(lines: DataFrame) -> DataFrame:
    """Add LineHash, used only to find candidate matches. Lines are then compared on all columns."""
    return lines.withColumn("LineHash", F.xxhash64(*LINE_COLUMNS))


def _write_seen_lines(load: Load, new: Increment) -> None:
    load.write(
        SEEN_LINES, new.delivered.repartition(load.journal.bucket_count(), "LineHash")
    )

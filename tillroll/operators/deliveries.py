"""Pre-load validation of deliveries and deduplication of re-sent lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import lines
from tillroll.functions.exact import total
from tillroll.operators.model import FACT_NAMES, FOREIGN_KEYS
from tillroll.scale.copies import merge_duplicates
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.literals import create_literal_table


def delivery_checks(feed: DataFrame) -> DataFrame:
    """Validate each raw delivery against the source rules. Late-arriving lines are counted but do not fail it."""
    quantity = F.coalesce("Quantity", F.lit(0))
    violations = {
        "BadInvoices": ~(lines.has_sale_number() | lines.has_return_number()),
        "BadSaleSigns": ~lines.is_credit_note() & (quantity <= 0),
        "BadReturnSigns": lines.is_credit_note() & (quantity >= 0),
        "BadPrices": F.coalesce("UnitPrice", F.lit(0)) <= 0,
    }
    delivery_counts = feed.groupBy("DeliveryID").agg(
        F.count("*").alias("LineCount"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
        F.count_if(
            F.col("InvoiceDate").cast("date") < F.col("ReceivedAt").cast("date")
        ).alias("LateLines"),
    )
    return delivery_counts.withColumn("Passed", F.greatest(*violations) == 0)


def orphan_check(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity: count incoming rows, orphan rows and orphan keys per fact and dimension."""

    def look_up_keys(dimension: str) -> DataFrame:
        key = FOREIGN_KEYS[dimension]
        dim_keys = dimensions[dimension].select(key, F.lit(True).alias("IsKnown"))
        fact_keys = (
            facts.groupBy("TransactionType", key)
            .agg(F.count("*").alias("Rows"))
            .join(dim_keys, key, "left")
        )
        return fact_keys.select(
            "TransactionType", F.lit(dimension).alias("Dimension"), "Rows", "IsKnown"
        )

    is_orphan = F.col("IsKnown").isNull()
    metrics = {
        "FactRows": F.sum("Rows"),
        "OrphanRows": total("Rows", is_orphan),
        "OrphanKeys": F.count_if(is_orphan),
    }
    group_key = ["TransactionType", "Dimension"]
    key_counts = reduce(DataFrame.unionByName, map(look_up_keys, FOREIGN_KEYS))
    pair_metrics = key_counts.groupBy(group_key).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    all_pairs = create_literal_table(
        facts.sparkSession,
        [
            (txn_type, fact, dimension)
            for txn_type, fact in FACT_NAMES.items()
            for dimension in FOREIGN_KEYS
        ],
        schemas.schema(
            TransactionType=schemas.STRING,
            Fact=schemas.STRING,
            Dimension=schemas.STRING,
        ),
    )
    report = all_pairs.join(F.broadcast(pair_metrics), group_key, "left").fillna(0)
    return report.select(
        "Fact", "Dimension", *metrics, (F.col("OrphanRows") == 0).alias("Passed")
    )


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Deduplicate lines across deliveries, keeping the lowest DeliveryID for each."""

    def keep_first_delivery(df: DataFrame) -> DataFrame:
        return df.groupBy(*LINE_COLUMNS).agg(F.min("DeliveryID").alias("DeliveryID"))

    return merge_duplicates(feed, "InvoiceNo", keep_first_delivery, LINE_COLUMNS)


def filter_new_lines(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the `incoming` lines absent from `history`, using a null-safe anti join on all eight columns."""
    existing = history.select(
        *(F.col(name).alias(f"Seen{name}") for name in LINE_COLUMNS)
    )
    return incoming.join(
        existing,
        [F.col(name).eqNullSafe(F.col(f"Seen{name}")) for name in LINE_COLUMNS],
        "left_anti",
    )


def load_report(feed: DataFrame, new_lines: DataFrame, log: DataFrame) -> DataFrame:
    """Summarise each delivery: duplicates, rejects, added sales and returns, and lines no newer than the log."""
    latest_log_date = log.agg(F.max("InvoiceDate")).scalar()
    classified = new_lines.withColumns(
        {
            "IsSale": lines.is_sale(),
            "IsReturn": lines.is_return(),
            "IsOld": F.col("InvoiceDate") <= latest_log_date,
        }
    )
    is_sale = F.col("IsSale")
    is_return = F.col("IsReturn")
    value = lines.booked_value()
    added = classified.groupBy("DeliveryID").agg(
        F.count("*").alias("New"),
        F.count_if(is_sale).alias("SalesAdded"),
        F.count_if(is_return).alias("ReturnsAdded"),
        F.count_if((is_sale | is_return) & F.col("IsOld")).alias("BackDated"),
        (total(value, is_sale) - total(value, is_return)).alias("NetRevenueAdded"),
    )
    received = feed.groupBy("DeliveryID").agg(F.count("*").alias("Received"))
    return (
        received.join(added, "DeliveryID", "left")
        .fillna(0)
        .select(
            "DeliveryID",
            "Received",
            (F.col("Received") - F.col("New")).alias("Repeated"),
            (F.col("New") - F.col("SalesAdded") - F.col("ReturnsAdded")).alias(
                "Rejected"
            ),
            "SalesAdded",
            "ReturnsAdded",
            "BackDated",
            "NetRevenueAdded",
        )
    )


def merge_report(
    before: DataFrame, after: DataFrame, key: str, previous: str
) -> DataFrame:
    """Return `after` with each row's Action ('insert', 'update' or 'same') and old value of column `previous`."""
    row_struct = F.struct(*after.columns)
    joined = after.join(before.select(key, row_struct.alias("Before")), key, "left")
    action = (
        F.when(F.col("Before").isNull(), "insert")
        .when(F.col("Before") == row_struct, "same")
        .otherwise("update")
    )
    return joined.withColumns(
        {"Action": action, f"Previous{previous}": F.col("Before")[previous]}
    ).drop("Before")


def restated_cells(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the cohort cells whose count differs between two versions, treating missing cells as 0."""
    old = before.withColumnRenamed("ActiveCustomers", "ActiveBefore")
    new = after.withColumnRenamed("ActiveCustomers", "ActiveAfter")
    return (
        old.join(new, list(key), "full")
        .fillna(0)
        .filter(F.col("ActiveBefore") != F.col("ActiveAfter"))
    )

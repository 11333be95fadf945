"""Command-line interface. Exits with status 0 on success, 1 if a data quality check fails and 2 on invalid input."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import InputError
from tillroll.operators import cleaning, model
from tillroll.operators.dashboard import Slicers
from tillroll.operators.quality import Limits
from tillroll.plans import lists, reports
from tillroll.plans.ingest import ingest
from tillroll.plans.refresh import (
    BUILT,
    BUILD_SPECS,
    STAGES,
    Refresh,
    summarise_tables,
    report_line_counts,
)
from tillroll.plans.update import load_deliveries
from tillroll.plans.validate import validate
from tillroll.queries.catalog import QUERIES
from tillroll.session import build_session
from tillroll.sources import folders, formats
from tillroll.sources.inputs import Lookups, read_feed, read_log
from tillroll.sources.invoice_files import read_export_folder
from tillroll.sources.scratch import checkpoint, tidied
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.clean_table import keep_clean_table
from tillroll.streaming.customer_metrics import start_customer_metrics_stream
from tillroll.streaming.daily_kpis import keep_daily_kpis
from tillroll.streaming.deliveries import read_deliveries

logger = logging.getLogger(__name__)

OK, CHECKS_FAILED, BAD_INPUT = 0, 1, 2
# A refresh saves its log, lookups and top-products options to this file so incremental loads can reuse them.
SETTINGS_FILE = "_settings"

_OPTIONS = {
    "--log": {"help": "the raw invoice log: a file or a folder"},
    "--log-format": {
        "choices": formats.INPUT_FORMATS,
        "default": "parquet",
        "help": "csv-lines is CSV without line breaks inside values, which many tasks can read at once",
    },
    "--feed": {"help": "the Parquet file or folder of deliveries"},
    "--lookups": {
        "help": "folder of country_codes, service_codes and segment_catalog (default: built-in lists)"
    },
    "--output": {"help": "the folder in which each table gets a folder of its own"},
    "--warehouse": {"help": "the output folder of a refresh"},
    "--format": {
        "choices": formats.FORMATS,
        "default": "parquet",
        "help": "how tables are written",
    },
    "--min-rows": {
        "type": int,
        "default": Limits.min_rows,
        "help": "fewest plausible clean lines (%(default)s)",
    },
    "--max-rows": {
        "type": int,
        "default": Limits.max_rows,
        "help": "most plausible clean lines (%(default)s)",
    },
    "--stages": {
        "nargs": "+",
        "choices": [*STAGES, *BUILD_SPECS],
        "metavar": "STAGE",
        "help": f"run only these stages ({', '.join(STAGES)}) or tables",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the tables that an earlier run finished",
    },
    "--top-products": {
        "type": int,
        "help": f"products per segment ({Refresh.products_per_segment})",
    },
    "--exports": {"help": "the folder of CSV exports"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
    },
    "--data": {"help": "folder of the input tables, each as <name>.parquet"},
    "--segment": {"help": "only customers of this segment"},
    "--country": {"help": "only customers with this home country"},
    "--preview": {
        "type": int,
        "default": 20,
        "help": "rows to show where there is no --output (%(default)s)",
    },
    "--month": {"help": "only this month, as yyyy-MM"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        with tidied(spark := spark or build_session(options.master)):
            return options.run(spark, options)
    except (InputError, AnalysisException) as error:
        logger.error("%s", error)
        return BAD_INPUT


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Build the fourteen tables from a raw log and validate them. The tables are kept even if a check fails."""
    warehouse = Warehouse(spark, options.output, options.format)
    job = _build_refresh_job(warehouse, options)
    actions = job.run(options.stages or STAGES, options.resume)
    if actions.get("clean_retail") == BUILT:
        report_line_counts(job.log, warehouse)
        _save_settings(warehouse, options)
    _print_table(summarise_tables(warehouse, actions))
    return (
        _run_validation(warehouse, options)
        if all(map(warehouse.has, BUILD_SPECS))
        else OK
    )


def _validate(spark: SparkSession, options: Namespace) -> int:
    """Run the 28 data quality checks on an existing warehouse and report the reason for each failure."""
    return _run_validation(Warehouse(spark, options.warehouse), options, options.output)


def _reconcile(spark: SparkSession, options: Namespace) -> int:
    """Reconcile the fact tables with the clean table by month. Fail if the row counts differ."""
    warehouse = Warehouse(spark, options.warehouse)
    monthly_df = checkpoint(
        model.reconcile_facts(
            warehouse.read("clean_retail"), reports.read_facts(warehouse)
        )
    )
    sorted_df = monthly_df.orderBy("Month", "TransactionType")
    if options.output:
        formats.replace(
            sorted_df,
            folders.join(options.output, "fact_reconciliation"),
            options.format,
        )
    _print_table(sorted_df)
    return (
        OK if monthly_df.filter("CleanLines != FactRows").isEmpty() else CHECKS_FAILED
    )


def _ingest(spark: SparkSession, options: Namespace) -> int:
    """Load a folder of CSV exports into a typed log, and quarantine malformed records."""
    accepted_df, quarantined_df = ingest(
        read_export_folder(spark, options.exports), options.output
    )
    logger.info(
        "accepted %d records and quarantined %d",
        accepted_df.count(),
        quarantined_df.count(),
    )
    return OK


def _rejects(spark: SparkSession, options: Namespace) -> int:
    """Write every raw line dropped during cleaning, with its rejection reason."""
    rejected_df = lists.quarantine_rejects(
        _log(spark, options), options.output, options.format
    )
    _print_table(rejected_df.groupBy("Reason").count())
    return OK


def _profile(spark: SparkSession, options: Namespace) -> int:
    """Profile a raw log: completeness, anomalies, returns, products, time, geography, customers and outliers."""
    reports.publish_raw_profile(
        _log(spark, options),
        Lookups(spark, options.lookups),
        options.output,
        options.format,
    )
    return OK


def _review(spark: SparkSession, options: Namespace) -> int:
    """Write segment, country, product and cohort reports from an existing warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    reports.publish_segment_review(
        warehouse, Lookups(spark, options.lookups), options.output, options.format
    )
    return OK


def _dashboard(spark: SparkSession, options: Namespace) -> int:
    """Write the dashboard tables from the stored model, filtered by the given slicers."""
    warehouse = Warehouse(spark, options.warehouse)
    slicers = Slicers(options.segment, options.month, options.country)
    reports.publish_dashboard(warehouse, options.output, slicers, options.format)
    return OK


def _audience(spark: SparkSession, options: Namespace) -> int:
    """Write each segment's contact list, with the recommended action and each customer's top products."""
    read_table = Warehouse(spark, options.warehouse).read
    sales_df = cleaning.sales(read_table("clean_retail"))
    lookups = Lookups(spark, options.lookups)
    lists.export_audience(
        sales_df, read_table("customer_rfm"), lookups, options.output, options.format
    )
    return OK


def _load(spark: SparkSession, options: Namespace) -> int:
    """Load deliveries into the fourteen tables and validate them. Requires --log if no refresh has run yet."""
    file_format = (
        Warehouse(spark, options.output).format_of("clean_retail") or options.format
    )
    warehouse = Warehouse(spark, options.output, file_format)
    job = _build_refresh_job(warehouse, _with_saved_settings(warehouse, options))
    _print_table(
        load_deliveries(job, read_feed(spark, options.feed)).orderBy("DeliveryID")
    )
    return _run_validation(warehouse, options)


def _stream_clean(spark: SparkSession, options: Namespace) -> int:
    """Append incoming lines to a clean table with exactly-once semantics."""
    keep_clean_table(
        read_deliveries(spark, options.feed), options.output, options.every
    ).awaitTermination()
    return OK


def _stream_kpis(spark: SparkSession, options: Namespace) -> int:
    """Incrementally update daily revenue, orders and returns."""
    keep_daily_kpis(
        read_deliveries(spark, options.feed), options.output, options.every
    ).awaitTermination()
    return OK


def _stream_customers(spark: SparkSession, options: Namespace) -> int:
    """Incrementally update each customer's purchase totals, using the log as the initial state."""
    stream_df = read_deliveries(spark, options.feed)
    start_customer_metrics_stream(
        stream_df, _log(spark, options), options.output, options.every
    ).awaitTermination()
    return OK


def _query(spark: SparkSession, options: Namespace) -> int:
    """Run a named query and write the result or preview its first rows."""
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        formats.replace(
            result_df, folders.join(options.output, options.name), options.format
        )
    else:
        result_df.show(options.preview, truncate=False)
    return OK


def _log(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_log(spark, options.log, options.log_format)


def _build_refresh_job(warehouse: Warehouse, options: Namespace) -> Refresh:
    log_df = _log(warehouse.spark, options) if options.log else None
    top_products = (
        Refresh.products_per_segment
        if options.top_products is None
        else options.top_products
    )
    return Refresh(
        warehouse, Lookups(warehouse.spark, options.lookups), log_df, top_products
    )


def _save_settings(warehouse: Warehouse, options: Namespace) -> None:
    spark = warehouse.spark
    log, lookups = (
        path and folders.get_qualified_path(spark, path)
        for path in (options.log, options.lookups)
    )
    settings = {
        "log": log,
        "log_format": options.log_format,
        "lookups": lookups,
        "top_products": options.top_products,
    }
    folders.write_text(
        spark, folders.join(warehouse.root, SETTINGS_FILE), json.dumps(settings)
    )


def _with_saved_settings(warehouse: Warehouse, options: Namespace) -> Namespace:
    """Fill unset options from the saved refresh settings. A missing log is skipped, as only the first load needs it."""
    saved = json.loads(
        folders.read_text(warehouse.spark, folders.join(warehouse.root, SETTINGS_FILE))
        or "{}"
    )
    defaults = {
        name: saved.get(name)
        for name in ("lookups", "top_products")
        if getattr(options, name) is None
    }
    if (
        not options.log
        and saved
        and folders.has_glob_match(warehouse.spark, saved["log"])
    ):
        defaults |= {"log": saved["log"], "log_format": saved["log_format"]}
    return Namespace(**(vars(options) | defaults))


def _run_validation(
    warehouse: Warehouse, options: Namespace, output_dir: str | None = None
) -> int:
    validation = validate(warehouse, Limits(options.min_rows, options.max_rows))
    findings_df = validation.findings.orderBy("CheckName", "Subject")
    _print_table(validation.report)
    if output_dir:
        formats.replace(
            validation.report,
            folders.join(output_dir, "quality_report"),
            options.format,
        )
        formats.replace(
            findings_df, folders.join(output_dir, "quality_findings"), options.format
        )
    elif not validation.ok:
        _print_table(findings_df)
    return OK if validation.ok else CHECKS_FAILED


def _print_table(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time to the driver."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")
    print()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Customer analytics for retail invoice logs."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8] (default: as submitted)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, func: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__, formatter_class=formatter
        )
        subparser.set_defaults(run=func)
        for flag in (*required.split(), *optional.split()):
            subparser.add_argument(
                flag, required=flag in required.split(), **_OPTIONS[flag]
            )
        return subparser

    limits = "--min-rows --max-rows"
    inputs = "--log --log-format --lookups"
    add_command(
        "refresh",
        _refresh,
        "--output",
        f"{inputs} --format --stages --resume --top-products {limits}",
    )
    add_command("validate", _validate, "--warehouse", f"--output --format {limits}")
    add_command("reconcile", _reconcile, "--warehouse", "--output --format")
    add_command("ingest", _ingest, "--exports --output")
    add_command("rejects", _rejects, "--log --output", "--log-format --format")
    add_command(
        "profile", _profile, "--log --output", "--log-format --lookups --format"
    )
    add_command("review", _review, "--warehouse --output", "--lookups --format")
    add_command(
        "dashboard",
        _dashboard,
        "--warehouse --output",
        "--segment --month --country --format",
    )
    add_command("audience", _audience, "--warehouse --output", "--lookups --format")
    add_command(
        "load", _load, "--feed --output", f"{inputs} --format --top-products {limits}"
    )
    add_command("stream-clean", _stream_clean, "--feed --output", "--every")
    add_command("stream-kpis", _stream_kpis, "--feed --output", "--every")
    add_command(
        "stream-customers",
        _stream_customers,
        "--log --feed --output",
        "--log-format --every",
    )
    query_parser = add_command("query", _query, "--data", "--output --format --preview")
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {func.__doc__}" for name, func in QUERIES.items()
    )
    return parser

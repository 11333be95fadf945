"""Tests for input readers, table storage and scratch folder selection."""

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_rows_equal
from tests.samples import line, log
from tillroll import schemas
from tillroll.errors import MissingColumnsError, MissingTableError
from tillroll.plans.ingest import ingest
from tillroll.sources import folders, scratch
from tillroll.sources.inputs import read_log
from tillroll.sources.invoice_files import HEADER, parse_records, read_export_folder
from tillroll.sources.journal import Journal, JournalTable
from tillroll.sources.warehouse import TABLES, Warehouse


def test_read_log_rejects_missing_columns(spark, tmp_path):
    log(spark, samples.SHOP_LINES).drop("Country", "UnitPrice").write.parquet(
        str(tmp_path / "log")
    )
    with pytest.raises(MissingColumnsError, match="UnitPrice, Country"):
        read_log(spark, str(tmp_path / "log"))


def test_read_log_casts_spreadsheet_types_to_schema(spark, tmp_path):
    spreadsheet_columns = {
        "InvoiceNo": F.col("InvoiceNo").cast("int"),
        "UnitPrice": F.col("UnitPrice").cast("double"),
        "CustomerID": F.coalesce(
            F.col("CustomerID").cast("double"), F.lit(float("nan"))
        ),
        "Note": F.lit("ignored"),
    }
    lines = [*samples.SHOP_LINES[:13], line(price="2.55", customer=12_345_678_901)]
    log(spark, lines).withColumns(spreadsheet_columns).write.parquet(
        str(tmp_path / "log")
    )
    log_df = read_log(spark, str(tmp_path / "log"))
    assert log_df.schema.simpleString() == schemas.LOG.simpleString()
    assert_rows_equal(log_df.collect(), lines)


def test_read_log_maps_csv_columns_by_header(spark, tmp_path):
    text = (
        "Country,InvoiceNo,Extra,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\r\n"
        'France,001,x,10A," 6"" FRAME, OAK ",2,2011-03-27 01:30:00,1.5,17850.0\r\n'
        ',2,x,10A,,"",2011-01-05 10:00,,\r\n'
    )
    (tmp_path / "log.csv").write_bytes(text.encode())
    assert read_log(spark, str(tmp_path / "log.csv"), "csv").collect() == [
        line("001", "10A", ' 6" FRAME, OAK ', 2, "2011-03-27 01:30", "1.5", 17850),
        line("2", name=None, quantity=None, price=None, customer=None, country=None),
    ]


@pytest.mark.parametrize("customer", ["7.5", "n/a"])
def test_invalid_customer_id_raises_instead_of_becoming_null(spark, tmp_path, customer):
    (tmp_path / "log.csv").write_text(
        f"{HEADER}\n1,10A,MUG,2,2011-01-05 10:00:00,1.5,{customer},France\n"
    )
    with pytest.raises(Exception, match=f"CustomerID is not a bigint: {customer}"):
        read_log(spark, str(tmp_path / "log.csv"), "csv").collect()


@pytest.mark.parametrize(
    ("column", "value"), [("Quantity", 2.5), ("CustomerID", 7.5), ("UnitPrice", 0.0004)]
)
def test_read_log_rejects_lossy_numeric_casts(spark, tmp_path, column, value):
    log(spark, [line()]).withColumn(column, F.lit(value)).write.parquet(
        str(tmp_path / "log")
    )
    with pytest.raises(Exception, match=f"{column} is not a"):
        read_log(spark, str(tmp_path / "log")).collect()


def test_read_log_tolerates_floating_point_error(spark, tmp_path):
    log(spark, [line()]).withColumn("UnitPrice", F.lit(0.1 + 0.2)).write.parquet(
        str(tmp_path / "log")
    )
    assert read_log(spark, str(tmp_path / "log")).collect() == [line(price="0.3")]


def test_csv_lines_input_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "8k")
    records = "".join(
        f'{n},10A,"6"" FRAME, OAK",1,2011-01-05 10:00:00,10,1,France\n'
        for n in range(1000)
    )
    (tmp_path / "log.csv").write_text(f"{HEADER}\n{records}")
    log_df = read_log(spark, str(tmp_path / "log.csv"), "csv-lines")
    assert log_df.select(F.spark_partition_id()).distinct().count() > 4
    assert_rows_equal(
        log_df.collect(), [line(n, name='6" FRAME, OAK') for n in range(1000)]
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_warehouse_round_trip_preserves_values(spark, tmp_path, file_format):
    lines = [
        line(text or "", text or "", text, country=text)
        for text in samples.EDGE_CASE_TEXTS * 2
    ]
    lines += [
        line(quantity=None, price=None, customer=None, at="2011-03-27 01:30:00.000001"),
        line(
            quantity=-(2**63),
            price="-999999999.999",
            customer=2**63 - 1,
            at="1500-03-01",
        ),
        line("0" * 30, name="nul\0byte"),
    ]
    clean_df = log(spark, lines).withColumn("TransactionType", F.col("Description"))
    warehouse = Warehouse(spark, tmp_path, file_format)
    warehouse.write("clean_retail", clean_df)
    assert_rows_equal(warehouse.read("clean_retail").collect(), clean_df.collect())
    assert_rows_equal(
        Warehouse(spark, tmp_path).read_as_found("clean_retail").collect(),
        clean_df.collect(),
    )


def test_table_without_success_marker_is_treated_as_missing(spark, shop, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    writer = shop.read("dim_date").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(warehouse.path("dim_date"))
    assert not warehouse.has("dim_date")
    with pytest.raises(MissingTableError, match="dim_date"):
        warehouse.read("dim_date")


def test_table_is_treated_as_missing_after_interrupted_overwrite(
    spark, shop, tmp_path, monkeypatch
):
    def failing_replace(*_args):
        raise InterruptedError

    warehouse = Warehouse(spark, tmp_path)
    dim_date_df = shop.read("dim_date")
    warehouse.write("dim_date", dim_date_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tillroll.sources.formats.replace", failing_replace)
        warehouse.write("dim_date", dim_date_df)
    assert (
        tmp_path / "model" / "dim_date" / "_SUCCESS"
    ).exists() and not warehouse.has("dim_date")
    warehouse.write("dim_date", dim_date_df)
    assert warehouse.has("dim_date")


def test_stored_tables_can_be_queried_in_sql(spark, shop):
    assert shop.register_views() == list(TABLES)
    query = "SELECT sum(Revenue) FROM fact_sales JOIN dim_customer USING (CustomerID) WHERE Segment = 'Champions'"
    assert spark.sql(query).collect() == [(425,)]


def test_parse_records_classifies_malformed_records(spark):
    parsed_df = parse_records(
        samples.table(spark, samples.EXPORT_RECORDS, "LineText string, Expected string")
    )
    assert (
        parsed_df.filter("Outcome != Expected").select("LineText", "Outcome").collect()
        == []
    )


def test_ingest_splits_exports_into_accepted_and_quarantined_records(spark, tmp_path):
    exports_dir = tmp_path / "in box"
    (exports_dir / "2011-01").mkdir(parents=True)
    valid_record = '"1",10a,"6"" FRAME, OAK",2,2011-01-05 10:00:00,1.5,7.0,'
    text = f"\N{BYTE ORDER MARK}{HEADER}\r\n{valid_record}\r\n\r\n{valid_record}\r\n1,2"
    (exports_dir / "2011-01" / "a+b 50%.csv").write_bytes(text.encode())
    (exports_dir / "notes.txt").write_text("not an export")

    accepted_df, quarantined_df = ingest(
        read_export_folder(spark, exports_dir), str(tmp_path / "out")
    )
    values = (
        "1",
        "10a",
        '6" FRAME, OAK',
        2,
        datetime(2011, 1, 5, 10),
        Decimal("1.500"),
        7,
        None,
    )
    assert accepted_df.collect() == [("2011-01/a+b 50%.csv", *values)] * 2
    assert quarantined_df.collect() == [("2011-01/a+b 50%.csv", "1,2", "BadShape")]
    assert (
        read_log(spark, str(tmp_path / "out" / "records" / "Table=accepted")).collect()
        == [values] * 2
    )


def test_journal_reads_only_committed_loads(spark, tmp_path):
    schema = schemas.schema(k=schemas.LONG, v=schemas.STRING)
    tables = [
        JournalTable("added", schema),
        JournalTable("keyed", schema, key=("k",)),
        JournalTable("whole", schema, snapshot=True),
    ]
    journal = Journal(spark, tmp_path)

    def write_load(rows: list[tuple], fail_before_commit: bool = False) -> None:
        with journal.new_load() as load:
            for table in tables:
                load.write(table, samples.table(spark, rows, schema))
            if fail_before_commit:
                raise InterruptedError

    def read_tables() -> list[list]:
        return [sorted(journal.read(table).collect()) for table in tables]

    assert read_tables() == [[], [], []]
    write_load([(1, "a"), (2, "a")])
    with pytest.raises(InterruptedError):
        write_load([(3, "lost")], fail_before_commit=True)
    assert read_tables() == [[(1, "a"), (2, "a")]] * 3
    write_load([(2, "b")])
    assert read_tables() == [
        [(1, "a"), (2, "a"), (2, "b")],
        [(1, "a"), (2, "b")],
        [(2, "b")],
    ]


def test_keyed_table_is_read_from_latest_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillroll.sources.journal.COMPACT_EVERY", 3)
    keyed_table = JournalTable(
        "keyed", schemas.schema(k=schemas.LONG, v=schemas.LONG), key=("k",)
    )
    journal = Journal(spark, tmp_path)
    for load_index, key in enumerate([1, 2, 3, 2, 3]):
        with journal.new_load() as load:
            load.write(
                keyed_table,
                samples.table(spark, [(key, load_index)], keyed_table.schema),
            )
    assert sorted(journal.read(keyed_table).collect()) == [(1, 0), (2, 3), (3, 4)]
    assert {path.split("/")[-2] for path in journal.read(keyed_table).inputFiles()} == {
        "load=3",
        "load=4",
    }
    assert sorted(journal.read(keyed_table, loads=3).collect()) == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_compaction_merges_partial_aggregates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillroll.sources.journal.COMPACT_EVERY", 2)
    agg_table = JournalTable(
        "tally",
        schemas.schema(n=schemas.LONG),
        add_up=lambda df: df.agg(F.sum("n").alias("n")),
    )
    journal = Journal(spark, tmp_path)
    for count in (1, 10, 100, 1000):
        with journal.new_load() as load:
            load.write(agg_table, samples.table(spark, [(count,)], agg_table.schema))
    assert sorted(journal.read(agg_table).collect()) == [(111,), (1000,)]


def test_scratch_cleanup_deletes_only_tables_created_in_context(spark):
    existing_df = scratch.materialize_to_parquet(spark.range(3))
    with scratch.tidied(spark):
        job_files = scratch.materialize_to_parquet(existing_df).inputFiles()
    assert (
        job_files
        and not any(folders.is_file(spark, path) for path in job_files)
        and existing_df.count() == 3
    )


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a mock YARN session, since tests cannot start a real cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda folder: checkpoint_dirs.append(
            f"{folder}/application-{len(checkpoint_dirs)}"
        ),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs://shared/scratch"})
    session.sparkContext.setCheckpointDir("file:/local/disk")
    assert scratch.get_scratch_folder(session) == "hdfs://shared/scratch/application-2"
    assert scratch.new_scratch_path(session, "table").startswith(
        "hdfs://shared/scratch/application-2/table-"
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_folder(mock_cluster_session({}))

"""Small transaction logs for tests. All records, names and data errors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.operators import cleaning
from tillroll.sources import defaults
from tillroll.sources.invoice_files import HEADER


class Line(NamedTuple):
    InvoiceNo: str
    StockCode: str
    Description: str | None
    Quantity: int | None
    InvoiceDate: datetime
    UnitPrice: Decimal | None
    CustomerID: int | None
    Country: str | None


def line(
    invoice="1",
    code="10A",
    name="MUG",
    quantity=1,
    at="2011-01-05 10:00",
    price="10",
    customer=1,
    country="France",
) -> Line:
    unit_price = None if price is None else Decimal(price)
    return Line(
        str(invoice),
        code,
        name,
        quantity,
        datetime.fromisoformat(str(at)),
        unit_price,
        customer,
        country,
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def log(spark: SparkSession, lines: Iterable[Line]) -> DataFrame:
    return table(spark, lines, schemas.LOG)


def make_sales_df(spark: SparkSession, lines: Iterable[Line]) -> DataFrame:
    return cleaning.sales(cleaning.clean_transactions(log(spark, lines)))


def make_delivery(delivery_id: int, lines: Iterable[Line]) -> list[tuple]:
    return [
        (delivery_id, datetime(2012, 3, 1) + timedelta(days=delivery_id), *row)
        for row in lines
    ]


def feed(spark: SparkSession, *deliveries: list[tuple]) -> DataFrame:
    return table(spark, [row for rows in deliveries for row in rows], schemas.FEED)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_data_folder(
    data_dir: Path,
    lines: Iterable[Line] = (),
    feed_rows: Iterable[tuple] = (),
    csv_records: Iterable[str] = (),
    catalog: Iterable[tuple] = defaults.SEGMENT_CATALOG,
) -> str:
    file_lines = [
        (f"export_{line_no % 3}.csv", line_no, text)
        for line_no, text in enumerate(csv_records, start=1)
    ]
    for name, rows, schema in (
        ("invoice_lines", lines, schemas.LOG),
        ("invoice_feed", feed_rows, schemas.FEED),
        ("invoice_files", file_lines, schemas.FILE_LINES),
        ("country_codes", defaults.COUNTRY_CODES, schemas.COUNTRY_CODES),
        ("service_codes", defaults.SERVICE_CODES, schemas.SERVICE_CODES),
        ("segment_catalog", catalog, schemas.SEGMENT_CATALOG),
    ):
        write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


HOME_COUNTRY = "United Kingdom"

# Seven customers with purchases, one guest (null CustomerID) and one customer with only returns.
SHOP_LINES = [
    line(200001, "10001A", "MUG", 10, "2011-01-05 10:00", "10", 1, HOME_COUNTRY),
    line(200002, "10002A", "LAMP", 5, "2011-02-07 11:00", "20", 1, HOME_COUNTRY),
    line(200003, "10001A", "MUG", 10, "2011-04-20 12:00", "10", 1, HOME_COUNTRY),
    line(200004, "10001A", "MUG", 2, "2011-01-31 09:00", "10", 2, "France"),
    line(200005, "10002A", "LAMP", 1, "2011-02-01 09:00", "20", 2, "France"),
    line(200006, "POST", "POSTAGE", 1, "2011-01-12 14:00", "15", 3, "Germany"),
    line(200007, "10002A", "LAMP", 3, "2011-02-14 10:00", "20", 4, HOME_COUNTRY),
    line(200008, "10001A", "MUG", 2, "2011-03-15 10:00", "10", 4, HOME_COUNTRY),
    line(200009, "10001A", "BLUE MUG", 4, "2011-03-01 16:00", "10", 5, "Atlantis"),
    line(200010, "gift_0001", "VOUCHER", 1, "2011-03-10 08:00", "25", 6, HOME_COUNTRY),
    line(200011, "10002A", "LAMP", 5, "2011-04-19 18:00", "20", 6, HOME_COUNTRY),
    line(200012, "10001A", "MUG", 1, "2011-03-28 13:00", "10", 7, HOME_COUNTRY),
    line(200013, "10001A", "MUG", 5, "2011-04-25 10:00", "10", None, HOME_COUNTRY),
    line("C200014", "10001A", "MUG", -2, "2011-04-21 10:00", "10", 1, HOME_COUNTRY),
    line("C200015", "10002A", "LAMP", -1, "2011-02-20 10:00", "20", 8, "EIRE"),
]

# Edge-case strings for CSV handling and sort order.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    '6" frame, "oak"',
    '"',
    '""',
    "back\\slash\\",
    'slash\\"quote',
    "two\nlines",
    "dos\r\nbreak",
    "lone\rreturn",
    "ends\r",
    "#hash",
    "\ttab",
    "null",
    "\\N",
    "CR\N{LATIN CAPITAL LETTER E WITH GRAVE}ME",
    "CRE\N{COMBINING GRAVE ACCENT}ME",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{WRAPPED PRESENT}",
    'long, "text" ' * 300,
]

# CSV export records covering every error type the parser distinguishes, with their expected outcomes.
_TIMESTAMP = "2011-01-05 10:00:00"
EXPORT_RECORDS = [
    ("", "Skipped"),
    (HEADER, "Skipped"),
    (f"1,10A,MUG,2,{_TIMESTAMP},1.5,7,France", "Accepted"),
    (
        f'"1"," 10a ","6"" FRAME, OAK","-2","{_TIMESTAMP}","-0.125","7.0","Kelmara, Republic of"',
        "Accepted",
    ),
    (f'1,10A,6" FRAME S\\M,,{_TIMESTAMP},,,""', "Accepted"),
    (
        f"1,10A,MUG,-0000000000000000000000009,{_TIMESTAMP},000000000000000999999999.999,9223372036854775807,",
        "Accepted",
    ),
    ("1,10A,MUG,2,2011-03-27 01:30:00,1,7,France", "Accepted"),
    ('1,10A,"' + 'say ""hi"", ' * 5000 + f'",2,{_TIMESTAMP},1,7,France', "Accepted"),
    (" ", "BadShape"),
    (f"1,10A,MUG,2,{_TIMESTAMP},1.5,7", "BadShape"),
    (f"1,10A,MUG,2,{_TIMESTAMP},1.5,7,France,", "BadShape"),
    (f'1,10A,"MUG,2,{_TIMESTAMP},1.5,7,France', "BadShape"),
    (f'1,10A,"MUG"S,2,{_TIMESTAMP},1.5,7,France', "BadShape"),
    (f'1,10A,MUG,2,{_TIMESTAMP},1.5,7,France,"open', "BadShape"),
    (f'1,10A,MUG,2,{_TIMESTAMP},1.5,7,"France""', "BadShape"),
    (",,,,,,,", "MissingRequired"),
    (f'1,"",MUG,n/a,{_TIMESTAMP},1.5,7,France', "MissingRequired"),
    (f"1,10A,MUG,+2,{_TIMESTAMP},1.5,7,France", "BadValue"),
    (f"1,10A,MUG, 2,{_TIMESTAMP},1.5,7,France", "BadValue"),
    (f"1,10A,MUG,9223372036854775808,{_TIMESTAMP},1.5,7,France", "BadValue"),
    (f'1,10A,MUG,2,{_TIMESTAMP},"2,45",7,France', "BadValue"),
    (f"1,10A,MUG,2,{_TIMESTAMP},1.2345,7,France", "BadValue"),
    (f"1,10A,MUG,2,{_TIMESTAMP},1000000000,7,France", "BadValue"),
    (f"1,10A,MUG,2,{_TIMESTAMP},.5,7,France", "BadValue"),
    (f"1,10A,MUG,2,{_TIMESTAMP},1.5,7.5,France", "BadValue"),
    (f"1,10A,MUG,2,{_TIMESTAMP},1.5,-7,France", "BadValue"),
    ("1,10A,MUG,2,2011-02-30 10:00:00,1.5,7,France", "BadValue"),
    ("1,10A,MUG,2,2011-01-05 24:00:00,1.5,7,France", "BadValue"),
    ("1,10A,MUG,2,2011-01-05 23:59:60,1.5,7,France", "BadValue"),
    ("1,10A,MUG,2,2011-01-05T10:00:00,1.5,7,France", "BadValue"),
    ("1,10A,MUG,2,0000-01-05 10:00:00,1.5,7,France", "BadValue"),
    (HEADER.lower(), "BadValue"),
]


def generate_edge_case_lines(count: int, seed: int) -> list[Line]:
    """Generate random lines with ties, nulls, duplicates, typos and extreme values, a third from one customer."""
    rng = random.Random(seed)
    prices = ["1.25", "0.005", "0.015", "2", "19.999", "20"]
    countries = [
        "France",
        "france",
        " France",
        "All",
        "Unknown",
        "",
        "\N{LATIN SMALL LETTER O WITH STROKE}y",
        None,
    ]

    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    lines: list[Line] = []
    while len(lines) < count:
        number = rng.randrange(count // 3)
        is_return = rng.random() < 0.15
        invoice_variants = (
            f"A{number}",
            f" {number}",
            f"{number}\n",
            f"0{number}",
            "C",
            "c1",
            "",
        )
        invoice = maybe_replace(f"{'C' * is_return}{number}", *invoice_variants)
        day = rng.choice([*range(60), *range(130, 480)])
        timestamp = datetime(2010, 11, 1) + timedelta(days=day, hours=rng.randrange(24))
        timestamp = maybe_replace(
            timestamp,
            "2011-03-27 01:30",
            "2011-10-30 01:30",
            "2011-05-31 23:59:59.999999",
        )
        customer = rng.choice([1, 1, None, *(rng.randrange(2, 60) for _ in range(3))])
        for _ in range(rng.choice([1, 1, 2, 3, 9])):
            item = rng.randrange(30)
            code_variants = (
                f"{item}a",
                f"\t{item}A ",
                f"\N{NO-BREAK SPACE}{item}A\N{IDEOGRAPHIC SPACE}",
            )
            row = line(
                invoice,
                maybe_replace(
                    f"{item}A",
                    *code_variants,
                    "post",
                    " POST",
                    "M",
                    "pads",
                    "gift_10",
                    "GIFT_20",
                    " ",
                ),
                maybe_replace(f"ITEM {item}", *EDGE_CASE_TEXTS, f" item {item + 1}"),
                maybe_replace(
                    (-1) ** is_return * rng.choice([1, 2, 3, 5, 7]),
                    None,
                    0,
                    -4,
                    4,
                    60_000_000_000,
                ),
                timestamp,
                maybe_replace(rng.choice(prices), None, "0", "-3", "0.001", "9999.999"),
                maybe_replace(customer, customer, customer, None, 2**62),
                maybe_replace(HOME_COUNTRY, *countries),
            )
            lines += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(lines)
    return lines

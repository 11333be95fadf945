"""Schema definitions for the input and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 3)
MONEY = DecimalType(38, 3)
CENTS = DecimalType(38, 2)

# Sentinel key for guests in the fact tables and customer dimension. Real customer IDs are positive.
GUEST_ID = -1


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LOG = schema(
    InvoiceNo=STRING,
    StockCode=STRING,
    Description=STRING,
    Quantity=LONG,
    InvoiceDate=TIMESTAMP_NTZ,
    UnitPrice=PRICE,
    CustomerID=LONG,
    Country=STRING,
)
LINE_COLUMNS = tuple(LOG.names)

FEED = schema(schema(DeliveryID=LONG, ReceivedAt=TIMESTAMP_NTZ), LOG)
FILE_LINES = schema(FileName=STRING, LineNo=LONG, LineText=STRING)

COUNTRY_CODES = schema(Country=STRING, CountryCode=STRING)
SERVICE_CODES = schema(StockCode=STRING, Meaning=STRING)
SEGMENT_CATALOG = schema(
    Segment=STRING, SortOrder=INT, Description=STRING, RecommendedAction=STRING
)

CLEAN = schema(LOG, TransactionType=STRING)
CUSTOMER_RFM = schema(
    CustomerID=LONG,
    Recency=LONG,
    Monetary=MONEY,
    Frequency=LONG,
    R_Score=INT,
    F_Score=INT,
    M_Score=INT,
    RFM_Score=INT,
    Segment=STRING,
)
COUNTRY_REVENUE = schema(
    Country=STRING, Revenue=MONEY, Orders=LONG, Customers=LONG, RevenueShare=DOUBLE
)
SEGMENT_BY_COUNTRY = schema(
    Country=STRING, Segment=STRING, Customers=LONG, Revenue=MONEY
)
PRODUCT_AFFINITY = schema(
    Segment=STRING,
    StockCode=STRING,
    Description=STRING,
    Revenue=CENTS,
    Quantity=LONG,
    Orders=LONG,
    Customers=LONG,
)
COHORT_KEY = schema(CohortMonth=STRING)
COHORT_LONG = schema(
    COHORT_KEY,
    MonthsElapsed=INT,
    CohortSize=LONG,
    ActiveCustomers=LONG,
    RetentionPct=DOUBLE,
)

DIM_DATE = schema(
    DateKey=INT,
    Date=DATE,
    Year=INT,
    Quarter=INT,
    Month=INT,
    MonthName=STRING,
    MonthYear=STRING,
    MonthYearKey=INT,
    DayOfWeek=INT,
    DayName=STRING,
)
DIM_CUSTOMER = schema(
    CUSTOMER_RFM,
    AvgOrderValue=CENTS,
    Country=STRING,
    CountryCode=STRING,
    FirstPurchaseDate=DATE,
    LastPurchaseDate=DATE,
    CohortMonth=STRING,
)
DIM_PRODUCT = schema(StockCode=STRING, Description=STRING, ProductType=STRING)
FACT = schema(
    InvoiceNo=STRING,
    StockCode=STRING,
    CustomerID=LONG,
    DateKey=INT,
    Hour=INT,
    Quantity=LONG,
    UnitPrice=PRICE,
    Revenue=CENTS,
)

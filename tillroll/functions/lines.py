"""Column expressions for classifying invoice lines and calculating their amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.exact import as_column

SALE = "Sale"
RETURN = "Return"

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Fast path: trimming with a long character list is slow, and nearly every code is plain ASCII without spaces.
    return F.when(text.rlike(r"\A[!-~]*\z"), text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def normalise_code(code: Column | str) -> Column:
    """Trim and upper-case a stock code for comparison."""
    return F.upper(strip_whitespace(code))


def has_sale_number() -> Column:
    """Check whether the invoice number contains only ASCII digits; a trailing newline does not match."""
    return F.col("InvoiceNo").rlike(r"\A[0-9]+\z")


def has_return_number() -> Column:
    """Check whether the invoice number is a capital C followed by ASCII digits."""
    return F.col("InvoiceNo").rlike(r"\AC[0-9]+\z")


def is_credit_note() -> Column:
    """Check whether the invoice number starts with C, even if the line is not a valid return."""
    return F.col("InvoiceNo").startswith("C")


def is_adjustment() -> Column:
    """Check whether the line is a ledger adjustment rather than a sale or return."""
    return F.col("InvoiceNo").startswith("A")


def is_priced() -> Column:
    """Check whether quantity and unit price are both positive, regardless of invoice type."""
    return (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def is_sale() -> Column:
    """Check whether a raw line is a valid sale."""
    return is_priced() & has_sale_number()


def is_return() -> Column:
    """Check whether a raw line is a valid return."""
    return (F.col("Quantity") < 0) & (F.col("UnitPrice") > 0) & has_return_number()


def has_type(transaction_type: str) -> Column:
    """Check whether a clean line or fact row has the given transaction type (`SALE` or `RETURN`)."""
    return F.col("TransactionType") == transaction_type


def has_customer() -> Column:
    """Check whether the line has a customer ID, which is null for guests."""
    return F.col("CustomerID").isNotNull()


def line_value() -> Column:
    """Return the exact, signed line amount: quantity times unit price."""
    return F.col("Quantity") * F.col("UnitPrice")


def booked_value() -> Column:
    """Return the booked amount: the absolute line amount, rounded half-even to cents."""
    return F.bround(F.abs(line_value()), 2)


def signed_revenue() -> Column:
    """Return a fact row's Revenue, negated for returns."""
    return F.when(has_type(SALE), F.col("Revenue")).otherwise(-F.col("Revenue"))

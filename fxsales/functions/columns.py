"""Column expressions shared by several jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and give the same result under any session time zone or ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text accepted for a rate: optional sign, digits, optional fraction
# and exponent, no spaces.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Integer text accepted in landed CSV fields.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Decimal text accepted for a CSV price (besides NaN).
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The currencies the rate job monitors.
WATCHLIST = ["EUR", "GBP", "JPY", "AUD", "CAD", "IDR", "SGD", "MYR"]

# The order statuses the sales system issues, exactly as written.
KNOWN_STATUSES = ["Shipped", "In Process", "On Hold", "Cancelled", "Resolved", "Disputed"]

SECONDS_PER_DAY = 86400
# Timestamps are counted in microseconds, in 64 bits.
MAX_EPOCH_SECONDS = 2**63 // 1_000_000 - 1


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(seconds) -> Column:
    """A timestamp from epoch seconds (an instant, independent of time zone); null beyond Spark's range."""
    s = col(seconds)
    return F.when(s.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def integer_text_to_long(text) -> Column:
    """A bigint from text that is an integer, else null."""
    t = col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def line_revenue(quantity="quantityOrdered", price="priceEach") -> Column:
    """Quantity times unit price as a double, null when either is null or the price is NaN."""
    q, p = col(quantity), col(price)
    return F.when(q.isNotNull() & p.isNotNull() & ~F.isnan(p), q.cast("double") * p)


def total_sales(quantity="quantityOrdered", price="priceEach") -> Column:
    """Quantity times unit price as a double: null when a factor is null, NaN for a NaN price."""
    return col(quantity).cast("double") * col(price)


def status_norm(status="status") -> Column:
    """Status with white-space runs (no-break space included) collapsed, trimmed, lower-cased."""
    collapsed = F.regexp_replace(col(status), r"(?U)\s+", " ")
    lowered = F.lower(F.trim(collapsed))
    return F.when(lowered == "canceled", F.lit("cancelled")).otherwise(lowered)


def split_bucket(order_number="orderNumber", line_number="orderLineNumber",
                 product_code="productCode", employee_number="employeeNumber",
                 seed: int = 42) -> Column:
    """Repeatable 0..99 bucket of an order line, independent of partitioning.

    The MD5 of ``seed|orderNumber|orderLineNumber|productCode|employeeNumber``
    (null as empty text); its first eight hex digits as an unsigned integer,
    modulo 100.
    """
    parts = [F.lit(str(seed))] + [
        F.coalesce(col(c).cast("string"), F.lit(""))
        for c in (order_number, line_number, product_code, employee_number)]
    digest = F.md5(F.concat_ws("|", *parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")

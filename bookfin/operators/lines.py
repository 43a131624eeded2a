"""Selections of priced lines: record codes, countability, billability, day scope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.operators.bookings import created_on, distinct_bookings
from bookfin.operators.keyed import join_on_key, row_count_at_most

# Cost record codes that the cost measure leaves out (they are fees, the
# add-on, internal transfers or rebates accounted elsewhere).
NON_COST_CODES = ["R", "DR", "OV", "OC", "CA", "IT", "PF", "LL"]


def record_type_in(codes) -> Column:
    return F.col("record_type").isin(list(codes))


def record_type_not_in(codes) -> Column:
    """Record code present and not listed (a NULL code never qualifies)."""
    return F.col("record_type").isNotNull() & ~F.col("record_type").isin(list(codes))


def record_type_filter(lines: DataFrame, codes=NON_COST_CODES, keep: bool = True) -> DataFrame:
    """Keep lines whose code is listed (``keep``) or present and not listed."""
    return lines.filter(record_type_in(codes) if keep else record_type_not_in(codes))


def is_billable() -> Column:
    """Billable and not a reversal."""
    return (F.col("billable") == "S") & (F.col("reversal") == "N")


def is_countable_sale() -> Column:
    """A sale line counts for revenue: not reversed, and billable when we are
    paid directly (no payment type), otherwise any coded line but hotel
    commission. Needs the booking's ``payment_type`` on the row."""
    by_payment = F.when(
        F.col("payment_type").isNull(), F.col("billable") == "S"
    ).otherwise(F.col("record_type").isNotNull() & (F.col("record_type") != "CH"))
    return (F.col("reversal") == "N") & by_payment


def is_countable_cost() -> Column:
    """A cost line counts: not reversed, and billable or paid at the hotel."""
    return (F.col("reversal") == "N") & (
        (F.col("billable") == "S") | F.col("payment_type").isNotNull()
    )


def _with_payment_type(lines: DataFrame, bookings: DataFrame) -> DataFrame:
    pay = distinct_bookings(bookings).select(*KEY, "payment_type")
    return join_on_key(lines, pay, KEY)


def countable_sale_lines(revenue_lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sale lines of existing bookings that count toward revenue measures."""
    cols = revenue_lines.columns
    return _with_payment_type(revenue_lines, bookings).filter(is_countable_sale()).select(*cols)


def countable_cost_lines(cost_lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Cost lines of existing bookings that count toward cost measures."""
    cols = cost_lines.columns
    return _with_payment_type(cost_lines, bookings).filter(is_countable_cost()).select(*cols)


def billable_lines(lines: DataFrame) -> DataFrame:
    """Billable, non-reversed lines: the base of fees and commissions."""
    return lines.filter(is_billable())


def lines_of_bookings(lines: DataFrame, bookings: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Lines whose key belongs to one of ``bookings`` (a semi-join; no fan-out).

    A day's bookings are usually few, so they are broadcast when their count is
    within ``broadcast_rows``; otherwise both sides shuffle on the key.
    """
    keys = bookings.select(*KEY).distinct()
    if row_count_at_most(keys, broadcast_rows):
        keys = F.broadcast(keys)
    return lines.join(keys, KEY, "left_semi")


def day_scoped_lines(lines: DataFrame, bookings: DataFrame, day) -> DataFrame:
    """Lines of the bookings created on calendar date ``day``."""
    return lines_of_bookings(lines, created_on(bookings, day))

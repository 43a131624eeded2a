"""Booking selection and the per-booking context the measures need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.dates import day_of, parse_day

HEADER_FLOOR = "2016-10-01"


def day_start(day) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal (comparable at the scan)."""
    return F.lit(parse_day(day).isoformat() + " 00:00:00").cast("timestamp_ntz")


def next_day_start(day) -> Column:
    return day_start(parse_day(day) + dt.timedelta(days=1))


def on_day(ts: Column, day) -> Column:
    """``ts`` falls on calendar date ``day``, written as a range the scan can prune with."""
    return (ts >= day_start(day)) & (ts < next_day_start(day))


def within_days(ts: Column, lo, hi) -> Column:
    """``ts`` falls on a calendar date in ``[lo, hi]``."""
    return (ts >= day_start(lo)) & (ts < next_day_start(hi))


def distinct_bookings(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per booking key; re-extracted copies of a booking collapse.

    Copies of a booking are identical rows, so projecting the needed columns
    first and taking distinct rows gives one row per key while hashing only
    those columns.
    """
    if columns is None:
        return bookings.dropDuplicates(KEY)
    return bookings.select(*KEY, *[c for c in columns if c not in KEY]).distinct()


def created_on(bookings: DataFrame, day) -> DataFrame:
    """Bookings created on calendar date ``day``."""
    return distinct_bookings(bookings.filter(on_day(F.col("created_ts"), day)))


def created_between(bookings: DataFrame, lo, hi) -> DataFrame:
    """Bookings created on a calendar date in ``[lo, hi]``."""
    return distinct_bookings(bookings.filter(within_days(F.col("created_ts"), lo, hi)))


def in_header_scope(floor=HEADER_FLOOR) -> Column:
    """Created on or after the floor day and a real (positive) booking number."""
    return (F.col("created_ts") >= day_start(floor)) & (F.col("booking_id") > 0)


def created_since(bookings: DataFrame, floor=HEADER_FLOOR) -> DataFrame:
    """Bookings in the header's scope: created since ``floor``, positive number."""
    return distinct_bookings(bookings.filter(in_header_scope(floor)))


def changed_between(bookings: DataFrame, lo, hi) -> DataFrame:
    """Bookings both created and modified on calendar dates in ``[lo, hi]``.

    A booking never modified has no modification date and is not selected.
    """
    cond = within_days(F.col("created_ts"), lo, hi) & within_days(F.col("modified_ts"), lo, hi)
    return distinct_bookings(bookings.filter(cond))


def rate_date(rule: Column, service_from: Column, created_ts: Column) -> Column:
    """Date a booking's lines convert at: service start for rule ``E``, else creation."""
    return F.when(rule == "E", day_of(service_from)).otherwise(day_of(created_ts))


def source_market(client_country: Column, client_market: Column) -> Column:
    """The booking's country when known, else the tour operator's market."""
    return F.coalesce(client_country, client_market)


CONTEXT_COLUMNS = [
    "currency",
    "partner_currency",
    "payment_type",
    "created_ts",
    "creation_date",
    "rate_date",
]


def booking_context(bookings: DataFrame, fx=None) -> DataFrame:
    """Per booking: currency, partner currency, payment type and conversion dates.

    With an ``FxTable`` the EUR value of one booking-currency unit at the
    creation date is added as ``eur_unit_rate``.
    """
    base = distinct_bookings(
        bookings, ["currency", "partner_currency", "payment_type", "created_ts", "rate_date_rule", "service_from"]
    )
    ctx = base.select(
        *KEY,
        "currency",
        "partner_currency",
        "payment_type",
        "created_ts",
        day_of(F.col("created_ts")).alias("creation_date"),
        rate_date(F.col("rate_date_rule"), F.col("service_from"), F.col("created_ts")).alias("rate_date"),
    )
    if fx is not None:
        ctx = fx.eur_unit_rate(ctx, F.col("currency"), F.col("creation_date"))
    return ctx

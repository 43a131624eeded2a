"""Date and timestamp columns as the extract shows them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(day: str | dt.date) -> dt.date:
    """A day given as a date, a timestamp or a text (``2016-10-31`` or ``31/10/2016``)."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.datetime.strptime(day, "%d/%m/%Y" if "/" in day else "%Y-%m-%d").date()


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp (time of day dropped)."""
    return F.to_date(ts)


def month_of(ts: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(ts), "month")


def format_or_blank(ts: Column, fmt: str) -> Column:
    """Text of a date or timestamp in ``fmt``; ``''`` when it is missing."""
    return F.coalesce(F.date_format(ts, fmt), F.lit(""))


def date_text_or_blank(ts: Column) -> Column:
    return format_or_blank(F.to_date(ts), "yyyy-MM-dd")


def timestamp_text_or_blank(ts: Column) -> Column:
    return format_or_blank(ts, "yyyy-MM-dd HH:mm:ss")


def status_date(created: Column, modified: Column, cancelled: Column) -> Column:
    """Date of the latest of creation, modification and cancellation (NULLs ignored)."""
    return F.to_date(F.greatest(created, modified, cancelled))

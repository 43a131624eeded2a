"""Finance statements over whole bookings: revaluation, revenue by month, cancellations, clients.

Each one starts from one row per booking with its transaction value, so the sale
lines are aggregated once, and ends in a small table by month, currency or client.
Only bookings with a positive number count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.dates import day_of, month_of
from bookfin.functions.money import TOTAL, round_half_up, scale_by_rate
from bookfin.operators import bookings as bk
from bookfin.operators.dimensions import with_names
from bookfin.operators.fx import FxTable
from bookfin.operators.tax import unique_rates
from bookfin.plans import measures as ms

MONTH_ENDS = [dt.date(2016, 10, 31), dt.date(2016, 11, 30), dt.date(2016, 12, 31), dt.date(2017, 1, 31), dt.date(2017, 2, 28), dt.date(2017, 3, 31), dt.date(2017, 4, 30), dt.date(2017, 5, 31), dt.date(2017, 6, 30)]


def valued_bookings(bookings: DataFrame, revenue_lines: DataFrame, fx: FxTable, columns: list[str], measures=("ttv",), tax_rates: DataFrame | None = None) -> DataFrame:
    """``columns`` and sale-line measures of each booking with a positive number."""
    real = bookings.where("booking_id > 0")
    context = bk.booking_context(real, fx)
    rates = None if tax_rates is None else unique_rates(tax_rates)
    totals = ms.revenue_totals(revenue_lines, context, rates).select(*KEY, *measures)
    values = ms.finish_booking_currency_totals(context, totals, list(measures))
    return bk.distinct_bookings(real, columns).join(values, KEY)


def _total(column: str | Column, name: str) -> Column:
    return F.sum(column).cast(TOTAL).alias(name)


def open_booking_revaluation(bookings: DataFrame, revenue_lines: DataFrame, fx_rates: DataFrame, closing_dates: list[dt.date] = MONTH_ENDS) -> DataFrame:
    """EUR value of sold but not yet travelled bookings, at the booking's rate and at the closing rate.

    A booking is open at a closing date if it was created by then, starts later and
    wasn't cancelled by then. Without either rate it adds 0 and counts in ``unconverted``.
    """
    fx = FxTable(fx_rates)
    values = valued_bookings(bookings, revenue_lines, fx, ["currency", "created_ts", "service_from", "cancelled_ts"])
    dated = values.select("currency", "ttv", "cancelled_ts", "service_from", day_of(F.col("created_ts")).alias("created"), F.explode(F.array(*map(F.lit, closing_dates))).alias("closing_date"))
    closing = F.col("closing_date")
    still = F.col("cancelled_ts").isNull() | (day_of(F.col("cancelled_ts")) > closing)
    rows = dated.where((F.col("created") <= closing) & (day_of(F.col("service_from")) > closing) & still)
    rows = fx.eur_unit_rate(rows, F.col("currency"), F.col("created"), "booked_rate")
    rows = fx.eur_unit_rate(rows, F.col("currency"), closing, "closing_rate")
    rated = F.col("booked_rate").isNotNull() & F.col("closing_rate").isNotNull()

    def in_eur(rate: str) -> Column:
        return F.when(rated, round_half_up(scale_by_rate(F.col("ttv"), F.col(rate)), 2)).otherwise(F.lit(0).cast(TOTAL))

    found = rows.groupBy("closing_date", "currency").agg(
        F.count("*").alias("bookings"), _total("ttv", "amount"), _total(in_eur("booked_rate"), "booked_eur"),
        _total(in_eur("closing_rate"), "closing_eur"), F.count_if(~rated).alias("unconverted"),
    )
    return found.select("closing_date", "currency", "bookings", "amount", "booked_eur", "closing_eur", (F.col("closing_eur") - F.col("booked_eur")).cast(TOTAL).alias("difference_eur"), "unconverted")


def revenue_by_service_month(bookings: DataFrame, revenue_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Transaction value by the months in which the nights of each stay fall.

    Cancelled bookings and those without service dates are left out. A stay without a
    night counts as one on its first day.
    """
    kept = bookings.where("cancelled_ts is null and service_from is not null and service_to is not null")
    first, last = F.col("first"), F.col("last")
    stays = valued_bookings(kept, revenue_lines, FxTable(fx_rates), ["currency", "service_from", "service_to"]).select(
        "currency", "ttv", "ttv_eur", day_of(F.col("service_from")).alias("first"),
        F.greatest(day_of(F.col("service_from")), F.date_sub(day_of(F.col("service_to")), 1)).alias("last"),
    )
    months = stays.withColumn("service_month", F.explode(F.sequence(month_of(first), month_of(last), F.expr("interval 1 month"))))
    nights = F.datediff(F.least(last, F.last_day("service_month")), F.greatest(first, F.col("service_month"))) + 1
    rows = months.withColumn("nights", nights).withColumn("all_nights", F.datediff(last, first) + 1)

    def share(value: str) -> Column:
        # At 13 decimals the quotient is far enough from any midpoint to be rounded again.
        part = F.col(value).cast("decimal(24,6)") * F.col("nights").cast("decimal(6,0)")
        return round_half_up(part / F.col("all_nights").cast("decimal(6,0)"), 6)

    return rows.groupBy("service_month", "currency").agg(
        F.count("*").alias("bookings"), F.sum("nights").alias("nights"), _total(share("ttv"), "revenue"), _total(share("ttv_eur"), "revenue_eur")
    )


def cancellation_development(bookings: DataFrame, revenue_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """For each creation month, bookings and value cancelled within so many months."""
    values = valued_bookings(bookings, revenue_lines, FxTable(fx_rates), ["created_ts", "cancelled_ts"])
    created, cancelled = month_of(F.col("created_ts")), month_of(F.col("cancelled_ts"))
    by_age = (
        values.select(created.alias("creation_month"), cancelled.alias("cancelled_month"), "ttv_eur")
        .groupBy("creation_month", "cancelled_month").agg(F.count("*").alias("n"), F.sum("ttv_eur").alias("value"))
    )

    def months_to(month: str) -> Column:
        return F.greatest(F.lit(0), F.months_between(month, "creation_month").cast("int"))

    # From here on there is one row for each pair of months, so one task can hold them all.
    everything = Window.partitionBy(F.lit(0))
    by_age = by_age.withColumn("latest", F.max("cancelled_month").over(everything)).withColumn("cancelled_at", F.when(F.col("cancelled_month").isNotNull(), months_to("cancelled_month")))
    ages = by_age.groupBy("creation_month").agg(
        F.sum("n").alias("bookings"), _total("value", "ttv_eur"), F.coalesce(F.max(months_to("latest")), F.lit(0)).alias("oldest"),
        F.collect_list(F.struct("cancelled_at", "n", "value")).alias("parts"),
    ).withColumn("age", F.explode(F.sequence(F.lit(0), F.col("oldest"))))
    part = ages.select("creation_month", "age", "bookings", "ttv_eur", F.explode("parts").alias("part"))
    due = F.col("part.cancelled_at") <= F.col("age")
    return part.groupBy("creation_month", "age", "bookings", "ttv_eur").agg(
        F.coalesce(F.sum(F.when(due, F.col("part.n"))), F.lit(0)).alias("cancelled"),
        F.coalesce(F.sum(F.when(due, F.col("part.value"))), F.lit(0)).cast(TOTAL).alias("cancelled_ttv_eur"),
    )


def tour_operator_statement(bookings: DataFrame, revenue_lines: DataFrame, tax_rates: DataFrame, fx_rates: DataFrame, tour_operators: DataFrame | None) -> DataFrame:
    """Bookings, value, commission and rebate with their taxes by client, creation month and currency."""
    values = valued_bookings(bookings, revenue_lines, FxTable(fx_rates), ["client_id", "currency", "created_ts", "cancelled_ts"], ms.REVENUE_MEASURES, tax_rates)
    groups = values.groupBy("client_id", month_of(F.col("created_ts")).alias("creation_month"), "currency").agg(
        F.count("*").alias("bookings"), F.count("cancelled_ts").alias("cancelled"), *[_total(m, m) for m in ms.REVENUE_MEASURES]
    )
    named = with_names(groups, "client_id", tour_operators, "client_id", {"customer_name": "short_name"})
    return named.select("client_id", "creation_month", "currency", "customer_name", "bookings", "cancelled", *ms.REVENUE_MEASURES)


def bookings_without_eur_rate(bookings: DataFrame, revenue_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Bookings whose EUR figures are 0 for want of a rate, by currency and rate snapshot.

    ``last_rate_date`` tells a gap in the rates from a code that never had one.
    """
    fx = FxTable(fx_rates)
    values = valued_bookings(bookings, revenue_lines, fx, ["currency", "created_ts"])
    created = day_of(F.col("created_ts"))
    rows = fx.snapshot_of(fx.rate_of(fx.rate_of(values, created, F.col("currency"), "own"), created, F.lit("EUR"), "eur"), created)
    groups = rows.where("own is null or eur is null").groupBy("currency", "snapshot_date").agg(F.count("*").alias("bookings"), _total("ttv", "amount"))
    rated = fx_rates.where(F.col("rate_type") == fx.rate_type).select(F.col("currency").alias("_code"), "rate_date").distinct()
    earlier = (F.col("currency") == F.col("_code")) & (F.col("rate_date") < F.col("snapshot_date"))
    return groups.join(rated, earlier, "left").groupBy("currency", "snapshot_date", "bookings", "amount").agg(F.max("rate_date").alias("last_rate_date"))

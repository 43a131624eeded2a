"""Statements across offices: the journal of all lines, profit and loss, settlements between companies, travel files.

Each one restricts the bookings first, reduces every fact table to one row per booking
and adds these up, so that lines never multiply each other. Only bookings with a positive
number count, but for the journal, which lists every line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.dates import day_of, month_of
from bookfin.functions.money import TOTAL, priced, truncated_ratio
from bookfin.operators import bookings as bk
from bookfin.operators.dimensions import with_offices
from bookfin.operators.extras import nonprofit_extras
from bookfin.operators.fx import FxTable
from bookfin.operators.keyed import join_on_key
from bookfin.operators.tax import unique_rates
from bookfin.plans import measures as ms
from bookfin.plans import statements
from bookfin.plans import transfer_pricing as tp
from bookfin.runtime import shared_root
from bookfin.sources.files import Tables

PROFIT_COLUMNS = ["ttv_eur", "client_commission_eur", "client_rebate_eur", "cost_eur", "gsa_commission_eur"]
TAX_COLUMNS = ["tax_ttv_eur", "tax_ttv_toms_eur", "tax_cost_eur", "tax_cost_toms_eur"]
TRANSFER_TAXES = [tp.SALES, tp.COST, tp.TOTAL_TP]


def _sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL).alias(column)


def booking_journal(tables: Tables) -> DataFrame:
    """Every sale line, cost line and agent commission with its amount in its own currency and in EUR.

    Lines without a booking stay; their EUR amount is known only if they are in EUR.
    """
    context = bk.booking_context(tables.bookings).select(*KEY, F.col("currency").alias("_booked"), "partner_currency", "creation_date")

    def lines(source: str, table: str, currency: str) -> DataFrame:
        rows = tables[table]
        amount = F.col("amount").cast(TOTAL) if "amount" in rows.columns else priced(F.col("price"))
        rows = rows.withColumn("_amount", amount)
        own = [(F.col(c) if c in rows.columns else F.lit(None).cast(kind)).alias(c) for c, kind in (("record_type", "string"), ("start_date", "date"), ("billable", "string"), ("reversal", "string"), ("extra_no", "int"))]
        line_currency = [F.col("currency").alias("_line")] if currency == "_line" else []
        rows = rows.select(*KEY, F.lit(source).alias("source"), *own, *line_currency, "_amount")
        return join_on_key(rows, context, KEY, "left").withColumn("currency", F.col(currency)).drop("_booked", "partner_currency", "_line")

    rows = reduce(DataFrame.unionByName, (lines("sale", "revenue_lines", "_booked"), lines("cost", "cost_lines", "_line"), lines("gsa", "gsa_commissions", "partner_currency")))
    fx = FxTable(tables.fx_rates)
    rows = fx.rate_of(fx.rate_of(rows, F.col("creation_date"), F.col("currency"), "_from"), F.col("creation_date"), F.lit("EUR"), "_to")
    in_eur = F.when(F.col("currency") == "EUR", F.col("_amount")).otherwise(truncated_ratio(F.col("_amount"), F.col("_from"), F.col("_to")))
    return rows.select("source", *KEY, "record_type", "start_date", "billable", "reversal", "extra_no", "currency", F.col("_amount").cast(TOTAL).alias("amount"), in_eur.cast(TOTAL).alias("amount_eur"))


def office_profit_and_loss(tables: Tables) -> DataFrame:
    """Monthly result in EUR of each operating office, each company and all together."""
    fx, rates = FxTable(tables.fx_rates), unique_rates(tables.tax_rates)
    real = tables.bookings.where("booking_id > 0")
    context = bk.booking_context(real, fx)
    values = [
        ms.revenue_measures(tables.revenue_lines, context, rates),
        ms.cost_totals(tables.cost_lines, context, rates, fx),
        ms.gsa_measures(tables.gsa_commissions, context, fx),
    ]
    found = reduce(lambda a, b: a.join(b, KEY, "left"), values, context.select(*KEY, month_of(F.col("created_ts")).alias("creation_month")))
    named = with_offices(found.withColumn("invoicing_incoming", F.lit(None).cast("int")), tables.dimension("offices"))
    rows = named.select("creation_month", F.col("operative_company").alias("company"), F.col("operative_incoming").alias("office_id"), *PROFIT_COLUMNS, *TAX_COLUMNS)
    sets = [["creation_month", "company", "office_id"], ["creation_month", "company"], ["creation_month"]]
    totals = rows.groupingSets([[F.col(c) for c in s] for s in sets], "creation_month", "company", "office_id").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("bookings"), *map(_sum, PROFIT_COLUMNS + TAX_COLUMNS)
    )
    level = F.when(F.col("_level") == 0, "office").when(F.col("_level") == 1, "company").otherwise("all")
    result = reduce(lambda a, b: a - b, map(F.col, PROFIT_COLUMNS)).cast(TOTAL)
    return totals.select(level.alias("level"), "creation_month", "company", "office_id", "bookings", *PROFIT_COLUMNS, result.alias("result_eur"), *TAX_COLUMNS)


def intercompany_settlement(tables: Tables) -> DataFrame:
    """Costs, margins and transfer-pricing taxes of bookings that one company operates and another invoices.

    Bookings with an unknown company stay, under NULL, so that they can be cleared.
    """
    rows = bk.distinct_bookings(tables.bookings.where("booking_id > 0"), ["currency", "created_ts", "invoicing_office_id"])
    named = with_offices(rows.withColumnRenamed("invoicing_office_id", "invoicing_incoming"), tables.dimension("offices"))
    same = F.coalesce(F.col("operative_company") == F.col("invoicing_company"), F.lit(False))
    between = named.where(~same).select(*KEY, "currency", "invoicing_company", "operative_company", month_of(F.col("created_ts")).alias("creation_month"), day_of(F.col("created_ts")).alias("creation_date"))
    money = ["sale", "cost", "channel_margin", "cost_margin"]
    margins = tables.service_margins.groupBy(*KEY).agg(*map(_sum, money))
    taxes = tp.transfer_pricing(
        between.select(*KEY, "currency", "creation_date"), tables.service_margins, tables.cost_lines,
        unique_rates(tables.tax_rates), nonprofit_extras(tables.extra_vouchers), FxTable(tables.fx_rates),
    ).select(*KEY, *TRANSFER_TAXES)
    found = between.join(margins, KEY, "left").join(taxes, KEY, "left")
    return found.groupBy("invoicing_company", "operative_company", "creation_month", "currency").agg(F.count(F.lit(1)).alias("bookings"), *map(_sum, money + TRANSFER_TAXES))


def travel_file_statement(tables: Tables) -> DataFrame:
    """Value, cost, travel period and open nights of each travel file, the bookings of one trip.

    Cancelled bookings are counted only. Nights are open between the first and the last day
    of the trip where no booking covers them.
    """
    file = ["booking_file_incoming", "booking_file_number"]
    chosen = tables.bookings.where("booking_id > 0 and booking_file_incoming is not null and booking_file_number is not null")
    fx = FxTable(tables.fx_rates)
    context = bk.booking_context(chosen, fx)
    revenue = ms.finish_booking_currency_totals(context, ms.revenue_totals(tables.revenue_lines, context, None).select(*KEY, "ttv"), ["ttv"])
    cost = ms.cost_totals(tables.cost_lines, context, unique_rates(tables.tax_rates), fx).select(*KEY, "cost_eur")
    rows = bk.distinct_bookings(chosen, [*file, "cancelled_ts", "service_from", "service_to"]).join(revenue.select(*KEY, "ttv_eur"), KEY, "left").join(cost, KEY, "left")
    kept, start, end = F.col("cancelled_ts").isNull(), day_of(F.col("service_from")), day_of(F.col("service_to"))
    totals = rows.groupBy(*file).agg(
        F.count(F.lit(1)).alias("bookings"), F.count("cancelled_ts").alias("cancelled"), F.count_distinct("operative_incoming").alias("offices"),
        *[F.coalesce(F.sum(F.when(kept, F.col(c))), F.lit(0)).cast(TOTAL).alias(c) for c in ("ttv_eur", "cost_eur")],
        F.min(F.when(kept, start)).alias("trip_start"), F.max(F.when(kept, end)).alias("trip_end"),
    )
    # A file has no more different periods than the calendar allows, however many bookings.
    periods = chosen.where(kept & (end > start)).select(*file, start.alias("first"), end.alias("last")).distinct()
    earlier = Window.partitionBy(*file).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.datediff("last", F.greatest("first", F.max("last").over(earlier))))
    covered = periods.withColumn("nights", fresh).groupBy(*file).agg(F.sum("nights").alias("nights"))
    open_nights = F.greatest(F.lit(0), F.datediff("trip_end", "trip_start") - F.coalesce("nights", F.lit(0)))
    return totals.join(covered, file, "left").select(*totals.columns, F.coalesce(open_nights, F.lit(0)).cast("long").alias("open_nights"))


def cancellation_provision(tables: Tables) -> DataFrame:
    """Value of each creation month that is expected to be cancelled later, from how earlier months developed."""
    shared_root(tables.spark)
    months = statements.cancellation_development(tables.bookings, tables.revenue_lines, tables.fx_rates).checkpoint()
    by_age = Window.partitionBy("creation_month").orderBy("age")
    new = F.col("cancelled_ttv_eur") - F.coalesce(F.lag("cancelled_ttv_eur").over(by_age), F.lit(0))
    grown = months.withColumns({"new": new, "last_age": F.max("age").over(Window.partitionBy("creation_month"))})
    value = F.sum("ttv_eur").cast("double")
    rates = grown.groupBy("age").agg(F.when(value == 0, 0.0).otherwise(F.sum("new").cast("double") / value).alias("rate"))
    # One row for each age in months.
    later = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    expected = rates.select("age", F.coalesce(F.sum("rate").over(later), F.lit(0.0)).alias("expected_rate"))
    found = grown.where("age = last_age").join(expected, "age")
    return found.select("creation_month", F.col("last_age").cast("int").alias("last_age"), "ttv_eur", "cancelled_ttv_eur", "expected_rate", (F.col("ttv_eur").cast("double") * F.col("expected_rate")).alias("provision_eur"))

"""Transfer-pricing taxes per booking: the columns the daily job computes itself.

From the service margins of a booking (hotel, circuit, other, transfer,
endowments, extra), every row whose tax key has a rate yields a sales part
and a cost part of included tax. Extras sold under a nonprofit campaign carry
none. The cost part also carries the *add-on*: billable ``DR`` cost lines,
converted to booking currency, counted once per booking.

Totals are rounded to the booking currency's decimals; the EUR figure converts
the unrounded total at the creation date and rounds it to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.money import CURRENCY_PLACES, TAX6, TOTAL, currency_decimals, priced, round_half_up, round_to, truncated_ratio
from bookfin.operators.extras import without_nonprofit_extras, without_nonprofit_extras_strict
from bookfin.operators.keyed import join_on_key
from bookfin.operators.tax import margin_line_tax_rates, with_margin_taxes

SALES = "tax_sales_transfer_pricing"
COST = "tax_cost_transfer_pricing"
TOTAL_TP = "tax_transfer_pricing"


def rated_margin_rows(margins: DataFrame, rates: DataFrame, pairs: DataFrame, strict: bool = False) -> DataFrame:
    """Rated margin rows minus nonprofit extras, with their three taxes.

    ``strict`` applies the ``NOT IN`` exclusion of the ledger report.
    """
    rated = margin_line_tax_rates(margins, rates)
    rated = without_nonprofit_extras_strict(rated, pairs) if strict else without_nonprofit_extras(rated, pairs)
    return with_margin_taxes(rated)


def margin_tax_totals(rows: DataFrame) -> DataFrame:
    """Per booking, the summed sales, cost and total margin tax (unrounded)."""
    return rows.groupBy(*KEY).agg(
        F.sum("sales_margin_tax").alias("sales_margin_tax"),
        F.sum("cost_margin_tax").alias("cost_margin_tax"),
        F.sum("total_margin_tax").alias("total_margin_tax"),
    )


def addon_lines(cost_lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Billable ``DR`` cost lines (reversals included) not tied to a nonprofit
    extra; a line without an extra ordinal is kept."""
    lines = cost_lines.filter((F.col("billable") == "S") & (F.col("record_type") == "DR"))
    marked = pairs.filter(F.col("extra_no").isNotNull()).withColumn("_np", F.lit(True))
    cols = lines.columns
    return lines.join(marked, KEY + ["extra_no"], "left").filter(F.col("_np").isNull()).select(*cols)


def cost_addon_totals(cost_lines: DataFrame, ctx: DataFrame, pairs: DataFrame, fx) -> DataFrame:
    """Per booking, the add-on in booking currency (unrounded).

    Each line converts from its own currency at the booking's creation date,
    cut at 5 decimals; a line that cannot convert counts 0.
    """
    lines = addon_lines(cost_lines, pairs)
    c = ctx.select(*KEY, F.col("currency").alias("booking_currency"), "creation_date")
    lines = join_on_key(lines, c, KEY)
    lines = fx.convert(
        lines,
        priced(F.col("price")),
        F.col("currency"),
        F.col("booking_currency"),
        F.col("creation_date"),
        "_addon",
        same_is_identity=False,
    )
    return lines.groupBy(*KEY).agg(F.sum(F.coalesce(F.col("_addon"), F.lit(0)).cast(TOTAL)).alias("cost_addon"))


def cost_addon(ctx: DataFrame, cost_lines: DataFrame, pairs: DataFrame, fx) -> DataFrame:
    """The add-on for every booking of ``ctx``; 0 when it has no such line."""
    return (
        ctx.select(*KEY)
        .join(cost_addon_totals(cost_lines, ctx, pairs, fx), KEY, "left")
        .select(*KEY, F.coalesce(F.col("cost_addon"), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("cost_addon"))
    )


def transfer_pricing_totals(ctx: DataFrame, margins: DataFrame, cost_lines: DataFrame, rates: DataFrame, pairs: DataFrame, fx) -> DataFrame:
    """Per booking of ``ctx``: unrounded sales, cost and total transfer-pricing tax."""
    margin = margin_tax_totals(rated_margin_rows(margins, rates, pairs))
    addon = cost_addon_totals(cost_lines, ctx, pairs, fx)
    zero = F.lit(0).cast(TOTAL)
    return (
        ctx.select(*KEY)
        .join(margin, KEY, "left")
        .join(addon, KEY, "left")
        .select(
            *KEY,
            F.coalesce(F.col("sales_margin_tax"), zero).cast(TOTAL).alias(SALES),
            (F.coalesce(F.col("cost_margin_tax"), zero) + F.coalesce(F.col("cost_addon"), zero)).cast(TOTAL).alias(COST),
            (F.coalesce(F.col("total_margin_tax"), zero) + F.coalesce(F.col("cost_addon"), zero)).cast(TOTAL).alias(TOTAL_TP),
        )
    )


def finish_transfer_pricing(ctx: DataFrame, totals: DataFrame, names: list[str], fx) -> DataFrame:
    """Round totals to the booking currency and add their EUR values.

    Currencies absent from the rate table stay unrounded. EUR converts the
    unrounded total at the creation date (cut at 5 decimals) and rounds to 2;
    a total that cannot convert gives 0.
    """
    rows = ctx.select(*KEY, "currency", "creation_date").join(totals, KEY, "inner")
    rows = fx.with_known_currency(rows, F.col("currency"), "_known")
    rows = fx.rate_of(rows, F.col("creation_date"), F.col("currency"), "_r_from")
    rows = fx.rate_of(rows, F.col("creation_date"), F.lit("EUR"), "_r_eur")
    places = F.when(F.col("_known"), currency_decimals(F.col("currency")))
    out = [F.col(k) for k in KEY]
    for n in names:
        out.append(round_to(F.col(n), places, CURRENCY_PLACES).alias(n))
        eur = round_half_up(truncated_ratio(F.col(n), F.col("_r_from"), F.col("_r_eur")), 2)
        out.append(F.coalesce(eur, F.lit(0).cast(TOTAL)).cast(TOTAL).alias(f"{n}_eur"))
    return rows.select(*out)


def transfer_pricing(ctx: DataFrame, margins: DataFrame, cost_lines: DataFrame, rates: DataFrame, pairs: DataFrame, fx) -> DataFrame:
    """Sales, cost and total transfer-pricing tax per booking, in booking
    currency and EUR."""
    totals = transfer_pricing_totals(ctx, margins, cost_lines, rates, pairs, fx)
    return finish_transfer_pricing(ctx, totals, [SALES, COST, TOTAL_TP], fx)


def distinct_subtotal_sales_tax(ctx: DataFrame, margins: DataFrame, rates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Ledger reading of the sales tax: per booking, the per-service subtotals
    under ``NOT IN`` exclusion, with equal subtotals collapsing to one before
    they are summed (unrounded, booking currency)."""
    rows = rated_margin_rows(margins, rates, pairs, strict=True)
    subtotals = rows.groupBy(*KEY, "service").agg(F.sum("sales_margin_tax").alias("_subtotal"))
    distinct_sum = (
        subtotals.select(*KEY, "_subtotal").distinct().groupBy(*KEY).agg(F.sum("_subtotal").alias("_sum"))
    )
    return (
        ctx.select(*KEY)
        .join(distinct_sum, KEY, "left")
        .select(*KEY, F.coalesce(F.col("_sum"), F.lit(0)).cast(TAX6).alias("tax_sales_distinct"))
    )

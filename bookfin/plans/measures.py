"""Booking measures: revenue, commissions, costs, fees and their taxes.

Each measure is a conditional sum per booking. Instead of one pass per measure,
every fact table is read once: the per-line values of all its measures are
computed side by side and summed in a single aggregate keyed by the booking.

* sale lines are in booking currency; totals are rounded to the currency's
  decimals, and the EUR figure is ``round(total x unit rate, 2)``;
* cost lines carry their own currency and convert line by line, to booking
  currency at the booking's rate date and to EUR at its creation date;
* agent commissions convert from the booking's partner currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfin import KEY, sqltext
from bookfin.functions.money import (
    CURRENCY_PLACES,
    TOTAL,
    included_tax,
    included_tax_exact,
    priced,
    round_currency,
    round_half_up,
    round_to,
    currency_decimals,
    scale_by_rate,
    truncated_ratio,
    truncated_ratios,
)
from bookfin.operators.keyed import join_on_key
from bookfin.operators.lines import NON_COST_CODES, is_billable, is_countable_cost, is_countable_sale, record_type_not_in
from bookfin.operators.tax import with_pct

# Sale record codes outside the transaction value (commissions, rebates,
# other adjustments and internal transfers).
NON_TTV_CODES = ["O", "V", "D", "W", "Y", "IT"]
# Sale record codes without included tax.
NON_TAXED_SALE_CODES = ["O", "D", "IT", "BT"]

# Fee measures: output name and the cost record code that carries the fee.
FEES = [
    ("fee_agency_commission", "CA"),
    ("fee_fixed_override", "OC"),
    ("fee_variable_override", "OV"),
    ("fee_hotel_commission", "CH"),
    ("fee_marketing", "L"),
    ("fee_bank", "K"),
    ("fee_platform", "PF"),
    ("fee_credit_card", "CT"),
    ("fee_withholding", "SC"),
    ("fee_local_levy", "LL"),
    ("fee_partner_commission", "I"),
]

REVENUE_MEASURES = [
    "ttv",
    "tax_ttv",
    "tax_ttv_toms",
    "client_commission",
    "tax_client_commission",
    "client_rebate",
    "tax_client_rebate",
]
COST_MEASURES = ["cost", "tax_cost", "tax_cost_toms"]
GSA_MEASURES = ["gsa_commission", "tax_gsa_commission"]


def _sum_when(cond: Column, value: Column, name: str) -> Column:
    return F.sum(F.when(cond, value.cast(TOTAL))).alias(name)


def _transfer_ok() -> Column:
    return F.col("transfer_flag").isNull() | (F.col("transfer_flag") == "N")


# ---------------------------------------------------------------- revenue


def _staged_sale_lines(lines: DataFrame, extra: list[str]) -> DataFrame:
    """Per-line predicates and values of the sale-line measures, each computed once."""
    staged = lines.select(
        *KEY,
        "record_type",
        "regime",
        "stated_tax",
        *extra,
        is_countable_sale().alias("_countable"),
        is_billable().alias("_billable"),
        _transfer_ok().alias("_transfer_ok"),
        priced(F.col("price")).alias("_amt"),
        included_tax(F.col("price"), F.col("pct")).alias("_unit_tax"),
        currency_decimals(F.col("currency")).alias("_places"),
        "start_date",
        "end_date",
        "units",
        "pax",
        "unit_type",
        "basis",
    )
    return staged.select(
        *KEY,
        "record_type",
        "regime",
        *extra,
        "_countable",
        "_billable",
        "_transfer_ok",
        "_amt",
        F.coalesce(F.col("stated_tax").cast(TOTAL), priced(F.col("_unit_tax"))).alias("_sale_tax"),
        priced(round_to(F.col("_unit_tax"), F.col("_places"), CURRENCY_PLACES)).alias("_rounded_tax_amt"),
    )


def _sale_measure_specs():
    """(name, predicate, value column) of the seven sale-line measures."""
    rec = F.col("record_type")
    countable = F.col("_countable")
    taxed = countable & record_type_not_in(NON_TAXED_SALE_CODES) & F.col("_transfer_ok")
    commission = F.col("_billable") & rec.isin("O", "V")
    rebate = F.col("_billable") & (rec == "D")
    return [
        ("ttv", countable & record_type_not_in(NON_TTV_CODES), "_amt"),
        ("tax_ttv", taxed & (F.col("regime") == "G"), "_sale_tax"),
        ("tax_ttv_toms", taxed & (F.col("regime") == "E"), "_sale_tax"),
        ("client_commission", commission, "_amt"),
        ("tax_client_commission", commission & (rec != "V"), "_rounded_tax_amt"),
        ("client_rebate", rebate, "_amt"),
        ("tax_client_rebate", rebate, "_rounded_tax_amt"),
    ]


def revenue_totals(revenue_lines: DataFrame, ctx: DataFrame, rates: DataFrame | None) -> DataFrame:
    """Unrounded per-booking sums of the seven sale-line measures.

    Without ``rates`` the tax measures see no percentage (only the value
    measures are meaningful then).

    ``ctx`` is the booking context (key, currency, payment type). Per-line
    values are staged as columns first so each is evaluated once per line.
    """
    lines = join_on_key(revenue_lines, ctx.select(*KEY, "currency", "payment_type"), KEY)
    if rates is None:
        lines = lines.withColumn("pct", F.lit(None).cast("decimal(7,4)"))
    else:
        lines = with_pct(lines, rates, "left")
    staged = _staged_sale_lines(lines, [])
    return staged.groupBy(*KEY).agg(*[_sum_when(p, F.col(v), n) for n, p, v in _sale_measure_specs()])


def revenue_totals_with_eur(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Ledger form of the sale-line measures: unrounded booking-currency sums
    and EUR sums of line values converted one by one.

    ``lines`` already carry ``currency``, ``payment_type`` and the rates
    ``_r_bk`` (booking currency) and ``_r_eur`` at the creation date.
    """
    staged = _staged_sale_lines(with_pct(lines, rates, "left"), ["currency", "_r_bk", "_r_eur"])

    in_euro = F.col("currency") == "EUR"
    values = ["_amt", "_sale_tax", "_rounded_tax_amt"]
    foreign = [(F.when(~F.coalesce(in_euro, F.lit(False)), F.col(v)), F.col("_r_bk"), F.col("_r_eur")) for v in values]
    staged = staged.withColumn("_converted", truncated_ratios(*foreign)).select(
        "*", *[F.when(in_euro, F.col(v)).otherwise(F.col("_converted")[i]).alias(f"{v}_eur") for i, v in enumerate(values)]
    )
    aggs = []
    for n, p, v in _sale_measure_specs():
        aggs += [_sum_when(p, F.col(v), n), _sum_when(p, F.col(f"{v}_eur"), f"{n}_eur")]
    return staged.groupBy(*KEY).agg(*aggs)


def finish_booking_currency_totals(ctx: DataFrame, totals: DataFrame, names: list[str]) -> DataFrame:
    """One row per booking: each total rounded to the booking currency's
    decimals, and in EUR as ``round(unrounded total x unit rate, 2)``.

    Bookings without lines get 0; a missing unit rate gives 0 in EUR.
    """
    joined = ctx.select(*KEY, "currency", "eur_unit_rate").join(totals, KEY, "left")
    out = [F.col(k) for k in KEY]
    for n in names:
        raw = F.coalesce(F.col(n), F.lit(0).cast(TOTAL))
        out.append(round_currency(raw, F.col("currency")).alias(n))
        eur = F.coalesce(round_half_up(scale_by_rate(raw, F.col("eur_unit_rate")), 2), F.lit(0).cast(TOTAL))
        out.append(eur.cast(TOTAL).alias(f"{n}_eur"))
    return joined.select(*out)


def revenue_measures(revenue_lines: DataFrame, ctx: DataFrame, rates: DataFrame) -> DataFrame:
    """The seven sale-line measures per booking, in booking currency and EUR."""
    return finish_booking_currency_totals(ctx, revenue_totals(revenue_lines, ctx, rates), REVENUE_MEASURES)


# ---------------------------------------------------------------- costs and fees


def converted_cost_lines(cost_lines: DataFrame, ctx: DataFrame, rates: DataFrame, fx) -> DataFrame:
    """Cost lines with booking context, percentage and the four rates they
    convert with: line and booking currency at the rate date, line currency and
    EUR at the creation date. Two of these rates are the same for all lines of a
    booking, so they are looked up once for each booking."""
    c = ctx.select(
        *KEY,
        F.col("currency").alias("booking_currency"),
        "payment_type",
        "rate_date",
        "creation_date",
    )
    c = fx.rate_of(c, F.col("rate_date"), F.col("booking_currency"), "_r_book_rd")
    c = fx.rate_of(c, F.col("creation_date"), F.lit("EUR"), "_r_eur_cd")
    lines = join_on_key(cost_lines, c, KEY)
    lines = with_pct(lines, rates, "left")
    lines = fx.rate_of(lines, F.col("rate_date"), F.col("currency"), "_r_line_rd")
    return fx.rate_of(lines, F.col("creation_date"), F.col("currency"), "_r_line_cd")


def cost_totals(cost_lines: DataFrame, ctx: DataFrame, rates: DataFrame, fx) -> DataFrame:
    """Per booking, unrounded sums of cost, its taxes and the eleven fees, each
    converted line by line to booking currency and to EUR.

    Per-line values are staged in three projections (amounts, then rounded
    taxes, then conversions) so every expression is evaluated once per line,
    and only for lines that need it. One function converts all amounts of a line:
    with an expression for each, the code was too long for Java to compile. Lines
    are summed by booking and record code first: a code is at most one fee, so ten
    sums do for all measures. The few codes of a booking then become its columns.
    """
    lines = converted_cost_lines(cost_lines, ctx, rates, fx)
    rec = F.col("record_type")
    exact_tax = included_tax_exact(F.col("price"), F.col("pct"))
    stage1 = lines.select(
        *KEY,
        "record_type",
        "regime",
        "currency",
        "booking_currency",
        "_r_line_rd",
        "_r_book_rd",
        "_r_line_cd",
        "_r_eur_cd",
        "start_date",
        "end_date",
        "units",
        "pax",
        "unit_type",
        "basis",
        (is_countable_cost() & record_type_not_in(NON_COST_CODES)).alias("_counted"),
        is_billable().alias("_billable"),
        _transfer_ok().alias("_transfer_ok"),
        priced(F.col("price")).alias("_amt"),
        exact_tax.alias("_tax_exact"),
        currency_decimals(F.col("booking_currency")).alias("_places"),
    )
    stage2 = stage1.select(
        *KEY,
        "record_type",
        "regime",
        "currency",
        "booking_currency",
        "_r_line_rd",
        "_r_book_rd",
        "_r_line_cd",
        "_r_eur_cd",
        "_counted",
        "_billable",
        "_transfer_ok",
        "_amt",
        priced(F.round(F.col("_tax_exact"), 6)).alias("_tax_amt"),
        priced(round_to(F.col("_tax_exact"), F.col("_places"), CURRENCY_PLACES)).alias("_fee_tax_bk"),
        priced(round_half_up(F.col("_tax_exact"), 2)).alias("_fee_tax_eur"),
    )
    counted = F.col("_counted")
    taxed = counted & F.col("_transfer_ok")
    is_fee = F.col("_billable") & rec.isin([code for _, code in FEES])
    to_booking = (F.col("_r_line_rd"), F.col("_r_book_rd"))
    to_euro = (F.col("_r_line_cd"), F.col("_r_eur_cd"))
    in_booking_currency = F.col("currency") == F.col("booking_currency")
    in_euro = F.col("currency") == "EUR"
    # Name, value, the lines that need it, and how it converts.
    conversions = [
        ("_amt_bk", F.col("_amt"), counted | is_fee, in_booking_currency, to_booking),
        ("_amt_eur", F.col("_amt"), counted | is_fee, in_euro, to_euro),
        ("_tax_bk", F.col("_tax_amt"), taxed, in_booking_currency, to_booking),
        ("_tax_eur", F.col("_tax_amt"), taxed, in_euro, to_euro),
        ("_fee_tax_bk", F.col("_fee_tax_bk"), is_fee, in_booking_currency, to_booking),
        ("_fee_tax_eur", F.col("_fee_tax_eur"), is_fee, in_euro, to_euro),
    ]
    foreign = [(F.when(needed & ~F.coalesce(same, F.lit(False)), value), *rates) for _, value, needed, same, rates in conversions]
    stage3 = stage2.withColumn("_converted", truncated_ratios(*foreign)).select(
        *KEY,
        "record_type",
        (taxed & (F.col("regime") == "G")).alias("_general"),
        (taxed & (F.col("regime") == "E")).alias("_toms"),
        counted.alias("_counted"),
        is_fee.alias("_is_fee"),
        *[
            F.when(needed, F.when(same, value).otherwise(F.col("_converted")[i])).alias(name)
            for i, (name, value, needed, same, _) in enumerate(conversions)
        ],
    )
    # Withholding lines count as a fee, and as a cost of 0.
    costs = F.col("_counted") & (rec != "SC")
    by_code = stage3.groupBy(*KEY, "record_type").agg(
        _sum_when(costs, F.col("_amt_bk"), "cost"),
        _sum_when(costs, F.col("_amt_eur"), "cost_eur"),
        _sum_when(F.col("_general"), F.col("_tax_bk"), "tax_cost"),
        _sum_when(F.col("_general"), F.col("_tax_eur"), "tax_cost_eur"),
        _sum_when(F.col("_toms"), F.col("_tax_bk"), "tax_cost_toms"),
        _sum_when(F.col("_toms"), F.col("_tax_eur"), "tax_cost_toms_eur"),
        _sum_when(F.col("_is_fee"), F.col("_amt_bk"), "_fee"),
        _sum_when(F.col("_is_fee"), F.col("_fee_tax_bk"), "_fee_tax"),
        _sum_when(F.col("_is_fee"), F.col("_amt_eur"), "_fee_eur"),
        _sum_when(F.col("_is_fee"), F.col("_fee_tax_eur"), "_fee_tax_eur"),
    )
    parts = ["_fee", "_fee_tax", "_fee_eur", "_fee_tax_eur"]
    fee = F.when(rec.isin([code for _, code in FEES]), F.struct("record_type", F.struct(*parts)))
    costs_of = [f"{m}{eur}" for m in COST_MEASURES for eur in ("", "_eur")]
    totals = by_code.groupBy(*KEY).agg(
        *[F.sum(c).cast(TOTAL).alias(c) for c in costs_of],
        F.map_from_entries(F.collect_list(fee)).alias("_fees"),
    )
    fees = [F.col("_fees")[code][part].alias(part.replace("_fee", name, 1)) for name, code in FEES for part in parts]
    return totals.select(*KEY, *costs_of, *fees)


def cost_measure_columns() -> list[str]:
    cols = []
    for m in COST_MEASURES:
        cols += [m, f"{m}_eur"]
    for name, _ in FEES:
        cols += [name, f"{name}_tax", f"{name}_eur", f"{name}_tax_eur"]
    return cols


# ---------------------------------------------------------------- agent commissions


def gsa_totals(gsa_commissions: DataFrame, ctx: DataFrame, fx) -> DataFrame:
    """Per booking, unrounded sums of agent commission and its tax, converted
    from the partner currency to booking currency at the rate date."""
    c = ctx.select(*KEY, "currency", "partner_currency", "rate_date")
    rows = join_on_key(gsa_commissions, c, KEY)
    rows = fx.rate_of(rows, F.col("rate_date"), F.col("partner_currency"), "_r_from")
    rows = fx.rate_of(rows, F.col("rate_date"), F.col("currency"), "_r_to")
    def conv(v: Column) -> Column:
        return F.when(F.col("partner_currency") == F.col("currency"), v).otherwise(
            truncated_ratio(v, F.col("_r_from"), F.col("_r_to"))
        )

    return rows.groupBy(*KEY).agg(
        F.sum(conv(F.col("amount")).cast(TOTAL)).alias("gsa_commission"),
        F.sum(conv(F.col("tax")).cast(TOTAL)).alias("tax_gsa_commission"),
    )


def gsa_measures(gsa_commissions: DataFrame, ctx: DataFrame, fx) -> DataFrame:
    return finish_booking_currency_totals(ctx, gsa_totals(gsa_commissions, ctx, fx), GSA_MEASURES)


def gsa_totals_with_eur(gsa_commissions: DataFrame, ctx: DataFrame, fx) -> DataFrame:
    """Ledger form of agent commissions: each row converts from the partner
    currency to booking currency at the rate date and to EUR at the creation
    date; sums unrounded."""
    c = ctx.select(*KEY, "currency", "partner_currency", "rate_date", "creation_date")
    rows = join_on_key(gsa_commissions, c, KEY)
    rows = fx.rate_of(rows, F.col("rate_date"), F.col("partner_currency"), "_r_from")
    rows = fx.rate_of(rows, F.col("rate_date"), F.col("currency"), "_r_to")
    rows = fx.rate_of(rows, F.col("creation_date"), F.col("partner_currency"), "_r_from_cd")
    rows = fx.rate_of(rows, F.col("creation_date"), F.lit("EUR"), "_r_eur")

    def to_bk(v: Column) -> Column:
        return F.when(F.col("partner_currency") == F.col("currency"), v).otherwise(
            truncated_ratio(v, F.col("_r_from"), F.col("_r_to"))
        )

    def to_e(v: Column) -> Column:
        return F.when(F.col("partner_currency") == "EUR", v).otherwise(
            truncated_ratio(v, F.col("_r_from_cd"), F.col("_r_eur"))
        )

    return rows.groupBy(*KEY).agg(
        F.sum(to_bk(F.col("amount")).cast(TOTAL)).alias("gsa_commission"),
        F.sum(to_e(F.col("amount")).cast(TOTAL)).alias("gsa_commission_eur"),
        F.sum(to_bk(F.col("tax")).cast(TOTAL)).alias("tax_gsa_commission"),
        F.sum(to_e(F.col("tax")).cast(TOTAL)).alias("tax_gsa_commission_eur"),
    )


# Reference SQL of the sale-line value measures (plain SQL over the raw tables).
_BOOKING_UNIT_RATE = """
b AS (SELECT DISTINCT operative_incoming, booking_id, currency, payment_type, CAST(created_ts AS DATE) AS d FROM bookings),
s AS (SELECT b.*, """ + sqltext.snapshot_of("b.d") + """ AS snap FROM b),
u AS (SELECT s.*, """ + sqltext.truncated_ratio("1", "r1.rate", "r2.rate") + """ AS u FROM s
      LEFT JOIN fx_rates r1 ON r1.rate_type = 'M' AND r1.rate_date = s.snap AND r1.currency = s.currency
      LEFT JOIN fx_rates r2 ON r2.rate_type = 'M' AND r2.rate_date = s.snap AND r2.currency = 'EUR')
"""


def _sale_value_sql(name: str, condition: str, value: str | None = None) -> str:
    value = value or sqltext.amount("l.price", "l.")
    return (
        "WITH " + _BOOKING_UNIT_RATE + """,
rt AS (SELECT DISTINCT tax_type, tax_code, tax_class, tax_scheme, tax_company, pct FROM tax_rates),
t AS (SELECT l.operative_incoming, l.booking_id, sum(""" + value + """) AS total
      FROM revenue_lines l JOIN b ON b.operative_incoming = l.operative_incoming AND b.booking_id = l.booking_id
      LEFT JOIN rt ON rt.tax_type = l.tax_type AND rt.tax_code = l.tax_code AND rt.tax_class = l.tax_class
                  AND rt.tax_scheme = l.tax_scheme AND rt.tax_company = l.tax_company
      WHERE """ + condition + """ GROUP BY 1, 2)
SELECT u.operative_incoming, u.booking_id,
       CAST(""" + sqltext.round_currency("coalesce(t.total, 0)", "u.currency") + """ AS DECIMAL(38,6)) AS """ + name + """,
       CAST(coalesce(round(CAST(coalesce(t.total, 0) AS DECIMAL(24,6)) * CAST(u.u AS DECIMAL(12,5)), 2), 0) AS DECIMAL(38,6)) AS """ + name + """_eur
FROM u LEFT JOIN t ON t.operative_incoming = u.operative_incoming AND t.booking_id = u.booking_id
"""
    )


TTV_SQL = _sale_value_sql(
    "ttv",
    "l.reversal = 'N' AND (CASE WHEN b.payment_type IS NULL THEN l.billable = 'S' ELSE l.record_type <> 'CH' END)"
    " AND l.record_type NOT IN ('O', 'V', 'D', 'W', 'Y', 'IT')",
)
CLIENT_COMMISSION_SQL = _sale_value_sql(
    "client_commission", "l.billable = 'S' AND l.reversal = 'N' AND l.record_type IN ('O', 'V')"
)
CLIENT_REBATE_SQL = _sale_value_sql("client_rebate", "l.billable = 'S' AND l.reversal = 'N' AND l.record_type = 'D'")

_COUNTABLE_SALE = "l.reversal = 'N' AND (CASE WHEN b.payment_type IS NULL THEN l.billable = 'S' ELSE l.record_type <> 'CH' END)"
_SALE_TAX = "coalesce(CAST(l.stated_tax AS DECIMAL(38,6)), " + sqltext.amount(sqltext.included_tax6("l.price", "rt.pct"), "l.") + ")"
_TAXED_SALE = _COUNTABLE_SALE + " AND l.record_type NOT IN ('O', 'D', 'IT', 'BT') AND (l.transfer_flag IS NULL OR l.transfer_flag = 'N')"
TAX_TTV_SQL = _sale_value_sql("tax_ttv", _TAXED_SALE + " AND l.regime = 'G'", _SALE_TAX)
TAX_TTV_TOMS_SQL = _sale_value_sql("tax_ttv_toms", _TAXED_SALE + " AND l.regime = 'E'", _SALE_TAX)
_ROUNDED_UNIT_TAX = sqltext.amount(sqltext.round_currency(sqltext.included_tax6("l.price", "rt.pct"), "b.currency"), "l.")
TAX_CLIENT_COMMISSION_SQL = _sale_value_sql(
    "tax_client_commission",
    "l.billable = 'S' AND l.reversal = 'N' AND l.record_type IN ('O', 'V')",
    "CASE WHEN l.record_type = 'V' THEN 0 ELSE " + _ROUNDED_UNIT_TAX + " END",
)
TAX_CLIENT_REBATE_SQL = _sale_value_sql(
    "tax_client_rebate", "l.billable = 'S' AND l.reversal = 'N' AND l.record_type = 'D'", _ROUNDED_UNIT_TAX
)


# Reference SQL of the cost-line measures: every line converts on its own.
_COST_WHERE = (
    "l.reversal = 'N' AND (l.billable = 'S' OR l.payment_type IS NOT NULL)"
    " AND l.record_type NOT IN ('R', 'DR', 'OV', 'OC', 'CA', 'IT', 'PF', 'LL')"
)
_COST_VALUE = "CASE WHEN l.record_type = 'SC' THEN 0 ELSE " + sqltext.amount("l.price", "l.") + " END"
_COST_TAX_VALUE = sqltext.amount(sqltext.included_tax6("l.price", "l.pct"), "l.")

BOOKING_COST_SQL = sqltext.per_booking_sums(
    {"cost": sqltext.to_booking(_COST_VALUE), "cost_eur": sqltext.to_eur(_COST_VALUE)}, _COST_WHERE
)
TAX_COST_SQL = sqltext.per_booking_sums(
    {"tax_cost": sqltext.to_booking(_COST_TAX_VALUE), "tax_cost_eur": sqltext.to_eur(_COST_TAX_VALUE)},
    _COST_WHERE + " AND l.regime = 'G' AND (l.transfer_flag IS NULL OR l.transfer_flag = 'N')",
)
TAX_COST_TOMS_SQL = sqltext.per_booking_sums(
    {"tax_cost_toms": sqltext.to_booking(_COST_TAX_VALUE), "tax_cost_toms_eur": sqltext.to_eur(_COST_TAX_VALUE)},
    _COST_WHERE + " AND l.regime = 'E' AND (l.transfer_flag IS NULL OR l.transfer_flag = 'N')",
)


def fee_sql(name: str) -> str:
    """Reference SQL of one fee: amount and unit tax rounded to the target
    currency before extension, each converted line by line."""
    code = dict(FEES)[name]
    amt = sqltext.amount("l.price", "l.")
    tax_bk = sqltext.amount(sqltext.included_tax_currency("l.price", "l.pct", "l.booking_currency"), "l.")
    tax_eur = sqltext.amount(sqltext.included_tax_at("l.price", "l.pct", 2), "l.")
    return sqltext.per_booking_sums(
        {
            name: sqltext.to_booking(amt),
            f"{name}_tax": sqltext.to_booking(tax_bk),
            f"{name}_eur": sqltext.to_eur(amt),
            f"{name}_tax_eur": sqltext.to_eur(tax_eur),
        },
        f"l.billable = 'S' AND l.reversal = 'N' AND l.record_type = '{code}'",
    )


FEE_SQL = {name: fee_sql(name) for name, _ in FEES}

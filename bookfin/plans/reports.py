"""End-to-end reports: the booking header, the daily extract and the ledger report.

All three are one lazy plan each. Bookings are selected first. Sale lines, cost
lines and agent commissions meet them in one inner join. The other fact tables are
restricted to them with a semi-join (in both, the bookings are broadcast when their
checked count is small, as for one business day), so facts of other bookings never
reach the aggregates. Each measure
family is one aggregate keyed by the booking, and the families meet in left
joins on the key, where both sides are already partitioned by it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.codes import accommodation_model, dash_key, flag_if_set, resale_status, strip_text
from bookfin.functions.dates import date_text_or_blank, day_of, status_date, timestamp_text_or_blank
from bookfin.functions.money import TOTAL, currency_decimals, priced, round_to, truncated_ratio
from bookfin.operators import bookings as bk
from bookfin.operators import picks
from bookfin.operators.dimensions import with_names, with_offices
from bookfin.operators.extras import nonprofit_extras
from bookfin.operators.fx import FxTable
from bookfin.operators.keyed import join_on_key
from bookfin.operators.lines import lines_of_bookings
from bookfin.operators.tax import unique_rates
from bookfin.plans import measures as ms
from bookfin.plans import transfer_pricing as tp
from bookfin.runtime import run_folder
from bookfin.sources.files import Tables

# The extract's 127 output columns, in the order consumers read them. The names
# (including their spelling) are the published interface of the extract.
EXTRACT_COLUMNS = [
    "interface_id", "operative_company", "operative_office", "operative_office_desc",
    "operative_incoming", "booking_id", "interface", "invoicing_company", "invoicing_office",
    "invoicing_incoming", "creation_date", "creation_ts", "first_booking_ts",
    "modification_date", "modification_ts", "cancellation_date", "cancellation_ts",
    "cancelled_booking", "status_date", "booking_service_from", "booking_service_to",
    "client_code", "customer_name", "source_market", "source_market_iso", "holder",
    "num_adults", "num_childrens", "department_code", "booking_type", "invoicing_booking",
    "invoicing_admin", "client_commision_esp", "client_override_esp", "confirmed_booking",
    "partner_booking", "partner_booking_currency", "partner_code", "partner_brand",
    "partner_agency_code", "partner_agency_brand", "booking_file_incoming",
    "booking_file_number", "accomodation_model", "destination_code", "booking_currency",
    "ttv_booking_currency", "tax_ttv", "tax_ttv_toms", "tax_transfer_pricing",
    "client_commision", "tax_client_commision", "client_rappel", "tax_client_rappel",
    "cost_booking_currency", "tax_cost", "tax_cost_toms", "ttv_eur_currency", "tax_ttv_eur",
    "tax_ttv_eur_toms", "tax_transfer_pricing_eur", "client_eur_commision",
    "tax_client_eur_commision", "client_eur_rappel", "tax_client_eur_rappel",
    "cost_eur_currency", "tax_cost_eur", "tax_cost_eur_toms", "application", "canrec_status",
    "gsa_commision", "tax_gsa_commision", "gsa_eur_commision", "tax_gsa_eur_commision",
    "agency_commision_hotel_payment", "tax_agency_commision_hotel_pay",
    "fix_override_hotel_payment", "tax_fix_override_hotel_pay", "var_override_hotel_payment",
    "tax_var_override_hotel_pay", "hotel_commision_hotel_payment",
    "tax_hotel_commision_hotel_pay", "marketing_contribution", "tax_marketing_contribution",
    "bank_expenses", "tax_bank_expenses", "platform_fee", "tax_platform_fee", "credit_card_fee",
    "tax_credit_card_fee", "withholding", "tax_withholding", "local_levy", "tax_local_levy",
    "partner_third_commision", "tax_partner_third_commision", "agency_comm_hotel_pay_eur",
    "tax_agency_comm_hotel_pay_eur", "fix_override_hotel_pay_eur",
    "tax_fix_overr_hotel_pay_eur", "var_override_hotel_pay_eur",
    "tax_var_override_hotel_pay_eur", "hotel_commision_hotel_pay_eur",
    "tax_hotel_comm_hotel_pay_eur", "marketing_contribution_eur",
    "tax_marketing_contribution_eur", "bank_expenses_eur", "tax_bank_expenses_eur",
    "platform_fee_eur", "tax_platform_fee_eur", "credit_card_fee_eur",
    "tax_credit_card_fee_eur", "withholding_eur", "tax_withholding_eur", "local_levy_eur",
    "tax_local_levy_eur", "partner_third_comm_eur", "tax_partner_third_comm_eur",
    "number_active_acc_serv",
    "tax_sales_transfer_pricing", "tax_cost_transfer_pricing",
    "tax_sales_transfer_pricing_eur", "tax_cost_transfer_pricing_eur",
    "cod_credit_type",
    "cod_tag_nationality", "name_ref_age", "cod_agent",
]

# The six columns the daily job computes itself (transfer pricing).
TRANSFER_PRICING_COLUMNS = [
    "tax_transfer_pricing", "tax_transfer_pricing_eur",
    "tax_sales_transfer_pricing", "tax_cost_transfer_pricing",
    "tax_sales_transfer_pricing_eur", "tax_cost_transfer_pricing_eur",
]
HEADER_COLUMNS = [c for c in EXTRACT_COLUMNS if c not in TRANSFER_PRICING_COLUMNS]

# Extract column <- measure column, for every money column.
MONEY_SOURCES = {
    "ttv_booking_currency": "ttv", "tax_ttv": "tax_ttv", "tax_ttv_toms": "tax_ttv_toms",
    "client_commision": "client_commission", "tax_client_commision": "tax_client_commission",
    "client_rappel": "client_rebate", "tax_client_rappel": "tax_client_rebate",
    "cost_booking_currency": "cost", "tax_cost": "tax_cost", "tax_cost_toms": "tax_cost_toms",
    "ttv_eur_currency": "ttv_eur", "tax_ttv_eur": "tax_ttv_eur", "tax_ttv_eur_toms": "tax_ttv_toms_eur",
    "client_eur_commision": "client_commission_eur", "tax_client_eur_commision": "tax_client_commission_eur",
    "client_eur_rappel": "client_rebate_eur", "tax_client_eur_rappel": "tax_client_rebate_eur",
    "cost_eur_currency": "cost_eur", "tax_cost_eur": "tax_cost_eur", "tax_cost_eur_toms": "tax_cost_toms_eur",
    "gsa_commision": "gsa_commission", "tax_gsa_commision": "tax_gsa_commission",
    "gsa_eur_commision": "gsa_commission_eur", "tax_gsa_eur_commision": "tax_gsa_commission_eur",
    "tax_transfer_pricing": "tax_transfer_pricing", "tax_transfer_pricing_eur": "tax_transfer_pricing_eur",
    "tax_sales_transfer_pricing": "tax_sales_transfer_pricing",
    "tax_cost_transfer_pricing": "tax_cost_transfer_pricing",
    "tax_sales_transfer_pricing_eur": "tax_sales_transfer_pricing_eur",
    "tax_cost_transfer_pricing_eur": "tax_cost_transfer_pricing_eur",
}
# Fee columns of the extract, in fee order: amount, tax, amount EUR, tax EUR.
FEE_OUTPUT = {
    "fee_agency_commission": ("agency_commision_hotel_payment", "tax_agency_commision_hotel_pay", "agency_comm_hotel_pay_eur", "tax_agency_comm_hotel_pay_eur"),
    "fee_fixed_override": ("fix_override_hotel_payment", "tax_fix_override_hotel_pay", "fix_override_hotel_pay_eur", "tax_fix_overr_hotel_pay_eur"),
    "fee_variable_override": ("var_override_hotel_payment", "tax_var_override_hotel_pay", "var_override_hotel_pay_eur", "tax_var_override_hotel_pay_eur"),
    "fee_hotel_commission": ("hotel_commision_hotel_payment", "tax_hotel_commision_hotel_pay", "hotel_commision_hotel_pay_eur", "tax_hotel_comm_hotel_pay_eur"),
    "fee_marketing": ("marketing_contribution", "tax_marketing_contribution", "marketing_contribution_eur", "tax_marketing_contribution_eur"),
    "fee_bank": ("bank_expenses", "tax_bank_expenses", "bank_expenses_eur", "tax_bank_expenses_eur"),
    "fee_platform": ("platform_fee", "tax_platform_fee", "platform_fee_eur", "tax_platform_fee_eur"),
    "fee_credit_card": ("credit_card_fee", "tax_credit_card_fee", "credit_card_fee_eur", "tax_credit_card_fee_eur"),
    "fee_withholding": ("withholding", "tax_withholding", "withholding_eur", "tax_withholding_eur"),
    "fee_local_levy": ("local_levy", "tax_local_levy", "local_levy_eur", "tax_local_levy_eur"),
    "fee_partner_commission": ("partner_third_commision", "tax_partner_third_commision", "partner_third_comm_eur", "tax_partner_third_comm_eur"),
}
for _fee, (_a, _t, _ae, _te) in FEE_OUTPUT.items():
    MONEY_SOURCES.update({_a: _fee, _t: f"{_fee}_tax", _ae: f"{_fee}_eur", _te: f"{_fee}_tax_eur"})
MONEY_COLUMNS = [c for c in EXTRACT_COLUMNS if c in MONEY_SOURCES]

# Temporal columns exported as text.
TEXT_DATES = ["creation_date", "status_date", "booking_service_from", "booking_service_to", "creation_ts", "first_booking_ts"]


class Inputs:
    """The raw tables restricted to a set of selected bookings.

    Lines that meet the selected bookings in an inner join anyway are read from the
    tables themselves: a semi-join before it would shuffle and sort all of them once more,
    and once again for the sample that looks for very large bookings.
    """

    def __init__(self, tables: Tables, selected: DataFrame):
        self.t = tables
        self.selected = selected
        self.keys = selected.select(*KEY)

    def facts(self, name: str) -> DataFrame:
        return lines_of_bookings(self.t[name], self.keys)


def with_context(selected: DataFrame, fx: FxTable) -> DataFrame:
    """One row per selected booking, with its conversion dates and EUR unit rate.

    The dates and rates are added to the distinct bookings themselves, so these are shuffled only once.
    """
    table = bk.distinct_bookings(selected.dropna(subset=KEY)).withColumns({
        "creation_date": day_of(F.col("created_ts")),
        "rate_date": bk.rate_date(F.col("rate_date_rule"), F.col("service_from"), F.col("created_ts")),
    })
    return fx.eur_unit_rate(table, F.col("currency"), F.col("creation_date"))


def materialize_selection(spark, selected: DataFrame, fx: FxTable, name: str) -> DataFrame:
    """Write the selected bookings with their context (conversion dates, EUR
    unit rate) once to the shared folder and read them back.

    Every measure family starts from this table, so the booking de-duplication
    and rate lookups run once, the plans built on it stay small, and a lost
    executor only recomputes from the written table.
    """
    path = run_folder(spark, name)
    with_context(selected, fx).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def descriptive(selected: DataFrame, tables: Tables, inputs: Inputs, profile: str = "daily") -> DataFrame:
    """The 53 descriptive columns of the selected bookings."""
    b = selected
    dest = picks.destination_codes(
        b.select(*KEY),
        inputs.facts("hotel_stays"),
        inputs.facts("other_services"),
        tables.service_contracts,
        sentinel=(profile == "daily"),
    )
    first_ts = picks.first_booking_ts(b.select(*KEY), inputs.facts("booking_events"))
    app = picks.first_application(b.select(*KEY), inputs.facts("booking_events"))
    active = picks.active_services(b.select(*KEY), inputs.facts("hotel_stays"))
    zero = F.lit(0)
    cols = {
        "interface_id": dash_key(F.col("operative_incoming").cast("string"), F.col("booking_id").cast("string")),
        "operative_incoming": F.col("operative_incoming"),
        "booking_id": F.col("booking_id"),
        "interface": F.col("interface"),
        "invoicing_incoming": F.col("invoicing_office_id"),
        "creation_date": day_of(F.col("created_ts")),
        "creation_ts": F.col("created_ts"),
        "first_booking_ts": F.col("first_booking_ts"),
        "modification_date": date_text_or_blank(F.col("modified_ts")),
        "modification_ts": timestamp_text_or_blank(F.col("modified_ts")),
        "cancellation_date": date_text_or_blank(F.col("cancelled_ts")),
        "cancellation_ts": timestamp_text_or_blank(F.col("cancelled_ts")),
        "cancelled_booking": flag_if_set(F.col("cancelled_ts")),
        "status_date": status_date(F.col("created_ts"), F.col("modified_ts"), F.col("cancelled_ts")),
        "booking_service_from": day_of(F.col("service_from")),
        "booking_service_to": day_of(F.col("service_to")),
        "client_code": F.col("client_id"),
        "source_market": bk.source_market(F.col("client_country"), F.col("client_market")),
        "holder": strip_text(F.col("holder"), ";"),
        "num_adults": F.col("num_adults"),
        "num_childrens": F.col("num_children"),
        "department_code": F.col("department_code"),
        "booking_type": F.col("booking_type"),
        "invoicing_booking": F.col("invoicing_booking"),
        "invoicing_admin": F.col("invoicing_admin"),
        "client_commision_esp": F.coalesce(F.col("client_commission_pct"), zero).cast("decimal(7,4)"),
        "client_override_esp": F.coalesce(F.col("client_override_pct"), zero).cast("decimal(7,4)"),
        "confirmed_booking": F.col("confirmed_booking"),
        "partner_booking": flag_if_set(F.col("interface_partner_id")),
        "partner_booking_currency": F.coalesce(F.col("partner_currency"), F.lit("")),
        "partner_code": F.coalesce(F.col("partner_code"), zero).cast("bigint"),
        "partner_brand": F.coalesce(F.col("partner_brand"), zero).cast("int"),
        "partner_agency_code": F.coalesce(F.col("partner_agency_code"), zero).cast("bigint"),
        "partner_agency_brand": F.coalesce(F.col("partner_agency_brand"), zero).cast("int"),
        "booking_file_incoming": F.coalesce(F.col("booking_file_incoming"), zero).cast("int"),
        "booking_file_number": F.coalesce(F.col("booking_file_number"), zero).cast("bigint"),
        "accomodation_model": accommodation_model(F.col("payment_type")),
        "destination_code": F.col("destination_code"),
        "booking_currency": F.col("currency"),
        "application": F.col("application"),
        "canrec_status": resale_status(F.col("resale_code"), F.col("cancelled_ts"), profile),
        "number_active_acc_serv": F.col("active_services"),
        "cod_credit_type": F.col("credit_type"),
        "cod_tag_nationality": F.col("nationality"),
        "name_ref_age": F.col("agency_ref"),
        "cod_agent": F.col("agent_code"),
    }
    joined = b.join(dest, KEY, "left").join(first_ts, KEY, "left").join(app, KEY, "left").join(active, KEY, "left")
    named = with_offices(joined.select(*[e.alias(n) for n, e in cols.items()]), tables.dimension("offices"))
    named = with_names(named, "client_code", tables.dimension("tour_operators"), "client_id", {"customer_name": "short_name"})
    return with_names(named, "source_market", tables.dimension("countries"), "country_code", {"source_market_iso": "iso_code"})


def context_of(selected: DataFrame) -> DataFrame:
    """Booking context columns of a materialized selection."""
    return selected.select(*KEY, *bk.CONTEXT_COLUMNS, "eur_unit_rate")


def daily_money(selected: DataFrame, tables: Tables, inputs: Inputs, fx: FxTable, with_transfer_pricing: bool) -> DataFrame:
    """All money columns of the daily profile for the selected bookings; NULL where a booking has no such lines."""
    ctx = context_of(selected)
    rates = unique_rates(tables.tax_rates)
    parts = [
        ms.revenue_measures(tables.revenue_lines, ctx, rates),
        ms.cost_totals(tables.cost_lines, ctx, rates, fx),
        ms.gsa_measures(tables.gsa_commissions, ctx, fx),
    ]
    if with_transfer_pricing:
        parts.append(
            tp.transfer_pricing(
                ctx,
                inputs.facts("service_margins"),
                inputs.facts("cost_lines"),
                rates,
                nonprofit_extras(inputs.facts("extra_vouchers")),
                fx,
            )
        )
    return side_by_side(parts)


def side_by_side(parts: list[DataFrame]) -> DataFrame:
    """``parts`` left-joined on the booking key to the first of them.

    Each part's columns pass the joins as one struct, which is copied as it is. Dozens of
    wide decimals would be decoded and encoded again by every join.
    """
    columns = {f"_part{i}": [c for c in p.columns if c not in KEY] for i, p in enumerate(parts)}
    packed = [p.select(*KEY, *([F.struct(*own).alias(name)] if own else [])) for p, (name, own) in zip(parts, columns.items())]
    joined = reduce(lambda a, b: a.join(b, KEY, "left"), packed)
    return joined.select(*KEY, *[f"{name}.*" for name, own in columns.items() if own])


def assemble(desc: DataFrame, money: DataFrame, columns: list[str], from_money: list[str] = MONEY_COLUMNS) -> DataFrame:
    """``columns`` of the extract: those in ``from_money`` from the measures, where none is 0, the others from ``desc``."""
    joined = desc.join(money, KEY, "left")
    out = []
    for c in columns:
        if c in from_money:
            out.append(F.coalesce(F.col(MONEY_SOURCES[c]), F.lit(0)).cast(TOTAL).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def booking_header(tables: Tables, floor: str = bk.HEADER_FLOOR, lo=None, hi=None) -> DataFrame:
    """The 121 header columns (all but transfer pricing) of the bookings created
    since ``floor`` with a positive booking number, optionally limited to
    creation days in ``[lo, hi]``."""
    fx = FxTable(tables.fx_rates)
    selected = materialize_selection(tables.spark, _select(tables.bookings, floor, lo, hi), fx, "booking-header")
    inputs = Inputs(tables, selected)
    desc = descriptive(selected, tables, inputs)
    money = daily_money(selected, tables, inputs, fx, with_transfer_pricing=False)
    return assemble(desc, money, HEADER_COLUMNS)


def _select(bookings: DataFrame, floor, lo, hi) -> DataFrame:
    cond = bk.in_header_scope(floor)
    if lo is not None and hi is not None:
        cond = cond & bk.within_days(F.col("created_ts"), lo, hi)
    return bookings.filter(cond)


def bookings_of_days(bookings: DataFrame, days: list[dt.date], floor: str = bk.HEADER_FLOOR) -> DataFrame:
    """Bookings in the header's scope that were created on one of ``days``, which needn't follow each other.

    The range from the first to the last day is pushed to the scan.
    """
    chosen = _select(bookings, floor, min(days), max(days))
    if len(set(days)) <= (max(days) - min(days)).days:
        chosen = chosen.filter(day_of(F.col("created_ts")).isin(sorted(set(days))))
    return chosen


def daily_extract(tables: Tables, lo, hi, floor: str = bk.HEADER_FLOOR, as_text: bool = True) -> DataFrame:
    """The 127-column extract of the bookings created on days ``[lo, hi]``
    (within the header's scope). Dates are exported as text."""
    return extract_of(tables, _select(tables.bookings, floor, lo, hi), as_text)


def daily_extract_for(tables: Tables, keys: DataFrame, floor: str = bk.HEADER_FLOOR, as_text: bool = True) -> DataFrame:
    """The extract rows of the given bookings (those within the header's scope)."""
    return extract_of(tables, lines_of_bookings(tables.bookings.filter(bk.in_header_scope(floor)), keys), as_text)


def extract_of(tables: Tables, bookings: DataFrame, as_text: bool = True) -> DataFrame:
    """The extract rows of a selection of rows of the booking table."""
    fx = FxTable(tables.fx_rates)
    selected = materialize_selection(tables.spark, bookings, fx, "daily-extract")
    inputs = Inputs(tables, selected)
    desc = descriptive(selected, tables, inputs)
    money = daily_money(selected, tables, inputs, fx, with_transfer_pricing=True)
    out = assemble(desc, money, EXTRACT_COLUMNS)
    return dates_to_text(out) if as_text else out


def dates_to_text(df: DataFrame) -> DataFrame:
    """Export form: the temporal columns as ISO text."""
    return df.withColumns({c: F.col(c).cast("string") for c in TEXT_DATES if c in df.columns})


# ---------------------------------------------------------------- ledger profile


def ledger_revenue(lines: DataFrame, ctx: DataFrame, rates: DataFrame, fx: FxTable) -> DataFrame:
    """Sale-line measures converted line by line (ledger profile), unrounded.

    Sale lines are in booking currency; each line's value converts to EUR at
    the creation date and is cut at 5 decimals before summing.
    """
    c = ctx.select(*KEY, "currency", "payment_type", "creation_date")
    staged = join_on_key(lines, c, KEY)
    staged = fx.rate_of(staged, F.col("creation_date"), F.col("currency"), "_r_bk")
    staged = fx.rate_of(staged, F.col("creation_date"), F.lit("EUR"), "_r_eur")
    totals = ms.revenue_totals_with_eur(staged, rates)
    return totals


def ledger_report(tables: Tables, lo, hi) -> DataFrame:
    """Ledger profile: every money column converted line by line for the
    bookings created and modified within ``[lo, hi]``, with key descriptive
    columns (first booking time, status date, destination without sentinel,
    application, resale status, active services)."""
    fx = FxTable(tables.fx_rates)
    cond = bk.within_days(F.col("created_ts"), lo, hi) & bk.within_days(F.col("modified_ts"), lo, hi)
    selected = materialize_selection(tables.spark, tables.bookings.filter(cond), fx, "ledger-report")
    inputs = Inputs(tables, selected)
    ctx = context_of(selected)
    rates = unique_rates(tables.tax_rates)
    revenue = ledger_revenue(tables.revenue_lines, ctx, rates, fx)
    cost = ms.cost_totals(tables.cost_lines, ctx, rates, fx)
    gsa = ms.gsa_totals_with_eur(tables.gsa_commissions, ctx, fx)
    tpl = ledger_transfer_pricing(ctx, inputs, rates, fx)
    desc = descriptive(selected, tables, inputs, profile="ledger").select(
        *KEY, "interface_id", "creation_date", "first_booking_ts", "status_date", "destination_code",
        "application", "canrec_status", "number_active_acc_serv", "booking_currency",
    )
    money = side_by_side([ctx.select(*KEY), revenue, cost, gsa, tpl])
    money_cols = [c for c in money.columns if c not in KEY]
    money = money.select(*KEY, *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(c) for c in money_cols])
    return desc.join(money, KEY, "left")


def ledger_transfer_pricing(ctx: DataFrame, inputs: Inputs, rates: DataFrame, fx: FxTable) -> DataFrame:
    """Ledger transfer pricing: ``NOT IN`` exclusion of nonprofit extras; each
    margin row and add-on line converts to EUR on its own; only the
    booking-currency totals are rounded."""
    pairs = nonprofit_extras(inputs.facts("extra_vouchers"))
    rows = tp.rated_margin_rows(inputs.facts("service_margins"), rates, pairs, strict=True)
    c = ctx.select(*KEY, "currency", "creation_date")
    rows = join_on_key(rows.select(*KEY, "sales_margin_tax", "cost_margin_tax", "total_margin_tax"), c, KEY)
    rows = fx.rate_of(rows, F.col("creation_date"), F.col("currency"), "_r_bk")
    rows = fx.rate_of(rows, F.col("creation_date"), F.lit("EUR"), "_r_eur")

    def eur(col: str) -> Column:
        return F.when(F.col("currency") == "EUR", F.col(col)).otherwise(
            truncated_ratio(F.col(col), F.col("_r_bk"), F.col("_r_eur"))
        )

    margin = rows.groupBy(*KEY).agg(
        F.sum("sales_margin_tax").alias("_s"),
        F.sum("cost_margin_tax").alias("_c"),
        F.sum("total_margin_tax").alias("_t"),
        F.sum(eur("sales_margin_tax").cast(TOTAL)).alias("_s_eur"),
        F.sum(eur("cost_margin_tax").cast(TOTAL)).alias("_c_eur"),
        F.sum(eur("total_margin_tax").cast(TOTAL)).alias("_t_eur"),
    )
    addon = tp.addon_lines(inputs.facts("cost_lines"), pairs)
    ac = ctx.select(*KEY, F.col("currency").alias("booking_currency"), "creation_date")
    addon = join_on_key(addon, ac, KEY)
    addon = fx.convert(addon, priced(F.col("price")), F.col("currency"), F.col("booking_currency"), F.col("creation_date"), "_a_bk", same_is_identity=False)
    addon = fx.convert(addon, priced(F.col("price")), F.col("currency"), F.lit("EUR"), F.col("creation_date"), "_a_eur", same_is_identity=False)
    addon = addon.groupBy(*KEY).agg(
        F.sum(F.coalesce(F.col("_a_bk"), F.lit(0)).cast(TOTAL)).alias("_a"),
        F.sum(F.coalesce(F.col("_a_eur"), F.lit(0)).cast(TOTAL)).alias("_a_eur"),
    )
    z = F.lit(0).cast(TOTAL)
    j = ctx.select(*KEY, "currency").join(margin, KEY, "left").join(addon, KEY, "left")
    # Currencies without any rate stay unrounded.
    j = fx.with_known_currency(j, F.col("currency"))
    places = F.when(F.col("known_currency"), currency_decimals(F.col("currency")))

    def v(c):
        return F.coalesce(F.col(c), z)

    return j.select(
        *KEY,
        round_to(v("_s"), places).alias(tp.SALES),
        round_to(v("_c") + v("_a"), places).alias(tp.COST),
        round_to(v("_t") + v("_a"), places).alias(tp.TOTAL_TP),
        v("_s_eur").cast(TOTAL).alias(f"{tp.SALES}_eur"),
        (v("_c_eur") + v("_a_eur")).cast(TOTAL).alias(f"{tp.COST}_eur"),
        (v("_t_eur") + v("_a_eur")).cast(TOTAL).alias(f"{tp.TOTAL_TP}_eur"),
    )


def money_profile_columns() -> list[str]:
    """Money columns shared by both profiles, under their measure names."""
    cols = []
    for m in ms.REVENUE_MEASURES + ms.GSA_MEASURES:
        cols += [m, f"{m}_eur"]
    cols += ms.cost_measure_columns()
    for m in [tp.SALES, tp.COST, tp.TOTAL_TP]:
        cols += [m, f"{m}_eur"]
    return cols


def profile_reconciliation(tables: Tables, floor: str = bk.HEADER_FLOOR) -> DataFrame:
    """Per booking in the header's scope, daily minus ledger figure for every
    money column (``<column>_diff``), plus a count of columns that differ."""
    fx = FxTable(tables.fx_rates)
    selected = materialize_selection(tables.spark, _select(tables.bookings, floor, None, None), fx, "profile-reconciliation")
    inputs = Inputs(tables, selected)
    ctx = context_of(selected)
    rates = unique_rates(tables.tax_rates)
    daily = daily_money(selected, tables, inputs, fx, with_transfer_pricing=True)
    revenue = ledger_revenue(tables.revenue_lines, ctx, rates, fx)
    cost = ms.cost_totals(tables.cost_lines, ctx, rates, fx)
    gsa = ms.gsa_totals_with_eur(tables.gsa_commissions, ctx, fx)
    tpl = ledger_transfer_pricing(ctx, inputs, rates, fx)
    ledger = side_by_side([ctx.select(*KEY), revenue, cost, gsa, tpl])
    cols = money_profile_columns()
    d = daily.select(*KEY, *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(f"_d_{c}") for c in cols])
    l = ledger.select(*KEY, *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(f"_l_{c}") for c in cols])
    j = d.join(l, KEY, "full")
    diffs = [
        (F.coalesce(F.col(f"_d_{c}"), F.lit(0)) - F.coalesce(F.col(f"_l_{c}"), F.lit(0))).cast(TOTAL).alias(f"{c}_diff")
        for c in cols
    ]
    out = j.select(*KEY, *diffs)
    differing = sum((F.when(F.col(f"{c}_diff") != 0, 1).otherwise(0) for c in cols), F.lit(0))
    return out.withColumn("columns_differing", differing.cast("int"))

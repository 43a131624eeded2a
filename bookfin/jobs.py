"""Ready-to-run jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the raw tables as ``<name>.parquet``. The
jobs read only the tables they need, with declared schemas, and return lazy
DataFrames; nothing is collected to the driver except small bounds of the
exchange-rate reference table and sampled hot-key lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.dates import date_text_or_blank, day_of, month_of, status_date, timestamp_text_or_blank
from bookfin.functions.codes import accommodation_model, flag_if_set, resale_status, strip_text
from bookfin.functions.money import TAX6, TOTAL, included_tax, priced, round_to, currency_decimals
from bookfin.operators import bookings as bk
from bookfin.operators import lines as ln
from bookfin.operators import picks
from bookfin.operators import extras as ex
from bookfin.operators.asof import converted
from bookfin.operators.dimensions import with_offices
from bookfin.operators.fx import FxTable
from bookfin.operators.lookups import with_single
from bookfin.operators import tax as tx
from bookfin.operators.tax import unique_rates, with_margin_taxes, with_pct
from bookfin.plans import measures as ms
from bookfin.plans import offices, statements
from bookfin.plans import transfer_pricing as tp
from bookfin.schemas import TAX_KEY
from bookfin.sources.files import Tables

def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _context(t: Tables, fx: FxTable | None = None) -> DataFrame:
    return bk.booking_context(t.bookings, fx)


# ------------------------------------------------------------------ booking selections


def bookings_created_on(spark: SparkSession, base_dir: str, day: str = "2016-10-01") -> DataFrame:
    """Bookings created on one calendar day (exact copies collapse)."""
    t = _tables(spark, base_dir)
    return bk.created_on(t.bookings, day).select(
        *KEY, "created_ts", "modified_ts", "cancelled_ts", "currency", "client_id"
    )


def bookings_created_since(spark: SparkSession, base_dir: str, floor: str = bk.HEADER_FLOOR) -> DataFrame:
    """Bookings in the header's scope: created since the floor day, positive number."""
    t = _tables(spark, base_dir)
    return bk.created_since(t.bookings, floor).select(*KEY, "created_ts")


def bookings_changed_between(spark: SparkSession, base_dir: str, lo: str = "2016-10-01", hi: str = "2017-06-30") -> DataFrame:
    """Bookings created and modified within a closed date range."""
    t = _tables(spark, base_dir)
    return bk.changed_between(t.bookings, lo, hi).select(*KEY, "created_ts", "modified_ts")


def booking_rate_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date each booking's lines convert to booking currency at."""
    t = _tables(spark, base_dir)
    return bk.distinct_bookings(t.bookings).select(
        *KEY, bk.rate_date(F.col("rate_date_rule"), F.col("service_from"), F.col("created_ts")).alias("rate_date")
    )


def booking_source_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client code and source market of each booking."""
    t = _tables(spark, base_dir)
    return bk.distinct_bookings(t.bookings).select(
        *KEY,
        F.col("client_id").alias("client_code"),
        bk.source_market(F.col("client_country"), F.col("client_market")).alias("source_market"),
    )


def booking_resale_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resale status label of each booking."""
    t = _tables(spark, base_dir)
    return bk.distinct_bookings(t.bookings).select(
        *KEY, resale_status(F.col("resale_code"), F.col("cancelled_ts"), "daily").alias("resale_status")
    )


def booking_status_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation, status and service dates, and change times as text with blanks."""
    t = _tables(spark, base_dir)
    return bk.distinct_bookings(t.bookings).select(
        *KEY,
        day_of(F.col("created_ts")).alias("creation_date"),
        status_date(F.col("created_ts"), F.col("modified_ts"), F.col("cancelled_ts")).alias("status_date"),
        day_of(F.col("service_from")).alias("booking_service_from"),
        day_of(F.col("service_to")).alias("booking_service_to"),
        date_text_or_blank(F.col("modified_ts")).alias("modification_date"),
        timestamp_text_or_blank(F.col("modified_ts")).alias("modification_ts"),
        date_text_or_blank(F.col("cancelled_ts")).alias("cancellation_date"),
        timestamp_text_or_blank(F.col("cancelled_ts")).alias("cancellation_ts"),
    )


def descriptive_columns(bookings: DataFrame) -> DataFrame:
    """Header columns taken from the booking itself, with their defaults."""
    zero_int = F.lit(0)
    return bk.distinct_bookings(bookings).select(
        *KEY,
        strip_text(F.col("holder"), ";").alias("holder"),
        F.coalesce(F.col("client_commission_pct"), F.lit(0)).cast("decimal(7,4)").alias("client_commision_esp"),
        F.coalesce(F.col("client_override_pct"), F.lit(0)).cast("decimal(7,4)").alias("client_override_esp"),
        F.coalesce(F.col("partner_currency"), F.lit("")).alias("partner_booking_currency"),
        F.coalesce(F.col("partner_code"), zero_int).cast("bigint").alias("partner_code"),
        F.coalesce(F.col("partner_brand"), zero_int).cast("int").alias("partner_brand"),
        F.coalesce(F.col("partner_agency_code"), zero_int).cast("bigint").alias("partner_agency_code"),
        F.coalesce(F.col("partner_agency_brand"), zero_int).cast("int").alias("partner_agency_brand"),
        F.coalesce(F.col("booking_file_incoming"), zero_int).cast("int").alias("booking_file_incoming"),
        F.coalesce(F.col("booking_file_number"), zero_int).cast("bigint").alias("booking_file_number"),
        flag_if_set(F.col("cancelled_ts")).alias("cancelled_booking"),
        flag_if_set(F.col("interface_partner_id")).alias("partner_booking"),
        accommodation_model(F.col("payment_type")).alias("accomodation_model"),
    )


def booking_descriptive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return descriptive_columns(_tables(spark, base_dir).bookings)


# ------------------------------------------------------------------ line selections


def cost_lines_by_record_type(spark: SparkSession, base_dir: str, codes=tuple(ln.NON_COST_CODES), keep: bool = True) -> DataFrame:
    """Cost lines kept (or dropped) by a list of record codes."""
    return ln.record_type_filter(_tables(spark, base_dir).cost_lines, list(codes), keep)


def countable_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ln.countable_sale_lines(t.revenue_lines, t.bookings)


def countable_cost_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ln.countable_cost_lines(t.cost_lines, t.bookings)


def billable_cost_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.billable_lines(_tables(spark, base_dir).cost_lines)


def day_scoped_cost_lines(spark: SparkSession, base_dir: str, day: str = "2016-10-01") -> DataFrame:
    """Cost lines of the bookings created on one day."""
    t = _tables(spark, base_dir)
    return ln.day_scoped_lines(t.cost_lines, t.bookings, day)


def line_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extended amount of every sale line."""
    t = _tables(spark, base_dir)
    return t.revenue_lines.select(*KEY, "record_type", "price", priced(F.col("price")).alias("amount"))


def line_included_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Included tax of each sale line's unit price (lines without a rate kept)."""
    t = _tables(spark, base_dir)
    lines = with_pct(t.revenue_lines.select(*KEY, "record_type", "price", *TAX_KEY), unique_rates(t.tax_rates))
    return lines.select(
        *KEY, "record_type", "price", "pct", included_tax(F.col("price"), F.col("pct")).cast("decimal(18,6)").alias("unit_tax")
    )


# ------------------------------------------------------------------ exchange rates


def fx_snapshot_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot date each booking creation date converts with."""
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    days = t.bookings.select(day_of(F.col("created_ts")).alias("creation_date")).distinct()
    return fx.snapshot_of(days, F.col("creation_date"), "snapshot_date").select("creation_date", "snapshot_date")


def booking_eur_unit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """EUR value of one unit of each booking's currency at its creation date."""
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    ctx = bk.distinct_bookings(t.bookings).select(*KEY, "currency", day_of(F.col("created_ts")).alias("creation_date"))
    return fx.eur_unit_rate(ctx, F.col("currency"), F.col("creation_date")).select(*KEY, "eur_unit_rate")


def cost_lines_in_eur(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cost line's unit price in EUR at the snapshot of its start date."""
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    lines = t.cost_lines.select(*KEY, "currency", "start_date", "price")
    lines = fx.convert(lines, F.col("price"), F.col("currency"), F.lit("EUR"), F.col("start_date"), "price_eur", same_is_identity=False)
    return lines.select(*KEY, "currency", "start_date", "price", F.col("price_eur").cast("decimal(18,5)").alias("price_eur"))


def cost_lines_in_eur_merged(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``cost_lines_in_eur``, for rate tables that are too large to broadcast."""
    t = _tables(spark, base_dir)
    lines = t.cost_lines.select(*KEY, "currency", "start_date", "price")
    lines = converted(lines, t.fx_rates, F.col("price"), F.col("currency"), F.lit("EUR"), F.col("start_date"), "price_eur")
    return lines.select(*KEY, "currency", "start_date", "price", F.col("price_eur").cast("decimal(18,5)").alias("price_eur"))


def cost_line_currency_rounding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cost line's unit price rounded to its currency's decimals."""
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    lines = fx.with_known_currency(t.cost_lines.select(*KEY, "currency", "price"), F.col("currency"), "_known")
    places = F.when(F.col("_known"), currency_decimals(F.col("currency")))
    return lines.select(*KEY, "currency", "price", round_to(F.col("price"), places).cast("decimal(18,6)").alias("price_rounded"))


# ------------------------------------------------------------------ measures


def _revenue(spark, base_dir, names):
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    ctx = _context(t, fx)
    totals = ms.revenue_totals(t.revenue_lines, ctx, unique_rates(t.tax_rates)).select(*KEY, *names)
    return ms.finish_booking_currency_totals(ctx, totals, names)


def ttv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total transaction value per booking, in booking currency and EUR."""
    return _revenue(spark, base_dir, ["ttv"])


def tax_ttv(spark: SparkSession, base_dir: str) -> DataFrame:
    return _revenue(spark, base_dir, ["tax_ttv"])


def tax_ttv_toms(spark: SparkSession, base_dir: str) -> DataFrame:
    return _revenue(spark, base_dir, ["tax_ttv_toms"])


def client_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    return _revenue(spark, base_dir, ["client_commission"])


def tax_client_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    return _revenue(spark, base_dir, ["tax_client_commission"])


def client_rebate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _revenue(spark, base_dir, ["client_rebate"])


def tax_client_rebate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _revenue(spark, base_dir, ["tax_client_rebate"])


def _cost(spark, base_dir, names):
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    ctx = _context(t)
    totals = ms.cost_totals(t.cost_lines, ctx, unique_rates(t.tax_rates), fx).select(*KEY, *names)
    return (
        ctx.select(*KEY)
        .join(totals, KEY, "left")
        .select(*KEY, *[F.coalesce(F.col(n), F.lit(0)).cast(TOTAL).alias(n) for n in names])
    )


def booking_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per booking, converted line by line to booking currency and EUR."""
    return _cost(spark, base_dir, ["cost", "cost_eur"])


def tax_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cost(spark, base_dir, ["tax_cost", "tax_cost_eur"])


def tax_cost_toms(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cost(spark, base_dir, ["tax_cost_toms", "tax_cost_toms_eur"])


def _fee(name):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return _cost(spark, base_dir, [name, f"{name}_tax", f"{name}_eur", f"{name}_tax_eur"])

    job.__name__ = name
    code = dict(ms.FEES)[name]
    job.__doc__ = f"Per booking, the cost lines coded {code} and their tax, in booking currency and EUR."
    return job


fee_agency_commission = _fee("fee_agency_commission")
fee_fixed_override = _fee("fee_fixed_override")
fee_variable_override = _fee("fee_variable_override")
fee_hotel_commission = _fee("fee_hotel_commission")
fee_marketing = _fee("fee_marketing")
fee_bank = _fee("fee_bank")
fee_platform = _fee("fee_platform")
fee_credit_card = _fee("fee_credit_card")
fee_withholding = _fee("fee_withholding")
fee_local_levy = _fee("fee_local_levy")
fee_partner_commission = _fee("fee_partner_commission")


def _gsa(spark, base_dir, names):
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    ctx = _context(t, fx)
    totals = ms.gsa_totals(t.gsa_commissions, ctx, fx).select(*KEY, *names)
    return ms.finish_booking_currency_totals(ctx, totals, names)


def gsa_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gsa(spark, base_dir, ["gsa_commission"])


def tax_gsa_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gsa(spark, base_dir, ["tax_gsa_commission"])


# ------------------------------------------------------------------ margins and transfer pricing


def margin_subtotals_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per booking and service: rows and summed sale, cost and margins."""
    t = _tables(spark, base_dir)
    z = F.lit(0)
    return t.service_margins.groupBy(*KEY, "service").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.coalesce(F.col(c), z)).cast(TAX6).alias(c) for c in ["sale", "cost", "channel_margin", "cost_margin"]],
    )


def margin_line_tax_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return tx.margin_line_tax_rates(t.service_margins, unique_rates(t.tax_rates))


def _margin_tax_lines(spark, base_dir, column):
    t = _tables(spark, base_dir)
    rows = with_margin_taxes(tx.margin_line_tax_rates(t.service_margins, unique_rates(t.tax_rates)))
    return rows.select(*KEY, "service", "extra_no", F.col("sale_pct").alias("pct"), column)


def sales_margin_tax_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _margin_tax_lines(spark, base_dir, "sales_margin_tax")


def cost_margin_tax_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _margin_tax_lines(spark, base_dir, "cost_margin_tax")


def total_margin_tax_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _margin_tax_lines(spark, base_dir, "total_margin_tax")


def nonprofit_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.nonprofit_extras(_tables(spark, base_dir).extra_vouchers)


def margins_without_nonprofit_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ex.without_nonprofit_extras(t.service_margins, ex.nonprofit_extras(t.extra_vouchers))


def margins_without_nonprofit_extras_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ex.without_nonprofit_extras_strict(t.service_margins, ex.nonprofit_extras(t.extra_vouchers))


def cost_addon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transfer-pricing add-on per booking, in booking currency."""
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    return tp.cost_addon(_context(t), t.cost_lines, ex.nonprofit_extras(t.extra_vouchers), fx)


def _transfer_pricing(spark, base_dir, name, dtype="decimal(38,6)"):
    t = _tables(spark, base_dir)
    fx = FxTable(t.fx_rates)
    ctx = _context(t)
    totals = tp.transfer_pricing_totals(
        ctx, t.service_margins, t.cost_lines, unique_rates(t.tax_rates), ex.nonprofit_extras(t.extra_vouchers), fx
    ).select(*KEY, name)
    out = tp.finish_transfer_pricing(ctx, totals, [name], fx)
    return out.select(*KEY, F.col(name).cast(dtype).alias(name), F.col(f"{name}_eur").cast(dtype).alias(f"{name}_eur"))


def sales_transfer_pricing_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales transfer-pricing tax per booking, in booking currency and EUR."""
    return _transfer_pricing(spark, base_dir, tp.SALES, "decimal(18,6)")


def cost_transfer_pricing_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost margin tax plus the add-on per booking, in booking currency and EUR."""
    return _transfer_pricing(spark, base_dir, tp.COST)


def total_transfer_pricing_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales plus cost margin tax plus the add-on per booking."""
    return _transfer_pricing(spark, base_dir, tp.TOTAL_TP)


def distinct_subtotal_sales_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return tp.distinct_subtotal_sales_tax(
        _context(t), t.service_margins, unique_rates(t.tax_rates), ex.nonprofit_extras(t.extra_vouchers)
    )


# ------------------------------------------------------------------ header pieces


def first_booking_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return picks.first_booking_ts(bk.distinct_bookings(t.bookings), t.booking_events)


def first_application(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return picks.first_application(bk.distinct_bookings(t.bookings), t.booking_events)


def active_hotel_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return picks.active_services(bk.distinct_bookings(t.bookings), t.hotel_stays)


def first_hotel_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    return picks.first_hotel_destination(_tables(spark, base_dir).hotel_stays)


def first_contract_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return picks.first_contract_destination(t.other_services, t.service_contracts)


def destination_code(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return picks.destination_codes(bk.distinct_bookings(t.bookings), t.hotel_stays, t.other_services, t.service_contracts)


# ------------------------------------------------------------------ reports


def booking_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 121 header columns of every booking in the header's scope."""
    from bookfin.plans import reports

    return reports.booking_header(_tables(spark, base_dir))


def daily_extract(spark: SparkSession, base_dir: str, lo: str = "2016-10-01", hi: str = "2017-07-01") -> DataFrame:
    """The 127-column extract for bookings created on days ``[lo, hi]``."""
    from bookfin.plans import reports

    return reports.daily_extract(_tables(spark, base_dir), lo, hi)


def ledger_report(spark: SparkSession, base_dir: str, lo: str = "2016-08-15", hi: str = "2017-12-31") -> DataFrame:
    """Ledger profile for bookings created and modified within ``[lo, hi]``."""
    from bookfin.plans import reports

    return reports.ledger_report(_tables(spark, base_dir), lo, hi)


def profile_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-minus-ledger difference of every money column per booking."""
    from bookfin.plans import reports

    return reports.profile_reconciliation(_tables(spark, base_dir))


def booking_offices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating and invoicing office of each booking and its channel's attributes.

    Without an office table, or a row for the office, company, code and description are NULL.
    """
    t = _tables(spark, base_dir)
    rows = bk.distinct_bookings(t.bookings).select(
        *KEY,
        F.col("operative_incoming").alias("operative_office_id"),
        F.col("invoicing_office_id").alias("invoicing_incoming"),
        F.col("interface"),
        F.col("interface_partner_id"),
        flag_if_set(F.col("interface_partner_id")).alias("partner_booking"),
        F.col("rate_date_rule"),
    )
    return with_offices(rows, t.dimension("offices")).select(
        *KEY, "operative_office_id", "operative_company", "operative_office", "operative_office_desc", "invoicing_incoming",
        "invoicing_company", "invoicing_office", "interface", "interface_partner_id", "partner_booking", "rate_date_rule",
    )


# ------------------------------------------------------------------ analytics and quality


def market_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    t = _tables(spark, base_dir)
    return insights.market_month_summary(t.bookings, t.revenue_lines, t.fx_rates)


def tour_operator_ranking(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    from bookfin.plans import insights

    return insights.tour_operator_ranking(_tables(spark, base_dir).bookings, k)


def tax_key_liability(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    t = _tables(spark, base_dir)
    return insights.tax_key_liability(t.cost_lines, t.tax_rates)


def currency_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    t = _tables(spark, base_dir)
    return insights.currency_exposure(t.cost_lines, t.fx_rates)


def unrated_tax_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    t = _tables(spark, base_dir)
    return insights.unrated_tax_keys(
        {"revenue_lines": t.revenue_lines, "cost_lines": t.cost_lines, "service_margins": t.service_margins},
        t.tax_rates,
    )


def hotel_cancellation_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    return insights.hotel_cancellation_rates(_tables(spark, base_dir).hotel_stays)


def destination_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    t = _tables(spark, base_dir)
    return insights.destination_margins(t.bookings, t.hotel_stays, t.service_margins)


def office_fee_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    t = _tables(spark, base_dir)
    return insights.office_fee_lines(t.bookings, t.cost_lines)


def open_booking_revaluation(spark: SparkSession, base_dir: str, closing_dates: list = statements.MONTH_ENDS) -> DataFrame:
    """Value of bookings not yet travelled, at the booking's rate and at the closing rate."""
    t = _tables(spark, base_dir)
    return statements.open_booking_revaluation(t.bookings, t.revenue_lines, t.fx_rates, closing_dates)


def revenue_by_service_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction value by the months in which the service is delivered."""
    t = _tables(spark, base_dir)
    return statements.revenue_by_service_month(t.bookings, t.revenue_lines, t.fx_rates)


def cancellation_development(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings and value of each creation month that were cancelled within so many months."""
    t = _tables(spark, base_dir)
    return statements.cancellation_development(t.bookings, t.revenue_lines, t.fx_rates)


def tour_operator_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statement of each tour operator."""
    t = _tables(spark, base_dir)
    return statements.tour_operator_statement(t.bookings, t.revenue_lines, t.tax_rates, t.fx_rates, t.dimension("tour_operators"))


def bookings_without_eur_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings that have no EUR value because a rate is missing."""
    t = _tables(spark, base_dir)
    return statements.bookings_without_eur_rate(t.bookings, t.revenue_lines, t.fx_rates)


def booking_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale line, cost line and agent commission in one list."""
    return offices.booking_journal(_tables(spark, base_dir))


def office_profit_and_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly result by operating office, company and overall."""
    return offices.office_profit_and_loss(_tables(spark, base_dir))


def intercompany_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """What companies owe each other for bookings that one operates and another invoices."""
    return offices.intercompany_settlement(_tables(spark, base_dir))


def travel_file_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """One statement per travel file, the bookings of one trip."""
    return offices.travel_file_statement(_tables(spark, base_dir))


def cancellation_provision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value of each creation month that is expected to be cancelled later."""
    return offices.cancellation_provision(_tables(spark, base_dir))


def approx_margin_quantiles_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    return insights.approx_margin_quantiles_by_service(_tables(spark, base_dir).service_margins)


def approx_distinct_clients_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    from bookfin.plans import insights

    return insights.approx_distinct_clients_by_market(_tables(spark, base_dir).bookings)


def input_coverage_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creation day and input table, the bookings that have rows there."""
    from bookfin.plans import coverage

    return coverage.input_coverage_by_day(_tables(spark, base_dir))


def checked_resale_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resale status of each booking, looked up by its key; a booking with two resale codes is an error."""
    t = _tables(spark, base_dir)
    codes = t.bookings.select(*KEY, "resale_code").distinct()
    rows = with_single(bk.distinct_bookings(t.bookings), codes, KEY, "resale_code")
    return rows.select(*KEY, resale_status(F.col("resale_code"), F.col("cancelled_ts"), "daily").alias("resale_status"))


def load_raw_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the twelve raw tables, write valid and quarantined rows to
    ``out_dir`` (a new folder under the shared root by default) and return the
    per-table validation counts."""
    from bookfin.plans import quality
    from bookfin.runtime import run_folder

    t = _tables(spark, base_dir)
    quality.write_validated(t, out_dir or run_folder(spark, "validated-tables"))
    return quality.validation_report(t)


# ------------------------------------------------------------------ writing runs


def materialize_header(spark: SparkSession, base_dir: str, lo: str = "2016-10-01", hi: str = "2017-07-01", target: str | None = None) -> DataFrame:
    """Write the header partitioned by creation date for ``[lo, hi]``."""
    from bookfin.plans import runs
    from bookfin.runtime import run_folder

    return runs.materialize_header(_tables(spark, base_dir), target or run_folder(spark, "booking-header"), lo, hi)


def daily_extract_from_header(spark: SparkSession, base_dir: str, lo: str = "2016-10-01", hi: str = "2017-07-01", header_dir: str | None = None) -> DataFrame:
    """The daily extract of ``[lo, hi]`` from the saved header, which is written first if none is given."""
    from bookfin.plans import runs
    from bookfin.runtime import run_folder

    t = _tables(spark, base_dir)
    if header_dir is None:
        header_dir = run_folder(spark, "booking-header")
        runs.materialize_header(t, header_dir, lo, hi)
    return runs.extract_from_header(t, header_dir, lo, hi)


def extract_from_facts_by_booking(spark: SparkSession, base_dir: str, lo: str = "2016-10-01", hi: str = "2017-07-01", prefix: str | None = None, buckets: int | None = None) -> DataFrame:
    """The daily extract over fact tables stored by booking, which are written first if ``prefix`` names none."""
    import uuid

    from bookfin.plans import reports, runs

    t = _tables(spark, base_dir)
    if prefix is None:
        t = runs.store_by_booking(t, f"facts_{uuid.uuid4().hex[:12]}", buckets)
    else:
        t = runs.stored_by_booking(t, prefix)
    return reports.daily_extract(t, lo, hi)


def backfill_daily_extracts(spark: SparkSession, base_dir: str, lo: str = "2016-10-01", hi: str = "2017-07-01", target: str | None = None) -> DataFrame:
    """Write one Avro extract folder per business day of ``[lo, hi]``, resumably."""
    from bookfin.plans import runs
    from bookfin.runtime import run_folder

    return runs.backfill_daily_extracts(_tables(spark, base_dir), target or run_folder(spark, "daily-extracts"), lo, hi, chunk_days=92)


def restate_changed_days(spark: SparkSession, base_dir: str, cutoff: str = "2017-06-01 00:00:00", target: str | None = None) -> DataFrame:
    """Rewrite the extracts of the creation days with changes after ``cutoff``, and list these days."""
    from bookfin.plans import runs
    from bookfin.runtime import run_folder

    return runs.restate_extracts(_tables(spark, base_dir), target or run_folder(spark, "daily-extracts"), cutoff)


def cost_line_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running cost totals per booking and currency, maintained by a stream."""
    from bookfin.streaming.totals import stream_cost_line_totals

    return stream_cost_line_totals(spark, base_dir)


def booking_event_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running event counts per booking and operation, maintained by a stream."""
    from bookfin.streaming.totals import stream_event_counts

    return stream_event_counts(spark, base_dir)


def extract_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extract kept current from streams of bookings and lines."""
    from bookfin.streaming.extract import stream_extract

    return stream_extract(spark, base_dir)


def warehouse_query_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """A projected, filtered query evaluated at the scan of the stored bookings.

    Only the projected columns are read and the filter is pushed into the
    Parquet reader; the file is split into byte ranges read in parallel. For a
    live warehouse, ``bookfin.sources.warehouse.jdbc_query_scan`` runs the same
    query at the database in key ranges.
    """
    from bookfin.sources.files import table_path

    path = table_path(base_dir, "bookings")
    return spark.sql(
        "SELECT operative_incoming, booking_id, created_ts, currency, client_id "
        "FROM parquet.`" + path + "` WHERE booking_id > 0"
    )

"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from bookfin import jobs
from bookfin.operators import extras, fx, picks, tax
from bookfin.plans import measures

from reference_sql import compare

CASES = {
    "first_booking_ts": (jobs.first_booking_ts, picks.FIRST_BOOKING_TS_SQL),
    "active_hotel_stays": (jobs.active_hotel_stays, picks.ACTIVE_HOTEL_STAYS_SQL),
    "first_application": (jobs.first_application, picks.FIRST_APPLICATION_SQL),
    "first_hotel_destination": (jobs.first_hotel_destination, picks.FIRST_HOTEL_DESTINATION_SQL),
    "first_contract_destination": (jobs.first_contract_destination, picks.FIRST_CONTRACT_DESTINATION_SQL),
    "destination_code": (jobs.destination_code, picks.DESTINATION_CODE_SQL),
    "nonprofit_extras": (jobs.nonprofit_extras, extras.NONPROFIT_EXTRAS_SQL),
    "margins_without_nonprofit_extras": (jobs.margins_without_nonprofit_extras, extras.MARGINS_WITHOUT_NONPROFIT_EXTRAS_SQL),
    "margins_without_nonprofit_extras_strict": (jobs.margins_without_nonprofit_extras_strict, extras.MARGINS_WITHOUT_NONPROFIT_EXTRAS_STRICT_SQL),
    "fx_snapshot_dates": (jobs.fx_snapshot_dates, fx.FX_SNAPSHOT_DATES_SQL),
    "booking_eur_unit_rate": (jobs.booking_eur_unit_rate, fx.BOOKING_EUR_UNIT_RATE_SQL),
    "cost_lines_in_eur": (jobs.cost_lines_in_eur, fx.COST_LINES_IN_EUR_SQL),
    "cost_lines_in_eur_merged": (jobs.cost_lines_in_eur_merged, fx.COST_LINES_IN_EUR_SQL),
    "line_included_tax": (jobs.line_included_tax, tax.LINE_INCLUDED_TAX_SQL),
    "margin_line_tax_rates": (jobs.margin_line_tax_rates, tax.MARGIN_LINE_TAX_RATES_SQL),
    "sales_margin_tax_lines": (jobs.sales_margin_tax_lines, tax.SALES_MARGIN_TAX_LINES_SQL),
    "cost_margin_tax_lines": (jobs.cost_margin_tax_lines, tax.COST_MARGIN_TAX_LINES_SQL),
    "total_margin_tax_lines": (jobs.total_margin_tax_lines, tax.TOTAL_MARGIN_TAX_LINES_SQL),
    "ttv": (jobs.ttv, measures.TTV_SQL),
    "client_commission": (jobs.client_commission, measures.CLIENT_COMMISSION_SQL),
    "client_rebate": (jobs.client_rebate, measures.CLIENT_REBATE_SQL),
    "tax_ttv": (jobs.tax_ttv, measures.TAX_TTV_SQL),
    "tax_client_commission": (jobs.tax_client_commission, measures.TAX_CLIENT_COMMISSION_SQL),
    "booking_cost": (jobs.booking_cost, measures.BOOKING_COST_SQL),
    "tax_cost": (jobs.tax_cost, measures.TAX_COST_SQL),
    "tax_cost_toms": (jobs.tax_cost_toms, measures.TAX_COST_TOMS_SQL),
    "fee_agency_commission": (jobs.fee_agency_commission, measures.FEE_SQL["fee_agency_commission"]),
    "fee_withholding": (jobs.fee_withholding, measures.FEE_SQL["fee_withholding"]),
    "fee_partner_commission": (jobs.fee_partner_commission, measures.FEE_SQL["fee_partner_commission"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, name):
    job, sql = CASES[name]
    ok, diff = compare(job(spark, small_dir), small_dir, sql)
    assert ok, diff


@pytest.mark.parametrize("name", ["ttv", "booking_cost", "first_application", "margins_without_nonprofit_extras_strict", "cost_lines_in_eur", "cost_lines_in_eur_merged"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    ok, diff = compare(job(spark, odd_dir), odd_dir, sql)
    assert ok, diff

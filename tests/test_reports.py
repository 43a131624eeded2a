"""Reports and statements over bookings worked out by hand.

All prices hold 10 % tax and are charged twice, so a price of 110 is worth 220 with 20 of tax.
One dollar is half a euro.
"""

import datetime as dt
from decimal import Decimal

import pytest

from bookfin.plans import offices, reports
from bookfin.schemas import DIMENSIONS, TABLES
from bookfin.sources.files import Tables

DAY = dt.date(2016, 11, 1)
KEY = {"operative_incoming": 12}
TAX = dict.fromkeys(["tax_type", "tax_code", "tax_class", "tax_scheme", "tax_company"], "T")
LINE = KEY | TAX | {"start_date": DAY, "end_date": DAY, "units": 2, "billable": "S", "reversal": "N", "booking_id": 1, "currency": "EUR"}
FEES = ["CA", "OC", "OV", "CH", "L", "K", "PF", "CT", "SC", "LL", "I"]

SALES = [
    ("A", 110, "G", {}),
    ("A", 55, "E", {}),
    ("O", 11, "G", {}),  # commission without sales tax
    ("V", 22, "G", {}),  # commission with sales tax, but without tax of its own
    ("D", 33, "G", {}),  # rebate
    ("A", 1000, "G", {"reversal": "S"}),
    ("A", 1000, "G", {"billable": "N"}),
    ("A", 110, "G", {"booking_id": 2}),
    ("A", 7, "G", {"booking_id": 99}),  # no such booking
]
COSTS = [
    ("H", 110, "G", {"currency": "USD"}),
    ("H", 55, "E", {}),
    *((code, 11 * k, None, {}) for k, code in enumerate(FEES, 1)),
    ("DR", 5, None, {}),  # add-on to the transfer-pricing taxes
    ("DR", 500, None, {"extra_no": 1}),  # belongs to a nonprofit extra
    ("H", 11, "G", {"booking_id": 2}),
    ("H", 7, "G", {"booking_id": 99}),
]
MARGIN = KEY | TAX | {"booking_id": 1, "service": "hotel", "sale_regime": "E", "cost_regime": "E", "sale": 999, "cost": 999, "channel_margin": 110, "cost_margin": 55}
MARGINS = [MARGIN, MARGIN | {"sale_regime": "G", "cost_regime": "G", "sale": 220, "cost": 110, "cost_margin": 11}, MARGIN | {"service": "extra", "extra_no": 1}]

#: Booking 1, in euros: booking currency and EUR figures are equal.
FIRST = {
    "ttv": 330, "tax_ttv": 24, "tax_ttv_toms": 10, "client_commission": 66, "tax_client_commission": 2, "client_rebate": 66, "tax_client_rebate": 6,
    # 110 and 110 for the lines coded H, and the fees that are costs too: CH, L, K, CT and I.
    "cost": 220 + 22 * (4 + 5 + 6 + 8 + 11), "tax_cost": 10, "tax_cost_toms": 10,
    "gsa_commission": 20, "tax_gsa_commission": 2,
    "tax_sales_transfer_pricing": 10 + 10, "tax_cost_transfer_pricing": 5 + 1 + 10, "tax_transfer_pricing": 20 + 6 + 10,
}
#: Booking 2, in dollars, with its EUR figures.
SECOND = {"ttv": (220, 110), "tax_ttv": (20, 10), "cost": (44, 22), "tax_cost": (4, 2)}


@pytest.fixture(scope="module")
def tables(spark):
    nights = lambda first, last: {"service_from": dt.datetime(2016, 11, first), "service_to": dt.datetime(2016, 11, last)}
    booking = KEY | {"booking_file_incoming": 12, "booking_file_number": 5} | {"created_ts": dt.datetime(2016, 11, 1, 9), "modified_ts": dt.datetime(2016, 11, 2), "currency": "EUR", "partner_currency": "USD", "client_id": 7, "interface": "WEB", "holder": " A;B "}
    lines = lambda rows: [LINE | {"record_type": code, "price": price, "regime": regime} | other for code, price, regime, other in rows]
    rows = {
        "bookings": [
            *[booking | nights(1, 4) | {"booking_id": 1, "invoicing_office_id": 13}] * 2,
            booking | nights(6, 8) | {"booking_id": 2, "currency": "USD", "invoicing_office_id": 12},
            booking | nights(1, 30) | {"booking_id": 3, "cancelled_ts": dt.datetime(2016, 11, 3)},
            booking | {"booking_id": -4},
        ],
        "revenue_lines": lines(SALES), "cost_lines": lines(COSTS), "service_margins": MARGINS,
        "gsa_commissions": [KEY | {"booking_id": 1, "amount": 40, "tax": 4}],
        "extra_vouchers": [KEY | {"booking_id": 1, "extra_no": 1, "interface": "WEB", "campaign_interface": "WEB", "profitable": "N"}],
        "hotel_stays": [KEY | {"booking_id": 1, "hotel_id": h, "destination_code": f"D{h}", "destination_name": name} for h, name in ((1, None), (2, "Sea"), (3, "Hill"))],
        "booking_events": [KEY | {"booking_id": 1, "operation": "A", "event_ts": dt.datetime(2016, 11, 1, h), "application": f"app{h}"} for h in (8, 7)],
        "tax_rates": [TAX | {"pct": 10}],
        "fx_rates": [{"rate_type": "M", "rate_date": DAY, "currency": c, "rate": r} for c, r in (("EUR", 1), ("USD", 0.5))],
    }

    def frame(name):
        schema = TABLES[name]
        whole = [tuple(_typed(row.get(f.name), f.dataType.typeName()) for f in schema) for row in rows.get(name, [])]
        return spark.createDataFrame(whole, schema)

    companies = spark.createDataFrame([(12, "North", None, None), (13, "South", None, None)], DIMENSIONS["offices"])
    return Tables(spark, frames={name: frame(name) for name in TABLES} | {"offices": companies})


def _typed(value, kind):
    return Decimal(str(value)) if kind == "decimal" and value is not None else value


def by_booking(df):
    return {r.booking_id: r.asDict() for r in df.collect()}


def expected(booking):
    """Each measure in booking currency and EUR."""
    fees = {name: (22 * k, 2 * k) for k, name in enumerate(reports.FEE_OUTPUT, 1)} if booking == 1 else {}
    values = {}
    for measure in reports.money_profile_columns():
        name, in_eur = measure.removesuffix("_eur"), measure.endswith("_eur")
        fee, is_tax = name.removesuffix("_tax"), name.endswith("_tax")
        if booking == 1:
            values[measure] = fees[fee][is_tax] if fee in fees else FIRST[name]
        else:
            values[measure] = SECOND.get(name, (0, 0))[in_eur] if booking == 2 else 0
    return values


def test_ledger_report(tables):
    found = by_booking(reports.ledger_report(tables, DAY, DAY + dt.timedelta(1)))
    assert found.keys() == {1, 2, 3, -4}
    for booking in (1, 2, 3):
        assert {m: found[booking][m] for m in expected(booking)} == expected(booking)
    assert found[1]["destination_code"] == "D2-Sea" and found[3]["destination_code"] is None


@pytest.mark.parametrize("report", ["extract", "header"])
def test_daily_reports(tables, report):
    found = by_booking(reports.daily_extract(tables, DAY, DAY) if report == "extract" else reports.booking_header(tables))
    assert found.keys() == {1, 2, 3}
    for booking, row in found.items():
        values = expected(booking)
        assert {c: row[c] for c in reports.MONEY_COLUMNS if c in row} == {c: values[m] for c, m in reports.MONEY_SOURCES.items() if c in row}
    one = found[1]
    # Columns by the names that consumers read.
    assert (one["bank_expenses"], one["tax_bank_expenses_eur"], one["client_rappel"], one["gsa_eur_commision"], found[2]["ttv_eur_currency"]) == (132, 12, 66, 20, 110)
    assert (one["interface_id"], one["holder"], one["destination_code"], found[3]["destination_code"]) == ("12-1", found[2]["holder"], "D2-Sea", "NO_DESTINATION_CODE")
    assert (one["application"], one["number_active_acc_serv"], str(one["first_booking_ts"])[:16]) == ("app7", 3, "2016-11-01 07:00")
    assert len(one) == (127 if report == "extract" else 121)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_journal(tables):
    found = rows_of(offices.booking_journal(tables).select("source", "booking_id", "record_type", "currency", "amount", "amount_eur"))
    assert len(found) == len(SALES) + len(COSTS) + 1
    for row in [
        ("sale", 2, "A", "USD", 220, 110), ("sale", 99, "A", None, 14, None), ("cost", 99, "H", "EUR", 14, 14),
        ("cost", 1, "H", "USD", 220, 110), ("gsa", 1, None, "USD", 40, 20), ("sale", 1, "O", "EUR", 22, 22),
    ]:
        assert row in found


def test_profit_and_loss(tables):
    figures = (3, 440, 66, 66, 990, 20, 440 - 66 - 66 - 990 - 20, 34, 10, 12, 10)
    month = dt.date(2016, 11, 1)
    assert rows_of(offices.office_profit_and_loss(tables)) == [("all", month, None, None, *figures), ("company", month, "North", None, *figures), ("office", month, "North", 12, *figures)]


def test_settlement_between_companies(tables):
    month = dt.date(2016, 11, 1)
    assert rows_of(offices.intercompany_settlement(tables)) == [
        ("South", "North", month, "EUR", 1, 2218, 2108, 330, 121, 20, 16, 36),
        (None, "North", month, "EUR", 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_travel_file(tables):
    # Nights from the 1st to the 8th, of which those of the 4th and 5th are open.
    assert rows_of(offices.travel_file_statement(tables)) == [(12, 5, 3, 1, 1, 440, 990, dt.date(2016, 11, 1), dt.date(2016, 11, 8), 2)]


def test_cancellation_provision(spark, tables, monkeypatch):
    january, february, march = (dt.date(2017, k, 1) for k in (1, 2, 3))
    grown = [(january, 0, 100, 10), (january, 1, 100, 20), (january, 2, 100, 40), (february, 0, 300, 30), (february, 1, 300, 90), (march, 0, 50, 5)]
    months = spark.createDataFrame([(m, a, Decimal(t), Decimal(c)) for m, a, t, c in grown], "creation_month date, age int, ttv_eur decimal(38,6), cancelled_ttv_eur decimal(38,6)")
    monkeypatch.setattr(offices.statements, "cancellation_development", lambda *_: months)
    found = [(*r[:4], round(r[4], 9), round(r[5], 9)) for r in rows_of(offices.cancellation_provision(tables))]
    # Rates by age: 45 / 450, 70 / 400 and 20 / 100.
    assert found == [(january, 2, 100, 40, 0, 0), (february, 1, 300, 90, 0.2, 60), (march, 0, 50, 5, 0.375, 18.75)]

"""As-of conversion and the transfer-pricing taxes on hand-worked cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.operators import bookings as bk
from bookfin.operators.extras import nonprofit_extras
from bookfin.operators.fx import FxTable
from bookfin.operators.tax import unique_rates
from bookfin.plans import transfer_pricing as tp
from bookfin.schemas import BOOKINGS, COST_LINES, EXTRA_VOUCHERS, FX_RATES, SERVICE_MARGINS, TAX_RATES

D1, D5 = dt.date(2016, 10, 1), dt.date(2016, 10, 5)


def _fx(spark):
    rows = [
        ("M", D1, "EUR", Decimal(1)), ("M", D1, "USD", Decimal("0.9")), ("M", D1, "GBP", Decimal("1.2")),
        ("M", D5, "EUR", Decimal(1)), ("M", D5, "USD", Decimal("0.8")),
        ("B", D1, "USD", Decimal("0.5")),
    ]
    return spark.createDataFrame(rows, FX_RATES)


def test_conversion_cases(spark):
    fx = FxTable(_fx(spark))
    cases = [
        (Decimal(100), "USD", "EUR", dt.date(2016, 10, 4), Decimal(90)),
        (Decimal(100), "USD", "EUR", dt.date(2016, 10, 5), Decimal(80)),
        (Decimal(100), "USD", "EUR", dt.date(2020, 1, 1), Decimal(80)),
        (Decimal(100), "USD", "EUR", dt.date(2016, 9, 30), None),
        (Decimal(100), "GBP", "EUR", dt.date(2016, 10, 6), None),
        (Decimal(2), "EUR", "GBP", dt.date(2016, 10, 1), Decimal("1.66666")),
        (Decimal(-2), "EUR", "GBP", dt.date(2016, 10, 1), Decimal("-1.66666")),
        (Decimal(100), "USD", "EUR", None, None),
    ]
    df = spark.createDataFrame([(i, *c[:4]) for i, c in enumerate(cases)], "i int, a decimal(18,6), f string, t string, d date")
    out = fx.convert(df, F.col("a"), F.col("f"), F.col("t"), F.col("d"), "x", same_is_identity=False)
    got = {r["i"]: r["x"] for r in out.collect()}
    assert [got[i] for i in range(len(cases))] == [c[4] for c in cases]


def _booking(spark):
    row = {f.name: None for f in BOOKINGS.fields}
    row.update(operative_incoming=1, booking_id=10, created_ts=dt.datetime(2016, 10, 3, 9, 0), currency="USD", client_id=7, interface="WEB", rate_date_rule="C")
    copy = dict(row)  # an exact re-extracted copy must not double anything
    return spark.createDataFrame([tuple(r[f.name] for f in BOOKINGS.fields) for r in (row, copy)], BOOKINGS)


def _margin(service, regimes, sale, cm, cost, costm, extra_no=None):
    tk = ("V", "IVA", "A", "S", "01")
    return (1, 10, service, extra_no, *tk, regimes[0], regimes[1], Decimal(sale), Decimal(cost), Decimal(cm), Decimal(costm))


def _cost_line(currency, price):
    return (1, 10, D1, D1, 1, 1, "X", "U", Decimal(price), "DR", "S", "S", "G", None, None, None, None, None, None, currency, None)


def test_transfer_pricing_worked_booking(spark):
    margins = spark.createDataFrame(
        [
            _margin("hotel", ("E", "E"), 1000, 100, 800, 50),
            _margin("transfer", ("G", "G"), 500, 100, 300, 25),
            _margin("extra", ("E", "E"), 50, 10, 30, 5, extra_no=1),
        ],
        SERVICE_MARGINS,
    )
    rates = spark.createDataFrame([("V", "IVA", "A", "S", "01", Decimal(25)), ("V", "IVA", "A", "S", "01", Decimal(25))], TAX_RATES)
    vouchers = spark.createDataFrame([(1, 10, 1, "B1", "WEB", "C1", "WEB", "N")], EXTRA_VOUCHERS)
    # Two billable add-on lines (a reversal flag does not matter): 3 GBP and 9 EUR.
    costs = spark.createDataFrame([_cost_line("GBP", "3"), _cost_line("EUR", "9")], COST_LINES)
    fx = FxTable(_fx(spark))
    ctx = bk.booking_context(_booking(spark))
    out = tp.transfer_pricing(ctx, margins, costs, unique_rates(rates), nonprofit_extras(vouchers), fx).collect()
    assert len(out) == 1
    r = out[0]
    assert r[tp.SALES] == Decimal(40)
    assert r[tp.COST] == Decimal(29)
    assert r[tp.TOTAL_TP] == Decimal(69)
    assert r[f"{tp.SALES}_eur"] == Decimal(36)
    assert r[f"{tp.COST}_eur"] == Decimal("26.10")
    assert r[f"{tp.TOTAL_TP}_eur"] == Decimal("62.10")

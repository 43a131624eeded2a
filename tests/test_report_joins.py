"""How often the reports shuffle, join and convert bookings and their lines."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.money import truncated_ratio
from bookfin.operators import bookings as bk
from bookfin.operators.fx import FxTable
from bookfin.operators.tax import unique_rates
from bookfin.plans import measures as ms
from bookfin.plans import reports
from bookfin.schemas import TABLES
from bookfin.sources.files import Tables

DAY = dt.date(2016, 11, 1)
FIRST = {"operative_incoming": 12, "booking_id": 1}


@pytest.fixture(scope="module")
def tables(spark):
    booking = FIRST | {"created_ts": dt.datetime(2016, 11, 1, 9), "service_from": dt.datetime(2016, 11, 5), "currency": "USD", "client_id": 7, "interface": "WEB"}
    rows = {
        "bookings": [booking, booking, booking | {"booking_id": 2, "currency": "EUR", "rate_date_rule": "E"}, booking | {"booking_id": 3, "currency": "XXX"}],
        "revenue_lines": [FIRST],
        "cost_lines": [FIRST],
        "gsa_commissions": [FIRST],
        "tax_rates": [{c: "T" for c in ("tax_type", "tax_code", "tax_class", "tax_scheme", "tax_company")} | {"pct": Decimal(10)}],
        "fx_rates": [{"rate_type": "M", "rate_date": DAY, "currency": c, "rate": Decimal(r)} for c, r in (("EUR", "1"), ("USD", "0.5"))],
    }
    frame = lambda name: spark.createDataFrame([tuple(r.get(f.name) for f in TABLES[name]) for r in rows[name]], TABLES[name])
    return Tables(spark, frames={name: frame(name) for name in rows})


def test_selected_bookings_are_shuffled_once(tables):
    fx = FxTable(tables.fx_rates)
    found = reports.with_context(tables.bookings, fx)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    columns = [*KEY, "creation_date", "rate_date", "eur_unit_rate"]
    rows = sorted(map(tuple, found.select(*columns).collect()))
    assert rows == [(12, 1, DAY, DAY, Decimal("0.5")), (12, 2, DAY, dt.date(2016, 11, 5), 1), (12, 3, DAY, DAY, None)]
    assert rows == sorted(map(tuple, bk.booking_context(tables.bookings, fx).select(*columns).collect()))


def test_lines_are_joined_to_their_bookings_once(spark, tables):
    fx = FxTable(tables.fx_rates)
    selected = reports.materialize_selection(spark, tables.bookings, fx, "selection")
    money = reports.daily_money(selected, tables, reports.Inputs(tables, selected), fx, with_transfer_pricing=False)
    assert "LeftSemi" not in money._jdf.queryExecution().optimizedPlan().toString()


def test_all_amounts_of_a_line_are_converted_by_one_function(spark, tables):
    fx = FxTable(tables.fx_rates)
    ctx = reports.context_of(reports.materialize_selection(spark, tables.bookings, fx, "selection"))
    rates = unique_rates(tables.tax_rates)
    one = tables.fx_rates.select(truncated_ratio(F.col("rate"), F.col("rate"), F.col("rate")).alias("ratio"))
    divisions = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count(" div ")
    assert divisions(ms.cost_totals(tables.cost_lines, ctx, rates, fx)) == divisions(one) > 0
    assert divisions(reports.ledger_revenue(tables.revenue_lines, ctx, rates, fx)) == divisions(one)


def test_java_compiles_the_code_of_booking_totals(spark, tables):
    fx = FxTable(tables.fx_rates)
    ctx = reports.context_of(reports.materialize_selection(spark, tables.bookings, fx, "selection"))
    totals = ctx.select(*KEY, *[F.lit("1.255").cast("decimal(38,6)").alias(m) for m in ms.REVENUE_MEASURES])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = ms.finish_booking_currency_totals(ctx, totals, ms.REVENUE_MEASURES)
        code = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    # Java leaves methods of over 8,000 bytes to its interpreter.
    assert 0 < max(sizes) <= 8000, sizes


def test_rates_of_a_booking_are_looked_up_before_its_lines_are_joined(spark, tables):
    fx = FxTable(tables.fx_rates)
    ctx = reports.context_of(reports.materialize_selection(spark, tables.bookings, fx, "selection"))
    lines = ms.converted_cost_lines(tables.cost_lines, ctx, unique_rates(tables.tax_rates), fx)
    joins = [line for line in lines._jdf.queryExecution().analyzed().toString().split("\n") if "Join " in line]
    with_bookings = next(k for k, line in enumerate(joins) if "Join Inner" in line)
    # A join stands above those that it builds on.
    assert not any("_r_book_rd" in line or "_r_eur_cd" in line for line in joins[:with_bookings])
    assert lines.select("_r_book_rd", "_r_eur_cd").collect() == [(Decimal("0.5"), Decimal(1))]

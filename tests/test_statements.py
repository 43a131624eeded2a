"""Finance statements on a few bookings worked out by hand, and reference tables given as DataFrames."""

import datetime as dt
from decimal import Decimal as D

import pytest

from bookfin.plans import statements as st
from bookfin.schemas import BOOKINGS, DIMENSIONS, FX_RATES, REVENUE_LINES, TAX_RATES
from bookfin.sources.files import Tables


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def tables(spark):
    def booking(number, currency, created, start, end, cancelled=None):
        return dict(operative_incoming=1, booking_id=number, currency=currency, client_id=7, interface="X", created_ts=at(created), service_from=at(start), service_to=at(end), cancelled_ts=cancelled and at(cancelled))

    bookings = [
        booking(1, "USD", "2016-10-05", "2016-12-30", "2017-01-02"),
        booking(1, "USD", "2016-10-05", "2016-12-30", "2017-01-02"),  # extracted twice
        booking(2, "USD", "2016-10-06", "2017-01-10", "2017-01-12", "2016-12-01"),
        booking(3, "ZZZ", "2016-11-02", "2016-12-24", "2016-12-24"),
        booking(-4, "USD", "2016-10-05", "2016-12-30", "2017-01-02"),
    ]
    line = dict(operative_incoming=1, units=1, unit_type="U", basis="U", price=D(100), record_type="H", billable="S", reversal="N", start_date=dt.date(2016, 12, 30), end_date=dt.date(2017, 1, 2))
    rates = [("M", dt.date(2016, 10, 1), "EUR", D(1)), ("M", dt.date(2016, 10, 1), "USD", D("0.9")), ("M", dt.date(2016, 11, 30), "EUR", D(1)), ("M", dt.date(2016, 11, 30), "USD", D("0.8"))]
    return Tables(spark, frames={
        "bookings": frame(spark, BOOKINGS, bookings),
        "revenue_lines": frame(spark, REVENUE_LINES, [line | {"booking_id": n} for n in (1, 2, 3, -4)]),
        "fx_rates": spark.createDataFrame(rates, FX_RATES),
        "tax_rates": spark.createDataFrame([], TAX_RATES),
        "tour_operators": spark.createDataFrame([(7, "Sun")], DIMENSIONS["tour_operators"]),
    })


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revaluation(tables):
    found = st.open_booking_revaluation(tables.bookings, tables.revenue_lines, tables.fx_rates, [dt.date(2016, 11, 30), dt.date(2016, 12, 1)])
    assert rows(found) == [
        (dt.date(2016, 11, 30), "USD", 2, 200, 180, 160, -20, 0),
        (dt.date(2016, 11, 30), "ZZZ", 1, 100, 0, 0, 0, 1),
        (dt.date(2016, 12, 1), "USD", 1, 100, 90, 80, -10, 0),
        (dt.date(2016, 12, 1), "ZZZ", 1, 100, 0, 0, 0, 1),
    ]


def test_revenue_follows_the_nights(tables):
    found = st.revenue_by_service_month(tables.bookings, tables.revenue_lines, tables.fx_rates)
    assert rows(found) == [
        (dt.date(2016, 12, 1), "USD", 1, 2, D("66.666667"), 60),
        (dt.date(2016, 12, 1), "ZZZ", 1, 1, 100, 0),
        (dt.date(2017, 1, 1), "USD", 1, 1, D("33.333333"), 30),
    ]


def test_cancellations_add_up_with_age(tables):
    found = st.cancellation_development(tables.bookings, tables.revenue_lines, tables.fx_rates)
    october, november = dt.date(2016, 10, 1), dt.date(2016, 11, 1)
    assert rows(found) == [(october, 0, 2, 180, 0, 0), (october, 1, 2, 180, 0, 0), (october, 2, 2, 180, 1, 90), (november, 0, 1, 0, 0, 0), (november, 1, 1, 0, 0, 0)]


def test_statement_names_the_client(tables):
    found = st.tour_operator_statement(tables.bookings, tables.revenue_lines, tables.tax_rates, tables.fx_rates, tables.dimension("tour_operators"))
    assert [r[:7] for r in rows(found)] == [(7, dt.date(2016, 10, 1), "USD", "Sun", 2, 1, 200), (7, dt.date(2016, 11, 1), "ZZZ", "Sun", 1, 0, 100)]
    assert tables.dimension("offices") is None


def test_missing_rates(tables):
    found = st.bookings_without_eur_rate(tables.bookings, tables.revenue_lines, tables.fx_rates)
    assert rows(found) == [("ZZZ", dt.date(2016, 10, 1), 1, 100, None)]


def test_empty_tables(tables):
    none = tables.bookings.limit(0)
    for job in (st.open_booking_revaluation, st.revenue_by_service_month, st.cancellation_development, st.bookings_without_eur_rate):
        assert job(none, tables.revenue_lines, tables.fx_rates).count() == 0

"""Selections and descriptions of bookings and lines, on rows made up for the test and stored as tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from bookfin import jobs
from bookfin.functions.dates import parse_day
from bookfin.operators.keyed import row_count_at_most
from bookfin.schemas import BOOKINGS, COST_LINES, DIMENSIONS, FX_RATES, HOTEL_STAYS, REVENUE_LINES


def at(text):
    return dt.datetime.fromisoformat(text)


def booking(number, created, **values):
    return dict(operative_incoming=1, booking_id=number, created_ts=at(created), currency="EUR", client_id=7, interface="X") | values


BOOKED = [
    booking(1, "2016-10-01 00:00:00", modified_ts=at("2017-06-30 23:59:59"), client_market="ES", client_country="FR", holder="Ana; Bo;", resale_code="R", service_from=at("2016-12-30 10:00:00"), rate_date_rule="E"),
    booking(1, "2016-10-01 00:00:00", modified_ts=at("2017-06-30 23:59:59"), client_market="ES", client_country="FR", holder="Ana; Bo;", resale_code="R", service_from=at("2016-12-30 10:00:00"), rate_date_rule="E"),
    booking(2, "2016-10-01 23:59:59", modified_ts=at("2017-07-01 00:00:00"), client_market="ES", resale_code="RL", payment_type="H", service_from=at("2016-12-31 10:00:00")),
    booking(3, "2016-10-02 00:00:00", cancelled_ts=at("2016-10-05 08:00:00"), modified_ts=at("2016-10-04 09:30:00"), resale_code="RL", partner_code=5, interface_partner_id=0),
    booking(4, "2016-09-30 23:59:59", resale_code="RV", rate_date_rule="E"),
    booking(-5, "2016-10-01 12:00:00", resale_code="CN"),
]


def line(number, code, billable="S", reversal="N", **values):
    return dict(operative_incoming=1, booking_id=number, record_type=code, billable=billable, reversal=reversal, units=1, pax=1, price=D("1.255")) | values


LINES = [
    line(1, "H"),
    line(1, "H"),  # twice the same: both are lines
    line(1, "H", billable="N"),
    line(1, None),
    line(1, "CH", reversal="S"),
    line(2, "H", billable="N"),
    line(2, "CH"),
    line(2, None),
    line(2, "OV", reversal=None),
    line(3, "R", billable=None),
    line(99, "H"),  # of no booking
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")

    def store(name, schema, rows):
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{base}/{name}.parquet")

    store("bookings", BOOKINGS, BOOKED)
    store("revenue_lines", REVENUE_LINES, LINES)
    store("cost_lines", COST_LINES, [x | {"currency": c} for x, c in zip(LINES, ["EUR", "JPY", "ZZZ", None] + ["EUR"] * 7)])
    store("fx_rates", FX_RATES, [dict(rate_type="M", rate_date=dt.date(2016, 10, 1), currency=c, rate=D(1)) for c in ("EUR", "JPY")])
    stay = dict(operative_incoming=1, booking_id=1, hotel_id=3, destination_code="PMI")
    store("hotel_stays", HOTEL_STAYS, [stay, stay | {"cancelled_ts": at("2016-10-03")}, stay | {"hotel_id": 4}])
    store("offices", DIMENSIONS["offices"], [dict(office_id=1, company="C1", office_code="O1", description="Palma")])
    return str(base)


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.mark.parametrize("job, arguments, expected", [
    (jobs.bookings_created_on, ["2016-10-01"], [-5, 1, 2]),
    (jobs.bookings_created_on, ["02/10/2016"], [3]),
    (jobs.bookings_created_since, [], [1, 2, 3]),
    (jobs.bookings_changed_between, ["2016-10-01", "2017-06-30"], [1, 3]),
    (jobs.warehouse_query_scan, [], [1, 1, 2, 3, 4]),
])
def test_selected_bookings(spark, folder, job, arguments, expected):
    assert sorted(r.booking_id for r in job(spark, folder, *arguments).collect()) == expected


@pytest.mark.parametrize("job, arguments, expected", [
    (jobs.cost_lines_by_record_type, [], [(2, "OV"), (3, "R")]),
    (jobs.cost_lines_by_record_type, [["H", "OV", "R"], False], [(1, "CH"), (2, "CH")]),
    (jobs.countable_sale_lines, [], [(1, "H"), (1, "H"), (1, None), (2, "H")]),
    (jobs.countable_cost_lines, [], [(1, "H"), (1, "H"), (1, None), (2, "CH"), (2, "H"), (2, None)]),
    (jobs.billable_cost_lines, [], [(1, "H"), (1, "H"), (1, None), (2, "CH"), (2, None), (99, "H")]),
    (jobs.day_scoped_cost_lines, ["2016-10-02"], [(3, "R")]),
])
def test_selected_lines(spark, folder, job, arguments, expected):
    assert found(job(spark, folder, *arguments), "booking_id", "record_type") == sorted(expected, key=str)


def test_descriptions(spark, folder):
    def column(job, name):
        return {r.booking_id: r[name] for r in job(spark, folder).collect()}

    day = dt.date
    assert column(jobs.booking_rate_dates, "rate_date") == {1: day(2016, 12, 30), 2: day(2016, 10, 1), 3: day(2016, 10, 2), 4: None, -5: day(2016, 10, 1)}
    assert column(jobs.booking_source_market, "source_market") == {1: "FR", 2: "ES", 3: None, 4: None, -5: None}
    assert column(jobs.booking_resale_status, "resale_status") == {1: "Reventa", 2: "Reventa", 3: "Cancelada", 4: None, -5: "Liberada"}
    assert column(jobs.booking_offices, "operative_office_desc") == {k: "Palma" for k in (1, 2, 3, 4, -5)}

    dates = {r.booking_id: r for r in jobs.booking_status_dates(spark, folder).collect()}
    assert (dates[3].status_date, dates[3].modification_ts, dates[3].cancellation_date) == (day(2016, 10, 5), "2016-10-04 09:30:00", "2016-10-05")
    assert (dates[4].status_date, dates[4].modification_date, dates[4].cancellation_ts) == (day(2016, 9, 30), "", "")

    told = {r.booking_id: r for r in jobs.booking_descriptive_columns(spark, folder).collect()}
    assert (told[1].holder, told[1].partner_code, told[1].cancelled_booking, told[1].partner_booking, told[1].accomodation_model) == ("Ana Bo", 0, "N", "N", "Merchant")
    assert (told[2].holder, told[2].accomodation_model) == (None, "Pago en hotel")
    assert (told[3].partner_code, told[3].cancelled_booking, told[3].partner_booking) == (5, "S", "S")


def test_rounding_and_hotels(spark, folder):
    rounded = found(jobs.cost_line_currency_rounding(spark, folder).where("booking_id = 1"), "currency", "price_rounded")
    assert rounded == sorted([("EUR", D("1.26")), ("JPY", D(1)), ("ZZZ", D("1.255")), (None, D("1.255")), ("EUR", D("1.26"))], key=str)
    assert found(jobs.hotel_cancellation_rates(spark, folder), "hotel_id", "stays", "cancelled", "cancel_share") == [(3, 2, 1, 0.5), (4, 1, 0, 0.0)]


def test_days_as_text():
    assert {parse_day(x) for x in ("2016-10-31", "31/10/2016", dt.date(2016, 10, 31), at("2016-10-31 12:00:00"))} == {dt.date(2016, 10, 31)}


def test_a_table_that_has_grown_is_counted_anew(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(3).write.parquet(path)
    assert row_count_at_most(spark.read.parquet(path), 3)
    spark.range(1).write.mode("append").parquet(path)
    assert not row_count_at_most(spark.read.parquet(path), 3)

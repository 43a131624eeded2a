"""Joins that need neither a broadcast nor a shuffle of the facts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bookfin.operators import picks
from bookfin.operators.asof import with_latest
from bookfin.sources.files import Tables

from reference_sql import normalized


def rows_of(df):
    return normalized(map(tuple, df.collect()))


def test_contracts_join_without_a_broadcast(spark, small_dir):
    tables = Tables(spark, small_dir)
    broadcast = picks.contract_matches(tables.other_services, tables.service_contracts)
    spans = picks.contract_matches(tables.other_services, tables.service_contracts, broadcast_rows=0)
    assert rows_of(spans) == rows_of(broadcast) != []


def test_a_contract_with_most_services(spark):
    r = random.Random(6)
    day = lambda: dt.date(2017, 1, 1) + dt.timedelta(r.randrange(400))
    contracts = [(1, "big", "T", f"D{k}", "name", *sorted((day(), day()))) for k in range(20)]
    contracts += [(1, "big", "T", "forever", "name", dt.date(1, 1, 1), dt.date(9999, 12, 31)), (1, "big", "T", "open", "name", day(), None), (2, "small", "T", "X", "name", dt.date(2017, 2, 1), dt.date(2017, 2, 1))]
    services = [(1, k, "big", "T", day()) for k in range(6000)] + [(2, 1, "small", "T", dt.date(2017, 2, 1)), (2, 2, "small", "T", dt.date(2017, 2, 2)), (1, 1, "big", "T", None)]
    c = spark.createDataFrame(contracts, "office_id int, contract string, service_type string, destination_code string, destination_name string, valid_from date, valid_to date")
    s = spark.createDataFrame(services, "operative_incoming int, booking_id long, contract string, service_type string, start_date date")
    found = picks.contract_matches(s, c, broadcast_rows=0)
    expected = sorted((b, x[3]) for o, b, name, _, d in services for x in contracts if d and x[:2] == (o, name) and x[6] and x[5] <= d <= x[6])
    assert sorted((r.booking_id, r.destination_code) for r in found.collect()) == expected
    assert picks.contract_matches(s.limit(0), c, broadcast_rows=0).count() == 0


def test_latest_day_before_each_row(spark):
    day = lambda k: dt.date(2017, 1, 1) + dt.timedelta(k)
    r = random.Random(7)
    known = [day(k) for k in (3, 3, 40, 41, 300)]
    rows = [(k, day(r.randrange(-20, 700)) if k % 9 else None) for k in range(500)]
    found = with_latest(spark.createDataFrame(rows, "id long, at date"), spark.createDataFrame([(d,) for d in [*known, None]], "d date"), "d", F.col("at"), "latest", span_days=10, tasks=3)
    assert {tuple(x) for x in found.collect()} == {(k, at, max((d for d in known if at and d <= at), default=None)) for k, at in rows}


@pytest.fixture
def without_replanning(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")

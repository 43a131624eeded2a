"""Inputs by name, service tables with different columns, single-row lookups and the saved header."""

import datetime as dt

import pytest
from bookfin.operators.lookups import with_single
from bookfin.operators.services import union_services
from bookfin.schemas import TABLES
from bookfin.sources.views import sql_over


def test_sql_over_inputs_of_any_name(spark):
    odd = "it's \"a\" `table`; --"
    inputs = {odd: spark.range(3), "x.y": spark.range(4), "plain": spark.range(5)}
    statement = "SELECT count(*) AS n, :v AS v FROM IDENTIFIER(:t) CROSS JOIN plain p WHERE p.id < :k"
    for name, rows in ((odd, 3), ("x.y", 4), ("plain", 5)):
        found = sql_over(spark, inputs, statement, {"t": name}, {"v": "'; DROP --", "k": 2})
        assert [tuple(r) for r in found.collect()] == [(2 * rows, "'; DROP --")]
    assert not [t for t in spark.catalog.listTables() if t.name in inputs]


def test_sql_over_leaves_the_sessions_views_alone(spark):
    spark.range(1).createOrReplaceTempView("mine")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        sql_over(spark, {"other": spark.range(2), "mine": spark.range(2)}, "SELECT * FROM mine")
    assert spark.table("mine").count() == 1 and not spark.catalog.tableExists("other")
    spark.catalog.dropTempView("mine")
    with pytest.raises(ValueError, match="nothing"):
        sql_over(spark, {"a": spark.range(1)}, "SELECT 1", {"t": "nothing"})


def test_services_with_different_columns(spark):
    hotel = spark.createDataFrame([(5.0, 1, 12, "x"), (5.0, 1, 12, "x")], "sale double, booking_id long, operative_incoming int, remark string")
    extra = spark.createDataFrame([(12, 2, 7, None)], "operative_incoming int, booking_id long, extra_no int, sale double")
    found = union_services({"hotel": hotel, "extra": extra, "transfer": hotel.limit(0)})
    assert found.schema.fieldNames() == TABLES["service_margins"].fieldNames()
    assert sorted((r.service, r.booking_id, r.extra_no, r.sale and float(r.sale), r.tax_code) for r in found.collect()) == [("extra", 2, 7, None, None), ("hotel", 1, None, 5.0, None), ("hotel", 1, None, 5.0, None)]
    with pytest.raises(ValueError, match="no service table"):
        union_services({})


def test_a_second_row_stops_a_lookup(spark):
    rows = spark.createDataFrame([(12, 1), (12, 2), (12, 2)], "operative_incoming int, booking_id long")
    codes = [(12, 2, "RR"), (12, 3, "C"), (12, 3, "C")]
    schema = "operative_incoming int, booking_id long, code string"
    keys = ["operative_incoming", "booking_id"]
    found = with_single(rows, spark.createDataFrame(codes, schema), keys, "code")
    assert sorted(tuple(r) for r in found.collect() if r.code) == [(12, 2, "RR")] * 2 and found.count() == 3
    with pytest.raises(Exception, match="more than one code for 12-2"):
        with_single(rows, spark.createDataFrame([*codes, (12, 2, None)], schema), keys, "code").collect()

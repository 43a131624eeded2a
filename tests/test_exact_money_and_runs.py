"""Large and odd amounts, and runs that replace what they wrote before."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bookfin.functions.money import currency_decimals, round_to, truncated_ratio
from bookfin.operators.extras import without_nonprofit_extras, without_nonprofit_extras_strict
from bookfin.runtime import if_there


@pytest.mark.parametrize("amount", ["50000000000000", "-50000000000000.999999", "7000000000000000000", "1234.567891", "-0.000001", "0"])
@pytest.mark.parametrize("rates", [("1", "1"), ("1.1234567891", "0.8765432109"), ("0.0071", "1")])
def test_conversion_is_exact(spark, amount, rates):
    row = spark.createDataFrame([(Decimal(amount), Decimal(rates[0]), Decimal(rates[1]))], "a decimal(38,6), f decimal(18,10), t decimal(18,10)")
    a, f, t = (int(Decimal(x).scaleb(p)) for x, p in ((amount, 6), (rates[0], 10), (rates[1], 10)))
    units = abs(a) * f // (t * 10)  # hundred-thousandths, cut toward zero
    expected = Decimal(units if a >= 0 else -units).scaleb(-5)
    assert row.select(truncated_ratio(F.col("a"), F.col("f"), F.col("t"))).first()[0] == expected


def test_missing_rates_give_null(spark):
    rows = spark.createDataFrame([(Decimal(5), None, Decimal(1)), (Decimal(5), Decimal(1), Decimal(0))], "a decimal(38,6), f decimal(18,10), t decimal(18,10)")
    assert [r[0] for r in rows.select(truncated_ratio(F.col("a"), F.col("f"), F.col("t"))).collect()] == [None, None]


def test_unknown_currencies_keep_all_decimals(spark):
    rows = spark.createDataFrame([("ZZZ", False), ("eur", False), ("JPY", True), ("EUR", True)], "c string, known boolean")
    places = F.when(F.col("known"), currency_decimals(F.col("c")))
    found = rows.select("c", round_to(F.lit("3.256422").cast("decimal(38,6)"), places).alias("v")).collect()
    assert {r.c: str(r.v) for r in found} == {"ZZZ": "3.256422", "eur": "3.256422", "JPY": "3.000000", "EUR": "3.260000"}


def test_only_extras_can_be_excluded(spark):
    rows = spark.createDataFrame([(1, 1, "extra", 5), (1, 1, "hotel", 5), (1, 1, None, 5), (1, 1, "extra", None), (2, 1, "extra", None)], "operative_incoming int, booking_id long, service string, extra_no int")
    pairs = spark.createDataFrame([(1, 1, 5)], "operative_incoming int, booking_id long, extra_no int")
    left = lambda df: sorted((r.operative_incoming, str(r.service), r.extra_no or 0) for r in df.collect())
    assert left(without_nonprofit_extras(rows, pairs)) == [(1, "None", 5), (1, "extra", 0), (1, "hotel", 5), (2, "extra", 0)]
    assert left(without_nonprofit_extras_strict(rows, pairs)) == [(1, "None", 5), (1, "hotel", 5), (2, "extra", 0)]


def test_only_missing_paths_count_as_nothing(spark, tmp_path):
    assert if_there(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    with pytest.raises(Exception, match="nowhere"):
        if_there(lambda: spark.range(1).select("nowhere"))

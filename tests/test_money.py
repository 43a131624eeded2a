"""Column-level money arithmetic: line amounts, included tax, conversion, rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from bookfin.functions.money import (
    currency_decimals,
    included_tax,
    included_tax_exact,
    line_amount,
    round_currency,
    round_to,
    truncated_ratio,
    truncated_ratios,
)


def _amounts(spark, rows):
    schema = "start timestamp, end timestamp, units int, pax int, unit_type string, basis string, price decimal(18,6), days int"
    df = spark.createDataFrame(rows, schema)
    e = line_amount(F.col("price"), F.col("start"), F.col("end"), F.col("units"), F.col("pax"), F.col("unit_type"), F.col("basis"), F.col("days"))
    return [r[0] for r in df.select(e).collect()]


def test_line_amount_vectors(spark):
    t = dt.datetime(2017, 3, 1, 10, 30)
    t5 = t + dt.timedelta(days=5)
    rows = [
        (None, None, 0, 0, None, None, Decimal(0), 0),
        (t, t5, 2, 0, None, None, Decimal(100), 10),
        (t, t5, 2, 3, None, "P", Decimal(100), 10),
        (t, t5, 2, 3, "N", "P", Decimal(100), 0),
        (t, t5, 2, 3, "S", "P", Decimal(100), 0),
    ]
    assert _amounts(spark, rows) == [Decimal(0), Decimal(2000), Decimal(3000), Decimal(1500), Decimal(1800)]


def test_line_amount_edges(spark):
    t = dt.datetime(2017, 3, 1)
    rows = [
        (t, t - dt.timedelta(days=2), 1, 1, "N", None, Decimal("10"), None),  # negative span is kept
        (t, None, 1, 1, "N", None, None, None),  # no end date: 0 even without a price
        (t, t, None, 1, "X", None, Decimal("10"), None),  # no quantity: NULL
        (t, t, 1, 1, "X", None, None, None),  # no price: NULL
        (t, t, 3, 1, "n", None, Decimal("-2.5"), None),  # codes are case-sensitive: once
    ]
    assert _amounts(spark, rows) == [Decimal(-20), Decimal(0), None, None, Decimal("-7.5")]


def test_included_tax_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("125"), Decimal("25")), (Decimal("-125"), Decimal("25")), (Decimal("10"), Decimal("21")), (None, Decimal("21"))],
        "g decimal(18,6), p decimal(7,4)",
    )
    out = [r[0] for r in df.select(included_tax(F.col("g"), F.col("p"))).collect()]
    assert out == [Decimal("25"), Decimal("-25"), Decimal("1.735537"), None]


def test_fee_tax_rounds_once_from_exact_value(spark):
    # 10 at 21% for 10 units: rounded unit tax 1.74 gives 17.40 as a fee, while
    # the 6-place tax gives 17.35537 as a cost tax.
    df = spark.createDataFrame([(Decimal("10"), Decimal("21"))], "g decimal(18,6), p decimal(7,4)")
    exact = included_tax_exact(F.col("g"), F.col("p"))
    fee = df.select((F.round(exact, 2) * 10).alias("x")).first()["x"]
    cost = df.select((included_tax(F.col("g"), F.col("p")) * 10).alias("x")).first()["x"]
    assert fee == Decimal("17.40")
    assert cost == Decimal("17.355370")


def test_truncated_ratio_cuts_toward_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2"), Decimal("1"), Decimal("1.2")), (Decimal("-2"), Decimal("1"), Decimal("1.2")), (Decimal("5"), Decimal("1"), Decimal("0")), (None, Decimal("1"), Decimal("1"))],
        "a decimal(18,6), f decimal(18,10), t decimal(18,10)",
    )
    out = [r[0] for r in df.select(truncated_ratio(F.col("a"), F.col("f"), F.col("t"))).collect()]
    assert out == [Decimal("1.66666"), Decimal("-1.66666"), None, None]


def test_many_ratios_are_cut_like_exact_quotients(spark):
    amounts = ["0", "0.000001", "1.2", "-1.2", "2", "99.99999", "-285.46", "1234.567891", "999999.999999", "123456789.123456", "-50000000000000.999999"]
    rates = [("1", "1"), ("1", "1.2"), ("1.2", "1"), ("3", "7"), ("12.2992824551", "0.3131608418"), ("0.0071", "1"), ("0.1", "0.3"), ("0.3", "0.1")]
    rows = [(Decimal(a), Decimal(f), Decimal(t)) for a in amounts for f, t in rates]
    df = spark.createDataFrame([*rows, (Decimal(1), Decimal(1), Decimal(0)), (None, Decimal(1), Decimal(1))], "a decimal(38,6), f decimal(18,10), t decimal(18,10)")
    a, f, t = (F.col(c) for c in "aft")
    found = df.select("a", "f", "t", truncated_ratios((a, f, t), (-a, f, t)).alias("r")).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        if r.a is None or r.t == 0:
            assert r.r == [None, None]
            continue
        amount, of, to = int(r.a.scaleb(6)), int(r.f.scaleb(10)), int(r.t.scaleb(10))
        units = abs(amount) * of // (to * 10)
        exact = Decimal(units if amount >= 0 else -units).scaleb(-5)
        assert r.r == [exact, -exact], r


def test_currency_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("2.5"), "JPY"), (Decimal("-2.5"), "JPY"), (Decimal("1.0005"), "KWD"), (Decimal("1.005"), "EUR"), (Decimal("1.005"), "eur")],
        "x decimal(18,6), c string",
    )
    out = [r[0] for r in df.select(round_currency(F.col("x"), F.col("c"))).collect()]
    assert out == [Decimal(3), Decimal(-3), Decimal("1.001"), Decimal("1.01"), Decimal("1.01")]
    unrounded = df.select(round_to(F.col("x"), F.lit(None).cast("int"))).first()[0]
    assert unrounded == Decimal("2.5")
    assert df.select(currency_decimals(F.lit("BHD"))).first()[0] == 3

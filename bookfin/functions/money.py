"""Money arithmetic as native decimal column expressions.

All amounts stay decimals. Casts are chosen so that every product fits in 38
digits without Spark trimming its scale, which keeps the later rounding and
truncation exact:

* extended line amounts are ``decimal(38,6)``;
* included tax is computed at 16 decimals and only then rounded;
* conversions truncate an exact integral quotient, never a rounded one.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(38, 6)
TAX6 = T.DecimalType(28, 6)
CONVERTED = T.DecimalType(24, 5)

# Decimals of the currencies whose minor unit is not the cent; every other
# currency rounds to 2 places.
CURRENCY_DECIMALS = {"JPY": 0, "KWD": 3, "BHD": 3}
DEFAULT_DECIMALS = 2
CURRENCY_PLACES = sorted({*CURRENCY_DECIMALS.values(), DEFAULT_DECIMALS})


def dec(value) -> Column:
    """A decimal literal with exactly the digits written."""
    d = Decimal(str(value))
    digits = max(len(d.as_tuple().digits), 1)
    scale = max(-d.as_tuple().exponent, 0)
    return F.lit(d).cast(T.DecimalType(max(digits, scale + 1), scale))


def zero() -> Column:
    return F.lit(0).cast(TOTAL)


def line_days(start: Column, end: Column, unit_type: Column, days: Column | None = None) -> Column:
    """Days a priced line is charged for.

    ``N`` (per night) charges the span between the dates, ``S`` (per day) the
    span plus the last day, anything else once. A non-zero ``days`` given with
    the line takes precedence. Spans are not clamped.
    """
    span = F.datediff(end, start)
    counted = (
        F.when(unit_type == "N", span).when(unit_type == "S", span + 1).otherwise(F.lit(1))
    )
    if days is not None:
        counted = F.when(days.isNotNull() & (days != 0), days).otherwise(counted)
    return counted


def line_quantity(units: Column, pax: Column, basis: Column) -> Column:
    """Passengers for per-person lines (basis ``P``), units otherwise."""
    return F.when(basis == "P", pax).otherwise(units)


def line_amount(
    price: Column,
    start: Column,
    end: Column,
    units: Column,
    pax: Column,
    unit_type: Column,
    basis: Column,
    days: Column | None = None,
) -> Column:
    """Extended amount ``price x days x quantity`` of a priced line.

    A missing start or end date gives 0. A missing price or quantity gives
    NULL, which sums skip.
    """
    factor = (
        line_days(start, end, unit_type, days).cast("bigint")
        * line_quantity(units, pax, basis).cast("bigint")
    ).cast(T.DecimalType(20, 0))
    amount = (price.cast(T.DecimalType(18, 6)) * factor).cast(TOTAL)
    return F.when(start.isNull() | end.isNull(), zero()).otherwise(amount)


def priced(price: Column) -> Column:
    """``line_amount`` of ``price`` with the priced-line columns of the row."""
    return line_amount(
        price,
        F.col("start_date"),
        F.col("end_date"),
        F.col("units"),
        F.col("pax"),
        F.col("unit_type"),
        F.col("basis"),
    )


def included_tax_exact(gross: Column, pct: Column) -> Column:
    """Tax included in ``gross`` at ``pct`` percent: ``gross x pct / (100 + pct)``.

    Returned at 16 decimals (``decimal(38,16)``). For any 6-decimal gross and
    4-decimal percentage the exact quotient lies further than 1e-14 from a
    rounding midpoint at 6 or fewer places, so rounding this value gives the
    same result as rounding the exact fraction.
    """
    numerator = gross.cast(T.DecimalType(20, 6)) * pct.cast(T.DecimalType(7, 4))
    denominator = (pct.cast(T.DecimalType(7, 4)) + F.lit(100)).cast(T.DecimalType(8, 4))
    return numerator / denominator


def included_tax(gross: Column, pct: Column) -> Column:
    """Included tax rounded half away from zero to 6 places."""
    return F.round(included_tax_exact(gross, pct), 6).cast(TAX6)


def currency_decimals(currency: Column) -> Column:
    """Decimals of a currency code (exact, case-sensitive); 2 when not listed."""
    expr = None
    for code, places in CURRENCY_DECIMALS.items():
        cond = currency == code
        expr = F.when(cond, F.lit(places)) if expr is None else expr.when(cond, F.lit(places))
    return expr.otherwise(F.lit(DEFAULT_DECIMALS))


def round_to(amount: Column, places: Column, among: Iterable[int] = range(7)) -> Column:
    """Round half away from zero to a per-row number of places.

    ``round`` needs a constant scale, so the row's scale selects one branch.
    ``among`` are the scales that occur: with ``CURRENCY_PLACES`` the decimals of currencies.
    Fewer branches keep the code of many amounts short enough for Java to compile.
    NULL places, and those not in ``among``, leave the amount unrounded.
    """
    # Every branch has the result's type; a common type of theirs could have fewer decimals.
    expr = F.when(places.isNull(), amount.cast(TOTAL))
    for n in among:
        expr = expr.when(places == n, F.round(amount, n).cast(TOTAL))
    return expr.otherwise(amount.cast(TOTAL))


def round_currency(amount: Column, currency: Column) -> Column:
    """Round to the currency's decimals (2 for codes not listed)."""
    expr = F
    for code, places in CURRENCY_DECIMALS.items():
        expr = expr.when(currency == code, F.round(amount, places).cast(TOTAL))
    return expr.otherwise(F.round(amount, DEFAULT_DECIMALS).cast(TOTAL))


def truncated_ratio(amount: Column, rate_from: Column, rate_to: Column) -> Column:
    """``amount x rate_from / rate_to`` cut toward zero at 5 decimals.

    This is a long division in two steps, for the millions of the amount and for
    the rest, since an integral quotient holds 18 digits. Both are exact, so no
    rounding can push a value across a 5th-decimal boundary. Amounts under a
    million have no first step. NULL inputs and a zero target rate give NULL.
    Results from 1e19 on overflow as ``CONVERTED``.
    """
    million = F.lit(1_000_000).cast(T.DecimalType(7, 0))
    a = amount.cast(TOTAL)
    f = rate_from.cast(T.DecimalType(18, 10))
    t = F.nullif(rate_to.cast(T.DecimalType(18, 10)), F.lit(0).cast(T.DecimalType(18, 10))) * dec("0.00001")
    millions = F.call_function("div", a, million).cast(T.DecimalType(19, 0))
    rest = (a - millions * million).cast(T.DecimalType(12, 6))
    high = F.call_function("div", millions * f, t).cast(T.DecimalType(19, 0))
    left = (millions * f % t).cast(T.DecimalType(25, 15))
    low = F.call_function("div", left * million + rest * f, t).cast(T.DecimalType(19, 0))
    short = F.call_function("div", a.cast(T.DecimalType(12, 6)) * f, t).cast(T.DecimalType(19, 0))
    units = F.when(F.abs(a) < million, short).otherwise(high * million + low)
    return (units * dec("0.00001")).cast(CONVERTED)


def truncated_ratios(*ratios: tuple[Column, Column, Column]) -> Column:
    """An array with the ``truncated_ratio`` of each ``(amount, rate_from, rate_to)``.

    One function converts all of them, so a row with many amounts needs no long expression.
    Floating point finds nearly every result: its relative error is under 1e-15, so up to 1e11
    units of the 5th decimal a quotient further than 0.001 from a whole number is cut
    to the right one. All others are divided exactly.
    """

    def convert(r: Column) -> Column:
        to = F.nullif(r["to"].cast("double"), F.lit(0.0))
        near = r["amount"].cast("double") * r["from"].cast("double") / to * F.lit(100_000.0)
        sure = (F.abs(near) < 1e11) & (F.abs(near - F.rint(near)) > 0.001)
        units = near.cast("bigint").cast(T.DecimalType(19, 0))
        exact = truncated_ratio(r["amount"], r["from"], r["to"])
        found = F.when(sure, (units * dec("0.00001")).cast(CONVERTED)).otherwise(exact)
        return F.when(r["amount"].isNotNull(), found)

    rate = T.DecimalType(18, 10)
    given = [
        F.struct(a.cast(TOTAL).alias("amount"), f.cast(rate).alias("from"), t.cast(rate).alias("to")) for a, f, t in ratios
    ]
    return F.transform(F.array(*given), convert)


def round_half_up(amount: Column, places: int) -> Column:
    """Round half away from zero to a fixed number of places."""
    return F.round(amount, places).cast(TOTAL)


def scale_by_rate(total: Column, unit_rate: Column) -> Column:
    """Exact product of a booking total and a 5-decimal unit rate."""
    return total.cast(T.DecimalType(22, 6)) * unit_rate.cast(T.DecimalType(15, 5))

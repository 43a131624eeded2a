"""Tax-rate lookups and the transfer-pricing tax of service margins.

A tax key is five columns; a line finds its percentage only when all five are
equal and non-NULL (plain equality, so a NULL part never matches). Repeated
rate rows collapse first, so a lookup never multiplies a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfin import sqltext
from bookfin.functions.money import TAX6, included_tax
from bookfin.operators.keyed import bounded_broadcast
from bookfin.schemas import TAX_KEY


def unique_rates(tax_rates: DataFrame) -> DataFrame:
    """One percentage per tax key (repeated rows collapse), broadcast when small."""
    rates = tax_rates.select(*TAX_KEY, "pct").dropDuplicates(TAX_KEY)
    return bounded_broadcast(rates)


def with_pct(lines: DataFrame, rates: DataFrame, how: str = "left", name: str = "pct") -> DataFrame:
    """Add the percentage of the line's tax key.

    ``how="left"`` keeps lines without a rate (percentage NULL);
    ``how="inner"`` drops them.
    """
    r = rates.select(*[F.col(c).alias(f"_r_{c}") for c in TAX_KEY], F.col("pct").alias(name))
    cond = None
    for c in TAX_KEY:
        eq = F.col(c) == F.col(f"_r_{c}")
        cond = eq if cond is None else cond & eq
    return lines.join(r, cond, how).drop(*[f"_r_{c}" for c in TAX_KEY])


def margin_line_tax_rates(margins: DataFrame, rates: DataFrame) -> DataFrame:
    """Rated margin rows with their sale-role and purchase-role percentages.

    Both roles look up the row's own tax key, so both percentages are equal;
    rows without a rate drop out.
    """
    return (
        with_pct(margins, rates, "inner", "sale_pct")
        .withColumn("purchase_pct", F.col("sale_pct"))
        .select(*margins.columns, "sale_pct", "purchase_pct")
    )


def sales_margin_tax(
    sale_regime: Column, sale: Column, channel_margin: Column, sale_pct: Column, purchase_pct: Column
) -> Column:
    """Sales transfer-pricing tax of one margin row; NULL results count as 0.

    Margin scheme (``E``): tax included in the channel margin. Any other regime:
    tax included in the sale minus tax included in the sale net of the margin.
    """
    toms = included_tax(channel_margin, sale_pct)
    general = included_tax(sale, sale_pct) - included_tax(sale - channel_margin, purchase_pct)
    value = F.when(sale_regime == "E", toms).otherwise(general)
    return F.coalesce(value, F.lit(0)).cast(TAX6)


def cost_margin_tax(
    cost_regime: Column, cost: Column, cost_margin: Column, sale_pct: Column, purchase_pct: Column
) -> Column:
    """Cost transfer-pricing tax of one margin row; NULL results count as 0.

    Margin scheme (``E``): tax included in the cost margin. Any other regime:
    tax included in cost plus margin minus tax included in the cost.
    """
    toms = included_tax(cost_margin, sale_pct)
    general = included_tax(cost + cost_margin, sale_pct) - included_tax(cost, purchase_pct)
    value = F.when(cost_regime == "E", toms).otherwise(general)
    return F.coalesce(value, F.lit(0)).cast(TAX6)


def with_margin_taxes(rated: DataFrame) -> DataFrame:
    """Add ``sales_margin_tax``, ``cost_margin_tax`` and ``total_margin_tax``."""
    s = sales_margin_tax(
        F.col("sale_regime"), F.col("sale"), F.col("channel_margin"), F.col("sale_pct"), F.col("purchase_pct")
    )
    c = cost_margin_tax(
        F.col("cost_regime"), F.col("cost"), F.col("cost_margin"), F.col("sale_pct"), F.col("purchase_pct")
    )
    return (
        rated.withColumn("sales_margin_tax", s)
        .withColumn("cost_margin_tax", c)
        .withColumn("total_margin_tax", (F.col("sales_margin_tax") + F.col("cost_margin_tax")).cast(TAX6))
    )


# Reference SQL (plain SQL over the raw tables; repeated rate rows collapse).
_RATES = "(SELECT DISTINCT tax_type, tax_code, tax_class, tax_scheme, tax_company, pct FROM tax_rates)"
_RATE_JOIN = """r.tax_type = m.tax_type AND r.tax_code = m.tax_code AND r.tax_class = m.tax_class
 AND r.tax_scheme = m.tax_scheme AND r.tax_company = m.tax_company"""

LINE_INCLUDED_TAX_SQL = """
SELECT m.operative_incoming, m.booking_id, m.record_type, m.price, r.pct,
       CAST(""" + sqltext.included_tax6("m.price", "r.pct") + """ AS DECIMAL(18,6)) AS unit_tax
FROM revenue_lines m LEFT JOIN """ + _RATES + """ r ON """ + _RATE_JOIN + """
"""

MARGIN_LINE_TAX_RATES_SQL = """
SELECT m.*, r.pct AS sale_pct, r.pct AS purchase_pct
FROM service_margins m JOIN """ + _RATES + """ r ON """ + _RATE_JOIN + """
"""

_SALES_TAX = """coalesce(CASE WHEN m.sale_regime = 'E' THEN """ + sqltext.included_tax6("m.channel_margin", "r.pct") + """
  ELSE """ + sqltext.included_tax6("m.sale", "r.pct") + " - " + sqltext.included_tax6("m.sale - m.channel_margin", "r.pct") + """ END, 0)"""
_COST_TAX = """coalesce(CASE WHEN m.cost_regime = 'E' THEN """ + sqltext.included_tax6("m.cost_margin", "r.pct") + """
  ELSE """ + sqltext.included_tax6("m.cost + m.cost_margin", "r.pct") + " - " + sqltext.included_tax6("m.cost", "r.pct") + """ END, 0)"""

SALES_MARGIN_TAX_LINES_SQL = """
SELECT m.operative_incoming, m.booking_id, m.service, m.extra_no, r.pct,
       CAST(""" + _SALES_TAX + """ AS DECIMAL(28,6)) AS sales_margin_tax
FROM service_margins m JOIN """ + _RATES + """ r ON """ + _RATE_JOIN + """
"""

COST_MARGIN_TAX_LINES_SQL = """
SELECT m.operative_incoming, m.booking_id, m.service, m.extra_no, r.pct,
       CAST(""" + _COST_TAX + """ AS DECIMAL(28,6)) AS cost_margin_tax
FROM service_margins m JOIN """ + _RATES + """ r ON """ + _RATE_JOIN + """
"""

TOTAL_MARGIN_TAX_LINES_SQL = """
SELECT m.operative_incoming, m.booking_id, m.service, m.extra_no, r.pct,
       CAST(""" + _SALES_TAX + " + " + _COST_TAX + """ AS DECIMAL(28,6)) AS total_margin_tax
FROM service_margins m JOIN """ + _RATES + """ r ON """ + _RATE_JOIN + """
"""

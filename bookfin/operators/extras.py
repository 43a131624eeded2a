"""Extras sold under campaigns flagged as not profitable, and their exclusion.

Margin rows of such extras carry no transfer-pricing tax. Two exclusion
semantics exist: an existence test on ``(K, extra_no)`` (a NULL ordinal
matches nothing) and the stricter ``NOT IN`` reading, where an unknown
ordinal on either side also excludes. Both are written as equi-joins on
distinct keys, so no row multiplies and no nested-loop join appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfin import KEY


def nonprofit_extras(extra_vouchers: DataFrame) -> DataFrame:
    """Distinct ``(K, extra_no)`` whose voucher's campaign is flagged ``N``.

    The campaign must belong to the same sales channel as the extra.
    """
    return (
        extra_vouchers.filter(
            (F.col("profitable") == "N") & (F.col("interface") == F.col("campaign_interface"))
        )
        .select(*KEY, "extra_no")
        .distinct()
    )


def _is_extra():
    return F.col("service") == "extra"


def _apart(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``extra`` rows and all others; only the former need a join."""
    is_extra = F.coalesce(_is_extra(), F.lit(False))
    return rows.filter(is_extra), rows.filter(~is_extra)


def without_nonprofit_extras(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop ``extra`` rows whose ``(K, extra_no)`` equals a nonprofit pair."""
    extras, others = _apart(rows)
    kept = extras.join(pairs.filter(F.col("extra_no").isNotNull()), KEY + ["extra_no"], "left_anti")
    return kept.select(*rows.columns).union(others)


def without_nonprofit_extras_strict(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop ``extra`` rows that ``NOT IN`` would drop.

    A row goes when some nonprofit pair has the same K and either an equal
    ordinal or a NULL ordinal on either side.
    """
    cols = rows.columns
    exact = pairs.filter(F.col("extra_no").isNotNull()).withColumn("_eq", F.lit(True))
    null_pair_keys = pairs.filter(F.col("extra_no").isNull()).select(*KEY).distinct().withColumn("_nullpair", F.lit(True))
    any_pair_keys = pairs.select(*KEY).distinct().withColumn("_anypair", F.lit(True))
    extras, others = _apart(rows)
    joined = (
        extras.join(exact, KEY + ["extra_no"], "left")
        .join(null_pair_keys, KEY, "left")
        .join(any_pair_keys, KEY, "left")
    )
    dropped = (
        F.col("_eq").isNotNull()
        | F.col("_nullpair").isNotNull()
        | (F.col("extra_no").isNull() & F.col("_anypair").isNotNull())
    )
    return joined.filter(~dropped).select(*cols).union(others)


# Reference SQL (plain SQL over the raw tables).
NONPROFIT_EXTRAS_SQL = """
SELECT DISTINCT operative_incoming, booking_id, extra_no FROM extra_vouchers
WHERE profitable = 'N' AND interface = campaign_interface
"""

MARGINS_WITHOUT_NONPROFIT_EXTRAS_SQL = """
SELECT m.* FROM service_margins m
WHERE NOT (m.service = 'extra' AND EXISTS (
  SELECT 1 FROM (""" + NONPROFIT_EXTRAS_SQL + """) p
  WHERE p.operative_incoming = m.operative_incoming AND p.booking_id = m.booking_id AND p.extra_no = m.extra_no))
"""

MARGINS_WITHOUT_NONPROFIT_EXTRAS_STRICT_SQL = """
SELECT m.* FROM service_margins m
WHERE NOT (m.service = 'extra' AND EXISTS (
  SELECT 1 FROM (""" + NONPROFIT_EXTRAS_SQL + """) p
  WHERE p.operative_incoming = m.operative_incoming AND p.booking_id = m.booking_id
    AND (p.extra_no = m.extra_no OR p.extra_no IS NULL OR m.extra_no IS NULL)))
"""

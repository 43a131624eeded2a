"""Existence versus NOT IN exclusion of nonprofit extras."""

from pyspark.sql import functions as F

from bookfin.operators.extras import without_nonprofit_extras, without_nonprofit_extras_strict


def test_null_ordinals(spark):
    pairs = spark.createDataFrame([(1, 1, 1)], "operative_incoming int, booking_id bigint, extra_no int")
    rows = spark.createDataFrame(
        [(1, 1, "extra", None), (1, 2, "extra", None), (1, 1, "extra", 1), (1, 1, "hotel", 1), (1, 1, "extra", 2)],
        "operative_incoming int, booking_id bigint, service string, extra_no int",
    )

    def keys(df):
        return sorted((r.booking_id, r.service, r.extra_no if r.extra_no is not None else -1) for r in df.collect())

    assert keys(without_nonprofit_extras(rows, pairs)) == [(1, "extra", -1), (1, "extra", 2), (1, "hotel", 1), (2, "extra", -1)]
    assert keys(without_nonprofit_extras_strict(rows, pairs)) == [(1, "extra", 2), (1, "hotel", 1), (2, "extra", -1)]
    null_pair = spark.createDataFrame([(1, 1, None)], "operative_incoming int, booking_id bigint, extra_no int")
    assert keys(without_nonprofit_extras_strict(rows, null_pair)) == [(1, "hotel", 1), (2, "extra", -1)]
    assert keys(without_nonprofit_extras(rows, null_pair)) == keys(rows)

"""What jobs keep in memory, and what they send through the driver, doesn't grow with the tables."""

import pytest

from bookfin import KEY
from bookfin.operators.fx import FxTable
from bookfin.operators.tax import unique_rates
from bookfin.operators import bookings as bk
from bookfin.plans import measures, quality, reports
from bookfin.sources.files import Tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def whole_plans(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield
    spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_validation_does_not_broadcast_bookings(spark, small_dir):
    report = plan(quality.validation_report(Tables(spark, small_dir), ["cost_lines", "hotel_stays"]))
    assert "SortMergeJoin" in report and "Broadcast" not in report


def test_lines_are_summed_once_for_all_fees(spark, small_dir, whole_plans):
    tables = Tables(spark, small_dir)
    fx = FxTable(tables.fx_rates)
    totals = measures.cost_totals(tables.cost_lines, bk.booking_context(tables.bookings), unique_rates(tables.tax_rates), fx)
    # Ten sums by record code, and six of these by booking; not four for each of eleven fees.
    assert plan(totals).count("partial_sum(") == 16


def test_measures_pass_joins_as_structs(spark):
    rows = spark.createDataFrame([(1, 1, 5), (1, 2, 6)], [*KEY, "a"])
    other = spark.createDataFrame([(1, 2, 7, 8)], [*KEY, "b", "c"])
    joined = reports.side_by_side([rows.select(*KEY), rows, other])
    assert joined.columns == [*KEY, "a", "b", "c"]
    assert sorted(map(tuple, joined.collect())) == [(1, 1, 5, None, None), (1, 2, 6, 7, 8)]
    assert "struct" in plan(joined)

"""Writing runs resume without duplicating work; streams restart without double counting."""

import os
from bookfin.sources.files import Tables
from bookfin.streaming.totals import cost_line_totals, stream_cost_line_totals


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_totals_equal_batch_and_survive_restart(spark, small_dir, tmp_path):
    work = str(tmp_path / "stream")
    first = _rows(stream_cost_line_totals(spark, small_dir, work))
    # Restarting on the same checkpoint finds nothing new and counts nothing twice.
    second = _rows(stream_cost_line_totals(spark, small_dir, work))
    batch = _rows(cost_line_totals(Tables(spark, small_dir).cost_lines))
    assert first == batch
    assert second == batch

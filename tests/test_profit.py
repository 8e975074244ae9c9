"""Shuffle volume of profit estimation. All data is synthetic."""

import datetime as dt

import pytest

from ordermesh.plans import estimates
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import shuffled_rows
from tests.support.made_up import line, order, make_minimal_store, uid


def test_joins_lines_to_orders_once(spark, folder_of, configure, watch_writes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    extra_lines = [
        line("recent", "new"),
        line("unknown", "old", profit=None),
        line("stray", "none"),
    ]
    datasets = {
        "order_headers": [order("old", dt.date(2020, 1, 1)), order("new")],
        "order_products": [line(n, "old") for n in range(200)] + extra_lines,
    }
    shuffled_counts = watch_writes(shuffled_rows)
    scored_df = estimates.learn_missing_profit(
        spark, folder_of(**make_minimal_store() | datasets)
    )
    predictions = dict(collect_sorted_rows(scored_df, "line_id", "predicted_profit"))
    assert predictions == pytest.approx({uid("recent"): 2.0, uid("unknown"): 2.0})
    assert sum(shuffled_counts) < 250

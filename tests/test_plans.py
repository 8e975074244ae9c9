"""Compare each plan with its reference SQL on sample, messy and empty input."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermesh.plans.catalog import PLANS
from tests.support.compare import assert_matches_sql

# These plans have no SQL equivalent. Each has dedicated tests and is only smoke-tested here.
PLANS_WITHOUT_SQL = {
    "approx_distinct_buyers",
    "approx_lecturer_reach",
    "approx_order_value_quantiles",
    "audit_store",
    "classmate_components",
    "classmate_distance",
    "graph_nodes_from_range",
    "graph_sample_edges",
    "graph_sample_edges_jittered",
    "ingest_resume",
    "ingest_serial_verdicts",
    "inspection_lots",
    "layout_savings_report",
    "learn_book_recommendations",
    "learn_customer_clusters",
    "learn_failing_grades",
    "learn_missing_profit",
}


def check(spark, name: str, folder: str) -> None:
    result_df = PLANS[name](spark, folder)
    if name in PLANS_WITHOUT_SQL:
        result_df.collect()
    else:
        sql_module = importlib.import_module(f"{PLANS[name].__module__}_sql")
        assert_matches_sql(result_df, folder, getattr(sql_module, name.upper()))


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected checks concurrently, since a single small job leaves most cores idle."""
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (name, data): pool.submit(check, spark, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "messy_folder", "empty_folder"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(checks, name, data):
    checks[name, data].result()

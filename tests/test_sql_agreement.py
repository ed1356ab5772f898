"""Check that every job with a reference SQL query returns the same table as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.cli import discover_jobs
from tests.support import assert_matches_sql, assert_same_table, run_sql_to_arrow

JOBS = discover_jobs()


def get_job_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(spark, sample, request):
    """Run the selected jobs concurrently, since query planning dominates the runtime on such small data."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, sample).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_matches_sql_on_sample_with_edge_cases(results, sample, name):
    assert_same_table(
        results[name].result(), run_sql_to_arrow(get_job_sql(name), sample)
    )


@pytest.mark.parametrize(
    "name",
    [
        "box_cox_lambda_search",
        "cleaning_variant_impact",
        "column_summary",
        "correlation_matrix",
        "distinct_entity_counts",
        "feature_snapshot",
        "price_density",
        "sales_variance_by_factor",
        "sorted_sales_history",
    ],
)
def test_matches_sql_on_empty_input(spark, empty, name):
    assert_matches_sql(JOBS[name](spark, empty), get_job_sql(name), empty)

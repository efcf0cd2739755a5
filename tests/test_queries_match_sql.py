"""Check that every query with a reference SQL statement returns the same columns and rows as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from katauti.queries import (
    audits,
    books,
    classification,
    filings,
    ingestion,
    quality,
    sql,
    streams,
    withholding,
)
from tests.expected import actual_result, expected_result

QUERIES = {
    name: query
    for module in (
        audits,
        books,
        classification,
        filings,
        ingestion,
        quality,
        streams,
        withholding,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in sql.definitions()
}

# These queries must return rows even when the input is empty.
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = (
    "run_full_audit",
    "audit_control_totals",
    "audit_run_counts",
    "quarterly_section_totals",
)

CASES = [(name, data) for data in ("small", "awkward") for name in QUERIES] + [
    (n, "empty") for n in QUERIES_WITH_ROWS_ON_EMPTY_INPUT
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected case. Cases run concurrently because a single one leaves most cores idle."""

    def run_case(name, folder):
        return actual_result(QUERIES[name](spark, folder)), expected_result(
            name, folder
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_case, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(outcomes, name, data):
    actual, expected = outcomes[name, data].result()
    assert actual == expected

"""Check that every query expressible in SQL returns the same result as its SQL definition."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

import pytest

from meterloom import plans
from meterloom.plans import sql
from tests.support import assert_matches_sql

MODULES = [
    import_module(f"{plans.__name__}.{module.name}")
    for module in iter_modules(plans.__path__)
]
SQL_FILE_QUERY_NAMES = {
    path.name.removesuffix(".sql")
    for path in files(sql).iterdir()
    if path.name.endswith(".sql")
}
DEFINED_QUERY_NAMES = SQL_FILE_QUERY_NAMES | set(sql.EQUIVALENT_QUERIES)
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and name in DEFINED_QUERY_NAMES
}


def test_every_sql_definition_has_a_query():
    assert set(QUERIES) == DEFINED_QUERY_NAMES


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, because a single small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare_with_sql(query_name: str, tables_dir: str) -> None:
        assert_matches_sql(
            QUERIES[query_name](spark, tables_dir),
            sql.definition(query_name),
            tables_dir,
        )

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["inputs"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("inputs", ["sample_tables", "awkward_tables", "empty_tables"])
def test_query_matches_sql_definition(comparisons, name, inputs):
    comparisons[name, inputs].result()

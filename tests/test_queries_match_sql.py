"""Test that every query with reference SQL returns exactly the same result as that SQL."""

import pytest

from kerbline.queries.catalog import all_queries, has_sql, load_sql
from tests.support.compare import assert_same_table, results_in_background, run_sql
from tests.support.tables import write_data_folder

QUERIES = {name: query for name, query in all_queries().items() if has_sql(name)}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def case(request, spark, slicing_spark, tmp_path_factory):
    """Yield a data folder and its query results, running only the selected tests' queries."""
    if request.param == "sample":
        session = spark
        folder = request.getfixturevalue("sample_data") / "sf0.01"
    elif request.param == "awkward":
        session = slicing_spark
        folder = request.getfixturevalue("awkward_data")
    else:
        session = spark
        folder = write_data_folder(tmp_path_factory.mktemp("empty"))
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    query_names = [
        params["name"] for params in test_params if params["case"] == request.param
    ]
    selected_queries = {name: QUERIES[name] for name in query_names}
    with results_in_background(selected_queries, session, folder) as results:
        yield folder, results


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(case, name):
    folder, results = case
    assert_same_table(results[name].result(), run_sql(load_sql(name), folder))

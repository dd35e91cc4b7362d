"""Tests comparing each query with its reference SQL on sample, edge-case and empty tables.

The edge-case tables run with cluster-style query plans and a non-UTC session time zone.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from seepmeter.queries import QUERIES, plain_sql
from tests.support import assert_matches_sql, force_cluster_planning

QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not plain_sql(name)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons and return their futures, keyed by query name.

    They run concurrently because tiny queries spend most of their time waiting.
    """
    data_dir = request.getfixturevalue(request.param)
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare(session, name: str) -> None:
        assert_matches_sql(QUERIES[name](session, data_dir), name, data_dir)

    futures = {}
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        for name in selected_queries:
            session = spark.newSession()
            if request.param == "awkward_dir":
                force_cluster_planning(session.conf.set, monkeypatch)
                session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
            futures[name] = pool.submit(compare, session, name)
    return futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_has_same_schema_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df = QUERIES[name](spark, awkward_dir)
    empty_input_df = QUERIES[name](spark, empty_dir)
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert len(empty_input_df.collect()) <= len(edge_case_df.collect())

"""Test each query against its reference SQL, where one exists, on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from cardwright.model.tables import FEEDS, SIDE_TABLES, STORED_TABLES
from cardwright.queries.catalog import QUERIES, get_reference_sql
from tests.builders import to_multiset


@pytest.fixture(scope="module")
def results(request, spark, slicing_spark, sample_dir, awkward_dir):
    """Map each selected case to a future of ``(extract_dir, result)``. The queries are small, so run them concurrently."""
    sources = {"sample": (spark, sample_dir), "awkward": (slicing_spark, awkward_dir)}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, source):
        return sources[source][1], QUERIES[name](*sources[source]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["source"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_query_matches_reference_sql(results, name, source):
    extract_dir, actual = results[name, source].result()
    with duckdb.connect() as conn:
        for table in (*STORED_TABLES, *FEEDS, *SIDE_TABLES):
            conn.read_parquet(f"{extract_dir}/{table.name}.parquet").create_view(
                table.name
            )
        expected = conn.sql(get_reference_sql(name)).to_arrow_table()

    assert expected.num_rows > 0, "the data doesn't exercise this query"
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())

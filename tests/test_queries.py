"""Tests for each catalog query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from keytally.queries.catalog import get_all_queries, get_reference_sql
from tests import awkward
from tests.helpers import assert_rows_equal, run_sql

QUERIES = get_all_queries()

# Queries with no SQL equivalent. Their values are tested in `test_estimates` and `test_learning`.
COLUMNS_WITHOUT_SQL = {
    "approx_vocabulary": "folder string, n_tokens bigint, n_distinct bigint",
    "approx_frequent_tokens": "token string, n_estimate bigint, n_total bigint",
    "approx_count_quantiles": "keyword string, pct bigint, n_docs bigint, n_estimate bigint",
    "approx_keyword_reach": (
        "keyword string, change_date date, docs_that_day bigint, docs_so_far bigint"
    ),
    "approx_similar_profiles": "doc string, neighbour string, cosine double",
    "sampled_dominant_report": "keyword string, n_sampled bigint, n_estimate bigint",
    "keyword_strengths": "keyword string, n_wins bigint, strength double",
    "topic_classifier": "doc string, doc_role string, predicted string",
    "discover_topics": "topic_no bigint, top_words string, n_docs bigint",
    "keyword_neighbours": "keyword string, place bigint, word string, similarity double",
}


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.tables()
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def outcomes(spark, folders, request):
    """Run the selected test cases in a thread pool, since a single query leaves most cores idle."""

    def run_query(name, tables):
        result = QUERIES[name](spark, folders[tables])
        return result.dtypes, result.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query(name, tables, folders, outcomes):
    columns, rows = outcomes[name, tables].result()
    assert rows or tables == "empty"
    if sql := get_reference_sql(QUERIES[name]):
        expected_columns, expected_rows = run_sql(folders[tables], sql)
        assert columns == expected_columns
        assert_rows_equal(rows, expected_rows)
    else:
        assert ", ".join(map(" ".join, columns)) == COLUMNS_WITHOUT_SQL[name]

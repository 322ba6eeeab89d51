"""Tests that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from keytally import DEFAULT_KEYWORDS
from keytally.learning import similarity
from keytally.operators import sketches
from keytally.queries import estimates, lexicon, reports
from keytally.sources.tables import read_table
from tests import awkward, brute_force
from tests.helpers import (
    COUNTS_SCHEMA,
    assert_rows_equal,
    create_df,
    read_parquet,
    run_sql,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="module")
def tokens_by_folder(tables):
    token_counts = defaultdict(Counter)
    for doc, _, text in read_parquet(f"{tables}/page_lines.parquet"):
        if tokens := brute_force.tokens(text):
            token_counts[doc[: doc.rfind("/") + 1]].update(tokens)
            token_counts["all"].update(tokens)
    return token_counts


@pytest.fixture(scope="module")
def lexicon_counts(tables):
    return run_sql(tables, lexicon.LEXICON_COUNTS_SQL)[1]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_vocabulary_within_error_bounds(spark, tables, tokens_by_folder):
    rows = estimates.approx_vocabulary(spark, tables).collect()
    assert sorted(row.folder for row in rows) == sorted(tokens_by_folder)
    for folder, n_tokens, n_distinct in rows:
        assert n_tokens == tokens_by_folder[folder].total()
        assert is_close(n_distinct, len(tokens_by_folder[folder]))


def test_approx_frequent_tokens_within_error_bounds(spark, tables, tokens_by_folder):
    exact_counts = tokens_by_folder["all"]
    total = exact_counts.total()
    rows = estimates.approx_frequent_tokens(spark, tables).collect()
    assert {row.token for row in rows} >= {
        token for token, n in exact_counts.items() if n >= total / 1000
    }
    for token, n_estimate, n_total in rows:
        assert n_total == total
        assert exact_counts[token] >= total / 2000
        assert 0 <= n_estimate - exact_counts[token] <= total / 2000


def test_approx_frequent_tokens_finds_token_at_threshold_in_high_cardinality_input(
    spark,
):
    token_col = when(col("id") % 1000 == 0, "needle").otherwise(
        col("id").cast("string")
    )
    corpus_df = spark.range(900_000, numPartitions=300).select(token_col.alias("text"))
    ((token, n_estimate, n_total),) = sketches.approx_frequent_tokens(
        corpus_df
    ).collect()
    assert (token, n_total) == ("needle", 900_000)
    assert 900 <= n_estimate <= 900 + 450


def test_approx_count_quantiles_within_rank_error(spark, tables, lexicon_counts):
    sorted_counts = defaultdict(list)
    for _, keyword, n in sorted(lexicon_counts, key=lambda row: row[2]):
        sorted_counts[keyword].append(n)
    rows = lexicon.approx_count_quantiles(spark, tables).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(k, pct) for k in sorted_counts for pct in (25, 50, 75, 90, 99)],
    )
    for keyword, pct, n_docs, n_estimate in rows:
        min_rank = bisect_left(sorted_counts[keyword], n_estimate) + 1
        max_rank = bisect_right(sorted_counts[keyword], n_estimate)
        tolerance = 0.005 * n_docs + 1
        assert n_docs == len(sorted_counts[keyword])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n_docs * pct / 100 <= max_rank + tolerance
        )


def test_approx_keyword_reach_within_error_bounds(spark, tables):
    daily_docs = defaultdict(set)
    for _, doc, modified_at, _, body in read_parquet(f"{tables}/page_uploads.parquet"):
        for keyword in brute_force.hits(body):
            daily_docs[keyword, modified_at.date()].add(doc)
    rows = estimates.approx_keyword_reach(spark, tables).collect()
    assert_rows_equal([row[:2] for row in rows], daily_docs)
    for keyword, date, daily_reach, cumulative_reach in rows:
        doc_sets_to_date = [
            docs
            for (k, day), docs in daily_docs.items()
            if k == keyword and day <= date
        ]
        assert is_close(daily_reach, len(daily_docs[keyword, date]))
        assert is_close(cumulative_reach, len(set().union(*doc_sets_to_date)))


def test_reach_sketches_are_mergeable_across_batches(spark, tables):
    uploads_df = read_table(spark, tables, "page_uploads")
    is_even = col("upload_id") % 2 == 0
    even_df, odd_df, full_df = (
        sketches.build_reach_sketches(batch_df, DEFAULT_KEYWORDS)
        for batch_df in (
            uploads_df.filter(is_even),
            uploads_df.filter(~is_even),
            uploads_df,
        )
    )
    assert_rows_equal(
        sketches.keyword_reach(even_df.union(odd_df)),
        sketches.keyword_reach(full_df).collect(),
    )


def test_sampled_dominant_report_within_error_bounds(spark, tables):
    exact_counts = Counter(dict(run_sql(tables, reports.DOMINANT_REPORT_SQL)[1]))
    rows = estimates.sampled_dominant_report(spark, tables).collect()
    assert sorted(row.keyword for row in rows) == sorted(DEFAULT_KEYWORDS)
    for keyword, n_sampled, n_estimate in rows:
        assert n_estimate == 10 * n_sampled
        assert (
            abs(n_estimate - exact_counts[keyword])
            <= 15 * math.sqrt(exact_counts[keyword]) + 20
        )


def test_sampling_keeps_whole_documents_regardless_of_row_order(spark, tables):
    lines_df = read_table(spark, tables, "page_lines")
    sampled_docs_df = sketches.sample_documents(lines_df.repartition(5), 10).select(
        "doc"
    )
    expected = (
        lines_df.join(sampled_docs_df, "doc", "left_semi")
        .groupBy("doc")
        .count()
        .collect()
    )
    assert_rows_equal(
        sketches.sample_documents(lines_df, 10).groupBy("doc").count(), expected
    )


def assert_neighbour_quality(rows, counts):
    doc_index, keyword_index = (
        {name: idx for idx, name in enumerate({r[i] for r in counts})} for i in (0, 1)
    )
    vectors = np.zeros((len(doc_index), len(keyword_index)))
    for doc, keyword, n in counts:
        vectors[doc_index[doc], keyword_index[keyword]] = n
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)

    actual_cosines = np.zeros(len(doc_index))
    for doc, neighbour, cosine in rows:
        assert doc != neighbour and cosine > 0 and actual_cosines[doc_index[doc]] == 0
        assert math.isclose(cosine, cosines[doc_index[doc], doc_index[neighbour]])
        actual_cosines[doc_index[doc]] = cosine
    max_cosines = cosines.max(axis=1)
    assert (actual_cosines >= max_cosines - 0.05)[max_cosines >= 0.8].mean() >= 0.9


def test_approx_similar_profiles_meets_recall_target(spark, tables, lexicon_counts):
    assert_neighbour_quality(
        lexicon.approx_similar_profiles(spark, tables).collect(), lexicon_counts
    )


def test_similar_profiles_with_small_leaf_size_and_many_identical_vectors(spark):
    rng = np.random.default_rng(0)
    counts = [
        (f"copy{i}", keyword, i + 1) for i in range(1000) for keyword in ("k0", "k1")
    ]
    for pair_id in range(1000):
        keyword_rates = {
            f"k{idx}": rng.integers(2, 9) for idx in rng.choice(200, 12, replace=False)
        }
        for suffix in "ab":
            counts += [
                (f"{pair_id}{suffix}", k, int(rng.poisson(rate)) + 1)
                for k, rate in keyword_rates.items()
            ]
    result_df = similarity.find_similar_profiles(
        create_df(spark, counts, COUNTS_SCHEMA), leaf_size=16
    )
    assert_neighbour_quality(result_df.collect(), counts)


def test_approx_vocabulary_returns_total_row_for_corpus_without_tokens(spark):
    corpus_df = create_df(
        spark, [("a/b", None), ("a/c", " ")], "doc string, text string"
    )
    assert sketches.approx_vocabulary(corpus_df).collect() == [("all", 0, 0)]

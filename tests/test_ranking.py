"""Tests for dominant keyword selection, keyword ranking, and the dominant and ranking reports."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, substring_index

from keytally import DEFAULT_KEYWORDS, dominant_report, keyword_counts, ranking_report
from keytally.operators import audits, ranking
from keytally.operators.counting import count_profiles
from keytally.sources.tables import read_table
from tests.helpers import CORPUS_SCHEMA, COUNTS_SCHEMA, assert_rows_equal, create_df

PAGES = [
    ("a", "Education education sports"),
    ("b", "coeducational EDUCATION transports"),
    ("c", "sports politics"),
    ("d e", "agriculture education sports sports"),
    ("f", "nothing here"),
    ("g", ""),
    ("h", None),
]


@pytest.fixture
def corpus(spark):
    return create_df(spark, PAGES, CORPUS_SCHEMA)


def test_ties_are_broken_alphabetically(corpus):
    expected = [("a", "education", 2), ("b", "education", 2)]
    expected += [("c", "politics", 1), ("d e", "sports", 2)]
    counts = keyword_counts(corpus, DEFAULT_KEYWORDS)
    assert_rows_equal(ranking.dominant_keyword(counts), expected)
    assert_rows_equal(
        ranking.select_profile_winners(ranking.keyword_profile(counts)), expected
    )


def test_adjacent_documents_with_same_winner_and_count_are_both_counted(corpus):
    assert_rows_equal(
        dominant_report(corpus), [("education", 2), ("politics", 1), ("sports", 1)]
    )


@pytest.mark.parametrize(
    ("order", "ties", "expected"),
    [
        (
            "desc",
            "keep",
            ["education,sports", "politics,sports", "sports,agriculture,education"],
        ),
        (
            "asc",
            "keep",
            ["sports,education", "politics,sports", "agriculture,education,sports"],
        ),
        ("desc", "collapse", ["education,sports", "sports", "sports,education"]),
        ("asc", "collapse", ["sports,education", "sports", "education,sports"]),
    ],
)
def test_ranking_report_sort_order_and_tie_handling(corpus, order, ties, expected):
    assert_rows_equal(
        ranking_report(corpus, order=order, ties=ties), zip(expected, [2, 1, 1])
    )


def test_collapsing_ties_before_or_during_ranking_is_equivalent(corpus):
    counts = keyword_counts(corpus, DEFAULT_KEYWORDS)
    chained_df = ranking.rank_signature(
        ranking.keyword_profile(ranking.collapse_ties(counts)), "asc"
    )
    direct_df = ranking.rank_signature(
        ranking.keyword_profile(counts), "asc", "collapse"
    )
    assert_rows_equal(chained_df, direct_df.collect())


def test_counts_are_compared_numerically_beyond_32_bits(spark):
    counts = create_df(
        spark, [("d", "a", 9), ("d", "b", 2**40), ("d", "c", 10)], COUNTS_SCHEMA
    )
    assert_rows_equal(ranking.dominant_keyword(counts), [("d", "b", 2**40)])
    assert_rows_equal(
        ranking.rank_signature(ranking.keyword_profile(counts)), [("d", "b,c,a")]
    )


@pytest.mark.parametrize(
    "options", [{"order": "up"}, {"ties": "drop"}, {"keywords": ["a,b"]}]
)
def test_ranking_report_rejects_invalid_options(corpus, options):
    with pytest.raises(ValueError):
        ranking_report(corpus, **options)


def test_rankings_summed_by_first_keyword_match_dominant_report(spark, data_dir):
    lines = read_table(spark, str(data_dir / "sf0.01"), "page_lines")
    totals_df = (
        ranking_report(lines)
        .groupBy(substring_index("signature", ",", 1))
        .sum("n_docs")
    )
    assert_rows_equal(totals_df, dominant_report(lines).collect())


def test_audit_totals_reconcile(corpus):
    assert_rows_equal(
        audits.audit_report_totals(corpus, DEFAULT_KEYWORDS), [(7, 3, 4, 4, 1, 2, 12)]
    )


def test_reconciliation_fails_when_report_is_missing_a_document(corpus):
    profiles = count_profiles(corpus, DEFAULT_KEYWORDS, keep_misses=True)
    incomplete_report = dominant_report(corpus.filter(col("doc") != "b"))
    expected_error = "4 documents have a hit, but the dominant report counts 3"
    with pytest.raises(PySparkException, match=expected_error):
        audits.reconcile_reports(
            profiles, incomplete_report, ranking_report(corpus)
        ).count()

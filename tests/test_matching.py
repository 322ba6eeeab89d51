"""Tests for consuming keyword matching across its expression, automaton and join implementations."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from keytally import DEFAULT_KEYWORDS, keyword_counts, validate_keywords
from keytally.functions import text as T
from keytally.operators import counting, lexicon, tokens
from tests import brute_force
from tests.helpers import (
    CORPUS_SCHEMA,
    LEXICON_SCHEMA,
    LINES_SCHEMA,
    assert_rows_equal,
    create_df,
)

HITS_IN_ORDER = {
    "transports": ["sports"],
    "EDUCATIONAL": ["education"],
    "agricultural": [],
    "edu cation": [],
    "sportssports": ["sports", "sports"],
    "sportsports": ["sports"],
    "politicsports": ["politics"],
    "sposportsrts": ["sports", "sports"],
    "spoeducationrts": ["education", "sports"],
    "edusportscation": ["sports"],
    "sposportsrtsportss": ["sports", "sports"],
    "ssposportsrtsports": ["sports", "sports", "sports"],
    '<a href="/Sports">Sports</a>': ["sports", "sports"],
    "É POLITICS": ["politics"],
}


def create_lexicon_df(spark, keywords):
    return create_df(
        spark,
        [(i, keyword, None) for i, keyword in enumerate(keywords)],
        LEXICON_SCHEMA,
    )


@pytest.fixture(params=["expressions", "automaton", "joins"])
def count(request, spark, monkeypatch):
    if request.param == "joins":
        monkeypatch.setattr(lexicon, "MAX_BROADCAST_TERMS", 0)

    def count_keywords(rows, keywords):
        corpus = create_df(spark, rows, CORPUS_SCHEMA)
        if request.param == "expressions":
            return keyword_counts(corpus, keywords)
        return lexicon.lexicon_counts(corpus, create_lexicon_df(spark, keywords))

    return count_keywords


def test_hits_are_listed_in_match_order(spark):
    lines = create_df(spark, [(text, 1, text) for text in HITS_IN_ORDER], LINES_SCHEMA)
    hits = (
        counting.match_keywords(lines, DEFAULT_KEYWORDS)
        .orderBy("token_no", "hit_no")
        .collect()
    )
    actual = {
        text: [hit.keyword for hit in hits if hit.doc == text] for text in HITS_IN_ORDER
    }
    assert actual == HITS_IN_ORDER


def test_known_cases(count):
    expected = [
        (text, k, hits.count(k))
        for text, hits in HITS_IN_ORDER.items()
        for k in set(hits)
    ]
    assert_rows_equal(
        count([(text, text) for text in HITS_IN_ORDER], DEFAULT_KEYWORDS), expected
    )


@pytest.mark.parametrize(
    "keywords", [["aba", "bb", "ab"], ["abab", "baa", "b"], ["aabaa", "ba"]]
)
def test_counts_match_brute_force_on_two_letter_alphabet(count, keywords):
    texts = [
        "".join(letters) for size in (3, 12) for letters in product("ab", repeat=size)
    ]
    rows = [(text, text) for text in texts]
    assert_rows_equal(
        count(rows, keywords),
        brute_force.to_count_rows(brute_force.profiles(rows, keywords)),
    )


def test_keywords_are_matched_literally(count):
    keywords = ["a.b", "c++", "(s)", ".*", "\\e\\", "$1$", "[x", "🏅é🏅"]
    rows = [
        ("d", "axb a.b c++c++ cc (s)s .*.* \\e\\\\e\\ \\e $1$$1$ $1 [x 🏅🏅É🏅é🏅 🏅é")
    ]
    assert_rows_equal(
        count(rows, keywords), zip("d" * 8, keywords, [1, 2, 1, 2, 2, 2, 1, 2])
    )


def test_long_and_deeply_nested_texts_are_fully_counted(count):
    rows = [
        ("deep", "spo" * 400 + "rts" * 400),
        ("long", "word " * 100_000 + "x" * 3000 + "sports"),
    ]
    rows += [("null", None), ("blank", " \t"), ("empty", "")]
    assert_rows_equal(
        count(rows, ["sports"]), [("deep", "sports", 400), ("long", "sports", 1)]
    )


def test_large_token_with_one_nested_match_is_fully_counted(spark):
    corpus = create_df(
        spark, [("d", '"sports",' * 200_000 + "sposportsrts")], CORPUS_SCHEMA
    )
    assert_rows_equal(
        keyword_counts(corpus, DEFAULT_KEYWORDS), [("d", "sports", 200_002)]
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("abc", min_size=1, max_size=5), min_size=1, max_size=4, unique=True
    )
)
def test_counts_match_brute_force_on_random_nested_keywords(spark, keywords):
    rng = random.Random(" ".join(keywords))
    rows = []
    for i in range(600):
        text = ""
        for _ in range(rng.randrange(8)):
            pos = rng.randint(0, len(text))
            keyword = rng.choice(keywords)
            text = (
                text[:pos]
                + rng.choice([keyword, keyword, keyword[1:], " ", "\t", "A"])
                + text[pos:]
            )
        rows.append((str(i), text))
    expected = brute_force.to_count_rows(brute_force.profiles(rows, keywords))
    corpus = create_df(spark, rows, CORPUS_SCHEMA).repartition(2)
    assert_rows_equal(keyword_counts(corpus, keywords), expected)
    assert_rows_equal(
        lexicon.lexicon_counts(corpus, create_lexicon_df(spark, keywords)), expected
    )


@pytest.mark.parametrize(
    "size", [counting.MAX_SHORT_LIST_SIZE, counting.MAX_SHORT_LIST_SIZE + 1, 64]
)
def test_matching_is_consistent_across_keyword_list_sizes(spark, size):
    rng = random.Random(size)
    keywords = rng.sample(
        ["".join(letters) for letters in product("abcd", repeat=3)], size
    )
    rows = [(str(i % 40), "".join(rng.choices("abcd ", k=30))) for i in range(200)]
    expected = brute_force.profiles(rows, keywords)
    corpus = create_df(
        spark, [*rows, ("miss", "x"), ("null", None)], CORPUS_SCHEMA
    ).repartition(2)
    assert_rows_equal(
        keyword_counts(corpus, keywords), brute_force.to_count_rows(expected)
    )
    profiles = counting.count_profiles(corpus, keywords, keep_misses=True).collect()
    assert {doc: dict(profile) for doc, profile in profiles} == expected | {
        "miss": {},
        "null": {},
    }


def test_counts_are_independent_of_row_boundaries(spark):
    texts = list(HITS_IN_ORDER)
    per_line_df = create_df(
        spark, [("d", text) for text in texts], CORPUS_SCHEMA
    ).repartition(5)
    single_row_df = create_df(spark, [("d", "\n".join(texts).upper())], CORPUS_SCHEMA)
    expected = keyword_counts(single_row_df, DEFAULT_KEYWORDS).collect()
    assert_rows_equal(keyword_counts(per_line_df, DEFAULT_KEYWORDS), expected)


def test_tokenize_splits_on_only_five_delimiters(spark):
    unsplit_token = "e\vf\N{NO-BREAK SPACE}g\N{EM SPACE}h"
    corpus = create_df(
        spark,
        [("d", f" a\tB\r\nc\fd {unsplit_token} "), ("d", None), ("d", "")],
        CORPUS_SCHEMA,
    )
    assert_rows_equal(
        tokens.tokenize(corpus),
        [("d", token) for token in ["a", "B", "c", "d", unsplit_token]],
    )


def test_chained_token_operators_match_extract_keyword_tokens(spark):
    corpus = create_df(
        spark, [("d", "TranSPORTS, agricultural politicsports")], CORPUS_SCHEMA
    )
    chained_df = tokens.filter_tokens(
        tokens.fold_case(tokens.tokenize(corpus)), DEFAULT_KEYWORDS
    )
    expected = [("d", "transports,"), ("d", "politicsports")]
    assert_rows_equal(chained_df, expected)
    assert_rows_equal(tokens.extract_keyword_tokens(corpus, DEFAULT_KEYWORDS), expected)


def test_split_lines_splits_on_lf_crlf_and_cr(spark):
    cases = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\n": ["a"],
        "a\r\n\rb\n\n": ["a", "", "b", ""],
    }
    cases["a\N{LINE SEPARATOR}b\x85"] = ["a\N{LINE SEPARATOR}b\x85"]
    df = create_df(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", T.split_lines("text")).collect()) == cases


def test_strip_tags_preserves_unclosed_tags(spark):
    cases = {
        "a<b>c": "a c",
        "a<b<c>d>e<f": "a d>e<f",
        "<" * 200_000: "<" * 200_000,
        "": "",
    }
    df = create_df(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", T.strip_tags("text")).collect()) == cases


@pytest.mark.parametrize("max_terms", [0, 100])
def test_join_keywords_allows_overlapping_matches(spark, monkeypatch, max_terms):
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_TERMS", max_terms)
    corpus = create_df(
        spark, [("d", "SportsSports\tport port x"), ("e", None)], CORPUS_SCHEMA
    )
    keywords = create_df(
        spark, zip(["sports", "PORT", "port", "", None, "t p"]), "keyword string"
    )
    expected = [
        ("sportssports", "sports"),
        ("sportssports", "port"),
        *[("port", "port")] * 2,
    ]
    assert_rows_equal(
        lexicon.join_keywords(corpus, keywords), [("d", *pair) for pair in expected]
    )


@pytest.mark.parametrize("max_terms", [0, 100])
def test_keyword_lists_are_matched_independently(spark, monkeypatch, max_terms):
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_TERMS", max_terms)
    lists = [(1, ["sport", "sports"]), (2, ["sports", "sport"]), (3, ["ab", "x", "ab"])]
    terms = lexicon.keyword_lists_to_terms(
        create_df(spark, lists, "list_id bigint, keywords array<string>")
    )
    counts = lexicon.count_terms(
        create_df(spark, [("d", "sports axb")], CORPUS_SCHEMA), terms
    )
    assert_rows_equal(
        counts, [("d", 1, "sport", 1), ("d", 2, "sports", 1), ("d", 3, "x", 1)]
    )


@pytest.mark.parametrize("max_terms", [0, 100])
def test_coverage_distinguishes_shadowed_and_unused_keywords(
    spark, monkeypatch, max_terms
):
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_TERMS", max_terms)
    terms = [(-(2**63), "sport", None), (0, "sports", None), (2**63 - 1, "never", None)]
    corpus = create_df(spark, [("d", "sports sport"), ("e", "sports")], CORPUS_SCHEMA)
    expected = [
        ("sport", 3, 2, 3, "ok"),
        ("sports", 0, 0, 2, "shadowed"),
        ("never", 0, 0, 0, "unused"),
    ]
    assert_rows_equal(
        lexicon.lexicon_coverage(corpus, create_df(spark, terms, LEXICON_SCHEMA)),
        expected,
    )


def test_lexicon_is_broadcast_only_within_term_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_TERMS", 2)
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_BYTES", 1000)

    def collect_terms(*keywords):
        return lexicon.collect_terms_if_small(
            lexicon.lexicon_to_terms(create_lexicon_df(spark, keywords))
        )

    assert collect_terms("B", "a") == [(0, "b"), (0, "a")]
    assert collect_terms("a", "b", "c") is None
    assert collect_terms("a" * 999, "b") == [(0, "a" * 999), (0, "b")]
    assert collect_terms("a" * 999, "bb") is None


@pytest.mark.parametrize(
    "keywords",
    [None, "sports", [], [""], [None], ["a", "A"], ["a b"], ["a\t"], ["a/b"]],
)
def test_validate_keywords_rejects_invalid_lists(keywords):
    with pytest.raises(ValueError):
        validate_keywords(keywords, reserved="/")


def test_validate_keywords_lowercases_and_preserves_order():
    assert validate_keywords(["Sports", "ÉTÉ", "road-77", "a/b"]) == (
        "sports",
        "été",
        "road-77",
        "a/b",
    )


def test_with_hits_supports_filtering_and_preserves_input_columns(spark):
    df = create_df(
        spark, [(1, "sports"), (2, "politics"), (3, None)], "id int, body string"
    )
    hits_df = counting.with_hits(
        df, ["sports", "politics"], text="body", keep_misses=True
    )
    assert_rows_equal(
        hits_df.filter(col("hits")[0] == 0),
        [(2, "politics", [0, 1]), (3, None, [0, 0])],
    )


@pytest.mark.parametrize("count", ["expressions", "automaton"], indirect=True)
def test_long_nested_tokens_are_matched_in_one_pass(count):
    rng = random.Random(7)
    rows = [
        ("run", "sposportsrts" + "sports" * 400_000),
        ("nest", "sport" * 3000 + "s" * 3000),
    ]
    rows += [("deep", "spo" * 3000 + "rts" * 3000)]
    rows += [
        (str(i), "".join(rng.choices(["spo", "rts", "s", "port"], k=2000)))
        for i in range(5)
    ]
    assert_rows_equal(
        count(rows, ["sports"]),
        brute_force.to_count_rows(brute_force.profiles(rows, ["sports"])),
    )

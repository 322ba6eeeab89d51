"""Keyword counting under the consuming rule defined in `keytally.functions.matching`."""

from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from keytally.functions.matching import (
    count_deletions,
    count_hits_exact,
    needs_iterative_removal,
    remove_occurrences,
)
from keytally.functions.profiles import hits_to_entries, hits_to_profile
from keytally.functions.scalars import prevent_inlining
from keytally.functions.text import contains_any, fold_case, tokens
from keytally.keywords import validate_keywords
from keytally.operators.automaton import find_term_hits
from keytally.operators.ranking import keyword_profile
from keytally.operators.tokens import filter_lines

# Built-in expressions scan the text once per keyword; above this list size, the automaton is faster.
MAX_SHORT_LIST_SIZE = 8


class _MatchExpressions(NamedTuple):
    sweeps: list[Column]
    any_hit: Column
    outcome: Column
    hits: Column


@lru_cache(maxsize=32)
def _build_match_expressions(keywords: tuple[str, ...]) -> _MatchExpressions:
    """Build the match expressions for a short list. Cached because this takes hundreds of JVM calls."""
    remainders = [col(f"_rest_{i}") for i in range(len(keywords) + 1)]
    steps = list(zip(remainders, remainders[1:], keywords))
    fast_path_hits = array(*(count_deletions(*step) for step in steps))
    fallback_text = when(
        reduce(or_, (needs_iterative_removal(*step) for step in steps)), remainders[0]
    )
    fallback_col = col("_tangled")
    return _MatchExpressions(
        sweeps=[remove_occurrences(before, keyword) for before, _, keyword in steps],
        any_hit=octet_length(remainders[-1]) < octet_length(remainders[0]),
        outcome=array(
            struct(fast_path_hits.alias("_swept"), fallback_text.alias("_tangled"))
        ),
        hits=when(fallback_col.isNull(), col("_swept")).otherwise(
            count_hits_exact(fallback_col, keywords)
        ),
    )


def _with_short_list_hits(
    df: DataFrame, keywords: tuple[str, ...], text: str, keep_misses: bool | Column
) -> DataFrame:
    exprs = _build_match_expressions(keywords)
    remainders_df = df.withColumn("_rest_0", fold_case(coalesce(text, lit(""))))
    for i, remainder in enumerate(exprs.sweeps, 1):
        remainders_df = remainders_df.withColumn(f"_rest_{i}", remainder)
    # The generator blocks predicate pushdown, which would repeat the whole removal chain per filter.
    match_result = inline(when(exprs.any_hit | keep_misses, exprs.outcome))
    return remainders_df.select(*df.columns, match_result).select(
        *df.columns, exprs.hits.alias("hits")
    )


def _find_keyword_hits(text: str, keywords: Sequence[str]) -> Column:
    return find_term_hits(text, [(0, keyword) for keyword in keywords])["keyword"]


def with_hits(
    df: DataFrame,
    keywords: Sequence[str],
    text: str = "text",
    keep_misses: bool | Column = False,
) -> DataFrame:
    """Add `hits`, an array of per-keyword hit counts for the row's text, in keyword order.

    Rows without hits are dropped unless `keep_misses` is true for them. Supports streaming DataFrames.
    """
    keywords = validate_keywords(keywords)
    if len(keywords) <= MAX_SHORT_LIST_SIZE:
        return _with_short_list_hits(df, keywords, text, keep_misses)
    matches = col("_found")
    hits = transform(
        lit(list(keywords)),
        lambda keyword: (size(matches) - size(array_remove(matches, keyword))).cast(
            "long"
        ),
    )
    return (
        df.withColumn("_found", prevent_inlining(_find_keyword_hits(text, keywords)))
        .filter((size(matches) > 0) | keep_misses)
        .select(*df.columns, hits.alias("hits"))
    )


def sum_hits(keywords: Sequence[str]) -> Column:
    """Return an aggregate expression that sums `hits` arrays element-wise."""
    return array(*(F.sum(col("hits")[i]) for i in range(len(keywords)))).alias("hits")


def aggregate_hits(
    corpus: DataFrame,
    keywords: Sequence[str],
    by: Sequence[str] = ("doc",),
    keep_misses: bool = False,
) -> DataFrame:
    """Return one `hits` array per document, using partial aggregation before the shuffle."""
    hits_df = with_hits(corpus.select(*by, "text"), keywords, keep_misses=keep_misses)
    return hits_df.groupBy(*by).agg(sum_hits(keywords))


def unpivot_hits(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Unpivot `hits` into one `(keyword, n)` row per keyword with a nonzero count."""
    entries = inline(hits_to_entries(col("hits"), validate_keywords(keywords)))
    return df.select("*", entries).drop("hits").filter(col("n") > 0)


def keyword_counts(
    corpus: DataFrame, keywords: Sequence[str], by: Sequence[str] = ("doc",)
) -> DataFrame:
    """Return the sparse count table `(doc, keyword, n)`, omitting zero counts."""
    keywords = validate_keywords(keywords)
    if len(keywords) <= MAX_SHORT_LIST_SIZE:
        return unpivot_hits(aggregate_hits(corpus, keywords, by), keywords)
    hits = corpus.select(
        *by, explode(_find_keyword_hits("text", keywords)).alias("keyword")
    )
    return hits.groupBy(*by, "keyword").agg(count("*").alias("n"))


def count_profiles(
    corpus: DataFrame,
    keywords: Sequence[str],
    by: Sequence[str] = ("doc",),
    keep_misses: bool = False,
) -> DataFrame:
    """Return counts as `(doc, profile)`. With `keep_misses`, documents without hits get an empty profile."""
    keywords = validate_keywords(keywords)
    if len(keywords) <= MAX_SHORT_LIST_SIZE:
        totals = aggregate_hits(corpus, keywords, by, keep_misses)
        return totals.select(
            *by, hits_to_profile(col("hits"), keywords).alias("profile")
        )
    profiles = keyword_profile(keyword_counts(corpus, keywords, by), by)
    if not keep_misses:
        return profiles
    all_docs = corpus.select(*by).distinct().join(profiles, list(by), "left")
    return all_docs.withColumn("profile", coalesce("profile", array()))


def match_keywords(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return `(doc, line_no, token_no, hit_no, keyword)` per hit; `token_no` and `hit_no` are 1-based."""
    keywords = validate_keywords(keywords)
    matching_tokens = (
        filter_lines(lines, keywords)
        .select(
            "doc", "line_no", posexplode(tokens("folded")).alias("token_at", "token")
        )
        .filter(contains_any(col("token"), keywords))
    )
    repeated_keywords = (
        array_repeat(lit(k), col("hits")[i].cast("int")) for i, k in enumerate(keywords)
    )
    return (
        with_hits(matching_tokens, keywords, text="token")
        .select("*", posexplode(concat(*repeated_keywords)).alias("hit_at", "keyword"))
        .select(
            "doc",
            "line_no",
            (col("token_at").cast("long") + 1).alias("token_no"),
            (col("hit_at").cast("long") + 1).alias("hit_no"),
            "keyword",
        )
    )


def count_documents(corpus: DataFrame) -> int:
    """Count distinct documents, with or without hits. Reads only the `doc` column."""
    return corpus.select("doc").distinct().count()

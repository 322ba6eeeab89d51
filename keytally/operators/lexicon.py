"""Table-driven keyword matching for a large lexicon or for many users' keyword lists at once.

A lexicon has the schema `(term_id, keyword, theme)` and is matched in `term_id` order. A table
within the broadcast limits is sent to every task and matched with an automaton, so the text is never
shuffled. Larger tables fall back to joins, which give the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from keytally.functions.scalars import total
from keytally.functions.text import TOKEN_SEPARATORS, contains_any, fold_case
from keytally.operators import automaton, substring_join, tokens
from keytally.operators.joins import lookup
from keytally.sources.scratch import materialize

# Limits on the number and total size of the terms sent to every task.
MAX_BROADCAST_TERMS = 100_000
MAX_BROADCAST_BYTES = 4 * 1024 * 1024

NO_THEME = "none"


def _normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    return lexicon.filter(col("keyword") != "").withColumn(
        "keyword", fold_case("keyword")
    )


def get_distinct_keywords(lexicon: DataFrame) -> DataFrame:
    """Deduplicate by lowercased keyword, keeping the lowest `term_id` and its `theme`."""
    theme = coalesce(min_by("theme", "term_id"), lit(NO_THEME)).alias("theme")
    return (
        _normalize_lexicon(lexicon)
        .groupBy("keyword")
        .agg(F.min("term_id").alias("term_id"), theme)
    )


def lexicon_to_terms(lexicon: DataFrame) -> DataFrame:
    """Convert a lexicon to the `(list_id, priority, keyword)` rows of a single list."""
    list_id = lit(0).cast("long").alias("list_id")
    return _normalize_lexicon(lexicon).select(
        list_id, col("term_id").alias("priority"), "keyword"
    )


def validate_keyword_lists(keyword_lists: DataFrame) -> DataFrame:
    """Lowercase `(list_id, keywords)` rows and add a rejection `reason`, which is null for valid lists."""
    keywords = col("keywords")
    reason = (
        when(keywords.isNull() | (size(keywords) == 0), "no keywords")
        .when(exists(keywords, lambda k: k.isNull() | (k == "")), "empty keyword")
        .when(
            exists(keywords, lambda k: contains_any(k, TOKEN_SEPARATORS)), "white space"
        )
        .when(exists(keywords, lambda k: k.contains(",")), "comma")
        .when(size(array_distinct(keywords)) < size(keywords), "repeated keyword")
    )
    normalized_lists = keyword_lists.withColumn(
        "keywords", transform(keywords, fold_case)
    )
    return normalized_lists.withColumn("reason", reason)


def keyword_lists_to_terms(keyword_lists: DataFrame) -> DataFrame:
    """Explode valid, lowercased `(list_id, keywords)` rows into `(list_id, priority, keyword)` rows."""
    return keyword_lists.select(
        "list_id", posexplode("keywords").alias("priority", "keyword")
    )


def collect_terms_if_small(terms: DataFrame) -> list[automaton.Term] | None:
    """Collect the distinct terms in matching order, or return None if they exceed the broadcast limits."""
    total_bytes = total(octet_length("keyword"))
    within_limits = (count("*") <= MAX_BROADCAST_TERMS) & (
        total_bytes <= MAX_BROADCAST_BYTES
    )
    term_list = collect_list(struct("list_id", "priority", "keyword"))
    (rows,) = (
        terms.limit(MAX_BROADCAST_TERMS + 1).agg(when(within_limits, term_list)).first()
    )
    if rows is None:
        return None
    return list(
        dict.fromkeys((list_id, keyword) for list_id, _, keyword in sorted(rows))
    )


def count_terms(
    corpus: DataFrame, terms: DataFrame, by: Sequence[str] = ("doc",)
) -> DataFrame:
    """Return `(doc, list_id, keyword, n)` counts for any number of lists in one scan of the corpus."""
    if (local_terms := collect_terms_if_small(terms)) is not None:
        hits = corpus.select(*by, inline(automaton.find_term_hits("text", local_terms)))
        return hits.groupBy(*by, "list_id", "keyword").agg(count("*").alias("n"))
    distinct_terms = terms.groupBy("list_id", "keyword").agg(
        F.min("priority").alias("priority")
    )
    folded_tokens = tokens.fold_case(tokens.tokenize(corpus, by))
    return substring_join.count_terms(
        folded_tokens, materialize(distinct_terms, "terms"), by
    )


def lexicon_counts(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the sparse count table `(doc, keyword, n)` for a lexicon."""
    return count_terms(corpus, lexicon_to_terms(lexicon)).drop("list_id")


def join_keywords(corpus: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return `(doc, token, keyword)` for every token occurrence and each `keyword` it contains.

    Matching is non-consuming, so overlapping and nested keywords all match.
    """
    terms = lexicon_to_terms(keywords.withColumn("term_id", lit(0)))
    if (local_terms := collect_terms_if_small(terms)) is not None:
        matches = automaton.find_token_matches(
            "text", [keyword for _, keyword in local_terms]
        )
        return corpus.select("doc", inline(matches))
    return substring_join.join_contained_keywords(
        tokens.fold_case(tokens.tokenize(corpus)), terms
    )


def lexicon_coverage(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each keyword's `n_hits` and `n_docs` in the lexicon, `n_alone` in isolation, and `status`.

    A keyword is 'shadowed' when earlier keywords consume some of its matches, and 'unused' when it
    never matches. Each keyword is also matched as a single-keyword list, so one scan gives both counts.
    """
    standalone_list_id = monotonically_increasing_id() + 1
    standalone_terms = get_distinct_keywords(lexicon).select(
        standalone_list_id, "term_id", "keyword"
    )
    terms = lexicon_to_terms(lexicon).union(standalone_terms)
    is_full_lexicon = col("list_id") == 0
    totals = (
        count_terms(corpus, terms)
        .unionByName(
            _normalize_lexicon(lexicon).select("keyword"), allowMissingColumns=True
        )
        .groupBy("keyword")
        .agg(
            total(when(is_full_lexicon, col("n"))).alias("n_hits"),
            count_if(is_full_lexicon).alias("n_docs"),
            total(when(~is_full_lexicon, col("n"))).alias("n_alone"),
        )
    )
    status = (
        when(col("n_hits") + col("n_alone") == 0, "unused")
        .when(col("n_hits") < col("n_alone"), "shadowed")
        .otherwise("ok")
    )
    return totals.withColumn("status", status)


def dominant_theme(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the theme with the most hits in each document as `(doc, theme, n, n_keywords, share)`."""
    theme_counts = (
        lookup(counts, get_distinct_keywords(lexicon), ["keyword"], spread="doc")
        .groupBy("doc", "theme")
        .agg(F.sum("n").alias("n"), count("*").alias("n_keywords"))
    )
    top_theme = F.min(struct((-col("n")).alias("rank"), "theme", "n", "n_keywords"))
    share = col("best.n") / col("n_hits")
    return (
        theme_counts.groupBy("doc")
        .agg(top_theme.alias("best"), F.sum("n").alias("n_hits"))
        .select("doc", "best.theme", "best.n", "best.n_keywords", share.alias("share"))
    )

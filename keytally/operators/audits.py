"""Data quality checks for corpus loads and reports, and sensitivity of counts to the matching rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    assert_true,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    format_string,
    lit,
    map_from_arrays,
    octet_length,
    shiftright,
    size,
    when,
)

from keytally.functions import text as T
from keytally.functions.matching import count_deletions, remove_occurrences
from keytally.functions.names import is_hidden_file
from keytally.functions.profiles import hits_to_profile, total_hits, get_top_entry
from keytally.functions.scalars import bit_mask, total
from keytally.keywords import create_keywords_df, validate_keywords
from keytally.operators import ranking
from keytally.operators.counting import (
    count_profiles,
    keyword_counts,
    sum_hits,
    with_hits,
)
from keytally.operators.ordering import top_per_group
from keytally.operators.tokens import filter_lines, extract_keyword_tokens
from keytally.sources.scratch import materialize

MATCH_RULES = ("consuming", "plain", "word")


def compute_line_statistics(corpus: DataFrame) -> DataFrame:
    """Return `n_lines`, `n_blank` and `n_bytes` (excluding line terminators) for each document."""
    return corpus.groupBy("doc").agg(
        count("*").alias("n_lines"),
        count_if(col("text") == "").alias("n_blank"),
        total(octet_length("text")).alias("n_bytes"),
    )


def corpus_load_check(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return missing, truncated or duplicated documents, with the first failed check as `problem`.

    'unlisted' is loaded but not in the listing, 'missing' is listed as non-empty but has no rows,
    'repeated' has a duplicate line, 'unreadable' has null text, and 'size' differs from its listed size.
    """
    # Count distinct lines with 64-line bitmasks to shuffle one row per mask instead of one per line.
    line_masks = lines.groupBy("doc", shiftright("line_no", 6)).agg(
        count("*").alias("n_rows"),
        bit_count(bit_or(bit_mask(col("line_no")))).alias("n_lines"),
        (total(octet_length("text")) + count("*")).alias("loaded_bytes"),
        count("text").alias("n_readable"),
    )
    listed_docs = listing.select("doc", "size_bytes", lit(True).alias("listed"))
    sum_exprs = (
        total(name).alias(name)
        for name in ("n_rows", "n_lines", "loaded_bytes", "n_readable")
    )
    doc_stats = (
        line_masks.unionByName(listed_docs, allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            *sum_exprs,
            F.max("size_bytes").alias("size_bytes"),
            F.max("listed").alias("listed")
        )
    )
    n_rows = col("n_rows")
    size_bytes = col("size_bytes")
    problem = (
        when(is_hidden_file("doc"), None)
        .when(col("listed").isNull(), "unlisted")
        .when((n_rows == 0) & ~size_bytes.eqNullSafe(0), "missing")
        .when(n_rows > col("n_lines"), "repeated")
        .when(n_rows > col("n_readable"), "unreadable")
        .when(size_bytes != col("loaded_bytes"), "size")
    )
    return doc_stats.select(
        "doc",
        problem.alias("problem"),
        "n_rows",
        "n_lines",
        "loaded_bytes",
        "size_bytes",
    ).filter(col("problem").isNotNull())


def reconcile_reports(
    profiles: DataFrame, dominant: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return one row of corpus and report totals that raises on evaluation if they do not match.

    `profiles` must have a row for every document, with an empty profile if it has no hits. Each
    report must count every document with hits exactly once.
    """
    counts = col("profile.n")
    n_top_keywords = size(counts) - size(array_remove(counts, array_max(counts)))
    corpus_stats = profiles.agg(
        count("*").alias("n_docs"),
        count_if(size(counts) == 0).alias("n_without_hits"),
        count_if(n_top_keywords > 1).alias("n_tied_first"),
        count_if(size(array_distinct(counts)) < size(counts)).alias("n_tied_any"),
        total(total_hits(col("profile"))).alias("n_hits"),
    )
    totals = corpus_stats.select(
        "n_docs",
        "n_without_hits",
        dominant.agg(total("n_docs")).scalar().alias("dominant_total"),
        rankings.agg(total("n_docs")).scalar().alias("ranking_total"),
        "n_tied_first",
        "n_tied_any",
        "n_hits",
    )
    expected = col("n_docs") - col("n_without_hits")
    totals_match = (col("dominant_total") == expected) & (
        col("ranking_total") == expected
    )
    error_message = format_string(
        "%d documents have a hit, but the dominant report counts %d and the ranking report %d",
        expected,
        "dominant_total",
        "ranking_total",
    )
    return totals.filter(assert_true(totals_match, error_message).isNull())


def audit_report_totals(corpus: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count the corpus once, build both reports, and reconcile their totals against the counts."""
    profiles = materialize(
        count_profiles(corpus, keywords, keep_misses=True), "profiles"
    )
    nonempty_profiles = profiles.filter(size("profile") > 0)
    dominant = ranking.dominant_histogram(
        ranking.select_profile_winners(nonempty_profiles)
    )
    rankings = ranking.signature_histogram(ranking.rank_signature(nonempty_profiles))
    return reconcile_reports(profiles, dominant, rankings)


def match_rule_comparison(corpus: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return `n_hits`, `n_docs` and `n_wins` per keyword and matching rule, including zero counts.

    'consuming' is the rule used by the reports, 'plain' counts non-overlapping substrings without
    removing them, and 'word' counts whole-word matches, where a word is a run of letters.
    """
    keywords = validate_keywords(keywords)
    folded, words = col("folded"), col("words")
    hits_by_rule = (
        col("hits"),
        array(
            *(
                count_deletions(folded, remove_occurrences(folded, keyword), keyword)
                for keyword in keywords
            )
        ),
        array(
            *(size(words) - size(array_remove(words, keyword)) for keyword in keywords)
        ),
    )
    rule_hits_map = map_from_arrays(lit(list(MATCH_RULES)), array(*hits_by_rule))
    # Rows without a consuming hit can be dropped because they cannot match under the other rules.
    profiles = (
        with_hits(corpus.select("doc", "text"), keywords)
        .withColumn("folded", T.fold_case("text"))
        .withColumn("words", T.extract_words(folded))
        .select("doc", explode(rule_hits_map).alias("match_rule", "hits"))
        .groupBy("doc", "match_rule")
        .agg(sum_hits(keywords))
        .select("match_rule", hits_to_profile(col("hits"), keywords).alias("profile"))
    )
    counts = ranking.explode_profiles(
        profiles.withColumn("best", get_top_entry(col("profile")))
    )
    keyword_rule_pairs = create_keywords_df(corpus.sparkSession, keywords).withColumn(
        "match_rule", explode(lit(list(MATCH_RULES)))
    )
    return (
        counts.unionByName(keyword_rule_pairs, allowMissingColumns=True)
        .groupBy("match_rule", "keyword")
        .agg(
            total("n").alias("n_hits"),
            count("n").alias("n_docs"),
            count_if(col("best.keyword") == col("keyword")).alias("n_wins"),
        )
    )


def visible_text_counts(corpus: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count hits per document and keyword with markup (`n_raw`) and with tags stripped (`n_visible`)."""

    def sum_hits_where(visible: bool) -> Column:
        return total(when(col("visible") == visible, col("n")))

    # Filtering first is safe: stripping a tag only splits text, so it cannot create a new match.
    text_variants = create_map(lit(False), "folded", lit(True), T.strip_tags("folded"))
    texts = filter_lines(corpus, keywords).select(
        "doc", explode(text_variants).alias("visible", "text")
    )
    return (
        keyword_counts(texts, keywords, ["doc", "visible"])
        .groupBy("doc", "keyword")
        .agg(
            sum_hits_where(False).alias("n_raw"),
            sum_hits_where(True).alias("n_visible"),
        )
    )


def keyword_host_words(
    corpus: DataFrame, keywords: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the most frequent words containing each keyword, with their `share` of all such words."""
    keywords = validate_keywords(keywords)
    word = col("word")
    word_counts = (
        extract_keyword_tokens(corpus, keywords)
        .select("doc", explode(T.extract_words("token")).alias("word"))
        .filter(T.contains_any(word, keywords))
        .groupBy("word", "doc")
        .count()
        .groupBy("word")
        .agg(F.sum("count").alias("n"), count("*").alias("n_docs"))
        .withColumn("keyword", explode(T.find_contained_keywords(word, keywords)))
    )
    word_counts = materialize(word_counts, "host-words")
    totals = word_counts.groupBy("keyword").agg(F.sum("n").alias("n_all"))
    share = (col("n") / col("n_all")).alias("share")
    return (
        top_per_group(word_counts, ["keyword"], [desc("n"), "word"], limit)
        .join(totals, "keyword")
        .select("keyword", "place", "word", "n", "n_docs", share)
    )

"""Per-document top keywords, rankings and their histograms, from a `(doc, keyword, n)` count table.

A document has at most one row per keyword here, so even the largest document is a small group.
`by` names the columns that identify a document or, for histograms, additional grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    inline_outer,
    size,
    sort_array,
    struct,
)

from keytally.functions.profiles import (
    SortOrder,
    TiePolicy,
    format_entry,
    signature,
    get_top_entry,
)


def rekey_by_doc(counts: DataFrame) -> DataFrame:
    """Return one `(doc, entry)` row per count, with the entry formatted as `keyword-n`."""
    return counts.select("doc", format_entry("keyword", "n").alias("entry"))


def keyword_profile(
    counts: DataFrame, by: Sequence[str] = ("doc",), drop_repeats: bool = False
) -> DataFrame:
    """Collect each document's counts into `(doc, profile)`; `drop_repeats` deduplicates equal rows."""
    collect_fn = collect_set if drop_repeats else collect_list
    profile = sort_array(collect_fn(struct("keyword", "n")))
    return counts.groupBy(*by).agg(profile.alias("profile"))


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Explode `profile` into one `(keyword, n)` row per entry."""
    # With a plain `inline`, Spark infers a filter on the profile and evaluates it two more times.
    entries = profiles.select("*", inline_outer("profile")).drop("profile")
    return entries.filter(col("keyword").isNotNull())


def dominant_keyword(counts: DataFrame, by: Sequence[str] = ("doc",)) -> DataFrame:
    """Return each document's `(doc, keyword, n)` with the most hits, breaking ties alphabetically."""
    top_entry = F.min(struct((-col("n")).alias("rank"), "keyword", "n")).alias("best")
    return counts.groupBy(*by).agg(top_entry).select(*by, "best.keyword", "best.n")


def select_profile_winners(profiles: DataFrame) -> DataFrame:
    """Replace `profile` with its top `(keyword, n)`, like `dominant_keyword` but without a shuffle."""
    top_entries = profiles.withColumn("profile", get_top_entry(col("profile")))
    return top_entries.select("*", "profile.keyword", "profile.n").drop("profile")


def collapse_ties(counts: DataFrame, by: Sequence[str] = ("doc",)) -> DataFrame:
    """Keep the alphabetically last `keyword` per document and count, listing the rest in `dropped`."""
    tie_groups = counts.groupBy(*by, "n").agg(
        sort_array(collect_list("keyword")).alias("tied")
    )
    return tie_groups.select(
        *by,
        "n",
        element_at("tied", -1).alias("keyword"),
        array_join(F.slice("tied", 1, size("tied") - 1), ",").alias("dropped"),
    )


def rank_signature(
    profiles: DataFrame, order: SortOrder = "desc", ties: TiePolicy = "keep"
) -> DataFrame:
    """Replace `profile` with its `signature`, the comma-separated keywords in rank order."""
    ranked = profiles.withColumn("signature", signature(col("profile"), order, ties))
    return ranked.drop("profile")


def dominant_histogram(winners: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the documents in which each keyword is dominant, as `(keyword, n_docs)`."""
    return winners.groupBy(*by, "keyword").agg(count("*").alias("n_docs"))


def signature_histogram(signatures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the documents that share each ranking, as `(signature, n_docs)`."""
    return signatures.groupBy(*by, "signature").agg(count("*").alias("n_docs"))

"""The dominant-keyword and ranking reports as lazy plans: one corpus scan, two shuffles of counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, explode, lit

from keytally.functions.profiles import SortOrder, TiePolicy, signature, get_top_entry
from keytally.keywords import DEFAULT_KEYWORDS, validate_keywords
from keytally.operators import ranking
from keytally.operators.counting import count_profiles


def dominant_report(
    corpus: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the documents in which each keyword is the most frequent, as `(keyword, n_docs)`.

    `by` also groups the report by document-level columns, such as language.
    """
    profiles = count_profiles(corpus, keywords, [*by, "doc"])
    return ranking.dominant_histogram(ranking.select_profile_winners(profiles), by)


def ranking_report(
    corpus: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    order: SortOrder = "desc",
    ties: TiePolicy = "keep",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the documents that share each keyword ranking, as `(signature, n_docs)`."""
    profiles = count_profiles(
        corpus, validate_keywords(keywords, reserved=","), [*by, "doc"]
    )
    return ranking.signature_histogram(
        ranking.rank_signature(profiles, order, ties), by
    )


def build_combined_reports(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return both reports as `(report, label, n_docs)`. Rankings are descending and keep ties."""
    profile = col("profile")
    labels = create_map(
        lit("dominant"),
        get_top_entry(profile)["keyword"],
        lit("ranking"),
        signature(profile),
    )
    return (
        profiles.select(*by, explode(labels).alias("report", "label"))
        .groupBy(*by, "report", "label")
        .agg(count("*").alias("n_docs"))
    )


def select_dominant_report(reports: DataFrame) -> DataFrame:
    """Select the dominant-keyword rows of `build_combined_reports`, renaming `label` to `keyword`."""
    dominant_rows = reports.filter(col("report") == "dominant").drop("report")
    return dominant_rows.withColumnRenamed("label", "keyword")


def select_ranking_report(reports: DataFrame) -> DataFrame:
    """Select the ranking rows of `build_combined_reports`, renaming `label` to `signature`."""
    ranking_rows = reports.filter(col("report") == "ranking").drop("report")
    return ranking_rows.withColumnRenamed("label", "signature")

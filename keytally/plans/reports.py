"""Main jobs: count keywords in a corpus once, then publish any of the downstream stages.

An output directory contains `count_table` (a Parquet table of `(doc, profile)` rows), one directory
of text files per stage (see `keytally.sources.exports`), and a `_SUCCESS` marker once all are complete.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytally.execution import run_concurrently
from keytally.functions.profiles import SortOrder, TiePolicy, validate_ranking
from keytally.keywords import DEFAULT_KEYWORDS, validate_keywords
from keytally.operators import lexicon, ranking, reports
from keytally.operators.counting import count_profiles
from keytally.sources import exports, storage
from keytally.sources.corpus import DocPattern, read_corpus, scan_corpus_in_parts
from keytally.sources.tables import write_table

COUNT_STAGES = ("counts",)
DOMINANT_STAGES = ("counts", "winners", "dominant")
RANKING_STAGES = ("counts", "profiles", "ranking")
REPORT_STAGES = ("counts", "dominant", "ranking")
ALL_STAGES = ("counts", "winners", "profiles", "dominant", "ranking")

# Spark keeps metadata in memory for every input file, so larger directory trees are ingested in batches.
FILES_PER_PART = 500_000

# Keywords contain no whitespace, so only stages that include document names can have records to quarantine.
_WRITERS = {
    "counts": exports.write_counts,
    "winners": partial(exports.write_winners, strict=True),
    "profiles": exports.write_profiles,
    "dominant": partial(exports.write_dominant, strict=True),
    "ranking": partial(exports.write_ranking, strict=True),
}


@dataclass(frozen=True)
class ReportStages:
    """Exposes each stage as a typed DataFrame derived from one persisted profiles table."""

    profiles: DataFrame
    order: SortOrder = "desc"
    ties: TiePolicy = "keep"

    @property
    def counts(self) -> DataFrame:
        """`(doc, keyword, n)` for every keyword with a hit."""
        return ranking.explode_profiles(self.profiles)

    @property
    def winners(self) -> DataFrame:
        """`(doc, keyword, n)` for each document's most frequent keyword."""
        return ranking.select_profile_winners(self.profiles)

    @property
    def dominant(self) -> DataFrame:
        """`(keyword, n_docs)`: the number of documents in which each keyword is the most frequent."""
        return ranking.dominant_histogram(self.winners)

    @property
    def ranking(self) -> DataFrame:
        """`(signature, n_docs)`: the number of documents with each ranking signature."""
        signatures = ranking.rank_signature(self.profiles, self.order, self.ties)
        return ranking.signature_histogram(signatures)

    def write(self, stage: str, path: str) -> None:
        """Write one stage in its text format."""
        _WRITERS[stage](getattr(self, stage), path)


def write_stages(
    corpus: DataFrame,
    output: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    stages: Sequence[str] = ALL_STAGES,
    order: SortOrder = "desc",
    ties: TiePolicy = "keep",
) -> ReportStages:
    """Count keywords in the corpus and publish the selected stages to `output`, which must not exist."""
    keywords = checked_keywords(keywords, stages)
    validate_ranking(order, ties)
    storage.assert_path_absent(corpus.sparkSession, output)
    return _publish(corpus, output, keywords, stages, order, ties)


def ingest_corpus(
    spark: SparkSession,
    source: str,
    destination: str,
    doc_pattern: DocPattern | None = None,
    files_per_part: int = FILES_PER_PART,
) -> DataFrame:
    """Ingest a directory of page files into a new `(doc, text)` table, one row per line, and return it."""
    storage.assert_path_absent(spark, destination)
    for batch in scan_corpus_in_parts(spark, source, doc_pattern, files_per_part):
        batch.write.options(**storage.UNMARKED).mode("append").parquet(destination)
    storage.mark_success(spark, destination)
    return read_corpus(spark, destination, "table")


def folder_reports(
    spark: SparkSession,
    source: str,
    output: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    doc_pattern: DocPattern | None = None,
) -> ReportStages:
    """Ingest a directory of page files into `output/corpus`, then publish its counts and both reports."""
    keywords = checked_keywords(keywords, REPORT_STAGES)
    storage.assert_path_absent(spark, output)
    corpus = ingest_corpus(spark, source, f"{output}/corpus", doc_pattern)
    return _publish(corpus, output, keywords, REPORT_STAGES, "desc", "keep")


def multi_list_reports(
    corpus: DataFrame, keyword_lists: DataFrame, output: str
) -> DataFrame:
    """Build both reports for each valid keyword list in one scan, as `(list_id, report, label, n_docs)`.

    Text output is written to `dominant/list_id=N` and `ranking/list_id=N`. Lists that fail validation
    are written to the `refused` table with the reason, and do not block the others.
    """
    spark = corpus.sparkSession
    storage.assert_path_absent(spark, output)
    validated_lists = lexicon.validate_keyword_lists(keyword_lists)
    terms = lexicon.keyword_lists_to_terms(
        validated_lists.filter(col("reason").isNull())
    )
    profiles = ranking.keyword_profile(
        lexicon.count_terms(corpus, terms), ["list_id", "doc"]
    )
    group_keys = ["list_id"]
    combined_reports = write_table(
        reports.build_combined_reports(profiles, group_keys), f"{output}/report_table"
    )
    writes = [
        partial(
            write_table,
            validated_lists.filter(col("reason").isNotNull()),
            f"{output}/refused",
        ),
        partial(
            _WRITERS["dominant"],
            reports.select_dominant_report(combined_reports),
            f"{output}/dominant",
            group_keys,
        ),
        partial(
            _WRITERS["ranking"],
            reports.select_ranking_report(combined_reports),
            f"{output}/ranking",
            group_keys,
        ),
    ]
    run_concurrently(spark, writes)
    storage.mark_success(spark, output)
    return combined_reports


def checked_keywords(keywords: Sequence[str], stages: Sequence[str]) -> tuple[str, ...]:
    """Validate the stage names and return the keywords, rejecting any that contain a stage's delimiter."""
    if unknown := set(stages) - set(ALL_STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {ALL_STAGES}")
    uses_comma_delimiter = "profiles" in stages or "ranking" in stages
    return validate_keywords(keywords, reserved="/," if uses_comma_delimiter else "/")


def _publish(
    corpus: DataFrame,
    output: str,
    keywords: Sequence[str],
    stages: Sequence[str],
    order: SortOrder,
    ties: TiePolicy,
) -> ReportStages:
    spark = corpus.sparkSession
    profiles = write_table(count_profiles(corpus, keywords), f"{output}/count_table")
    result = ReportStages(profiles, order, ties)
    run_concurrently(
        spark, (partial(result.write, stage, f"{output}/{stage}") for stage in stages)
    )
    storage.mark_success(spark, output)
    return result

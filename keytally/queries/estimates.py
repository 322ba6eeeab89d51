"""Fast approximate queries over the corpus and its uploads."""

from pyspark.sql import DataFrame, SparkSession

from keytally.keywords import DEFAULT_KEYWORDS
from keytally.operators import sketches
from keytally.sources.scratch import new_scratch_path
from keytally.sources.tables import read_table, write_table


def approx_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct tokens per folder and in the whole corpus."""
    return sketches.approx_vocabulary(read_table(spark, tables, "page_lines"))


def approx_frequent_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Find candidate keywords: tokens that account for at least 0.1% of the corpus."""
    return sketches.approx_frequent_tokens(read_table(spark, tables, "page_lines"))


def approx_keyword_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cumulative distinct page count per keyword from stored daily sketches."""
    daily_sketches = sketches.build_reach_sketches(
        read_table(spark, tables, "page_uploads"), DEFAULT_KEYWORDS
    )
    return sketches.keyword_reach(
        write_table(daily_sketches, new_scratch_path(spark, "reach"))
    )


def sampled_dominant_report(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the dominant-keyword report from a 10% sample of pages."""
    lines = read_table(spark, tables, "page_lines")
    return sketches.sampled_dominant_report(lines, DEFAULT_KEYWORDS)

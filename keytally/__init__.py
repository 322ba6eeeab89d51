"""Keyword analytics over large document collections, on PySpark."""

from keytally.keywords import DEFAULT_KEYWORDS, validate_keywords
from keytally.operators.counting import keyword_counts
from keytally.operators.reports import dominant_report, ranking_report
from keytally.sources.corpus import read_corpus

__all__ = [
    "DEFAULT_KEYWORDS",
    "dominant_report",
    "keyword_counts",
    "ranking_report",
    "read_corpus",
    "validate_keywords",
]

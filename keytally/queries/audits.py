"""Data quality checks for the corpus load, report totals and keyword matching false positives."""

from pyspark.sql import DataFrame, SparkSession

from keytally.keywords import DEFAULT_KEYWORDS
from keytally.operators import audits
from keytally.queries import sql
from keytally.sources.tables import read_table

CORPUS_LOAD_CHECK_SQL = f"""
WITH loads AS (
  SELECT doc, count(line_no) AS n_rows, count(DISTINCT line_no) AS n_lines,
         (coalesce(sum(strlen(text)), 0) + count(line_no))::BIGINT AS loaded_bytes,
         count(text) AS n_readable, max(size_bytes) AS size_bytes,
         count(page_files.doc) > 0 AS listed
  FROM page_lines FULL JOIN page_files USING (doc) GROUP BY doc)
SELECT doc,
       CASE WHEN NOT listed THEN 'unlisted'
            WHEN n_rows = 0 AND size_bytes IS DISTINCT FROM 0 THEN 'missing'
            WHEN n_rows > n_lines THEN 'repeated'
            WHEN n_rows > n_readable THEN 'unreadable'
            WHEN size_bytes <> loaded_bytes THEN 'size' END AS problem,
       n_rows, n_lines, loaded_bytes, size_bytes
FROM loads WHERE problem IS NOT NULL AND NOT {sql.IS_HELPER_FILE}"""


def corpus_load_check(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the corpus with the file listing to find missing, truncated or duplicated pages."""
    return audits.corpus_load_check(
        read_table(spark, tables, "page_lines"), read_table(spark, tables, "page_files")
    )


REPORT_TOTALS_AUDIT_SQL = f"""{sql.PAGE_CTES}
SELECT count(*) AS n_docs, count(*) - count(winner) AS n_without_hits,
       count(winner) AS dominant_total, count(desc_kept) AS ranking_total,
       count(*) FILTER (winner <> split_part(desc_collapsed, ',', 1)) AS n_tied_first,
       count(*) FILTER (desc_kept <> desc_collapsed) AS n_tied_any,
       coalesce(sum(n_hits), 0)::BIGINT AS n_hits
FROM (SELECT DISTINCT doc FROM page_lines) LEFT JOIN docs USING (doc)"""


def report_totals_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile both reports with the corpus; fail unless each page with a hit is counted exactly once."""
    return audits.audit_report_totals(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


_WORDS = f"(SELECT doc, unnest({sql.words_sql('lower(text)')}) AS word FROM page_lines)"

MATCH_RULE_COMPARISON_SQL = f"""{sql.PAGE_CTES},
by_rule AS (
  SELECT 'consuming' AS match_rule, doc, keyword, n FROM counts
  UNION ALL
  SELECT 'plain', doc, keyword, sum(len(string_split(lower(text), keyword)) - 1)
  FROM page_lines JOIN terms ON contains(lower(text), keyword) GROUP BY ALL
  UNION ALL
  SELECT 'word', doc, keyword, count(*) FROM {_WORDS} JOIN terms ON word = keyword GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY match_rule, doc ORDER BY n DESC, keyword) AS place
  FROM by_rule)
SELECT match_rule, keyword, coalesce(sum(n), 0)::BIGINT AS n_hits, count(doc) AS n_docs,
       count(*) FILTER (place = 1) AS n_wins
FROM (SELECT unnest(['consuming', 'plain', 'word']) AS match_rule, keyword FROM terms)
LEFT JOIN placed USING (match_rule, keyword) GROUP BY ALL"""


def match_rule_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare counts and winners across consuming, substring and whole-word matching."""
    return audits.match_rule_comparison(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


_RAW_AND_VISIBLE = """
    SELECT doc, false AS visible, text FROM page_lines
    UNION ALL
    SELECT doc, true, regexp_replace(text, '<[^>]*>', ' ', 'g') FROM page_lines"""

VISIBLE_TEXT_COUNTS_SQL = f"""{sql.keyword_count_ctes(_RAW_AND_VISIBLE)}
SELECT doc, keyword, count(*) FILTER (NOT visible) AS n_raw, count(*) FILTER (visible) AS n_visible
FROM hits GROUP BY ALL"""


def visible_text_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Show how much markup inflates each page's counts."""
    return audits.visible_text_counts(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


KEYWORD_HOST_WORDS_SQL = f"""{sql.PAGE_CTES},
hosts AS (
  SELECT keyword, word, count(*) AS n, count(DISTINCT doc) AS n_docs
  FROM {_WORDS} JOIN terms ON contains(word, keyword) GROUP BY ALL)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, word) AS place,
       word, n, n_docs, n / sum(n) OVER (PARTITION BY keyword) AS share
FROM hosts QUALIFY place <= 20"""


def keyword_host_words(spark: SparkSession, tables: str) -> DataFrame:
    """List the 20 most frequent words containing each keyword, to help identify false positives."""
    return audits.keyword_host_words(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )

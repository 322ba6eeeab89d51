"""Queries on the positions of the default keywords within each page."""

from pyspark.sql import DataFrame, SparkSession

from keytally.keywords import DEFAULT_KEYWORDS
from keytally.operators import positions
from keytally.queries import sql
from keytally.sources.tables import read_table

KEYWORD_IN_CONTEXT_SQL = f"""{sql.PAGE_CTES},
numbered AS (
  SELECT *, generate_subscripts(pieces, 1) AS token_no, unnest(pieces) AS token
  FROM (SELECT doc, line_no, {sql.tokens("text")} AS pieces FROM page_lines))
SELECT doc, line_no, token_no, keyword, token,
       coalesce(array_to_string(pieces[greatest(token_no - 3, 1):token_no - 1], ' '), '')
         AS left_context,
       coalesce(array_to_string(pieces[token_no + 1:token_no + 3], ' '), '') AS right_context
FROM numbered JOIN terms ON contains(lower(token), keyword)"""


def keyword_in_context(spark: SparkSession, tables: str) -> DataFrame:
    """Build a concordance: every token that contains a keyword, with its left and right context."""
    return positions.keyword_in_context(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


SECTION_KEYWORD_COUNTS_SQL = f"""{sql.PAGE_CTES},
headings AS (
  SELECT DISTINCT doc, line_no, trim(regexp_replace(text, '<[^>]*>', '', 'g'), ' ') AS heading
  FROM page_lines WHERE regexp_matches(lower(text), '<h2[> ]'))
SELECT hits.doc, coalesce(headings.line_no, least(first_heading - 1, 0)) AS section_line, keyword,
       heading, count(*) AS n
FROM hits ASOF LEFT JOIN headings ON hits.doc = headings.doc AND hits.line_no >= headings.line_no
LEFT JOIN (SELECT doc, min(line_no) AS first_heading FROM headings GROUP BY doc) AS firsts
  ON hits.doc = firsts.doc
GROUP BY ALL"""


def section_keyword_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the keywords in each section of each page."""
    lines = read_table(spark, tables, "page_lines")
    return positions.section_keyword_counts(lines, DEFAULT_KEYWORDS)


KEYWORD_PROXIMITY_SQL = f"""{sql.keyword_count_ctes(by="doc, line_no")},
near AS (
  SELECT own.keyword, other.keyword AS other_keyword,
         count(DISTINCT (own.doc, own.line_no)) AS n_near,
         count(*) FILTER (own.line_no = other.line_no) AS n_same_line
  FROM (SELECT *, line_no + unnest(range(-3, 4)) AS nearby FROM counts) AS own
  JOIN counts AS other ON other.doc = own.doc AND other.line_no = own.nearby GROUP BY ALL)
SELECT keyword, other_keyword, coalesce(n_lines, 0) AS n_lines, coalesce(n_near, 0) AS n_near,
       coalesce(n_same_line, 0) AS n_same_line
FROM (SELECT a.keyword, b.keyword AS other_keyword FROM terms AS a JOIN terms AS b ON a.turn <> b.turn)
LEFT JOIN (SELECT keyword, count(*) AS n_lines FROM counts GROUP BY keyword) USING (keyword)
LEFT JOIN near USING (keyword, other_keyword)"""


def keyword_proximity(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often each keyword occurs within three lines of each other keyword."""
    return positions.keyword_proximity(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


KEYWORD_PASSAGES_SQL = f"""{sql.keyword_count_ctes(by="doc, line_no")},
gaps AS (
  SELECT *, line_no - lag(line_no) OVER (PARTITION BY doc, keyword ORDER BY line_no) AS gap
  FROM counts),
numbered AS (
  SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY doc, keyword ORDER BY line_no) AS passage
  FROM gaps)
SELECT doc, keyword, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS n_lines,
       sum(n)::BIGINT AS n_hits
FROM numbered GROUP BY doc, keyword, passage"""


def keyword_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize hits into passages per page and keyword, splitting on gaps of over three lines."""
    return positions.keyword_passages(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )

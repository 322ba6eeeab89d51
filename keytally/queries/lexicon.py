"""Keyword counts and derived statistics for the large keyword list in the `lexicon` table."""

from pyspark.sql import DataFrame, SparkSession

from keytally.keywords import DEFAULT_KEYWORDS
from keytally.learning import affinity, cover, groups, similarity, strengths
from keytally.operators import lexicon, pairs, sketches, standings
from keytally.operators.counting import count_documents
from keytally.queries import sql
from keytally.sources.scratch import new_scratch_path
from keytally.sources.tables import read_table, write_table


def _load_lexicon_counts(spark: SparkSession, tables: str) -> DataFrame:
    return lexicon.lexicon_counts(
        read_table(spark, tables, "page_lines"), read_table(spark, tables, "lexicon")
    )


LEXICON_COUNTS_SQL = f"{sql.LEXICON_PAGE_CTES} SELECT doc, keyword, n FROM counts"


def lexicon_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each lexicon keyword per page and write the count table."""
    return write_table(
        _load_lexicon_counts(spark, tables), new_scratch_path(spark, "lexicon-counts")
    )


_TOGETHER_AND_ALONE = f"""
    WITH together(list_id, turn, keyword) AS ({sql.LEXICON_TERMS_SQL})
    SELECT list_id, turn, keyword FROM together UNION ALL SELECT turn, 1, keyword FROM together"""

LEXICON_COVERAGE_SQL = f"""{sql.keyword_count_ctes(terms=_TOGETHER_AND_ALONE)}
SELECT keyword, count(doc) FILTER (list_id = 0) AS n_hits,
       count(DISTINCT doc) FILTER (list_id = 0) AS n_docs,
       count(doc) FILTER (list_id > 0) AS n_alone,
       CASE WHEN n_hits = 0 AND n_alone = 0 THEN 'unused'
            WHEN n_hits < n_alone THEN 'shadowed' ELSE 'ok' END AS status
FROM terms LEFT JOIN hits USING (list_id, keyword) GROUP BY keyword"""


def lexicon_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report which keywords never occur and which are shadowed by earlier keywords in the list."""
    return lexicon.lexicon_coverage(
        read_table(spark, tables, "page_lines"), read_table(spark, tables, "lexicon")
    )


DOMINANT_THEME_SQL = f"""{sql.LEXICON_PAGE_CTES},
themes AS (
  SELECT lower(keyword) AS keyword, first(coalesce(theme, 'none') ORDER BY term_id) AS theme
  FROM lexicon GROUP BY ALL),
totals AS (
  SELECT doc, theme, sum(n)::BIGINT AS n, count(*) AS n_keywords
  FROM counts JOIN themes USING (keyword) GROUP BY ALL)
SELECT doc, theme, n, n_keywords, n / sum(n) OVER (PARTITION BY doc) AS share
FROM totals QUALIFY row_number() OVER (PARTITION BY doc ORDER BY n DESC, theme) = 1"""


def dominant_theme(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate keyword counts by theme and return each page's dominant theme."""
    return lexicon.dominant_theme(
        _load_lexicon_counts(spark, tables), read_table(spark, tables, "lexicon")
    )


TOP_DOCUMENTS_SQL = f"""{sql.LEXICON_PAGE_CTES}
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, doc) AS place, doc, n,
       n / sum(n) OVER (PARTITION BY keyword) AS share
FROM counts QUALIFY place <= 10"""


def top_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten pages by hit count for each keyword."""
    return standings.top_documents(lexicon_counts(spark, tables))


_N_DOCUMENTS = "(SELECT count(DISTINCT doc) FROM page_lines)"

DISTINCTIVE_KEYWORDS_SQL = f"""{sql.LEXICON_PAGE_CTES},
scored AS (
  SELECT *, n * ln({_N_DOCUMENTS} / count(*) OVER (PARTITION BY keyword)) AS score FROM counts)
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(score, 8) DESC, keyword) AS place,
       keyword, n, score
FROM scored QUALIFY place <= 3"""


def distinctive_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's top three keywords by TF-IDF score."""
    n_documents = count_documents(read_table(spark, tables, "page_lines"))
    return standings.distinctive_keywords(lexicon_counts(spark, tables), n_documents)


_PAIRS = f"""{sql.LEXICON_PAGE_CTES},
spread AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS n_docs FROM counts),
pairs AS (
  SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.n_docs AS n_a, b.n_docs AS n_b,
         count(*) AS n_both
  FROM spread AS a JOIN spread AS b ON a.doc = b.doc AND a.keyword <> b.keyword GROUP BY ALL)"""

KEYWORD_COOCCURRENCE_SQL = f"""{_PAIRS}
SELECT keyword_a, keyword_b, n_both, n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * {_N_DOCUMENTS} / (n_a * n_b) AS lift
FROM pairs WHERE keyword_a < keyword_b"""


def keyword_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute page co-occurrence counts, Jaccard similarity and lift for keyword pairs."""
    n_documents = count_documents(read_table(spark, tables, "page_lines"))
    return pairs.keyword_cooccurrence(_load_lexicon_counts(spark, tables), n_documents)


KEYWORD_GROUPS_SQL = f"""{_PAIRS},
links AS (SELECT * FROM pairs WHERE n_both >= 2 AND 4 * n_both >= n_a + n_b - n_both),
reach(keyword, member) AS (
  SELECT keyword, keyword FROM counts
  UNION
  SELECT keyword, keyword_b FROM reach JOIN links ON member = keyword_a)
SELECT keyword, min(member) AS group_keyword, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE keyword_a = keyword) AS n_links
FROM reach GROUP BY keyword"""


def keyword_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group keywords into connected components, with an edge for each strongly co-occurring pair."""
    return groups.keyword_groups(_load_lexicon_counts(spark, tables))


_PICKS = "".join(
    f""",
pick_{step} AS MATERIALIZED (
  SELECT {step}::BIGINT AS pick_no, keyword, count(*) AS n_new
  FROM open_{step - 1} GROUP BY keyword ORDER BY n_new DESC, keyword LIMIT 1),
open_{step} AS MATERIALIZED (
  SELECT * FROM open_{step - 1}
  WHERE doc NOT IN (SELECT doc FROM counts JOIN pick_{step} USING (keyword)))"""
    for step in range(1, 11)
)

KEYWORD_COVER_SQL = f"""{sql.LEXICON_PAGE_CTES},
open_0 AS (SELECT doc, keyword FROM counts){_PICKS}
SELECT *, (sum(n_new) OVER (ORDER BY pick_no))::BIGINT AS n_covered
FROM ({" UNION ALL ".join(f"SELECT * FROM pick_{step}" for step in range(1, 11))})"""


def keyword_cover(spark: SparkSession, tables: str) -> DataFrame:
    """Greedily select ten keywords to maximize page coverage."""
    return cover.compute_greedy_cover(_load_lexicon_counts(spark, tables))


_STEPS = "".join(
    f""",
received_{step} AS MATERIALIZED (
  SELECT topic, doc, sum(weight * to_doc) AS affinity
  FROM weights_{step - 1} JOIN edges USING (keyword) GROUP BY ALL),
weights_{step} AS MATERIALIZED (
  SELECT topic, keyword, sum(affinity * to_keyword) / 2 + if(topic = keyword, 0.5, 0) AS weight
  FROM received_{step} JOIN edges USING (doc) GROUP BY topic, keyword)"""
    for step in range(1, 7)
)

TOPIC_AFFINITY_SQL = f"""{sql.LEXICON_PAGE_CTES},
edges AS MATERIALIZED (
  SELECT doc, keyword, n / sum(n) OVER (PARTITION BY keyword) AS to_doc,
         n / sum(n) OVER (PARTITION BY doc) AS to_keyword
  FROM counts),
weights_0 AS (
  SELECT keyword AS topic, keyword, 1::DOUBLE AS weight
  FROM ({sql.keyword_list_sql()}) AS topics(list_id, turn, keyword)){_STEPS}
SELECT topic, doc, affinity FROM received_6"""


def topic_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Score each page's affinity to each default keyword using personalized PageRank.

    A page can have an affinity to a keyword that it never mentions.
    """
    return affinity.topic_affinity(lexicon_counts(spark, tables), DEFAULT_KEYWORDS)


def keyword_strengths(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a strength score for each keyword from all within-page rankings."""
    return strengths.keyword_strengths(_load_lexicon_counts(spark, tables))


def approx_count_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of each keyword's per-page count, to detect keyword stuffing."""
    return sketches.approx_count_quantiles(_load_lexicon_counts(spark, tables))


def approx_similar_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Find each page's approximate nearest neighbour by keyword distribution."""
    return similarity.find_similar_profiles(_load_lexicon_counts(spark, tables))

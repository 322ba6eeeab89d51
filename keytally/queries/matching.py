"""Queries that expose each stage of tokenization and keyword matching as a table."""

from pyspark.sql import DataFrame, SparkSession

from keytally.keywords import DEFAULT_KEYWORDS
from keytally.operators import counting, lexicon, tokens
from keytally.queries import sql
from keytally.sources.storage import get_input_size
from keytally.sources.tables import read_table

TOKENIZE_SQL = f"SELECT doc, unnest({sql.tokens('text')}) AS token FROM page_lines"


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per token in the corpus, with its page."""
    return tokens.tokenize(read_table(spark, tables, "page_lines"))


FOLD_CASE_SQL = f"""
SELECT lower(spelling) AS token, count(*) AS n, count(DISTINCT doc) AS n_docs,
       count(DISTINCT spelling) AS n_spellings
FROM ({TOKENIZE_SQL}) AS tokens(doc, spelling) GROUP BY ALL"""


def fold_case(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lowercased vocabulary with each token's frequencies and number of case variants."""
    lines = read_table(spark, tables, "page_lines")
    n_partitions = get_input_size(lines).bytes // tokens.PART_BYTES + 1
    return tokens.vocabulary(
        lines, max(n_partitions, spark.sparkContext.defaultParallelism)
    )


FILTER_TOKENS_SQL = f"""{sql.PAGE_CTES}
SELECT doc, token FROM tokens SEMI JOIN terms ON contains(token, keyword)"""


def filter_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lowercased tokens that contain a keyword."""
    return tokens.extract_keyword_tokens(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


MATCH_KEYWORDS_SQL = (
    f"{sql.PAGE_CTES} SELECT doc, line_no, token_no, hit_no, keyword FROM hits"
)


def match_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return every hit with its line and token position, so counts can be traced to their source."""
    return counting.match_keywords(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


JOIN_KEYWORDS_SQL = f"""{sql.LEXICON_PAGE_CTES}
SELECT doc, token, keyword
FROM (SELECT DISTINCT token FROM tokens) JOIN terms ON contains(token, keyword)
JOIN tokens USING (token)"""


def join_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Join each token to every lexicon keyword it contains as a substring."""
    return lexicon.join_keywords(
        read_table(spark, tables, "page_lines"), read_table(spark, tables, "lexicon")
    )

"""Queries that apply page inserts, updates and deletes to the corpus and its keyword counts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytally.keywords import DEFAULT_KEYWORDS
from keytally.operators import uploads
from keytally.plans.upserts import CorpusTable, CountTable
from keytally.queries import sql
from keytally.sources.scratch import new_scratch_path
from keytally.sources.tables import read_table

SECOND_BATCH_FROM = datetime(2025, 3, 15, tzinfo=UTC)

CORPUS_UPSERT_SQL = f"""
SELECT doc, line_no, text FROM page_lines ANTI JOIN page_uploads USING (doc)
UNION ALL
SELECT doc, line_no, line FROM ({sql.numbered_lines_sql(sql.LATEST_UPLOADS, "body")})"""


def corpus_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Load the corpus into a table, merge all uploads into it, and return the result."""
    table = CorpusTable(spark, new_scratch_path(spark, "corpus"))
    table.create(read_table(spark, tables, "page_lines"))
    table.merge(read_table(spark, tables, "page_uploads"))
    return table.read()


COUNTS_UPSERT_SQL = (
    f"{sql.keyword_count_ctes(CORPUS_UPSERT_SQL)} SELECT doc, keyword, n FROM counts"
)


def counts_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Create the count table, merge the uploads into it in two batches, and return the result."""
    table = CountTable(spark, new_scratch_path(spark, "counts"))
    table.create(read_table(spark, tables, "page_lines"))
    uploads_df = read_table(spark, tables, "page_uploads")
    is_first_batch = col("received_at") < SECOND_BATCH_FROM
    table.merge(uploads_df.filter(is_first_batch))
    table.merge(uploads_df.filter(~is_first_batch))
    return table.read()


_BEFORE_AND_AFTER = f"""
    SELECT doc, false AS uploaded, text FROM page_lines
    UNION ALL
    SELECT doc, true, body FROM {sql.LATEST_UPLOADS}"""

WINNER_TRANSITIONS_SQL = f"""{sql.keyword_count_ctes(_BEFORE_AND_AFTER, by="doc, uploaded")},
states AS (
  SELECT DISTINCT doc, uploaded,
         if(uploaded AND text IS NULL, 'absent', coalesce(winner, 'none')) AS state
  FROM texts LEFT JOIN docs USING (doc, uploaded)),
moves AS (
  SELECT doc, coalesce(max(state) FILTER (NOT uploaded), 'absent') AS old_winner,
         first(state ORDER BY uploaded DESC) AS new_winner
  FROM states GROUP BY doc)
SELECT old_winner, new_winner, count(*) AS n_docs FROM moves GROUP BY ALL"""


def winner_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count pages by their dominant keyword before and after all uploads are applied."""
    return uploads.winner_transitions(
        read_table(spark, tables, "page_lines"),
        read_table(spark, tables, "page_uploads"),
        DEFAULT_KEYWORDS,
    )

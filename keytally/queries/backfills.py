"""Queries that backfill each streaming job from a table's historical data."""

from pyspark.sql import DataFrame, SparkSession

from keytally.queries import sql
from keytally.queries.reports import DOMINANT_REPORT_SQL, KEYWORD_COUNTS_SQL
from keytally.sources.scratch import new_scratch_path
from keytally.sources.tables import SCHEMAS, read_table, table_path
from keytally.streaming.backfill import backfill
from keytally.streaming.base import StreamJob
from keytally.streaming.ingest import UploadIngest
from keytally.streaming.reports import (
    StreamingCounts,
    StreamingDominantReport,
    StreamingRankingReport,
)
from keytally.streaming.timeline import DailyHits, WinnerChanges
from keytally.streaming.trending import TrendingKeywords


def _run_backfill(
    job: StreamJob, tables: str, table_name: str, in_order_of: str | None = None
) -> DataFrame:
    return backfill(
        job,
        table_path(tables, table_name),
        SCHEMAS[table_name],
        in_order_of=in_order_of,
    )


STREAM_INGEST_UPLOADS_SQL = f"""
SELECT upload_id, line_no, doc, line AS text
FROM ({sql.numbered_lines_sql(sql.DISTINCT_UPLOADS, "body")})"""


def stream_ingest_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest a stream of uploads into a page versions table with exactly-once semantics."""
    return _run_backfill(
        UploadIngest(spark, new_scratch_path(spark, "versions")), tables, "page_uploads"
    )


STREAM_KEYWORD_COUNTS_SQL = KEYWORD_COUNTS_SQL


def stream_keyword_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the count table from a stream of lines."""
    return _run_backfill(
        StreamingCounts(spark, new_scratch_path(spark, "live-counts")),
        tables,
        "page_lines",
    )


STREAM_DOMINANT_REPORT_SQL = DOMINANT_REPORT_SQL


def stream_dominant_report(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the dominant-keyword report as new lines change each page's top keyword."""
    job = StreamingDominantReport(spark, new_scratch_path(spark, "live-dominant"))
    return _run_backfill(job, tables, "page_lines")


STREAM_RANKING_REPORT_SQL = f"""
{sql.keyword_count_ctes(f"SELECT doc, body AS text FROM {sql.LATEST_UPLOADS}")}
SELECT desc_kept AS signature, count(*) AS n_docs FROM docs GROUP BY ALL"""


def stream_ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the ranking report from a stream of page inserts, updates and deletes."""
    job = StreamingRankingReport(spark, new_scratch_path(spark, "live-ranking"))
    return _run_backfill(job, tables, "page_uploads")


_DATED_UPLOADS = f"""
    SELECT upload_id, doc, modified_at, make_timestamp(epoch_us(modified_at))::DATE AS change_date,
           body AS text
    FROM {sql.DISTINCT_UPLOADS}"""

_ON_TIME = f"{_DATED_UPLOADS} WHERE epoch_us(received_at) - epoch_us(modified_at) <= 86400000000"

STREAM_DAILY_HITS_SQL = f"""{sql.keyword_count_ctes(_ON_TIME)}
SELECT change_date, keyword, count(*) AS n_hits, count(DISTINCT upload_id) AS n_uploads
FROM hits GROUP BY ALL"""


def stream_daily_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate keyword hits by modification date, dropping duplicate and late uploads."""
    job = DailyHits(spark, new_scratch_path(spark, "daily-hits"))
    return _run_backfill(job, tables, "page_uploads", in_order_of="received_at")


STREAM_WINNER_CHANGES_SQL = f"""{sql.keyword_count_ctes(_ON_TIME, by="upload_id")},
versions AS (
  SELECT *, if(text IS NULL, 'absent', coalesce(winner, 'none')) AS new_winner
  FROM texts LEFT JOIN docs USING (upload_id))
SELECT upload_id, doc,
       lag(new_winner, 1, 'absent') OVER (PARTITION BY doc ORDER BY modified_at, upload_id)
         AS old_winner,
       new_winner
FROM versions QUALIFY old_winner <> new_winner"""


def stream_winner_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Emit an event whenever an upload changes a page's dominant keyword."""
    job = WinnerChanges(spark, new_scratch_path(spark, "winner-changes"))
    _run_backfill(job, tables, "page_uploads", in_order_of="received_at")
    return job.close()


STREAM_TRENDING_KEYWORDS_SQL = f"""{sql.keyword_count_ctes(_DATED_UPLOADS, sql.LEXICON_TERMS_SQL)},
windows AS (
  SELECT window_start, keyword, count(DISTINCT doc) AS n_docs
  FROM (SELECT change_date - unnest(range(7))::INT AS window_start, keyword, doc FROM hits)
  GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_docs DESC, keyword) AS place,
       keyword, n_docs
FROM windows QUALIFY place <= 5"""


def stream_trending_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Track the top five lexicon keywords by distinct page count over a seven-day sliding window."""
    lexicon = read_table(spark, tables, "lexicon")
    job = TrendingKeywords(spark, new_scratch_path(spark, "trending"), lexicon)
    return _run_backfill(job, tables, "page_uploads")

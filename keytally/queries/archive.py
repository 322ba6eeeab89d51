"""Queries that import, complete and compare earlier runs using their saved text output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keytally.operators import history
from keytally.plans import archive
from keytally.queries import sql
from keytally.sources import saved
from keytally.sources.scratch import new_scratch_path
from keytally.sources.tables import read_table

_COUNT_LINE = r"([^\t]+)/([^\t/]+)\t([0-9]{1,18})"

SCAN_COUNTS_SQL = f"""
SELECT run_id, parts.doc, parts.keyword, try_cast(parts.n AS BIGINT) AS n
FROM (SELECT run_id, regexp_extract(line, '{_COUNT_LINE}', ['doc', 'keyword', 'n']) AS parts
      FROM saved_counts WHERE regexp_full_match(line, '{_COUNT_LINE}'))"""


def scan_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Import saved count lines into a typed table."""
    lines = read_table(spark, tables, "saved_counts")
    return archive.import_counts(lines, new_scratch_path(spark, "import")).table


COUNT_LINE_QUARANTINE_SQL = rf"""
SELECT run_id, line,
       CASE WHEN line = '' THEN 'empty'
            WHEN NOT regexp_full_match(line, '[^\t]*\t[^\t]*') THEN 'fields'
            WHEN NOT regexp_matches(line, '^[^\t]+/[^\t/]+\t') THEN 'key'
            ELSE 'number' END AS reason,
       count(*) AS n_rows
FROM (SELECT run_id, coalesce(line, '') AS line FROM saved_counts)
WHERE NOT regexp_full_match(line, '{_COUNT_LINE}') GROUP BY ALL"""


def count_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """List the saved count lines that cannot be imported, with the rejection reason."""
    lines = read_table(spark, tables, "saved_counts")
    return archive.import_counts(lines, new_scratch_path(spark, "import")).quarantine


SCAN_WINNERS_SQL = """
SELECT run_id, regexp_extract(entry, '(?s)^(.+)-[0-9]+$', 1) AS keyword
FROM (SELECT run_id, trim(split_part(line, chr(9), 1), ' ') AS entry FROM saved_winners)
WHERE regexp_full_match(entry, '(?s).+-[0-9]+')"""


def scan_winners(spark: SparkSession, tables: str) -> DataFrame:
    """Import saved winner lines, extracting the keyword from each line."""
    lines = read_table(spark, tables, "saved_winners")
    return archive.import_winners(lines, new_scratch_path(spark, "import")).table


_ENTRY = r"[^\t,]+-[0-9]{1,18}"

_PROFILE_ENTRIES = rf"""
SELECT run_id, line_id, doc, entry_no, regexp_extract(entry, '(?s)^(.+)-', 1) AS keyword,
       try_cast(regexp_extract(entry, '[0-9]+$') AS BIGINT) AS n
FROM (
  SELECT *, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS entry
  FROM (SELECT run_id, row_number() OVER () AS line_id, split_part(line, chr(9), 1) AS doc,
               string_split(split_part(line, chr(9), 2), ',') AS entries
        FROM saved_profiles WHERE regexp_full_match(line, '[^\t]+\t,*{_ENTRY}(,+{_ENTRY})*,*')))
WHERE entry <> ''"""

SCAN_PROFILES_SQL = f"SELECT run_id, doc, keyword, n FROM ({_PROFILE_ENTRIES})"


def scan_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Import saved profile lines, exploded into typed count rows."""
    lines = read_table(spark, tables, "saved_profiles")
    return archive.import_profiles(lines, new_scratch_path(spark, "import")).table


_SAVED_RUNS = f"""
WITH counts AS (SELECT run_id, doc, keyword, max(n) AS n FROM ({SCAN_COUNTS_SQL}) GROUP BY ALL),
docs AS ({sql.ranking_sql("counts", "run_id, doc")})"""

SAVED_COUNTS_DOMINANT_REPORT_SQL = f"""{_SAVED_RUNS}
SELECT run_id, winner AS keyword, count(*) AS n_docs FROM docs GROUP BY ALL"""


def saved_counts_dominant_report(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each archived run's dominant-keyword report from its saved counts."""
    lines = read_table(spark, tables, "saved_counts")
    return archive.dominant_from_counts(lines, new_scratch_path(spark, "dominant"))


SAVED_COUNTS_RANKING_REPORT_SQL = f"""{_SAVED_RUNS}
SELECT run_id, asc_collapsed AS signature, count(*) AS n_docs FROM docs GROUP BY ALL"""


def saved_counts_ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each archived run's ranking report from its saved counts."""
    lines = read_table(spark, tables, "saved_counts")
    return archive.ranking_from_counts(lines, new_scratch_path(spark, "ranking"))


DOMINANT_HISTOGRAM_SQL = f"""
SELECT run_id, keyword, count(*) AS n_docs FROM ({SCAN_WINNERS_SQL}) GROUP BY ALL"""


def dominant_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each archived run's dominant-keyword report from its saved winners."""
    lines = read_table(spark, tables, "saved_winners")
    return archive.dominant_from_winners(lines, new_scratch_path(spark, "dominant"))


SIGNATURE_HISTOGRAM_SQL = f"""
WITH survivors AS (
  SELECT run_id, line_id, n, arg_max(keyword, entry_no) AS keyword
  FROM ({_PROFILE_ENTRIES}) GROUP BY ALL),
signatures AS (
  SELECT run_id, line_id, string_agg(keyword, ',' ORDER BY n) AS signature
  FROM survivors GROUP BY ALL)
SELECT run_id, signature, count(*) AS n_docs FROM signatures GROUP BY ALL"""


def signature_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each archived run's ranking report from its saved profiles."""
    lines = read_table(spark, tables, "saved_profiles")
    return archive.ranking_from_profiles(lines, new_scratch_path(spark, "ranking"))


MERGE_SAVED_REPORTS_SQL = r"""
WITH runs AS (
  SELECT run_id, report,
         array_to_string(
           list_reverse(regexp_extract_all(split_part(line, chr(9), 1), '[^,]+')), ',') AS label,
         max(try_cast(split_part(line, chr(9), 2) AS BIGINT)) AS n_docs
  FROM saved_reports
  WHERE report IN ('dominant', 'ranking') AND regexp_full_match(line, '[^\t]*\t[0-9]{1,10}')
  GROUP BY ALL)
SELECT report, label, sum(n_docs)::BIGINT AS n_docs, count(*) AS n_runs
FROM runs WHERE label <> '' GROUP BY ALL"""


def merge_saved_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the reports of all archived runs, reversing rankings to descending frequency."""
    lines = read_table(spark, tables, "saved_reports")
    return archive.merge_reports(lines, new_scratch_path(spark, "merged"))


SAVED_RUN_DIFF_SQL = f"""{_SAVED_RUNS},
steps AS (
  SELECT doc, run_id, lag(run_id) OVER (PARTITION BY doc ORDER BY run_id) AS previous_run_id
  FROM docs QUALIFY previous_run_id IS NOT NULL)
SELECT steps.doc, steps.run_id, keyword, previous_run_id,
       max(if(counts.run_id = previous_run_id, n, 0)) AS n_before,
       max(if(counts.run_id = steps.run_id, n, 0)) AS n_after
FROM steps
JOIN counts ON counts.doc = steps.doc AND counts.run_id IN (steps.run_id, previous_run_id)
GROUP BY ALL HAVING n_before <> n_after"""


def saved_run_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Show how each page's counts changed from one archived run to the next."""
    return history.diff_runs(
        saved.scan_counts(read_table(spark, tables, "saved_counts")).valid
    )


RERANK_SAVED_RUNS_SQL = f"""
WITH counts AS (
  SELECT source, run_id, doc, keyword, max(n) AS n
  FROM (SELECT 'counts' AS source, * FROM ({SCAN_COUNTS_SQL})
        UNION ALL SELECT 'profiles', * FROM ({SCAN_PROFILES_SQL}))
  GROUP BY ALL)
SELECT source, run_id, desc_kept AS signature, count(*) AS n_docs
FROM ({sql.ranking_sql("counts", "source, run_id, doc")}) GROUP BY ALL"""


def rerank_saved_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each archived run's ranking by descending frequency, from its counts or profiles."""

    def rerank(source: str, job) -> DataFrame:
        lines = read_table(spark, tables, f"saved_{source}")
        report = job(
            lines, new_scratch_path(spark, "reranked"), order="desc", ties="keep"
        )
        return report.select(lit(source).alias("source"), "*")

    counts_report = rerank("counts", archive.ranking_from_counts)
    return counts_report.union(rerank("profiles", archive.rerank_profiles))


_RUN_COUNTS = f"""
  SELECT run_id, parts.doc, parts.keyword, try_cast(parts.n AS BIGINT) AS n
  FROM (SELECT run_id, regexp_extract(line, '{_COUNT_LINE}', ['doc', 'keyword', 'n']) AS parts
        FROM saved_runs WHERE stage = 'counts' AND regexp_full_match(line, '{_COUNT_LINE}'))"""

SAVED_REPORT_TOTALS_SQL = rf"""
WITH labels AS (
  SELECT run_id, stage, split_part(line, chr(9), 1),
         max(try_cast(split_part(line, chr(9), 2) AS BIGINT)) AS n
  FROM saved_runs WHERE regexp_full_match(line, '[^\t]+\t[0-9]{{1,10}}') GROUP BY ALL),
totals AS (
  SELECT run_id, (sum(n) FILTER (stage = 'dominant'))::BIGINT AS dominant_total,
         (sum(n) FILTER (stage = 'ranking'))::BIGINT AS ranking_total
  FROM labels GROUP BY ALL),
docs AS (SELECT run_id, count(DISTINCT doc) AS n_docs FROM ({_RUN_COUNTS}) GROUP BY ALL)
SELECT run_id, dominant_total, ranking_total, n_docs,
       CASE WHEN dominant_total IS NULL OR ranking_total IS NULL THEN 'incomplete'
            WHEN dominant_total <> ranking_total THEN 'reports_differ'
            WHEN n_docs <> dominant_total THEN 'counts_differ' ELSE 'ok' END AS status
FROM (SELECT DISTINCT run_id FROM saved_runs)
LEFT JOIN totals USING (run_id) LEFT JOIN docs USING (run_id)"""


def saved_report_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile document totals across each archived run's two reports and its counts."""
    return archive.check_totals(
        read_table(spark, tables, "saved_runs"), new_scratch_path(spark, "totals")
    )


_WINNER_LINE = r"([^\t]+)-([0-9]{1,18})\t[^\t]*"

SAVED_LOST_DOCUMENTS_SQL = f"""
WITH winners AS (
  SELECT run_id, doc, first(keyword ORDER BY n DESC, keyword) AS keyword, max(n) AS n
  FROM ({_RUN_COUNTS}) GROUP BY ALL),
saved AS (
  SELECT run_id, regexp_extract(line, '{_WINNER_LINE}', 1) AS keyword,
         try_cast(regexp_extract(line, '{_WINNER_LINE}', 2) AS BIGINT) AS n, count(*) AS n_lines
  FROM saved_runs WHERE stage = 'winners' AND regexp_full_match(line, '{_WINNER_LINE}') GROUP BY ALL)
SELECT run_id, doc, keyword, n, count(*) OVER (PARTITION BY run_id, keyword, n) AS n_expected,
       coalesce(n_lines, 0) AS n_saved
FROM winners LEFT JOIN saved USING (run_id, keyword, n)
WHERE run_id IN (SELECT run_id FROM saved) QUALIFY n_saved < n_expected"""


def saved_lost_documents(spark: SparkSession, tables: str) -> DataFrame:
    """List the pages that an archived run may have lost between its counts and winners stages."""
    lines = read_table(spark, tables, "saved_runs")
    return archive.trace_lost_documents(lines, new_scratch_path(spark, "suspects"))

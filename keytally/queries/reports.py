"""End-to-end queries that build and write the count table and the dominant and ranking reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from keytally.functions.names import is_tsv_safe, extract_host
from keytally.keywords import DEFAULT_KEYWORDS
from keytally.operators import counting, reports
from keytally.plans import reports as jobs
from keytally.plans.resumable import ReportFolder
from keytally.queries import sql
from keytally.sources import exports
from keytally.sources.corpus import scan_lines
from keytally.sources.scratch import new_scratch_path
from keytally.sources.tables import read_table, table_path

# Replaces the default keyword list in `rerun_reports`.
REVISED_KEYWORDS = ("sports", "culture", "history")

# Substrings common in prose on any subject, for tables that lack the default keywords.
PROSE_KEYWORDS = ("tion", "that", "ther", "ent")

_EXPORTABLE_PAGES = (
    r"SELECT * FROM page_lines WHERE NOT regexp_matches(doc, '[\t\n\r]')"
)


def _read_exportable_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_lines").filter(is_tsv_safe(col("doc")))


KEYWORD_COUNTS_SQL = f"{sql.PAGE_CTES} SELECT doc, keyword, n FROM counts"


def keyword_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each keyword per page and write the count table."""
    lines = read_table(spark, tables, "page_lines")
    return jobs.write_stages(
        lines, new_scratch_path(spark, "counts"), stages=jobs.COUNT_STAGES
    ).counts


DOMINANT_REPORT_SQL = f"""{sql.PAGE_CTES}
SELECT winner AS keyword, count(*) AS n_docs FROM docs GROUP BY ALL"""


def dominant_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the page count per dominant keyword, along with the `counts` and `winners` stages."""
    lines = read_table(spark, tables, "page_lines")
    output_path = new_scratch_path(spark, "dominant")
    return jobs.write_stages(lines, output_path, stages=jobs.DOMINANT_STAGES).dominant


RANKING_REPORT_SQL = f"""{sql.PAGE_CTES}
SELECT desc_kept AS signature, count(*) AS n_docs FROM docs GROUP BY ALL"""


def ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the page count per ranking signature (most frequent keyword first, ties kept)."""
    lines = read_table(spark, tables, "page_lines")
    output_path = new_scratch_path(spark, "ranking")
    return jobs.write_stages(lines, output_path, stages=jobs.RANKING_STAGES).ranking


RANKING_REPORT_ASC_SQL = f"""{sql.PAGE_CTES}
SELECT asc_collapsed AS signature, count(*) AS n_docs FROM docs GROUP BY ALL"""


def ranking_report_asc(spark: SparkSession, tables: str) -> DataFrame:
    """Write the page count per ranking signature (least frequent keyword first, ties collapsed)."""
    lines = read_table(spark, tables, "page_lines")
    output_path = new_scratch_path(spark, "ranking")
    return jobs.write_stages(
        lines, output_path, stages=jobs.RANKING_STAGES, order="asc", ties="collapse"
    ).ranking


WRITE_STAGES_SQL = f"""{sql.keyword_count_ctes(_EXPORTABLE_PAGES)}
SELECT 'counts' AS stage, doc || '/' || keyword || chr(9) || n AS line FROM counts
UNION ALL
SELECT 'winners', winner || '-' || n || chr(9) || winner || '-' || n FROM docs
UNION ALL
SELECT 'profiles', doc || chr(9) || profile || ',,' FROM docs
UNION ALL
SELECT 'dominant', winner || chr(9) || count(*) FROM docs GROUP BY winner
UNION ALL
SELECT 'ranking', asc_collapsed || ',' || chr(9) || count(*) FROM docs GROUP BY asc_collapsed"""


def write_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all five stages as text and read every line back as `(stage, line)`."""
    output_path = new_scratch_path(spark, "stages")
    jobs.write_stages(
        _read_exportable_lines(spark, tables), output_path, order="asc", ties="collapse"
    )
    stage_dfs = (
        scan_lines(spark, f"{output_path}/{stage}").select(lit(stage), "text")
        for stage in jobs.ALL_STAGES
    )
    return reduce(DataFrame.union, stage_dfs).toDF("stage", "line")


RERUN_REPORTS_SQL = (
    sql.keyword_count_ctes(terms=sql.keyword_list_sql(REVISED_KEYWORDS))
    + sql.COMBINED_REPORTS_SQL
)


def rerun_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite the reports using a revised keyword list, stopping after the counts and resuming."""
    source_path = table_path(tables, "page_lines")
    output_path = new_scratch_path(spark, "reruns")
    folder = ReportFolder(spark, output_path)
    run = partial(folder.run, source_path, "table", stages=jobs.REPORT_STAGES)
    run(DEFAULT_KEYWORDS)
    run(REVISED_KEYWORDS, replace=True, count_only=True)
    run(REVISED_KEYWORDS, replace=True)
    return folder.read()


RERUN_RANKING_STAGES_SQL = f"""{sql.PAGE_CTES}
SELECT 'counts' AS stage, doc || '/' || keyword AS record_key, n::VARCHAR AS record_value FROM counts
UNION ALL
SELECT 'profiles', doc, profile || ',,' FROM docs
UNION ALL
SELECT 'ranking', asc_collapsed || ',', count(*)::VARCHAR FROM docs GROUP BY asc_collapsed"""


def rerun_ranking_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite a ranking report using the opposite sort order and tie handling, and read it back."""
    folder = ReportFolder(spark, new_scratch_path(spark, "reruns"))
    run = partial(
        folder.run,
        table_path(tables, "page_lines"),
        "table",
        stages=jobs.RANKING_STAGES,
    )
    run(order="desc", ties="keep")
    run(order="asc", ties="collapse", replace=True)
    return folder.records()


PACK_COUNTS_SQL = (
    f"{sql.PAGE_CTES} SELECT doc || '/' || keyword AS packed_key, n FROM counts"
)


def pack_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count table keyed by its composite export key, `doc/keyword`."""
    lines = read_table(spark, tables, "page_lines")
    return exports.pack_counts(counting.keyword_counts(lines, DEFAULT_KEYWORDS))


WRITE_TSV_SQL = f"""{sql.PAGE_CTES}
SELECT doc || '/' || keyword AS key, n::VARCHAR AS value FROM counts"""


def write_tsv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the count table as unsorted TSV and read it back as `(key, value)`."""
    counts = counting.keyword_counts(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )
    output_path = new_scratch_path(spark, "export")
    exports.write_tsv(exports.pack_counts(counts), output_path, "packed_key", "n")
    return exports.read_tsv(spark, output_path)


SORT_BY_KEY_SQL = f"""{sql.keyword_count_ctes(_EXPORTABLE_PAGES)}
SELECT doc || '/' || keyword AS packed_key, n, row_number() OVER (ORDER BY packed_key) AS line_no
FROM counts"""


def sort_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Export the count table globally sorted by key and read it back with line numbers."""
    counts = counting.keyword_counts(
        _read_exportable_lines(spark, tables), DEFAULT_KEYWORDS
    )
    output_path = new_scratch_path(spark, "export")
    exports.write_counts(counts, output_path)
    return exports.read_tsv_in_order(spark, output_path).select(
        col("key").alias("packed_key"), col("value").cast("long").alias("n"), "line_no"
    )


_SOUND_LISTS = r"""
    SELECT list_id, generate_subscripts(keywords, 1), lower(unnest(keywords)) FROM keyword_lists
    WHERE len(keywords) = (
      SELECT count(DISTINCT lower(keyword)) FROM unnest(keywords) AS listed(keyword)
      WHERE regexp_full_match(keyword, '[^, \t\n\r\f]+'))"""

MULTI_LIST_REPORTS_SQL = f"""{sql.keyword_count_ctes(terms=_SOUND_LISTS, by="list_id, doc")}
SELECT list_id, 'dominant' AS report, winner AS label, count(*) AS n_docs FROM docs GROUP BY ALL
UNION ALL
SELECT list_id, 'ranking', desc_kept, count(*) FROM docs GROUP BY ALL"""


def multi_list_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Write both reports for every valid user-supplied keyword list in a single scan."""
    return jobs.multi_list_reports(
        read_table(spark, tables, "page_lines"),
        read_table(spark, tables, "keyword_lists"),
        new_scratch_path(spark, "lists"),
    )


_DOCUMENTS = "SELECT doc_id, coalesce(lang, 'unknown') AS lang, text FROM documents"

LANGUAGE_DOMINANT_REPORT_SQL = f"""
{sql.keyword_count_ctes(_DOCUMENTS, sql.keyword_list_sql(PROSE_KEYWORDS), by="doc_id, lang")}
SELECT lang, winner AS keyword, count(*) AS n_docs FROM docs GROUP BY ALL"""


def language_dominant_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the dominant-keyword report per language from a table of whole documents."""
    documents = read_table(spark, tables, "documents").select(
        col("doc_id").alias("doc"),
        coalesce("lang", lit("unknown")).alias("lang"),
        "text",
    )
    return reports.dominant_report(documents, PROSE_KEYWORDS, by=["lang"])


_CRAWLED_PAGES = """
    SELECT page_id, coalesce(regexp_extract(lower(url), '://([^/?#]*)', 1), '') AS site, html AS text
    FROM pages"""

SITE_RANKING_REPORT_SQL = f"""
{sql.keyword_count_ctes(_CRAWLED_PAGES, sql.keyword_list_sql(PROSE_KEYWORDS), by="page_id, site")}
SELECT site, desc_kept AS signature, count(*) AS n_docs FROM docs GROUP BY ALL"""


def site_ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ranking report per site from a table of crawled pages."""
    pages = read_table(spark, tables, "pages").select(
        col("page_id").alias("doc"),
        extract_host("url").alias("site"),
        col("html").alias("text"),
    )
    return reports.ranking_report(pages, PROSE_KEYWORDS, by=["site"])

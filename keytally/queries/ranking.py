"""Per-page dominant keywords, rankings and cross-page comparisons for the default keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from keytally.functions.profiles import format_profile, signature
from keytally.keywords import DEFAULT_KEYWORDS
from keytally.operators import counting, ranking, standings
from keytally.queries import sql
from keytally.sources.scratch import new_scratch_path
from keytally.sources.tables import read_table, write_table


def _load_counts(spark: SparkSession, tables: str) -> DataFrame:
    return counting.keyword_counts(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


def _load_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return counting.count_profiles(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


REKEY_BY_DOC_SQL = (
    f"{sql.PAGE_CTES} SELECT doc, keyword || '-' || n AS entry FROM counts"
)


def rekey_by_doc(spark: SparkSession, tables: str) -> DataFrame:
    """Format each count as a `keyword-n` entry keyed by page."""
    return ranking.rekey_by_doc(_load_counts(spark, tables))


DOMINANT_KEYWORD_SQL = f"{sql.PAGE_CTES} SELECT doc, winner AS keyword, n FROM docs"


def dominant_keyword(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's most frequent keyword and its count."""
    return ranking.select_profile_winners(_load_profiles(spark, tables))


KEYWORD_PROFILE_SQL = f"{sql.PAGE_CTES} SELECT doc, profile, n_keywords FROM docs"


def keyword_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each page's counts into a `keyword-n,keyword-n` profile string."""
    return _load_profiles(spark, tables).select(
        "doc",
        format_profile(col("profile")).alias("profile"),
        size("profile").cast("long").alias("n_keywords"),
    )


COLLAPSE_TIES_SQL = f"""{sql.PAGE_CTES}
SELECT doc, n, survivor AS keyword,
       coalesce(string_agg(tied, ',' ORDER BY tied) FILTER (tied <> survivor), '') AS dropped
FROM (SELECT doc, n, keyword AS tied, max(keyword) OVER (PARTITION BY doc, n) AS survivor FROM counts)
GROUP BY ALL"""


def collapse_ties(spark: SparkSession, tables: str) -> DataFrame:
    """Return the retained and dropped keywords for each tie in a collapsed ranking."""
    return ranking.collapse_ties(_load_counts(spark, tables))


RANK_SIGNATURE_ASC_SQL = (
    f"{sql.PAGE_CTES} SELECT doc, asc_collapsed AS signature FROM docs"
)


def rank_signature_asc(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each page's keywords from least to most frequent, with ties collapsed."""
    return ranking.rank_signature(_load_profiles(spark, tables), "asc", "collapse")


RANK_SIGNATURE_DESC_SQL = (
    f"{sql.PAGE_CTES} SELECT doc, desc_kept AS signature FROM docs"
)


def rank_signature_desc(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each page's keywords from most to least frequent, with ties kept."""
    return ranking.rank_signature(_load_profiles(spark, tables), "desc", "keep")


RANK_SIGNATURES_SQL = f"""{sql.PAGE_CTES}
SELECT doc, asc_kept, desc_kept, asc_collapsed, desc_collapsed FROM docs"""


def rank_signatures(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's ranking in both sort orders, with ties kept and with ties collapsed."""
    profile = col("profile")
    return _load_profiles(spark, tables).select(
        "doc",
        signature(profile, "asc", "keep").alias("asc_kept"),
        signature(profile, "desc", "keep").alias("desc_kept"),
        signature(profile, "asc", "collapse").alias("asc_collapsed"),
        signature(profile, "desc", "collapse").alias("desc_collapsed"),
    )


WINNER_MARGINS_SQL = f"""{sql.PAGE_CTES},
runners_up AS (
  SELECT doc, keyword AS runner_up, n AS n_second FROM counts
  QUALIFY row_number() OVER (PARTITION BY doc ORDER BY n DESC, keyword) = 2)
SELECT doc, winner, n, runner_up, n - coalesce(n_second, 0) AS margin, n / n_hits AS share
FROM docs LEFT JOIN runners_up USING (doc)"""


def winner_margins(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the dominant keyword's margin over the runner-up and its share of hits, per page."""
    return standings.winner_margins(_load_profiles(spark, tables))


RANKING_PEERS_SQL = f"""{sql.PAGE_CTES}
SELECT doc, desc_kept AS signature, n_hits::BIGINT AS n_hits, row_number() OVER peers AS place,
       count(*) OVER (PARTITION BY desc_kept) - 1 AS n_peers, first(doc) OVER peers AS lead_doc
FROM docs WINDOW peers AS (PARTITION BY desc_kept ORDER BY n_hits DESC, doc)"""


def ranking_peers(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the pages that share each ranking signature by total hits."""
    return standings.ranking_peers(_load_profiles(spark, tables))


CONSENSUS_RANKING_SQL = f"""{sql.PAGE_CTES},
duels AS (
  SELECT own.keyword, terms.keyword AS rival, count(*) FILTER (own.n > coalesce(other.n, 0)) AS won
  FROM counts AS own
  JOIN terms ON terms.keyword <> own.keyword
  LEFT JOIN counts AS other ON other.doc = own.doc AND other.keyword = terms.keyword
  GROUP BY ALL),
records AS (
  SELECT terms.keyword, coalesce(sum(duels.won), 0)::BIGINT AS points,
         count(*) FILTER (duels.won > coalesce(reverse.won, 0)) AS n_beaten
  FROM terms
  LEFT JOIN duels ON duels.keyword = terms.keyword
  LEFT JOIN duels AS reverse ON reverse.keyword = duels.rival AND reverse.rival = duels.keyword
  GROUP BY ALL)
SELECT keyword, points, row_number() OVER (ORDER BY points DESC, keyword) AS place, n_beaten
FROM records"""


def consensus_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the per-page rankings into one by Borda count, weighting all pages equally."""
    return standings.consensus_ranking(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


_CELLS = ", ".join(
    f"count(*) FILTER (keyword = '{k}') AS {k}" for k in DEFAULT_KEYWORDS
)

KEYWORD_MATRIX_SQL = f"""{sql.PAGE_CTES}
SELECT doc, {_CELLS}, count(keyword) AS n_hits
FROM (SELECT doc FROM page_lines UNION SELECT doc FROM page_files) LEFT JOIN hits USING (doc)
WHERE NOT {sql.IS_HELPER_FILE} GROUP BY doc"""


def keyword_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Write the dense page-by-keyword matrix, including empty files and pages without hits."""
    lines = read_table(spark, tables, "page_lines")
    listing = read_table(spark, tables, "page_files")
    matrix = standings.keyword_matrix(lines, listing, DEFAULT_KEYWORDS)
    return write_table(matrix, new_scratch_path(spark, "matrix"))


KEYWORD_DENSITY_SQL = f"""{sql.PAGE_CTES}
SELECT doc, keyword, n, n_tokens, 1000 * n / n_tokens AS per_thousand,
       cume_dist() OVER (PARTITION BY keyword ORDER BY per_thousand) AS standing
FROM counts JOIN (SELECT doc, count(*) AS n_tokens FROM tokens GROUP BY doc) USING (doc)"""


def keyword_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hits per thousand tokens and each page's percentile (`cume_dist`) per keyword."""
    return standings.keyword_density(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )


FOLDER_ROLLUP_SQL = f"""{sql.PAGE_CTES},
folders AS (
  SELECT doc, winner, left(doc, size) AS folder
  FROM (SELECT doc, winner, unnest(range(1, length(doc) + 1)) AS size FROM docs)
  WHERE doc[size] = '/' AND doc[size - 1] <> '/' AND doc[size + 1] <> '/')
SELECT folder, keyword, sum(n)::BIGINT AS n_hits, count(*) AS n_docs,
       count(*) FILTER (keyword = winner) AS n_wins
FROM folders JOIN counts USING (doc) GROUP BY ALL"""


def folder_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up keyword totals and dominant-keyword counts to every level of the folder tree."""
    return standings.folder_rollup(_load_profiles(spark, tables))

"""DuckDB SQL fragments shared by the `*_SQL` reference queries.

They implement each rule step by step, without the optimizations used in the Spark plans.
"""

from collections.abc import Sequence

from keytally.keywords import DEFAULT_KEYWORDS


def tokens(text_expr: str) -> str:
    """Return a SQL expression that splits `text_expr` on whitespace into a list of tokens."""
    return rf"regexp_extract_all({text_expr}, '[^ \t\n\r\f]+')"


def words_sql(text_expr: str) -> str:
    """Return a SQL expression that extracts the words (runs of letters) in `text_expr` as a list."""
    return rf"regexp_extract_all({text_expr}, '\p{{L}}+')"


def numbered_lines_sql(relation: str, text_expr: str) -> str:
    """Return a query that explodes `text_expr` into lines, adding `line_no` and `line` to `relation`."""
    return rf"""
    SELECT * FROM (
      SELECT *, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
      FROM (SELECT *, string_split(regexp_replace({text_expr}, '\r\n?', chr(10), 'g'), chr(10)) AS pieces
            FROM {relation}))
    WHERE line <> '' OR line_no < len(pieces)"""


def keyword_list_sql(keywords: Sequence[str] = DEFAULT_KEYWORDS) -> str:
    """Return a `VALUES` clause for one keyword list, as `(list_id, turn, keyword)` rows."""
    rows = ", ".join(
        f"(0, {position}, '{keyword}')" for position, keyword in enumerate(keywords, 1)
    )
    return f"VALUES {rows}"


LEXICON_TERMS_SQL = """
    SELECT 0, row_number() OVER (ORDER BY min(term_id)), lower(keyword)
    FROM lexicon WHERE keyword <> '' GROUP BY lower(keyword)"""

DISTINCT_UPLOADS = "(SELECT DISTINCT * FROM page_uploads)"

LATEST_UPLOADS = """(
    SELECT * FROM page_uploads
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY modified_at DESC, upload_id DESC) = 1)"""

IS_HELPER_FILE = "regexp_matches(doc, '(^|/)[_.][^/]*$')"


def keyword_count_ctes(
    texts: str = "SELECT * FROM page_lines",
    terms: str = keyword_list_sql(),
    by: str = "doc",
) -> str:
    """Return a `WITH` clause that matches `terms` against `texts` and defines these CTEs:

    * `hits`: one row per hit, with the columns of `texts`, `token_no`, `hit_no` and `keyword`;
    * `counts`: the hit count `n`, grouped by `by` and `keyword`;
    * `docs`: per `by`, the `winner` and its `n`, `n_hits`, the `profile`, and the four signatures.

    Each recursive step of `walk` either removes one match from a token or advances to the next keyword.
    """
    return f"""
WITH RECURSIVE
terms(list_id, turn, keyword) AS ({terms}),
texts AS ({texts}),
tokens AS (
  SELECT * EXCLUDE (text, pieces), generate_subscripts(pieces, 1) AS token_no,
         unnest(pieces) AS token
  FROM (SELECT *, {tokens("lower(text)")} AS pieces FROM texts)),
walk(token, list_id, rest, turn, hit_no, hit) AS (
  SELECT DISTINCT token, list_id, token, 1::BIGINT, 0::BIGINT, NULL::VARCHAR
  FROM (SELECT DISTINCT token FROM tokens) JOIN terms ON contains(token, keyword)
  UNION ALL
  SELECT token, list_id,
         if(found > 0, left(rest, found - 1) || substr(rest, found + length(keyword)), rest),
         if(found > 0, turn, turn + 1), if(found > 0, hit_no + 1, hit_no),
         if(found > 0, keyword, NULL)
  FROM (SELECT *, instr(rest, keyword) AS found FROM walk JOIN terms USING (list_id, turn))),
hits AS (
  SELECT tokens.*, list_id, hit_no, hit AS keyword
  FROM tokens JOIN walk USING (token) WHERE hit IS NOT NULL),
counts AS (SELECT {by}, keyword, count(*) AS n FROM hits GROUP BY ALL),
docs AS ({ranking_sql("counts", by)})"""


def ranking_sql(counts_relation: str, by: str) -> str:
    """Return a query for each document's top keyword, profile and signatures from `(keyword, n)` rows."""
    return f"""
  SELECT {by}, first(keyword ORDER BY n DESC, keyword) AS winner, max(n) AS n,
         sum(n) AS n_hits, count(*) AS n_keywords,
         string_agg(keyword || '-' || n, ',' ORDER BY keyword) AS profile,
         string_agg(keyword, ',' ORDER BY n, keyword) AS asc_kept,
         string_agg(keyword, ',' ORDER BY n DESC, keyword) AS desc_kept,
         string_agg(keyword, ',' ORDER BY n) FILTER (survives) AS asc_collapsed,
         string_agg(keyword, ',' ORDER BY n DESC) FILTER (survives) AS desc_collapsed
  FROM (SELECT *, keyword = max(keyword) OVER (PARTITION BY {by}, n) AS survives FROM {counts_relation})
  GROUP BY {by}"""


PAGE_CTES = keyword_count_ctes()
LEXICON_PAGE_CTES = keyword_count_ctes(terms=LEXICON_TERMS_SQL)

COMBINED_REPORTS_SQL = """
SELECT 'dominant' AS report, winner AS label, count(*) AS n_docs FROM docs GROUP BY ALL
UNION ALL
SELECT 'ranking', desc_kept, count(*) FROM docs GROUP BY ALL"""

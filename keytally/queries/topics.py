"""Supervised and unsupervised queries for learning page topics."""

from pyspark.sql import DataFrame, SparkSession

from keytally.keywords import DEFAULT_KEYWORDS
from keytally.learning import classifier, clusters, neighbours, topics
from keytally.operators import labels
from keytally.queries import sql
from keytally.sources.scratch import new_scratch_path
from keytally.sources.tables import read_table, write_table


def _load_labels(spark: SparkSession, tables: str) -> DataFrame:
    return labels.get_document_labels(read_table(spark, tables, "page_labels"))


_LABELLED = """(
  SELECT doc, min(topic) AS label FROM page_labels SEMI JOIN page_lines USING (doc)
  WHERE topic IS NOT NULL GROUP BY doc)"""

WINNER_LABEL_AGREEMENT_SQL = f"""{sql.PAGE_CTES},
cells AS (
  SELECT label, coalesce(winner, 'none') AS winner, count(*) AS n_docs
  FROM {_LABELLED} LEFT JOIN docs USING (doc) GROUP BY ALL)
SELECT *, n_docs / sum(n_docs) OVER (PARTITION BY label) AS share_of_label,
       n_docs / sum(n_docs) OVER (PARTITION BY winner) AS share_of_winner
FROM cells"""


def winner_label_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix of dominant keywords against editor-assigned topic labels."""
    lines = read_table(spark, tables, "page_lines")
    return labels.winner_label_agreement(
        lines, _load_labels(spark, tables), DEFAULT_KEYWORDS
    )


KEYWORD_SUGGESTIONS_SQL = f"""
WITH labelled AS (
  SELECT *, count(*) OVER (PARTITION BY label) AS n_label, count(*) OVER () AS n_all
  FROM {_LABELLED}),
words AS (SELECT DISTINCT doc, unnest({sql.words_sql("lower(text)")}) AS word FROM page_lines),
cells AS (
  SELECT label, word, n_all, count(*)::HUGEINT AS a,
         sum(count(*)) OVER (PARTITION BY word) - a AS b, n_label - a AS c, n_all - a - b - c AS d
  FROM words JOIN labelled USING (doc) GROUP BY label, word, n_label, n_all),
scored AS (
  SELECT label, word, a::BIGINT AS n_docs,
         n_all * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) AS score
  FROM cells WHERE a >= 2 AND a * d > b * c)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(score, 6) DESC, word) AS place,
       word, n_docs, score
FROM scored QUALIFY place <= 20"""


def keyword_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest new keywords: each label's top 20 positively associated words by chi-squared score."""
    lines = read_table(spark, tables, "page_lines")
    return labels.keyword_suggestions(lines, _load_labels(spark, tables))


_ITERATIONS = "".join(
    f""",
assigned_{step} AS MATERIALIZED (
  SELECT doc, min(cluster_no) AS cluster_no
  FROM (SELECT doc, cluster_no, sum(pow(share - centre, 2)) AS distance
        FROM points JOIN centres_{step} USING (keyword) GROUP BY doc, cluster_no
        QUALIFY distance - min(distance) OVER (PARTITION BY doc) <= 1e-9)
  GROUP BY doc),
centres_{step + 1} AS MATERIALIZED (
  SELECT cluster_no, keyword, coalesce(avg(share), any_value(centre)) AS centre
  FROM centres_{step} LEFT JOIN assigned_{step} USING (cluster_no)
  LEFT JOIN points USING (doc, keyword) GROUP BY cluster_no, keyword)"""
    for step in range(11)
)

PROFILE_CLUSTERS_SQL = f"""{sql.PAGE_CTES},
points AS MATERIALIZED (
  SELECT doc, keyword, coalesce(n, 0) / n_hits AS share
  FROM (SELECT doc, n_hits, unnest({list(DEFAULT_KEYWORDS)}) AS keyword FROM docs)
  LEFT JOIN counts USING (doc, keyword)),
centres_0 AS (
  SELECT cluster_no, keyword, if(cluster_no = 5, 0.25, (cluster_no = turn)::INT)::DOUBLE AS centre
  FROM (SELECT *, unnest(range(1, 6)) AS cluster_no FROM terms)){_ITERATIONS}
SELECT doc, cluster_no, count(*) OVER (PARTITION BY cluster_no) AS cluster_size FROM assigned_10"""


def profile_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Run k-means on keyword distributions to separate single-topic pages from mixed-topic ones."""
    clustering = clusters.cluster_profiles(
        read_table(spark, tables, "page_lines"), DEFAULT_KEYWORDS
    )
    write_table(clustering.centres, new_scratch_path(spark, "centres"))
    return clustering.assignments


def topic_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a classifier on editor-assigned labels and predict a topic for every page."""
    lines = read_table(spark, tables, "page_lines")
    output_path = new_scratch_path(spark, "classifier")
    return classifier.topic_classifier(
        lines, _load_labels(spark, tables), output_path
    ).predictions


def discover_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a topic model without a keyword list, reporting each topic's top words and pages it dominates."""
    return topics.discover_topics(read_table(spark, tables, "page_lines"))


def keyword_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find words used in similar contexts to each lexicon keyword, for keyword expansion."""
    return neighbours.keyword_neighbours(
        read_table(spark, tables, "page_lines"), read_table(spark, tables, "lexicon")
    )

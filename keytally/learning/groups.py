"""Keyword grouping using connected components of the co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from keytally.operators.components import connected_components
from keytally.operators.joins import with_group_totals
from keytally.operators.pairs import count_keyword_pairs, with_document_counts
from keytally.sources.scratch import materialize


def keyword_groups(
    counts_df: DataFrame, min_docs: int = 2, min_jaccard: float = 0.25
) -> DataFrame:
    """Return `(keyword, group_keyword, group_size, n_links)` for every keyword with a hit.

    Two keywords are linked if they co-occur in at least `min_docs` documents and their document sets
    have a Jaccard similarity of at least `min_jaccard`. Each group is named after its first keyword.
    """
    meets_thresholds = (col("n_both") >= min_docs) & (
        col("n_both") >= min_jaccard * col("n_either")
    )
    edges_df = (
        with_document_counts(count_keyword_pairs(counts_df))
        .filter(meets_thresholds | (col("keyword_a") == col("keyword_b")))
        .select(col("keyword_a").alias("node"), col("keyword_b").alias("neighbour"))
    )
    edges_df = materialize(edges_df, "links")
    degrees_df = edges_df.groupBy("node").agg((count("*") - 1).alias("n_links"))
    groups_df = degrees_df.join(connected_components(edges_df), "node", "left").select(
        col("node").alias("keyword"),
        coalesce("component", "node").alias("group_keyword"),
        "n_links",
    )
    result_df = with_group_totals(
        groups_df, ["group_keyword"], "keyword", {"group_size": count("*")}
    )
    return result_df.select("keyword", "group_keyword", "group_size", "n_links")

"""Document-topic affinity using a random walk with restart over the keyword counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keytally.keywords import validate_keywords
from keytally.operators.joins import lookup
from keytally.sources.scratch import materialize


def topic_affinity(
    counts_df: DataFrame, topics: Sequence[str], steps: int = 6, restart: float = 0.5
) -> DataFrame:
    """Return `(topic, doc, affinity)` rows. A topic is a keyword with hits; its affinities sum to 1.

    All weight starts on the topic. Each step propagates weight from keywords to documents and back,
    in proportion to hits, then returns the fraction `restart` to the topic. A document's affinity is
    the weight it receives in the final step.

    Each step costs one pass over the counts, regardless of the number of keywords. `counts_df` is
    read twice, so it should be materialized.
    """
    topics = validate_keywords(topics)
    keyword = col("keyword")
    n = col("n")
    weight = col("weight")
    totals_df = materialize(
        counts_df.groupBy("keyword").agg(F.sum("n").alias("n_hits")), "totals"
    )
    to_doc_prob = n / col("n_hits")
    to_keyword_prob = n / F.sum("n").over(Window.partitionBy("doc"))
    edges_df = lookup(counts_df, totals_df, ["keyword"], spread="doc")
    edges_df = materialize(
        edges_df.select(
            "doc", "keyword", to_doc_prob.alias("out"), to_keyword_prob.alias("back")
        ),
        "edges",
    )

    def propagate_to_docs(weights_df: DataFrame) -> DataFrame:
        joined_df = lookup(edges_df, weights_df, ["keyword"], spread="doc")
        return joined_df.groupBy("topic", "doc").agg(
            F.sum(weight * col("out")).alias("affinity")
        )

    seeds_df = totals_df.filter(keyword.isin(*topics)).select(
        keyword.alias("topic"), "keyword"
    )
    weights_df = seeds_df.withColumn("weight", lit(1.0))
    for _ in range(steps - 1):
        doc_edges_df = propagate_to_docs(weights_df).join(edges_df, "doc")
        contribs_df = doc_edges_df.select(
            "topic", "keyword", (1 - restart) * col("affinity") * col("back")
        )
        grouped = (
            seeds_df.withColumn("weight", lit(restart))
            .union(contribs_df)
            .groupBy("topic", "keyword")
        )
        weights_df = materialize(
            grouped.agg(F.sum("weight").alias("weight")), "weights"
        )
    return propagate_to_docs(weights_df)

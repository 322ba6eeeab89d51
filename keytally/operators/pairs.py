"""Pairwise keyword statistics across documents.

A document with k keywords contributes k * k pairs, so pairs are never exploded per document.
Each task builds a document-by-keyword matrix and emits only its partial sums, whose number depends
on the keyword list rather than the corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from keytally.execution import register_module_by_value
from keytally.operators.matrices import build_profile_matrix
from keytally.operators.ranking import keyword_profile

register_module_by_value(__name__)

# Maximum number of document-by-keyword matrix cells that a task holds in memory at a time.
MAX_CELLS = 1 << 23

_SUMS = "keyword_a string, keyword_b string, n_both bigint, n_ahead bigint"


def _compute_pair_sums(profiles: pa.Array) -> Iterator[pa.RecordBatch]:
    matrix, keywords = build_profile_matrix(profiles)
    for keyword, hits in zip(keywords, matrix.T):
        doc_indices = np.flatnonzero(hits)
        hits_a = hits[doc_indices]
        hits_b = matrix[doc_indices]
        is_present = hits_b > 0
        n_both = is_present.sum(axis=0)
        n_ahead = (is_present & (hits_b < hits_a[:, None])).sum(axis=0)
        cooccurring_indices = np.flatnonzero(n_both)
        yield pa.record_batch(
            {
                "keyword_a": pa.repeat(keyword, len(cooccurring_indices)),
                "keyword_b": keywords.take(cooccurring_indices),
                "n_both": n_both[cooccurring_indices],
                "n_ahead": n_ahead[cooccurring_indices],
            }
        )


def _compute_partition_pair_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profiles = batch["profile"]
        n_keywords = pc.count_distinct(profiles.flatten().field("keyword")).as_py()
        chunk_size = max(MAX_CELLS // max(n_keywords, 1), 1)
        for start in range(0, len(profiles), chunk_size):
            yield from _compute_pair_sums(profiles.slice(start, chunk_size))


def count_keyword_pairs(counts: DataFrame) -> DataFrame:
    """Return one row per ordered pair of keywords that co-occur in a document, including self-pairs.

    `n_both` counts the documents containing both, and `n_ahead` those among them where `keyword_a`
    has strictly more hits.
    """
    partial_sums = (
        keyword_profile(counts)
        .select("profile")
        .mapInArrow(_compute_partition_pair_sums, _SUMS)
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("n_both", "n_ahead"))
    return partial_sums.groupBy("keyword_a", "keyword_b").agg(*sum_exprs)


def with_document_counts(pairs: DataFrame) -> DataFrame:
    """Add each keyword's document frequency (`n_a`, `n_b`) and the size of their union (`n_either`)."""
    doc_frequency = F.max(when(col("keyword_a") == col("keyword_b"), col("n_both")))
    with_counts = pairs.withColumns(
        {
            f"n_{side}": doc_frequency.over(Window.partitionBy(f"keyword_{side}"))
            for side in "ab"
        }
    )
    return with_counts.withColumn("n_either", col("n_a") + col("n_b") - col("n_both"))


def keyword_cooccurrence(counts: DataFrame, n_documents: int) -> DataFrame:
    """Return `n_both`, the `jaccard` index and `lift` per unordered pair of co-occurring keywords."""
    n_both = col("n_both").cast("double")
    return (
        with_document_counts(count_keyword_pairs(counts))
        .filter(col("keyword_a") < col("keyword_b"))
        .select(
            "keyword_a",
            "keyword_b",
            "n_both",
            (n_both / col("n_either")).alias("jaccard"),
            (n_both * n_documents / (col("n_a").cast("double") * col("n_b"))).alias(
                "lift"
            ),
        )
    )

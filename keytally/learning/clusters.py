"""K-means clustering of documents by keyword distribution.

Initial centroids and tie-breaking are deterministic, so cluster numbers are stable across runs:
one cluster per keyword, in list order, plus a final cluster for mixed documents.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    element_at,
    from_json,
    lit,
    transform,
    zip_with,
)

from keytally.functions.scalars import bind_once
from keytally.keywords import validate_keywords
from keytally.operators.counting import aggregate_hits
from keytally.sources.scratch import materialize

# Squared distances this close to the minimum are ties, so summation order cannot change assignments.
TIE_TOLERANCE = 1e-9


class ClusteringResult(NamedTuple):
    """`(doc, cluster_no, cluster_size)` assignments and `(cluster_no, keyword, share)` centroids."""

    assignments: DataFrame
    centres: DataFrame


def _find_nearest_centroid(features: Column, centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(features, centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    def argmin(distances: Column) -> Column:
        is_nearest = transform(
            distances, lambda d: d - array_min(distances) <= TIE_TOLERANCE
        )
        return array_position(is_nearest, True)

    return bind_once(transform(centroids, squared_distance), argmin)


def _with_centroids(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_col = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return df.withColumn("centres", centroids_col)


def cluster_profiles(
    corpus_df: DataFrame, keywords: Sequence[str], iterations: int = 10
) -> ClusteringResult:
    """Cluster documents that have at least one hit, using each keyword's share of hits as features.

    Documents with identical feature vectors are merged into one weighted point. Each iteration runs
    a single aggregation over those points and collects one row per cluster.
    """
    keywords = validate_keywords(keywords)
    indices = range(len(keywords))
    hits = [col("hits")[i] for i in indices]
    n_hits = sum(hits[1:], hits[0])
    features = array(*(n / n_hits for n in hits)).alias("mix")
    features_df = materialize(
        aggregate_hits(corpus_df, keywords).select("doc", features), "mixes"
    )
    points_df = materialize(features_df.groupBy("mix").count(), "points")

    nearest_cluster = _find_nearest_centroid(col("mix"), col("centres")).alias(
        "cluster_no"
    )
    size = F.sum("count")
    mean = array(*(F.sum(col("mix")[i] * col("count")) / size for i in indices))
    centroids = np.vstack(
        [np.eye(len(keywords)), np.full(len(keywords), 1 / len(keywords))]
    )
    for iteration in range(iterations + 1):
        cluster_stats_df = (
            _with_centroids(points_df, centroids)
            .groupBy(nearest_cluster)
            .agg(size, mean)
        )
        new_centroids = centroids.copy()
        sizes = [0] * len(centroids)
        for cluster_no, n_docs, centroid in cluster_stats_df.collect():
            new_centroids[cluster_no - 1], sizes[cluster_no - 1] = centroid, n_docs
        if iteration == iterations or np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids

    cluster_size = element_at(
        lit(np.array(sizes, np.int64)), col("cluster_no").cast("int")
    )
    centroid_data = {
        "cluster_no": np.repeat(np.arange(1, len(centroids) + 1), len(keywords)),
        "keyword": keywords * len(centroids),
        "share": centroids.ravel(),
    }
    assignments_df = _with_centroids(features_df, centroids).select(
        "doc", nearest_cluster
    )
    return ClusteringResult(
        assignments=assignments_df.withColumn("cluster_size", cluster_size),
        centres=corpus_df.sparkSession.createDataFrame(pa.table(centroid_data)),
    )

"""Find each document's approximate nearest neighbour by keyword profile.

The search uses an LSH forest (Bawa, Condie and Ganesan, 2005) over weighted MinHashes (Moulton and
Jiang, 2018). Each tree sorts all documents by a sequence of hashes, which places similar profiles
together, and is split into equal-sized leaves. Within a leaf, one matrix product finds every
document's best match. A dense region simply spans more leaves, so no document is dropped and task
size is unaffected by skew. Trees are added until they stop finding better neighbours.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when, xxhash64

from keytally.execution import register_module_by_value
from keytally.operators.matrices import build_profile_matrix, normalize_rows
from keytally.operators.ranking import keyword_profile
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

HASHES_PER_TREE = 12
LEAF_SIZE = 512

# Trees are built in waves. The last few of each wave are probes that test whether another is worthwhile.
TREES_PER_WAVE = 6
PROBE_TREES = 2
MAX_IMPROVED_SHARE = 0.02


def _with_tree_keys(
    trees: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a MinHash key per tree. Each hash samples a profile keyword, weighted by its squared hit count."""
    for batch in batches:
        entries = batch["profile"].flatten()
        keywords = entries.field("keyword").dictionary_encode()
        keyword_hashes = [
            zlib.crc32(keyword.encode()) for keyword in keywords.dictionary.to_pylist()
        ]
        rngs = (
            np.random.default_rng([trees.start, keyword_hash])
            for keyword_hash in keyword_hashes
        )
        samples = np.array(
            [rng.exponential(size=(len(trees), HASHES_PER_TREE)) for rng in rngs]
        )

        keyword_ids = keywords.indices.to_numpy()
        fingerprints = np.array(keyword_hashes).astype(np.uint16)[keyword_ids, None]
        weights = entries.field("n").to_numpy().astype(float)[:, None] ** 2
        lengths = batch["profile"].value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        for tree_index, tree in enumerate(trees):
            scaled_samples = samples[keyword_ids, tree_index] / weights
            is_min = scaled_samples == np.repeat(
                np.minimum.reduceat(scaled_samples, starts), lengths, axis=0
            )
            keys = np.maximum.reduceat(fingerprints * is_min, starts)
            keyed_batch = batch.append_column(
                "key", pa.array([key.tobytes() for key in keys])
            )
            yield keyed_batch.append_column("tree", pa.repeat(tree, len(batch)))


def _find_nearest_in_leaves(
    leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), leaf_size):
            leaf = batch.slice(start, leaf_size)
            vectors = normalize_rows(build_profile_matrix(leaf["profile"])[0])
            cosines = vectors @ vectors.T
            # Exclude self-matches by ID: a leaf that spans two trees can contain the same document twice.
            doc_ids = leaf["doc"].dictionary_encode().indices.to_numpy()
            cosines[doc_ids[:, None] == doc_ids[None, :]] = 0
            yield pa.record_batch(
                {
                    "doc": leaf["doc"],
                    "neighbour": leaf["doc"].take(cosines.argmax(axis=1)),
                    "cosine": np.minimum(cosines.max(axis=1), 1),
                    "tree": leaf["tree"],
                }
            )


def _search_trees(profiles: DataFrame, trees: range, leaf_size: int) -> DataFrame:
    doc_type = profiles.schema["doc"].dataType.simpleString()
    sort_keys = ["tree", "key", xxhash64("tree", "doc")]
    return (
        profiles.mapInArrow(
            partial(_with_tree_keys, trees),
            f"{profiles.schema.toDDL()}, key binary, tree bigint",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("key")
        .mapInArrow(
            partial(_find_nearest_in_leaves, leaf_size),
            f"doc {doc_type}, neighbour {doc_type}, cosine double, tree bigint",
        )
    )


def find_similar_profiles(
    counts: DataFrame,
    similarity_threshold: float = 0.8,
    tolerance: float = 0.05,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return `(doc, neighbour, cosine)`: the best match found per document and its exact cosine similarity.

    The search aims to get within `tolerance` of the true maximum if that is at least `similarity_threshold`.
    """
    profiles = materialize(keyword_profile(counts), "profiles")
    cosine = col("cosine")
    best_matches = None
    for first_tree in count(0, TREES_PER_WAVE):
        trees = range(first_tree, first_tree + TREES_PER_WAVE)
        baseline = when(col("tree") < trees.stop - PROBE_TREES, cosine).otherwise(0)
        candidates = (
            _search_trees(profiles, trees, leaf_size)
            .withColumn("before_trial", baseline)
            .drop("tree")
        )
        merged = (
            (
                candidates
                if best_matches is None
                else candidates.unionByName(best_matches)
            )
            .filter(cosine > 0)
            .groupBy("doc")
            .agg(
                F.max(struct("cosine", "neighbour")).alias("best"),
                F.max("before_trial").alias("before_trial"),
            )
            .select("doc", "best.neighbour", "best.cosine", "before_trial")
        )
        best_matches = materialize(merged, "neighbours")
        improved_count = count_if(cosine - col("before_trial") > tolerance)
        n_improved, n_similar = (
            best_matches.filter(cosine >= similarity_threshold)
            .agg(improved_count, F.count("*"))
            .first()
        )
        if n_improved <= MAX_IMPROVED_SHARE * n_similar:
            return best_matches.drop("before_trial")

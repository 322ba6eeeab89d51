"""Document quality scoring with a naive Bayes SVM (NBSVM) over hashed n-grams.

The class counts for the log-count ratios are aggregated over all labelled documents. The SVM is
trained in a single task on a bounded sample of them. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when, xxhash64

from keytally.execution import register_module_by_value
from keytally.llm import svm
from keytally.llm.arrays import (
    rebatch_by_bytes,
    flatten_code_points,
    all_unicode_characters,
    sorted_unique,
    split_words,
    hash_strings,
    hash_windows,
)
from keytally.llm.documents import select_id_and_text
from keytally.operators.joins import broadcast_if_small
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

FEATURE_BITS = 18
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)


class QualityModel(NamedTuple):
    """Per-feature log-count ratios and weights. `weights` has an extra last element, the bias."""

    ratios: np.ndarray
    weights: np.ndarray


class Featurizer:
    """Extracts hashed word n-grams and word-shape n-grams from text.

    A word shape consists of the first two and last two characters, with letters mapped to their
    case and digits to 0, plus a flag for repeating the previous word. Shapes generalise to unseen
    words.
    """

    def __init__(self):
        characters = all_unicode_characters()
        self._shape_of = np.arange(len(characters), dtype=np.uint32)
        for predicate, shape in (
            (pc.utf8_is_alpha, "a"),
            (pc.utf8_is_upper, "A"),
            (pc.utf8_is_numeric, "0"),
        ):
            self._shape_of[np.asarray(predicate(characters))] = ord(shape)

    def _shapes(self, words: pa.Array) -> np.ndarray:
        code_points, offsets = flatten_code_points(words)
        first, last = offsets[:-1], offsets[1:] - 1
        positions = np.column_stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
        )
        return hash_windows(self._shape_of[code_points[positions.ravel()]], 4)[::4]

    def features(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct feature indices of each text."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_hashes = hash_strings(encoded.dictionary)[word_ids]
        is_repeat = np.diff(word_ids, prepend=-1, append=-1) == 0
        is_repeat[offsets] = False
        shape_hashes = self._shapes(encoded.dictionary)[word_ids] + is_repeat[:-1]
        shape_hashes ^= shape_hashes >> np.uint64(32)
        ngrams = [
            (
                n,
                (hash_windows(hashes, n) >> np.uint64(64 - FEATURE_BITS)).astype(
                    np.int32
                ),
            )
            for hashes, ngram_sizes in (
                (word_hashes, WORD_NGRAMS),
                (shape_hashes, SHAPE_NGRAMS),
            )
            for n in ngram_sizes
        ]
        for start, end in pairwise(offsets):
            yield sorted_unique(
                np.concatenate(
                    [indices[start : max(end - n + 1, 0)] for n, indices in ngrams]
                )
            )


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(text, label)` for documents labelled 0 or 1, excluding those with conflicting labels."""
    label = col("quality").cast("int")
    resolved_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
    )
    resolved_labels = broadcast_if_small(
        materialize(resolved_labels.dropna(), "labels")
    )
    return select_id_and_text(documents).join(resolved_labels, "doc_id").drop("doc_id")


def _count_partition_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    featurizer = Featurizer()
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in rebatch_by_bytes(batches):
        for label, features in zip(
            batch["label"].to_numpy(), featurizer.features(batch["text"])
        ):
            counts[label, features] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "n_bad": counts[0, seen], "n_good": counts[1, seen]}
    )


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Count the examples that contain each feature, per class."""
    partial_counts = examples.mapInArrow(
        _count_partition_features, "feature bigint, n_bad bigint, n_good bigint"
    )
    features, *totals = (
        partial_counts.groupBy("feature").sum("n_bad", "n_good").toArrow().columns
    )
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    counts[:, features.to_numpy()] = [column.to_numpy() for column in totals]
    return counts


def _sample_examples(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct examples in ascending hash order until the row or byte limit is reached."""
    hashed = examples.withColumn("draw", xxhash64("text", "label"))
    sizes = hashed.select("draw", octet_length("text").alias("size")).distinct()
    preceding_bytes = F.sum("size").over(Window.orderBy("draw")) - col("size")
    candidates = (
        sizes.orderBy("draw").limit(max_rows).withColumn("before", preceding_bytes)
    )
    (max_hash,) = (
        candidates.filter(col("before") < max_bytes).agg(F.max("draw")).first()
    )
    return hashed.filter(col("draw") <= lit(max_hash)).distinct()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_sample_rows: int = 10_000,
    max_sample_bytes: int = 32 << 20,
) -> QualityModel:
    """Train on the `(doc_id, text)` rows that have a 0 or 1 label in `labels` `(doc_id, quality)`.

    The SVM is trained on at most `max_sample_rows` untruncated texts, and sampling stops once
    `max_sample_bytes` is reached. Null labels, conflicting labels and labels with no matching
    document are ignored; duplicate labels count once. With no training examples, every score is 0.5.
    """
    examples = _build_training_examples(documents, labels)
    counts = _count_features_by_class(examples)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurizer = Featurizer()
        features = []
        sample_labels = []
        for batch in rebatch_by_bytes(batches):
            features += featurizer.features(batch["text"])
            sample_labels += batch["label"].to_pylist()
        if sample_labels:
            weights = svm.fit_calibrated_svm(
                features, np.array(sample_labels), counts, cost
            )
            yield pa.record_batch({"weights": [weights.tobytes()]})

    sample = _sample_examples(examples, max_sample_rows, max_sample_bytes).repartition(
        1
    )
    weight_rows = (
        sample.sortWithinPartitions("draw")
        .mapInArrow(fit_partition, "weights binary")
        .collect()
    )
    weights = (
        np.frombuffer(weight_rows[0].weights)
        if weight_rows
        else np.zeros(counts.shape[1] + 1)
    )
    return QualityModel(svm.log_count_ratios(counts), weights)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `(doc_id, score)` for each `(doc_id, text)` row, scoring the probability of label 1.

    The score depends only on the text. Null or empty text has no features and is scored from the
    bias alone. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurizer = Featurizer()
        for batch in rebatch_by_bytes(batches):
            logits = svm.compute_margins(
                list(featurizer.features(batch["text"])), model.ratios, model.weights
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": svm.sigmoid(logits)}
            )

    return select_id_and_text(documents).mapInArrow(
        score_partition, "doc_id bigint, score double"
    )

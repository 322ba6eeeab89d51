import numpy as np
import pyarrow as pa
import pytest

from keytally.llm import svm
from keytally.llm.quality_classifier import (
    FEATURE_BITS,
    Featurizer,
    fit_quality_model,
    score_quality,
)
from tests.helpers import create_df
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text(doc_id: int) -> str:
    """Generate synthetic prose, deliberately degrading every fourth document."""
    words = generate_prose(doc_id, 30 + doc_id % 50).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:3] * 15)),
    ]
    return " ".join(words) if doc_id % 4 else low_quality_texts[doc_id % 3]


ROWS = [(doc_id, generate_text(doc_id), None) for doc_id in range(400)]
LABEL_ROWS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (1, 1),
        (2, None),
        (None, 1),
        (777, 0),
        (9004, 0),
        (9004, 1),
        (9005, 7),
    ]
    labels_df = create_df(spark, LABEL_ROWS + edge_case_labels, LABELS_SCHEMA)
    return fit_quality_model(
        create_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        labels_df,
        max_sample_rows=150,
    )


def test_svm_minimizes_regularized_hinge_loss(monkeypatch):
    monkeypatch.setattr(svm, "TOLERANCE", 1e-6)
    monkeypatch.setattr(svm, "MAX_EPOCHS", 2000)
    rng = np.random.default_rng(3)
    examples = [np.flatnonzero(rng.random(8) < 0.4) for _ in range(40)]
    labels = rng.integers(0, 2, 40)
    ratios = rng.normal(size=8)

    def objective(weights):
        losses = np.maximum(
            1 - (2 * labels - 1) * svm.compute_margins(examples, ratios, weights), 0
        )
        return weights @ weights / 2 + 0.7 * losses.sum()

    fitted_weights = svm.fit_linear_svm(examples, labels, ratios, cost=0.7)
    assert all(
        objective(fitted_weights + delta) > objective(fitted_weights)
        for delta in rng.normal(size=(300, 9)) / 100
    )


def test_log_count_ratios_use_full_training_set(model):
    counts = np.ones((2, 1 << FEATURE_BITS))
    texts = pa.array([text for _, text, _ in ROWS])
    for (_, label), features in zip(LABEL_ROWS, Featurizer().features(texts)):
        counts[label, features] += 1
    assert np.allclose(
        model.ratios,
        np.log(counts[1] / counts[1].sum() / (counts[0] / counts[0].sum())),
    )


def test_features_are_independent_of_other_texts_in_batch():
    featurizer = Featurizer()
    texts = ["a b", "b b c", "", "c", "c d e f"]
    batch_features = [
        features.tolist() for features in featurizer.features(pa.array(texts))
    ]
    assert batch_features == [
        next(featurizer.features(pa.array([text]))).tolist() for text in texts
    ]


def test_classifies_held_out_documents(spark, model):
    scores = score_quality(create_documents_df(spark, ROWS[300:]), model).collect()
    assert len(scores) == 100
    assert all(score > 0.7 if doc_id % 4 else score < 0.3 for doc_id, score in scores)


def test_scores_edge_case_rows(spark, model):
    scores = score_quality(create_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (9001, 9002, 9003)}) == 1


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (9001, 1)], 0.51, 1)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, low, high):
    documents_df = create_documents_df(spark, [*ROWS[:4], EDGE_CASE_ROWS[0]])
    scores = score_quality(
        documents_df,
        fit_quality_model(documents_df, create_df(spark, labels, LABELS_SCHEMA)),
    ).collect()
    assert all(low <= score <= high for _, score in scores)

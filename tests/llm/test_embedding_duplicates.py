import math

import numpy as np
import pytest

from keytally.llm.embedding_duplicates import (
    find_candidate_rows,
    find_near_duplicate_vectors,
)
from keytally.operators import joins
from keytally.operators.matrices import normalize_rows
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import create_documents_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_vectors() -> list[tuple]:
    rng = np.random.default_rng(6)
    scales = 0.9 ** np.arange(40)
    centroids = rng.normal(size=(60, 40)) * scales
    cluster_ids = np.r_[np.zeros(300, int), rng.integers(0, 60, 300)]
    vectors = centroids[cluster_ids] + rng.normal(
        size=(600, 40)
    ) * scales * rng.uniform(0.02, 0.25, (600, 1))
    labelled = [(vector.tolist(), int(rng.random() < 0.2)) for vector in vectors]
    labelled += [(centroids[1].tolist(), 0)] * 50 + [
        ((centroids[1] * 1e200).tolist(), 0)
    ]
    labelled += [([math.cos(0.15 * i), math.sin(0.15 * i)], 0) for i in range(30)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    labelled += [*((vector, 0) for vector in invalid_vectors), ([1.0, 0.0], None)] * 2
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)) - 9, labelled)
    ]
    return [*rows, rows[0], (rows[1][0], [1.0, 0.0], 0), (None, [1.0, 0.0], 0)]


def test_candidate_filter_prunes_most_vectors_without_false_negatives():
    rng = np.random.default_rng(1)
    left = normalize_rows(rng.normal(size=(200, 100)))
    right = normalize_rows(
        np.r_[
            left[:40] + rng.normal(size=(40, 100)) * 0.02, rng.normal(size=(160, 100))
        ]
    )
    is_similar = left @ right.T >= 0.98
    rows, columns = find_candidate_rows(left, right, 0.98)
    assert 5 < len(rows) < 40
    assert rows.tolist() == np.flatnonzero(is_similar.any(axis=1)).tolist()
    assert columns.tolist() == np.flatnonzero(is_similar.any(axis=0)).tolist()


@pytest.mark.parametrize(("tile_rows", "max_broadcast_bytes"), [(25, 0), (2048, 10**6)])
def test_near_duplicate_vectors_match_brute_force(
    spark, monkeypatch, tile_rows, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rows = generate_vectors()
    result_df = find_near_duplicate_vectors(
        create_documents_df(spark, rows, EMBEDDINGS_SCHEMA), tile_rows=tile_rows
    )
    assert_rows_equal(result_df, brute_force.group_duplicate_vectors(rows))

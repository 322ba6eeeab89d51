"""Tests that word pairs are shuffled as arrays and that block boundaries do not affect similarities."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from keytally.learning import neighbours
from keytally.operators import blocks, joins
from tests.helpers import CORPUS_SCHEMA, LEXICON_SCHEMA, create_df

WORDS = [f"w{i}" for i in range(150)]


def test_word_pairs_are_not_shuffled_as_individual_rows(
    spark, many_partitions, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(2)
    corpus = create_df(
        spark,
        [("d", " ".join(rng.choices(WORDS, k=50))) for _ in range(100)],
        CORPUS_SCHEMA,
    )
    assert (
        neighbours.keyword_neighbours(
            corpus, create_df(spark, [(1, "w0", None)], LEXICON_SCHEMA)
        ).count()
        == 10
    )
    n_pairs = 100 * (49 + 48)
    assert 0 < sum(shuffled_bytes) / n_pairs < 160


def test_similarities_match_reference_across_blocks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "CHUNK_ITEMS", 90)
    rng = random.Random(4)
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    lines = [rng.choices(WORDS, weights, k=k) for k in [*range(40), 0, 1, 400]]
    pairs = [
        (a, b)
        for line in lines
        for offset in (1, 2)
        for a, b in zip(line, line[offset:])
    ]
    cooccurrences = Counter(pairs + [(b, a) for a, b in pairs])
    totals = Counter(word for word, _ in cooccurrences.elements())
    hashes = dict(
        create_df(spark, zip(WORDS), "word string")
        .select("word", xxhash64("word"))
        .collect()
    )
    vectors = defaultdict(lambda: np.zeros(32))
    for (word, context), n in cooccurrences.items():
        ratio = (n + 2) / (totals[word] * totals[context] / totals.total() + 2)
        if word != context and ratio > 1 and totals[word] >= 20:
            vectors[word][hashes[context] % 32] += math.copysign(
                math.log(ratio), hashes[context]
            )
    normalized = {
        word: vector / np.linalg.norm(vector) for word, vector in vectors.items()
    }
    cosines = {
        (k, word): normalized[k] @ normalized[word]
        for k in WORDS[:3]
        for word in normalized
        if word != k
    }

    corpus = create_df(
        spark, [("d", None), *(("d", " ".join(line)) for line in lines)], CORPUS_SCHEMA
    )
    lexicon = create_df(spark, [(i, WORDS[i], None) for i in range(3)], LEXICON_SCHEMA)
    actual = neighbours.keyword_neighbours(
        corpus, lexicon, limit=len(WORDS), dimensions=32
    ).collect()
    expected = {
        pair: cosine for pair, cosine in cosines.items() if round(cosine, 6) > 0
    }
    assert {(r.keyword, r.word): r.similarity for r in actual} == pytest.approx(
        expected, abs=1e-6
    )

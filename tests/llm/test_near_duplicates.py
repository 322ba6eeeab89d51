import random

import numpy as np
import pytest

from keytally.llm import near_duplicates
from keytally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from keytally.llm.shingles import SLOT_BITS, CirculantMinHash
from keytally.operators import joins
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    own_columns,
    generate_prose,
)


def generate_corpus() -> list[tuple]:
    rng = random.Random(4)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = f"edit{rng.random()}"
        return " ".join(words)

    def make_word_sequence(prefix: str, start: int, end: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    original = generate_prose("original", 120)
    omitted_original = generate_prose("lost", 120)
    shared_passage = generate_prose("passage", 60)
    texts = [original] * 40 + [original.upper().replace(" ", "\n\t")]
    texts += [replace_random_words(original, rng.randint(1, 6)) for _ in range(80)]
    # The original of these variants is not in the corpus, so only sparse pairs that no pivot finds connect them.
    texts += [replace_random_words(omitted_original, 3) for _ in range(120)]
    texts += [
        f"{shared_passage} {generate_prose(seed, rng.randint(5, 60))}"
        for seed in range(80)
    ]
    texts += [make_word_sequence("chain", 10 * i, 10 * i + 90) for i in range(25)]
    texts += [
        make_word_sequence("at", 0, 79),
        make_word_sequence("at", 0, 104),
        make_word_sequence("below", 0, 78),
        make_word_sequence("below", 0, 104),
    ]
    texts += ["a b", "A  B", "b a", "a b c", "É", "é", ""]
    rng.shuffle(texts)
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)] + EDGE_CASE_ROWS


ROWS = generate_corpus()


@pytest.fixture(scope="module")
def expected():
    return brute_force.group_duplicate_documents([row[:2] for row in ROWS])


@pytest.fixture(scope="module")
def minhash():
    return CirculantMinHash(n_bands=48, band_width=5, seed=0)


def test_signature_values_are_minima_under_successive_circular_shifts(minhash):
    shingles = np.random.default_rng(1).integers(0, 1 << 64, 700, np.uint64)
    slots = minhash.first[shingles >> np.uint64(64 - SLOT_BITS)]
    for shift in (0, 1, 2, 100, 239):
        assert (
            minhash.signature(shingles)[shift]
            == np.roll(minhash.second, -shift)[slots].min()
        )


def test_signatures_estimate_jaccard_and_lsh_bands_find_pairs_at_threshold(minhash):
    shingle_sets = np.random.default_rng(2).integers(0, 1 << 64, (500, 80), np.uint64)
    matches = [
        minhash.signature(shingles[:70]) == minhash.signature(shingles[10:])
        for shingles in shingle_sets
    ]
    assert np.mean(matches) == pytest.approx(0.75, abs=0.01)
    assert all(
        (minhash.buckets(shingles[:70]) == minhash.buckets(shingles[10:])).any()
        for shingles in shingle_sets
    )


def test_near_duplicate_groups_match_brute_force(spark, expected, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PANEL_DOCUMENTS", 10)
    monkeypatch.setattr(near_duplicates, "SLICE_DOCUMENTS", 30)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, ROWS)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    expected_rows = {row for row, (*_, is_kept) in zip(ROWS, expected) if is_kept}
    assert_rows_equal(
        own_columns(drop_near_duplicates(create_documents_df(spark, ROWS))),
        expected_rows,
    )

"""Test that topic discovery shuffles vectors per document block and is independent of block size."""

import random
from itertools import product

import pytest

from keytally.learning import topics
from keytally.operators import blocks, joins
from tests.helpers import CORPUS_SCHEMA, assert_rows_equal, create_df

WORDS_PER_PAGE = 80


@pytest.fixture
def pages(spark):
    rng = random.Random(7)
    words = list(map("".join, product("abcdefg", repeat=3)))
    rows = [
        (
            f"{topic_idx}-{doc_idx}",
            " ".join(rng.sample(words[topic_idx::3], WORDS_PER_PAGE)),
        )
        for topic_idx, num_docs in enumerate((120, 100, 80))
        for doc_idx in range(num_docs)
    ]
    return create_df(
        spark,
        [*rows, rows[0], (None, rows[0][1]), ("null", None), ("rare", "zzz")],
        CORPUS_SCHEMA,
    )


def test_does_not_shuffle_a_vector_per_document_word(
    pages, many_partitions, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    topics_df = topics.discover_topics(pages, 3, max_doc_share=0.5)
    assert_rows_equal(
        topics_df.select("topic_no", "n_docs"),
        [(topics.NO_TOPIC, 2), (1, 121), (2, 100), (3, 80)],
    )
    assert 0 < sum(shuffled_bytes) / (300 * WORDS_PER_PAGE) < 250


def test_topics_are_independent_of_block_size(pages, monkeypatch):
    expected_rows = topics.discover_topics(
        pages, 3, max_doc_share=0.5, passes=2
    ).collect()
    monkeypatch.setattr(topics, "BLOCK_DOCUMENTS", 70)
    monkeypatch.setattr(blocks, "CHUNK_ITEMS", 500)
    assert_rows_equal(
        topics.discover_topics(pages, 3, max_doc_share=0.5, passes=2), expected_rows
    )

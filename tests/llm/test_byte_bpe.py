import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from keytally.llm import vocabularies
from keytally.llm.byte_bpe import (
    Ranks,
    decode_documents,
    encode_documents,
    encode_with_checksums,
)
from keytally.llm.pretokenizer import Pretokenizer
from tests.helpers import assert_rows_equal, create_df
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_prose

EDGE_CASE_TEXT = st.text("''  strevmldS1٣!.\n\t\x1c\x85 　é語😀́", max_size=14)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "We'll  see\n\n 12,5%  ", "a"),
    (2, "=" * 999 + " " * 500 + "語" * 300, "a"),
]


@pytest.fixture(scope="module")
def ranks(spark):
    return Ranks.read(spark)


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@settings(deadline=None, max_examples=600)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=12))
def test_pretokenizer_matches_split_pattern(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(["skipped", *texts])[1:])
    actual = pa.ListArray.from_arrays(offsets, pieces.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(brute_force.SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None, max_examples=150)
@given(pieces=st.lists(st.text("aabeht語é", min_size=1, max_size=90), max_size=8))
def test_merge_matches_tiktoken_for_short_and_long_pieces(ranks, pieces):
    expected = list(map(brute_force.byte_encoding().encode_ordinary, pieces))
    assert ranks.merge(pa.array(pieces, pa.binary())).to_pylist() == expected


def test_encoding_is_correct_after_cache_eviction(ranks, pretokenizer, monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHED_PIECES", 20)
    cache = vocabularies.PieceCache(ranks.merge)
    for text in [generate_prose(seed, 60) for seed in (1, 2, 1, 3)] + [""]:
        ids = cache.ids(*pretokenizer.split(pa.array([text])))
        assert ids.to_pylist() == [brute_force.byte_encoding().encode_ordinary(text)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_document_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = Ranks.read(spark, f"file://{brute_force.tokenizer_path(name)}")
    encoding = brute_force.byte_encoding(name)
    rows = [
        *ROWS,
        (3, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)])), "a"),
    ]
    expected = []
    for doc_id, text, _ in rows:
        ids = encoding.encode_ordinary(text or "")
        end_offsets = list(accumulate(map(len, encoding.decode_tokens_bytes(ids))))
        expected.append((doc_id, ids, [0, *end_offsets][:-1]))
    encoded_df = encode_documents(create_documents_df(spark, rows), ranks)
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(
        decode_documents(encoded_df, ranks),
        [(doc_id, (text or "").encode()) for doc_id, text, _ in rows],
    )


def test_checksums_match_sha256_of_ids_and_text(spark, ranks):
    expected = []
    for doc_id, text, _ in ROWS:
        ids = brute_force.byte_encoding().encode_ordinary(text or "")
        digests = [
            hashlib.sha256(x).hexdigest()
            for x in (np.array(ids, "<u4"), (text or "").encode())
        ]
        expected.append((doc_id, len(ids), *digests, ids))
    assert_rows_equal(
        encode_with_checksums(create_documents_df(spark, ROWS), ranks), expected
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, ranks):
    encoded_df = create_df(spark, [(1, None), (2, [])], "doc_id bigint, ids array<int>")
    assert_rows_equal(decode_documents(encoded_df, ranks), [(1, b""), (2, b"")])
    with pytest.raises((IndexError, ValueError)):
        ranks.decode(pa.array([[99_999]]))

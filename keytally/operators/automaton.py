"""Single-pass search for hundreds of keywords using an Aho-Corasick automaton.

Spark has no multi-pattern search: `contains` costs one pass per keyword, and its regex engine tries
the branches of an alternation one at a time. Long keyword lists are therefore searched in Arrow
batches. A NumPy prefilter reduces each batch to the few distinct tokens that may contain a keyword
prefix, and only those are processed in Python.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from keytally.execution import register_module_by_value
from keytally.functions.matching import SCAN_STRIDE
from keytally.functions.text import TOKEN_SEPARATORS, fold_case

register_module_by_value(__name__)

# Limits for the per-task cache of match results. Long tokens rarely recur, so they are not cached.
TOKEN_CACHE_SIZE = 1 << 16
MAX_CACHED_TOKEN_LENGTH = 128

# A (list_id, keyword) pair. Terms are grouped by list, and in matching order within each list.
Term = tuple[int, str]

_SEPARATORS_TO_SPACES = bytes.maketrans(
    TOKEN_SEPARATORS.encode(), b" " * len(TOKEN_SEPARATORS)
)
_PADDING = b" " * 8
_HASH_BITS = 18


def _hash_prefixes(padded_data: bytes, width: int) -> np.ndarray:
    """Return the Fibonacci hash of the `width` bytes starting at each position."""
    windows = np.ndarray(
        len(padded_data) - len(_PADDING), "<u8", padded_data, strides=1
    )
    hashes = windows * np.uint64((0x9E3779B97F4A7C15 << 8 * (8 - width)) % 2**64)
    hashes >>= np.uint64(64 - _HASH_BITS)
    return hashes.view(np.int64)


def _consume_matches(token: str, keyword: str) -> str:
    """Delete leftmost matches in one pass. Each deletion shifts only the bytes of the current stride."""
    data = token.encode()
    pattern = keyword.encode()
    buffer = bytearray()
    for start in range(0, len(data), SCAN_STRIDE):
        pos = len(buffer)
        buffer += data[start : start + SCAN_STRIDE]
        while (pos := buffer.find(pattern, max(pos - len(pattern), 0))) >= 0:
            del buffer[pos : pos + len(pattern)]
    return buffer.decode()


class _Automaton:
    """Multi-pattern matcher that reports matches as indices into the term list."""

    def __init__(self, terms: Sequence[Term]):
        self.list_ids = [list_id for list_id, _ in terms]
        self.keywords = [keyword for _, keyword in terms]
        self._width = min([8, *(len(keyword.encode()) for keyword in self.keywords)])
        self._is_prefix = np.zeros(1 << _HASH_BITS, bool)
        self._trie = ahocorasick.Automaton()
        for term_idx, keyword in enumerate(self.keywords):
            if keyword not in self._trie:
                self._trie.add_word(keyword, [])
                self._is_prefix[
                    _hash_prefixes(keyword.encode() + _PADDING, self._width)[0]
                ] = True
            self._trie.get(keyword).append(term_idx)
        self._trie.make_automaton()

    def contained(self, token: str) -> list[int]:
        """Return the sorted indices of the terms that are substrings of the token."""
        return sorted(
            {
                term_idx
                for _, term_indices in self._trie.iter(token)
                for term_idx in term_indices
            }
        )

    def hits(self, token: str) -> list[int]:
        """Return one term index per consuming hit. Each list is matched against the original token."""
        hit_indices = []
        for list_id, term_indices in groupby(
            self.contained(token), self.list_ids.__getitem__
        ):
            remainder, term_idx = token, next(term_indices)
            while term_idx is not None:
                prev_length, remainder = len(remainder), _consume_matches(
                    remainder, self.keywords[term_idx]
                )
                hit_indices += [term_idx] * (
                    (prev_length - len(remainder)) // len(self.keywords[term_idx])
                )
                next_indices = [
                    i
                    for i in self.contained(remainder)
                    if i > term_idx and self.list_ids[i] == list_id
                ]
                term_idx = min(next_indices, default=None)
        return hit_indices

    def candidates(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's tokens that contain a keyword prefix. Hash collisions add false positives."""
        texts = texts.cast(pa.string()).fill_null("")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), " ")[
            0
        ].as_buffer()
        data = b"".join([b" ", joined, _PADDING]).translate(_SEPARATORS_TO_SPACES)
        space_positions = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
        prefix_positions = np.flatnonzero(
            self._is_prefix.take(_hash_prefixes(data, self._width))
        )

        next_space_idx = np.unique(
            np.searchsorted(space_positions, prefix_positions, side="right")
        )
        starts = space_positions[next_space_idx - 1] + 1
        ends = space_positions[next_space_idx]
        offsets = np.r_[0, np.column_stack([starts, ends]).ravel()].astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        text_starts = np.cumsum(np.r_[1, pc.binary_length(texts).to_numpy() + 1])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_starts), segments[1::2]
        )

    def search(
        self, batches: Iterator[pa.Array], match_fn: Callable[[str], list[int]]
    ) -> Iterator[tuple[pa.ListArray, pa.DictionaryArray]]:
        """For each batch, yield the matched term indices per text and the source token of each match."""
        cached_match_fn = lru_cache(TOKEN_CACHE_SIZE)(match_fn)
        for texts in batches:
            candidates = self.candidates(texts)
            tokens = candidates.values.dictionary_encode()
            match_results = [
                (
                    cached_match_fn(token)
                    if len(token) <= MAX_CACHED_TOKEN_LENGTH
                    else match_fn(token)
                )
                for token in tokens.dictionary.to_numpy(zero_copy_only=False)
            ]
            matches_by_token = pa.array(match_results, pa.list_(pa.int32())).take(
                tokens.indices
            )
            offsets = matches_by_token.offsets.take(candidates.offsets)
            source_tokens = tokens.take(matches_by_token.value_parent_indices())
            yield pa.ListArray.from_arrays(
                offsets, matches_by_token.values
            ), source_tokens


def find_term_hits(text: Column | str, terms: Sequence[Term]) -> Column:
    """Return an array with one `struct(list_id, keyword)` per consuming hit in the text."""

    @arrow_udf("array<struct<list_id: bigint, keyword: string>>")
    def find_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _Automaton(terms)
        term_array = pa.array(
            terms, pa.struct([("list_id", pa.int64()), ("keyword", pa.string())])
        )
        for matches, _ in automaton.search(batches, automaton.hits):
            yield pa.ListArray.from_arrays(
                matches.offsets, term_array.take(matches.values)
            )

    return find_hits(fold_case(text))


def find_token_matches(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return an array with one `struct(token, keyword)` per lowercased token and keyword it contains."""

    @arrow_udf("array<struct<token: string, keyword: string>>")
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _Automaton([(0, keyword) for keyword in keywords])
        keyword_array = pa.array(keywords, pa.string())
        for matches, source_tokens in automaton.search(batches, automaton.contained):
            fields = [
                source_tokens.dictionary_decode(),
                keyword_array.take(matches.values),
            ]
            pairs = pa.StructArray.from_arrays(fields, ["token", "keyword"])
            yield pa.ListArray.from_arrays(matches.offsets, pairs)

    return find_matches(fold_case(text))

"""Executor-side helpers for processing text as flat Arrow and NumPy arrays. Texts must not be null."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from keytally.execution import register_module_by_value

register_module_by_value(__name__)

# Intermediate arrays are many times larger than the text, so tasks process chunks of about this size.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `target_bytes` of `text`. A single text is never split."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        n_chunks = max(round(end_offsets[-1] / target_bytes), 1)
        split_points = (
            np.flatnonzero(np.diff((end_offsets - 1) * n_chunks // end_offsets[-1])) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset into them."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets without copying `data`. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset into them."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def all_unicode_characters() -> pa.StringArray:
    """Return one string per code point, for building character class lookup tables. Surrogates map to NUL."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
    return unflatten_bytes(
        data, np.r_[np.flatnonzero(utf8_start_mask(data)), len(data)]
    ).cast(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words of all texts and each text's offset into it.

    Words are delimited by ASCII whitespace: space, tab, LF, VT, FF and CR.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of unsigned values. The high bits are the best mixed."""
    hashes = (
        np.full(max(len(values) - window_size + 1, 0), window_size, np.uint64)
        * _HASH_MULTIPLIER
    )
    for offset in range(window_size):
        hashes += values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. This is faster than `np.unique` for short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]

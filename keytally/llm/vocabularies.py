"""Vocabulary file loading and a token id cache for recurring pieces of text."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from keytally.execution import register_module_by_value
from keytally.sources import storage

register_module_by_value(__name__)

# Default per-task cache capacity (tens of megabytes). Long pieces hit the byte limit first.
CACHED_PIECES = 1_000_000
CACHED_BYTES = 64 * 1024 * 1024


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> str:
    """Read a vocabulary from a local path or URI, defaulting to `default_name` in `TOKENIZER_DIR`.

    It is read once on the driver and serialised with the plan, so executors do not need the file.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{default_name}"
    return (
        storage.read_small_file(spark, path)
        if ":/" in path
        else Path(path).read_text("utf-8")
    )


class PieceCache:
    """Caches the token ids of each distinct piece. When full, evicts the most recently added half.

    `encode` maps an array of byte strings to a list of ids for each. `fixed` is a `(pieces, ids)`
    pair of preloaded entries that are never evicted.
    """

    def __init__(
        self,
        encode: Callable[[pa.BinaryArray], pa.ListArray],
        fixed: tuple[pa.BinaryArray, pa.ListArray] | None = None,
        max_pieces: int | None = None,
    ):
        self._encode = encode
        self._max_pieces = max_pieces or CACHED_PIECES
        self._pieces, self._ids = fixed or (
            pa.array([], pa.binary()),
            pa.array([], pa.list_(pa.int32())),
        )
        self._n_fixed = len(self._pieces)

    def ids(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the concatenated token ids for each slice of `pieces` between consecutive offsets."""
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays(
            [self._pieces, pieces.cast(pa.binary())]
        ).dictionary_encode()
        if len(encoded.dictionary) > n_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(encoded.dictionary[n_cached:])]
            )
            self._pieces = encoded.dictionary
        ids_per_piece = self._ids.take(encoded.indices[n_cached:])
        while len(self._pieces) > self._n_fixed and (
            len(self._pieces) > self._max_pieces
            or self._pieces.nbytes + self._ids.nbytes > CACHED_BYTES
        ):
            n_retained = max(len(self._pieces) // 2, self._n_fixed)
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(offsets), ids_per_piece.values
        )


def ids_to_bytes(ids: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of ids to a little-endian uint32 buffer for checksumming."""
    offsets = ids.offsets.to_numpy()
    return np.split(ids.flatten().to_numpy().astype("<u4"), offsets - offsets[0])[1:-1]

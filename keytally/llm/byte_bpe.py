"""Byte-level BPE encoding and decoding using a merge ranks file. Requires no shuffle."""

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from keytally.execution import register_module_by_value
from keytally.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    unflatten_bytes,
)
from keytally.llm.documents import select_id_and_text
from keytally.llm.pretokenizer import Pretokenizer
from keytally.llm.vocabularies import PieceCache, ids_to_bytes, read_vocabulary
from keytally.operators.matrices import matrix_to_lists

register_module_by_value(__name__)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pieces cached per task, in addition to the vocabulary. Rarer pieces are cheaper to recompute than to cache.
PIECE_CACHE_SIZE = 100_000

# Pieces up to this many bytes use the vectorized merge; longer ones are merged individually with a heap.
SHORT_PIECE_BYTES = 64

_NO_MERGE = (1 << 31) - 1


class Ranks:
    """A BPE vocabulary in which each token id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = pa.array(ranks, pa.binary())
        self.ids = np.fromiter(ranks.values(), np.int32)
        self._by_id = self.tokens.take(
            pc.index_in(np.arange(self.ids.max() + 1), pa.array(self.ids))
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._merges = merges
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> "Ranks":
        """Load a file with one base64 token and its rank per line. All 256 bytes must be tokens."""
        lines = filter(
            None, read_vocabulary(spark, path, DEFAULT_RANKS_FILE).splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, lines)
            }
        )

    def _merge_side_by_side(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Apply vectorized BPE, merging each active piece's leftmost lowest-rank pair per iteration."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        piece_idx = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        finished = [(ids[:0], piece_idx[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(piece_idx, prepend=-1))
            ranks = self._merged[self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))]
            ranks[starts - 1] = _NO_MERGE
            best_pos = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_pos] != _NO_MERGE
            active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished.append((ids[~active], piece_idx[~active]))
            best_pos = best_pos[can_merge]
            ids[best_pos], active[best_pos + 1] = ranks[best_pos], False
            ids, piece_idx = ids[active], piece_idx[active]
        ids, piece_idx = map(np.concatenate, zip(*finished))
        offsets = lengths_to_offsets(np.bincount(piece_idx, minlength=len(pieces)))
        return pa.ListArray.from_arrays(
            offsets, ids[np.argsort(piece_idx, kind="stable")].astype(np.int32)
        )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply the same merges to a single piece in O(n log n), using a heap and a linked list."""
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), _NO_MERGE]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 1))

        def heap_key(pos: int) -> int:
            return (
                self._merges.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_MERGE) << 32
                | pos
            )

        heap = sorted(map(heap_key, range(len(piece))))
        while (min_key := heapq.heappop(heap)) >> 32 != _NO_MERGE:
            rank, pos = divmod(min_key, 1 << 32)
            if min_key == heap_key(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = rank, _NO_MERGE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                heapq.heappush(heap, heap_key(pos))
                if pos:
                    heapq.heappush(heap, heap_key(prev_pos[pos]))
        return [token_id for token_id in ids if token_id != _NO_MERGE]

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each piece. Pieces must be non-empty."""
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        short_ids = self._merge_side_by_side(pieces.filter(~is_long))
        long_ids = pa.array(
            map(self._merge_by_heap, pieces.filter(is_long).to_pylist()), short_ids.type
        )
        return pa.concat_arrays([short_ids, long_ids]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _spell(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token bytes and the byte offsets of each token and each list."""
        tokens = self._by_id.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return (
            data,
            offsets,
            offsets[lengths_to_offsets(ids.value_lengths().to_numpy())],
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        data, _, list_offsets = self._spell(ids)
        return unflatten_bytes(data, list_offsets)

    def offsets(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the starting byte offset of each token within its text."""
        _, token_offsets, list_offsets = self._spell(ids)
        lengths = ids.value_lengths().to_numpy()
        starts = token_offsets[:-1] - np.repeat(list_offsets[:-1], lengths)
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), starts)


def _encode_batches(
    ranks: Ranks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `(doc_id, ids)` batches. Pieces found in the vocabulary map directly to their id, skipping BPE."""
    pretokenizer = Pretokenizer()
    vocab_entries = ranks.tokens, matrix_to_lists(ranks.ids[:, None])
    cache = PieceCache(
        ranks.merge, fixed=vocab_entries, max_pieces=len(ranks.ids) + PIECE_CACHE_SIZE
    )
    for batch in rebatch_by_bytes(batches):
        ids = cache.ids(*pretokenizer.split(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def encode_documents(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode `(doc_id, text)` rows as `(doc_id, ids, offsets)`, with byte offsets into the text.

    Special tokens are treated as ordinary text. Null or empty text produces no token ids, and texts
    and pieces are never truncated. Null `doc_id` values pass through, duplicate rows are preserved,
    extra columns are ignored, and empty input returns no rows.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encode_batches(ranks, batches):
            yield batch.append_column("offsets", ranks.offsets(batch["ids"]))

    return select_id_and_text(documents).mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>, offsets array<int>"
    )


def decode_documents(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `(doc_id, ids)` rows to `(doc_id, decoded)`, treating null `ids` as an empty list.

    The output is binary because a slice of token ids can end partway through a multi-byte character.
    An out-of-vocabulary id fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": ranks.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("ids", array()).alias("ids")
    )
    return ids_df.mapInArrow(decode_partition, "doc_id bigint, decoded binary")


def encode_with_checksums(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode in one task, returning `(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)`.

    `ids_sha256` hashes the ids as little-endian unsigned 32-bit integers. `decoded_sha256` hashes the
    decoded bytes, so it matches the hash of the text. Edge cases are handled as in `encode_documents`.
    """

    def compute_digests(buffers: list) -> pa.Array:
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _encode_batches(ranks, batches):
            ids = batch["ids"]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids_sha256": compute_digests(ids_to_bytes(ids)),
                    "decoded_sha256": compute_digests(ranks.decode(ids).to_pylist()),
                    "ids": ids,
                }
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids array<int>"
    return select_id_and_text(documents).mapInArrow(round_trip_partition, schema)

"""Block-partitioned sparse matrices: one block per task, with entries shuffled as lists, not rows."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from keytally.execution import register_module_by_value
from keytally.functions.scalars import total

register_module_by_value(__name__)

# Minimum amount of text that justifies a separate task, even if cores are idle.
LEAST_BLOCK_BYTES = 4 * 1024 * 1024

# Approximate number of words or matrix entries that a task processes per batch.
CHUNK_ITEMS = 1_000_000


def estimate_block_count(corpus: DataFrame, block_bytes: int) -> int:
    """Return a block count that uses the cores and averages at most `block_bytes` of text per block."""
    (n_bytes,) = corpus.agg(total(octet_length("text"))).first()
    parallelism = min(
        corpus.sparkSession.sparkContext.defaultParallelism,
        n_bytes // LEAST_BLOCK_BYTES + 1,
    )
    return max(ceil(n_bytes / block_bytes), parallelism)


def rebatch_by_items(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `CHUNK_ITEMS` total items in the list column `column`."""
    pending_batches, n_items = [], 0
    for batch in batches:
        item_offsets = np.append(
            n_items, batch[column].value_lengths().to_numpy()
        ).cumsum()
        start, n_items = 0, item_offsets[-1]
        for end in np.flatnonzero(np.diff(item_offsets // CHUNK_ITEMS)) + 1:
            yield pa.concat_batches([*pending_batches, batch[start:end]])
            pending_batches, start = [], end
        if start < len(batch):
            pending_batches.append(batch[start:])
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def collect_by_key(keys: pa.Array, *columns: pa.Array) -> list[pa.Array]:
    """Return the distinct keys, then each column's values as one list per key. Keys must be non-null."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    offsets = np.append(0, np.bincount(codes).cumsum())
    return [
        encoded.dictionary,
        *(pa.ListArray.from_arrays(offsets, c.take(order)) for c in columns),
    ]

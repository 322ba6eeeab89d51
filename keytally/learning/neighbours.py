"""Find the nearest neighbours of each keyword by distributional similarity.

A word's vector holds its positive pointwise mutual information (PPMI) with its context words (Levy
and Goldberg, 2014). Signed feature hashing maps every context to one of a fixed number of
dimensions. This takes one pass over the corpus, needs no training, and is deterministic.

Word-context pairs are packed into lists rather than exploded into rows. They are shuffled first by
context, which gives each context's total without a join, and then by word.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, pmod, xxhash64

from keytally.execution import register_module_by_value
from keytally.functions.text import extract_visible_terms
from keytally.operators.blocks import (
    rebatch_by_items,
    estimate_block_count,
    collect_by_key,
)
from keytally.operators.joins import broadcast_if_small
from keytally.operators.lexicon import get_distinct_keywords
from keytally.operators.matrices import get_parent_row_indices
from keytally.operators.ordering import top_per_group
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

# Added to both the observed and the expected count of a pair to dampen chance co-occurrences.
SMOOTHING = 2

# Keywords are sent to tasks in blocks of about this size and compared with this many words at a time.
BLOCK_WORDS = 1024

SIMILARITY_DECIMALS = 6

# Upper bound on the average amount of text whose pairs are aggregated by one task.
BLOCK_BYTES = 8 * 1024 * 1024


def _sum_by_key(tables: Iterable[pa.Table]) -> list[pa.Array]:
    """Sum the last column, grouped by the others. Return the columns, or `[]` if there are no rows."""
    sums = None
    for table in tables:
        *key_cols, value_col = table.column_names
        combined = table if sums is None else pa.concat_tables([sums, table])
        sums = combined.group_by(key_cols, use_threads=False).aggregate(
            [(value_col, "sum")]
        )
        sums = sums.select([*key_cols, f"{value_col}_sum"]).rename_columns(
            table.column_names
        )
    return [column.combine_chunks() for column in sums.columns] if sums else []


def _count_cooccurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the space-separated co-occurring `words` and their counts for each chunk and context."""
    for chunk in rebatch_by_items(batches, "terms"):
        terms = chunk["terms"].flatten().dictionary_encode()
        row_indices = get_parent_row_indices(chunk["terms"])
        vocab = terms.dictionary
        term_ids = terms.indices.to_numpy().astype(np.int64)
        pairs = []
        for distance in range(1, window + 1):
            same_row = row_indices[:-distance] == row_indices[distance:]
            left_ids = term_ids[:-distance][same_row]
            right_ids = term_ids[distance:][same_row]
            pairs += [left_ids << 32 | right_ids, right_ids << 32 | left_ids]
        pairs = np.concatenate(pairs)
        pairs, n = np.unique(pairs, return_counts=True)
        context_ids, words, n = collect_by_key(
            pa.array(pairs >> 32), vocab.take(pairs & 0xFFFFFFFF), pa.array(n)
        )
        words = pc.binary_join(words, pa.scalar(" ", vocab.type))
        yield pa.record_batch(
            {"context": vocab.take(context_ids), "words": words, "n": n}
        )


def _aggregate_counts_by_word(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the co-occurrence counts of a partition's contexts and group them by word."""

    def explode_pairs(chunk: pa.RecordBatch) -> pa.Table:
        contexts = (
            pa.table(chunk)
            .select(["context", "slot"])
            .take(get_parent_row_indices(chunk["n"]))
        )
        words = pc.split_pattern(chunk["words"], " ").flatten()
        return contexts.append_column("word", words).append_column(
            "n", chunk["n"].flatten()
        )

    if aggregated := _sum_by_key(map(explode_pairs, rebatch_by_items(batches, "n"))):
        contexts, slots, words, n = aggregated
        context_ids = contexts.dictionary_encode().indices.to_numpy()
        n_context = pa.array(
            np.bincount(context_ids, n.to_numpy()).astype(np.int64)[context_ids]
        )
        slots = pc.if_else(pc.equal(words, contexts), None, slots)
        yield pa.record_batch(
            collect_by_key(words, slots, n, n_context),
            ["word", "slot", "n", "n_context"],
        )


def compute_context_counts(
    corpus: DataFrame, window: int, dimensions: int, n_partitions: int
) -> DataFrame:
    """Count how often two words occur at most `window` words apart in the same row.

    The result has one row per `word` and partition of contexts, with three arrays that hold one element
    per context: the pair count `n`, the context total `n_context`, and the `slot`. The slot is twice the
    context's hashed dimension, plus 1 for a negative sign, or null if the context is the word itself.
    """
    context_hash = xxhash64("context")
    slot = 2 * pmod(context_hash, lit(dimensions)) + (context_hash < 0).cast("long")
    return (
        corpus.filter(col("text").isNotNull())
        .select(extract_visible_terms("text").alias("terms"))
        .mapInArrow(
            partial(_count_cooccurrences, window),
            "context string, words string, n array<bigint>",
        )
        .repartition(n_partitions, "context")
        .withColumn("slot", slot.cast("int"))
        .mapInArrow(
            _aggregate_counts_by_word,
            "word string, slot array<int>, n array<bigint>, n_context array<bigint>",
        )
    )


def _build_word_vectors(
    n_pairs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the PPMI vectors of a partition's words. The partition must hold all of their counts."""

    def compute_weights(chunk: pa.RecordBatch) -> pa.Table:
        row_indices = get_parent_row_indices(chunk["n"])
        slots = chunk["slot"].flatten().fill_null(-1).to_numpy()
        n, n_context = (chunk[name].flatten().to_numpy() for name in ("n", "n_context"))
        expected = chunk["n_word"].to_numpy()[row_indices] * (n_context / n_pairs)
        ratio = (n + SMOOTHING) / (expected + SMOOTHING)
        weight = np.where(slots % 2, -1, 1) * np.log(ratio)
        entries = pa.table(
            {
                "word": chunk["word"].take(row_indices),
                "at": slots // 2,
                "weight": weight,
            }
        )
        return entries.filter((slots >= 0) & (ratio > 1))

    if aggregated := _sum_by_key(map(compute_weights, rebatch_by_items(batches, "n"))):
        words, *entry_fields = aggregated
        vectors = collect_by_key(
            words, pa.StructArray.from_arrays(entry_fields, ["at", "weight"])
        )
        yield pa.record_batch(vectors, ["word", "vector"])


def word_vectors(counts: DataFrame, min_pairs: int, n_partitions: int) -> DataFrame:
    """Return `(word, vector)` with sparse `(at, weight)` vectors for words in at least `min_pairs` pairs."""
    n_word = F.sum(aggregate("n", lit(0).cast("long"), lambda acc, n: acc + n))
    totals = materialize(
        counts.groupBy("word").agg(n_word.alias("n_word")), "word-totals"
    )
    (n_pairs,) = totals.agg(F.sum("n_word")).first()
    frequent_counts = counts.join(
        broadcast_if_small(totals.filter(col("n_word") >= min_pairs)), "word"
    )
    return frequent_counts.repartition(n_partitions, "word").mapInArrow(
        partial(_build_word_vectors, n_pairs),
        "word string, vector array<struct<at: int, weight: double>>",
    )


def _to_unit_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    entries = vectors.flatten()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[get_parent_row_indices(vectors), entries.field("at").to_numpy()] = (
        entries.field("weight").to_numpy()
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _find_top_k_neighbours(
    targets: pa.Table, dimensions: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's `limit` nearest words for each keyword, breaking ties by input order."""
    query_matrix = _to_unit_matrix(targets["vector"].combine_chunks(), dimensions)
    keywords = targets["word"]
    top_words = np.empty((len(targets), 0), object)
    top_scores = np.empty((len(targets), 0))
    for batch in batches:
        for start in range(0, len(batch), BLOCK_WORDS):
            block = batch.slice(start, BLOCK_WORDS)
            cosines = (
                query_matrix @ _to_unit_matrix(block["vector"], dimensions).T
            ).round(SIMILARITY_DECIMALS)
            self_indices = pc.index_in(keywords, block["word"])
            cosines[
                np.asarray(self_indices.is_valid()), self_indices.drop_null().to_numpy()
            ] = 0
            top_words = np.hstack(
                [top_words, np.broadcast_to(np.asarray(block["word"]), cosines.shape)]
            )
            top_scores = np.hstack([top_scores, cosines])
            top_k = np.argsort(-top_scores, kind="stable")[:, :limit]
            top_words = np.take_along_axis(top_words, top_k, 1)
            top_scores = np.take_along_axis(top_scores, top_k, 1)
    yield pa.record_batch(
        {
            "keyword": keywords.take(np.nonzero(top_scores > 0)[0]).combine_chunks(),
            "word": pa.array(top_words[top_scores > 0], pa.string()),
            "similarity": top_scores[top_scores > 0],
        }
    )


def keyword_neighbours(
    corpus: DataFrame,
    lexicon: DataFrame,
    limit: int = 10,
    window: int = 2,
    dimensions: int = 4096,
    min_pairs: int = 20,
) -> DataFrame:
    """Return `(keyword, place, word, similarity)` for the words most similar in context to each keyword.

    Keywords are matched as whole terms, so `c++` does not match `c`. Words and keywords that occur in fewer
    than `min_pairs` pairs are too rare to embed and are used only as contexts. Each block of keywords
    takes one scan of the vectors, which emits only the top candidates from each partition.
    """
    n_partitions = estimate_block_count(corpus, BLOCK_BYTES)
    counts = materialize(
        compute_context_counts(corpus, window, dimensions, n_partitions), "contexts"
    )
    vectors = materialize(word_vectors(counts, min_pairs, n_partitions), "word-vectors")
    keywords = get_distinct_keywords(lexicon).select(col("keyword").alias("word"))
    targets = materialize(vectors.join(keywords, "word", "left_semi"), "targets")
    n_blocks = targets.count() // BLOCK_WORDS + 1

    def find_block_neighbours(block_id: int) -> DataFrame:
        block_targets = targets.filter(
            pmod(xxhash64("word"), lit(n_blocks)) == block_id
        ).toArrow()
        candidates = vectors.sortWithinPartitions("word").mapInArrow(
            partial(_find_top_k_neighbours, block_targets, dimensions, limit),
            "keyword string, word string, similarity double",
        )
        ranked = top_per_group(
            candidates, ["keyword"], [desc("similarity"), "word"], limit
        )
        return materialize(
            ranked.select("keyword", "place", "word", "similarity"), "neighbours"
        )

    return reduce(DataFrame.union, map(find_block_neighbours, range(n_blocks)))

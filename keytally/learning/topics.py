"""Discover the topics of a corpus by spectral co-clustering, without a keyword list.

Words of the same topic co-occur in documents, so they align in the space of the leading singular vectors
of the normalised document-word matrix (Dhillon, 2001). A few power iterations over the documents find
those vectors, and a rotation turns them into topics (Damle, Minden and Ying, 2019). Unlike a randomly
initialised mixture model, this cannot get stuck in a local optimum that merges two topics.

Word vectors stay in a distributed table; only matrices sized by the number of topics are collected.
Documents are hash-partitioned into blocks. A word's vector is sent once per block that contains the
word, rather than once per document, and document vectors stay local to their block's task.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from keytally.execution import register_module_by_value
from keytally.functions.names import digest
from keytally.functions.scalars import total
from keytally.functions.text import extract_visible_words
from keytally.operators.blocks import (
    rebatch_by_items,
    estimate_block_count,
    collect_by_key,
)
from keytally.operators.counting import count_documents
from keytally.operators.joins import broadcast_if_small
from keytally.operators.matrices import (
    matrix_to_lists,
    lists_to_matrix,
    get_parent_row_indices,
    sum_partial_rows,
)
from keytally.operators.ordering import top_per_group
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

# Tracking more singular vectors than there are topics makes the leading ones converge in fewer passes.
OVERSAMPLING = 3

NO_TOPIC = 0

# Upper bounds on the average text size and document count of a block.
BLOCK_BYTES = 256 * 1024 * 1024
BLOCK_DOCUMENTS = 100_000


def _transform_vectors(
    words: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply `transform` to each batch of the `vector` column as a matrix, and materialize the result."""

    @arrow_udf("array<double>")
    def transform_udf(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(transform(lists_to_matrix(vectors)))

    return materialize(words.withColumn("vector", transform_udf("vector")), "words")


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate the arrays and return their sorted, deduplicated values."""
    values = np.concatenate(arrays)
    values.sort()
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def _dictionary_encode(
    values: pa.Array, dictionary: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index, and the dictionary with unseen values appended."""
    encoded = pa.concat_arrays(
        [dictionary.cast(values.type), values]
    ).dictionary_encode()
    return (
        encoded.indices[len(dictionary) :].to_numpy().astype(np.int64),
        encoded.dictionary,
    )


def _build_word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct, space-separated `words` for each chunk and document."""
    for chunk in rebatch_by_items(batches, "words"):
        doc_ids, doc_dictionary = _dictionary_encode(chunk["doc"], pa.array([]))
        words, vocab = _dictionary_encode(chunk["words"].flatten(), pa.array([]))
        pairs = _sorted_unique(
            [doc_ids[get_parent_row_indices(chunk["words"])] << 32 | words]
        )
        doc_ids, words = collect_by_key(
            pa.array(pairs >> 32), vocab.take(pairs & 0xFFFFFFFF)
        )
        words = pc.binary_join(words, pa.scalar(" ", vocab.type))
        yield pa.record_batch({"doc": doc_dictionary.take(doc_ids), "words": words})


def _invert_word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build an inverted index from words to documents, given all the word lists of a block."""
    doc_dictionary = pa.array([b""])
    vocab = pa.array([])
    pair_chunks = []
    for chunk in rebatch_by_items(batches, "words"):
        doc_ids, doc_dictionary = _dictionary_encode(chunk["doc"], doc_dictionary)
        word_ids, vocab = _dictionary_encode(chunk["words"].flatten(), vocab)
        pair_chunks.append(
            word_ids << 32 | doc_ids[get_parent_row_indices(chunk["words"])]
        )
        if sum(map(len, pair_chunks)) > 2 * len(pair_chunks[0]):
            pair_chunks = [_sorted_unique(pair_chunks)]
    if pair_chunks:
        pairs = _sorted_unique(pair_chunks)
        pair_chunks.clear()
        offsets = pairs.searchsorted(np.arange(len(vocab) + 1) << 32)
        doc_ids = pa.ListArray.from_arrays(offsets, pairs.astype(np.int32))
        block_sizes = np.full(len(vocab), len(doc_dictionary), np.int32)
        yield pa.record_batch(
            {"word": vocab, "docs": doc_ids, "block_size": block_sizes}
        )


def _build_postings(corpus: DataFrame, n_blocks: int) -> DataFrame:
    """Return `(word, docs, block_size, block)`: per block, the IDs of the documents that contain each word.

    IDs are local to a block and range from 1 to `block_size - 1`. Rows with a null `doc` get ID 0.
    """
    return (
        corpus.filter(col("text").isNotNull())
        .select(
            coalesce(digest("doc"), lit(b"")).alias("doc"),
            extract_visible_words("text").alias("words"),
        )
        .mapInArrow(_build_word_lists, "doc binary, words string")
        .repartitionById(n_blocks, pmod(F.hash("doc"), lit(n_blocks)))
        .withColumn("words", split("words", " "))
        .mapInArrow(_invert_word_lists, "word string, docs array<int>, block_size int")
        .sortWithinPartitions("word")
        .withColumn("block", spark_partition_id())
    )


def _join_word_vectors(
    postings: DataFrame, words: DataFrame, n_blocks: int
) -> DataFrame:
    """Join each posting list to its word's `vector`, with one partition per block."""
    vectors = broadcast_if_small(words.select("word", "vector"))
    return postings.join(vectors, "word").repartitionById(n_blocks, "block")


def _sum_document_vectors(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return a block's sums of `vector / scale`, one column per document, and each document's word count.

    Also return copies of the postings without vectors, so only one batch of vectors is in memory at a time.
    """
    sums = np.zeros((0, 0))
    n_words = np.zeros(0)
    postings = []
    for batch in batches:
        vectors = lists_to_matrix(batch["vector"]).T / batch["scale"].to_numpy()
        doc_ids = batch["docs"].flatten().to_numpy()
        lengths = batch["docs"].value_lengths().to_numpy()
        block_size = batch["block_size"][0].as_py()
        if not postings:
            sums = np.zeros((len(vectors), block_size))
            n_words = np.zeros(block_size)
        for row, values in zip(sums, vectors):
            row += np.bincount(doc_ids, np.repeat(values, lengths), block_size)
        n_words += np.bincount(doc_ids, minlength=block_size)
        postings.append(
            batch.select(["word", "docs", "scale"]).take(np.arange(len(batch)))
        )
    return sums, n_words, postings


def _run_power_iteration(blocks: DataFrame, n_components: int) -> DataFrame:
    """Average the word vectors of each document, then sum those averages for each word."""

    def compute_block_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_vectors, n_words, postings = _sum_document_vectors(batches)
        doc_vectors /= np.maximum(n_words, 1)
        # Rows with a null `doc` are assigned a topic but excluded from the fit.
        doc_vectors[:, :1] = 0
        for batch in postings:
            doc_ids, starts = (
                batch["docs"].flatten().to_numpy(),
                batch["docs"].offsets.to_numpy()[:-1],
            )
            word_sums = np.array(
                [np.add.reduceat(row.take(doc_ids), starts) for row in doc_vectors]
            )
            vectors = matrix_to_lists((word_sums / batch["scale"].to_numpy()).T)
            yield pa.record_batch({"word": batch["word"], "vector": vectors})

    sums_sql = ", ".join(f"sum(vector[{i}])" for i in range(n_components))
    # Words are unique within a block, so map-side aggregation before the shuffle would gain nothing.
    partial_sums = blocks.mapInArrow(
        compute_block_sums, "word string, vector array<double>"
    ).repartition("word")
    return materialize(
        partial_sums.groupBy("word").agg(expr(f"array({sums_sql})").alias("vector")),
        "words",
    )


def _compute_whitening_matrix(words: DataFrame, n_components: int) -> np.ndarray:
    """Return the matrix that orthonormalises the vectors' columns, ordered by descending singular value."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vectors in (lists_to_matrix(batch["vector"]) for batch in batches):
            yield pa.record_batch(
                {
                    "row": np.arange(n_components),
                    "values": matrix_to_lists(vectors.T @ vectors),
                }
            )

    partial_grams = words.mapInArrow(
        compute_partial_grams, "row bigint, values array<double>"
    )
    eigenvectors, eigenvalues, _ = np.linalg.svd(
        sum_partial_rows(partial_grams, (n_components, n_components))
    )
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[0]
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _select_anchor_rows(vectors: np.ndarray) -> np.ndarray:
    """Select up to one row per column, greedily taking the row with the largest residual (pivoted QR)."""
    pivots, residuals = [], vectors.copy()
    for _ in range(min(vectors.shape)):
        pivots.append(np.linalg.norm(residuals, axis=1).argmax())
        direction = residuals[pivots[-1]] / (np.linalg.norm(residuals[pivots[-1]]) or 1)
        residuals -= np.outer(residuals @ direction, direction)
    return vectors[pivots]


def _compute_topic_shares(words: DataFrame) -> DataFrame:
    """Rotate the axes towards the anchor words and return each word's distribution over topics."""

    def select_anchor_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = []
        for batch in batches:
            candidates = [
                _select_anchor_rows(
                    np.vstack([*candidates, lists_to_matrix(batch["vector"])])
                )
            ]
        yield from (
            pa.record_batch({"vector": matrix_to_lists(vectors)})
            for vectors in candidates
        )

    schema = "vector array<double>"
    anchors = (
        words.mapInArrow(select_anchor_candidates, schema)
        .repartition(1)
        .mapInArrow(select_anchor_candidates, schema)
    )
    u, _, vt = np.linalg.svd(np.array([row.vector for row in anchors.collect()]).T)

    def compute_shares(vectors: np.ndarray) -> np.ndarray:
        loadings = np.maximum(vectors @ u @ vt, 1e-3) ** 2
        return loadings / loadings.sum(axis=1, keepdims=True)

    return _transform_vectors(words, compute_shares)


def _count_documents_per_topic(blocks: DataFrame) -> DataFrame:
    """Return `(topic, count)`, assigning each document to the topic with the largest sum of word shares."""

    def count_dominant_topics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, n_words, _ = _sum_document_vectors(batches)
        if n_words.any():
            topic_ids, counts = np.unique(
                sums.argmax(axis=0)[n_words > 0], return_counts=True
            )
            yield pa.record_batch(
                {"topic": topic_ids.astype(np.int32), "count": counts}
            )

    partial_counts = blocks.withColumn("scale", lit(1.0)).mapInArrow(
        count_dominant_topics, "topic int, count bigint"
    )
    return materialize(
        partial_counts.groupBy("topic").agg(F.sum("count").alias("count")), "sizes"
    )


def _build_unassigned_row(topic_sizes: DataFrame, n_documents: int) -> DataFrame:
    """Return the `NO_TOPIC` row for documents not assigned to a topic, or no rows if there are none."""
    unassigned = topic_sizes.agg(
        lit(NO_TOPIC).cast("long"), lit(""), n_documents - total("count")
    )
    return unassigned.toDF("topic_no", "top_words", "n_docs").filter(col("n_docs") > 0)


def _summarize_topics(
    topic_sizes: DataFrame, shares: DataFrame, n_words: int
) -> DataFrame:
    # A top word is both frequent within its topic and rare outside it.
    word_topics = shares.select(
        "word", "spread", posexplode("vector").alias("topic", "share")
    )
    sort_keys = [(col("spread") * col("share") ** 2).desc(), "word"]
    joined_words = array_join(
        sort_array(collect_list(struct("place", "word")))["word"], ","
    )
    top_words = top_per_group(word_topics, ["topic"], sort_keys, n_words)
    topic_labels = top_words.groupBy("topic").agg(joined_words.alias("top_words"))
    topic_no = (
        row_number().over(Window.orderBy(desc("count"), "top_words")).cast("long")
    )
    return topic_labels.join(topic_sizes, "topic", "left").select(
        topic_no, "top_words", zeroifnull("count")
    )


def discover_topics(
    corpus: DataFrame,
    n_topics: int = 12,
    n_words: int = 10,
    max_doc_share: float = 0.15,
    passes: int = 4,
) -> DataFrame:
    """Return `(topic_no, top_words, n_docs)`: each topic's top words and number of assigned documents.

    Topics are numbered by descending size. The vocabulary includes every word that occurs in at least
    two documents and in at most `max_doc_share` of them. Markup is ignored. Words are deduplicated per
    document so that one very large document cannot dominate every topic. Documents with no vocabulary
    words are counted under `NO_TOPIC`, so `n_docs` sums to the size of the corpus.
    """
    n_documents = count_documents(corpus)
    n_blocks = max(
        estimate_block_count(corpus, BLOCK_BYTES), n_documents // BLOCK_DOCUMENTS + 1
    )
    postings = materialize(_build_postings(corpus, n_blocks), "doc-words")
    is_informative = col("spread").between(2, max(max_doc_share * n_documents, 2))
    doc_freqs = (
        postings.groupBy("word")
        .agg(F.sum(size("docs")).alias("spread"))
        .filter(is_informative)
    )
    doc_freqs = materialize(doc_freqs, "spreads")

    (mean_doc_freq,) = doc_freqs.agg(avg("spread")).first()
    if mean_doc_freq is None:
        return _build_unassigned_row(
            corpus.sparkSession.range(0).toDF("count"), n_documents
        )
    # Regularise with the mean document frequency so a few rare co-occurring words cannot form a topic.
    scales = doc_freqs.select(
        "word", sqrt(col("spread") + mean_doc_freq).alias("scale")
    )
    postings = materialize(
        postings.join(broadcast_if_small(scales), "word"), "telling-words"
    )

    n_components = OVERSAMPLING * n_topics
    initial_vector = F.transform(
        sequence(lit(1), lit(n_components)), lambda i: xxhash64("word", i) / 2.0**63
    )
    words = doc_freqs.select("word", initial_vector.alias("vector"))
    # Initial vectors depend only on the word, so compute them after the shuffle instead of joining them in.
    blocks = postings.repartitionById(n_blocks, "block").withColumn(
        "vector", initial_vector
    )
    for passes_left in reversed(range(passes)):
        words = _run_power_iteration(blocks, n_components)
        whitening = _compute_whitening_matrix(words, n_components)[
            :, : n_components if passes_left else n_topics
        ]
        words = _transform_vectors(words, partial(np.dot, b=whitening))
        n_components = whitening.shape[1]
        if passes_left:
            blocks = _join_word_vectors(postings, words, n_blocks)
    shares = _compute_topic_shares(words)
    topic_sizes = _count_documents_per_topic(
        _join_word_vectors(postings, shares, n_blocks)
    )
    summary = _summarize_topics(topic_sizes, shares.join(doc_freqs, "word"), n_words)
    return _build_unassigned_row(topic_sizes, n_documents).union(summary)

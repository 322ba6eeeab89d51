"""Per-host boilerplate removal and rule-based filtering of low-quality documents.

A single scan computes each document's metrics and hashes its lines. All subsequent aggregation
runs on those hashes.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from keytally.execution import register_module_by_value
from keytally.functions.scalars import bind_once
from keytally.llm.arrays import rebatch_by_bytes, split_words
from keytally.llm.documents import (
    limit_arrow_batch_size,
    pack_documents,
    unpack_documents,
    sanitize_text,
)
from keytally.operators.joins import broadcast_if_small, lookup, with_group_totals
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_PUNCTUATION = string.punctuation.encode()
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_TYPE = pa.struct(
    [("line_no", pa.int32()), ("line_hash", pa.int64()), ("line_words", pa.int64())]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate for a host if it appears in more than `max_line_docs` of the host's
    documents. Small hosts never reach that count, so a line also qualifies if it appears in at
    least `min_line_docs` documents and in more than `max_line_percent` of the host's documents.
    """

    max_line_docs: int = 10
    min_line_docs: int = 3
    max_line_percent: int = 30
    min_words: int = 20
    max_repeat_percent: int = 30
    min_left_percent: int = 25


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text that belong to a repeated n-gram of `REPEAT_WINDOW` words."""
    words, offsets = split_words(texts)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # Prefix doubling: identical n-grams within a text share an id, and each pass doubles the width.
    ngram_ids = pd.factorize(
        row_indices << 32 | words.dictionary_encode().indices.to_numpy()
    )[0]
    width = 1
    while width < REPEAT_WINDOW:
        ngram_ids = pd.factorize(ngram_ids[:-width] << 32 | ngram_ids[width:])[0]
        width = 2 * width
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(len(words), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return np.bincount(row_indices[is_repeated], minlength=len(texts))


def _compute_text_metrics(text: str) -> tuple:
    """Return the first four `_COUNT_COLUMNS` and a record for each non-empty normalised line."""
    data = text.encode()
    normalised_lines = text.lower().encode().translate(None, _PUNCTUATION).split(b"\n")
    n_words, nonblank_lines, line_records = 0, [], []
    for line_no, (line, normalised) in enumerate(
        zip(data.split(b"\n"), normalised_lines)
    ):
        if line_words := len(line.split()):
            n_words += line_words
            nonblank_lines.append(line)
        if normalised := b" ".join(normalised.split()):
            line_records.append(
                (line_no, xxhash.xxh3_64_intdigest(normalised) - (1 << 63), line_words)
            )
    n_spaces = len(data) - len(data.translate(None, string.whitespace.encode()))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (
        n_words,
        len(text) - n_spaces,
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        line_records,
    )


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        *counts, lines = zip(*map(_compute_text_metrics, batch["text"].to_pylist()))
        counts = [
            pa.array(values, pa.int64())
            for values in (*counts, _count_repeated_words(batch["text"]))
        ]
        columns = [batch["key"], *counts, pa.array(lines, pa.list_(_LINE_TYPE))]
        yield pa.record_batch(columns, ["key", *_COUNT_COLUMNS, "lines"])


def _document_key(host: Column | str) -> Column:
    """Build the join key for rule results. Using a struct keeps the join null-safe on `doc_id`."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(host).alias("host"),
        xxhash64("text").alias("content"),
    ).alias("key")


def _find_boilerplate_lines(
    metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return `(key, removed)` for each document that contains boilerplate lines."""
    host_counts = metrics.groupBy("key.host").agg(
        count_distinct("key.content").alias("host_docs")
    )
    lines = metrics.select("key", "key.host", inline("lines"))
    n_docs = count_distinct("key.content")
    min_docs = min(thresholds.min_line_docs, thresholds.max_line_docs + 1)
    shared_lines = with_group_totals(
        lines, ["host", "line_hash"], "key", {"n_docs": n_docs}, n_docs >= min_docs
    )
    exceeds_count = col("n_docs") > thresholds.max_line_docs
    exceeds_percent = 100 * col("n_docs") > thresholds.max_line_percent * col(
        "host_docs"
    )
    return (
        lookup(shared_lines, materialize(host_counts, "hosts"), ["host"], spread="key")
        .where(exceeds_count | exceeds_percent)
        .groupBy("key")
        .agg(sort_array(collect_set(struct("line_no", "line_words"))).alias("removed"))
    )


def _evaluate_rules(
    documents: DataFrame, host: Column | str, thresholds: QualityThresholds
) -> DataFrame:
    keyed_texts = limit_arrow_batch_size(documents).select(
        _document_key(host), sanitize_text()
    )
    schema = (
        f"key {keyed_texts.schema['key'].dataType.simpleString()}, "
        + "".join(f"{name} bigint, " for name in _COUNT_COLUMNS)
        + "lines array<struct<line_no: int, line_hash: bigint, line_words: bigint>>"
    )
    metrics = materialize(
        keyed_texts.mapInArrow(_compute_batch_metrics, schema), "measures"
    )

    n_words = col("n_words")
    removed = coalesce("removed", array())
    n_remaining = aggregate(
        removed, n_words, lambda acc, line: acc - line["line_words"]
    )
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    too_few_remaining = (n_remaining < thresholds.min_words) | (
        100 * n_remaining < thresholds.min_left_percent * n_words
    )
    return metrics.join(
        _find_boilerplate_lines(metrics, thresholds), "key", "left"
    ).select(
        "key",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        n_remaining.alias("n_words_left"),
        removed["line_no"].alias("removed_lines"),
    )


def assess_documents(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and rule results for each row with `doc_id`, `text` and a host.

    - `n_words`: number of words, delimited by space, tab, LF, VT, FF or CR.
    - `word_chars`: number of code points in those words.
    - `n_symbols`: number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line of the text.
    - `n_repeat_words`: number of words in an 8-gram that occurs more than once in the text.
    - `base_failed`: whether the original text is too short or too repetitive.
    - `removed_lines`: zero-based line numbers of the boilerplate lines.
    - `n_words_left`: number of words remaining after boilerplate removal.
    - `kept`: whether the base checks pass and enough words remain, by count and by percentage.

    For boilerplate detection, lines are lower-cased, stripped of ASCII punctuation and have their
    whitespace collapsed; lines that become empty are never removed. Exact duplicates within a host
    count as one document, so copying a page does not turn it into boilerplate, and duplicate rows
    get identical results. Null hosts are grouped as one host. Null text has no words and fails.
    Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    results = _evaluate_rules(documents, host, thresholds)
    return results.select("key.doc_id", *results.columns[1:])


def clean_documents(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `assess_documents`, with all columns and boilerplate lines removed."""
    changes = _evaluate_rules(documents, host, thresholds).select(
        "key", "kept", "removed_lines"
    )
    changes = changes.where(~col("kept") | (size("removed_lines") > 0)).distinct()
    changes = broadcast_if_small(materialize(changes, "changes"))
    joined = pack_documents(documents, _document_key(host)).join(changes, "key", "left")

    def remove_boilerplate(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    cleaned_text = when(
        col("kept"), bind_once(split("document.text", "\n"), remove_boilerplate)
    )
    return unpack_documents(joined.where(coalesce("kept", lit(True))), cleaned_text)

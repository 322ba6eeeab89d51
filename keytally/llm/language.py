"""Language identification using hyperdimensional computing.

Each letter maps to a random +1/-1 vector. A trigram vector binds its letter vectors by rotating each
according to its position and multiplying them elementwise. A text's profile bundles (sums) its
trigram vectors, and a language's prototype bundles the profiles of its texts. Each text is assigned
the language whose prototype has the highest cosine similarity (Joshi, Halseth and Kanerva, "Language
geometry using random indexing", 2016). Only per-language partial sums are shuffled.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    greatest,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from keytally.execution import register_module_by_value
from keytally.llm.arrays import (
    rebatch_by_bytes,
    flatten_code_points,
    all_unicode_characters,
)
from keytally.llm.documents import (
    select_id_and_text,
    limit_arrow_batch_size,
    sanitize_text,
)
from keytally.operators.matrices import matrix_to_lists, lists_to_matrix
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

UNDETERMINED = "und"

# Maximum number of prototypes scored per pass (16 MB by default). Larger models need multiple passes.
LANGUAGES_AT_ONCE = 1024

_POINT_BITS = 21
_TRIGRAMS_AT_ONCE = 512


class LanguageModel(NamedTuple):
    """A materialized `(lang, prototype)` table and the seed used to generate letter vectors."""

    prototypes: DataFrame
    seed: int


class _PrototypeBlock(NamedTuple):
    languages: pa.Array
    directions: np.ndarray
    is_last: bool


class TextProfiler:
    """Encodes texts as profile vectors. Letter vectors are hash-derived, so any script is supported."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions, self._seed = dimensions, seed
        self._is_letter = np.asarray(pc.utf8_is_alpha(all_unicode_characters()))

    def letter_vector(self, code_point: int) -> np.ndarray:
        """Return the deterministic +1/-1 vector for a code point."""
        digest = hashlib.shake_128(f"{self._seed}:{code_point}".encode()).digest(
            self._dimensions // 8 + 1
        )
        bits = np.unpackbits(np.frombuffer(digest, np.uint8), count=self._dimensions)
        return bits.view(np.int8) * 2 - 1

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        code_points = (
            trigrams >> _POINT_BITS * np.arange(3)[:, None] & (1 << _POINT_BITS) - 1
        )
        alphabet, letter_ids = np.unique(code_points, return_inverse=True)
        letters = np.array([self.letter_vector(code_point) for code_point in alphabet])
        last, middle, first = letter_ids.reshape(code_points.shape)
        bound = (
            np.roll(letters, 2, axis=1)[first]
            * np.roll(letters, 1, axis=1)[middle]
            * letters[last]
        )
        return bound.astype(np.float32)

    def _trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercase trigram centered on each letter and the index of its text.

        Non-letter characters are treated as spaces.
        """
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        code_points, offsets = flatten_code_points(padded)
        is_letter = self._is_letter[code_points]
        code_points = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
        trigrams = (
            code_points[:-2] << _POINT_BITS | code_points[1:-1]
        ) << _POINT_BITS | code_points[2:]
        return (
            trigrams[is_letter[1:-1]],
            np.repeat(np.arange(len(texts)), np.diff(offsets))[is_letter],
        )

    def bundle(self, texts: pa.Array, target_rows: np.ndarray) -> np.ndarray:
        """Sum text profiles into a matrix, adding the profile of text `i` to row `target_rows[i]`.

        A trigram that occurs n times in a text has weight 1 + floor(log2 n), so a repeated word
        cannot dominate the profile. Each block of trigrams is accumulated with one matrix product.
        """
        trigrams, text_ids = self._trigrams(texts)
        trigram_ids, vocabulary = pd.factorize(trigrams)
        pair_keys, counts = np.unique(
            trigram_ids * len(texts) + text_ids, return_counts=True
        )
        trigram_ids, text_ids = np.divmod(pair_keys, len(texts))
        weights = np.frexp(counts)[1]

        profiles = np.zeros((target_rows.max() + 1, self._dimensions), np.float32)
        offsets = np.arange(0, len(vocabulary), _TRIGRAMS_AT_ONCE)
        for offset, (start, end) in zip(
            offsets, pairwise([*trigram_ids.searchsorted(offsets), len(trigram_ids)])
        ):
            vectors = self._bind(vocabulary[offset : offset + _TRIGRAMS_AT_ONCE])
            indices, active_rows = pd.factorize(target_rows[text_ids[start:end]])
            indices = indices * len(vectors) + trigram_ids[start:end] - offset
            weight_sums = np.bincount(
                indices, weights[start:end], len(active_rows) * len(vectors)
            )
            profiles[active_rows] += (
                weight_sums.astype(np.float32).reshape(len(active_rows), -1) @ vectors
            )
        return profiles


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _compute_partial_sums(
    dimensions: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {"lang": list(sums), "sums": matrix_to_lists(np.array(list(sums.values())))}
        )

    profiler, sums = TextProfiler(dimensions, seed), {}
    for batch in rebatch_by_bytes(batches):
        encoded_langs = batch["lang"].dictionary_encode()
        batch_sums = profiler.bundle(batch["text"], encoded_langs.indices.to_numpy())
        for lang, batch_sum in zip(encoded_langs.dictionary.to_pylist(), batch_sums):
            sums[lang] = sums.get(lang, 0) + batch_sum.astype(np.int64)
        if len(sums) >= LANGUAGES_AT_ONCE:
            yield to_record_batch(sums)
            sums = {}
    if sums:
        yield to_record_batch(sums)


def fit_language_model(
    examples: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageModel:
    """Fit one prototype per language from all `(text, lang)` rows, for any number of languages.

    Rows with a null language or no letters are ignored. Duplicate rows are each counted.
    """
    lang = make_valid_utf8(col("lang").cast("string")).alias("lang")
    examples = (
        limit_arrow_batch_size(examples)
        .dropna(subset="lang")
        .select(lang, sanitize_text())
    )
    prototype = sort_array(collect_list(struct("dimension", "value")))["value"]
    prototypes = (
        examples.mapInArrow(
            partial(_compute_partial_sums, dimensions, seed),
            "lang string, sums array<bigint>",
        )
        .select("lang", posexplode("sums").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(prototype.alias("prototype"))
        .where(exists("prototype", lambda value: value != 0))
    )
    return LanguageModel(materialize(prototypes, "prototypes"), seed)


def _iter_prototype_blocks(prototypes: DataFrame) -> Iterator[_PrototypeBlock]:
    """Lazily fetch blocks of prototypes, sorted by language in code point order."""
    remaining = prototypes
    while len(page := remaining.orderBy("lang").limit(LANGUAGES_AT_ONCE + 1).toArrow()):
        languages, vectors = (
            column.combine_chunks() for column in page[:LANGUAGES_AT_ONCE].columns
        )
        is_last = len(page) <= LANGUAGES_AT_ONCE
        yield _PrototypeBlock(
            languages, _normalize_rows(lists_to_matrix(vectors)), is_last
        )
        if is_last:
            return
        remaining = prototypes.where(col("lang") > languages[-1].as_py())


def _update_nearest_prototype(
    block: _PrototypeBlock, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update each text's best match using one prototype block. Text is nulled after the last block."""
    profiler = TextProfiler(block.directions.shape[1], seed)
    for batch in rebatch_by_bytes(batches):
        profiles = profiler.bundle(batch["text"], np.arange(len(batch)))
        cosines = (_normalize_rows(profiles) @ block.directions.T).round(12)
        best_langs = block.languages.take(cosines.argmax(axis=1))
        best_cosines = cosines.max(axis=1)
        is_better = profiles.any(axis=1) & (best_cosines > batch["cosine"].to_numpy())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": (
                    pa.nulls(len(batch), pa.string())
                    if block.is_last
                    else batch["text"]
                ),
                "lang_pred": pc.if_else(is_better, best_langs, batch["lang_pred"]),
                "cosine": pc.if_else(is_better, best_cosines, batch["cosine"]),
            }
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, lang_pred, score)` for each `(doc_id, text)` row, based only on its full text.

    `score` is the cosine similarity to the nearest prototype, clamped at 0. Ties go to the language
    that sorts first. Null texts and texts without letters get `und` with score 0, as do all texts if
    the model is empty. Null ids are passed through, duplicate rows each get a prediction, other
    columns are ignored, and empty input returns no rows.
    """
    scored = select_id_and_text(documents).withColumns(
        {"lang_pred": lit(UNDETERMINED), "cosine": lit(-2.0)}
    )
    schema = "doc_id bigint, text string, lang_pred string, cosine double"
    for block in _iter_prototype_blocks(model.prototypes):
        scored = scored.mapInArrow(
            partial(_update_nearest_prototype, block, model.seed), schema
        )
        scored = scored if block.is_last else materialize(scored, "nearest")
    score = least(greatest("cosine", lit(0.0)), lit(1.0))
    return scored.select("doc_id", "lang_pred", score.alias("score"))

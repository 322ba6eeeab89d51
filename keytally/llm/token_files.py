"""Reading and writing token ids as ORC files, sorted by document id.

A dataset is a directory with two tables. `tokens` has one file per shard and one row per document,
holding its `ids` and its `position` within the shard. `shards` holds `shard_start`, each shard's
offset in the global token stream, so that shards can be written independently.

ORC stores the ids with integer run-length encoding, in stripes that tasks read independently. Row
indexes and Bloom filters on `doc_id` let predicate pushdown skip stripes and row groups.
"""

import os
import string
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from keytally.execution import register_module_by_value
from keytally.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    unflatten_bytes,
    split_words,
)
from keytally.llm.documents import select_id_and_text
from keytally.llm.vocabularies import PieceCache, read_vocabulary
from keytally.operators.joins import broadcast_if_small
from keytally.sources import storage

register_module_by_value(__name__)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, position bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start bigint"

# Each batch scans the whole word cache, so use larger batches than usual to amortise the cost.
CHUNK_BYTES = 8 << 20

# ASCII punctuation that can follow a word without starting a contraction or a special token.
_TRAILING_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("'<")))

# Latin-1 and basic Cyrillic letters: unchanged by normalisation, and the same length in lower case.
_STEM_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"

# Byte-level models read bytes as Latin-1, remapping unprintable bytes to code points from 256 up.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}

# Caching is only enabled if encoding this text word by word gives the same ids as encoding it whole.
_PROBE_TEXT = (
    " It's a\tTEST,  of\r\n12 Words.\x0b\x0cand (more) e\u0301! ÉTÉ Größe, Ёж 語?\n\n"
)
_PROBE_TEXT += " Xyz".join(_TRAILING_PUNCTUATION)


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    values, offsets = array("i"), [0]
    for ids in id_lists:
        values.fromlist(ids)
        offsets.append(len(values))
    return pa.ListArray.from_arrays(offsets, np.asarray(values, np.int32))


def _split_trailing_punctuation(words: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
    """Split each word into two parts: a lower-cased stem and its trailing punctuation.

    If the stem does not match `_STEM_PATTERN`, the parts are the unchanged word and an empty string.
    """
    words = words.cast(pa.string())
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_stem = pc.match_substring_regex(stems, _STEM_PATTERN)
    data, offsets = flatten_bytes(pc.if_else(is_stem, pc.utf8_lower(words), words))
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += pc.binary_length(pc.if_else(is_stem, stems, words)).to_numpy()
    return unflatten_bytes(data, part_offsets), np.arange(0, len(part_offsets), 2)


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids from a tokenizer's JSON definition.

    If the tokenizer lower-cases, drops whitespace and ends tokens at word boundaries, encoding uses
    a word cache backed by a stem cache. Any other tokenizer encodes each text whole.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_stem(stem: bytes) -> list[int]:
        byte_level_text = (
            stem.decode()
            if stem.isascii()
            else stem.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return [token.id for token in model.tokenize(byte_level_text)]

    def encode_parts(parts: pa.BinaryArray) -> pa.ListArray:
        stem_mask = np.asarray(
            pc.match_substring_regex(parts.cast(pa.string()), _STEM_PATTERN)
        )
        return _to_id_list_array(
            encode_stem(part) if is_stem else encode(part.decode())
            for part, is_stem in zip(np.asarray(parts), stem_mask.tolist())
        )

    part_cache = PieceCache(encode_parts)
    word_cache = PieceCache(
        lambda words: part_cache.ids(*_split_trailing_punctuation(words))
    )

    def encode_with_cache(texts: pa.Array) -> pa.ListArray:
        return word_cache.ids(*split_words(texts))

    end_of_word_suffix = getattr(model, "end_of_word_suffix", None)
    if end_of_word_suffix and encode_with_cache(
        pa.array([_PROBE_TEXT])
    ).to_pylist() == [encode(_PROBE_TEXT)]:
        return encode_with_cache
    return lambda texts: _to_id_list_array(map(encode, texts.to_pylist()))


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    n_shards: int | None = None,
    stripe_bytes: int = 16 << 20,
    index_rows: int = 1000,
) -> None:
    """Tokenize each `(doc_id, text)` row, append `end_id`, and write a new dataset to `path`.

    No other special tokens are added. Shards are range-partitioned by id, by default one per
    shuffle partition. Null or empty text encodes to just `end_id`, and each text is written as one
    row regardless of length. Rows with duplicate ids are all written, ordered by text hash, and
    null ids sort last. Other columns are ignored, and empty input produces an empty dataset. Raises
    an error if `path` already exists.
    """
    spark = documents.sparkSession
    storage.assert_path_absent(spark, path)
    tokenizer_json = read_vocabulary(spark, tokenizer_file, DEFAULT_TOKENIZER)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, position = None, 0
        for batch in rebatch_by_bytes(batches, CHUNK_BYTES):
            encode = encode or build_text_encoder(tokenizer_json)
            ids = encode(batch["text"])
            terminated_ids = np.insert(
                ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id
            )
            offsets = lengths_to_offsets(ids.value_lengths().to_numpy() + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "position": position + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, terminated_ids),
                }
            )
            position += offsets[-1]

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_documents = (
        select_id_and_text(documents)
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_rows,
        "orc.create.index": True,
        "orc.row.index.stride": index_rows,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = sorted_documents.withColumn("shard", spark_partition_id()).mapInArrow(
        encode_shard, TOKENS_SCHEMA
    )
    tokens.write.options(**options).orc(f"{path}/tokens")

    written_tokens = spark.read.schema(TOKENS_SCHEMA).orc(
        storage.escape_glob(f"{path}/tokens")
    )
    shard_sizes = written_tokens.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )
    storage.mark_success(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `(doc_id, start, n_tokens, ids)`, where `start` is the offset in the global token stream.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    tokens = spark.read.schema(TOKENS_SCHEMA).orc(storage.escape_glob(f"{path}/tokens"))
    shards = spark.read.schema(SHARDS_SCHEMA).orc(storage.escape_glob(f"{path}/shards"))
    start = (col("shard_start") + col("position")).alias("start")
    return tokens.join(broadcast_if_small(shards), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )

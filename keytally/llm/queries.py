"""Queries that run each operator on a full table. Each takes `spark` and a `tables` directory."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, transform

from keytally.execution import register_module_by_value
from keytally.llm import (
    byte_bpe,
    language,
    mixing,
    quality_classifier,
    secret_scan,
    token_files,
)
from keytally.llm.documents import is_held_out
from keytally.llm.embedding_duplicates import find_near_duplicate_vectors
from keytally.llm.extraction import extract_main_text
from keytally.llm.near_duplicates import find_near_duplicate_groups
from keytally.llm.quality_rules import assess_documents
from keytally.llm.vocabularies import ids_to_bytes
from keytally.sources import storage
from keytally.sources.scratch import materialize, new_scratch_path
from keytally.sources.tables import table_path

register_module_by_value(__name__)

# Approximate input size, as stored, for each token file shard.
SHARD_INPUT_BYTES = 64 << 20

GOOD_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a Parquet table from the `tables` directory, inferring its schema."""
    return spark.read.parquet(storage.escape_glob(table_path(tables, name)))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 1, 2, 3."""
    size = mixing.word_count().alias("size")
    sizes = materialize(
        read_table(spark, tables, "documents").select("doc_id", "source", size), "sizes"
    )
    plan = mixing.build_mixing_plan(sizes, size=col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "document.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, tables, "pages"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents, using five-word shingles and a similarity of at least 75%."""
    return find_near_duplicate_groups(read_table(spark, tables, "documents"))


def byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte-level token count, with checksums of the ids and decoded text."""
    documents = read_table(spark, tables, "documents")
    return byte_bpe.encode_with_checksums(documents, byte_bpe.Ranks.read(spark)).drop(
        "ids"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's metrics and whether it is kept after per-source boilerplate removal."""
    results = assess_documents(read_table(spark, tables, "documents"))
    n_removed = F.size("removed_lines").cast("long")
    return results.withColumn("n_removed_lines", n_removed).drop("removed_lines")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    documents = read_table(spark, tables, "documents")
    model = language.fit_language_model(documents.filter(~is_held_out()))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus all its secret spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_spans = F.filter("spans", lambda span: span["via"].isNull())
    return secret_scan.find_secrets(read_table(spark, tables, "documents")).select(
        "doc_id",
        *map(count_spans, secret_scan.RULES),
        sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's links and group within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, tables, "embeddings"))


def _with_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = pa.array(map(zlib.crc32, ids_to_bytes(batch["ids"])), pa.int64())
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    documents = read_table(spark, tables, "documents")
    path = new_scratch_path(spark, "token-files")
    n_shards = storage.get_input_size(documents).bytes // SHARD_INPUT_BYTES + 1
    n_shards = max(n_shards, spark.sparkContext.defaultParallelism)
    token_files.write_token_files(documents, path, n_shards=n_shards)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return token_files.read_token_files(spark, path).mapInArrow(_with_crc32, schema)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's probability of being good, training without the 20% holdout labels."""
    documents = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").filter(~is_held_out())
    scored = quality_classifier.score_quality(
        documents, quality_classifier.fit_quality_model(documents, labels)
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)

"""Training data pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage is a function `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All
stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from keytally.llm.byte_bpe import Ranks, encode_with_checksums
from keytally.llm.mixing import mix_sources
from keytally.llm.near_duplicates import drop_near_duplicates
from keytally.llm.quality_rules import clean_documents
from keytally.llm.queries import read_table
from keytally.llm.secret_scan import redact_secrets
from keytally.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, and drop short, repetitive or boilerplate-heavy documents."""
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials without dropping any documents."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2 and 3. Copies keep their id."""
    return mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE token ids, with checksums of the ids and the decoded text."""
    return encode_with_checksums(docs, Ranks.read(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Shared helpers for operators on document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    struct,
)

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit to `BATCH_BYTES` if unset, and return `df` unchanged.

    Each task holds several off-heap copies of a batch, and text data fills batches to the limit.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)
    return df


def sanitize_text(text: Column | str = "text") -> Column:
    """Return a decodable `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` cleaned by `sanitize_text`."""
    return limit_arrow_batch_size(documents).select(
        col("doc_id").cast("long"), sanitize_text()
    )


def pack_documents(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each row in a `document` struct to avoid name collisions with `extra_cols`."""
    return documents.select(struct("*").alias("document"), *extra_cols)


def unpack_documents(packed_df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Reverse `pack_documents`. A non-null `new_text` replaces `text` and updates `n_chars`, if present."""
    if new_text is None:
        return packed_df.select("document.*")
    document_schema = packed_df.schema["document"].dataType
    document = col("document").withField("text", coalesce("new_text", "document.text"))
    if "n_chars" in document_schema.names:
        n_chars = length("new_text").cast(document_schema["n_chars"].dataType)
        document = document.withField("n_chars", coalesce(n_chars, "document.n_chars"))
    return unpack_documents(
        packed_df.withColumn("new_text", new_text).select(document.alias("document"))
    )


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))

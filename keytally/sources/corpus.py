"""Corpus readers that return `(doc, text)` rows. A document may span any number of rows."""

from collections.abc import Callable, Iterator
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_replace

from keytally.functions.names import percent_decode
from keytally.sources.storage import get_input_size, escape_glob
from keytally.sources.trees import read_roots, split_tree_into_batches

CORPUS_SCHEMA = "doc string, text string"

# Target input size per task, and the estimated cost in bytes of opening a file.
TASK_BYTES = 128 * 1024 * 1024
OPEN_COST_BYTES = 64 * 1024

Format = Literal["text", "table"]
DocPattern = str | Callable[[Column], Column]


def read_text_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Read all lines under the root paths as `(text, file)`, where `file` is Spark's file metadata.

    Large files are split across tasks and small files are combined. Hidden files are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    raw_df = read_roots(spark, roots, "text", "value string")
    lines_df = raw_df.select(
        make_valid_utf8("value").alias("text"), col("_metadata").alias("file")
    )
    # Spark assigns at most 32 files per task, which for web pages means tiny tasks and output files.
    size = get_input_size(raw_df)
    cores = spark.sparkContext.defaultParallelism
    n_tasks = max((size.bytes + size.files * OPEN_COST_BYTES) // TASK_BYTES, cores)
    return lines_df.coalesce(n_tasks) if size.files > 32 * n_tasks else lines_df


def scan_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all lines under a directory as `(text)`, without line terminators."""
    return read_text_files(spark, *split_tree_into_batches(spark, input_dir)).select(
        "text"
    )


def scan_corpus(
    spark: SparkSession, input_dir: str, doc_pattern: DocPattern | None = None
) -> DataFrame:
    """Read all lines under a directory as `(doc, text)`.

    `doc` is the file's full, percent-decoded URI. `doc_pattern` derives a shorter name, so several
    files can form one document. It is either a regex whose first group captures the name, or a
    function of the path column. Paths that do not match the regex are left unchanged.
    """
    return next(scan_corpus_in_parts(spark, input_dir, doc_pattern, float("inf")))


def scan_corpus_in_parts(
    spark: SparkSession,
    input_dir: str,
    doc_pattern: DocPattern | None,
    max_files: float,
) -> Iterator[DataFrame]:
    """Yield the rows of `scan_corpus` in batches of at most `max_files` files, listed lazily."""
    doc = percent_decode(col("file.file_path"))
    if callable(doc_pattern):
        doc = doc_pattern(doc)
    elif doc_pattern is not None:
        doc = regexp_replace(doc, rf"\A(?s:.*?)(?:{doc_pattern})(?s:.*)", "$1")
    for roots in split_tree_into_batches(spark, input_dir, max_files):
        yield read_text_files(spark, roots).select(doc.alias("doc"), "text")


def read_corpus(
    spark: SparkSession,
    path: str,
    fmt: Format = "text",
    doc_pattern: DocPattern | None = None,
) -> DataFrame:
    """Read `(doc, text)` from text files (one document per file) or a Parquet table of lines."""
    if fmt == "text":
        return scan_corpus(spark, path, doc_pattern)
    if fmt != "table":
        raise ValueError(f"the format must be 'text' or 'table', not {fmt!r}")
    if doc_pattern is not None:
        raise ValueError("a document pattern applies to text files only")
    return spark.read.schema(CORPUS_SCHEMA).parquet(escape_glob(path))

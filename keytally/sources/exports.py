"""Export results as headerless, unquoted `key<TAB>value` text.

    counts     doc/keyword<TAB>n
    winners    keyword-n<TAB>keyword-n
    profiles   doc<TAB>keyword-n,keyword-n,,
    dominant   keyword<TAB>n_docs
    ranking    keyword,keyword,<TAB>n_docs

`keytally.sources.saved` parses these formats. Every writer accepts `by`, a list of partition columns
such as `run_id`. Fields are not escaped: records with a tab or line break in a field are quarantined
in the `_set_aside` Parquet table next to the text files, and the readers load both.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    split,
    when,
)

from keytally.execution import run_concurrently
from keytally.functions.names import is_tsv_safe
from keytally.functions.profiles import format_entry, format_profile
from keytally.sources import storage
from keytally.sources.corpus import read_text_files

QUARANTINE_DIR = "_set_aside"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _to_text_field(value: Column | str) -> Column:
    return coalesce(_to_column(value).cast("string"), lit(""))


def sort_by_key(df: DataFrame, key: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Sort rows by the UTF-8 bytes of a key. The order is global across output files.

    With `by`, the write creates one directory per group, however small. Spark would coalesce
    partitions by size and leave one task to create every directory, so the partition count is fixed.
    """
    sort_cols = [*by, _to_text_field(key)]
    if not by:
        return df.orderBy(*sort_cols)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def write_tsv(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    by: Sequence[str] = (),
    sorted_by: Column | str | None = None,
    strict: bool = False,
) -> None:
    """Write one record per row to a directory that must not exist yet. Nulls become empty strings.

    Checking for records to quarantine recomputes the input. If none can occur, set `strict` to skip
    that pass; a record with a tab or line break in a field then fails the write.
    """
    spark = df.sparkSession
    storage.assert_path_absent(spark, path)
    is_safe = is_tsv_safe(concat(_to_text_field(key), _to_text_field(value)))
    line = when(
        is_safe, concat_ws("\t", _to_text_field(key), _to_text_field(value))
    ).otherwise(raise_error("a record has a tab or a line end in a field"))

    def write_lines(records_df: DataFrame) -> None:
        sorted_df = (
            records_df if sorted_by is None else sort_by_key(records_df, sorted_by, by)
        )
        lines_df = sorted_df.select(*by, line.alias("line"))
        lines_df.write.options(**storage.UNMARKED).partitionBy(*by).text(path)

    if strict:
        write_lines(df)
    else:
        quarantined_df = df.filter(~is_safe).select(
            *by, _to_text_field(key).alias("key"), _to_column(value).alias("value")
        )
        _, all_safe = run_concurrently(
            spark, [partial(write_lines, df.filter(is_safe)), quarantined_df.isEmpty]
        )
        if not all_safe:
            quarantined_df.write.parquet(f"{path}/{QUARANTINE_DIR}")
    storage.mark_success(spark, path)


def pack_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert `(doc, keyword, n)` to `(packed_key, n)`, with the composite key `doc/keyword`."""
    return counts.select(*by, concat_ws("/", "doc", "keyword").alias("packed_key"), "n")


def write_counts(counts: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write `(doc, keyword, n)` rows, sorted by the composite key `doc/keyword`."""
    write_tsv(
        pack_counts(counts, by), path, "packed_key", "n", by, sorted_by="packed_key"
    )


def write_winners(
    winners: DataFrame, path: str, by: Sequence[str] = (), strict: bool = False
) -> None:
    """Write `(doc, keyword, n)` winners, sorted by document. The output omits the `doc` column."""
    entry = format_entry("keyword", "n")
    write_tsv(winners, path, entry, entry, by, sorted_by="doc", strict=strict)


def write_profiles(profiles: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write `(doc, profile)` rows, sorted by document."""
    profile_text = concat(format_profile(col("profile")), lit(",,"))
    write_tsv(profiles, path, "doc", profile_text, by, sorted_by="doc")


def write_dominant(
    report: DataFrame, path: str, by: Sequence[str] = (), strict: bool = False
) -> None:
    """Write `(keyword, n_docs)` rows, sorted by keyword."""
    write_tsv(report, path, "keyword", "n_docs", by, sorted_by="keyword", strict=strict)


def write_ranking(
    report: DataFrame, path: str, by: Sequence[str] = (), strict: bool = False
) -> None:
    """Write `(signature, n_docs)` rows, sorted by the signature including its trailing comma."""
    key = concat("signature", lit(","))
    write_tsv(report, path, key, "n_docs", by, sorted_by=key, strict=strict)


def _key_value_columns() -> list[Column]:
    fields = split("text", "\t", 2)
    return [fields[0].alias("key"), get(fields, 1).alias("value")]


def read_quarantined_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Read an export's quarantined records with string `key` and `value`, or return None if absent."""
    if not storage.exists(spark, f"{path}/{QUARANTINE_DIR}"):
        return None
    return spark.read.parquet(
        storage.escape_glob(f"{path}/{QUARANTINE_DIR}")
    ).withColumn("value", _to_text_field("value"))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of an export, including quarantined ones, as `(key, value)` strings."""
    lines_df = read_text_files(spark, [path]).select(*_key_value_columns())
    quarantined_df = read_quarantined_records(spark, path)
    return (
        lines_df
        if quarantined_df is None
        else lines_df.union(quarantined_df.select("key", "value"))
    )


def read_tsv_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read exported lines as `(key, value, line_no)`, numbered from 1 across files in name order.

    Lines are numbered within each file split and offset by the row counts of the preceding splits,
    which avoids a global window over all lines.
    """
    split_cols = ["file_path", "file_block_start"]
    lines_df = read_text_files(spark, [path]).select(
        "file.file_path",
        "file.file_block_start",
        "text",
        monotonically_increasing_id().alias("read_as"),
    )
    # This unpartitioned window runs in a single task, but only over one row per split.
    cumulative_window = Window.orderBy(*split_cols)
    offsets_df = (
        lines_df.groupBy(*split_cols)
        .count()
        .select(
            *split_cols,
            (F.sum("count").over(cumulative_window) - col("count")).alias("offset"),
        )
    )
    split_row_number = row_number().over(
        Window.partitionBy(*split_cols).orderBy("read_as")
    )
    return (
        lines_df.withColumn("place", split_row_number)
        .join(offsets_df, split_cols)
        .select(*_key_value_columns(), (col("offset") + col("place")).alias("line_no"))
    )

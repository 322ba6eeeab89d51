"""Parse the text exports of earlier runs (see `keytally.sources.exports`) into typed rows.

Each `scan_*` function takes `(run_id, line)` rows and splits them into typed rows and rejected
lines. Malformed lines never fail the job.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from keytally.functions.names import (
    substring_after_last,
    substring_before_last,
    is_hidden_file,
)
from keytally.functions.scalars import prevent_inlining
from keytally.sources.corpus import Format, read_text_files
from keytally.sources.exports import read_quarantined_records
from keytally.sources.storage import escape_glob
from keytally.sources.tables import SCHEMAS

REPORT_NAMES = ("dominant", "ranking")

# Maximum digits in a keyword count (18 always fit in a bigint) and in a report's document count.
MAX_COUNT_DIGITS = 18
MAX_REPORT_DIGITS = 10


class ScanResult(NamedTuple):
    """Typed rows parsed from valid lines, and rejected lines with an added `reason` column."""

    valid: DataFrame
    rejected: DataFrame


def read_saved_lines(
    spark: SparkSession,
    path: str,
    fmt: Format = "text",
    run_id: int | None = None,
    schema: str = SCHEMAS["saved_counts"],
) -> DataFrame:
    """Read `(run_id, line)` from a Parquet table or a directory of text files.

    A text archive is partitioned by `run_id=N`, then by `report=NAME` or `stage=NAME` if the schema
    has that column. Pass `run_id` to read the unpartitioned output of a single run instead.
    Quarantined records are included and flagged as `set_aside`, because their keys may contain tabs.
    """
    if fmt == "table":
        return spark.read.schema(schema).parquet(escape_glob(path))
    if fmt != "text":
        raise ValueError(f"the format must be 'text' or 'table', not {fmt!r}")
    if run_id is None:
        archive_df = spark.read.schema(schema).text(escape_glob(path))
        partition_cols = [name for name in archive_df.columns if name != "line"]
        archive_df = archive_df.filter(~is_hidden_file("_metadata.file_name"))
        lines_df = archive_df.select(
            *partition_cols, make_valid_utf8("line").alias("line")
        )
    else:
        partition_cols = [lit(run_id).cast("long").alias("run_id")]
        lines_df = read_text_files(spark, [path]).select(
            *partition_cols, col("text").alias("line")
        )
    if (quarantined_df := read_quarantined_records(spark, path)) is None:
        return lines_df
    quarantined_lines_df = quarantined_df.select(
        *partition_cols, concat_ws("\t", "key", "value"), lit(True)
    )
    return lines_df.withColumn("set_aside", lit(False)).union(quarantined_lines_df)


def _is_number(text: Column, max_digits: int) -> Column:
    return text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def _when_empty() -> Column:
    return when(col("line").isNull() | (col("line") == ""), "empty")


def _when_not_two_fields() -> Column:
    has_no_tab = col("value") == col("line")
    return _when_empty().when(
        has_no_tab | (col("key").contains("\t") & ~col("set_aside")), "fields"
    )


def _parse_lines(
    lines_df: DataFrame, reason: Column, *output_cols: Column | str
) -> ScanResult:
    """Split lines into valid and rejected rows, rejecting those with a non-null `reason`.

    `reason` and `output_cols` may reference `key` and `value`, the text before and after the last tab.
    """
    input_cols = lines_df.drop("set_aside").columns
    fields_df = (
        lines_df
        if "set_aside" in lines_df.columns
        else lines_df.withColumn("set_aside", lit(False))
    )
    fields_df = fields_df.withColumn(
        "key", prevent_inlining(substring_before_last("line", "\t"))
    )
    fields_df = fields_df.withColumn(
        "value", prevent_inlining(substring_after_last("line", "\t"))
    )
    return ScanResult(
        valid=fields_df.filter(reason.isNull()).select("run_id", *output_cols),
        rejected=fields_df.filter(reason.isNotNull()).select(
            *input_cols, reason.alias("reason")
        ),
    )


def scan_counts(lines_df: DataFrame) -> ScanResult:
    """Parse `doc/keyword<TAB>n` into `(run_id, doc, keyword, n)`, splitting the key at its last slash."""
    doc = substring_before_last("key", "/")
    keyword = substring_after_last("key", "/")
    count_text = col("value")
    reason = (
        _when_not_two_fields()
        .when((doc == "") | (keyword == ""), "key")
        .when(~_is_number(count_text, MAX_COUNT_DIGITS), "number")
    )
    n = count_text.try_cast("long")
    return _parse_lines(
        lines_df, reason, doc.alias("doc"), keyword.alias("keyword"), n.alias("n")
    )


def scan_winners(lines_df: DataFrame) -> ScanResult:
    """Parse `keyword-n<TAB>...` into `(run_id, keyword)`. Duplicate lines are distinct documents."""
    entry = trim(substring_index("line", "\t", 1))
    reason = _when_empty().when(~entry.rlike(r"(?s)\A.+-[0-9]+\z"), "entry")
    return _parse_lines(
        lines_df, reason, substring_before_last(entry, "-").alias("keyword")
    )


def scan_profiles(lines_df: DataFrame) -> ScanResult:
    """Parse `doc<TAB>keyword-n,...` into `(run_id, doc, profile)`, preserving entry order.

    Empty entries are skipped. A single malformed entry rejects the whole line.
    """

    def parse_entry(entry: Column) -> Column:
        n = substring_after_last(entry, "-").try_cast("long")
        return struct(substring_before_last(entry, "-").alias("keyword"), n.alias("n"))

    doc, profile_text = col("key"), col("value")
    entry_pattern = rf"[^,]+-[0-9]{{1,{MAX_COUNT_DIGITS}}}(,|\z)"
    is_malformed = concat(lit(","), profile_text).rlike(
        rf"\A,++\z|,(?!{entry_pattern})[^,]"
    )
    reason = _when_not_two_fields().when(doc == "", "key").when(is_malformed, "entry")
    profile = transform(array_remove(split(profile_text, ","), ""), parse_entry)
    return _parse_lines(lines_df, reason, doc.alias("doc"), profile.alias("profile"))


def scan_reports(lines_df: DataFrame) -> ScanResult:
    """Parse `(run_id, report, line)` rows into `(run_id, report, keywords, n_docs)`.

    `keywords` is the line's key as an array: a single winner, or a ranking in its saved order.
    """
    keywords = array_remove(split("key", ","), "")
    count_text = col("value")
    reason = (
        _when_not_two_fields()
        .when(size(keywords) == 0, "key")
        .when(~_is_number(count_text, MAX_REPORT_DIGITS), "number")
        .when(col("report").isNull() | ~col("report").isin(*REPORT_NAMES), "report")
    )
    n_docs = count_text.try_cast("long").alias("n_docs")
    return _parse_lines(lines_df, reason, "report", keywords.alias("keywords"), n_docs)


def scan_runs(lines_df: DataFrame) -> ScanResult:
    """Parse the `(run_id, stage, line)` rows of full runs into `(run_id, stage, doc, label, n)`.

    For the `counts` stage, `label` is the keyword. For `winners`, `label` and `n` are parsed from the
    text before the tab. For reports, `label` is the whole key. `doc` is null except for `counts`.
    """
    stage, key = col("stage"), col("key")
    is_count = stage == "counts"
    is_winner = stage == "winners"
    doc = when(is_count, substring_before_last(key, "/"))
    label = (
        when(is_count, substring_after_last(key, "/"))
        .when(is_winner, substring_before_last(key, "-"))
        .otherwise(key)
    )
    count_text = when(is_winner, substring_after_last(key, "-")).otherwise(col("value"))
    exceeds_report_digits = stage.isin(*REPORT_NAMES) & (
        length(count_text) > MAX_REPORT_DIGITS
    )
    reason = (
        _when_not_two_fields()
        .when(stage.isNull() | ~stage.isin("counts", "winners", *REPORT_NAMES), "stage")
        .when((doc == "") | (label == ""), "key")
        .when(
            ~_is_number(count_text, MAX_COUNT_DIGITS) | exceeds_report_digits, "number"
        )
    )
    n = count_text.try_cast("long")
    return _parse_lines(
        lines_df, reason, "stage", doc.alias("doc"), label.alias("label"), n.alias("n")
    )

"""Parquet table readers and writers. Reads always use an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from keytally.sources import storage

SCHEMAS = {
    "page_lines": "doc string, line_no bigint, text string",
    "page_files": "doc string, size_bytes bigint, modified_at timestamp",
    "page_uploads": (
        "upload_id bigint, doc string, modified_at timestamp, received_at timestamp, body string"
    ),
    "page_labels": "doc string, topic string",
    "lexicon": "term_id bigint, keyword string, theme string",
    "keyword_lists": "list_id bigint, keywords array<string>",
    "saved_counts": "run_id bigint, line string",
    "saved_winners": "run_id bigint, line string",
    "saved_profiles": "run_id bigint, line string",
    "saved_reports": "run_id bigint, report string, line string",
    "saved_runs": "run_id bigint, stage string, line string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "pages": "page_id bigint, url string, html string",
}


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of a table under `tables_dir`."""
    return f"{tables_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at a path using the schema that `SCHEMAS` defines for `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(storage.escape_glob(path))


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in `SCHEMAS` from `tables_dir`."""
    return read_with_schema(spark, table_path(tables_dir, table_name), table_name)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))

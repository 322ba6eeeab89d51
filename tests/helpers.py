"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keytally.sources.tables import SCHEMAS

CORPUS_SCHEMA = "doc string, text string"
COUNTS_SCHEMA = "doc string, keyword string, n bigint"
LINES_SCHEMA = SCHEMAS["page_lines"]
UPLOADS_SCHEMA = SCHEMAS["page_uploads"]
LEXICON_SCHEMA = SCHEMAS["lexicon"]


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def read_parquet(path: Path) -> list[tuple]:
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_output_lines(directory: Path | str) -> list[str]:
    """Return the lines of a text output directory, reading its part files in name order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return "".join(part_file.read_bytes().decode() for part_file in part_files).split(
        "\n"
    )[:-1]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, using a null-safe sort key that excludes floating-point values."""
    return sorted(
        map(tuple, rows), key=lambda row: [repr(v) for v in row if type(v) is not float]
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)

    def apply_tolerance(value, expected_value):
        is_close = type(value) is type(expected_value) is float and math.isclose(
            value, expected_value, abs_tol=1e-13
        )
        return expected_value if is_close else value

    for i, (row, expected_row) in enumerate(zip(actual_rows, expected_rows)):
        actual_rows[i] = (
            tuple(map(apply_tolerance, row, expected_row)) + row[len(expected_row) :]
        )
    assert actual_rows == expected_rows


def run_sql(
    tables_dir: Path | str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over Parquet tables and return the schema (with Spark type names) and the rows."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        types = [
            str(dtype).lower().replace("varchar", "string") for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()

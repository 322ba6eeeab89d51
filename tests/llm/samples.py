"""Synthetic text and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "document key size rate target copies source_key kept group spans ids score label shard new_text "
    "removed_lines n_words draw count col _salt _word"
).split()


def generate_prose(
    seed, n_words: int, syllables: str = "ka lo mi ren tu sha ve don pi ar"
) -> str:
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\r\n\x0b\x0c", None),
    (9004, "one", None),
    (9005, generate_prose("twice", 30), "odd"),
    (9005, generate_prose("twice", 30), "odd"),
    (9006, generate_prose("first", 25), "odd"),
    (9006, generate_prose("second", 25), ""),
    (None, generate_prose("nameless", 25), "odd"),
    (None, None, None),
    (-(2**63), "İß 語 é 😀\x00\x1f\x85 it's <|endoftext|>", "é"),
    (2**63 - 1, generate_prose("long", 160_000) + " " + "ha" * 20_000, "odd"),
]


def create_documents_df(
    spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame, adding any `CONFLICTING_COLUMNS` missing from the schema."""
    df = create_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def own_columns(result: DataFrame) -> list[tuple]:
    """Assert that `CONFLICTING_COLUMNS` passed through unchanged, and return the rows without them."""
    rows = result.collect()
    assert result.columns[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS
    assert all(set(row[-len(CONFLICTING_COLUMNS) :]) == {"extra"} for row in rows)
    return [row[: -len(CONFLICTING_COLUMNS)] for row in rows]

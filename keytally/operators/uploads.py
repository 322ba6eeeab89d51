"""Operators for corpus change events, as `(upload_id, doc, modified_at, received_at, body)` rows.

An upload contains a file's full new content, or a null body if the file was deleted. Uploads may
be duplicated and may arrive out of order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from keytally.functions.profiles import ABSENT_LABEL, hits_to_profile, get_top_keyword
from keytally.functions.text import split_lines
from keytally.keywords import validate_keywords
from keytally.operators.counting import count_profiles, with_hits
from keytally.operators.ordering import with_previous_value

# Sort key for the versions of a document.
VERSION_COLUMNS = ("modified_at", "upload_id")

MAX_DELAY = timedelta(hours=24)


def is_late(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether an upload arrived more than `max_delay` after its file was modified."""
    delay = unix_micros("received_at") - unix_micros("modified_at")
    return delay > max_delay // timedelta(microseconds=1)


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest row per document. Partial aggregation drops older rows before the shuffle."""
    value_columns = [name for name in df.columns if name != "doc"]
    latest = max_by(struct(*value_columns), struct(*VERSION_COLUMNS)).alias("latest")
    return df.groupBy("doc").agg(latest).select("doc", "latest.*")


def explode_upload_lines(uploads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `body` into one `(line_no, text)` row per line.

    With `keep_empty`, an upload with no lines produces a single row with both columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded = uploads.select(
        "*", explode(split_lines("body")).alias("line_no", "text")
    ).drop("body")
    return exploded.withColumn("line_no", col("line_no").cast("long") + 1)


def compute_upload_profiles(uploads: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Replace `body` with a `profile` column, which may be empty, and a `deleted` flag.

    Keywords are counted before any shuffle, so bodies are never sent over the network.
    """
    keywords = validate_keywords(keywords)
    flagged = uploads.withColumn("deleted", col("body").isNull())
    counted = with_hits(flagged, keywords, text="body", keep_misses=True)
    return counted.withColumn("profile", hits_to_profile(col("hits"), keywords)).drop(
        "body", "hits"
    )


def upload_winner() -> Column:
    """Return the top keyword of a `compute_upload_profiles` row: 'none' if no hits, 'absent' if deleted."""
    return when(col("deleted"), ABSENT_LABEL).otherwise(get_top_keyword(col("profile")))


def winner_transitions(
    corpus: DataFrame, uploads: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Count documents by winner before and after all uploads, as `(old_winner, new_winner, n_docs)`."""
    old_winners = count_profiles(corpus, keywords, keep_misses=True).select(
        "doc", get_top_keyword(col("profile")).alias("old_winner")
    )
    versions = compute_upload_profiles(uploads, keywords)
    new_winners = get_latest_versions(
        versions.select("doc", *VERSION_COLUMNS, upload_winner().alias("new_winner"))
    )
    return (
        old_winners.join(new_winners, "doc", "full")
        .groupBy(
            coalesce("old_winner", lit(ABSENT_LABEL)).alias("old_winner"),
            coalesce("new_winner", "old_winner").alias("new_winner"),
        )
        .agg(count("*").alias("n_docs"))
    )


def detect_winner_changes(versions: DataFrame, initial_winners: DataFrame) -> DataFrame:
    """Return the versions that change a document's winner, with `old_winner` and `new_winner`.

    `versions` contains distinct `(doc, modified_at, upload_id, winner)` rows. `initial_winners` gives
    each document's `winner` before its first version; documents missing from it default to 'absent'.
    """
    lagged = with_previous_value(versions, "doc", VERSION_COLUMNS, col("winner"))
    # Only a document's first version needs its initial winner; salt the other rows to avoid join skew.
    salt = when(col("previous").isNull(), 0).otherwise(xxhash64("upload_id"))
    winner_lookup = initial_winners.select(
        "doc", lit(0).alias("salt"), col("winner").alias("known")
    )
    return (
        lagged.filter(~col("winner").eqNullSafe(col("previous")))
        .withColumn("salt", salt)
        .join(winner_lookup, ["doc", "salt"], "left")
        .select(
            "doc",
            *VERSION_COLUMNS,
            coalesce("previous", "known", lit(ABSENT_LABEL)).alias("old_winner"),
            col("winner").alias("new_winner"),
        )
        .filter(col("old_winner") != col("new_winner"))
    )

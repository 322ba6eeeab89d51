"""Tables kept in sync with the corpus through upserts as pages are added, updated and deleted.

A merge writes only the documents in its batch. Each row stores its source version, and a deleted
document leaves a tombstone row, so older versions that arrive late are ignored and merging the
same batch twice is idempotent.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from keytally.functions.profiles import PROFILE_TYPE
from keytally.keywords import DEFAULT_KEYWORDS, validate_keywords
from keytally.operators.counting import count_profiles
from keytally.operators.joins import without_keys
from keytally.operators.ranking import explode_profiles
from keytally.operators.uploads import (
    VERSION_COLUMNS,
    get_latest_versions,
    explode_upload_lines,
    compute_upload_profiles,
)
from keytally.sources import storage
from keytally.sources.versioned import VersionedTable


class _DocumentTable:
    def __init__(self, spark: SparkSession, path: str, content_schema: str, **options):
        self.spark = spark
        self.path = path
        schema = (
            f"doc string, {content_schema}, modified_at timestamp, upload_id bigint"
        )
        self.versions = VersionedTable(spark, path, schema, key=["doc"], **options)

    def _require_new(self) -> None:
        if self.versions.latest_version() >= 0:
            raise FileExistsError(f"{self.path} already holds a table")

    def _create(self, df: DataFrame) -> None:
        null_versions = {
            name: lit(None).cast(self.versions.schema[name].dataType)
            for name in VERSION_COLUMNS
        }
        self.versions.replace(df.withColumns(null_versions), 0)

    def _latest_version(self) -> int:
        if (latest := self.versions.latest_version()) < 0:
            raise FileNotFoundError(f"{self.path} holds no table")
        return latest

    def _newer_than_stored(self, uploads: DataFrame) -> DataFrame:
        # Parquet statistics let this filter skip the files from the initial load.
        stored = self.versions.history().filter(col("upload_id").isNotNull())
        stored = stored.select(
            col("doc").alias("stored_doc"), struct(*VERSION_COLUMNS).alias("stored")
        )
        is_stale = (col("doc") == col("stored_doc")) & (
            struct(*VERSION_COLUMNS) <= col("stored")
        )
        return get_latest_versions(uploads).join(
            stored.distinct(), is_stale, "left_anti"
        )


class CorpusTable(_DocumentTable):
    """The corpus as `(doc, line_no, text)` rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "line_no bigint, text string", anti_join=without_keys
        )

    def create(self, lines: DataFrame) -> None:
        """Write the initial load unmodified."""
        self._require_new()
        self._create(lines)

    def merge(self, uploads: DataFrame) -> None:
        """Upsert each uploaded document, replacing its rows with the lines of its latest version."""
        version = self._latest_version() + 1
        self.versions.change(
            explode_upload_lines(self._newer_than_stored(uploads), keep_empty=True),
            version,
        )

    def read(self) -> DataFrame:
        """Return the current corpus."""
        has_content = col("line_no").isNotNull() | col("upload_id").isNull()
        snapshot = self.versions.read(self._latest_version())
        return snapshot.filter(has_content).select("doc", "line_no", "text")


class CountTable(_DocumentTable):
    """Keyword counts for the corpus. The keyword list is fixed when the table is created."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"profile {PROFILE_TYPE}")
        self._keywords_note = f"{path}/_keywords.json"

    def create(
        self, corpus: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
    ) -> None:
        """Count keywords in the full corpus as the initial load. Later updates are incremental."""
        self._require_new()
        keywords = validate_keywords(keywords)
        storage.write_or_verify_settings(
            self.spark, self._keywords_note, json.dumps(keywords)
        )
        self._create(count_profiles(corpus, keywords))

    def merge(self, uploads: DataFrame) -> None:
        """Upsert each uploaded document, replacing its counts with those of its latest version."""
        version = self._latest_version() + 1
        keywords = json.loads(storage.read_small_file(self.spark, self._keywords_note))
        self.versions.change(
            self._newer_than_stored(compute_upload_profiles(uploads, keywords)), version
        )

    def read(self) -> DataFrame:
        """Return the current `(doc, keyword, n)` counts."""
        return explode_profiles(
            self.versions.read(self._latest_version()).select("doc", "profile")
        )

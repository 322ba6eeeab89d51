"""Incrementally updated counts and reports over streams of lines or uploads.

Spark's state store holds one small row per document and emits only the rows updated by a micro-batch.
Rows are pre-aggregated within each task, so a high-volume document does not cause skew.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, nullif, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from keytally.functions.profiles import (
    SortOrder,
    TiePolicy,
    hits_to_profile,
    signature,
    get_top_entry,
)
from keytally.keywords import DEFAULT_KEYWORDS, validate_keywords
from keytally.operators.counting import aggregate_hits, unpivot_hits, with_hits
from keytally.streaming.base import StreamJob
from keytally.streaming.state import added_up, track_value_changes


class StreamingCounts(StreamJob):
    """Maintains the `(doc, keyword, n)` count table from a stream of `(doc, text)` lines."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
    ):
        super().__init__(spark, output)
        self.keywords = validate_keywords(keywords)
        self.counts = self._table(
            "counts", "doc string, keyword string, n bigint", "doc"
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _settings(self) -> dict:
        return {"keywords": self.keywords}

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        updated_counts_df = unpivot_hits(
            aggregate_hits(stream, self.keywords), self.keywords
        )
        return self._land(updated_counts_df, self.counts, "update")


class _StreamingHistogram(StreamJob):
    """Maintains document counts per label, where a document's label can change or become null.

    Each state change provides the document's old and new label, so a micro-batch applies count deltas
    for the changed documents without reading the others.
    """

    def __init__(self, spark: SparkSession, output: str, label_col: str):
        super().__init__(spark, output)
        self.label = label_col
        self.moves = self._table("moves", f"{label_col} string, n_docs bigint")
        self.report = self._table("report", f"{label_col} string, n_docs bigint")

    def result(self) -> DataFrame:
        return self.report.read()

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Return the per-document state changes produced by `track_value_changes`."""

    @abstractmethod
    def _label_of(self, value: Column) -> Column:
        """Return the label for a state value, or null if it has none."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        deltas_df = self._changes(stream).selectExpr(
            "stack(2, old, -1L, new, 1L) AS (value, n_docs)"
        )
        label = self._label_of(col("value")).alias(self.label)
        return self._land(
            deltas_df.dropna().select(label, "n_docs"), self.moves, "update"
        )

    def _publish(self, batch_id: int) -> None:
        report_df = (
            self.report.read(batch_id - 1)
            .union(self.moves.read(batch_id))
            .groupBy(self.label)
            .agg(F.sum("n_docs").alias("n_docs"))
            .filter(col(self.label).isNotNull() & (col("n_docs") > 0))
        )
        self.report.replace(report_df, batch_id)


class StreamingDominantReport(_StreamingHistogram):
    """Maintains the `(keyword, n_docs)` report from a stream of `(doc, text)` lines."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
    ):
        super().__init__(spark, output, "keyword")
        self.keywords = validate_keywords(keywords)

    def _settings(self) -> dict:
        return {"keywords": self.keywords}

    def _changes(self, stream: DataFrame) -> DataFrame:
        hits_df = with_hits(stream.select("doc", "text"), self.keywords)
        return track_value_changes(hits_df.withColumnRenamed("hits", "value"), added_up)

    def _label_of(self, value: Column) -> Column:
        return get_top_entry(hits_to_profile(value, self.keywords))["keyword"]


class StreamingRankingReport(_StreamingHistogram):
    """Maintains the `(signature, n_docs)` report from the latest uploaded version of each page."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
        order: SortOrder = "desc",
        ties: TiePolicy = "keep",
    ):
        super().__init__(spark, output, "signature")
        self.keywords = validate_keywords(keywords, reserved=",")
        self.order = order
        self.ties = ties

    def _settings(self) -> dict:
        return {"keywords": self.keywords, "order": self.order, "ties": self.ties}

    def _changes(self, stream: DataFrame) -> DataFrame:
        # The state array holds the version followed by the hit counts, so `max` selects the latest.
        version = array(unix_micros("modified_at"), "upload_id")
        hits_df = with_hits(stream, self.keywords, text="body", keep_misses=True)
        return track_value_changes(
            hits_df.withColumn("value", concat(version, "hits")), max
        )

    def _label_of(self, value: Column) -> Column:
        profile = hits_to_profile(F.slice(value, 3, len(self.keywords)), self.keywords)
        return nullif(signature(profile, self.order, self.ties), lit(""))

"""Streaming jobs that process uploads by event time (`modified_at`).

An upload is late if it took more than `max_delay` to arrive. Lateness is determined per row rather
than per micro-batch, so results do not depend on batch boundaries.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keytally.execution import run_concurrently
from keytally.functions.profiles import PROFILE_TYPE
from keytally.functions.scalars import to_utc_date
from keytally.keywords import DEFAULT_KEYWORDS, validate_keywords
from keytally.operators import uploads
from keytally.operators.ranking import explode_profiles
from keytally.sources import storage
from keytally.sources.tables import SCHEMAS
from keytally.sources.versioned import VersionedTable
from keytally.streaming.base import StreamJob
from keytally.streaming.deliveries import deduplicate_uploads

_CLOSED_MARKER = "_CLOSED"
_VERSIONS_SCHEMA = "doc string, modified_at timestamp, upload_id bigint"


class _EventTimeJob(StreamJob):
    """Deduplicates uploads, counts keywords in on-time ones, and routes late ones to the `late` table."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
        max_delay: timedelta = uploads.MAX_DELAY,
    ):
        super().__init__(spark, output)
        self.keywords = validate_keywords(keywords)
        self.max_delay = max_delay
        self.late = self._table("late", SCHEMAS["page_uploads"])
        screened_schema = f"{SCHEMAS['page_uploads']}, late boolean, deleted boolean, profile {PROFILE_TYPE}"
        self._screened = self._table("screened", screened_schema)

    def _settings(self) -> dict:
        return {"keywords": self.keywords, "max_delay": self.max_delay.total_seconds()}

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        flagged_df = stream.withColumn("late", uploads.is_late(self.max_delay))
        flagged_df = flagged_df.withColumn("late_body", when(col("late"), col("body")))
        profiles_df = uploads.compute_upload_profiles(
            flagged_df, self.keywords
        ).withColumnRenamed("late_body", "body")
        return self._land(deduplicate_uploads(profiles_df), self._screened, "append")

    def _publish(self, batch_id: int) -> None:
        batch_df = self._screened.read(batch_id)
        write_late_uploads = partial(
            self.late.change, batch_df.filter("late"), batch_id
        )
        run_concurrently(
            self.spark, [write_late_uploads, partial(self._advance, batch_df, batch_id)]
        )

    @abstractmethod
    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of deduplicated uploads, each flagged `late` or having a `profile`."""


class DailyHits(_EventTimeJob):
    """Aggregates `n_hits` and `n_uploads` by UTC `change_date` and `keyword` across all page versions."""

    @cached_property
    def daily(self) -> VersionedTable:
        """The output table. It has only one row per day and keyword, so each batch overwrites it."""
        return self._table(
            "daily", "change_date date, keyword string, n_hits bigint, n_uploads bigint"
        )

    def result(self) -> DataFrame:
        return self.daily.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        hits_df = explode_profiles(batch_df.filter(~col("late")))
        daily_df = (
            self.daily.read(batch_id - 1)
            .union(hits_df.select(to_utc_date("modified_at"), "keyword", "n", lit(1)))
            .groupBy("change_date", "keyword")
            .agg(F.sum("n_hits").alias("n_hits"), F.sum("n_uploads").alias("n_uploads"))
        )
        self.daily.replace(daily_df, batch_id)


class WinnerChanges(_EventTimeJob):
    """Emits an event for each upload that changes its page's dominant keyword, with no retractions.

    An upload is buffered in `pending` until the watermark (latest `received_at` minus `max_delay`)
    passes its event time. Any earlier version of the page would then be late, so the upload's
    predecessor is final. This requires batches in `received_at` order. If a batch contains a version
    older than a finalized version of the same page, the job fails rather than emit an incorrect event.
    """

    @cached_property
    def events(self) -> VersionedTable:
        """The append-only table of change events."""
        return self._table(
            "events", f"{_VERSIONS_SCHEMA}, old_winner string, new_winner string"
        )

    @cached_property
    def _pending(self) -> VersionedTable:
        return self._table("pending", f"{_VERSIONS_SCHEMA}, winner string")

    @cached_property
    def _winners(self) -> VersionedTable:
        return self._table("winners", f"{_VERSIONS_SCHEMA}, winner string", "doc")

    def result(self) -> DataFrame:
        return self.events.read().select("upload_id", "doc", "old_winner", "new_winner")

    def start(
        self, stream: DataFrame, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        if storage.exists(self.spark, f"{self.output}/{_CLOSED_MARKER}"):
            raise RuntimeError(
                f"the job in {self.output} is closed and takes no more uploads"
            )
        return super().start(stream, partitions, **trigger)

    def close(self) -> DataFrame:
        """Permanently close a stopped stream, flush its pending uploads, and return all events."""
        last_batch_id = self._screened.latest_version()
        if (
            min(t.latest_version() for t in (self.late, self._pending, self._winners))
            < last_batch_id
        ):
            self._publish(last_batch_id)
        storage.write_or_verify_settings(
            self.spark, f"{self.output}/{_CLOSED_MARKER}", ""
        )
        self._raise_events(self._pending.read(last_batch_id), last_batch_id + 1)
        return self.result()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = batch_df.filter(~col("late")).select(
            "doc", *uploads.VERSION_COLUMNS, uploads.upload_winner()
        )
        pending_df = self._pending.read(batch_id - 1).union(on_time_df)
        is_final = self._settled_after(batch_df)

        def finalize_uploads() -> None:
            self._raise_events(pending_df.filter(is_final), batch_id)
            self._winners.change(
                uploads.get_latest_versions(pending_df.filter(is_final)), batch_id
            )

        write_pending = partial(
            self._pending.replace, pending_df.filter(~is_final), batch_id
        )
        run_concurrently(self.spark, [finalize_uploads, write_pending])

    def _settled_after(self, batch_df: DataFrame) -> Column:
        (max_received_micros,) = batch_df.agg(F.max(unix_micros("received_at"))).first()
        if max_received_micros is None:
            return lit(False)
        return unix_micros(
            "modified_at"
        ) < max_received_micros - self.max_delay // timedelta(microseconds=1)

    def _raise_events(self, finalized_df: DataFrame, version: int) -> None:
        previous_df = self._winners.lookup(
            finalized_df.select("doc").distinct(), version - 1
        )
        earliest_df = finalized_df.groupBy("doc").agg(
            F.min(struct(*uploads.VERSION_COLUMNS)).alias("earliest")
        )
        out_of_order_df = previous_df.join(earliest_df, "doc").filter(
            col("earliest") < struct(*uploads.VERSION_COLUMNS)
        )
        if row := out_of_order_df.first():
            raise ValueError(
                f"upload {row.earliest.upload_id} of {row.doc} came out of received_at order, after "
                "the events that follow it; start a new job over the uploads in order"
            )
        self.events.change(
            uploads.detect_winner_changes(finalized_df, previous_df), version
        )

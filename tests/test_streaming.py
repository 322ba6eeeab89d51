"""Tests that streaming jobs are independent of batch boundaries and recover from failures without data loss."""

import os
import random
from datetime import UTC, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from keytally.operators import lexicon
from keytally.queries import backfills
from keytally.sources import commits, storage
from keytally.sources.tables import SCHEMAS
from keytally.sources.versioned import VersionedTable
from keytally.streaming.backfill import backfill
from keytally.streaming.base import StreamJob, read_parquet_stream
from keytally.streaming.ingest import UploadIngest
from keytally.streaming.reports import (
    StreamingCounts,
    StreamingDominantReport,
    StreamingRankingReport,
)
from keytally.streaming.timeline import DailyHits, WinnerChanges
from keytally.streaming.trending import TrendingKeywords
from tests import awkward
from tests.helpers import (
    LEXICON_SCHEMA,
    UPLOADS_SCHEMA,
    assert_rows_equal,
    create_df,
    run_sql,
    write_parquet,
)


def trending(spark, output):
    return TrendingKeywords(
        spark, output, create_df(spark, awkward.LEXICON_ROWS, LEXICON_SCHEMA)
    )


JOBS = {
    "ingest": (UploadIngest, "page_uploads", backfills.STREAM_INGEST_UPLOADS_SQL),
    "counts": (StreamingCounts, "page_lines", backfills.STREAM_KEYWORD_COUNTS_SQL),
    "dominant": (
        StreamingDominantReport,
        "page_lines",
        backfills.STREAM_DOMINANT_REPORT_SQL,
    ),
    "ranking": (
        StreamingRankingReport,
        "page_uploads",
        backfills.STREAM_RANKING_REPORT_SQL,
    ),
    "daily": (DailyHits, "page_uploads", backfills.STREAM_DAILY_HITS_SQL),
    "changes": (WinnerChanges, "page_uploads", backfills.STREAM_WINNER_CHANGES_SQL),
    "trending": (trending, "page_uploads", backfills.STREAM_TRENDING_KEYWORDS_SQL),
}


class StreamInputFolder:
    """A streaming file source in which each `deliver` call adds one micro-batch."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder = folder
        self.schema = SCHEMAS[table]
        self.numbers = count(1)
        self.stream = read_parquet_stream(
            spark, str(folder), self.schema, files_per_batch=1
        )

    def deliver(self, rows):
        file_no = next(self.numbers)
        os.utime(
            write_parquet(self.folder / f"{file_no}.parquet", rows, self.schema),
            (file_no, file_no),
        )
        return self.stream


def make_upload(upload_id, body, changed, received=None):
    changed_at = awkward.START_TIME + timedelta(hours=changed)
    return (
        upload_id,
        "page",
        changed_at,
        awkward.START_TIME + timedelta(hours=received or changed),
        body,
    )


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_after_restart_is_idempotent(spark, tmp_path, name):
    make_job, table, sql = JOBS[name]
    tables = awkward.tables(seed=1)
    rows = list(tables[table])
    random.Random(1).shuffle(rows)
    if name in ("daily", "changes"):
        rows.sort(key=lambda row: row[3])
    duplicates = rows[:15] if table == "page_uploads" else []
    source = StreamInputFolder(spark, tmp_path / "inbox", table)
    output_dir = tmp_path / "out"

    make_job(spark, str(output_dir)).catch_up(source.deliver(rows[:60]))
    # Simulate a mid-batch failure by deleting the last batch's entry from Spark's commit log.
    last_batch_id = max(
        int(entry.name) for entry in (output_dir / "checkpoint/commits").glob("[0-9]*")
    )
    for entry in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (output_dir / "checkpoint/commits" / entry).unlink()

    job = make_job(spark, str(output_dir))
    result = job.catch_up(source.deliver(rows[60:] + duplicates))
    _, expected = run_sql(awkward.write_tables(tmp_path / "tables", tables), sql)
    assert_rows_equal(job.close() if name == "changes" else result, expected)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes the next commit of a given table version fail."""
    original_write = storage.write_note
    failing_markers = []

    def write_or_fail(spark, path, text=""):
        if failing_markers and failing_markers[0] in path:
            raise InterruptedError(failing_markers.pop())
        original_write(spark, path, text)

    monkeypatch.setattr(storage, "write_note", write_or_fail)
    return lambda table, version: failing_markers.append(
        f"/{table}/{commits.MARKER_PREFIX}{version:010d}"
    )


@pytest.mark.parametrize("table", ["moves", "report"])
def test_previous_dominant_keyword_is_retracted_after_restart(
    spark, tmp_path, stop_before, table
):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_lines")
    job = StreamingDominantReport(spark, f"{tmp_path}/out")
    assert_rows_equal(
        job.catch_up(source.deliver([("a", 1, "sports")])), [("sports", 1)]
    )

    stop_before(table, 1)
    with pytest.raises(StreamingQueryException):
        job.catch_up(source.deliver([("a", 2, "politics")]))
    assert_rows_equal(job.result(), [("sports", 1)])
    assert_rows_equal(job.catch_up(source.stream), [("politics", 1)])
    assert_rows_equal(
        job.catch_up(source.deliver([("a", 3, "sports")])), [("sports", 1)]
    )


def test_stale_version_does_not_restore_deleted_page(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_uploads")
    for row in (
        make_upload(1, "sports", 1),
        make_upload(3, None, 3),
        make_upload(2, "politics", 2, received=900),
    ):
        source.deliver([row])
    job = StreamingRankingReport(spark, f"{tmp_path}/out")
    job.catch_up(source.stream)
    assert [job.report.read(batch_id).collect() for batch_id in range(3)] == [
        [("sports", 1)],
        [],
        [],
    ]


def test_only_uploads_over_one_day_late_are_routed_to_late_table(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_uploads")
    on_time = make_upload(1, "sports", 0, received=24)
    late = make_upload(2, "politics", 0, received=24.001)
    source.deliver([on_time, late, late])
    job = DailyHits(spark, f"{tmp_path}/out")
    assert_rows_equal(
        job.catch_up(source.deliver([late, on_time])),
        [(awkward.START_TIME.date(), "sports", 1, 1)],
    )
    assert_rows_equal(job.late.read().select("upload_id", "body"), [(2, "politics")])


def test_upload_with_epoch_timestamps_is_counted(spark, tmp_path):
    epoch = datetime.fromtimestamp(0, UTC)
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_uploads")
    stream = source.deliver([(1, "a", epoch, epoch, "sports")])
    assert_rows_equal(
        DailyHits(spark, f"{tmp_path}/out").catch_up(stream),
        [(epoch.date(), "sports", 1, 1)],
    )


def test_event_is_buffered_until_no_earlier_version_can_arrive(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_uploads")
    job = WinnerChanges(spark, f"{tmp_path}/out")
    assert job.catch_up(source.deliver([make_upload(2, "politics", 10)])).isEmpty()

    finalized_events = [
        (1, "page", "absent", "sports"),
        (2, "page", "sports", "politics"),
    ]
    out_of_order_batch = [
        make_upload(1, "sports", 9, received=30),
        make_upload(3, None, 40),
    ]
    assert_rows_equal(
        job.catch_up(source.deliver(out_of_order_batch)), finalized_events
    )
    for _ in range(2):
        assert_rows_equal(
            job.close(), [*finalized_events, (3, "page", "politics", "absent")]
        )
    with pytest.raises(RuntimeError, match="closed"):
        job.catch_up(source.stream)


@pytest.mark.parametrize("table", ["events", "winners", "pending", "late"])
def test_close_completes_interrupted_batch(spark, tmp_path, stop_before, table):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_uploads")
    job = WinnerChanges(spark, f"{tmp_path}/out")
    stop_before(table, 0)
    rows = [
        make_upload(1, "sports", 0),
        make_upload(2, "politics", 1, received=40),
        make_upload(3, "", 50),
    ]
    with pytest.raises(StreamingQueryException):
        job.catch_up(source.deliver(rows))
    assert_rows_equal(
        job.close(), [(1, "page", "absent", "sports"), (3, "page", "sports", "none")]
    )
    assert_rows_equal(job.late.read().select("upload_id"), [(2,)])


def test_file_arriving_weeks_out_of_order_is_counted(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_uploads")
    for row in (
        make_upload(1, "sports", 500),
        make_upload(2, "sports", 501),
        make_upload(3, "sports", 0),
    ):
        source.deliver([row])
    assert_rows_equal(
        DailyHits(spark, f"{tmp_path}/out").catch_up(source.stream).select("n_hits"),
        [(2,), (1,)],
    )


def test_version_older_than_finalized_version_fails_without_emitting_event(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_uploads")
    job = WinnerChanges(spark, f"{tmp_path}/out")
    source.deliver([make_upload(2, "politics", 10), make_upload(3, None, 300)])
    with pytest.raises(
        StreamingQueryException, match="upload 1 of page came out of received_at order"
    ):
        job.catch_up(
            source.deliver([make_upload(1, "sports", 9), make_upload(4, None, 301)])
        )
    assert_rows_equal(job.result(), [(2, "page", "absent", "politics")])


def test_batch_does_not_read_state_of_unchanged_documents(spark, tmp_path, monkeypatch):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_lines")
    job = StreamingDominantReport(spark, f"{tmp_path}/out")
    job.catch_up(source.deliver([(str(i), 1, "sports") for i in range(300)]))
    original_load, loaded = VersionedTable._load, []
    monkeypatch.setattr(
        VersionedTable,
        "_load",
        lambda *args: loaded.append(original_load(*args)) or loaded[-1],
    )
    query = job.start(source.deliver([("7", 2, "politics")]), availableNow=True)
    query.awaitTermination()
    assert sum(df.count() for df in loaded) == 3
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 1
    )
    assert_rows_equal(job.result(), [("politics", 1), ("sports", 299)])


@pytest.mark.parametrize("max_terms", [0, 100])
def test_trending_supports_any_lexicon_and_deduplicates_pages(
    spark, tmp_path, monkeypatch, max_terms
):
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_TERMS", max_terms)
    keyword = "k" * 257
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_uploads")
    source.deliver([make_upload(1, keyword, 24)])
    job = TrendingKeywords(
        spark,
        f"{tmp_path}/out",
        create_df(spark, [(1, keyword, None)], LEXICON_SCHEMA),
        days=2,
    )
    window_starts = [awkward.START_TIME.date() + timedelta(days) for days in (-1, 0, 1)]
    result = job.catch_up(source.deliver([make_upload(2, keyword, 0)]))
    assert_rows_equal(result, [(start, 1, keyword, 1) for start in window_starts])


def test_streaming_counts_supports_hundreds_of_keywords(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_lines")
    job = StreamingCounts(spark, f"{tmp_path}/out", [f"k{i}x" for i in range(300)])
    counts = job.catch_up(source.deliver([("a", 1, "k299k7xx K7X"), ("a", 2, None)]))
    assert_rows_equal(counts, [("a", "k7x", 2), ("a", "k299x", 1)])


def test_job_cannot_resume_with_different_keyword_list(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", "page_lines")
    StreamingCounts(spark, f"{tmp_path}/out", ["a", "b"]).catch_up(source.stream)
    with pytest.raises(ValueError):
        StreamingCounts(spark, f"{tmp_path}/out", ["b", "a"]).catch_up(source.stream)


class BatchRecorder(StreamJob):
    def __init__(self, spark, output):
        super().__init__(spark, output)
        self.batches = []

    def result(self):
        return self.batches

    def _writer(self, stream):
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: self.batches.append(batch_df.collect())
        )


@pytest.mark.parametrize(
    ("n_files", "in_order_of"), [(1, None), (9, None), (2, "received_at")]
)
def test_backfill_processes_all_rows_across_multiple_batches(
    spark, tmp_path, n_files, in_order_of
):
    rows = awkward.page_uploads(random.Random(4))
    folder = tmp_path / "table"
    for part in range(n_files):
        file = write_parquet(
            folder / f"{part}.parquet", rows[part::n_files], UPLOADS_SCHEMA
        )
        os.utime(file, (0, part * 1e7))
    batches = backfill(
        BatchRecorder(spark, f"{tmp_path}/out"),
        str(folder),
        UPLOADS_SCHEMA,
        3,
        in_order_of,
    )

    assert len(batches) == 3
    assert_rows_equal(
        spark.read.parquet(str(folder)), [row for batch in batches for row in batch]
    )
    if in_order_of:
        timestamps = [
            ts for batch in batches for ts in sorted(row.received_at for row in batch)
        ]
        assert timestamps == sorted(timestamps)


@pytest.mark.parametrize("in_order_of", [None, "received_at"])
def test_backfill_batch_count_scales_with_table_size(
    spark, tmp_path, monkeypatch, in_order_of
):
    folder = tmp_path / "table"
    file = write_parquet(
        folder / "0.parquet", awkward.page_uploads(random.Random(4)), UPLOADS_SCHEMA
    )
    monkeypatch.setattr(
        "keytally.streaming.backfill.BATCH_BYTES", os.path.getsize(file) // 5 + 1
    )
    batches = backfill(
        BatchRecorder(spark, f"{tmp_path}/out"),
        str(folder),
        UPLOADS_SCHEMA,
        1,
        in_order_of,
    )

    assert len(batches) == 5
    assert_rows_equal(
        spark.read.parquet(str(folder)), [row for batch in batches for row in batch]
    )

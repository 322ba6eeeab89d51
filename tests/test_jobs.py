"""Tests for batch job output, input validation and failure recovery."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from keytally.plans import archive, reports, resumable
from keytally.plans.resumable import ReportFolder
from keytally.plans.upserts import CorpusTable, CountTable
from keytally.sources import storage
from keytally.sources.tables import SCHEMAS
from tests import awkward, brute_force
from tests.helpers import (
    CORPUS_SCHEMA,
    LINES_SCHEMA,
    UPLOADS_SCHEMA,
    assert_rows_equal,
    create_df,
    read_parquet,
    write_files,
    read_output_lines,
)

PAGES = {
    "b": "politics sports\nculture",
    "a": "sports sports education",
    "a b": "Sports, transports and education",
    "c": "nothing",
}
INITIAL_REPORTS = [
    ("dominant", "politics", 1),
    ("dominant", "sports", 2),
    ("ranking", "politics,sports", 1),
    ("ranking", "sports,education", 2),
]
CULTURE_REPORTS = [("dominant", "culture", 1), ("ranking", "culture", 1)]


@pytest.fixture
def corpus(spark):
    return create_df(spark, PAGES.items(), CORPUS_SCHEMA)


@pytest.fixture
def pages(tmp_path):
    return write_files(tmp_path / "pages", PAGES)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_writes_each_stage_in_expected_format(corpus, out):
    reports.write_stages(corpus, str(out), order="asc", ties="collapse")
    assert {stage: read_output_lines(out / stage) for stage in reports.ALL_STAGES} == {
        "counts": [
            *("a b/education\t1", "a b/sports\t2", "a/education\t1", "a/sports\t2"),
            *("b/politics\t1", "b/sports\t1"),
        ],
        "winners": [
            "sports-2\tsports-2",
            "sports-2\tsports-2",
            "politics-1\tpolitics-1",
        ],
        "profiles": [
            "a\teducation-1,sports-2,,",
            "a b\teducation-1,sports-2,,",
            "b\tpolitics-1,sports-1,,",
        ],
        "dominant": ["politics\t1", "sports\t2"],
        "ranking": ["education,sports,\t2", "sports,\t1"],
    }
    assert (out / "_SUCCESS").exists()


def test_write_stages_scans_corpus_once(spark, corpus, out):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    reports.write_stages(
        corpus.mapInArrow(count_rows, CORPUS_SCHEMA), str(out)
    ).ranking.collect()
    assert rows_read.value == len(PAGES)


def test_existing_output_directory_is_rejected_and_left_unchanged(
    spark, corpus, pages, out
):
    write_files(out, {"precious": "data"})
    lines_df = create_df(spark, [], SCHEMAS["saved_counts"])
    for job in (
        lambda: reports.write_stages(corpus, str(out)),
        lambda: reports.ingest_corpus(spark, pages, str(out)),
        lambda: reports.folder_reports(spark, pages, str(out)),
        lambda: archive.import_counts(lines_df, str(out)),
        lambda: ReportFolder(spark, str(out)).run(pages),
    ):
        with pytest.raises(FileExistsError):
            job()
    assert [path.name for path in out.iterdir()] == ["precious"]


@pytest.mark.parametrize(
    "options",
    [
        {"keywords": ["a/b"]},
        {"keywords": ["a,b"]},
        {"stages": ["totals"]},
        {"order": "up"},
    ],
)
def test_invalid_options_are_rejected_before_writing(corpus, out, options):
    with pytest.raises(ValueError):
        reports.write_stages(corpus, str(out), **options)
    assert not out.exists()


def test_comma_in_keyword_is_allowed_for_dominant_stages(corpus, out):
    reports.write_stages(corpus, str(out), ["sports,"], reports.DOMINANT_STAGES)
    assert read_output_lines(out / "dominant") == ["sports,\t1"]


def fail_after_writing(monkeypatch, failing_stage):
    original_write = reports.ReportStages.write

    def write_then_fail(stages, stage, path):
        original_write(stages, stage, path)
        if stage == failing_stage:
            raise InterruptedError

    monkeypatch.setattr(reports.ReportStages, "write", write_then_fail)


def test_stage_failure_fails_job(corpus, out, monkeypatch):
    fail_after_writing(monkeypatch, "winners")
    with pytest.raises(InterruptedError):
        reports.write_stages(corpus, str(out))
    assert not (out / "_SUCCESS").exists()


def test_same_filename_in_different_directories_yields_distinct_documents(
    spark, tmp_path, out
):
    input_dir = write_files(
        tmp_path / "in", {"x/page": "sports", "y/page": "sports\n", "_log": "sports"}
    )
    reports.folder_reports(spark, input_dir, str(out))
    assert len(read_parquet(out / "corpus")) == 2
    assert read_output_lines(out / "counts") == [
        f"file:{input_dir}/{subdir}/page/sports\t1" for subdir in "xy"
    ]
    assert read_output_lines(out / "dominant") == ["sports\t2"]
    assert read_output_lines(out / "ranking") == ["sports,\t2"]


@pytest.mark.parametrize("files_per_part", [2, reports.FILES_PER_PART])
def test_ingests_each_page_once_from_edge_case_paths(
    spark, tmp_path, out, files_per_part
):
    page_paths = [
        "page",
        "Category:Sports",
        "_drafts/page",
        ".well-known/page",
        "_k=v/page",
        "_metadata/page",
    ]
    page_paths += ["a/_x/.y/page", "a/_x/page", *(f"a/b*/{i}" for i in range(3))]
    hidden_files = ["_SUCCESS", "_drafts/.crc", "a/_x/_notes"]
    write_files(tmp_path / "crawl1", {"page": "the wrong folder"})
    input_dir = write_files(
        tmp_path / "crawl[1]", {path: path for path in page_paths + hidden_files}
    )
    ingested_df = reports.ingest_corpus(
        spark, input_dir, str(out), files_per_part=files_per_part
    )
    assert_rows_equal(
        ingested_df, [(f"file:{input_dir}/{path}", path) for path in page_paths]
    )
    assert (out / "_SUCCESS").exists()


def test_report_is_rebuilt_from_counts_for_run_with_suspected_lost_documents(
    spark, out
):
    rows = [(run_id, "counts", f"{doc}/k\t2") for run_id in (1, 2) for doc in "ab"]
    rows += [
        (1, "winners", "k-2\tk-2"),
        *[(2, "winners", "k-2\tk-2")] * 2,
        (2, "winners", "cut"),
    ]
    archive.trace_lost_documents(
        create_df(spark, rows, SCHEMAS["saved_runs"]), str(out)
    )
    assert [partition_dir.name for partition_dir in out.glob("dominant/run_id=*")] == [
        "run_id=1"
    ]
    assert read_output_lines(out / "dominant/run_id=1") == ["k\t2"]
    assert read_parquet(out / "quarantine") == [(2, "winners", "cut", "fields", 1)]


def test_per_run_report_writes_are_distributed_across_tasks(spark, out):
    lines = [("counts", "a/k\t2"), ("counts", "b/j\t2"), ("winners", "k-2\tk-2")]
    rows = [(run_id, *line) for run_id in range(30) for line in lines]
    archive.trace_lost_documents(
        create_df(spark, rows, SCHEMAS["saved_runs"]), str(out)
    )
    assert all(
        read_output_lines(out / f"dominant/run_id={run_id}") == ["j\t1", "k\t1"]
        for run_id in range(30)
    )
    task_ids = [
        part_file.name.split("-")[1]
        for part_file in out.glob("dominant/run_id=*/part-*")
    ]
    assert max(map(task_ids.count, task_ids)) < len(task_ids) / 2


def test_incomplete_run_is_not_resumed_with_different_sort_order_or_tie_rule(
    spark, pages, out
):
    report_folder = ReportFolder(spark, str(out))
    option_sets = [{}, {"order": "asc"}, {"order": "asc", "ties": "collapse"}]
    assert (
        len(
            {
                report_folder.run(pages, replace=True, count_only=True, **options)
                for options in option_sets
            }
        )
        == 3
    )


def test_invalid_keyword_lists_do_not_block_valid_lists(spark, corpus, out):
    keyword_lists = [
        ["CULTURE", "a/b"],
        None,
        [],
        ["a", None],
        ["a", ""],
        ["a\tb"],
        ["a,b"],
        ["a", "A"],
    ]
    lists_df = create_df(spark, enumerate(keyword_lists), SCHEMAS["keyword_lists"])
    assert_rows_equal(
        reports.multi_list_reports(corpus, lists_df, str(out)),
        [(0, *r) for r in CULTURE_REPORTS],
    )
    assert read_output_lines(out / "dominant/list_id=0") == ["culture\t1"]
    assert read_output_lines(out / "ranking/list_id=0") == ["culture,\t1"]
    reasons = (
        ["no keywords"] * 2
        + ["empty keyword"] * 2
        + ["white space", "comma", "repeated keyword"]
    )
    assert_rows_equal(
        [(list_id, reason) for list_id, _, reason in read_parquet(out / "refused")],
        enumerate(reasons, 1),
    )


def test_restart_reuses_completed_stages_and_readers_see_previous_run(
    spark, pages, out, monkeypatch
):
    report_folder = ReportFolder(spark, str(out))
    report_folder.run(pages)
    with pytest.raises(FileExistsError):
        report_folder.run(pages, keywords=["culture"])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_writing(patch, "ranking")
        report_folder.run(pages, keywords=["culture"], replace=True)
    (uncommitted_dir,) = out.glob("run-000002-*/ranking.*")
    assert not report_folder.is_finished()
    assert_rows_equal(report_folder.read(), INITIAL_REPORTS)

    monkeypatch.setattr(
        resumable, "count_profiles", lambda *_: pytest.fail("counted again")
    )
    run_dir = report_folder.run(pages, keywords=["culture"])
    assert report_folder.is_finished()
    assert_rows_equal(report_folder.read(), CULTURE_REPORTS)
    assert len(list(Path(run_dir).glob("dominant.*"))) == 1
    assert report_folder.stage_folders()["ranking"] != str(uncommitted_dir)


def test_counts_are_not_reused_when_keywords_or_pages_change(spark, pages, out):
    report_folder = ReportFolder(spark, str(out))
    first_run = report_folder.run(pages, count_only=True)
    with pytest.raises(FileNotFoundError):
        report_folder.read()
    second_run = report_folder.run(
        pages, keywords=["culture"], replace=True, count_only=True
    )
    write_files(Path(pages), {"c": "more culture"})
    third_run = report_folder.run(pages, keywords=["culture"], replace=True)
    assert len({first_run, second_run, third_run}) == 3
    assert_rows_equal(
        report_folder.read(), [("dominant", "culture", 2), ("ranking", "culture", 2)]
    )


def make_upload(upload_id, doc, hour, body):
    timestamp = awkward.START_TIME + timedelta(hours=hour)
    return upload_id, doc, timestamp, timestamp, body


def test_merge_upserts_and_deletes_whole_documents(spark, out):
    table = CorpusTable(spark, str(out))
    unchanged_rows = [("kept", 1, None), ("kept", 1, None)]
    table.create(
        create_df(
            spark,
            [*unchanged_rows, ("edited", 1, "a"), ("edited", 2, "b"), ("gone", 1, "c")],
            LINES_SCHEMA,
        )
    )
    initial_mtimes = {path: path.stat().st_mtime for path in out.rglob("*.parquet")}

    batch = [
        make_upload(1, "edited", 5, "new"),
        make_upload(2, "gone", 5, None),
        make_upload(3, "added", 5, "x\r\ry"),
    ]
    stale_batch = [
        make_upload(9, "edited", 4, "old"),
        make_upload(8, "gone", 4, "back"),
    ]
    for uploads in (batch, batch, stale_batch):
        table.merge(create_df(spark, uploads, UPLOADS_SCHEMA))
        inserted_rows = [("added", 1, "x"), ("added", 2, ""), ("added", 3, "y")]
        assert_rows_equal(
            table.read(), [*unchanged_rows, ("edited", 1, "new"), *inserted_rows]
        )
    assert {path: path.stat().st_mtime for path in initial_mtimes} == initial_mtimes


def test_incremental_counts_match_full_recompute_regardless_of_batching(spark, out):
    rng = random.Random(2)
    keywords = ["sports", "culture"]
    lines = awkward.page_lines(rng)
    uploads = awkward.page_uploads(rng)
    latest_bodies = {
        row[1]: row[4] for row in sorted(uploads, key=lambda row: (row[2], row[0]))
    }
    merged_rows = [row for row in lines if row[0] not in latest_bodies] + list(
        latest_bodies.items()
    )

    CountTable(spark, str(out)).create(create_df(spark, lines, LINES_SCHEMA), keywords)
    table = CountTable(spark, str(out))
    table.versions.compact_after = 2
    for offset in range(4):
        table.merge(create_df(spark, uploads[offset::4], UPLOADS_SCHEMA))
    assert table.versions.superseded()
    assert_rows_equal(
        table.read(),
        brute_force.to_count_rows(brute_force.profiles(merged_rows, keywords)),
    )


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, corpus, out, monkeypatch
):
    table = CountTable(spark, str(out))
    uploads_df = create_df(
        spark, [make_upload(1, "b", 1, "Culture culture")], UPLOADS_SCHEMA
    )
    with pytest.raises(FileNotFoundError):
        table.merge(uploads_df)
    table.create(corpus, ["culture"])
    with pytest.raises(FileExistsError):
        table.create(corpus, ["culture"])

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_note", raise_interrupted)
        table.merge(uploads_df)
    assert_rows_equal(table.read(), [("b", "culture", 1)])
    table.merge(uploads_df)
    assert_rows_equal(table.read(), [("b", "culture", 2)])


def create_saved_lines_df(spark, *lines):
    # The "torn" line is deliberately malformed (no tab delimiter) and must be quarantined.
    return create_df(
        spark, [(7, line) for line in (*lines, "torn", "torn")], SCHEMAS["saved_counts"]
    )


def test_builds_both_reports_from_saved_counts(spark, tmp_path):
    lines_df = create_saved_lines_df(
        spark, "d/b\t9", "d/a\t10", "d/a\t2", "c/b\t3", "c/a\t3"
    )
    archive.dominant_from_counts(lines_df, f"{tmp_path}/one")
    archive.ranking_from_counts(lines_df, f"{tmp_path}/two")
    assert read_output_lines(tmp_path / "one/winners/run_id=7") == [
        "a-3\ta-3",
        "a-10\ta-10",
    ]
    assert read_output_lines(tmp_path / "one/dominant/run_id=7") == ["a\t2"]
    assert read_output_lines(tmp_path / "two/profiles/run_id=7") == [
        "c\ta-3,b-3,,",
        "d\ta-10,b-9,,",
    ]
    assert read_output_lines(tmp_path / "two/ranking/run_id=7") == ["b,\t1", "b,a,\t1"]
    assert read_parquet(tmp_path / "one/quarantine") == [(7, "torn", "fields", 2)]


def test_builds_reports_from_saved_winners_and_profiles(spark, tmp_path):
    archive.dominant_from_winners(
        create_saved_lines_df(spark, "b-1\tb-1", " b-1 ", "a-7-5\t"), f"{tmp_path}/one"
    )
    archive.ranking_from_profiles(
        create_saved_lines_df(spark, "d\tz-2,a-2,,m-1,z-3,,"), f"{tmp_path}/two"
    )
    assert read_output_lines(tmp_path / "one/dominant/run_id=7") == ["a-7\t1", "b\t2"]
    assert read_output_lines(tmp_path / "two/ranking/run_id=7") == ["m,a,z,\t1"]


def test_merged_rankings_list_most_frequent_keyword_first(spark, out):
    run_df = create_saved_lines_df(spark, "a,b,\t2", "a,b,\t5").withColumn(
        "report", lit("ranking")
    )
    merged_df = archive.merge_reports(
        run_df.union(run_df.withColumn("run_id", lit(8))), str(out)
    )
    assert_rows_equal(merged_df, [("ranking", "b,a", 10, 2)])
    assert read_output_lines(out / "ranking") == ["b,a,\t10"]

"""Tests for corpus readers, text export formats, scratch storage and versioned tables."""

import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from keytally.operators import ranking
from keytally.sources import corpus, exports, saved, scratch, storage
from keytally.sources.commits import CommitStore
from keytally.sources.tables import SCHEMAS
from keytally.sources.versioned import VersionedTable
from tests.helpers import (
    COUNTS_SCHEMA,
    assert_rows_equal,
    create_df,
    write_files,
    read_output_lines,
)

SAMPLE_COUNTS = [
    ("x://h/New York", "sports", 3),
    ("x://h/New York", "road-77", 5_000_000_000),
    ("x://h/New", "sports", 1),
    ("x://h/a,b", "été", 2),
]


def test_scan_corpus_tags_lines_with_decoded_path(spark, tmp_path):
    names = ["New York", "a+b", "50%", "a%20b", "sub/New York", "k=v/page"]
    folder = write_files(tmp_path, {name: f"in {name}\n" for name in names})
    expected = [(f"file:{tmp_path}/{name}", f"in {name}") for name in names]
    assert_rows_equal(corpus.scan_corpus(spark, folder), expected)


def test_scan_lines_skips_metadata_and_empty_files(spark, tmp_path):
    metadata_files = dict.fromkeys(
        ["_SUCCESS", ".crc", "_a=b", "_metadata", "sub/_notes"], "sports\n"
    )
    folder = write_files(tmp_path, {**metadata_files, "empty": "", "page": "kept"})
    assert_rows_equal(corpus.scan_lines(spark, folder), [("kept",)])


def test_scan_lines_handles_line_endings_compression_and_invalid_utf8(spark, tmp_path):
    # The invalid byte is synthetic test data.
    files = {
        "a": b"one\r\ntwo\rthree\n\n",
        "b": b"spo\xffrts",
        "c.gz": gzip.compress(b"packed\n"),
    }
    expected = ["one", "two", "three", "", "spo\N{REPLACEMENT CHARACTER}rts", "packed"]
    assert_rows_equal(
        corpus.scan_lines(spark, write_files(tmp_path, files)), zip(expected)
    )


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    pages = {f"page{i}": f"line {i}" for i in range(400)}
    lines = corpus.scan_corpus(spark, write_files(tmp_path, pages), "([^/]+)$")
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert_rows_equal(lines, pages.items())


def test_doc_pattern_groups_files_into_one_document(spark, tmp_path):
    folder = write_files(
        tmp_path, {"book a/1.txt": "x", "book a/2.txt": "y", "stray": "z"}
    )
    expected = [("book a", "x"), ("book a", "y"), (f"file:{tmp_path}/stray", "z")]
    assert_rows_equal(
        corpus.scan_corpus(spark, folder, r"/([^/]+)/\d+\.txt$"), expected
    )


@pytest.mark.parametrize(
    "options", [{"fmt": "csv"}, {"fmt": "table", "doc_pattern": "(.*)"}]
)
def test_read_corpus_rejects_invalid_options(spark, tmp_path, options):
    with pytest.raises(ValueError):
        corpus.read_corpus(spark, str(tmp_path), **options)


def test_counts_round_trip(spark, tmp_path):
    exports.write_counts(
        create_df(spark, SAMPLE_COUNTS, COUNTS_SCHEMA), f"{tmp_path}/out"
    )
    assert read_output_lines(tmp_path / "out") == [
        "x://h/New York/road-77\t5000000000",
        "x://h/New York/sports\t3",
        "x://h/New/sports\t1",
        "x://h/a,b/été\t2",
    ]
    valid, rejected = saved.scan_counts(
        saved.read_saved_lines(spark, f"{tmp_path}/out", run_id=7)
    )
    assert_rows_equal(valid, [(7, *row) for row in SAMPLE_COUNTS])
    assert rejected.isEmpty()


def test_profiles_and_winners_round_trip_partitioned_by_run(spark, tmp_path):
    rows = [(run_id, *row) for run_id in (1, 10**10) for row in SAMPLE_COUNTS]
    group_cols = ["run_id", "doc"]
    counts = create_df(spark, rows, f"run_id bigint, {COUNTS_SCHEMA}")
    exports.write_profiles(
        ranking.keyword_profile(counts, group_cols), f"{tmp_path}/p", ["run_id"]
    )
    exports.write_winners(
        ranking.dominant_keyword(counts, group_cols), f"{tmp_path}/w", ["run_id"]
    )

    assert (
        read_output_lines(tmp_path / "p/run_id=1")[1]
        == "x://h/New York\troad-77-5000000000,sports-3,,"
    )
    profiles = saved.scan_profiles(saved.read_saved_lines(spark, f"{tmp_path}/p")).valid
    assert_rows_equal(ranking.explode_profiles(profiles), rows)
    winners = saved.scan_winners(saved.read_saved_lines(spark, f"{tmp_path}/w")).valid
    assert_rows_equal(
        winners, [(run, k) for run in (1, 10**10) for k in ("road-77", "sports", "été")]
    )


def test_saved_reports_are_read_from_run_and_report_partitions(spark, tmp_path):
    files = {
        "run_id=4/report=ranking/part": "a,b,\t2\nbroken\n",
        "run_id=5/report=dominant/x": "a\t1",
    }
    lines = saved.read_saved_lines(
        spark, write_files(tmp_path, files), schema=SCHEMAS["saved_reports"]
    )
    valid, rejected = saved.scan_reports(lines)
    assert_rows_equal(valid, [(4, "ranking", ["a", "b"], 2), (5, "dominant", ["a"], 1)])
    assert_rows_equal(rejected, [(4, "ranking", "broken", "fields")])


def test_malformed_count_line_is_rejected_with_first_matching_reason(spark):
    # The malformed lines are synthetic test data.
    reasons = {
        **dict.fromkeys([None, ""], "empty"),
        **dict.fromkeys(["d/k 1", "d/k\t1\t", "\t\t"], "fields"),
        **dict.fromkeys(["dk\t1", "/k\t1", "d/\tx", "\t"], "key"),
        **dict.fromkeys(
            ["d/k\t", "d/k\t-1", "d/k\t1 ", "d/k\t1\n", "d/k\t" + "1" * 19], "number"
        ),
    }
    lines = create_df(
        spark, [(1, line) for line in [*reasons, "//k\t007"]], SCHEMAS["saved_counts"]
    )
    valid, rejected = saved.scan_counts(lines)
    assert_rows_equal(valid, [(1, "/", "k", 7)])
    assert_rows_equal(rejected, [(1, line, reason) for line, reason in reasons.items()])


@pytest.mark.parametrize("fitting", [[], [('a%09b "quoted"', "")]])
def test_records_containing_delimiters_are_stored_separately_and_round_trip(
    spark, tmp_path, fitting
):
    records = [*fitting, ("a\tb", "1"), ("c\r", "2"), ("d", "two\nlines")]
    df = create_df(spark, records, "key string, value string")
    exports.write_tsv(df, f"{tmp_path}/out[1]", "key", "value", sorted_by="key")
    assert read_output_lines(tmp_path / "out[1]") == list(map("\t".join, fitting))
    assert_rows_equal(exports.read_tsv(spark, f"{tmp_path}/out[1]"), records)
    with pytest.raises(FileExistsError):
        exports.write_tsv(df, f"{tmp_path}/out[1]", "key", "value")


@pytest.mark.parametrize(("by", "run_id"), [([], 7), (["run_id"], None)])
def test_names_differing_only_by_escaping_do_not_collide(spark, tmp_path, by, run_id):
    rows = [(7, doc, "k", 1) for doc in ("a\tb", "a%09b", "a\nb")]
    exports.write_counts(
        create_df(spark, rows, f"run_id bigint, {COUNTS_SCHEMA}"),
        f"{tmp_path}/out[1]",
        by,
    )
    valid, rejected = saved.scan_counts(
        saved.read_saved_lines(spark, f"{tmp_path}/out[1]", run_id=run_id)
    )
    assert_rows_equal(valid, rows)
    assert rejected.columns == ["run_id", "line", "reason"] and rejected.isEmpty()


@pytest.fixture
def shuffled_counts():
    rng = random.Random(1)
    docs = sorted({"".join(rng.choices("aB -/é🏅ｚ", k=5)) for _ in range(900)})
    return [(doc, "k", rng.randrange(99)) for doc in rng.sample(docs, len(docs))]


def test_export_is_sorted_bytewise_across_files_and_splits(
    spark, tmp_path, many_partitions, configure, shuffled_counts
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    exports.write_counts(
        create_df(spark, shuffled_counts, COUNTS_SCHEMA), f"{tmp_path}/out"
    )
    expected = sorted(
        (f"{doc}/{keyword}", str(n)) for doc, keyword, n in shuffled_counts
    )

    assert len(list((tmp_path / "out").glob("part-*"))) > 3
    assert read_output_lines(tmp_path / "out") == ["\t".join(line) for line in expected]
    numbered_df = exports.read_tsv_in_order(spark, f"{tmp_path}/out")
    assert_rows_equal(
        numbered_df, [(*line, line_no) for line_no, line in enumerate(expected, 1)]
    )


def test_export_is_sorted_within_each_run_partition(
    spark, tmp_path, many_partitions, shuffled_counts
):
    counts = create_df(spark, shuffled_counts, COUNTS_SCHEMA).withColumn(
        "run_id", col("n") % 3
    )
    exports.write_counts(counts, f"{tmp_path}/out", ["run_id"])
    for run_id in range(3):
        expected = sorted(
            f"{doc}/k\t{n}" for doc, _, n in shuffled_counts if n % 3 == run_id
        )
        assert read_output_lines(tmp_path / f"out/run_id={run_id}") == expected


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    table = scratch.materialize(spark.range(3), "numbers")
    assert_rows_equal(table, [(0,), (1,), (2,)])
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in f
        for f in table.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///s"})
        )
        == "hdfs:///s"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_session({}))


def test_list_names_handles_missing_folders_and_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b}"
    assert storage.list_names(spark, str(folder)) == []
    folder.mkdir()
    assert storage.list_names(spark, str(folder)) == []
    names = sorted(["x,", ",y}", "_done", "50% z"])
    assert (
        storage.list_names(spark, write_files(folder, dict.fromkeys(names, "")))
        == names
    )


def test_write_or_verify_settings_rejects_changed_settings(spark, tmp_path):
    for _ in range(2):
        storage.write_or_verify_settings(spark, f"{tmp_path}/_note", "été")
    assert storage.read_small_file(spark, f"{tmp_path}/_note") == "été"
    with pytest.raises(ValueError):
        storage.write_or_verify_settings(spark, f"{tmp_path}/_note", "other")


def test_partial_write_is_not_committed(spark, tmp_path):
    def fail_mid_write(folder):
        write_files(Path(folder), {"part": "half"})
        raise InterruptedError

    commits = CommitStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        commits.write_once("stage", fail_mid_write)
    assert commits.finished() == {}

    folder = commits.write_once(
        "stage", lambda path: write_files(Path(path), {"part": "whole"})
    )
    assert commits.write_once("stage", fail_mid_write) == folder
    assert Path(commits.finished()["stage"], "part").read_text() == "whole"


def test_upserts_time_travel_and_compaction(spark, tmp_path):
    schema = "doc string, n bigint"
    table = VersionedTable(spark, str(tmp_path), schema, ["doc"], compact_after=3)
    assert table.latest_version() == -1 and table.read().isEmpty()

    batches = [
        [("a", 1), ("a", 1), ("b", 2)],
        [("b", 3), ("c", 4)],
        [],
        [("c", 5), ("c", 6)],
        [("a", 7)],
    ]
    states = [[]]
    for version, batch in enumerate(batches):
        table.change(create_df(spark, batch, schema), version)
        states.append([row for row in states[-1] if row[0] not in dict(batch)] + batch)
    table.change(create_df(spark, [("ignored", 0)], schema), 4)

    for version, state in enumerate(states, -1):
        assert_rows_equal(table.read(version), state)
    assert_rows_equal(
        table.lookup(create_df(spark, [("c",), ("x",)], "doc string"), 2), [("c", 4)]
    )

    # The snapshot supersedes four change batches, each with a data folder and a commit marker.
    assert len(table.superseded()) == 8
    active_files = table.read(3).inputFiles() + table.read(4).inputFiles()
    assert not any(
        stale_path in file for stale_path in table.superseded() for file in active_files
    )


def test_strict_export_fails_on_record_containing_delimiter(spark, tmp_path):
    report = spark.createDataFrame(
        [("a", 1), ("b\tc", 2)], "keyword string, n_docs bigint"
    )
    with pytest.raises(Exception, match="a tab or a line end"):
        exports.write_dominant(report, f"{tmp_path}/report", strict=True)
    assert not (tmp_path / "report" / "_SUCCESS").exists()

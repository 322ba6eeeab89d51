"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import keytally
from keytally import cli
from keytally.streaming.timeline import WinnerChanges
from tests import awkward
from tests.helpers import (
    LINES_SCHEMA,
    UPLOADS_SCHEMA,
    assert_rows_equal,
    read_parquet,
    write_files,
    write_parquet,
    read_output_lines,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def pages(tmp_path):
    return write_files(
        tmp_path / "pages", {"a": "sports Sports politics", "b": "education politics"}
    )


@pytest.fixture
def uploads(tmp_path):
    row = (1, "a", awkward.START_TIME, awkward.START_TIME, "politics")
    return Path(
        write_parquet(tmp_path / "uploads/1.parquet", [row], UPLOADS_SCHEMA)
    ).parent


def test_ingest_rank_and_rerank_from_saved_counts(run, pages, tmp_path):
    table_dir = tmp_path / "table"
    first_output = tmp_path / "first"
    second_output = tmp_path / "second"
    assert run("ingest", pages, table_dir, "--doc-pattern", "([^/]+)$") == 0
    assert (
        run(
            "ranking",
            table_dir,
            first_output,
            "--format=table",
            "--order=asc",
            "--ties=collapse",
        )
        == 0
    )
    assert (
        run(
            "archive",
            "ranking-from-counts",
            first_output / "counts",
            second_output,
            "--run-id",
            3,
        )
        == 0
    )
    expected_profiles = ["a\tpolitics-1,sports-2,,", "b\teducation-1,politics-1,,"]
    assert read_output_lines(first_output / "profiles") == expected_profiles
    assert read_output_lines(first_output / "ranking") == [
        "politics,\t1",
        "politics,sports,\t1",
    ]
    assert read_output_lines(second_output / "ranking/run_id=3") == read_output_lines(
        first_output / "ranking"
    )
    flags = ["--run-id=3", "--order=desc", "--ties=keep"]
    assert (
        run(
            "archive",
            "ranking-from-counts",
            first_output / "counts",
            tmp_path / "third",
            *flags,
        )
        == 0
    )
    expected_ranking = ["education,politics,\t1", "sports,politics,\t1"]
    assert read_output_lines(tmp_path / "third/ranking/run_id=3") == expected_ranking


def test_custom_keywords_and_keyword_lists(run, pages, tmp_path):
    assert run("dominant", pages, tmp_path / "one", "--keywords", "TIC", "port") == 0
    assert read_output_lines(tmp_path / "one/dominant") == ["port\t1", "tic\t1"]
    lists_path = write_parquet(
        tmp_path / "lists", [(4, ["tic"])], "list_id bigint, keywords array<string>"
    )
    assert run("lists", pages, tmp_path / "two", "--lists", lists_path) == 0
    assert read_output_lines(tmp_path / "two/dominant/list_id=4") == ["tic\t2"]


def test_invalid_arguments_print_error_and_exit_nonzero(run, pages, tmp_path, capsys):
    assert run("count", pages, pages) == 1
    assert run("count", pages, tmp_path / "out", "--keywords", "a/b") == 1
    assert run("count", tmp_path / "missing", tmp_path / "out") == 1
    assert run("stream", "trending", pages, tmp_path / "out") == 1
    assert capsys.readouterr().err.count("keytally: ") == 4


def test_overwriting_output_requires_replace_flag(run, pages, tmp_path):
    exit_codes = [
        run("rerun", pages, tmp_path / "out", *flags)
        for flags in ([], [], ["--replace"])
    ]
    assert exit_codes == [0, 1, 0]


def test_merge_upserts_uploads_into_tables(run, uploads, tmp_path):
    lines_path = write_parquet(tmp_path / "lines", [("a", 1, "sports")], LINES_SCHEMA)
    for kind, expected_row in {
        "corpus": ("a", 1, "politics"),
        "counts": ("a", "politics", 1),
    }.items():
        table_dir = tmp_path / kind
        export_dir = tmp_path / f"{kind}-copy"
        assert run("export-table", kind, table_dir, export_dir) == 1
        assert run("create-table", kind, lines_path, table_dir) == 0
        assert run("merge", kind, uploads, table_dir) == 0
        assert run("export-table", kind, table_dir, export_dir) == 0
        assert read_parquet(export_dir) == [expected_row]


def test_stream_processes_available_data_and_closes(spark, run, uploads, tmp_path):
    assert run("stream", "winner-changes", uploads, tmp_path / "out", "--close") == 0
    assert_rows_equal(
        WinnerChanges(spark, f"{tmp_path}/out").result(),
        [(1, "a", "absent", "politics")],
    )


def test_query_prints_results_or_writes_parquet(run, data_dir, tmp_path, capsys):
    assert run("query", "consensus_ranking", data_dir / "sf0.001") == 0
    assert "agriculture" in capsys.readouterr().out
    assert (
        run(
            "query",
            "consensus_ranking",
            data_dir / "sf0.001",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert len(read_parquet(tmp_path / "out")) == 4


def test_spark_stage_failure_exits_nonzero(tmp_path):
    # This file is deliberately not valid Parquet, so the count stage fails to read it.
    table_dir = write_files(tmp_path / "table", {"part-0.parquet": "damaged"})
    command = [
        sys.executable,
        "-m",
        "keytally",
        "--local",
        "1",
        "dominant",
        "--format",
        "table",
    ]
    project_root = Path(keytally.__file__).parent.parent
    result = subprocess.run(
        [*command, table_dir, tmp_path / "out"],
        cwd=project_root,
        capture_output=True,
        timeout=300,
    )
    assert result.returncode != 0 and b"part-0.parquet" in result.stderr
    assert not (tmp_path / "out/_SUCCESS").exists()

"""Command-line interface. Exits with a non-zero status on any failure."""

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from keytally.keywords import DEFAULT_KEYWORDS
from keytally.plans import archive, reports
from keytally.plans.resumable import ReportFolder
from keytally.plans.upserts import CorpusTable, CountTable
from keytally.queries.catalog import get_all_queries
from keytally.session import build_session
from keytally.sources import storage
from keytally.sources.corpus import read_corpus
from keytally.sources.saved import read_saved_lines
from keytally.sources.tables import SCHEMAS, read_with_schema, write_table
from keytally.streaming.base import read_parquet_stream
from keytally.streaming.ingest import UploadIngest
from keytally.streaming.reports import (
    StreamingCounts,
    StreamingDominantReport,
    StreamingRankingReport,
)
from keytally.streaming.timeline import DailyHits, WinnerChanges
from keytally.streaming.trending import TrendingKeywords

# Job name -> (job function, input schema name).
ARCHIVE_JOBS = {
    "import-counts": (archive.import_counts, "saved_counts"),
    "import-winners": (archive.import_winners, "saved_winners"),
    "import-profiles": (archive.import_profiles, "saved_profiles"),
    "dominant-from-counts": (archive.dominant_from_counts, "saved_counts"),
    "dominant-from-winners": (archive.dominant_from_winners, "saved_winners"),
    "ranking-from-counts": (archive.ranking_from_counts, "saved_counts"),
    "ranking-from-profiles": (archive.ranking_from_profiles, "saved_profiles"),
    "rerank-profiles": (archive.rerank_profiles, "saved_profiles"),
    "merge-reports": (archive.merge_reports, "saved_reports"),
    "check-totals": (archive.check_totals, "saved_runs"),
    "lost-documents": (archive.trace_lost_documents, "saved_runs"),
}
RANKING_JOBS = ("ranking-from-counts", "ranking-from-profiles", "rerank-profiles")
STREAM_JOBS = {
    "counts": (StreamingCounts, "page_lines"),
    "dominant": (StreamingDominantReport, "page_lines"),
    "ingest": (UploadIngest, "page_uploads"),
    "ranking": (StreamingRankingReport, "page_uploads"),
    "daily-hits": (DailyHits, "page_uploads"),
    "winner-changes": (WinnerChanges, "page_uploads"),
    "trending": (TrendingKeywords, "page_uploads"),
}
TABLE_KINDS = {"corpus": CorpusTable, "counts": CountTable}

_ARGUMENTS = {
    "input": {"help": "the folder or table to read"},
    "output": {"help": "the folder to write"},
    "kind": {"choices": TABLE_KINDS, "help": "what the table holds"},
    "--format": {
        "choices": ["text", "table"],
        "default": "text",
        "help": "text files or Parquet",
    },
    "--doc-pattern": {
        "help": "a regex whose first group names the document within a file's path"
    },
    "--keywords": {
        "nargs": "+",
        "default": DEFAULT_KEYWORDS,
        "help": "in matching order",
    },
    "--order": {"choices": ["desc", "asc"], "help": "most or fewest hits first"},
    "--ties": {"choices": ["keep", "collapse"], "help": "list all, or the last"},
}


def _load_corpus(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_corpus(spark, args.input, args.format, args.doc_pattern)


def _get_ranking_options(args: argparse.Namespace) -> dict[str, str]:
    """Return only the ranking options that were set, so each job's defaults apply to the rest."""
    return {
        option: getattr(args, option)
        for option in ("order", "ties")
        if getattr(args, option, None)
    }


def _publish(
    stages: Sequence[str], spark: SparkSession, args: argparse.Namespace
) -> None:
    reports.write_stages(
        _load_corpus(spark, args),
        args.output,
        args.keywords,
        stages,
        **_get_ranking_options(args),
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    reports.ingest_corpus(spark, args.input, args.output, args.doc_pattern)


def _run_folder_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    reports.folder_reports(
        spark, args.input, args.output, args.keywords, args.doc_pattern
    )


def _run_rerun(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = ReportFolder(spark, args.output)
    options = {
        "replace": args.replace,
        "count_only": args.count_only,
        "stages": args.stages,
    }
    print(
        folder.run(
            args.input,
            args.format,
            args.keywords,
            **options,
            **_get_ranking_options(args),
        )
    )


def _run_multi_list_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    keyword_lists_df = read_with_schema(spark, args.lists, "keyword_lists")
    reports.multi_list_reports(_load_corpus(spark, args), keyword_lists_df, args.output)


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    job, schema_name = ARCHIVE_JOBS[args.job]
    if _get_ranking_options(args) and args.job not in RANKING_JOBS:
        raise ValueError(f"--order and --ties apply to {', '.join(RANKING_JOBS)} only")
    lines_df = read_saved_lines(
        spark, args.input, args.format, args.run_id, SCHEMAS[schema_name]
    )
    job(lines_df, args.output, **_get_ranking_options(args))


def _run_create_table(spark: SparkSession, args: argparse.Namespace) -> None:
    lines_df = read_with_schema(spark, args.input, "page_lines")
    if args.kind == "counts":
        CountTable(spark, args.output).create(lines_df, args.keywords)
    else:
        CorpusTable(spark, args.output).create(lines_df)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    TABLE_KINDS[args.kind](spark, args.output).merge(
        read_with_schema(spark, args.input, "page_uploads")
    )


def _run_export_table(spark: SparkSession, args: argparse.Namespace) -> None:
    write_table(TABLE_KINDS[args.kind](spark, args.input).read(), args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, schema_name = STREAM_JOBS[args.job]
    if args.close and job_class is not WinnerChanges:
        raise ValueError("--close applies to winner-changes only")
    if job_class is UploadIngest:
        job = UploadIngest(spark, args.output)
    elif job_class is not TrendingKeywords:
        job = job_class(spark, args.output, args.keywords)
    elif args.lexicon:
        job = TrendingKeywords(
            spark, args.output, read_with_schema(spark, args.lexicon, "lexicon")
        )
    else:
        raise ValueError("trending needs --lexicon")

    stream_df = read_parquet_stream(
        spark, args.input, SCHEMAS[schema_name], args.files_per_batch
    )
    if args.every:
        job.start(
            stream_df, args.partitions, processingTime=args.every
        ).awaitTermination()
    else:
        job.catch_up(stream_df, args.partitions)
    if args.close:
        job.close()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    if args.output:
        storage.assert_path_absent(spark, args.output)
        write_table(query(spark, args.tables), args.output)
    else:
        query(spark, args.tables).show(truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to a `(spark, args)` handler."""
    parser = argparse.ArgumentParser(
        "keytally", description="Keyword analytics on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE", help="for Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *arguments: str | tuple[str, dict]
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            flag, spec = (
                (argument, _ARGUMENTS[argument])
                if isinstance(argument, str)
                else argument
            )
            subparser.add_argument(flag, **spec)

    file_args = ("input", "output", "--doc-pattern")
    count_args = (*file_args, "--format", "--keywords")
    ranking_args = (*count_args, "--order", "--ties")
    for name, stages, arguments in (
        ("count", reports.COUNT_STAGES, count_args),
        ("dominant", reports.DOMINANT_STAGES, count_args),
        ("ranking", reports.RANKING_STAGES, ranking_args),
        ("stages", reports.ALL_STAGES, ranking_args),
    ):
        add_command(
            name, partial(_publish, stages), f"publish {', '.join(stages)}", *arguments
        )
    add_command(
        "ingest", _run_ingest, "land a folder of pages in a line table", *file_args
    )
    add_command(
        "folder-reports",
        _run_folder_reports,
        "ingest, then both reports",
        *file_args,
        "--keywords",
    )
    add_command(
        "rerun",
        _run_rerun,
        "publish stages as a run that can be resumed and replaced",
        *("input", "output", "--format", "--keywords", "--order", "--ties"),
        (
            "--stages",
            {
                "nargs": "+",
                "choices": reports.ALL_STAGES,
                "default": reports.ALL_STAGES,
            },
        ),
        (
            "--replace",
            {"action": "store_true", "help": "supersede the run in the output folder"},
        ),
        (
            "--count-only",
            {"action": "store_true", "help": "stop after the count stage"},
        ),
    )
    add_command(
        "lists",
        _run_multi_list_reports,
        "both reports for many keyword lists at once",
        *(*file_args, "--format"),
        ("--lists", {"required": True, "help": "a table of (list_id, keywords)"}),
    )
    add_command(
        "archive",
        _run_archive,
        "work from the saved text of earlier runs",
        ("job", {"choices": ARCHIVE_JOBS}),
        *("input", "output", "--format", "--order", "--ties"),
        (
            "--run-id",
            {"type": int, "help": "read one run's plain folder under this id"},
        ),
    )
    table_args = ("kind", "input", "output")
    add_command(
        "create-table",
        _run_create_table,
        "start a table that takes uploads",
        *table_args,
        "--keywords",
    )
    add_command(
        "merge", _run_merge, "merge a table of uploads into such a table", *table_args
    )
    add_command(
        "export-table",
        _run_export_table,
        "copy such a table's rows to plain Parquet",
        *table_args,
    )
    add_command(
        "stream",
        _run_stream,
        "follow the Parquet files that arrive in a folder",
        ("job", {"choices": STREAM_JOBS}),
        *("input", "output", "--keywords"),
        ("--lexicon", {"help": "the lexicon table, for trending"}),
        ("--files-per-batch", {"type": int, "default": 1000}),
        (
            "--partitions",
            {"type": int, "help": "how to split the state; fixed by the first start"},
        ),
        (
            "--every",
            {"help": "keep running, such as '1 minute'; else stop when caught up"},
        ),
        (
            "--close",
            {
                "action": "store_true",
                "help": "end winner-changes and flush its last events",
            },
        ),
    )
    add_command(
        "query",
        _run_query,
        "run a ready-made query over a folder of tables",
        (
            "name",
            {
                "choices": sorted(get_all_queries()),
                "metavar": "name",
                "help": "%(choices)s",
            },
        ),
        ("tables", {"help": "the folder of tables"}),
        (
            "--output",
            {"help": "write the result to this new table, and do not print it"},
        ),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    spark_conf = {
        key: value for key, _, value in (pair.partition("=") for pair in args.conf)
    }
    try:
        args.run(build_session(local_cores=args.local, settings=spark_conf), args)
    except (ValueError, OSError, AnalysisException) as exc:
        print(f"keytally: {exc}", file=sys.stderr)
        return 1
    return 0

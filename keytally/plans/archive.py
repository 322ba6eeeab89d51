"""Jobs that process the saved text output of earlier runs without reading the source pages.

Each job takes `(run_id, line)` rows from `keytally.sources.saved.read_saved_lines` and a new output
directory. It writes its first result as Parquet to `table`, and malformed lines to `quarantine` with
their run, reason and `n_rows`. Text output is partitioned by run into `run_id=N` subdirectories.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keytally.execution import run_concurrently
from keytally.functions.profiles import SortOrder, TiePolicy, validate_ranking
from keytally.operators import history, ranking, reports
from keytally.operators.joins import lookup
from keytally.sources import exports, saved, storage
from keytally.sources.scratch import materialize
from keytally.sources.tables import write_table

_RUN_KEY = ("run_id",)
_RUN_DOC_KEY = ("run_id", "doc")


class ImportResult(NamedTuple):
    """The result and quarantine tables written by an import."""

    table: DataFrame
    quarantine: DataFrame


def _land(df: DataFrame, rejected: DataFrame, output: str) -> ImportResult:
    spark = df.sparkSession
    storage.assert_path_absent(spark, output)
    writes = [
        partial(write_table, df, f"{output}/table"),
        partial(
            write_table, history.count_rejected_lines(rejected), f"{output}/quarantine"
        ),
    ]
    return ImportResult(*run_concurrently(spark, writes))


def _finalize_import(
    result: ImportResult, output: str, *writes: Callable[[], None]
) -> ImportResult:
    run_concurrently(result.table.sparkSession, writes)
    storage.mark_success(result.table.sparkSession, output)
    return result


def import_counts(lines: DataFrame, output: str) -> ImportResult:
    """Load count lines into a `(run_id, doc, keyword, n)` table."""
    return _finalize_import(_land(*saved.scan_counts(lines), output), output)


def import_winners(lines: DataFrame, output: str) -> ImportResult:
    """Load winner lines into a `(run_id, keyword)` table."""
    return _finalize_import(_land(*saved.scan_winners(lines), output), output)


def import_profiles(lines: DataFrame, output: str) -> ImportResult:
    """Load profile lines into a `(run_id, doc, keyword, n)` table, one row per entry."""
    valid, rejected = saved.scan_profiles(lines)
    return _finalize_import(
        _land(ranking.explode_profiles(valid), rejected, output), output
    )


def dominant_from_counts(lines: DataFrame, output: str) -> DataFrame:
    """Write each run's `winners` and `dominant` report from count lines, and return the reports."""
    valid, rejected = saved.scan_counts(lines)
    result = _land(ranking.dominant_keyword(valid, _RUN_DOC_KEY), rejected, output)
    report = ranking.dominant_histogram(result.table, _RUN_KEY)
    _finalize_import(
        result,
        output,
        partial(exports.write_winners, result.table, f"{output}/winners", _RUN_KEY),
        partial(exports.write_dominant, report, f"{output}/dominant", _RUN_KEY),
    )
    return report


def ranking_from_counts(
    lines: DataFrame,
    output: str,
    order: SortOrder = "asc",
    ties: TiePolicy = "collapse",
) -> DataFrame:
    """Write each run's `profiles` and `ranking` report from count lines, and return the reports."""
    return _rank_documents(*saved.scan_counts(lines), output, order, ties)


def rerank_profiles(
    lines: DataFrame, output: str, order: SortOrder = "desc", ties: TiePolicy = "keep"
) -> DataFrame:
    """Like `ranking_from_counts`, but from profile lines, which are first merged per document."""
    valid, rejected = saved.scan_profiles(lines)
    return _rank_documents(
        ranking.explode_profiles(valid), rejected, output, order, ties
    )


def _rank_documents(
    counts: DataFrame,
    rejected: DataFrame,
    output: str,
    order: SortOrder,
    ties: TiePolicy,
) -> DataFrame:
    validate_ranking(order, ties)
    profiles = history.deduplicate_profile_entries(
        ranking.keyword_profile(counts, _RUN_DOC_KEY, drop_repeats=True)
    )
    result = _land(profiles, rejected, output)
    report = ranking.signature_histogram(
        ranking.rank_signature(result.table, order, ties), _RUN_KEY
    )
    _finalize_import(
        result,
        output,
        partial(exports.write_profiles, result.table, f"{output}/profiles", _RUN_KEY),
        partial(exports.write_ranking, report, f"{output}/ranking", _RUN_KEY),
    )
    return report


def dominant_from_winners(lines: DataFrame, output: str) -> DataFrame:
    """Write and return each run's `dominant` report from winner lines."""
    valid, rejected = saved.scan_winners(lines)
    result = _land(ranking.dominant_histogram(valid, _RUN_KEY), rejected, output)
    write_report = partial(
        exports.write_dominant, result.table, f"{output}/dominant", _RUN_KEY
    )
    return _finalize_import(result, output, write_report).table


def ranking_from_profiles(
    lines: DataFrame,
    output: str,
    order: SortOrder = "asc",
    ties: TiePolicy = "collapse",
) -> DataFrame:
    """Write and return each run's `ranking` report from profile lines.

    Ties are broken by entry order within the line, not alphabetically.
    """
    valid, rejected = saved.scan_profiles(lines)
    report = ranking.signature_histogram(
        ranking.rank_signature(valid, order, ties), _RUN_KEY
    )
    result = _land(report, rejected, output)
    write_report = partial(
        exports.write_ranking, result.table, f"{output}/ranking", _RUN_KEY
    )
    return _finalize_import(result, output, write_report).table


def merge_reports(lines: DataFrame, output: str) -> DataFrame:
    """Merge `(run_id, report, line)` rows from all runs into one `dominant` and one `ranking` report."""
    valid, rejected = saved.scan_reports(lines)
    result = _land(history.merge_reports(valid), rejected, output)
    return _finalize_import(
        result,
        output,
        partial(
            exports.write_dominant,
            reports.select_dominant_report(result.table),
            f"{output}/dominant",
        ),
        partial(
            exports.write_ranking,
            reports.select_ranking_report(result.table),
            f"{output}/ranking",
        ),
    ).table


def check_totals(lines: DataFrame, output: str) -> DataFrame:
    """Reconcile each run's stage totals from `(run_id, stage, line)` rows; write and return the result."""
    valid, rejected = saved.scan_runs(lines)
    return _finalize_import(
        _land(history.compute_report_totals(valid, lines), rejected, output), output
    ).table


def trace_lost_documents(lines: DataFrame, output: str) -> DataFrame:
    """Write and return the documents that a run may have lost, given `(run_id, stage, line)` rows.

    Winner lines have no document ID. If a run saved fewer winner lines for a `(keyword, n)` pair than
    its count lines imply, every document with that winner and count is a candidate. For each run with
    candidates, the `dominant` report is also rebuilt from its counts.
    """
    storage.assert_path_absent(lines.sparkSession, output)
    valid, rejected = saved.scan_runs(lines)
    counts, saved_winners = (
        valid.filter(col("stage") == stage).withColumnRenamed("label", "keyword")
        for stage in ("counts", "winners")
    )
    winners = materialize(ranking.dominant_keyword(counts, _RUN_DOC_KEY), "winners")
    missing_winners = materialize(
        history.find_missing_winners(winners, saved_winners), "shortfalls"
    )
    candidates = lookup(
        winners, missing_winners, ["run_id", "keyword", "n"], spread="doc"
    )
    result = _land(
        candidates.select(*winners.columns, "n_expected", "n_saved"), rejected, output
    )
    rebuilt_report = ranking.dominant_histogram(winners, _RUN_KEY).join(
        missing_winners, "run_id", "left_semi"
    )
    write_report = partial(
        exports.write_dominant, rebuilt_report, f"{output}/dominant", _RUN_KEY
    )
    return _finalize_import(result, output, write_report).table

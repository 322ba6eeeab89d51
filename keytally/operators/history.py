"""Operators for comparing and merging saved results across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_entries,
    map_zip_with,
    nullifzero,
    reverse,
    struct,
    when,
)

from keytally.operators.joins import with_group_totals
from keytally.operators.ordering import with_previous_value
from keytally.operators.ranking import keyword_profile


def deduplicate_profile_entries(profiles: DataFrame) -> DataFrame:
    """Deduplicate each `profile` by keyword, keeping the entry with the largest `n`."""

    def is_largest(entry: Column, index: Column) -> Column:
        next_entry = get("profile", index + 1)
        return next_entry.isNull() | ~entry["keyword"].eqNullSafe(next_entry["keyword"])

    return profiles.withColumn("profile", F.filter("profile", is_largest))


def diff_runs(counts: DataFrame) -> DataFrame:
    """Return the counts that changed since the previous run that included the same document.

    A keyword missing from either run is treated as having a count of 0 in that run.
    """
    run_profiles = deduplicate_profile_entries(
        keyword_profile(counts, ["doc", "run_id"], drop_repeats=True)
    )
    run_pairs = with_previous_value(
        run_profiles, "doc", ["run_id"], struct("run_id", "profile")
    )
    count_pairs = map_zip_with(
        map_from_entries("previous.profile"),
        map_from_entries("profile"),
        lambda _, before, after: struct(
            coalesce(before, lit(0)).alias("n_before"),
            coalesce(after, lit(0)).alias("n_after"),
        ),
    )
    previous_run_id = col("previous.run_id").alias("previous_run_id")
    return (
        run_pairs.select(
            "doc",
            "run_id",
            previous_run_id,
            explode(count_pairs).alias("keyword", "sides"),
        )
        .select("doc", "run_id", "keyword", "previous_run_id", "sides.*")
        .filter(col("n_before") != col("n_after"))
    )


def merge_reports(reports: DataFrame) -> DataFrame:
    """Aggregate `(run_id, report, keywords, n_docs)` rows into `(report, label, n_docs, n_runs)`.

    Saved rankings are ordered from least to most frequent; merged labels put the most frequent first.
    Duplicate labels within a run's report are counted once, using the largest `n_docs`.
    """
    return (
        reports.withColumn("label", array_join(reverse("keywords"), ","))
        .groupBy("run_id", "report", "label")
        .agg(F.max("n_docs").alias("n_docs"))
        .groupBy("report", "label")
        .agg(F.sum("n_docs").alias("n_docs"), count("*").alias("n_runs"))
    )


def count_rejected_lines(rejected: DataFrame) -> DataFrame:
    """Count each run's distinct rejected lines into `n_rows`, treating null as an empty line."""
    lines = rejected.withColumn("line", coalesce("line", lit("")))
    return lines.groupBy(*lines.columns).agg(count("*").alias("n_rows"))


def compute_report_totals(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's document totals for both reports and the counts, with a reconciliation `status`.

    `records` contains `(run_id, stage, doc, label, n)` rows. Duplicate labels within a report are
    counted once, using the largest `n`. A stage without records has a null total.
    """
    stage = col("stage")
    deduplicated = records.groupBy("run_id", "stage", coalesce("doc", "label")).agg(
        F.max("n").alias("n")
    )
    dominant_total, ranking_total = (
        F.sum(when(stage == name, col("n"))) for name in ("dominant", "ranking")
    )
    n_docs = nullifzero(count_if(stage == "counts"))
    status = (
        when(dominant_total.isNull() | ranking_total.isNull(), "incomplete")
        .when(dominant_total != ranking_total, "reports_differ")
        .when(n_docs != dominant_total, "counts_differ")
        .otherwise("ok")
    )
    return (
        deduplicated.unionByName(runs.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(dominant_total, ranking_total, n_docs, status)
        .toDF("run_id", "dominant_total", "ranking_total", "n_docs", "status")
    )


def find_missing_winners(expected: DataFrame, saved: DataFrame) -> DataFrame:
    """Return `n_expected` and `n_saved` for each `(run_id, keyword, n)` with too few rows in `saved`.

    Runs with no saved winners are excluded.
    """
    key_cols = ["run_id", "keyword", "n"]
    combined = expected.select(*key_cols, lit(False).alias("saved")).union(
        saved.select(*key_cols, lit(True))
    )
    row_counts = combined.groupBy(*key_cols).agg(
        count_if(~col("saved")).alias("n_expected"), count_if("saved").alias("n_saved")
    )
    runs_with_winners = with_group_totals(
        row_counts, ["run_id"], "n", {}, F.max("n_saved") > 0
    )
    return runs_with_winners.filter(col("n_saved") < col("n_expected"))

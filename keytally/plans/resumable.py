"""Report jobs that can be rerun into the same output directory and can resume an interrupted run.

Each run writes to its own directory, `run-NUMBER-FINGERPRINT`, and adds a `_SUCCESS` marker when all
its stages are complete. Readers use the latest complete run, so they never see a mix of two runs, and
replacing output deletes nothing. The fingerprint covers the input files, keywords, sort order and
tie policy: a restart reuses completed stages only if none of these has changed.
"""

import hashlib
import json
import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from keytally.execution import run_concurrently
from keytally.functions.names import substring_before_last
from keytally.functions.profiles import (
    PROFILE_TYPE,
    SortOrder,
    TiePolicy,
    validate_ranking,
)
from keytally.keywords import DEFAULT_KEYWORDS
from keytally.operators.counting import count_profiles
from keytally.plans.reports import ALL_STAGES, ReportStages, checked_keywords
from keytally.sources import exports, storage
from keytally.sources.commits import CommitStore
from keytally.sources.corpus import Format, read_corpus
from keytally.sources.trees import read_roots, split_tree_into_batches

_RUN_FOLDER = re.compile(r"run-(\d+)-([0-9a-f]+)")


class ReportFolder:
    """An output directory that stores any number of runs of the dominant and ranking reports."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def run(
        self,
        source: str,
        fmt: Format = "text",
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
        replace: bool = False,
        count_only: bool = False,
        stages: Sequence[str] = ALL_STAGES,
        order: SortOrder = "desc",
        ties: TiePolicy = "keep",
    ) -> str:
        """Publish the selected stages and return the run directory.

        If the latest run is incomplete and has the same fingerprint, it is resumed. Otherwise an
        existing output directory raises an error unless `replace` is set. `count_only` stops after
        the expensive count stage and leaves the remaining stages for the next call.
        """
        keywords = checked_keywords(keywords, stages)
        validate_ranking(order, ties)
        corpus = read_corpus(self.spark, source, fmt)
        settings = [fmt, keywords, sorted(set(stages)), order, ties]
        run_dir = self._choose_run(self._fingerprint(source, settings), replace)
        commits = CommitStore(self.spark, run_dir)
        table_path = commits.write_once(
            "count_table",
            lambda path: count_profiles(corpus, keywords).write.parquet(path),
        )
        if not count_only:
            schema = f"doc string, profile {PROFILE_TYPE}"
            profiles = self.spark.read.schema(schema).parquet(
                storage.escape_glob(table_path)
            )
            write_stage = ReportStages(profiles, order, ties).write
            writes = (
                partial(commits.write_once, stage, partial(write_stage, stage))
                for stage in set(stages)
            )
            run_concurrently(self.spark, writes)
            storage.mark_success(self.spark, run_dir)
        return run_dir

    def is_finished(self) -> bool:
        """Return whether the latest run is complete. If not, readers still see the last complete run."""
        runs = self._runs()
        return bool(runs) and self._succeeded(runs[-1])

    def stage_folders(self) -> dict[str, str]:
        """Return the directory of each stage in the latest complete run."""
        for run in reversed(self._runs()):
            if self._succeeded(run):
                return CommitStore(self.spark, f"{self.output}/{run}").finished()
        raise FileNotFoundError(f"{self.output} holds no finished run")

    def records(self) -> DataFrame:
        """Return all published records of the latest complete run as `(stage, record_key, record_value)`."""
        stage_dfs = (
            exports.read_tsv(self.spark, stage_dir).select(lit(stage), "key", "value")
            for stage, stage_dir in self.stage_folders().items()
            if stage in ALL_STAGES
        )
        return reduce(DataFrame.union, stage_dfs).toDF(
            "stage", "record_key", "record_value"
        )

    def read(self) -> DataFrame:
        """Return both reports of the latest complete run as `(report, label, n_docs)`."""
        stage_dirs = self.stage_folders()
        labels = {"dominant": col("key"), "ranking": substring_before_last("key", ",")}
        dominant, ranking = (
            exports.read_tsv(self.spark, stage_dirs[report]).select(
                lit(report).alias("report"),
                label.alias("label"),
                col("value").cast("long").alias("n_docs"),
            )
            for report, label in labels.items()
        )
        return dominant.union(ranking)

    def _runs(self) -> list[str]:
        return list(
            filter(_RUN_FOLDER.fullmatch, storage.list_names(self.spark, self.output))
        )

    def _succeeded(self, run: str) -> bool:
        return storage.exists(self.spark, f"{self.output}/{run}/{storage.SUCCESS}")

    def _choose_run(self, fingerprint: str, replace: bool) -> str:
        run_number = 1
        if runs := self._runs():
            last_number, last_fingerprint = _RUN_FOLDER.fullmatch(runs[-1]).groups()
            if last_fingerprint == fingerprint and not self._succeeded(runs[-1]):
                return f"{self.output}/{runs[-1]}"
            run_number = int(last_number) + 1
        if not replace:
            storage.assert_path_absent(self.spark, self.output)
        return f"{self.output}/run-{run_number:06d}-{fingerprint}"

    def _fingerprint(self, source: str, settings: list) -> str:
        # With the `content` column pruned, the binaryFile source lists files without opening them.
        files = read_roots(
            self.spark, *split_tree_into_batches(self.spark, source), "binaryFile"
        )
        metadata_hash = xxhash64("path", "length", "modificationTime")
        listing_summary = files.agg(count("*"), bit_xor(metadata_hash)).first()
        return hashlib.sha256(
            json.dumps([settings, listing_summary]).encode()
        ).hexdigest()[:16]

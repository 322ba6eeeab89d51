"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.functions import col

from keytally import DEFAULT_KEYWORDS, dominant_report, keyword_counts, ranking_report
from keytally.operators import counting, history, ranking, tokens
from keytally.queries.catalog import get_all_queries
from keytally.sources import saved
from keytally.sources.storage import get_input_size
from keytally.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def lines(spark, tables):
    return read_table(spark, tables, "page_lines")


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("report", [dominant_report, ranking_report])
def test_report_uses_one_pruned_scan_two_shuffles_and_no_python_udfs(
    lines, plan_of, report
):
    plan = plan_of(report(lines))
    assert (
        plan.count("FileScan") == 1
        and "ReadSchema: struct<doc:string,text:string>" in plan
    )
    assert count_shuffles(plan) == 2
    assert "partial_sum" in plan and "Python" not in plan


def test_downstream_operators_reuse_count_partitioning(lines, plan_of):
    counts = keyword_counts(lines, DEFAULT_KEYWORDS)
    assert (
        count_shuffles(plan_of(ranking.keyword_profile(ranking.collapse_ties(counts))))
        == 1
    )
    assert count_shuffles(plan_of(ranking.dominant_keyword(counts))) == 1


def test_saved_counts_are_deduplicated_into_profiles_in_one_shuffle(
    spark, tables, plan_of
):
    counts = saved.scan_counts(read_table(spark, tables, "saved_counts")).valid
    profiles = ranking.keyword_profile(counts, ["run_id", "doc"], drop_repeats=True)
    plan = plan_of(history.deduplicate_profile_entries(profiles))
    assert count_shuffles(plan) == 1 and plan.count("Aggregate(") == 2
    assert "partial_collect_set" in plan.partition("Exchange ")[2]


def test_document_filter_is_pushed_down_to_scan(lines, plan_of):
    plan = plan_of(keyword_counts(lines, DEFAULT_KEYWORDS).filter(col("doc") == "x"))
    assert "EqualTo(doc,x)" in plan


def test_filter_on_hits_does_not_recompute_matches(lines, plan_of):
    plan = plan_of(
        counting.with_hits(lines, DEFAULT_KEYWORDS).filter(col("hits")[3] > 0)
    )
    assert plan.count("lower(") == 1


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    {
        "tokenize": 0,
        "filter_tokens": 0,
        "match_keywords": 0,
        "join_keywords": 0,
        "keyword_in_context": 0,
        "rank_signatures": 1,
        "winner_margins": 1,
        "fold_case": 2,
        "keyword_proximity": 2,
        "consensus_ranking": 2,
        "corpus_load_check": 2,
        "match_rule_comparison": 2,
        "visible_text_counts": 2,
        "lexicon_coverage": 2,
        "approx_vocabulary": 2,
        "approx_frequent_tokens": 2,
        "folder_rollup": 3,
        "keyword_passages": 3,
        "section_keyword_counts": 3,
        "winner_transitions": 3,
    }.items(),
)
def test_corpus_is_scanned_and_matched_once(
    spark, tables, plan_of, name, most_shuffles
):
    plan = plan_of(get_all_queries()[name](spark, tables))
    assert len(re.findall(r"FileScan parquet \[[^\]]*text#", plan)) == 1
    assert plan.count("ArrowEvalPython") <= 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name", ["top_documents", "keyword_host_words", "keyword_suggestions"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, tables, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(get_all_queries()[name](spark, tables))
    )


@pytest.mark.parametrize(
    "name", ["keyword_passages", "section_keyword_counts", "keyword_proximity"]
)
def test_lines_are_never_partitioned_by_document_alone(spark, tables, plan_of, name):
    plan = plan_of(get_all_queries()[name](spark, tables))
    assert all(
        re.search("block|line_no", keys)
        for keys in re.findall(r"hashpartitioning\(.*", plan)
    )


@pytest.mark.parametrize("n_parts", [10, 40])
def test_vocabulary_partition_count_scales_with_input_size(
    spark, tables, lines, plan_of, monkeypatch, n_parts
):
    monkeypatch.setattr(
        tokens, "PART_BYTES", get_input_size(lines).bytes // n_parts + 1
    )
    scan_stage = plan_of(get_all_queries()["fold_case"](spark, tables)).rpartition(
        "Exchange "
    )[2]
    assert "Aggregate" not in scan_stage and "Generate" not in scan_stage
    assert f", {n_parts}), REPARTITION_BY_NUM" in scan_stage


@pytest.mark.parametrize("n_tasks", [10, 40])
def test_vocabulary_merge_tasks_scale_with_partition_count(lines, plan_of, n_tasks):
    plan = plan_of(tokens.vocabulary(lines, n_tasks * tokens.PARTS_PER_MERGE))
    assert re.search(rf"hashpartitioning\(token#\d+, {n_tasks}\)", plan)

import math
from collections import Counter

import pytest

from keytally.llm.mixing import mix_sources, build_mixing_plan
from keytally.operators import joins
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, own_columns

SOURCES = (
    ["hot"] * 3000 + ["Mid"] * 900 + ["\U0001f600"] * 700 + ["￮"] * 500 + ["tiny"] * 4
)
ROWS = [
    (doc_id, "word " * (100 + doc_id % 7), source)
    for doc_id, source in enumerate(SOURCES)
]
ROWS += [*EDGE_CASE_ROWS, (9100, None, "wordless")]
SIZES = Counter()
for _, text, source in ROWS:
    SIZES[source] += len(brute_force.split_words(text))


@pytest.fixture(scope="module")
def plan(spark):
    return build_mixing_plan(create_documents_df(spark, ROWS)).collect()


def test_targets_follow_weights_and_redistribute_excess_from_capped_sources(plan):
    sorted_sources = sorted(SIZES, key=lambda source: (source is None, source))
    expected = brute_force.compute_source_targets(
        SIZES, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    assert {row.document.source: row.target for row in plan} == pytest.approx(expected)
    assert {row.document.source: row.source_size for row in plan} == SIZES
    assert expected["tiny"] == 3 * SIZES["tiny"]
    assert sum(expected.values()) == pytest.approx(SIZES.total())
    assert len(plan) == len(ROWS)


def test_copy_counts_round_sampling_rate_and_approximate_target(plan):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )
    for source in set(SOURCES):
        rows = [row for row in plan if row.document.source == source]
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            rows[0].target, rel=0.08
        )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_mix_matches_plan_regardless_of_partitioning(
    spark, plan, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    mixed_df = mix_sources(create_documents_df(spark, ROWS[::-1]).repartition(5))
    assert_rows_equal(
        own_columns(mixed_df),
        [row.document[:3] for row in plan for _ in range(row.copies)],
    )
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "MapIn" not in physical_plan


def test_named_weights_exclude_unlisted_sources_and_respect_max_repeats(spark):
    rows = [(1, "a b", "x"), (2, "c d", None), (3, "e " * 96, "y")]
    mixed_df = mix_sources(
        create_documents_df(spark, rows),
        {"x": 1, None: 0.5, "absent": 9},
        max_repeats=2,
    )
    assert_rows_equal(own_columns(mixed_df), rows[:2] * 2)


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert not mix_sources(create_documents_df(spark, [])).collect()
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            build_mixing_plan(create_documents_df(spark, []), weights)

"""Tests that operators which split skewed groups give the same result for any partitioning."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lag, spark_partition_id

from keytally.operators import (
    components,
    history,
    joins,
    ordering,
    positions,
    ranking,
    tokens,
)
from tests import brute_force
from tests.helpers import CORPUS_SCHEMA, LINES_SCHEMA, assert_rows_equal, create_df

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYWORDS = ("politics", "sports", "education")


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(3)
    texts = [
        "sports",
        "politics sports sports",
        "education",
        "plain",
        "plain",
        "",
        None,
    ]

    def generate_text(line_no):
        return (
            f" <h2>Part {line_no} {rng.choice(texts)}</h2>"
            if rng.random() < 0.06
            else rng.choice(texts)
        )

    rows = [
        (doc, line_no, generate_text(line_no))
        for doc, n_lines in (("dump", 500), ("small", 30), ("single", 1))
        for line_no in rng.sample([*range(-40, 0), *range(1, n_lines + 100)], n_lines)
    ]
    return rows + rng.sample(rows, 40)


@pytest.mark.parametrize("block_lines", [1, 4, 25, positions.BLOCK_LINES])
def test_sections_span_block_boundaries(spark, lines, block_lines):
    headings = [
        (doc, line_no, text[5:-5].strip())
        for doc, line_no, text in lines
        if "<h2>" in (text or "")
    ]
    expected = Counter()
    for doc, line_no, text in lines:
        preceding = [
            (start, name)
            for heading_doc, start, name in headings
            if heading_doc == doc and start <= line_no
        ]
        preamble_line = min(
            [
                0,
                *(
                    start - 1
                    for heading_doc, start, _ in headings
                    if heading_doc == doc
                ),
            ]
        )
        section_line, heading = max(preceding, default=(preamble_line, None))
        for keyword, n in brute_force.hits(text, KEYWORDS).items():
            expected[doc, section_line, keyword, heading] += n
    sections_df = positions.section_keyword_counts(
        create_df(spark, lines, LINES_SCHEMA), KEYWORDS, block_lines
    )
    assert_rows_equal(sections_df, [(*key, n) for key, n in expected.items()])


@pytest.mark.parametrize(
    ("max_gap", "block_lines"), [(3, 1), (3, 7), (3, 64), (1, 10), (20, 8)]
)
def test_passages_span_block_boundaries(spark, lines, max_gap, block_lines):
    hits_by_line = Counter()
    for doc, line_no, text in lines:
        for keyword, n in brute_force.hits(text, KEYWORDS).items():
            hits_by_line[doc, keyword, line_no] += n
    expected = []
    for (doc, keyword, line_no), n in sorted(hits_by_line.items()):
        first_line, n_lines, n_hits = line_no, 0, 0
        if (
            expected
            and expected[-1][:2] == (doc, keyword)
            and line_no - expected[-1][3] <= max_gap
        ):
            _, _, first_line, _, n_lines, n_hits = expected.pop()
        expected.append((doc, keyword, first_line, line_no, n_lines + 1, n_hits + n))
    passages_df = positions.keyword_passages(
        create_df(spark, lines, LINES_SCHEMA), KEYWORDS, max_gap, block_lines
    )
    assert_rows_equal(passages_df, expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 31])
def test_proximity_includes_hits_in_adjacent_blocks(spark, lines, distance):
    hit_lines = {
        k: {(doc, line_no) for doc, line_no, text in lines if brute_force.hits(text)[k]}
        for k in KEYWORDS
    }
    offsets = range(-distance, distance + 1)

    def count_nearby(a, b):
        return sum(
            any((doc, line_no + offset) in hit_lines[b] for offset in offsets)
            for doc, line_no in hit_lines[a]
        )

    expected = [
        (a, b, len(hit_lines[a]), count_nearby(a, b), len(hit_lines[a] & hit_lines[b]))
        for a, b in permutations(hit_lines, 2)
    ]
    assert_rows_equal(
        positions.keyword_proximity(
            create_df(spark, lines, LINES_SCHEMA), KEYWORDS, distance
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("n_parts", "max_long"), [(1, 50), (5, 0), (5, 1), (5, 50), (None, 2)]
)
def test_vocabulary_aggregates_across_partitions(spark, monkeypatch, n_parts, max_long):
    monkeypatch.setattr(tokens, "LONG_DOCUMENT_LINES", 1)
    monkeypatch.setattr(tokens, "MAX_LONG_DOCUMENTS", max_long)
    rows = [("dump", "The the\tÉté")] * 30 + [
        (f"page {i}", "THE end") for i in range(12)
    ] * 2
    rows += [
        ("", "the  End"),
        ("single", "été été"),
        ("blank", " "),
        ("blank", ""),
        ("blank", None),
    ]
    # Rows with a null doc contribute only their non-lowercase spellings.
    rows += [(None, "tHe end Stray lost")] * 40
    random.Random(4).shuffle(rows)
    expected = [
        ("the", 85, 14, 4),
        ("été", 32, 2, 2),
        ("end", 25, 13, 2),
        ("stray", None, 0, 1),
    ]
    assert_rows_equal(
        tokens.vocabulary(create_df(spark, rows, CORPUS_SCHEMA), n_parts), expected
    )
    assert_rows_equal(
        tokens.vocabulary(create_df(spark, [], CORPUS_SCHEMA), n_parts), []
    )


def test_only_long_documents_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tokens, "LONG_DOCUMENT_LINES", 20)
    corpus_df = create_df(
        spark, [("dump", "a"), ("dump", "a"), ("page", "b")] * 20, CORPUS_SCHEMA
    )
    partitions_per_token = Counter(
        row.token for row in tokens._count_tokens_by_partition(corpus_df, 16).collect()
    )
    assert partitions_per_token["a"] > 1 and partitions_per_token["b"] == 1


@pytest.mark.parametrize("doc", ["dump", None])
def test_single_input_split_is_distributed_across_partitions(spark, monkeypatch, doc):
    monkeypatch.setattr(tokens, "LONG_DOCUMENT_LINES", 50)
    corpus_df = create_df(
        spark, [(doc, f"Word{i}") for i in range(400)], CORPUS_SCHEMA
    ).repartition(1)
    spellings_df = tokens._count_tokens_by_partition(corpus_df, 8).filter(
        col("facet") == 1
    )
    partition_sizes = Counter(row.part for row in spellings_df.collect())
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 100


def test_long_document_does_not_share_partitions_with_other_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "LONG_DOCUMENT_LINES", 20)
    rows = [("dump", "a")] * 60 + [(f"page {i}", "b") for i in range(60)]
    counts = tokens._count_tokens_by_partition(
        create_df(spark, rows, CORPUS_SCHEMA), 4
    ).collect()
    assert len({row.part for row in counts}) == len(counts)


def test_lowercase_spelling_is_counted_only_for_non_null_docs(spark):
    rows = [
        ("page", "Up UP both Both low"),
        ("page", None),
        (None, "up Low Low Both Stray"),
    ] * 2
    expected = [
        ("up", 4, 1, 2),
        ("both", 4, 1, 2),
        ("low", 2, 1, 2),
        ("stray", None, 0, 1),
    ]
    assert_rows_equal(
        tokens.vocabulary(create_df(spark, rows, CORPUS_SCHEMA)), expected
    )


def test_deduplicated_profile_entries_match_group_by_max(spark):
    rng = random.Random(6)
    column_values = [
        (1, 2, None),
        ("dump", "dump", "", None),
        ("a", "B", "é", "", None),
        (0, 9, 10, None),
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(150)] * 2
    rows += [
        (3, "no keyword", None, 4),
        (3, "no count", "a", None),
        (3, "neither", None, None),
    ]
    counts_df = create_df(
        spark, rows, "run_id bigint, doc string, keyword string, n bigint"
    ).repartition(5)
    max_counts = counts_df.groupBy("run_id", "doc", "keyword").agg(F.max("n")).collect()
    for input_df, expected in ((counts_df, max_counts), (counts_df.limit(0), [])):
        profiles_df = ranking.keyword_profile(
            input_df, ["run_id", "doc"], drop_repeats=True
        )
        deduplicated_df = history.deduplicate_profile_entries(profiles_df)
        assert_rows_equal(
            deduplicated_df.select("run_id", "doc", inline("profile")), expected
        )


@pytest.fixture
def skewed(spark):
    rng = random.Random(5)
    keys = rng.sample(range(-300, 900), 700)
    rows = [(rng.choice("aaaaaabc"), key, rng.randint(1, 4)) for key in keys]
    return create_df(spark, rows, "name string, key bigint, size bigint")


def test_running_total_matches_window_sum(skewed):
    window = Window.partitionBy("name")
    running_total = F.sum("size").over(window.orderBy("key"))
    expected_df = skewed.select(
        "*", running_total, F.sum("size").over(window), F.min("key").over(window)
    )
    assert_rows_equal(
        ordering.with_running_total(skewed, "name", "key", col("size")),
        expected_df.collect(),
    )


@pytest.mark.parametrize("n_blocks", [1, 7, 60])
def test_previous_value_matches_window_lag(skewed, configure, n_blocks):
    window = Window.partitionBy("name").orderBy("key")
    expected = skewed.select("*", lag("size").over(window)).collect()
    configure({"spark.sql.shuffle.partitions": str(n_blocks)})
    assert_rows_equal(
        ordering.with_previous_value(skewed, "name", ["key"], col("size")), expected
    )


def test_diff_runs_compares_with_previous_run_containing_document(spark):
    rows = [
        (1, "d", "a", 5),
        (1, "d", "a", 7),
        (1, "d", "b", 1),
        (2, "e", "a", 1),
        (9, "d", "a", 7),
    ]
    rows += [(9, "d", "c", 2), (9, "d", "z", 0), (10, "d", "a", 8), (10, "d", "c", 2)]
    counts_df = create_df(
        spark, rows, "run_id bigint, doc string, keyword string, n bigint"
    )
    expected = [("d", 9, "b", 1, 1, 0), ("d", 9, "c", 1, 0, 2), ("d", 10, "a", 9, 7, 8)]
    assert_rows_equal(history.diff_runs(counts_df), expected)


@pytest.mark.parametrize(
    ("max_bytes", "filter_words"), [(10**6, 1), (0, 1), (0, 5), (0, 1 << 22)]
)
def test_anti_and_semi_joins_are_exact_for_any_filter_size(
    skewed, monkeypatch, max_bytes, filter_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    keys_df = skewed.filter(col("key") % 9 == 0)
    assert joins.fits_broadcast(keys_df) == bool(max_bytes)
    expected = [row for row in skewed.collect() if row.key % 9]
    assert_rows_equal(joins.without_keys(skewed, keys_df, ["key"]), expected)
    assert_rows_equal(joins.semi_join_keys(skewed, keys_df, ["key"]), keys_df.collect())


@pytest.mark.parametrize("max_bytes", [0, 10**6])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_standard_join(spark, skewed, monkeypatch, max_bytes, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    lookup_df = create_df(
        spark,
        [("a", [1]), ("a", None), ("b", []), (None, [2])],
        "name string, x array<int>",
    )
    expected = skewed.join(lookup_df, "name", how).collect()
    assert_rows_equal(
        joins.lookup(skewed, lookup_df, ["name"], spread="key", how=how), expected
    )


def test_group_totals_match_window_sum_and_distribute_hot_key(skewed):
    result_df = joins.with_group_totals(
        skewed, ["name"], "key", {"n": F.sum("size")}, count("*") > 200
    )
    expected_df = skewed.select(
        "*", F.sum("size").over(Window.partitionBy("name"))
    ).filter("name = 'a'")
    assert_rows_equal(result_df, expected_df.collect())
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in result_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_on_chain_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = [f"n{i:02d}" for i in range(90)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:50]
    star = nodes[50:89]
    self_loop = nodes[89:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(self_loop, self_loop),
    ]
    result_df = components.connected_components(
        create_df(spark, edges, "a string, b string")
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(component))
            for component in (chain, star)
            for node in component
            if node > min(component)
        ],
    )

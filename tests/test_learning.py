"""Tests that validate the models against their defining equations, synthetic data and held-out labels."""

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import translate

from keytally.learning import classifier, clusters, cover, neighbours, strengths, topics
from keytally.operators import pairs
from keytally.operators.labels import get_document_labels
from keytally.operators.lexicon import get_distinct_keywords
from keytally.queries import lexicon as lexicon_queries
from keytally.queries import topics as topic_queries
from keytally.sources.scratch import materialize
from keytally.sources.tables import read_table
from tests import awkward
from tests.helpers import (
    CORPUS_SCHEMA,
    COUNTS_SCHEMA,
    LEXICON_SCHEMA,
    assert_rows_equal,
    create_df,
    read_parquet,
    run_sql,
)

LABELS_SCHEMA = "doc string, label string"

SUBJECTS = {
    "farm": "wheat barley plough harvest tractor meadow".split(),
    "game": "goal referee stadium league striker trophy".split(),
    "vote": "ballot senate mayor campaign treaty statute".split(),
}


@pytest.fixture(scope="module")
def planted():
    """Return synthetic pages on three imbalanced topics, with stop words, markup and edge-case rows."""
    rng = random.Random(0)
    rows = [
        (f"{subject}{'-' * (i % 7)}{i}", f"<p class=lead>{' '.join(words)}</p>")
        for subject, n_docs in zip(SUBJECTS, (60, 40, 30))
        for i in range(n_docs)
        for words in (
            rng.choices([*SUBJECTS[subject], "the", "and", "of"], k=9) for _ in range(3)
        )
    ]
    return rows + [("null", None), ("blank", ""), ("digits", "12 34")]


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_strengths_satisfy_bradley_terry_equations(spark, data_dir, tmp_path, kind):
    tables_dir = str(data_dir / "sf0.01")
    if kind == "awkward":
        tables_dir = awkward.write_tables(tmp_path, awkward.tables())
    profiles = defaultdict(dict)
    for doc, keyword, n in run_sql(tables_dir, lexicon_queries.LEXICON_COUNTS_SQL)[1]:
        profiles[doc][keyword] = n
    wins = Counter(
        (a, b) for p in profiles.values() for a, b in permutations(p, 2) if p[a] > p[b]
    )

    rows = lexicon_queries.keyword_strengths(spark, tables_dir).collect()
    strength = {row.keyword: row.strength for row in rows}
    assert set(strength) == {
        keyword for profile in profiles.values() for keyword in profile
    }
    assert min(strength.values()) > 0 and sum(strength.values()) == pytest.approx(1)
    for a, n_wins, strength_a in rows:
        opponents = strength.keys() - {a}
        expected = sum(
            (2 + wins[a, b] + wins[b, a]) * strength_a / (strength_a + strength[b])
            for b in opponents
        )
        assert (
            n_wins
            == sum(1 + wins[a, b] for b in opponents)
            == pytest.approx(expected, rel=1e-9)
        )


def test_strengths_converge_for_highly_imbalanced_wins(spark):
    wins = np.triu(np.full((5, 5), 10**11), 1) + np.tril(np.ones((5, 5), int), -1)
    comparisons = [
        (a, b, wins[a, b] - 1, wins[b, a] - 1) for a, b in permutations(range(5), 2)
    ]
    comparisons_df = create_df(
        spark, comparisons, "at bigint, other bigint, won bigint, lost bigint"
    )
    strength = strengths.fit_strengths(comparisons_df, 5)
    expected = (
        (wins + wins.T) * strength[:, None] / (strength[:, None] + strength)
    ).sum(axis=1)
    assert expected == pytest.approx(wins.sum(axis=1), rel=1e-8)


def test_single_keyword_has_strength_one(spark):
    assert_rows_equal(
        strengths.keyword_strengths(create_df(spark, [("d", "a", 3)], COUNTS_SCHEMA)),
        [("a", 0, 1.0)],
    )


def test_strengths_satisfy_bradley_terry_equations_for_thousands_of_keywords(spark):
    rng, n_keywords = random.Random(3), 2049
    wins, counts = 1 - np.eye(n_keywords), []
    for doc in range(3 * n_keywords):
        keyword_ids = {
            doc % n_keywords,
            *(n_keywords // rng.randint(1, 30) - 1 for _ in range(3)),
        }
        profile = {
            keyword_id: rng.randint(1, 2 + keyword_id % 5) for keyword_id in keyword_ids
        }
        counts += [
            (str(doc), f"k{keyword_id:04d}", n) for keyword_id, n in profile.items()
        ]
        for a, b in permutations(profile, 2):
            wins[a, b] += profile[a] > profile[b]
    _, n_wins, fitted = zip(
        *sorted(
            strengths.keyword_strengths(
                create_df(spark, counts, COUNTS_SCHEMA)
            ).collect()
        )
    )
    win_probabilities = np.array(fitted)[:, None] / np.add.outer(fitted, fitted)
    assert list(n_wins) == wins.sum(axis=1).tolist()
    assert ((wins + wins.T) * win_probabilities).sum(axis=1) == pytest.approx(
        n_wins, rel=1e-9
    )


def test_pair_counts_are_independent_of_batch_size(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (str(doc), k, rng.randint(1, 3))
        for doc in range(200)
        for k in rng.sample("abcdefg", 3)
    ]
    expected = pairs.count_keyword_pairs(
        create_df(spark, rows, COUNTS_SCHEMA)
    ).collect()
    monkeypatch.setattr(pairs, "MAX_CELLS", 20)
    assert_rows_equal(
        pairs.count_keyword_pairs(create_df(spark, rows, COUNTS_SCHEMA)), expected
    )


def test_greedy_cover_stops_when_no_keyword_adds_coverage(spark):
    counts = [("1", "b", 1), ("1", "a", 1), ("2", "a", 1), ("2", "b", 9), ("3", "c", 1)]
    assert_rows_equal(
        cover.compute_greedy_cover(create_df(spark, counts, COUNTS_SCHEMA)),
        [(1, "a", 2, 2), (2, "c", 1, 3)],
    )


def test_empty_cluster_keeps_centroid_and_ties_resolve_to_lowest_cluster_id(spark):
    corpus_df = create_df(
        spark, [("pure", "a"), ("between", "a a a b"), ("none", "x")], CORPUS_SCHEMA
    )
    result = clusters.cluster_profiles(corpus_df, ["a", "b"])
    assert_rows_equal(result.assignments, [("pure", 1, 2), ("between", 1, 2)])
    expected_shares = [0.875, 0.125, 0.0, 1.0, 0.5, 0.5]
    assert_rows_equal(
        result.centres, zip([1, 1, 2, 2, 3, 3], "ababab", expected_shares)
    )


def test_classifier_beats_majority_baseline_on_held_out_pages(
    spark, data_dir, tmp_path
):
    tables_dir = str(data_dir / "sf0.1")
    labels_df = get_document_labels(read_table(spark, tables_dir, "page_labels"))
    lines_df = read_table(spark, tables_dir, "page_lines")
    result = classifier.topic_classifier(lines_df, labels_df, f"{tmp_path}/out")

    label_by_doc = dict(labels_df.collect())
    rows = result.predictions.collect()
    ((majority_label, _),) = Counter(
        label_by_doc[r.doc] for r in rows if r.doc_role == "train"
    ).most_common(1)
    held_out = [row for row in rows if row.doc_role == "test"]
    accuracy = np.mean([label_by_doc[row.doc] == row.predicted for row in held_out])
    baseline = np.mean([label_by_doc[row.doc] == majority_label for row in held_out])
    assert accuracy >= baseline + 0.25
    (reported_metrics,) = read_parquet(tmp_path / "out/accuracy")
    assert reported_metrics == pytest.approx((len(held_out), accuracy, baseline))


def test_predictions_ignore_held_out_labels_case_and_row_order(
    spark, planted, tmp_path
):
    corpus_df = create_df(spark, planted, CORPUS_SCHEMA)
    true_labels = {doc: doc[:4] for doc, _ in planted if doc[:4] in SUBJECTS}
    corrupted_labels = {
        doc: "wrong" if len(doc) % 5 == 0 else label
        for doc, label in true_labels.items()
    }
    true_labels_df, corrupted_labels_df = (
        create_df(spark, labels.items(), LABELS_SCHEMA)
        for labels in (true_labels, corrupted_labels)
    )
    original_result = classifier.topic_classifier(
        corpus_df, true_labels_df, f"{tmp_path}/a"
    )
    mixed_case_df = corpus_df.withColumn(
        "text", translate("text", "aeost", "AEOST")
    ).repartition(5)
    perturbed_result = classifier.topic_classifier(
        mixed_case_df, corrupted_labels_df, f"{tmp_path}/b"
    )

    expected = [
        (doc, "train" if len(doc) % 5 else "test", label)
        for doc, label in true_labels.items()
    ]
    expected += [(doc, "unlabelled", "farm") for doc in ("null", "blank", "digits")]
    assert_rows_equal(original_result.predictions, expected)
    assert_rows_equal(perturbed_result.predictions, expected)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    corpus_df = create_df(spark, [("12345", "goal"), ("other", "goal")], CORPUS_SCHEMA)
    labels_df = create_df(spark, [("12345", "x")], LABELS_SCHEMA)
    result = classifier.topic_classifier(corpus_df, labels_df, f"{tmp_path}/out")
    assert_rows_equal(
        result.predictions, [("12345", "test", None), ("other", "unlabelled", None)]
    )


def generate_words(n: int) -> list[str]:
    return list(map("".join, product("bdfgklmnprstvz", "aeiou", repeat=2)))[:n]


def test_classifier_supports_many_labels_and_large_vocabulary(spark):
    words = generate_words(1400)
    rows = [
        (f"{word}{i}", word, word if word_idx < 1100 else "rest")
        for word_idx, word in enumerate(words)
        for i in range(9)
    ]
    pages_df = create_df(spark, rows, "doc string, text string, label string")
    model_df = materialize(
        classifier.train(pages_df.drop("label"), pages_df.drop("text")), "model"
    )
    assert model_df.filter("label = 'rest'").count() == 300 + 1
    labelled_df = pages_df.filter("label <> 'rest'")
    predictions_df = classifier.predict(
        labelled_df.drop("label"), labelled_df, model_df.filter("label <> 'rest'")
    )
    assert predictions_df.filter("predicted = label").count() == 9900


def test_discovers_rare_topic_among_many_more_frequent_words(spark):
    rng = random.Random(5)
    words = generate_words(4000)
    rows = [
        (f"{topic_id}-{i}", " ".join(rng.sample(words[topic_id::2], 500)))
        for topic_id in (0, 1)
        for i in range(90)
    ]
    rows += [(f"rare{i}", " ".join(rng.sample(SUBJECTS["farm"], 4))) for i in range(14)]
    topic_rows = topics.discover_topics(
        create_df(spark, rows, CORPUS_SCHEMA), 3, 6, max_doc_share=0.5
    ).collect()
    assert [row.n_docs for row in sorted(topic_rows)] == [90, 90, 14]
    assert sorted(max(topic_rows).top_words.split(",")) == sorted(SUBJECTS["farm"])


def test_discovers_synthetic_topics(spark, planted):
    topics_df = topics.discover_topics(
        create_df(spark, planted, CORPUS_SCHEMA), 3, n_words=6, max_doc_share=0.6
    )
    assert [
        (topic_no, sorted(words.split(",")), n)
        for topic_no, words, n in sorted(topics_df.collect())
    ] == [
        (topics.NO_TOPIC, [""], 3),
        (1, sorted(SUBJECTS["farm"]), 60),
        (2, sorted(SUBJECTS["game"]), 40),
        (3, sorted(SUBJECTS["vote"]), 30),
    ]


def test_neighbours_match_whole_keyword_and_share_its_topic(spark, planted):
    rows = [(doc, text and text.replace("ballot", "goal++")) for doc, text in planted]
    lexicon_df = create_df(
        spark,
        [(1, "WHEAT", None), (2, "goal++", None), (3, "goal.x", None)],
        LEXICON_SCHEMA,
    )
    neighbours_df = neighbours.keyword_neighbours(
        create_df(spark, rows, CORPUS_SCHEMA), lexicon_df, limit=5
    )
    expected = [("wheat", w) for w in SUBJECTS["farm"][1:]]
    expected += [("goal++", w) for w in SUBJECTS["vote"][1:]]
    assert_rows_equal(neighbours_df.select("keyword", "word"), expected)


def test_neighbours_match_on_rare_contexts_for_thousands_of_keywords(spark):
    keyword_ids = range(2200)
    rows = [
        ("d", f"a{i} b{i} {prefix}{i} c{i} d{i}")
        for i in keyword_ids
        for prefix in "kt"
    ] * 5
    lexicon_df = create_df(
        spark, [(i, f"k{i}", None) for i in keyword_ids], LEXICON_SCHEMA
    )
    neighbours_df = neighbours.keyword_neighbours(
        create_df(spark, rows, CORPUS_SCHEMA), lexicon_df, limit=1
    )
    assert_rows_equal(neighbours_df, [(f"k{i}", 1, f"t{i}", 1.0) for i in keyword_ids])


@pytest.fixture(scope="module")
def theme(spark, data_dir):
    """Map each keyword to its ground-truth theme, which neither unsupervised model uses as input."""
    keywords_df = get_distinct_keywords(
        read_table(spark, str(data_dir / "sf0.01"), "lexicon")
    )
    return dict(keywords_df.select("keyword", "theme").collect())


def test_neighbours_match_ground_truth_themes(spark, data_dir, theme):
    rows = topic_queries.keyword_neighbours(spark, str(data_dir / "sf0.01")).collect()
    theme_matches = [
        theme[row.keyword] == theme[row.word] for row in rows if row.word in theme
    ]
    assert len(theme_matches) > 200 and np.mean(theme_matches) > 0.6


def test_discovered_topics_match_ground_truth_themes(spark, data_dir, theme):
    rows = topic_queries.discover_topics(spark, str(data_dir / "sf0.1")).collect()
    docs_df = (
        read_table(spark, str(data_dir / "sf0.1"), "page_lines")
        .select("doc")
        .distinct()
    )
    assert sum(row.n_docs for row in rows) == docs_df.count()
    rows = [row for row in rows if row.topic_no != topics.NO_TOPIC]
    theme_counts = [
        Counter(theme[w] for w in row.top_words.split(",") if w in theme)
        for row in rows
    ]
    assert len({counts.most_common(1)[0][0] for counts in theme_counts}) >= 11
    assert sum(max(counts.values()) for counts in theme_counts) >= 0.9 * sum(
        counts.total() for counts in theme_counts
    )

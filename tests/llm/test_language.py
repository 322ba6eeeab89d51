import numpy as np
import pyarrow as pa
import pytest

from keytally.llm import language
from keytally.llm.language import TextProfiler, fit_language_model, identify_languages
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_prose

EXAMPLES_SCHEMA = "text string, lang string"

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": "tar mel kin sou",
    "bb": "rat lem nik uos",
    "cc": "ché eau oi ment",
    "dd": "ст ов ни ка",
    "ee": "山 川 水 火 木",
}


def generate_examples(seeds: range, n_words: int) -> list[tuple[str, str]]:
    return [
        (generate_prose(seed, n_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [("unlabelled", None), (None, "aa"), ("12 34", "digits"), ("", "aa")]
    return fit_language_model(
        create_documents_df(
            spark, generate_examples(range(10), 50) + invalid_rows, EXAMPLES_SCHEMA
        )
    )


def test_profile_is_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language, "_TRIGRAMS_AT_ONCE", 2)
    profiler = TextProfiler(dimensions=100, seed=3)

    def encode_trigram(trigram: str) -> np.ndarray:
        first, middle, last = (
            profiler.letter_vector(ord(letter)) for letter in trigram
        )
        return np.roll(first, 2) * np.roll(middle, 1) * last

    profiles = profiler.bundle(pa.array(["Abç, a A a", "!", "ba"]), np.arange(3))
    assert (
        profiles[0]
        == encode_trigram(" ab")
        + encode_trigram("abç")
        + encode_trigram("bç ")
        + 2 * encode_trigram(" a ")
    ).all()
    assert not profiles[1].any()
    assert (profiles[2] == encode_trigram(" ba") + encode_trigram("ba ")).all()


def test_prototype_is_sum_of_language_profiles(model):
    texts, labels = zip(*generate_examples(range(10), 50))
    languages, prototypes = zip(*sorted(model.prototypes.collect()))
    assert languages == tuple(SYLLABLES)
    label_indices = np.array([languages.index(lang) for lang in labels])
    assert (
        np.array(prototypes)
        == TextProfiler(2048, 0).bundle(pa.array(texts), label_indices)
    ).all()


def test_predicts_language_of_held_out_texts(spark, model):
    held_out = generate_examples(range(100, 140), 8)
    rows = [(doc_id, text.upper(), None) for doc_id, (text, _) in enumerate(held_out)]
    predictions = (
        identify_languages(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [lang for _, lang in held_out]


@pytest.mark.parametrize("at_once", [2, 5])
def test_predictions_are_independent_of_language_block_size(
    spark, model, monkeypatch, at_once
):
    rows = [
        (doc_id, text, None)
        for doc_id, (text, _) in enumerate(generate_examples(range(100, 105), 8))
    ]
    documents_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    expected = identify_languages(documents_df, model).collect()
    monkeypatch.setattr(language, "LANGUAGES_AT_ONCE", at_once)
    training_rows = generate_examples(range(10), 50)
    tied_rows = [(text, "zz") for text, lang in training_rows if lang == "aa"]
    multi_block_model = fit_language_model(
        create_documents_df(spark, training_rows + tied_rows, EXAMPLES_SCHEMA).coalesce(
            1
        )
    )
    assert_rows_equal(identify_languages(documents_df, multi_block_model), expected)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 😀", None), (2, "x", None)]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0) for doc_id in (9001, 9002, 9003, None, 1)}


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    documents_df = create_documents_df(spark, [(1, "same", None)])
    for rows, expected_lang in (([("same", "b"), ("same", "a")], "a"), ([], "und")):
        model = fit_language_model(create_documents_df(spark, rows, EXAMPLES_SCHEMA))
        assert (
            identify_languages(documents_df, model).collect()[0].lang_pred
            == expected_lang
        )

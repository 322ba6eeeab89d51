"""Naive Bayes topic classifier trained on editor-assigned labels, using discriminative words.

The model is a table of `(label, word, weight)` rows; a row with a null word holds the label's prior.
A word only has rows for the labels it is positively associated with, so the model stays sparse for
any number of words and labels.

Weights are logarithms stored as scaled integers, so their sums, and therefore the predictions,
are deterministic regardless of aggregation order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    length,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    when,
)

from keytally.functions.names import digest
from keytally.functions.text import fold_case, extract_words
from keytally.operators.joins import lookup, with_group_totals
from keytally.operators.labels import count_documents_by_label, count_words_by_label
from keytally.sources import storage
from keytally.sources.scratch import materialize
from keytally.sources.tables import write_table

# Standard deviations subtracted from a word's observed count before computing its lift for a label.
CAUTION = 2
WEIGHT_SCALE_FACTOR = 1_000_000

# A labelled document is held out for testing if its name length is divisible by this value.
HOLDOUT_MODULUS = 5


class ClassificationResult(NamedTuple):
    """`(doc, doc_role, predicted)` rows, and a single row of model and baseline accuracy."""

    predictions: DataFrame
    accuracy: DataFrame


def assign_splits(corpus_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return `(doc, label, doc_role)` per document, with role 'train', 'test' or 'unlabelled'."""
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(length("doc") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        corpus_df.select("doc")
        .distinct()
        .join(labels_df, "doc", "left")
        .withColumn("doc_role", split)
    )


def _scaled_log_weight(ratio: Column) -> Column:
    return F.round(log(ratio) * WEIGHT_SCALE_FACTOR).cast("long").alias("weight")


def train(corpus_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit a model on all words of the documents in `labels_df`, counting each once per document."""
    counts_df = materialize(count_words_by_label(corpus_df, labels_df), "label-words")
    share = F.sum("n_docs") / lit(counts_df.agg(F.sum("n_docs")).first()[0])
    shares_df = materialize(
        counts_df.groupBy("label").agg(share.alias("share")), "label-shares"
    )
    word_stats_df = with_group_totals(
        counts_df, ["word"], "label", {"n_word": F.sum("n_docs")}
    )
    expected = col("n_word") * col("share") + 1
    lift = (col("n_docs") + 1 - CAUTION * sqrt(expected)) / expected
    features_df = lookup(word_stats_df, shares_df, ["label"], spread="word").filter(
        lift > 1
    )
    priors_df = count_documents_by_label(labels_df).select(
        "label", lit(None), _scaled_log_weight(col("n_label"))
    )
    return features_df.select("label", "word", _scaled_log_weight(lift)).union(
        priors_df
    )


def predict(corpus_df: DataFrame, docs_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a `predicted` label to `docs_df`, using the majority class when no word is in the model.

    Words can only increase a score, so the only candidates are the majority class and labels with
    at least one matching word.
    """
    priors_df = model_df.filter(col("word").isNull()).select(
        "label", col("weight").alias("prior")
    )
    doc_words_df = corpus_df.select(
        digest("doc").alias("digest"),
        explode(extract_words(fold_case("text"))).alias("word"),
    )
    evidence_df = (
        lookup(doc_words_df.distinct(), model_df, ["word"], spread="digest")
        .groupBy("digest", "label")
        .agg(F.sum("weight").alias("evidence"))
    )

    def argmax_label(score: Column) -> Column:
        return F.min(struct((-score).alias("rank"), "label")).alias("best")

    scored_df = lookup(evidence_df, priors_df, ["label"], spread="digest")
    top_labels_df = scored_df.groupBy("digest").agg(
        argmax_label(col("prior") + col("evidence"))
    )
    predicted = least("best", priors_df.agg(argmax_label(col("prior"))).scalar())[
        "label"
    ]
    joined_df = docs_df.withColumn("digest", digest("doc")).join(
        top_labels_df, "digest", "left"
    )
    return joined_df.select(*docs_df.columns, predicted.alias("predicted"))


def evaluate_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return `n_test`, `accuracy` and the `baseline_accuracy` of the majority training label."""
    split, label = col("doc_role"), col("label")
    label_counts_df = count_documents_by_label(predictions_df.filter(split == "train"))
    majority_label = label_counts_df.agg(
        min_by("label", struct(-col("n_label"), "label"))
    ).scalar()
    test_df = predictions_df.filter(split == "test").withColumn(
        "baseline", majority_label
    )
    return test_df.agg(
        count("*").alias("n_test"),
        avg((label == col("predicted")).cast("double")).alias("accuracy"),
        avg((label == col("baseline")).cast("double")).alias("baseline_accuracy"),
    )


def topic_classifier(
    corpus_df: DataFrame, labels_df: DataFrame, output_dir: str
) -> ClassificationResult:
    """Train a classifier and write the `model`, `predictions` and `accuracy` tables to a new folder."""
    storage.assert_path_absent(corpus_df.sparkSession, output_dir)
    splits_df = materialize(assign_splits(corpus_df, labels_df), "roles")
    train_df = splits_df.filter(col("doc_role") == "train").select("doc", "label")
    model_df = write_table(train(corpus_df, train_df), f"{output_dir}/model")
    predictions_df = write_table(
        predict(corpus_df, splits_df, model_df), f"{output_dir}/predictions"
    )
    metrics_df = write_table(
        evaluate_accuracy(predictions_df), f"{output_dir}/accuracy"
    )
    storage.mark_success(corpus_df.sparkSession, output_dir)
    return ClassificationResult(
        predictions_df.select("doc", "doc_role", "predicted"), metrics_df
    )

"""Operators for comparing the corpus with the topic labels that editors assigned to some documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode

from keytally.functions.names import digest
from keytally.functions.profiles import get_top_keyword
from keytally.functions.text import fold_case, extract_words
from keytally.operators.counting import count_profiles
from keytally.operators.joins import fits_broadcast, lookup
from keytally.operators.ordering import top_per_group
from keytally.sources.scratch import materialize


def get_document_labels(topics: DataFrame) -> DataFrame:
    """Return one `(doc, label)` row per document with a `topic`, using the first topic in byte order."""
    return (
        topics.filter(col("topic").isNotNull())
        .groupBy("doc")
        .agg(F.min("topic").alias("label"))
    )


def winner_label_agreement(
    corpus: DataFrame, labels: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return the confusion matrix of `label` and `winner`, with each cell's row and column share."""
    labels = materialize(labels, "labels")
    if fits_broadcast(labels):
        corpus = corpus.join(broadcast(labels), "doc", "left_semi")
    confusion_matrix = (
        count_profiles(corpus, keywords, keep_misses=True)
        .join(labels, "doc")
        .groupBy("label", get_top_keyword(col("profile")).alias("winner"))
        .agg(count("*").alias("n_docs"))
    )
    shares = {
        f"share_of_{column}": col("n_docs")
        / F.sum("n_docs").over(Window.partitionBy(column))
        for column in ("label", "winner")
    }
    return confusion_matrix.withColumns(shares)


def count_words_by_label(corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(label, word, n_docs)`, the document frequency of each lowercased word per label."""
    # Grouping by a digest forces a new shuffle. Grouping by `doc` would leave all words of a very
    # large document in the single task that joined it.
    labels_with_digest = labels.withColumn("digest", digest("doc"))
    return (
        lookup(corpus, labels_with_digest, ["doc"], spread="text")
        .select(
            "digest", "label", explode(extract_words(fold_case("text"))).alias("word")
        )
        .distinct()
        .groupBy("label", "word")
        .agg(count("*").alias("n_docs"))
    )


def count_documents_by_label(labels: DataFrame) -> DataFrame:
    """Return `(label, n_label)`, the number of documents with each label."""
    return labels.groupBy("label").agg(count("*").alias("n_label"))


def rank_words_by_chi_square(
    word_counts: DataFrame, label_counts: DataFrame, limit: int
) -> DataFrame:
    """Return the most over-represented words for each label, ranked by chi-square `score`."""
    label_counts = label_counts.withColumn(
        "n_all", label_counts.agg(F.sum("n_label")).scalar()
    )
    word_stats = word_counts.withColumn(
        "n_word", F.sum("n_docs").over(Window.partitionBy("word"))
    )
    word_stats = word_stats.filter(col("n_docs") >= 2).join(label_counts, "label")

    # Use decimals: products of document counts can overflow 64 bits, and their difference must be exact.
    count_cols = ("n_docs", "n_word", "n_label", "n_all")
    n_docs, n_word, n_label, n_all = (
        col(name).cast("decimal(18, 0)") for name in count_cols
    )
    deviation = (n_docs * n_all - n_word * n_label).cast("double")
    n_word, n_label, n_all = (col(name).cast("double") for name in count_cols[1:])
    marginal_product = n_word * (n_all - n_word) * n_label * (n_all - n_label)
    scored = word_stats.filter(deviation > 0).withColumn(
        "score", n_all * deviation * deviation / marginal_product
    )
    top_words = top_per_group(
        scored, ["label"], [F.round("score", 6).desc(), "word"], limit
    )
    return top_words.select("label", "place", "word", "n_docs", "score")


def keyword_suggestions(
    corpus: DataFrame, labels: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the words most strongly associated with each label as candidates for new keywords."""
    doc_labels = materialize(
        labels.join(corpus.select("doc").distinct(), "doc"), "labels"
    )
    return rank_words_by_chi_square(
        count_words_by_label(corpus, doc_labels),
        count_documents_by_label(doc_labels),
        limit,
    )

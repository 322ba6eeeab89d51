"""Corpus tokenization, token filtering and vocabulary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    split,
    when,
    xxhash64,
)

from keytally.functions import text as T
from keytally.functions.names import digest
from keytally.functions.scalars import prevent_inlining, total
from keytally.keywords import validate_keywords

# Stored corpus bytes per counting task. The resulting token counts take about 50 times as much space.
PART_BYTES = 1_500_000

# Each merge task aggregates as many rows as this many partitions produce.
PARTS_PER_MERGE = 8

# Documents with more lines than this are split into chunks of about this size, longest first.
LONG_DOCUMENT_LINES = 10_000
MAX_LONG_DOCUMENTS = 1_000


def tokenize(corpus: DataFrame, keep_cols: Sequence[str] = ("doc",)) -> DataFrame:
    """Return one `(doc, token)` row per token occurrence, preserving case."""
    tokens = corpus.select(
        *keep_cols, explode(split(T.normalize_separators("text"), " ")).alias("token")
    )
    return tokens.filter(col("token") != "")


def fold_case(tokens: DataFrame) -> DataFrame:
    """Lowercase the `token` column."""
    return tokens.withColumn("token", T.fold_case("token"))


def filter_tokens(tokens: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep the lowercase tokens that contain at least one keyword."""
    return tokens.filter(T.contains_any(col("token"), validate_keywords(keywords)))


def filter_lines(corpus: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep the rows whose text contains a keyword, and add the lowercase text as `folded`.

    Searching text is far cheaper than splitting it, so apply this filter before tokenizing.
    """
    lowercased = corpus.withColumn("folded", prevent_inlining(T.fold_case("text")))
    return lowercased.filter(T.contains_any(col("folded"), validate_keywords(keywords)))


def extract_keyword_tokens(corpus: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return one lowercase `(doc, token)` row per token occurrence that contains a keyword."""
    lines = filter_lines(corpus, keywords).select("doc", col("folded").alias("text"))
    return filter_tokens(tokenize(lines), keywords)


def _find_long_documents(corpus: DataFrame) -> dict[bytes, int]:
    """Map the digest of each document too long for one task to its chunk count. No text is read."""
    line_counts = corpus.filter(col("doc").isNotNull()).groupBy("doc").count()
    long_docs = line_counts.filter(col("count") > LONG_DOCUMENT_LINES).orderBy(
        desc("count")
    )
    n_chunks = ceil(col("count") / LONG_DOCUMENT_LINES)
    rows = long_docs.limit(MAX_LONG_DOCUMENTS).select(digest("doc"), n_chunks).collect()
    return {bytes(doc_digest): n for doc_digest, n in rows}


def _partition_lines(
    corpus: DataFrame, long_docs: dict[bytes, int], n_partitions: int
) -> DataFrame:
    """Repartition the lines by a new `part` column, replacing `doc` with its digest.

    Unsplit documents are hashed into `n_partitions` partitions. Long documents are salted across
    additional, dedicated partitions.
    """
    doc = col("doc")
    # Salt by row position rather than text, so that duplicate lines are distributed too.
    salt = xxhash64(monotonically_increasing_id())
    partition_id = pmod(when(doc.isNull(), salt).otherwise(F.hash(doc)), n_partitions)
    n_extra = min(sum(long_docs.values()), n_partitions)
    if long_docs:
        chunk_counts = create_map(
            *(lit(item) for pair in long_docs.items() for item in pair)
        )
        salted_key = F.hash(doc) + pmod(salt, chunk_counts[doc])
        partition_id = when(
            doc.isin(*long_docs), n_partitions + pmod(salted_key, n_extra)
        ).otherwise(partition_id)
    lines = corpus.withColumn("doc", digest("doc")).withColumn(
        "part", partition_id.cast("int")
    )
    return lines.repartitionById(n_partitions + n_extra, "part")


def _count_tokens_by_partition(corpus: DataFrame, n_partitions: int) -> DataFrame:
    """Partition the lines by document, and count each token's documents and spellings per partition.

    A document contained in a single partition only increments `n_whole`. Long documents and spellings
    can span partitions, so they keep their `value` for later deduplication. A token that is already
    lowercase needs no spelling row.
    """
    long_docs = _find_long_documents(corpus)
    raw_tokens = tokenize(
        _partition_lines(corpus, long_docs, n_partitions), ["part", "doc"]
    )
    is_lowercase = col("spelling") == col("token")
    facets = array("doc", when(~is_lowercase, col("spelling").cast("binary")))
    is_unsplit_doc = (col("facet") == 0) & ~col("value").isin(*long_docs)
    # Including `part` in the grouping keys lets both aggregations run without another shuffle.
    return (
        fold_case(raw_tokens.withColumn("spelling", col("token")))
        .select("part", "doc", "token", posexplode(facets).alias("facet", "value"))
        .filter(col("value").isNotNull())
        .groupBy("part", "token", "facet", "value")
        .agg(count("doc").alias("n"))
        .groupBy(
            "part", "token", "facet", when(~is_unsplit_doc, col("value")).alias("value")
        )
        .agg(F.sum("n").alias("n"), count_if(is_unsplit_doc).alias("n_whole"))
    )


def vocabulary(corpus: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Count occurrences `n`, documents `n_docs` and case variants `n_spellings` per lowercase token.

    Each task holds the token-document pairs of one partition, so use one partition per `PART_BYTES`.
    The default is the session's number of shuffle partitions. This call eagerly scans the document
    names. A retried task must read its lines in the same order, as it does from files, so
    `materialize` a corpus that comes out of a shuffle.
    """
    shuffle_partitions = int(
        corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = n_partitions or shuffle_partitions
    is_doc = col("facet") == 0
    n_in_docs = when(is_doc, col("n"))
    n_in_spellings = when(~is_doc, col("n"))
    # Occurrences that no other spelling accounts for are lowercase.
    has_lowercase_spelling = total(n_in_docs) > total(n_in_spellings)
    return (
        _count_tokens_by_partition(corpus, n_partitions)
        .repartition(max(shuffle_partitions, n_partitions // PARTS_PER_MERGE), "token")
        .groupBy("token", "facet", "value")
        .agg(F.sum("n").alias("n"), F.sum("n_whole").alias("n_whole"))
        .groupBy("token")
        .agg(
            F.sum(n_in_docs).alias("n"),
            (F.sum("n_whole") + count(when(is_doc, col("value")))).alias("n_docs"),
            (count_if(~is_doc) + has_lowercase_spelling.cast("long")).alias(
                "n_spellings"
            ),
        )
    )

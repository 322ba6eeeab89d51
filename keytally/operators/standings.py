"""Rankings and comparisons of documents and keywords, based on their hit counts."""

from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
)

from keytally.functions.names import (
    get_parent_folder,
    get_ancestor_folders,
    is_hidden_file,
)
from keytally.functions.profiles import ranking, signature, total_hits, get_top_entry
from keytally.functions.text import tokens
from keytally.keywords import validate_keywords
from keytally.operators.counting import (
    aggregate_hits,
    sum_hits,
    unpivot_hits,
    with_hits,
)
from keytally.operators.joins import lookup, salted_join
from keytally.operators.ordering import top_per_group, with_running_total
from keytally.operators.ranking import explode_profiles
from keytally.sources.scratch import materialize


def keyword_matrix(
    corpus: DataFrame, listing: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Build a dense matrix: a row per loaded or listed document, a column per keyword, and `n_hits`."""
    keywords = validate_keywords(keywords)
    listed_docs = listing.select("doc", lit("").alias("text"))
    totals = aggregate_hits(
        corpus.select("doc", "text").union(listed_docs), keywords, keep_misses=True
    )
    hit_cols = [col("hits")[i] for i in range(len(keywords))]
    keyword_cols = (
        hit_col.alias(keyword) for hit_col, keyword in zip(hit_cols, keywords)
    )
    return totals.filter(~is_hidden_file("doc")).select(
        "doc", *keyword_cols, reduce(add, hit_cols).alias("n_hits")
    )


def top_documents(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the documents with the most hits per keyword, and their `share` of its total hits.

    Reads `counts` twice, so pass a materialized table.
    """
    top_docs = top_per_group(counts, ["keyword"], [desc("n"), "doc"], limit)
    totals = counts.groupBy("keyword").agg(F.sum("n").alias("n_hits"))
    return top_docs.join(totals, "keyword").select(
        "keyword", "place", "doc", "n", (col("n") / col("n_hits")).alias("share")
    )


def distinctive_keywords(
    counts: DataFrame, n_documents: int, limit: int = 3
) -> DataFrame:
    """Return each document's top keywords by TF-IDF `score`, for a corpus of `n_documents`.

    Reads `counts` twice, so pass a materialized table.
    """
    idf = log(lit(n_documents) / count("*")).alias("rarity")
    idf_by_keyword = materialize(counts.groupBy("keyword").agg(idf), "rarities")
    scored = lookup(counts, idf_by_keyword, ["keyword"], spread="doc")
    scored = scored.withColumn("score", col("n") * col("rarity"))
    # Round so that mathematically equal scores tie despite floating-point error.
    top_keywords = top_per_group(
        scored, ["doc"], [F.round("score", 8).desc(), "keyword"], limit
    )
    return top_keywords.select("doc", "place", "keyword", "n", "score")


def keyword_density(corpus: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Compute hits `per_thousand` tokens for each document and keyword.

    `standing` is the cumulative distribution: the fraction of the keyword's rows at or below that
    density.
    """
    with_token_counts = corpus.select(
        "doc", "text", array_size(tokens("text")).alias("n_tokens")
    )
    totals = (
        with_hits(with_token_counts, keywords, keep_misses=True)
        .groupBy("doc")
        .agg(sum_hits(keywords), F.sum("n_tokens").alias("n_tokens"))
    )
    density = col("n") * 1000 / col("n_tokens")
    densities = materialize(
        unpivot_hits(totals, keywords).withColumn("per_thousand", density), "density"
    )

    histogram = densities.groupBy("keyword", "per_thousand").count()
    histogram = with_running_total(histogram, "keyword", "per_thousand", col("count"))
    cume_dist = (col("running_total") / col("group_total")).alias("standing")
    return salted_join(
        densities, histogram, ["keyword", "per_thousand"], spread="doc"
    ).select("doc", "keyword", "n", "n_tokens", "per_thousand", cume_dist)


def winner_margins(profiles: DataFrame) -> DataFrame:
    """Return each document's top two keywords, their `margin`, and the top keyword's `share` of hits."""
    profile = col("profile")
    first = get("ranked", 0)
    second = get("ranked", 1)
    return profiles.withColumn("ranked", ranking(profile)).select(
        "doc",
        first["keyword"].alias("winner"),
        first["n"].alias("n"),
        second["keyword"].alias("runner_up"),
        (first["n"] - coalesce(second["n"], lit(0))).alias("margin"),
        (first["n"] / total_hits(profile)).alias("share"),
    )


def ranking_peers(profiles: DataFrame) -> DataFrame:
    """Rank each document by total hits among the documents with the same signature, as `place`."""
    profile = col("profile")
    sort_key = struct((-total_hits(profile)).alias("rank"), "doc").alias("strength")
    doc_signatures = profiles.select(signature(profile).alias("signature"), sort_key)
    return with_running_total(doc_signatures, "signature", "strength", lit(1)).select(
        "strength.doc",
        "signature",
        (-col("strength.rank")).alias("n_hits"),
        col("running_total").alias("place"),
        (col("group_total") - 1).alias("n_peers"),
        col("group_first.doc").alias("lead_doc"),
    )


def consensus_ranking(corpus: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Rank a short keyword list across the whole corpus, weighting every document equally.

    `points` is the Borda count: in each document, a keyword scores one point per keyword with fewer
    hits. `n_beaten` is the number of keywords that it beats in a pairwise comparison.
    """
    keywords = validate_keywords(keywords)
    indices = range(len(keywords))
    hits = col("hits")
    pairwise_wins = (
        count_if(hits[a] > hits[b]).alias(f"{a}_over_{b}")
        for a, b in permutations(indices, 2)
    )

    def score_keyword(a: int) -> Column:
        win_loss_counts = [
            (col(f"{a}_over_{b}"), col(f"{b}_over_{a}")) for b in indices if b != a
        ]
        zero = lit(0).cast("long")
        points = sum((wins for wins, _ in win_loss_counts), zero)
        n_beaten = sum(
            ((wins > losses).cast("long") for wins, losses in win_loss_counts), zero
        )
        keyword = lit(keywords[a]).alias("keyword")
        return struct((-points).alias("rank"), keyword, n_beaten.alias("n_beaten"))

    return (
        aggregate_hits(corpus, keywords)
        .agg(count("*"), *pairwise_wins)
        .select(
            posexplode(sort_array(array(*map(score_keyword, indices)))).alias(
                "at", "record"
            )
        )
        .select(
            "record.keyword",
            (-col("record.rank")).alias("points"),
            (col("at").cast("long") + 1).alias("place"),
            "record.n_beaten",
        )
    )


def folder_rollup(profiles: DataFrame) -> DataFrame:
    """Aggregate `n_hits`, `n_docs` and `n_wins` per keyword at every level of the folder tree.

    Documents are pre-aggregated by parent folder, so only folder totals are exploded to ancestors.
    """
    top_keyword = get_top_entry(col("profile"))["keyword"].alias("winner")
    folder_totals = (
        explode_profiles(
            profiles.select(
                get_parent_folder("doc").alias("folder"), top_keyword, "profile"
            )
        )
        .groupBy("folder", "keyword")
        .agg(
            F.sum("n").alias("n_hits"),
            count("*").alias("n_docs"),
            count_if(col("keyword") == col("winner")).alias("n_wins"),
        )
    )
    return (
        folder_totals.withColumn("folder", explode(get_ancestor_folders("folder")))
        .groupBy("folder", "keyword")
        .agg(*(F.sum(name).alias(name) for name in ("n_hits", "n_docs", "n_wins")))
    )

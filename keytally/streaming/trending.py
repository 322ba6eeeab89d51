"""Top lexicon keywords by distinct page count over a sliding window of days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    desc,
    explode,
    flatten,
    lit,
    sequence,
    transform,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from keytally.functions.names import substring_after_last, substring_before_last
from keytally.functions.scalars import to_utc_date
from keytally.operators.automaton import find_term_hits
from keytally.operators.lexicon import (
    collect_terms_if_small,
    lexicon_to_terms,
    count_terms,
)
from keytally.operators.ordering import top_per_group
from keytally.streaming.base import StreamJob, read_parquet_stream
from keytally.streaming.state import united, track_value_changes

_KEYWORD_DAYS_SCHEMA = "doc string, value array<string>"


def _encode_keyword_day(keyword: Column | str, day: Column | str) -> Column:
    """Encode a keyword and an epoch day as `keyword@day`, which is cheap to store in sets."""
    return concat_ws("@", keyword, day)


def _decode_keyword_day(keyword_day: Column) -> tuple[Column, Column]:
    return substring_before_last(keyword_day, "@"), substring_after_last(
        keyword_day, "@"
    ).cast("int")


class TrendingKeywords(StreamJob):
    """Maintains the top `limit` keywords by distinct page count for each sliding window of `days` days.

    Windows are keyed by `window_start`, and late uploads are never dropped. The state has one row per
    page, holding the days on which it matched each keyword. A micro-batch rewrites only the windows
    that it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: DataFrame,
        days: int = 7,
        limit: int = 5,
    ):
        super().__init__(spark, output)
        self.terms = lexicon_to_terms(lexicon)
        self.days = days
        self.limit = limit
        schema = "window_start date, keyword string, n_docs bigint"
        self._gains = self._table("gains", schema)
        self._totals = self._table("totals", schema, "window_start", "keyword")
        self.top = self._table("top", f"{schema}, place bigint", "window_start")

    def result(self) -> DataFrame:
        return self.top.read().select("window_start", "place", "keyword", "n_docs")

    def _settings(self) -> dict:
        (digest,) = self.terms.agg(bit_xor(xxhash64("priority", "keyword"))).first()
        return {"lexicon": digest, "days": self.days, "limit": self.limit}

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        day = unix_date(to_utc_date("modified_at")).alias("day")
        pages_df = stream.select("doc", day, col("body").alias("text"))
        if (terms := collect_terms_if_small(self.terms)) is None:
            return pages_df.writeStream.foreachBatch(self._match_by_joins)
        matched_df = pages_df.withColumn(
            "keywords", array_distinct(find_term_hits("text", terms)["keyword"])
        )
        keyword_days_df = matched_df.withColumn(
            "value",
            transform("keywords", lambda keyword: _encode_keyword_day(keyword, "day")),
        )
        return self._counter(keyword_days_df)

    def _match_by_joins(self, pages_df: DataFrame, _batch_id: int) -> None:
        """Join against a lexicon too large to broadcast, and feed the matches to a second query.

        Batch replays are idempotent: a match that is written twice is counted once.
        """
        staging_path = f"{self.output}/sightings"
        hits_df = count_terms(pages_df, self.terms, by=["doc", "day"])
        keyword_days_df = hits_df.select(
            "doc", array(_encode_keyword_day("keyword", "day")).alias("value")
        )
        keyword_days_df.write.mode("append").parquet(staging_path)
        writer = self._counter(
            read_parquet_stream(
                self.spark, staging_path, _KEYWORD_DAYS_SCHEMA, files_per_batch=None
            )
        )
        writer = writer.option(
            "checkpointLocation", f"{self.output}/sightings-checkpoint"
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def _counter(self, keyword_days_df: DataFrame) -> DataStreamWriter:
        def expand_to_windows(keyword_day: Column) -> Column:
            keyword, day = _decode_keyword_day(keyword_day)
            return transform(
                sequence(day - self.days + 1, day),
                lambda start_day: _encode_keyword_day(keyword, start_day),
            )

        def assign_windows(keyword_days: Column) -> Column:
            return flatten(transform(keyword_days, expand_to_windows))

        old_keyword_days = coalesce("old", array())
        new_windows = array_except(
            assign_windows(array_except("new", old_keyword_days)),
            assign_windows(old_keyword_days),
        )
        keyword, start_day = _decode_keyword_day(col("window"))
        increments_df = (
            track_value_changes(keyword_days_df, united)
            .select(explode(new_windows).alias("window"))
            .select(date_from_unix_date(start_day), keyword, lit(1).cast("long"))
        )
        return self._land(
            increments_df.toDF(*self._gains.schema.names), self._gains, "update"
        )

    def _publish(self, batch_id: int) -> None:
        key_cols = self._totals.key
        increments_df = self._gains.read(batch_id)
        previous_totals_df = self._totals.lookup(
            increments_df.select(*key_cols).distinct(), batch_id - 1
        )
        totals_df = (
            increments_df.union(previous_totals_df)
            .groupBy(*key_cols)
            .agg(F.sum("n_docs").alias("n_docs"))
        )
        self._totals.change(totals_df, batch_id)

        # Totals never decrease, so a window's new top N comes from its previous top N and the updated rows.
        updated_df = self._totals.changes(batch_id)
        previous_top_df = self.top.lookup(updated_df, batch_id - 1).drop("place")
        candidates_df = (
            updated_df.unionByName(previous_top_df)
            .groupBy(*key_cols)
            .agg(F.max("n_docs").alias("n_docs"))
        )
        order_by = [desc("n_docs"), "keyword"]
        self.top.change(
            top_per_group(candidates_df, ["window_start"], order_by, self.limit),
            batch_id,
        )

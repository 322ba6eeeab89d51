"""Default keywords and keyword list validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from keytally.functions.text import TOKEN_SEPARATORS

# Default report keywords, in matching order.
DEFAULT_KEYWORDS = ("education", "politics", "sports", "agriculture")


def validate_keywords(keywords: Iterable[str], reserved: str = "") -> tuple[str, ...]:
    """Return the lowercased keywords in their original order, or raise `ValueError` if invalid.

    At least one keyword is required. Keywords must be non-empty, unique and free of token
    separators, which no token can contain. `reserved` lists additional forbidden characters that the
    caller's output format uses as delimiters.
    """
    if keywords is None or isinstance(keywords, str):
        raise ValueError(f"expected a list of keywords, got {keywords!r}")
    validated: dict[str, None] = {}
    for keyword in keywords:
        if not keyword:
            raise ValueError("a keyword must not be empty")
        keyword = keyword.lower()
        if keyword in validated:
            raise ValueError(f"keyword {keyword!r} is listed twice")
        for char in TOKEN_SEPARATORS + reserved:
            if char in keyword:
                raise ValueError(f"keyword {keyword!r} must not hold {char!r}")
        validated[keyword] = None
    if not validated:
        raise ValueError("at least one keyword is needed")
    return tuple(validated)


def create_keywords_df(spark: SparkSession, keywords: Iterable[str]) -> DataFrame:
    """Create a DataFrame of `(keyword)` rows, for reports that include keywords with no hits."""
    keyword_array = lit(list(validate_keywords(keywords)))
    return spark.range(1, numPartitions=1).select(
        explode(keyword_array).alias("keyword")
    )

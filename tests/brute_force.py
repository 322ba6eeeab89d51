"""Pure-Python reference implementations of the matching and ranking rules, for verifying Spark results."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from keytally import DEFAULT_KEYWORDS


def tokens(text: str | None) -> list[str]:
    return re.findall("[^ \t\n\r\f]+", (text or "").lower())


def hits(text: str | None, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> Counter:
    """Count keyword hits by scanning each token character by character, removing each match as it ends."""
    counts = Counter()
    remainders = [
        token for token in tokens(text) if any(keyword in token for keyword in keywords)
    ]
    for keyword in keywords:
        for i, remainder in enumerate(remainders):
            if keyword in remainder:
                unmatched = ""
                for char in remainder:
                    unmatched = (unmatched + char).removesuffix(keyword)
                counts[keyword] += (len(remainder) - len(unmatched)) // len(keyword)
                remainders[i] = unmatched
    return counts


def profiles(
    rows: Iterable[Sequence], keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> dict:
    """Return keyword counts for each document with at least one hit, given `(doc, ..., text)` rows."""
    counts = defaultdict(Counter)
    for doc, *_, text in rows:
        counts[doc] += hits(text, keywords)
    return {doc: profile for doc, profile in counts.items() if profile}


def to_count_rows(profiles_by_doc: dict) -> list[tuple]:
    return [
        (doc, keyword, n)
        for doc, profile in profiles_by_doc.items()
        for keyword, n in profile.items()
    ]


def rank_keywords(profile: dict) -> list[str]:
    return sorted(profile, key=lambda keyword: (-profile[keyword], keyword))

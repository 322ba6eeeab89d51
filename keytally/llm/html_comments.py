"""Detect reader comments that have no identifying markup, using headings or repeated structure.

Comment DOM paths can contain more text and punctuation than the article's, so comments are removed
before paths are scored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, compress

from keytally.execution import register_module_by_value
from keytally.llm.html_blocks import HEADING_TAGS, TextBlock, Element

register_module_by_value(__name__)

# Headings that start a comment section. A bare "Responses" or "Discussion" may belong to the article.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ )?((readers?['’]?|user) )?(comments|commentaires|comentarios|kommentare)( \(\d+\))?:?"
    r"|\d+ (comment|responses?|reply|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)

# Minimum number of article characters that must precede the comments.
_MIN_ARTICLE_CHARS = 200

# Minimum number of posts in a thread, and maximum length of a post's byline.
_MIN_THREAD_POSTS = 3
_MAX_BYLINE_CHARS = 60


class _BlockRangeIndex:
    """Maps each element that contains text to the index range of its text blocks."""

    def __init__(self, elements: list[Element], blocks: list[TextBlock]):
        self.blocks = blocks
        self.starts = {}
        self.ends = {}
        self.chars_before = [
            0,
            *accumulate(len(b.text) * (1 - b.link_share) for b in blocks),
        ]
        for i, block in enumerate(blocks):
            self._extend(block.element, i, i + 1)
        for element in reversed(elements[1:]):
            if element in self.starts:
                self._extend(element.parent, self.starts[element], self.ends[element])

    def _extend(self, element: Element, start: int, end: int) -> None:
        self.starts[element] = min(self.starts.get(element, start), start)
        self.ends[element] = max(self.ends.get(element, end), end)

    def chars(self, element: Element) -> float:
        return (
            self.chars_before[self.ends[element]]
            - self.chars_before[self.starts[element]]
        )


def _find_comment_sections(index: _BlockRangeIndex) -> Iterator[tuple[int, int]]:
    """Yield the block range from each comment heading to the end of its container."""
    end = 0
    for i, (element, text, link_share) in enumerate(index.blocks):
        is_heading = (
            element.tag in HEADING_TAGS and element.tag != "h1" and link_share <= 0.5
        )
        follows_article = i >= end and index.chars_before[i] >= _MIN_ARTICLE_CHARS
        if is_heading and follows_article and _COMMENT_HEADING_PATTERN.fullmatch(text):
            while element.parent and (index.starts[element], index.ends[element]) == (
                i,
                i + 1,
            ):
                element = element.parent
            yield i, (end := index.ends[element])


def _find_article_end(index: _BlockRangeIndex) -> int:
    """Return the end index of the title's `article`, or else of its nearest ancestor with enough text."""
    element = next(
        (block.element for block in index.blocks if block.element.tag == "h1"), None
    )
    end = None
    while element:
        if element.tag == "article" or (
            not end and index.chars(element) >= _MIN_ARTICLE_CHARS
        ):
            end = index.ends[element]
        element = element.parent
    return end or len(index.blocks)


def _is_byline(block: TextBlock) -> bool:
    """Return whether a block looks like a linked author name or a name with a date."""
    element, text, link_share = block
    if (
        element.tag in HEADING_TAGS
        or len(text) > _MAX_BYLINE_CHARS
        or text[-1] in ".!?"
    ):
        return False
    return any(map(str.isalpha, text)) and (
        link_share > 0 or any(map(str.isdigit, text))
    )


def _find_comment_threads(index: _BlockRangeIndex) -> Iterator[tuple[int, int]]:
    """Yield the block ranges of same-tag siblings after the article that all have a byline and a body."""
    article_end = _find_article_end(index)
    sibling_ranges = defaultdict(list)
    for element, start in index.starts.items():
        if start >= article_end and element.tag in (
            "article",
            "blockquote",
            "div",
            "li",
        ):
            sibling_ranges[element.parent, element.tag].append(
                (start, index.ends[element])
            )

    def is_post(start: int, end: int) -> bool:
        first = index.blocks[start]
        last = index.blocks[end - 1]
        is_section = first.element.tag in HEADING_TAGS
        return (
            end - start > 1
            and not is_section
            and (_is_byline(first) or _is_byline(last))
        )

    for ranges in sibling_ranges.values():
        if len(ranges) >= _MIN_THREAD_POSTS and all(
            is_post(*block_range) for block_range in ranges
        ):
            yield from ranges


def remove_comments(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Filter out blocks that are under a heading such as "12 comments" or inside a comment thread."""
    index = _BlockRangeIndex(elements, blocks)
    keep_mask = bytearray([True]) * len(blocks)
    for start, end in chain(
        _find_comment_sections(index), _find_comment_threads(index)
    ):
        keep_mask[start:end] = bytes(end - start)
    return list(compress(blocks, keep_mask))

"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from keytally.execution import register_module_by_value

register_module_by_value(__name__)

# HTML tags grouped by role. Any other tag is treated as a block element.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)

# Maps a start tag to (open tags it implicitly closes, scope tags that prevent this if opened later).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords that identify ads in class names and ids.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)

# Modifier classes, which describe an element's features, topic or state rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    "(has|no|with|without|category|tag)-.*|comments-(open|closed|enabled|disabled)"
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block element. Only the root, which represents `body`, has no parent."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"


class TextBlock(NamedTuple):
    """The text between two block boundaries and its link density (fraction of characters in links)."""

    element: Element
    text: str
    link_share: float


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    block_depth: int
    hidden: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None)]
        self.blocks = []
        self._open = [_OpenElement("body", self.elements[0], 0, False, False)]
        self._depths = defaultdict(list)
        self._pieces, self._link_chars = [], 0

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _close_implied(self, tag: str) -> None:
        current = self._open[-1]
        in_non_text_element = current.hidden and self._innermost(_NON_TEXT_TAGS)
        if not in_non_text_element and (depth := self._innermost(["p"])):
            self._close_from(depth)
        elif current.block.tag in HEADING_TAGS and (tag in HEADING_TAGS or tag == "p"):
            self._close_from(current.block_depth)
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and (
            depth := self._innermost(tags_to_close)
        ) > self._innermost(scope_tags):
            self._close_from(depth)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            n_chars = len(text) - text.count(" ")
            self.blocks.append(
                TextBlock(self._open[-1].block, text, self._link_chars / n_chars)
            )
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1].hidden:
                self.end_block()
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block:
            self._close_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        _, block, block_depth, hidden, in_link = self._open[-1]
        hidden = hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if not is_block and "class" in attributes:
            hidden = hidden or not ADVERT_WORDS.isdisjoint(
                tokenize_class_names(attributes["class"].split())
            )
        in_link = in_link and tag not in ("article", "main")
        if is_block and not hidden:
            self.end_block()
            block = Element(tag, attributes, block)
            block_depth = len(self._open)
            self.elements.append(block)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, block, block_depth, hidden, in_link or "href" in attributes
            )
        )

    def handle_endtag(self, tag):
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        if depth > (self._open[-1].block_depth if tag in _INLINE_TAGS else 0):
            self._close_from(depth)
        elif tag in ("p", "br") and not self._open[-1].hidden:
            self.end_block()

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._pieces.append(data)
            if self._open[-1].linked:
                self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do. Older Python versions raise an error instead."""
        return self.parse_bogus_comment(i, report)


def tokenize_class_names(names: list[str]) -> set[str]:
    """Split class names or ids into lowercase words, ignoring modifier classes."""
    filtered_names = " ".join(
        name for name in names if not _MODIFIER_CLASS_PATTERN.fullmatch(name)
    )
    return {
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])", filtered_names)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def _shorten_char_reference(reference: re.Match) -> str:
    """Return an equivalent decimal character reference that is short enough for `int` to parse."""
    return f"&#0{reference[1].lstrip('0')[:8]}"


def parse_blocks(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the visible block elements and non-empty text blocks, both in document order.

    Character references are decoded and whitespace is collapsed to single spaces. `br` and `hr` end
    a text block, and inline ads are removed. Unclosed elements are closed where a browser would
    usually close them, except that links never extend into an `article` or `main` element.
    """
    parser = _BlockParser()
    parser.feed(
        re.sub(r"&#([0-9]{10,})", _shorten_char_reference, html.removeprefix("\ufeff"))
    )
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks

"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a root-to-leaf tag path whose text is long and punctuated
(Wu et al., "Web news extraction via path ratios", 2013). Text length and punctuation counts are
aggregated per path and combined into one score. Scores are smoothed over nearby paths to include the
article's headings, lists and tables, and blocks on paths that meet a threshold form the output.
Each page is scored independently, so no shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from keytally.execution import register_module_by_value
from keytally.llm.arrays import rebatch_by_bytes
from keytally.llm.documents import limit_arrow_batch_size, sanitize_text
from keytally.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_blocks
from keytally.llm.html_comments import remove_comments
from keytally.llm.html_furniture import find_boilerplate_elements, is_content_landmark

register_module_by_value(__name__)

# Clause- and sentence-ending punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।。、，；：！？]")

# Elements that make up prose. All other block elements are treated as containers.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot th thead tr "
    "ul".split()
)

# Elements that count as part of the surrounding prose even if they contain only a link.
_LINK_CONTAINER_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption figcaption p pre td th".split()
)

# Score multipliers for paths inside a content landmark or in the same region as the title.
_LANDMARK_WEIGHT = 10
_TITLE_WEIGHT = 4


@dataclass(eq=False)
class _Path:
    """A root-to-leaf tag path with aggregate statistics for its text blocks."""

    tag: str
    parent: "_Path | None"
    in_landmark: bool = False
    article: "_Path | None" = None
    container: "_Path | None" = None
    n_blocks: int = 0
    n_chars: float = 0
    n_marks: int = 0

    @property
    def region(self) -> "_Path":
        """The enclosing article path, or the nearest container path if there is no article."""
        return self.article or self.container


def _get_path_segment(element: Element, n_children: int) -> tuple:
    """Return an element's path segment. Classless containers with several children are keyed by identity."""
    classes = tuple(element.attributes.get("class", "").split())
    is_anonymous_container = (
        element.tag in ("div", "td") and not classes and n_children > 1
    )
    return (element.tag, element if is_anonymous_container else classes)


def _build_tag_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> tuple[list[_Path], list[_Path]]:
    """Return all tag paths (parents before children) and the path of each block.

    Link-heavy blocks get a trailing `a` segment, except for titles and items in mostly plain-text lists.
    """
    root = _Path("body", None)
    root.container = root
    paths = {(): root}

    def get_or_create_path(parent: _Path, segment: tuple, is_landmark: bool) -> _Path:
        if (parent, segment) not in paths:
            tag = segment[0]
            path = paths[parent, segment] = _Path(
                tag, parent, parent.in_landmark or is_landmark
            )
            path.article = parent.article or (path if tag == "article" else None)
            path.container = (
                parent.container if tag in _PROSE_TAGS or tag == "a" else path
            )
        return paths[parent, segment]

    n_children = Counter(element.parent for element in elements)
    element_paths = {elements[0]: root}
    for element in elements[1:]:
        segment = _get_path_segment(element, n_children[element])
        element_paths[element] = get_or_create_path(
            element_paths[element.parent], segment, is_content_landmark(element)
        )

    net_plain_blocks = Counter()
    for block in blocks:
        net_plain_blocks[block.element.parent] += 1 if block.link_share <= 0.5 else -1

    block_paths = []
    for block in blocks:
        path = element_paths[block.element]
        in_plain_list = path.tag == "li" and net_plain_blocks[block.element.parent] > 0
        if block.link_share > 0.5 and path.tag != "h1" and not in_plain_list:
            path = get_or_create_path(path, ("a",), False)
        path.n_blocks += 1
        path.n_chars += len(block.text) * (1 - block.link_share)
        path.n_marks += len(_PUNCTUATION.findall(block.text))
        block_paths.append(path)
    return list(paths.values()), block_paths


def _score_paths(block_paths: list[_Path]) -> dict[_Path, float]:
    """Score each path by the geometric mean of its total and per-block text length and punctuation.

    Scores are weighted by landmark and title hints, then normalized to a maximum of 1.
    """
    title_regions = {path.region for path in block_paths if path.tag == "h1"}
    has_title_in_landmark = any(region.in_landmark for region in title_regions)
    scores = {}
    for path in dict.fromkeys(block_paths):
        weight = (
            _LANDMARK_WEIGHT if path.in_landmark else 0 if has_title_in_landmark else 1
        )
        weight *= (
            0
            if path.tag == "a"
            else _TITLE_WEIGHT if path.region in title_regions else 1
        )
        scores[path] = (
            weight * (path.n_chars * (path.n_marks + 1) / path.n_blocks) ** 0.5
        )
    max_score = max(scores.values(), default=0) or 1
    return {path: score / max_score for path, score in scores.items()}


def _smooth_scores_over_tree(
    paths: list[_Path], scores: dict[_Path, float]
) -> dict[_Path, float]:
    """Propagate each region's maximum score down to the paths it contains.

    The root region propagates only to its own prose. Link-heavy blocks inherit a score only if they
    are paragraphs, headings or table cells in a non-root region.
    """
    inherited_scores = Counter()
    for path, score in scores.items():
        inherited_scores[path.region] = max(inherited_scores[path.region], score)
    root = paths[0]
    for path in paths[1:]:
        if path.tag == "a":
            should_inherit = (
                path.container is not root and path.parent.tag in _LINK_CONTAINER_TAGS
            )
        else:
            should_inherit = (
                path.container is root
                or path.parent.container is not root
                or path.tag == "td"
            )
        if should_inherit:
            inherited_scores[path] = max(
                inherited_scores[path], inherited_scores[path.parent]
            )
    return {path: max(score, inherited_scores[path]) for path, score in scores.items()}


def _smooth_scores_over_page(
    block_paths: list[_Path], scores: dict[_Path, float]
) -> dict[_Path, float]:
    """Smooth scores across adjacent blocks, then average them per path.

    Headings are raised to the next block's score, and other non-link blocks to their lower neighbour's.
    """
    padded_scores = [0.0, *(scores[path] for path in block_paths), 0.0]
    totals = Counter()
    for prev_score, path, next_score in zip(
        padded_scores, block_paths, padded_scores[2:]
    ):
        min_score = (
            next_score
            if path.tag in HEADING_TAGS
            else 0 if path.tag == "a" else min(prev_score, next_score)
        )
        totals[path] += max(scores[path], min_score)
    return {path: total / path.n_blocks for path, total in totals.items()}


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Return the page's text blocks with a normalized path score of at least `threshold`, joined by LF."""
    elements, blocks = parse_blocks(html)
    boilerplate = find_boilerplate_elements(elements, blocks)
    blocks = remove_comments(
        elements, [block for block in blocks if block.element not in boilerplate]
    )
    paths, block_paths = _build_tag_paths(elements, blocks)
    scores = _smooth_scores_over_page(
        block_paths, _smooth_scores_over_tree(paths, _score_paths(block_paths))
    )
    return "\n".join(
        block.text
        for block, path in zip(blocks, block_paths)
        if scores[path] >= threshold
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract the main text of each `(page_id, url, html)` row as `(page_id, url, text, n_chars)`.

    Pages are parsed in full, regardless of length or nesting depth. Pages that are null, empty or have
    no article produce an empty string. Null ids and URLs pass through, duplicate rows are preserved,
    extra columns are ignored, and empty input returns no rows.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            texts = [
                extract_page_text(html, threshold) for html in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = limit_arrow_batch_size(pages).select(
        "page_id", "url", sanitize_text("html")
    )
    return html_df.mapInArrow(extract_partition, html_df.schema).withColumn(
        "n_chars", length("text").cast("long")
    )

"""Detect boilerplate elements from a page's tags, ARIA roles, class names and ids."""

import re
from collections import Counter

from keytally.execution import register_module_by_value
from keytally.llm.html_blocks import (
    ADVERT_WORDS,
    HEADING_TAGS,
    TextBlock,
    Element,
    tokenize_class_names,
)

register_module_by_value(__name__)

# Tags, ARIA roles and class/id keywords, grouped by the kind of content they usually mark.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond".split()
)
_LAYOUT_WORDS = ADVERT_WORDS | frozenset(
    "aside banner breadcrumb breadcrumbs consent cookie cookies copyright foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related share sharing side sidebar signup social sponsor subscribe teaser toolbar "
    "topbar widget widgets".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())

# A form with less text than this is not treated as a page wrapper, even if the page has little else.
_MIN_WRAPPED_CHARS = 200


def is_content_landmark(element: Element) -> bool:
    """Return whether the element's tag or ARIA role marks it as main content."""
    return not {"article", "main"}.isdisjoint(
        [element.tag, element.attributes.get("role")]
    )


def _find_content_sections(blocks: list[TextBlock]) -> set[Element]:
    """Find sections whose id matches their heading.

    At least one such section under the same parent must have no layout, comment or article keyword.
    """
    words_by_section = {}
    for element, text, _ in blocks:
        if element.tag in HEADING_TAGS and element.parent.tag == "section":
            words = tokenize_class_names([element.parent.attributes.get("id", "")])
            if words and words == tokenize_class_names(text.split()):
                words_by_section[element.parent] = words
    content_parents = {
        section.parent
        for section, words in words_by_section.items()
        if words.isdisjoint(_LAYOUT_WORDS)
        and words.isdisjoint(_COMMENT_WORDS | _ARTICLE_WORDS)
    }
    return {
        section for section in words_by_section if section.parent in content_parents
    }


def _get_element_words(element: Element, content_sections: set[Element]) -> set[str]:
    """Tokenize an element's tag, classes and id, skipping ids that only repeat a heading."""
    names = [element.tag, *element.attributes.get("class", "").split()]
    if element.tag not in HEADING_TAGS and element not in content_sections:
        names.append(element.attributes.get("id", ""))
    return tokenize_class_names(names)


def find_boilerplate_elements(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Find menus, page headers, footers, sidebars, notices, ads, forms, comments and their descendants.

    Some sites wrap the whole layout in a form or a boilerplate class name, or leave a menu unclosed.
    An element is therefore kept if it contains `main`, or contains most of the page's text along with
    a title or an article. Explicitly marked boilerplate needs both the title and the article, and no
    other article may precede it.
    """
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text) * (1 - block.link_share)
    content_tags = {
        element: {element.tag} & {"h1", "article", "main"} for element in elements
    }
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        content_tags[element.parent] |= content_tags[element]

    content_sections = _find_content_sections(blocks)
    boilerplate = set()
    in_landmark = set()
    in_article = set()
    for element in elements[1:]:
        if element.parent in boilerplate:
            boilerplate.add(element)
            continue
        if element.parent in in_landmark or is_content_landmark(element):
            in_landmark.add(element)
        if element.parent in in_article or element.tag == "article":
            in_article.add(element)
        words = _get_element_words(element, content_sections)
        is_nested = element.tag == "article" and element.parent in in_article
        is_reply = (
            is_nested
            and "h1" not in content_tags[element]
            and words & _ARTICLE_WORDS == {"article"}
        )
        is_form = element.tag == "form"
        is_page_header = (
            "header" in words
            and element not in in_landmark
            and not words & _ARTICLE_WORDS
        )
        wraps_page = "main" in content_tags[element] or (
            2 * char_counts[element] > char_counts[elements[0]]
            and (
                content_tags[element]
                or (is_form and char_counts[element] >= _MIN_WRAPPED_CHARS)
            )
            and content_tags[elements[0]] - {"h1"} <= content_tags[element]
            and element.tag != "header"
        )
        wraps_article = "main" in content_tags[element] or (
            wraps_page and content_tags[element] == {"h1", "article"} and not in_article
        )
        is_explicit_boilerplate = (
            element.tag in _BOILERPLATE_TAGS
            or element.attributes.get("role") in _BOILERPLATE_ROLES
            or words & _COMMENT_WORDS
        )
        if (
            (is_explicit_boilerplate and not wraps_article)
            or is_reply
            or ((is_form or is_page_header or words & _LAYOUT_WORDS) and not wraps_page)
        ):
            boilerplate.add(element)
    return boilerplate

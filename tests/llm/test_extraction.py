import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keytally.llm.extraction import extract_main_text, extract_page_text
from tests.helpers import assert_rows_equal
from tests.llm.samples import create_documents_df, generate_prose

PAGES_SCHEMA = "page_id bigint, url string, html string"

# All pages, notices and reader comments in this file are synthetic test data.
BODY = [
    f"{generate_prose(seed, 25)}, {generate_prose(-seed, 20)}. {generate_prose(seed + 9, 15)}."
    for seed in (1, 2, 3)
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)
ARTICLE = f"<h1>Title</h1>{PARAGRAPHS}"
TEXT = "\n".join(["Title", *BODY])
LINKS = "".join(f'<a href="/{i}">Page {i}</a> ' for i in range(8))
COOKIE_NOTICE = "We use cookies, like everyone."
LONG_COMMENT = f"{generate_prose('rant', 400)}, and so on. " * 3
COMMENTS_HTML = "".join(
    f"<div><div>reader, {day} May</div><p>{LONG_COMMENT}</p></div>"
    for day in range(1, 5)
)
FRAGMENTS = [
    *'<>/&; ="x.',
    *"<p> </p> <li> <h1> <svg> </a> <td> <!--".split(),
    "<a href>",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<section id=comments><p>{LONG_COMMENT}</section></main><aside><p>{LONG_COMMENT}</aside><footer>{COOKIE_NOTICE}</footer>",
    "named boxes": f"<div id=header>Site</div><div class=cookieNotice>{COOKIE_NOTICE}</div><div class=post>"
    f"{ARTICLE}<div class='ad-slot'>Buy, now.</div></div><div class=comment-body><p>{LONG_COMMENT}</div>",
    "meaningless names": f"<div class=q1>{LINKS}</div><div class=zz>{COOKIE_NOTICE}</div><div class=k>"
    f"<div class=k7>{ARTICLE}</div><div class=m><p>First!</p><p>I agree.</p></div></div>",
    "no names": f"<div>{LINKS}</div><div><p>{COOKIE_NOTICE}</div><div>{ARTICLE}</div><div><p>(c) Site.</div>",
    "flat": f"<div>{LINKS}</div><div>{COOKIE_NOTICE}</div>{ARTICLE}<ul><li>{LINKS}</ul><div>(c) Site.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{COOKIE_NOTICE}<tr><td>(c) Site.</table>",
    "line breaks": f"<div>{LINKS}</div><h1>Title</h1><div class=t>{'<br><br>'.join(BODY)}</div>",
    "title apart": f"<div><div class=a><h1>Title</h1></div><div class=b>{PARAGRAPHS}</div></div>",
    "named wrapper": f"<div class=content-sidebar-wrap><div>{ARTICLE}</div><div class=sidebar>{COOKIE_NOTICE}",
    "form wrapper": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form><form>Search, here.</form>",
    "header in article": f"<article><header><h1><a href=/>Title</a></h1></header><div>{PARAGRAPHS}"
    f"</div><form><p>Sign up.</form><footer>Tags.</footer></article><div><p>{LONG_COMMENT}</div>",
    "nested replies": f"<article>{ARTICLE}<section><article><p>{LONG_COMMENT}</article></section></article>",
    "announced comments": f"<div>{ARTICLE}</div><div><div><h3>2 Comments</h3></div><p>{LONG_COMMENT}<p>{LONG_COMMENT}",
    "comments in the article's box": f"<article>{ARTICLE}<h2>Readers' comments (1)</h2><p>{LONG_COMMENT}",
    "unnamed thread": f"<main><div class=a>{ARTICLE}</div><div class=b>{COMMENTS_HTML}</div></main>",
    "open for comments": f"<div class='post comments-open'>{ARTICLE}</div><footer>{COOKIE_NOTICE}</footer>",
    "unclosed menu": f"<nav>{LINKS}<article>{ARTICLE}</article><footer>{COOKIE_NOTICE}</footer>",
    "unclosed sidebar": f"<aside><p>{LONG_COMMENT}</p><main>{ARTICLE}</main>",
    "unclosed link": f"<a href=/>Home<article>{ARTICLE}</article>",
    "titled replies": f"<article>{ARTICLE}</article><div id=comments><article><h1>Re</h1><p>{LONG_COMMENT}",
    "inline adverts": f"<article><h1>Title<span class=ad> Buy!</span></h1>{PARAGRAPHS}"
    "<ins class=adsbygoogle>Buy, now.</ins></article>",
    "hidden": f"<script>let x = '</p><p>{COOKIE_NOTICE}'</script><style>p {{}}</style><!-- <p>{COOKIE_NOTICE} -->"
    f"<div>{ARTICLE}<p hidden>{COOKIE_NOTICE}</p><div style='display: none'>{COOKIE_NOTICE}</div><button>Go</button>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title></head><body>"
    assert extract_page_text(head + LAYOUTS[layout]) == TEXT


def test_keeps_short_article_blocks_and_drops_link_lists():
    extra_html = "<h2>Part</h2><ul><li>one<li>two</ul><table><tr><td>1<td>2</table><pre>x  y</pre><p>End"
    page = f"<div class=a>{ARTICLE}{extra_html}<ul><li>{LINKS}</ul></div><div class=b>{COOKIE_NOTICE}</div>"
    assert extract_page_text(page) == f"{TEXT}\nPart\none\ntwo\n1\n2\nx y\nEnd"


@pytest.mark.parametrize(
    "content",
    [
        f"{ARTICLE}<h2>Discussion</h2>{PARAGRAPHS}<h2>Responses</h2>{PARAGRAPHS}",
        f"{ARTICLE}<h2>Comments in code</h2>{PARAGRAPHS}",
        f"<h1>Title</h1><h4>3 comments</h4>{PARAGRAPHS}",
        f"{ARTICLE}<div>{COMMENTS_HTML}</div>",
    ],
    ids=["own sections", "about comments", "count under the title", "dated entries"],
)
def test_keeps_article_sections_that_resemble_comments(content):
    assert (
        extract_page_text(f"<article>{content}</article>").split()
        == re.sub("<.*?>", " ", content).split()
    )


def test_keeps_isolated_links_in_lists_and_blockquotes():
    extra_html = "<ul><li>one<li><a href=/>two</a><li>three</ul><blockquote><a href=/>four</a></blockquote>"
    assert (
        extract_page_text(f"<article>{ARTICLE}{extra_html}</article>")
        == f"{TEXT}\none\ntwo\nthree\nfour"
    )


def test_keeps_content_sections_with_boilerplate_like_ids():
    def build_page(*headings: str) -> str:
        sections = (
            f"<section id={heading.lower().replace(' ', '-')}><h2>{heading}</h2><p>Text.</section>"
            for heading in headings
        )
        return f"<article>{ARTICLE}{''.join(sections)}</article>"

    headings = ["Dosage", "Side effects", "Related work", "Discussion"]
    assert extract_page_text(build_page(*headings, "Comments")) == TEXT + "".join(
        f"\n{h}\nText." for h in headings
    )
    assert extract_page_text(build_page("Newsletter", "Discussion")) == TEXT


def test_threshold_controls_which_dom_paths_are_content():
    page = f"<div class=a>{ARTICLE}</div><div class=b>{COOKIE_NOTICE}</div>"
    assert extract_page_text(page, threshold=0.01) == f"{TEXT}\n{COOKIE_NOTICE}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a&amp;lt;\n\t b&#233;&#x1F600;&nbsp;c<b>d</b>e </p>", "a&lt; bé😀 cde"),
        ("<p><b>one.<br><p>two.</b></i></div> 1 < 2", "one.\ntwo. 1 < 2"),
        ("no markup", "no markup"),
        ("<![odd]><p>a&#" + "9" * 5000 + ";", "a�"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{LINKS}</nav><div>{LINKS}</div><footer>{COOKIE_NOTICE}</footer>", ""),
    ],
    ids=["references", "unclosed", "plain", "damaged", "deep", "no article"],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_page_text(html) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_returns_one_untruncated_row_per_page(spark):
    long_text = "\n".join(BODY * 2000)
    rows = [
        (1, "u", ARTICLE),
        (1, "u", ARTICLE),
        (None, None, None),
        (2, "v", ""),
        (3, "w", "<p>😀"),
    ]
    extracted_df = extract_main_text(
        create_documents_df(spark, [*rows, (4, "x", PARAGRAPHS * 2000)], PAGES_SCHEMA)
    )
    expected = [(1, "u", TEXT)] * 2 + [
        (None, None, ""),
        (2, "v", ""),
        (3, "w", "😀"),
        (4, "x", long_text),
    ]
    assert_rows_equal(extracted_df, [(*row, len(row[2])) for row in expected])
    assert not extract_main_text(create_documents_df(spark, [], PAGES_SCHEMA)).collect()

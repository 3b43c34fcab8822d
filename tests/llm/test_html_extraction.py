"""Tests for article extraction from synthetic HTML pages with varied layouts, some deliberately malformed."""

from __future__ import annotations

import html
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.html_extraction import extract_article_text
from tallyloom.llm.jobs import page_main_texts
from tests.llm.corpus import random_text
from tests.support import to_pandas

A, B, C, OTHER = (
    f"{random_text(seed, 20)}, {random_text(-seed - 9, 15)}, and so on."
    for seed in range(1, 5)
)
LINKS = "".join(
    f'<li><a href="/{number}">{random_text(number, 4)}</a>' for number in range(8)
)
ARTICLE = ["Title", A, "Short.", B, C]
BODY = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}</article>
        <aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "unnamed boxes": f'<div class="q"><ul>{LINKS}</ul></div><div class="z">{OTHER}</div><div class="k">{BODY}</div>',
    "bare boxes": f"<div>{OTHER}</div><div><div>{BODY}</div><div><p>{random_text(0, 12)}</p></div></div><div>© 2020</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>{random_text(0, 9)}<tr><td>All rights reserved</table>",
    "long comments": f'<div>{BODY}</div><div id="readerComments">{f"<article><p>{OTHER}</p></article>" * 30}</div>',
    "unnamed comments": f"""<div class="k">{BODY}</div><div class="z"><h3>Have your say</h3>
        {f'<div class="y"><a href="/u">Kim</a> wrote:<p>{OTHER}</p></div>' * 12}</div>""",
    "bare comments": f"<div><div>{BODY}</div><div>{f'<div><p>{OTHER}</p></div>' * 4}</div></div>",
    "site name as title": f"<div><h1>Site</h1><p>All the news</p></div><div>{BODY.replace('h1', 'h2')}</div>",
    "furniture inside": f"""<article><h1>Title</h1><p>{A}</p><div class="ad-slot">{OTHER}</div><p>Short.</p>
        <form><p>{OTHER}</p><input></form><p>{B}<span class="share-tools">Tweet</span></p><ul>{LINKS}</ul>
        <p hidden>{OTHER}<p style="display: none">{OTHER}</p><p>{C}</p><div role="dialog">{OTHER}</div></article>""",
    "sections": f"<h1>Title</h1><section><p>{A}</p><p>Short.</p><p>{B}</p></section><section><p>{C}</p></section>",
    "split by an advert": f"""<div class="part"><h1>Title</h1><p>{A}<p>Short.<p>{B}</div>
        <div class="x"><a href="/buy">{OTHER}</a></div><div class="part"><p>{C}</div>""",
    "wrapped paragraphs": "<div>"
    + "".join(f"<div><div><p>{text}</p></div></div>" for text in ARTICLE)
    + "</div>",
    "title apart": f'<div class="z">Hello</div><div><h1>Title</h1><div><p>{A}<p>Short.<p>{B}<p>{C}</div></div>',
    "long list": f"<div><h1>Title</h1><ul><li>{A}<li>Short.<li>{B}</ul><blockquote><p>{C}</p></blockquote></div>",
    "line breaks": f"<ul>{LINKS}</ul><div><b>Title</b><br><br>{A}<br> <br>Short.<br/><br/>{B}<br><br><br>{C}</div>",
    "misleading wrappers": f'<body class="sidebar"><form><div class="ad-layout has-comments">{BODY}</div></form>',
    "unclosed and cut off": f"</div><H1>Title</H1><P><b>{A}<br><p>Short.<p><i>{B}</b><p>{C}<a href='x",
    "scripts": f"""<title>Tab</title><style>p {{}}</style><script>let p = "</p><p>{OTHER}"</script><![if IE]>
        <div>{BODY}<!-- <p>{OTHER}</p> --><noscript><p>{OTHER}</p></noscript><svg><text>1</text></svg></div>""",
}
TAGS = sorted(set(re.findall("<[^>]*>", "".join(LAYOUTS.values()))))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n\n") == ARTICLE


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b\n\t&lt;c&gt;&nbsp; &#233;&#x1F600; un<b>bro</b>ken<br>on <a href=x>link</a> </article>"
    assert extract_article_text(page) == "a&b <c> é😀 unbroken on link"


def test_prefers_short_article_element_and_keeps_repeated_paragraphs():
    assert (
        extract_article_text(
            f"<div>{A}</div><article><p>Yes.<p>Yes.</article><div>{B}</div>"
        )
        == "Yes.\n\nYes."
    )


@pytest.mark.parametrize(
    "page", ["", " ", "<", "<html></html>", f"<nav>{A}</nav>", f"<ul>{LINKS}</ul>"]
)
def test_page_without_article_returns_empty_string(page):
    assert extract_article_text(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article_text("<div>" * 20_000 + A + "</span>" * 20_000) == A
    assert extract_article_text(f"<p><b>{A}" * 10_000) == "\n\n".join([A] * 10_000)


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<!--x", "</", "<script><"])
def test_drops_unterminated_markup_in_linear_time(piece):
    assert (
        extract_article_text(f"<p title='1 > 0'>1 < 2 &#{'9' * 5000};{piece * 200_000}")
        == "1 < 2 \N{REPLACEMENT CHARACTER}"
    )


@settings(derandomize=True, database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(TAGS) | st.sampled_from(["x", " ", "&#", "<", "<![", A]))
)
def test_arbitrary_markup_yields_nonempty_normalised_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_job_extracts_article_elements(spark, small):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = to_pandas(page_main_texts(spark, small)).merge(
        pd.read_parquet(f"{small}/pages.parquet"), how="outer"
    )
    assert (
        pages.text.tolist() == list(map(get_expected_text, pages.html))
        and (pages.n_chars == pages.text.str.len()).all()
    )

"""Test main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm import extraction
from reelmood.llm.extraction import extract_main_text, label
from reelmood.llm.page_blocks import Page
from reelmood.llm.queries import page_texts
from tests.llm import support
from tests.llm.support import make_edge_case_documents, random_text
from tests.support import get_physical_plan, tuples

PARAGRAPHS = [
    f"{random_text(60, 1)}.",
    "Yes.",
    f"{random_text(45, 2)}.",
    f"{random_text(30, 3)}.",
]
BODY = "<h1>The headline</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = " ".join(["The headline", *PARAGRAPHS])
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{random_text(n, n)}</a>" for n in range(1, 7))
    + "</ul>"
)
BOILERPLATE_PARAGRAPH = f"<p>{random_text(200, 4)}.</p>"
TAG_SOUP = "<p> </p> <a> </a> <li> <b> </b> <!-- <svg> &nbsp; <nav>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article>"
    f"<section id=comments><article>{BOILERPLATE_PARAGRAPH}</article></section></main>"
    f"<aside>{BOILERPLATE_PARAGRAPH}</aside><footer>{random_text(30, 5)}</footer>",
    "classes": f"<body class=has-sidebar><div class=cookieBanner>{random_text(40, 6)}.</div>"
    f"<div class='content-sidebar-wrap'><div class=post>{BODY}</div>"
    f"<div id=sidebar><p>{random_text(50, 7)}.</p></div></div>",
    "bare": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>{LINKS}</div>"
    "<div>© 2025 Nobody. All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Home</a> | <a href=/x>Up</a>",
    "form": f"<form id=page><nav>{LINKS}</nav><div>{BODY}</div><label>Your name</label></form>",
    "interrupted": "<article><header>"
    f"{BODY.replace('</h1>', '</h1></header><div class=ad>Buy.</div>')}"
    f"<form><p>{random_text(20, 8)}</p><button>Send</button></form>{LINKS}</article>",
}


def main_text(source: str) -> str:
    page = Page(source)
    return " ".join(
        block.text for block, is_content in zip(page.blocks, label(page)) if is_content
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_strips_markup_decodes_entities_and_normalises_whitespace():
    source = (
        "<title>x</title><article><P title='a>b'>un<b>bro</b>ken "
        "&amp;lt;\n &#233;&euro; 1 < 2<br>next"
        "<script>'</p>'</script><!-- <p>no --><p hidden>no<p style='display: none'>no"
        "<p><i>open<p>last</i> <svg><text>no</text></svg>line</article>"
    )
    assert main_text(source) == "unbroken &lt; é€ 1 < 2 next open last line"


def test_neighbour_smoothing_retains_block_rejected_by_classifier(monkeypatch):
    source = (
        f"<article>{BODY.replace('Yes.', '<a href=/>see the source</a>')}</article>"
    )
    assert "see the source" in main_text(source)
    monkeypatch.setattr(extraction, "ADJACENCY", 0)
    monkeypatch.setattr(extraction, "SIBLINGS", 0)
    assert "see the source" not in main_text(source)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*'<>/ ="x&', *TAG_SOUP.split()])))
def test_parses_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert main_text("<article>" + "<p>One line.</p>" * 20_000).count("line") == 20_000
    assert (
        main_text(f"<article>A &#{'9' * 5_000}; &#{'0' * 5_000}66;.") == "A \ufffd B."
    )
    assert main_text("<div><b>" * 20_000 + BODY) == ARTICLE


def test_page_texts_extracts_sample_articles_without_shuffle(spark, sample_dir):
    expected = []
    for page in support.stored(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_texts(spark, sample_dir)
    assert tuples(result, "page_id", "url", "text", "n_chars") == sorted(expected)
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_rows(spark):
    sources = [
        None,
        "",
        f"<nav>{LINKS}</nav><footer>{BOILERPLATE_PARAGRAPH}",
        *[LAYOUTS["bare"]] * 2,
        "<main>😀.",
    ]
    docs = make_edge_case_documents(
        spark, [(None, source, None, None, None) for source in sources]
    )
    result = extract_main_text(docs.withColumn("html", docs["text"]))
    expected = [*[("", 0)] * 3, *[(ARTICLE, len(ARTICLE))] * 2, ("😀.", 2)]
    assert tuples(result, "text", "n_chars") == expected
    support.assert_extra_columns_preserved(result)
    assert (
        extract_main_text(docs.withColumnRenamed("text", "html").limit(0)).count() == 0
    )

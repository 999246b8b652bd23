"""Tests for main text extraction on synthetic HTML pages with known article content."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    row_multiset,
    physical_plan,
    random_text,
    with_edge_case_columns,
)
from tickloom.llm import queries
from tickloom.llm.extraction import extract_main_text, main_text, subtree_counts
from tickloom.llm.markup import Page
from tickloom.sources.datasets import create_local_df

BLOCKS = [
    "A title",
    random_text(1, 90),
    "Short.",
    random_text(2, 70),
    random_text(3, 80),
]
ARTICLE_TEXT = "\n\n".join(BLOCKS)
PARAGRAPHS_HTML = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS_HTML}"
LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(f"<p>{random_text(seed, 200)}</p>" for seed in range(10, 16))

LAYOUTS = {
    "no names at all": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>(c) <a>Terms of use</a></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}</table>",
    "declared parts": f"<header>Site</header><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main>"
    f"<aside>{COMMENTS_HTML}</aside><form><p>Sign up<input></form><footer>{random_text(5, 99)}</footer>",
    "longer comments": f"<div>{ARTICLE_HTML}</div><section id=readerComments>{COMMENTS_HTML}</section>",
    "title beside the text": f"{LINKS_HTML}<article><header><h1>{BLOCKS[0]}</h1></header>"
    f"<div>{PARAGRAPHS_HTML}<div class='ad-slot'>Buy</div><p hidden>No</p></div></article>",
    "named wrappers": f"<div class='has-sidebar'><form><main>{ARTICLE_HTML}</main></form></div>"
    f"<div role=dialog>{random_text(6, 99)}</div><p class='cookie notice'>{random_text(7, 99)}",
    "misleading wrapper": f"<div id=header><h1>Site</h1></div><div class=text-sidebar-wrap>"
    f"<div>{ARTICLE_HTML}</div><aside><article><h1>Other</h1>{random_text(8, 50)}</article></aside></div>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article></section></article>",
    "links within": f"<div>{ARTICLE_HTML}{LINKS_HTML}</div>",
    "bare": ARTICLE_HTML,
    "deep": "<div>" * 30_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><head><title>T</title><style>p{}</style><script>a='</p>'</script></head>"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}</body>") == ARTICLE_TEXT


def test_threshold_keeps_second_content_block_and_drops_low_density_block():
    low_density_html = "<div><b>by</b> <i>us</i></div>"
    page = f"{LINKS_HTML}<div>{ARTICLE_HTML}</div>{low_density_html}{LINKS_HTML}<div><p>{random_text(9, 60)}<p>End.</div>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n\n{random_text(9, 60)}\n\nEnd."


@pytest.mark.parametrize("title", ["", "Hi"])
def test_extracts_short_article_despite_long_boilerplate(title):
    boilerplate = f"<nav>{LINKS_HTML}</nav><div class=ad>{random_text(1, 500)}</div><footer>{COMMENTS_HTML}</footer>"
    assert (
        main_text(f"{boilerplate}<article><h1>{title}</h1><p><b><br></article>")
        == title
    )


def test_density_matches_hand_computed_values():
    page = Page(
        f"<div><p>{'x' * 90}<a>{'y' * 10}</a></p></div><ul><li><a>{'z' * 20}</a></ul>"
    )
    counts = dict(zip(page.tags, subtree_counts(page, [False] * len(page.tags))))
    density = {
        tag: tag_counts.density(counts["body"]) for tag, tag_counts in counts.items()
    }
    assert counts["body"] == (120, 30, 6, 2)
    log_base = math.log(100 / 90 * 10 + 30 / 120 * 100 + math.e)
    assert density["div"] == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, log_base)
    )
    log_base = math.log(20 / 1 * 20 + 30 / 120 * 20 + math.e)
    assert density["ul"] == pytest.approx(20 / 2 * math.log(20 / 20 * 2 / 1, log_base))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b&nbsp;&#x263A; &lt;p&gt; &amp;amp;", "a & b ☺ <p> &amp;"),
        (
            "<P> un<B>broken</B>\n\t words<br>go on <p><p>next",
            "unbroken words go on\n\nnext",
        ),
        ("<p title='a > b'>1 < 2</i></div><!-- <p>no --> <!-->fine", "1 < 2\n\nfine"),
        ("<p><b>open<br><p>still read<script>never closed <p>no", "open\n\nstill read"),
        (
            "<div>before<p>within</p>after</div><p class='cut",
            "before\n\nwithin\n\nafter",
        ),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<a " * 100_000, ""),
        ("no markup", "no markup"),
    ],
    ids=range(8),
)
def test_handles_malformed_html_and_character_references(markup, text):
    assert main_text(markup) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div> </div> <a> <li> <td> <!-- = ' & x".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    for block in filter(None, main_text("".join(fragments)).split("\n\n")):
        assert block == " ".join(block.split())


@pytest.mark.parametrize("n_rows", [6, 0])
def test_handles_edge_case_rows_and_conflicting_columns(spark, n_rows):
    long_text = random_text(4, 100_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, ARTICLE_HTML, ARTICLE_TEXT),
        (3, "x", "x"),
        (3, "x", "x"),
    ]
    cases = [*cases, (4, f"<p>{long_text}", long_text)][:n_rows]
    pages = create_local_df(
        spark, [case[:2] for case in cases], "page_id BIGINT, html STRING"
    )
    result = extract_main_text(pages.withColumns({"text": lit(1), "found": lit(2)}))
    assert row_multiset(result) == row_multiset(
        (page_id, text, 2) for page_id, _, text in cases
    )
    assert "Exchange" not in physical_plan(result)
    edge_case_df = with_edge_case_columns(pages)
    assert set(extract_main_text(edge_case_df).columns) == set(edge_case_df.columns) - {
        "html"
    } | {"text"}


def test_extracts_article_from_every_sample_page(spark, data_dir):
    expected = []
    for page_id, url, markup in queries.read_corpus_table(
        spark, data_dir, "pages"
    ).collect():
        article = markup.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?p>|</?h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert row_multiset(queries.main_texts(spark, data_dir)) == row_multiset(expected)

"""Tests for main-text extraction across HTML page layouts, using synthetic pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagework.llm import queries
from passagework.llm.html_extraction import extract_main_text, main_text
from tests.comparing import collect_sorted_rows

FIRST_PARAGRAPH = (
    "The river rose overnight, flooding the lower fields, the road and the old mill."
)
SECOND_PARAGRAPH = (
    "By noon, however, the water had gone down again, and the cleaning could begin."
)
BOILERPLATE_HTML = (
    "<p>Well, well, I never, in all my years, saw such a thing, and that is true.</p>"
    * 9
)
MENU_HTML = (
    "<ul>"
    + '<li><a href="/">A link with a rather long, descriptive, text</a>' * 9
    + "</ul>"
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Ok.</p><p>{SECOND_PARAGRAPH}</p>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_HTML}</aside></main><footer>{BOILERPLATE_HTML}</footer>",
    "named": f'<div id="topMenu">{MENU_HTML}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="user-comments">{BOILERPLATE_HTML}</div><div class="cookie_notice">{FIRST_PARAGRAPH}</div>',
    "unnamed": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
    "short": f"<div>We use cookies, like everyone.</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div>",
    "divisions": f"{MENU_HTML}<div><div>Flood</div><div>{FIRST_PARAGRAPH}</div><div>Ok.</div><div>{SECOND_PARAGRAPH}",
    "bare": f"<title>Tab</title>{MENU_HTML}{ARTICLE_HTML}<form><p>Sign up, now<input></form>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "siblings": f"<h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</div><p>Ok.</p><div><div><p>{SECOND_PARAGRAPH}</div></div>",
    "sections": f"<article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</section>"
    f"<section>Ok.</section><blockquote>{SECOND_PARAGRAPH}</blockquote><footer>Tags</footer></article>",
    "inserts": f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class="ad">Buy</span><p>Ok.<div hidden>x'
    f'</div><div class="ad">{BOILERPLATE_HTML}</div>{MENU_HTML}<script>"</p>"</script><!-- y --><p>{SECOND_PARAGRAPH}'
    f'<section id="comments"><article>{BOILERPLATE_HTML}</article></section></article>',
    "wrapped": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{FIRST_PARAGRAPH}',
    "unclosed": f"<div><h1>Flood</h2><p><b>{FIRST_PARAGRAPH}<br><p>O</b>k.</i><![x[y]]><p>{SECOND_PARAGRAPH}",
    "tagged": '<article class="post tag-search category-social has-comments">'
    f'{ARTICLE_HTML}</article><div class="comments">{BOILERPLATE_HTML}</div>',
    "anchored": f'<div><h2 id="flood-notice"><span id="Flood_alert">Flood</span></h2><p>{FIRST_PARAGRAPH}'
    f'<p>Ok.<p>{SECOND_PARAGRAPH}<h2 class="comments-title">Replies</h2></div>',
    "titled": '<div class="site-header">Site</div><div><header class="entry-header"><h1>Flood</h1>'
    f'</header><p>{FIRST_PARAGRAPH}<table><tr class="header"><th>Ok.</table><p>{SECOND_PARAGRAPH}</div>',
    "wrapped in main": f'<main><div class="row sidebar-right"><article>{ARTICLE_HTML}</article>'
    f'<div class="sidebar">{FIRST_PARAGRAPH}</div></div></main>',
    "wrapped below a site title": '<header><h1>Site</h1></header><div class="content-sidebar-wrap">'
    f'<article>{ARTICLE_HTML}</article><div class="sidebar">{FIRST_PARAGRAPH}</div></div>',
    "comments as articles": f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div>"
    f'<section id="comments"><article>{BOILERPLATE_HTML}</article></section>',
    "teasers as articles": f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div>"
    f'<div class="related-posts"><article>{BOILERPLATE_HTML}</article></div>',
    "deep": "<div>" * 20_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(LAYOUTS[layout])
        == f"Flood\n{FIRST_PARAGRAPH}\nOk.\n{SECOND_PARAGRAPH}"
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = '<p> Caf&eacute;&nbsp;&amp;\n\t <a href="/">t<i>e</i>a</a> &lt;b&gt; &#x1F600; </p>'
    assert main_text(page) == "Café & tea <b> 😀"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w+", LAYOUTS["inserts"]) + [*"<>&/!?[\"'"]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_extract_main_text_populates_text_for_every_row(spark, as_if_large):
    sources = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        "plain",
        "plain",
        f"<p>{FIRST_PARAGRAPH}" * 30_000,
    ]
    rows = [(None, source, "replaced", "extra") for source in sources]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, html string, text string, article string"
    )
    texts = ["", "", "", "plain", "plain", "\n".join([FIRST_PARAGRAPH] * 30_000)]
    expected = [(None, source, text, "extra") for source, text in zip(sources, texts)]
    assert extract_main_text(pages_df).collect() == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_matches_sample_articles(spark, sample_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(part).split() for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        map(build_expected_row, pages)
    )

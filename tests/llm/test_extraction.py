"""Test main text extraction. All pages and reader comments are synthetic."""

import html
import re

import pytest

from pedalflow.llm import queries
from pedalflow.llm.extraction import extract_main_text, extract_page_text
from pedalflow.sources.tables import small_table
from tests.llm.support import (
    count_rows_by_value,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)

FIRST, SECOND, COMMENT = (generate_prose(seed, 70) for seed in (1, 2, 3))
MENU = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'
KEYWORDS = (
    "bikes helmets locks lights pumps tyres saddles pedals chains bells baskets racks"
)


def extract_text_blocks(page):
    return extract_page_text(page).split("\n\n")


def test_short_blocks_are_classified_by_neighbours_without_semantic_markup():
    page = f"""{MENU}<div>Sign in</div><div>{KEYWORDS}</div><h1>Title</h1><div>{FIRST}</div><div>Short.</div>
        <div>Also short.</div><div>{SECOND}</div><div>Print this</div>{MENU}<h2>More</h2><div>&copy; Example</div>"""
    assert extract_text_blocks(page) == [
        "Title",
        FIRST,
        "Short.",
        "Also short.",
        SECOND,
    ]


def test_keeps_borderline_block_only_when_adjacent_to_content():
    borderline = "It is one of the shorter paragraphs in the page, and it has a few of the usual words."
    assert extract_text_blocks(
        f"{MENU}<p>{borderline} 1{MENU}<p>{FIRST}<p>{borderline} 2{MENU}"
    ) == [FIRST, f"{borderline} 2"]


@pytest.mark.parametrize(
    "wrapper", ["article", "main", "div role=main", "div class=post-content", "div"]
)
def test_removes_boilerplate_that_resembles_prose(wrapper):
    page = f"""<body class="has-sidebar"><header><p>{COMMENT}</header><div id="cookieNotice">{COMMENT}</div>
        <{wrapper}><h1>Title</h1><p>{FIRST}<div class="ad slot">{COMMENT}</div><aside><p>{COMMENT}</aside>
        <form><label>{COMMENT}</label></form><p hidden>{COMMENT}<p>{SECOND}<span class=share>Share</span>
        </{wrapper.split()[0]}><section id="comments"><article><p>{COMMENT}</article></section>
        <footer>{COMMENT}</footer>"""
    assert extract_text_blocks(page) == ["Title", FIRST, SECOND]


@pytest.mark.parametrize("frame", ["div", "td", "section", "article"])
def test_detects_article_container_regardless_of_tag(frame):
    comments = f"<div><b>A reader</b><p>{COMMENT}</div>" * 3
    page = f"""<div class=a>{generate_prose(4, 20)}</div><{frame} class=b><h3>About</h3><p>{COMMENT}</{frame}>
        <{frame} class=c><h1>Title</h1><p>Short.<p>{FIRST}<div class=d>Buy the bell of the year</div>
        <section><h2>Part</h2><p>{SECOND}</section><p>End.</{frame}><{frame} class=e>{comments}</{frame}>"""
    assert extract_text_blocks(page) == [
        "Title",
        "Short.",
        FIRST,
        "Part",
        SECOND,
        "End.",
    ]


def test_article_spans_headline_and_containers_with_same_class():
    sections = "".join(
        f"<div class=part><h2>Part</h2><p>{text}</div>" for text in (FIRST, SECOND)
    )
    page = f"{MENU}<h1>Title</h1>{sections}<div><p>{COMMENT}<p>{COMMENT}</div>"
    assert extract_text_blocks(page) == ["Title", "Part", FIRST, "Part", SECOND]


def test_article_keeps_blocks_without_stop_words_but_drops_link_lists():
    page = f"<form><article><header><h1>T</h1></header><p>{KEYWORDS}<ul><li>a<li>b</ul>{MENU}<p>End.</article></form>"
    assert extract_text_blocks(page) == ["T", KEYWORDS, "a", "b", "End."]


def test_handles_entities_whitespace_scripts_and_unclosed_tags():
    page = """<title>No</title><style>p{}</style><article><p><b>A &amp;amp;\n\t B<i>C</i>&#233;&#x1F6B2;&nbsp;&lt;p&gt;
        <script>var t = "</p>";</script><!-- no --> 1 < 2<br>same<br> <br>next<![if x]><![bogus]><p>last &amp"""
    assert extract_text_blocks(page) == [
        "A &amp; BCé\U0001f6b2 <p> 1 < 2 same",
        "next",
        "last &",
    ]


@pytest.mark.parametrize(
    "tail", ['<a href="cut', "<!-- cut", "<a " * 50_000, "</x>" * 50_000], ids=range(4)
)
def test_handles_malformed_and_deeply_nested_markup(tail):
    assert extract_page_text("<div>" * 50_000 + FIRST + tail) == FIRST


def test_decodes_very_long_character_references():
    assert (
        extract_page_text(f"<p>{FIRST}&#{'9' * 5000};&#{'0' * 5000}65;") == FIRST + "�A"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", MENU),
        *[(3, "u", "<main>\U0001f6b2</main>")] * 2,
    ]
    long_text = "\n\n".join([FIRST] * 5000)
    rows.append((4, "u", f"<p>{FIRST}" * 5000))
    pages_df = with_conflicting_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    ).selectExpr("*", "1 AS text")
    assert count_rows_by_value(extract_main_text(pages_df)) == {
        (1, None, "", 0): 1,
        (None, "u", "", 0): 1,
        (2, "u", "", 0): 1,
        (3, "u", "\U0001f6b2", 1): 2,
        (4, "u", long_text, len(long_text)): 1,
    }
    assert extract_main_text(pages_df.limit(0)).isEmpty()
    misencoded_df = spark.sql(
        "SELECT 1L AS page_id, 'u' AS url, string(x'41E9') AS html"
    )
    assert extract_main_text(misencoded_df).first().text == "A\ufffd"


def test_corpus_extraction_matches_reference(spark, corpus):
    def extract_article_text(page):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_stored_rows(corpus, "pages", "page_id", "html")
    }
    assert (
        dict(queries.page_texts(spark, corpus).select("page_id", "text").collect())
        == expected
    )

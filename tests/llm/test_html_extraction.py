"""Tests for main text extraction from synthetic pages, per page and by host-level consensus."""

import html
import re

import pyarrow.parquet as pq
import pytest

from candlemill.llm.html_extraction import extract_main_text, select_consensus_paths
from candlemill.llm.page_layout import PageLayout
from candlemill.llm.queries import page_texts
from tests.llm.corpora import prose, with_conflicting_columns

INLINE_MARKUP = "Fish &amp; <a href='x>y'>chi</a>ps &#8364;5 a &lt; b"
ARTICLE_HTML = (
    f"<h1>A  title</h1><p>{prose(1, 30)}<p>{INLINE_MARKUP}\n{prose(2, 30)}</p>"
)
TEXT = f"A title\n{prose(1, 30)}\nFish & chips €5 a < b {prose(2, 30)}"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
OTHER_HTML = f"<p>{prose(3, 25)}</p>"


def make_pages(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def collect_extracted_texts(pages):
    texts = extract_main_text(pages, select_consensus_paths(pages))
    return [
        row[1:]
        for row in sorted(texts.select("page_id", "text", "by_consensus").collect())
    ]


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<title>x</title><script>a = '</p><p>no'</script><!-- <p>no</p> --><style>p {{}}</style>{ARTICLE_HTML}",
        f"<header><h1>Site</h1>{MENU_HTML}</header><main>{ARTICLE_HTML}</main><aside>{OTHER_HTML * 9}</aside><footer>{OTHER_HTML}",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{OTHER_HTML}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{OTHER_HTML}</table>",
        f"<DIV CLASS='row'><div class='col-8'>{ARTICLE_HTML}</div><div class='col-4'>{OTHER_HTML}</div></DIV>",
        f"<article>{ARTICLE_HTML}<div class=ad-slot>{OTHER_HTML}</div><form>{OTHER_HTML}</form><p hidden>no</p></article>",
        f"<div class='post'>{ARTICLE_HTML}<section id=comments><article>{OTHER_HTML * 9}</article></section></div>",
        f"<div class=cookie-notice>{OTHER_HTML}</div><form><div class='has-sidebar'><div id=content>{ARTICLE_HTML}",
        "<div class=post>"
        + ARTICLE_HTML.replace("</h1>", "</h1><div class=entry-content>")
        + f"</div></div><div>{OTHER_HTML}",
        f"<main><article>{ARTICLE_HTML}</article><section>{OTHER_HTML * 6}</section></main>",
        f"<div class=content-sidebar-wrap><main>{ARTICLE_HTML}</main></div><div class=legal>{OTHER_HTML}</div>",
        f"<div class=x><div>A title</div><div>{prose(1, 30)}</div><div>{INLINE_MARKUP} {prose(2, 30)}</div></div>{OTHER_HTML}",
        "<article><header>"
        + ARTICLE_HTML.replace("</h1>", "</h1>by me</header><section>")
        + "</section></article>",
    ],
)
def test_extracts_only_article_text_from_single_page(page):
    layout = PageLayout(page)
    assert layout.text_at(layout.best_path()) == TEXT


def test_host_consensus_selects_article_over_longer_sidebar(spark, no_broadcasts):
    def make_html(number, article):
        return (
            f"<div class='a n{number}'>{article}</div><div class='b'>{OTHER_HTML}</div>"
        )

    rows = [(f"https://News.example/{i}", make_html(i, ARTICLE_HTML)) for i in range(8)]
    rows += [
        ("http://news.example:80/x", make_html(99, "<p>Brief.</p>")),
        ("https://news.example/y", f"<main>{ARTICLE_HTML}"),
    ]
    rows += [("https://alone.example/", make_html(99, "<p>Brief.</p>"))]
    expected = [(TEXT, True)] * 8 + [
        ("Brief.", True),
        (TEXT, False),
        (prose(3, 25), False),
    ]
    assert collect_extracted_texts(make_pages(spark, rows)) == expected


def test_query_extracts_text_blocks_of_every_article(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    rows = page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_edge_case_rows(spark):
    long_text = prose(4, 100_000)
    cases = {
        None: "",
        "": "",
        MENU_HTML: "",
        "a < b": "a < b",
        "<div>" * 3000 + "deep": "deep",
        f"<p>{long_text}": long_text,
    }
    cases |= {
        "<p>cut <a href='": "cut",
        "<p>open<!-- comment": "open",
        "</div></p>stray": "stray",
        "<a " * 9000: "",
    }
    rows = [(url, page) for page in cases for url in (None, "no url", "no url")]
    pages = with_conflicting_columns(
        make_pages(spark, rows), "TEXT", "path", "_host", "host"
    )
    assert collect_extracted_texts(pages) == [(cases[page], False) for _, page in rows]


def test_consensus_keeps_all_tied_paths(spark):
    rows = [
        ("https://two.example/", f"<{tag}>{ARTICLE_HTML}</{tag}>")
        for tag in ("main", "article") * 2
    ]
    assert select_consensus_paths(make_pages(spark, rows)).collect() == [
        ("two.example", ["body article", "body main"])
    ]


def test_empty_table(spark):
    assert collect_extracted_texts(make_pages(spark, [])) == []

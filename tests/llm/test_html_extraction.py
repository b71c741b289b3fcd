"""Tests for main-text extraction on hand-written pages, held-out layouts and the sample pages."""

import html
import random
import re
import time

import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.html_blocks import text_blocks
from shoptrail.llm.html_examples import generate_labelled_pages
from shoptrail.llm.html_extraction import (
    default_classifier,
    extract_page_texts,
    train_block_classifier,
)
from tests.llm.corpus import generate_prose
from tests.shops import make_df, collect_sorted

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 45)
CHATTER = generate_prose(3, 70)
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{FIRST}<h2>Next</h2><p>Short one.</p><p>{SECOND}</p>"
)
ARTICLE_TEXT = f"The title\n\n{FIRST}\n\nNext\n\nShort one.\n\n{SECOND}"


@pytest.mark.parametrize(
    ("markup", "wanted"),
    [
        ("<p>a \n\t b<br>c</p><p> <b>bo</b>ld", ["a b c", "bold"]),
        (
            "<P>&lt;i&gt; &amp;amp; &#x1F600;&#233; &nosuch; 1 < 2",
            ["<i> &amp; 😀é &nosuch; 1 < 2"],
        ),
        ('<script>var t="</p>";</script>a<!-- <p> -->b<style>p{}</style>', ["ab"]),
        ("<a title='x > y' href=/>link</a><img alt=\"<p>\">", ["link"]),
        ('<p hidden>no<p>yes<span style="display: none">no</span>', ["yes"]),
        ("<title>no</title></div></b>text<p>cut <a href=", ["text", "cut"]),
        ("<![CDATA[x]]><?php ?><!DOCTYPE html>a<script>never closed", ["a"]),
        (f"&#{'9' * 5_000};", ["�"]),
    ],
)
def test_markup_is_flattened_into_blocks(markup, wanted):
    assert [block.text for block in text_blocks(markup)] == wanted


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
        f"<aside><p>{CHATTER}</aside><form><p>Sign up now</form></article>"
        f'<section id="comments"><article><p>{CHATTER}</article></section></main>'
        f"<footer><p>{CHATTER}</footer>",
        f'<body class="has-sidebar"><div class="cookie-bar">{CHATTER}</div><div id="content">'
        f'{ARTICLE_HTML}<div class="ad">{CHATTER}</div></div><div class="sidebar"><p>{CHATTER}</div>',
        f"<form><div><ul>{LINKS_HTML}</ul></div><article>{ARTICLE_HTML}</article><div>{CHATTER}</div></form>",
        f'<form><p>{CHATTER}<div id="content">{ARTICLE_HTML}</div></form>',
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><ul>{LINKS_HTML}</ul><div>© Example site</div>",
    ],
    ids=["semantic", "classes", "article in a form", "content in a form", "bare"],
)
def test_extracts_article_across_markup_styles(page):
    assert extract_page_texts([page], default_classifier()) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post comments-open">{ARTICLE_HTML}</article>',
        f'<article class="post topic-social">{ARTICLE_HTML}</article>',
        f'<div class="content-sidebar-wrap"><div class="entry-content">{ARTICLE_HTML}</div></div>',
        f'<div class="layout sidebar-right"><div id="content">{ARTICLE_HTML}</div></div>',
        f'<div class="sidebar-left">{ARTICLE_HTML}</div>',
        f"<main>{ARTICLE_HTML}</main><article><h3>Elsewhere</h3><p>{generate_prose(4, 15)}</article>",
    ],
    ids=["state", "topic", "wrapper", "layout", "nothing but a wrapper", "teaser"],
)
@pytest.mark.parametrize("furnished", [False, True], ids=["alone", "among furniture"])
def test_amount_of_prose_overrides_misleading_markup(page, furnished):
    if furnished:
        sidebar = f'<div class="sidebar"><div class="content"><p>{CHATTER}</div></div>'
        page = f'<nav>{LINKS_HTML}</nav>{page}{sidebar}<div id="comments"><p>{CHATTER * 9}</div>'
    assert extract_page_texts([page], default_classifier()) == [ARTICLE_TEXT]


@pytest.mark.parametrize("name", ["related-work", "side-effects"])
def test_sections_with_same_id_are_classified_by_word_count_and_link_density(name):
    sections = [
        f"<h2>More</h2><p>{CHATTER}",
        f"<h2>More</h2><ul>{LINKS_HTML}</ul>",
        "<p>Tell a friend",
    ]
    pages = [
        f'<article>{ARTICLE_HTML}<section id="{name}">{section}</section></article>'
        for section in sections
    ]
    expected = [f"{ARTICLE_TEXT}\n\nMore\n\n{CHATTER}", ARTICLE_TEXT, ARTICLE_TEXT]
    assert extract_page_texts(pages, default_classifier()) == expected


@pytest.mark.parametrize(
    "name", ["js-comments-holder", "newsletter-cta", "cookie-law-info"]
)
def test_removes_boilerplate_with_unusual_class_name(name):
    page = f'<main>{ARTICLE_HTML}<div class="{name}"><h3>Hello</h3><p>{CHATTER}</div></main>'
    assert extract_page_texts([page], default_classifier()) == [ARTICLE_TEXT]


def test_extracts_random_articles_in_full():
    rng = random.Random(1)
    pages = []
    expected_texts = []
    for _ in range(3_000):
        sizes = [
            round(300 ** rng.random() ** 2) for _ in range(rng.choice([1, 1, 2, 3, 9]))
        ]
        title, *paragraphs = (
            " ".join(["word"] * size) for size in [rng.randint(1, 9), *sizes]
        )
        advert, footer = ("word " * rng.randint(1, 15) for _ in range(2))
        article = f"<article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</article>"
        pages.append(
            f'<nav>{LINKS_HTML}</nav><div class="ad">{advert}</div>{article}<footer>{footer}'
        )
        expected_texts.append("\n\n".join([title, *paragraphs]))
    actual_texts = extract_page_texts(pages, default_classifier())
    assert [
        page
        for page, actual, expected in zip(pages, actual_texts, expected_texts)
        if actual != expected
    ] == []


def test_extracts_text_in_languages_without_spaces():
    first = "山水天地人日月星" * 31
    second = "春夏秋冬东南西北" * 31
    page = f"<ul>{LINKS_HTML}</ul><div>{first}</div><div>{second}</div><ul>{LINKS_HTML}</ul>"
    assert extract_page_texts([page], default_classifier()) == [f"{first}\n\n{second}"]


def test_boilerplate_only_page_returns_empty_text():
    page = f'<nav>{LINKS_HTML}</nav><div class="cookie-notice">{CHATTER}</div><footer>{FIRST}</footer>'
    assert extract_page_texts([page], default_classifier()) == [""]


def test_held_out_layouts_are_classified_accurately():
    pages = generate_labelled_pages(range(5_000, 5_150))
    texts = extract_page_texts([page for page, _ in pages], default_classifier())
    actual = {
        (i, block) for i, text in enumerate(texts) for block in text.split("\n\n")
    }
    expected = {
        (i, block) for i, (_, text) in enumerate(pages) for block in text.split("\n\n")
    }
    assert len(actual & expected) > 0.98 * len(actual | expected)


def test_trains_classifier_on_custom_labels_with_page_limit(spark):
    pairs = [
        (generate_prose(n, 1 + n % 6), generate_prose(n + 1, 50)) for n in range(20)
    ]
    pages = [
        ("<p>".join(["", *pair[::order]]), pair[0])
        for pair in pairs
        for order in (1, -1)
    ]
    labelled_df = make_df(spark, "html string, text string", [*pages, (None, None)])
    short_block_classifier = train_block_classifier(labelled_df, max_pages=30)
    assert extract_page_texts([f"<p>Just this<p>{FIRST}"], short_block_classifier) == [
        "Just this"
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "</i>",
        "<b><p>x",
        "<a ",
        '<a b="',
        "<!--",
        "<",
        "&",
        "<li>",
        "<div class=ad>x",
    ],
)
def test_adversarial_pages_take_linear_time(unit):
    classifier = default_classifier()
    start_time = time.process_time()
    extract_page_texts([unit * 30_000], classifier)
    assert time.process_time() - start_time < 10


def test_query_returns_exact_article_text(spark, small_shop):
    expected = []
    for page in pq.read_table(f"{small_shop}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(queries.page_texts(spark, small_shop)) == sorted(expected)

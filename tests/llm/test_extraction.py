"""Tests for main text extraction from HTML. All pages are synthetic."""

import pytest

from corpuslake.llm.extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from corpuslake.llm.html_blocks import text_blocks
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_df, prose

FIRST = prose(1, 40) + "."
SECOND = prose(2, 40) + "."
UNRELATED_TEXT = prose(3, 60) + "."
MENU = "<ul>" + "<li><a href='/x?a>b'>Home</a>" * 4 + "</ul>"
PAGE = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style>
<script>if (a<b) write("</p><p>{UNRELATED_TEXT}")</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav>{MENU}</nav><div id="cookie-notice"><p>{UNRELATED_TEXT}</div>
<ARTICLE><header><h1><a href="/">Fish &amp; chips</a></h1></header><p>{FIRST}<!-- <p>{UNRELATED_TEXT} -->
<div class="ad slot"><p>{UNRELATED_TEXT}</p></div><p>Un<b>bro</b>ken<br>lines,\n\t&lt;p&gt;&nbsp;&#233;
<p hidden>{UNRELATED_TEXT}<p>{SECOND}<form><label>Mail</label><input><button>Go</button></form>
<section class="comments"><article><p>{UNRELATED_TEXT}</p></article></section></ARTICLE>
<aside><p>{UNRELATED_TEXT}</p></aside><div>{UNRELATED_TEXT}</div><footer>{UNRELATED_TEXT}</footer></body></html>"""
ARTICLE = f"Fish & chips {FIRST} Unbroken lines, <p> é {SECOND}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (PAGE, ARTICLE),
        (
            f"<div>{MENU}</div><div><p>{FIRST}<p>{SECOND}</div><div>{MENU}",
            f"{FIRST} {SECOND}",
        ),
        (f"<form><nav>{MENU}</nav><div id=content><p>{FIRST}</div></form>", FIRST),
        ("<main>1 < 2 </b></div> &#x110000; <a href='never closed", "1 < 2 �"),
        ("<main>kept<script>never closed", "kept"),
        ("<main>kept<!-- never closed", "kept"),
        (f"<main>&#{'9' * 5000};", "�"),
        ("<main>" + "<div>x" * 20_000, " ".join("x" * 20_000)),
        (FIRST, FIRST),
    ],
    ids=range(9),
)
def test_extracts_only_article_text(html, text):
    assert extract_page_text(html) == text


BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
STORY = f"<h1>Title</h1>{BODY}"
NOTE = f"<p>{prose(5, 18)}.</p>"
POSTS = f"<div><div><a href=/u>ann</a> 2 May</div><p>{UNRELATED_TEXT}</p></div>" * 5
LAYOUTS = {
    "wrapper named after its sidebar": (
        f"<div class='layout sidebar-left'><article>{STORY}</article><aside>{NOTE}</aside></div>"
    ),
    "article named after its comments": f"<article class='post comments-open'>{STORY}</article>",
    "camel case": f"<main><div id=cookieBanner>{NOTE}</div>{STORY}<div class=userComments>{NOTE}",
    "generated names": (
        f"<div class=x1>{NOTE}</div><div>{MENU}</div><div class=x2><div class=x3>{STORY}</div>"
        f"<div class=x4><h3>About</h3><p>{UNRELATED_TEXT}</p></div></div><div class=x5>{NOTE}</div>"
    ),
    "nameless comments": f"<div><div>{STORY}</div><div><h3>5 replies</h3>{POSTS}</div></div>",
    "nameless comments in the article": f"<article>{STORY}<h3>5 replies</h3>{POSTS}</article>",
    "more in main": f"<main><article>{STORY}</article><section><h2>Views</h2><p>{UNRELATED_TEXT}</section>",
    "nested article": f"<article>{STORY}<section><article><p>{UNRELATED_TEXT}</article></section></article>",
    "teaser": f"<article><h2>Next</h2><p>{UNRELATED_TEXT * 9}</article><article>{STORY}</article>",
    "named header": f"<article><div class=entry-header><h1>Title</h1>By Ann</div><div>{BODY}</div>",
    "table": f"<table><tr><td>{MENU}</td><td>{STORY}</td><td>{NOTE}</td></tr></table>",
    "hidden span": f"<article><h1>Ti<span hidden>x</span>t<svg><g>y</g></svg>le</h1>{BODY}",
    "sidebar in the content": (
        f"<div id=content><div class=a>{STORY}</div><div class=b><h3>More</h3>{MENU}{NOTE}</div>"
    ),
    "split around an advert": (
        f"<div class=k><h1>Title</h1><p>{FIRST}</div><div class=ad>{NOTE}</div>"
        f"<div class=k><p>{SECOND}</div><div class=z><p>{UNRELATED_TEXT}</div>"
    ),
    "headline known by the title": (
        f"<title>Title | Site</title><div><h1>Site</h1>{NOTE}</div><div><h2>Title</h2>{BODY}</div>"
    ),
    "headline above the article": f"<title>Title</title><h1>Title</h1><article>{BODY}</article>",
    "form around a nameless page": f"<form><div>{MENU}</div><div>{STORY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_finds_article_with_missing_or_misleading_markup(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize("box", ["article", "main", "div"])
def test_article_includes_sections_lists_tables_and_code(box):
    html = f"""<{box}><h1>Title</h1><section><h2>One</h2>{BODY}<ul><li>a<li>b</ul>
    <table><tr><td>c<td>d<tr><td>e<td>f</table><pre>x <span class=comment># y</span></pre></section>
    <section><h2>Two</h2><p>{UNRELATED_TEXT}</section></{box}><footer>{NOTE}</footer>"""
    assert (
        extract_page_text(html)
        == f"Title One {FIRST} {SECOND} a b c d e f x # y Two {UNRELATED_TEXT}"
    )


def test_boilerplate_only_page_returns_empty_text():
    boilerplate = f"<header><h1>Site</h1>{NOTE}</header><div class=cookies><div class=content>{NOTE}</div>"
    assert (
        extract_page_text(
            f"{boilerplate}</div><article><h1></h1></article><footer>{UNRELATED_TEXT}</footer>"
        )
        == ""
    )


def test_adjacent_blocks_correct_false_positives_and_negatives():
    menu_with_prose = f"<li><a href=/>One</a><li>{prose(4, 20)}.<li><a href=/>Two</a>"
    html = (
        f"<div><ul>{menu_with_prose}</ul></div><div><p>{FIRST}<p>Yes<p>{SECOND}</div>"
    )
    block_predictions = [
        log_odds > 0 for log_odds in BlockClassifier().log_odds(text_blocks(html))
    ]
    assert block_predictions == [False, True, False, True, False, True]
    assert extract_page_text(html) == f"{FIRST} Yes {SECOND}"


def test_classifier_trained_on_semantic_markup_generalizes_to_plain_pages(spark):
    page = (
        f"<nav>{MENU}</nav><article>{'<div>Short lines of verse.</div>' * 9}</article>"
    )
    rows = [(1, page), (1, page), (None, None), (3, ""), (4, PAGE)]
    pages_df = make_df(spark, rows, "page_id bigint, html string")
    classifier = fit_block_classifier(pages_df)
    verse = "Another line of verse."
    assert (extract_page_text(verse), extract_page_text(verse, classifier)) == (
        "",
        verse,
    )

    poem = " ".join(["Short lines of verse."] * 9)
    expected = [(1, poem), (1, poem), (None, ""), (3, ""), (4, ARTICLE)]
    extracted_df = extract_main_text(pages_df, classifier).drop("html")
    assert_rows_equal(
        extracted_df, [(page_id, text, len(text)) for page_id, text in expected]
    )


def test_duplicate_pages_do_not_affect_training(spark):
    pages = [(PAGE,), (LAYOUTS["teaser"],)]
    unique_df, duplicated_df = (
        make_df(spark, rows, "html string") for rows in (pages, pages + pages[:1] * 50)
    )
    assert (
        fit_block_classifier(duplicated_df)
        == fit_block_classifier(unique_df)
        != BlockClassifier()
    )

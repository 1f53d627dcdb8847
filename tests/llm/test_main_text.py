"""Tests for main text extraction on synthetic pages with known article text."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarebook.llm import queries
from tarebook.llm.main_text import (
    TokenWeights,
    find_max_sum_region,
    extract_main_text,
    fit_weights,
    with_main_text,
)
from tests.llm.corpora import collect_by_id, generate_text, add_conflicting_columns

MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(8)) + "</ul>"
)
AD_HTML = '<div class="ad">Buy now</div>'
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article>{article}</article>"
    "<section><article><p>{noise}</p></article></section></main><aside>{noise}</aside><footer>{noise}</footer>",
    "named": '<form><div class="page has-sidebar"><div id="cookieNotice">{noise}</div><div class="main-menu">{menu}'
    '</div><div>{article}</div><div class="comments"><p>{noise}<p>{noise}</div></div></form>',
    "bare": "<div><div>{menu}</div></div><div><div>{article}</div></div>"
    "<div><div>{menu}</div><div>Fine print</div></div>",
}


def build_page(layout, seed):
    title, first, second, noise = (
        generate_text(4 * seed + part, n_words)
        for part, n_words in enumerate([5, 60, 40, 90])
    )
    article = f'<h1>{title}</h1>\n<p>{first} <a href="#">A <b>li</b>nk</a>{AD_HTML}<p>{second}<p>The end.'
    body = LAYOUTS[layout].format(menu=MENU_HTML, article=article, noise=noise)
    return (
        f"<title>Title</title><script>x = '<p>';</script>{body}",
        f"{title} {first} A link {second} The end.",
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_sum_region_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_sum_region(scores)]) == max(sums)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(queries.page_articles(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))


@pytest.mark.parametrize(
    "columns", [["html"], ["html", "main_text"]], ids=["self-labelled", "labelled"]
)
def test_weights_generalize_to_held_out_pages_of_every_layout(spark, columns):
    labelled = [build_page(layout, seed) for layout in LAYOUTS for seed in range(10)]
    weights = fit_weights(
        spark.createDataFrame(labelled, ["html", "main_text"]).select(columns)
    )
    assert all((weights.score(kind) < 0) == kind[1] for kind in weights.counts)
    for page, article in (
        build_page(layout, seed) for layout in LAYOUTS for seed in range(50, 55)
    ):
        assert extract_main_text(page, weights) == article


STORY_LAYOUTS = [
    "<article><h1>{title}</h1><p>{first}</article><article><p>{second}</article>",
    "<main><article><p>{title}<p>{first}</article>"
    + AD_HTML
    + "<article><p>{second}</article></main>",
    "<main><h1>{title}</h1><p>{first}<p>{second}</main><article><p>{teaser}</article>",
    "<article><h1>{teaser}</h1></article><main><h2>{title}</h2><p>{first}<p>{second}</main>",
    "<main><h1>{title}</h1><p>{first}<p>{second}<article><p>{teaser}</article></main>",
    "<main><p>{teaser}<article><h1>{title}</h1><p>{first}<article><p>{second}</article></article></main>",
]


def build_story_page(layout, seed):
    title, first, second, teaser = (
        generate_text(4 * seed + part, n_words)
        for part, n_words in enumerate([5, 60, 40, 12])
    )
    body = layout.format(title=title, first=first, second=second, teaser=teaser)
    return (
        f"<div>{MENU_HTML}</div>{body}<div>Fine print</div>",
        f"{title} {first} {second}",
    )


def test_extracts_full_story_across_sibling_articles_and_excludes_teasers(spark):
    pages = [
        build_story_page(layout, seed)[:1]
        for layout in STORY_LAYOUTS
        for seed in range(10)
    ]
    held_out = {layout: build_story_page(layout, 50) for layout in STORY_LAYOUTS}
    for weights in (
        TokenWeights(),
        fit_weights(spark.createDataFrame(pages, ["html"])),
    ):
        assert [
            layout
            for layout, (page, story) in held_out.items()
            if extract_main_text(page, weights) != story
        ] == []


def test_labels_disambiguate_article_elements(spark):
    layout = "<article><h1>{teaser}</h1><p>{teaser} {teaser}</article><div><article>{title} {first} {second}</article>"
    labelled = [build_story_page(layout, seed) for seed in range(20)]
    weights = fit_weights(spark.createDataFrame(labelled, ["html", "main_text"]))
    page, story = build_story_page(layout, 50)
    assert (
        extract_main_text(page, weights)
        == story
        != extract_main_text(page, TokenWeights())
    )


def test_labels_change_extracted_region(spark):
    def build_listing_page(seed):
        lines = [generate_text(10 * seed + line, 3) for line in range(10)]
        return "".join(
            f"<div>{line}</div>" for line in lines
        ) + f"<p>{generate_text(seed, 30)}</p>", " ".join(lines)

    weights = fit_weights(
        spark.createDataFrame(
            list(map(build_listing_page, range(100))), ["html", "main_text"]
        )
    )
    page, article = build_listing_page(777)
    assert (
        extract_main_text(page, weights)
        == article
        != extract_main_text(page, TokenWeights())
    )


def test_handles_malformed_duplicate_and_very_long_pages(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Only a menu</nav><!-- and a remark -->", ""),
        ("plain\n\ttext", "plain text"),
        ("<P>a&amp;b &#x41;&eacute;&nbsp;1 < 2<BR>next</b></div>", "a&b Aé 1 < 2 next"),
        (
            "<p>kept<span hidden>no</span><![odd]> <i style='display: none'>no</i>&#"
            + "0" * 5000
            + "65;",
            "kept A",
        ),
        ("<p>cut off " + "<a " * 30_000, "cut off"),
        ("<p>cut off <!-- in a remark", "cut off"),
        ("<p>first tie</p>" + "<div></div>" * 9 + "<p>second tie</p>", "first tie"),
        ("<div>" * 20_000 + f"<p>{long_text}", long_text),
    ] * 2
    pages = add_conflicting_columns(
        spark.createDataFrame(cases, "html string, expected string"), "text"
    )
    assert all(
        row.text == row.expected
        for row in with_main_text(pages, fit_weights(pages)).collect()
    )
    assert with_main_text(pages.limit(0), fit_weights(pages.limit(0))).collect() == []

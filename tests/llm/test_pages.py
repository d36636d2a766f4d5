"""Tests for main text extraction from web pages. All pages and URLs are synthetic."""

import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import generate_text, with_conflicting_columns
from tieout.llm.pages.dom import LABEL_ATTRIBUTE, parse
from tieout.llm.pages.extraction import (
    extract_main_text,
    fit_pages,
    predict_main_texts,
    derive_node_states,
    train_extractor,
)
from tieout.llm.pages.features import Forest
from tieout.llm.pages.layouts import generate_starter_pages
from tieout.llm.pages.tree_model import CONTENT, sum_product
from tieout.sources.tables import create_local_df

FIRST = generate_text(1, 45)
SECOND = generate_text(2, 30)
ASIDE = generate_text(3, 40)
ARTICLE_HTML = (
    f"<h1>A headline</h1><p>{FIRST}<p>Yes.</p><p>{SECOND} <a href='/x'>one link</a></p>"
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a><li><a href=/us>About</a></ul>"

LAYOUTS = {
    "semantic": f"""<header><a href=/>Site</a><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <div class="ad-slot">{ASIDE}</div><form><label>Mail</label><button>Join</button></form></article>
        <section id="comments"><h2>Replies</h2>{f"<article><p>{ASIDE}</p></article>" * 9}</section></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""",
    "named": f"""<div id="cookieBanner"><p>{ASIDE}</p></div>
        <div class="page has-sidebar"><div class=topMenu>{NAV_LINKS_HTML}</div>
        <div class="entry-content">{ARTICLE_HTML}<p style="display: none">{ASIDE}</p></div>
        <div class="comment-list"><div><p>{ASIDE}</p><p>{ASIDE}</p></div></div><div class="widget">{ASIDE}</div></div>
        <div role=contentinfo>All rights reserved</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div><a href=/>Imprint</a> | <a href=/>Terms</a></div>",
    "flat": f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{ASIDE}</footer>",
    "alone": ARTICLE_HTML,
    "qualified names": f"""<div class="layout-with-sidebar"><article class="post has-comments category-ads">
        {ARTICLE_HTML.replace("h1", "h2")}</article><div class=sidebar>{ASIDE}</div></div>""",
    "compound names": f"""<div id=topnav>{NAV_LINKS_HTML}</div><div id=maincontent>{ARTICLE_HTML}<div class=sharebar>Tell all</div>
        </div><div id=usercomments><p>{ASIDE}<p>{ASIDE}</div><div id=sitefooter><p>{ASIDE}</div>""",
    "custom elements": f"""<site-header>Daily news {NAV_LINKS_HTML}</site-header><div>{ARTICLE_HTML}</div>
        <comment-list><p>{ASIDE}</p><p>{ASIDE}</p></comment-list><site-footer><p>{ASIDE}</p></site-footer>""",
    "labelled regions": f"""<main>{ARTICLE_HTML}<section aria-label="Reader comments"><p>{ASIDE}</section></main>""",
    "headed regions": f"""<main>{ARTICLE_HTML}<section><h2>3 Comments</h2>{f"<div><p>{ASIDE}</div>" * 3}</section></main>""",
    "stray prose": f"<div>{NAV_LINKS_HTML}</div><main><article>{ARTICLE_HTML}</article><div><p>{ASIDE}<p>{ASIDE}</div></main>",
    "misnamed wrapper": f"""<div class=site-header><h1>Site</h1></div>
        <div class=content-sidebar-wrap><main>{ARTICLE_HTML.replace("h1", "h2")}</main><aside>{ASIDE}</aside></div>""",
    "article header": f"""<div class=app__topbar>{NAV_LINKS_HTML}</div>
        <div class=article><div class=article__header>{ARTICLE_HTML.replace("</h1>", "</h1></div>")}</div>""",
    "interrupted": f"""<nav>{NAV_LINKS_HTML}</nav><div class=story>
        {ARTICLE_HTML.replace("Yes.</p>", f"Yes.</p></div><div class=ad>{ASIDE}</div><div class=story>")}</div>""",
    "open anchor": f"<nav>{NAV_LINKS_HTML}</nav><div class=content><a name=top>{ARTICLE_HTML}</div>",
}

# Article fragments whose markup resembles boilerplate.
BOILERPLATE_LOOKALIKES = [
    "<pre><code>x = 1 <span class='token comment'># the first value</span></code></pre>",
    "<h2 class=section-header>Second part</h2>",
    "<table><tr class=header><th>Name<th>Size<tr><td>a<td>1</table>",
    f"<p class='margin-bottom-2 overflow-hidden'>{ASIDE}</p>",
    "<p><a href=/report>the full report</a></p>",
    f"<section><h2>Comments on the method</h2><p>{ASIDE}</p></section>",
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def extract_all_text(html):
    tree = parse(html)
    return tree.text_of([True] * len(tree.parents))


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(pages(spark, []))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>un<b>bro</b>ken<span class=text>ly</span></p>next<br>line<hr>end",
            "unbrokenly next line end",
        ),
        ("a &amp;lt; b &copy &#x1F600; &#233;&nbsp;\n\t z", "a &lt; b © 😀 é z"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
        (
            '<TITLE>t</TITLE><script>"</p>" < 1</SCRIPT ><style>p{}</style>a<!-- <p>b -->c<![if x]><?pi?>',
            "ac",
        ),
        (
            "<a title=\"1 > 0\" href=x>1 < 2</a> <img alt='>'>and</div>so",
            "1 < 2 and so",
        ),
        ("cut <p class='off", "cut"),
        ("cut <script>var a", "cut"),
        ("cut <!-- off", "cut"),
    ],
)
def test_strips_markup_and_decodes_entities(html, text):
    assert extract_all_text(html) == text


def test_sum_product_matches_enumeration():
    forest = Forest.of([parse("<div><p>a</p>b</div>"), parse("c")])
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 7))
    edge_weights = rng.normal(size=(3, 3))
    children = np.concatenate(forest.levels[1:])
    marginals = np.zeros((3, 7))
    edge_counts = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        state_pairs = states[forest.parents[children]], states[children]
        weight = np.exp(
            scores[states, range(7)].sum() + edge_weights[state_pairs].sum()
        )
        marginals[states, range(7)] += weight
        np.add.at(edge_counts, state_pairs, weight)
    actual_marginals, actual_edge_counts = sum_product(forest, scores, edge_weights)
    assert actual_marginals == pytest.approx(marginals / marginals[:, 0].sum())
    assert actual_edge_counts == pytest.approx(edge_counts / marginals[:, 0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(model, layout):
    assert predict_main_texts(model, [LAYOUTS[layout]]) == [
        f"A headline {FIRST} Yes. {SECOND} one link"
    ]


@pytest.mark.parametrize(
    "part", BOILERPLATE_LOOKALIKES, ids=range(len(BOILERPLATE_LOOKALIKES))
)
def test_preserves_article_content_resembling_boilerplate(model, part):
    article = f"<article><h1><a href=/this>A headline</a></h1><p>{FIRST}</p>{part}<p>{SECOND}</p></article>"
    assert predict_main_texts(
        model, [f"<nav>{NAV_LINKS_HTML}</nav>{article}<footer>{ASIDE}</footer>"]
    ) == [extract_all_text(article)]


def test_exact_match_accuracy_on_held_out_layouts(model):
    held_out = generate_starter_pages(700)[400:]
    expected_texts = [
        tree.text_of((derive_node_states(tree) == CONTENT).tolist())
        for tree in map(parse, held_out)
    ]
    actual_texts = predict_main_texts(
        model, [re.sub(f'{LABEL_ATTRIBUTE}="[a-z]+"', "", html) for html in held_out]
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(actual_texts, expected_texts)
            ]
        )
        >= 0.95
    )


def test_learns_site_specific_layout_from_labelled_pages(model):
    def make_page(seed, label=""):
        return f"<div>{generate_text(-seed, 50)}</div><aside class=promo {label}><p>{generate_text(seed, 20)}</p></aside>"

    site_model = fit_pages(
        [make_page(seed, f"{LABEL_ATTRIBUTE}=yes") for seed in range(1, 20)]
    )
    assert (
        predict_main_texts(site_model, [make_page(99)])
        == [generate_text(99, 20)]
        != predict_main_texts(model, [make_page(99)])
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, "a", None),
        (2, None, ""),
        (3, "c", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (None, "d", "<article><p>é😀</article>"),
    ]
    rows += [(5, "e", f"<article><p>{long_text}</p>{'<p>on' * 20_000}")] * 2
    rows += [
        (6, "f", f"<article>{'<div>' * 3000}<p>{FIRST}"),
        (7, "g", "<a b='" * 50_000),
    ]
    pages_df = pages(spark, rows)
    actual = extract_main_text(pages_df, train_extractor(pages_df)).collect()
    expected_texts = ["", "", "", "é😀", *[long_text + " on" * 20_000] * 2, FIRST, ""]
    assert list(map(tuple, actual)) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert extract_main_text(pages(spark, []), model).collect() == []

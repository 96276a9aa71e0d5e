"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repocensus.llm import html_extraction, queries
from repocensus.llm.decision_tree import fit_decision_tree
from repocensus.llm.html_blocks import extract_text_blocks
from repocensus.llm.html_examples import generate_labelled_pages
from repocensus.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import (
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

ARTICLE = [
    "A title",
    generate_prose(1, 6),
    "Yes.",
    "A heading",
    generate_prose(2, 4),
    "first item",
    generate_prose(3, 5),
]
BODY = "<h1>{}</h1><p>{}<p>{}<h2>{}</h2><p>{}</p><ul><li>{}</ul><p>{}</p>".format(
    *ARTICLE
)
LINKS = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Shop</a></ul>"
)
COMMENT = f"<div><div><a href=/u>Reader</a></div><p>{generate_prose(4, 4)}</p></div>"

LAYOUTS = {
    "elements": f"""<header><h1><a href=/>Site</a></h1><p>{generate_prose(5, 1)}</p></header>
        <nav>{LINKS}</nav><main><article>{BODY}<footer>Filed under things</footer></article>
        <section class="comments"><h2>Replies</h2><article>{COMMENT * 9}</article></section></main>
        <aside><p>{generate_prose(6)}</aside><form><p>{generate_prose(7, 2)}</form><footer>{generate_prose(8, 3)}</footer>""",
    "classes": f"""<body class="has-sidebar"><form id="page">
        <div class="cookieBanner">{generate_prose(5, 3)}</div>
        <div id="main-menu">{LINKS}</div>
        <div class="wrap with-sidebar"><div class="post-body">{BODY}
        <div class="ad-slot">{generate_prose(6, 2)}</div></div><div id="sidebar"><p>{generate_prose(7, 3)}</div></div>
        <div id="comments">{COMMENT}</div><div id="footer">{generate_prose(8, 1)}</div></form>""",
    "bare": f"""<div>{LINKS}</div><div>{generate_prose(5, 2)}</div>
        <div><div>{BODY}</div><div>{LINKS}</div></div>
        <div><h3>3 replies</h3>{COMMENT * 3}</div><div><p>{generate_prose(8, 1)}</p></div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Site</a> | <a href=/b>Shop</a><tr><td>{LINKS}
        <td>{BODY}<tr><td colspan=2>{generate_prose(8, 1)}</table>""",
}

TITLE = BODY[: BODY.index("<p>")]
REST = BODY[BODY.index("<p>") :]
NOISE = generate_prose(9, 2)
THREAD = f"<div id=comments>{COMMENT * 20}</div>"
MISLEADING_LAYOUTS = {
    "title in a header": f"<nav>{LINKS}</nav><div><header>{TITLE}</header>{REST}</div>",
    "title in an entry header": f"""<nav>{LINKS}</nav><div><div class=entry-header>{TITLE}</div>
        <div class=entry-content>{REST}</div></div><footer>{NOISE}</footer>""",
    "title as a link": f"<nav>{LINKS}</nav><article><h1><a href=/>A title</a></h1>{REST}</article>",
    "subjects as classes": f"<article class='category-social tag-search'>{BODY}</article>{THREAD}",
    "wrapper named after its sidebar": f"""<div class=has-sidebar><article>{BODY}</article>
        <aside>{NOISE}</aside></div>{THREAD}""",
    "inline adverts": f"""<article>{TITLE} <ins class=adsbyexample>{NOISE}</ins>{REST}
        <span class=ad><span>Buy</span> {NOISE}</span></article>""",
    "labels for screen readers": f"""<div role=main>{BODY}<div aria-label=Advertisement>{NOISE}
        </div><div aria-hidden="true">{NOISE}</div></div>""",
    "names run together": f"""<div id=maincontent>{BODY}<div class=adbox>{NOISE}</div>
        <div id=commentlist><p>{NOISE}</div></div><div id=sitefooter>{NOISE}</div>""",
    "sharing links": f"""<div>{LINKS}</div><div>{BODY}
        <div>Share: <a href=/1>One</a> <a href=/2>Two</a></div></div>""",
    "no element around the article": f"<body><nav>{LINKS}</nav>{BODY}<footer>{LINKS}</footer>",
}


@pytest.fixture(scope="module")
def classifier():
    return html_extraction.fit_block_classifier(generate_labelled_pages())


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a<B>b</b> \n\t c<br>d<p>e<br> <br>f<hr>g", ["ab c d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp;& 1 < 2",
            ["<p> &amp; ééé & 1 < 2"],
        ),
        (
            "a<script>x = '</p><p>'</SCRIPT >b<style>p {}</style><!-- <p>c -->d<!-->e",
            ["abde"],
        ),
        (
            "<title>t</title><a title='a > b' href=\">\">link</a><script>never closed",
            ["link"],
        ),
        ("<p>a<button>no</button><svg/>b<svg><text>no</text></svg>c</p>", ["abc"]),
        (
            "<div hidden>no</div><div style='display: none'><p>no</div>yes</span></div>",
            ["yes"],
        ),
        ("<p>a<span hidden>n<span>o</span>t</span>b<span hidden>no<p>c", ["ab", "c"]),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_flattens_markup_into_text_blocks(page, expected):
    assert extract_text_blocks(page)[0] == expected


def test_block_features_include_neighbour_word_count_and_link_density():
    _, features = extract_text_blocks(
        "<li><a href=/>one</a><p>two <a href=/>linked</a> of four<p>x y"
    )
    assert features[1, :6].tolist() == [4, 0.25, 1, 1, 2, 0]


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a href='", "<!--", "</p>", "<", '<p a="', "<h1>x</h1>"]
)
def test_handles_adversarial_pages_in_linear_time(unit, classifier):
    start = time.process_time()
    main_text(unit * 50_000, classifier)
    assert time.process_time() - start < 10


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=&'\" x", *re.findall("<[^>]+>", "".join(LAYOUTS.values()))]
        )
    )
)
def test_handles_malformed_html(classifier, fragments):
    assert "\n\n" not in main_text("".join(fragments), classifier)


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(1).integers(0, 10, (2000, 3))
    labels = (features[:, 0] > 6) & (features[:, 2] <= 2)
    tree = fit_decision_tree(
        features[:1000], labels[:1000], max_depth=5, min_leaf=1, split_cost=1
    )
    assert (
        len(tree.label) == 5 and (tree.predict(features[1000:]) == labels[1000:]).all()
    )


def test_classifier_accuracy_on_held_out_pages(classifier):
    is_correct = []
    for page, content in generate_labelled_pages(200, seed=99):
        texts, features = extract_text_blocks(page)
        is_correct += list(
            classifier.predict(features) == np.isin(texts, content.split("\n"))
        )
    assert np.mean(is_correct) > 0.98


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout, classifier):
    assert main_text(LAYOUTS[layout], classifier).split("\n") == ARTICLE


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_article_despite_misleading_markup(layout, classifier):
    assert main_text(MISLEADING_LAYOUTS[layout], classifier).split("\n") == ARTICLE


def test_neighbour_features_separate_labels_from_short_paragraphs_in_flat_html(
    classifier,
):
    links = "<p>See also" + "<p><a href=/>a page</a>" * 3
    article = ["A title", generate_prose(1, 4), "Quite so.", generate_prose(2, 4)]
    page = "{0}<h1>{1}</h1><p>{2}<p>{3}<p>{4}{0}".format(links, *article)
    assert main_text(page, classifier).split("\n") == article


@pytest.mark.parametrize(
    "page", ["Hello there", "<p>Hello there</p>", "<h1>Hello there</h1>"]
)
def test_treats_single_block_as_main_text(page, classifier):
    assert main_text(page, classifier) == "Hello there"


def test_boilerplate_only_page_has_no_main_text(classifier):
    page = f"<header><h1>Site</h1></header><nav>{LINKS}</nav><footer>{NOISE}</footer>"
    assert main_text(page, classifier) == ""


def test_extracts_exact_article_text_from_sample(spark, corpus_dir):
    expected = []
    for page_id, url, page in read_parquet_rows(corpus_dir, "pages"):
        article = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        blocks = [
            re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, corpus_dir), expected)


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark):
    paragraphs = [generate_prose(seed, 3) for seed in range(5000)]
    long_page = f"<article><p>{'<p>'.join(paragraphs)}"
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", f"<nav>{LINKS}")] * 2,
        (3, "u", long_page),
    ]
    pages = with_conflicting_columns(table(spark, "pages", rows)).withColumnRenamed(
        "key", "text"
    )
    expected = [(None, ""), (1, ""), (2, ""), (2, ""), (3, "\n".join(paragraphs))]
    assert_rows(extract_main_text(pages).select("page_id", "text"), expected)
    assert_rows(extract_main_text(table(spark, "pages", [])), [])


def test_trains_classifier_on_custom_labels(spark):
    labelled_pages = [
        (page, "Home\nAbout us\nShop") for page in LAYOUTS.values()
    ] * 9 + [(None, None)]
    tree = html_extraction.train_block_classifier(
        table(spark, "html string, main_text string", labelled_pages)
    )
    assert main_text(LAYOUTS["classes"], tree) == "Home\nAbout us\nShop"

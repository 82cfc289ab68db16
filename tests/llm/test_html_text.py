"""Tests for main-content extraction from HTML. All pages except the input dataset are synthetic."""

import html
import math
import re
from statistics import mean, pvariance

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from tests.helpers import make_df, rows
from tests.llm.corpus import (
    collect_as_dict,
    read_input_as_dict,
    random_text,
    with_conflicting_columns,
)
from tradelake.llm import html_text, queries
from tradelake.llm.html_lines import parse_lines
from tradelake.llm.html_text import (
    extract_article_text,
    dense_lines,
    extract_pages,
    smooth_ratios,
    compute_tag_ratios,
)

ONE = random_text(1, 60)
TWO = random_text(2, 45)
OTHER = random_text(3, 30)
BODY = f"<p>{ONE}</p><h2>More</h2><p>{TWO}</p><p>End.</p>"
TEXT = f"Title {ONE} More {TWO} End."
REMAINING_BODY = BODY.removeprefix(f"<p>{ONE}</p>")
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in random_text(4, 12).split()
    )
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader</b><p>{random_text(seed, 25)}</p></div>" for seed in range(10, 22)
)
HTML_FRAGMENTS = [
    " ",
    *"< > </ <![ <!-- <? &# p div a nav br script x = ' ; <div> <section> <h1> </div> <td>".split(),
]
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1></header>{BODY}"
    f"<footer>{OTHER}</footer></article><aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
    "named": f'<div class="cookieNotice">{OTHER}</div><div class="post has-sidebar"><h1>Title</h1>{BODY}'
    f'<div class="ad-slot">{OTHER}</div><section id="comments">{COMMENTS}</section><form>{OTHER}</form></div>',
    "unnamed": f"<div>{OTHER}</div><div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div>{COMMENTS}</div>"
    f"<div>{MENU}</div><div>{OTHER}</div>",
    "headline apart": f'<div>{MENU}</div><h1>Title</h1><div class="a">{BODY}{MENU}</div><div class="b">{OTHER}</div>',
    "in parts": f'<h1>Title</h1><div class="part"><p>{ONE}</p></div><div class="x">{OTHER}</div>'
    f'<div class="part"><h2>More</h2><p>{TWO}</p><p>End.</p></div>{MENU}',
    "in sections": f"<div><h1>Title</h1><section><p>{ONE}</p></section><section><h2>More</h2><p>{TWO}</p></section>"
    f"<p>End.</p></div><div>{MENU}</div>",
    "a div per paragraph": f"{MENU}<div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><div>{OTHER}</div>",
    "table": f"<table><tr><td>{MENU}<td><b>Title</b><br>{ONE}<br><br>More<br>{TWO}<br>End.<td>{OTHER}</table>",
    "all in a form": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div><footer>{OTHER}</footer></form>",
    "unclosed": f"<NAV>{MENU}</NAV><ARTICLE><H1>Title</H1><P><B>{ONE}<H2>More</H2><P>{TWO}</span><P>End.",
    "hidden": f'<article><h1>Title</h1><p hidden>{OTHER}</p><script>a = "<p>{OTHER}</p>"</script><!-- x -->{BODY}',
    "sections named by topic": f'<article><h1>Title</h1><section id="side-effects"><p>{ONE}</p></section><section '
    f'id="binary-search"><h2 id="search">More</h2><p>{TWO}</section><section id="related-work"><p>End.</article>',
    "in a form under a lesser headline": f"<p>Enable scripts</p><form><div>{MENU}</div><h2>Title</h2>{BODY}</form>",
    "under a misleading name": f'<div id="sidebar-wrapper"><h1>Title</h1>{BODY}<div class="ad">{OTHER}</div></div>',
    "foreign names": f'<div><h1>Title</h1><div class="werbung">Jetzt kaufen!</div><div class="reklama">Kup teraz!</div>'
    f'{BODY}<div class="kommentare"><p>Toll.</p></div><div class="komentarze"><p>Super.</p></div></div>',
    "filed under a topic": f'<header><h1>Site</h1></header><article class="category-social"><h2>Title</h2>{BODY}',
    "unclosed menu": f"<header><nav>{MENU}<main><h1>Title</h1>{BODY}</main>",
    "lead and body": f'{MENU}<div><h1>Title</h1><div class="lead"><p>{ONE}</p></div><div class="body">{REMAINING_BODY}</div>'
    f"</div><p>All rights reserved.</p>{MENU}",
    "boxes in main": f"{MENU}<main><div><h2>Title</h2><p>{ONE}</p></div><div>{REMAINING_BODY}</div>{COMMENTS}</main>",
    "boxes, then comments": f"<div><div><h1>Title</h1></div><div><p>{ONE}</p></div><div class='b'>{REMAINING_BODY}</div>"
    f"<div class='c'>{COMMENTS}</div></div>",
    "boxes, then a menu": f"<main><div><h1>Title</h1><p>{ONE}</p></div><div>{REMAINING_BODY}</div>{MENU}<div><p>{OTHER}</div>",
    "a section on cookies": f'<article><h1>Title</h1><p>{ONE}</p><section id="cookies">{REMAINING_BODY}</section>'
    f'<section id="comments"><p>{OTHER}</p></section></article><section id="cookies"><p>{OTHER}</p></section>',
}
LABELS = "".join(
    f"<div><span><b>{random_text(seed, 2)}</b></span></div>" for seed in range(30, 42)
)
TEASERS = "".join(
    f"<p><i></i><b>{random_text(seed, 2)}</b> <span>{random_text(-seed, 3)}</span></p>"
    for seed in range(60)
)
# These layouts have no semantic tags, class names or links that identify the article.
NEUTRAL_LAYOUTS = {
    "flat": f"{LABELS}<div>{ONE}</div><div>{TWO}</div><div>{OTHER}</div>{LABELS}",
    "one wrapper": f"<div>{TEASERS}<p>{ONE}</p><p>{TWO}</p><p>{OTHER}</p>{TEASERS}</div>",
    "outweighed by teasers": f"<div>{TEASERS}</div><div><p>{ONE}</p><p>{TWO}</p><p>{OTHER}</p></div>",
    "interrupted": f"<div><p>{ONE}</p><p>{TWO}</p><div>{LABELS}</div><p>{OTHER}</p></div>",
    "a lone slogan": f"{LABELS}<div>{random_text(5, 9)}</div>{LABELS}<div>{ONE}</div><div>{TWO}</div><div>{OTHER}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_article_text(
            f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == TEXT
    )


@pytest.mark.parametrize("layout", NEUTRAL_LAYOUTS)
def test_density_threshold_finds_article_without_semantic_markup(layout, monkeypatch):
    assert extract_article_text(NEUTRAL_LAYOUTS[layout]) == f"{ONE} {TWO} {OTHER}"
    monkeypatch.setattr(
        html_text, "dense_lines", lambda ratios: np.ones(len(ratios), bool)
    )
    assert extract_article_text(NEUTRAL_LAYOUTS[layout]) != f"{ONE} {TWO} {OTHER}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            '<table><tr><th>Land<tr><td><a href="/b">Brazil</a></td><td>7</td></table>',
            "Land Brazil 7",
        ),
        (
            '<ul><li><a href="/a">Paris</a></li><li><a href="/r">Rome</a></li></ul>',
            "Paris Rome",
        ),
        (
            '<pre>x = 1 <span class="hljs-comment"># set</span> <b class="token comment">x</b></pre>',
            "x = 1 # set x",
        ),
        (
            '<div class="note"><p>Mind</p></div><figure><img><figcaption>A map</figcaption></figure>',
            "Mind A map",
        ),
        ("<p>Yes</p><p>No</p>" * 9, " ".join(["Yes No"] * 9)),
    ],
)
def test_keeps_low_density_content_inside_article(markup, text):
    assert (
        extract_article_text(
            f"{MENU}<article><h1>Title</h1><p>{ONE}</p>{markup}</article>"
        )
        == f"Title {ONE} {text}"
    )
    assert (
        extract_article_text(f"{MENU}<div><p>{ONE}</p>{markup}<p>{TWO}</p></div>")
        == f"{ONE} {text} {TWO}"
    )


@pytest.mark.parametrize("seed", range(20))
def test_ratios_smoothing_and_threshold_match_reference(seed):
    line_specs = (
        np.random.default_rng(seed).integers(1, [400, 9], (2 + 3 * seed, 2)).tolist()
    )
    page = "".join(
        f"<p>{'<br>' * (tags - 1)}{'x' * chars}" for chars, tags in line_specs
    )
    log_ratios = [math.log(1 + chars / tags) for chars, tags in line_specs]
    kernel = [math.exp(-(offset**2) / 2) for offset in range(-3, 4)]
    padded = log_ratios[:1] * 3 + log_ratios + log_ratios[-1:] * 3
    smoothed = [
        math.sumprod(kernel, padded[i : i + 7]) / sum(kernel)
        for i in range(len(log_ratios))
    ]

    splits = [
        (sorted(smoothed)[:i], sorted(smoothed)[i:]) for i in range(1, len(smoothed))
    ]
    lower, upper = min(
        splits,
        key=lambda clusters: sum(
            len(cluster) * pvariance(cluster) for cluster in clusters
        ),
    )
    threshold = upper[0] if mean(upper) - mean(lower) >= math.log(2) else 0
    ratios = compute_tag_ratios(parse_lines(page))
    assert smooth_ratios(ratios).tolist() == pytest.approx(smoothed)
    assert dense_lines(ratios).tolist() == [value >= threshold for value in smoothed]


def test_entities_are_decoded_once_and_inline_tags_add_no_whitespace():
    page = "<p> fish\n&amp;\t<i>ch</i>ips&nbsp;&#8364;5 &amp;lt; <a href='/'>here</a></p><p>a<br>b</p>"
    assert extract_article_text(page) == "fish & chips €5 &lt; here a b"


def test_icons_pictures_and_unknown_elements_do_not_split_paragraphs():
    icon = "<svg><path/><text>icon</text></svg>"
    picture = "<picture><source><img></picture>"
    page = f"{MENU}<div><p>{ONE} {icon} two <acronym>NGO</acronym>s {picture} un<x-mark>broken</x-mark></p></div>"
    assert extract_article_text(page) == f"{ONE} two NGOs unbroken"


def test_keeps_introduction_outside_body_container():
    page = f"{MENU}<div><h1>Title</h1><p>{OTHER}</p><div>{f'<p>{ONE}</p>' * 3}</div></div>{MENU}"
    assert extract_article_text(page) == f"Title {OTHER} {ONE} {ONE} {ONE}"


def test_keeps_non_paragraph_text_in_dense_region_except_links():
    fragments = (
        '<div class="math">E = mc²</div><p>Hence:</p>',
        '<div><a href="/">Buy now</a></div>',
    )
    page = f"<article><p>{ONE}</p>{fragments[0]}<p>{TWO}</p>{fragments[1]}<p>{OTHER}</p></article>{MENU}"
    assert extract_article_text(page) == f"{ONE} E = mc² Hence: {TWO} {OTHER}"


def test_smoothing_keeps_short_line_between_dense_lines_but_drops_menu():
    is_dense = dense_lines(np.array([0, 0, 1, 0, 0, 200, 2, 300, 0, 0, 0]))
    assert is_dense[5:8].all() and not is_dense[:4].any()


@settings(max_examples=1000, deadline=None)
@for_all(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_text_without_raising(fragments):
    assert (text := extract_article_text("".join(fragments))) == " ".join(text.split())


def test_extract_pages_handles_edge_cases(spark):
    nested_page = "<div>" * 50_000 + "deep"
    long_page = f"<p>{ONE}" * 20_000
    expected = {
        None: "",
        "": "",
        "plain": "plain",
        f"<nav>{MENU}</nav><footer>{OTHER}</footer>": "",
        nested_page: "deep",
    }
    expected |= {long_page: " ".join([ONE] * 20_000), f"<p>&#{'9' * 5000};": "\ufffd"}
    expected |= {
        "cut &amp": "cut &",
        "open" + "<a " * 100_000: "open",
        "note" + "<!-- " * 100_000: "note",
    }
    pages_df = make_df(
        spark,
        "page_id long, url string, html string",
        *((None, None, page) for page in expected),
    )
    pages_df = with_conflicting_columns(pages_df)
    assert rows(extract_pages(pages_df)) == sorted(
        (None, None, text, len(text)) for text in expected.values()
    )
    assert rows(extract_pages(pages_df.limit(0))) == []
    duplicates_df = make_df(
        spark, "page_id long, url string, html string", *[(1, "u", "<p>same")] * 2
    )
    assert rows(extract_pages(duplicates_df)) == [(1, "u", "same", 4)] * 2


def test_page_texts_query_matches_article_elements(spark, folder):
    def extract_reference_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>|$", page or "")[1] or ""
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page_id: extract_reference_text(page)
        for page_id, page in read_input_as_dict(
            folder, "pages", "page_id", "html"
        ).items()
    }
    assert (
        collect_as_dict(queries.page_texts(spark, folder), "text", "page_id")
        == expected
    )

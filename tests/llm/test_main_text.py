"""Test that main-text extraction returns the full article, without boilerplate, across layouts."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbscope.llm import queries
from kerbscope.llm.line_blocks import find_region_bounds
from kerbscope.llm.main_text import (
    LineBlockConfig,
    extract_main_text,
    extract_page_text,
)
from tests.helpers import collect_sorted_rows, table
from tests.llm.samples import (
    to_multiset,
    get_physical_plan,
    generate_prose,
    read_table_rows,
    add_conflicting_columns,
)

# All pages are synthetic test data.
BODY_PARAGRAPHS = [
    " ".join(generate_prose(seed, size).split())
    for seed, size in enumerate([2, 90, 1, 60, 2])
]
HTML_FRAGMENTS = {
    "h": "<h1>The title</h1>",
    "p": "".join(f"<p>{text}</p>" for text in BODY_PARAGRAPHS),
    "p1": "".join(f"<p>{text}</p>" for text in BODY_PARAGRAPHS[:3]),
    "p2": "".join(f"<p>{text}" for text in BODY_PARAGRAPHS[3:]),
    "cells": "<table><tr>"
    + "".join(f"<td>{text}</td>" for text in BODY_PARAGRAPHS[3:])
    + "</table>",
    "divs": "".join(f"<div>{text}</div>" for text in BODY_PARAGRAPHS),
    "brs": "<br><br>".join(BODY_PARAGRAPHS),
    "links": "<ul>" + "<li><a href='/a>b'>Another page of this site</a>" * 5 + "</ul>",
    "x": generate_prose(50, 25),
    "long": generate_prose(51, 400),
}
LAYOUTS = [
    "<header><h1>Site</h1>{x}</header><nav>{links}</nav><main><article>{h}{p}</article></main>"
    "<aside>{long}</aside><footer>{x}</footer>",
    "<div class='cookie-banner'>{x}</div><div id=wrap><div class=post>{h}{p}</div>"
    "<div id='sideBar'><p>{long}</p></div><div class='comments'><p>{long}</p></div></div>",
    "<div>{links}</div><div>{x}</div><div>{h}{p}</div><div><p>{x}</p></div><div>{x}</div>",
    "<div class=c1>{x}</div><div class=c2>{h}{p}</div><div class=c3><div><p>{long}</div></div>",
    "<table><tr><td>{links}{x}<td>{h}{brs}<td>{x}</table><center>{x}</center>",
    "<div>{x}</div><div class=text>{h}{divs}</div><div>{x}</div>",
    "<p>{x}</p><article><header>{h}</header><section>{p1}</section><div class=ad>{x}</div>"
    "<section>{p2}</section><footer>{x}</footer><section id=comments><article>{long}</article>",
    "<div class=story>{h}{p1}{links}<form><label>{x}</label><input></form>{p2}</div><div>{x}</div>",
    "<body class='sidebar'><form><div class='page-and-sidebar'><div>{h}<div>{p}</div></div></form>",
    "<article>{h}{p1}<div hidden>{x}</div><p style='display: none'>{x}</p><!-- <p>{x}</p> -->"
    "<script>a = '</p><p>' + '{x}'</script><STYLE>p {{}}</STYLE ><button>Go</button>{p2}",
    "<div class=box>{x}</div><div class=box>{h}{p1}{cells}</div><div class=box>{long}</div>",
    "<main>{h}<div class=part>{p1}</div><div class=part>{p2}</div></main><div>{x}</div>",
    "<div><div class=head>{h}</div><div class=body>{p}</div></div><div>{x}</div>",
    "{h}<div class=content-sidebar-wrap><article>{p}</article><div class=sidebar>{x}</div></div>",
    "{h}<div class=elementor-widget-container>{p}</div><footer>{x}</footer>",
    "{h}<div class=widget>{p}</div>",
    "<div class=comments>{h}{p}</div><div>{x}</div>",
    "<form><div>{links}</div><div><h2>The title</h2>{p}</div><div>{x}</div></form>",
    "<article>{h}<section id=side-effects>{p1}</section><div id=related-work>{p2}</div></article>",
    "<main>{h}{p}<div class=commentlist><p>{long}<p>{x}</div><ol class=responses><li>{x}</main>",
    "<div class=post>{h}{p}</div><div class=voices><p>{x}</p><p>{x}</p></div>",
    "<div class=post>{h}{p1}<div class=vendor-ad-300>{x}</div>{p2}</div>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("between_tags", ["", "\n   "])
def test_extracts_article_from_each_layout(layout, between_tags):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head>{layout.format(**HTML_FRAGMENTS)}"
    assert extract_page_text(page.replace("><", f">{between_tags}<")) == "\n".join(
        ["The title", *BODY_PARAGRAPHS]
    )


SPLIT_LAYOUTS = [
    "<main>{h}<div class=lead>{lead}</div><div class=body>{a}{b}</div></main><div>{long}</div>",
    "<main>{h}{lead}<section class=one>{a}</section><section class=two>{b}</section></main>",
    "<main>{h}{lead}<div>{a}</div><article>{x}</article><div>{b}</div></main><div>{p}</div>",
    "<main>{h}{lead}<article>{a}</article><article>{b}</article></main>",
    "<main><div class=top>{h}</div><div class=lead>{lead}</div><article>{a}{b}</article></main>",
    "<main><article>{h}{lead}</article><div class=body>{a}{b}</div></main>",
    "<div>{x}</div><div class=post>{h}{lead}<div>{a}</div><div>{b}</div></div><div>{long}</div>",
    "<div><div class=top>{h}{lead}</div><div class=body>{a}{b}</div></div><div>{x}</div>",
    "<div><div class=top>{h}</div><div class=lead>{lead}</div><div>{a}{b}</div></div><div>{x}",
    "<div>{x}</div><div>{h}{lead}{a}</div><div>{links}</div><div>{b}</div><div>{x}</div>",
    "<div><div>{h}{lead}</div></div><div><div>{a}</div></div><div><div>{b}</div></div>",
    "{h}<div class=lead>{lead}</div><div class=body>{a}</div><div class=more>{b}</div>",
]


def paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
@pytest.mark.parametrize("split", [2, 48])
def test_extracts_full_article_split_across_containers(layout, split):
    lead, *body = (
        " ".join(generate_prose(seed, 100 if seed else 8).split()) for seed in range(51)
    )
    parts = dict(
        zip(("lead", "a", "b"), map(paragraphs, ([lead], body[:split], body[split:])))
    )
    assert extract_page_text(layout.format(**HTML_FRAGMENTS, **parts)).split("\n") == [
        "The title",
        lead,
        *body,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{p1}</div><div>{p}</div><div>{p2}</div>",
        "<section class=one>{p1}</section><section class=two>{p2}</section>",
        "<div class=one>{h}{p2}</div><div class=two>{h}{p}</div>",
        "<div class=top>{h}<p>Lead</p><p>Author</p></div><div class=body>{long}</div>",
        "<main><div class=body>{long}</div><div class=end>{h}<p>One line</p></div></main>",
        "<div>{h}<div class=body>{p}</div><div class=end><p>The end</p></div></div>",
        "<div><div class=top>{h}<p>Lead<p>Author</div><div>{p}</div><div class=end><p>The end",
    ],
)
def test_keeps_all_article_sections(layout):
    page = layout.format(**HTML_FRAGMENTS)
    assert extract_page_text(page).split() == re.sub("<[^>]*>", " ", page).split()


def brute_force_window_sums(lengths, window):
    """Return (start, stop, peak) for each text region by recomputing every window sum."""
    regions, pos = [], 0
    while pos < len(lengths):
        start, peak = pos, 0
        while lengths[start] and (total := sum(lengths[pos : pos + window])):
            pos, peak = pos + 1, max(peak, total)
        regions += [(start, pos, peak)] * bool(peak)
        pos += 1
    return regions


@given(st.lists(st.sampled_from([0, 0, 0, 1, 7, 90])), st.integers(1, 5))
def test_region_bounds_match_brute_force(lengths, window):
    assert list(find_region_bounds(lengths, window)) == brute_force_window_sums(
        lengths, window
    )


@given(
    st.lists(st.sampled_from([0, 0, 5, 40, 41, 300]), max_size=12), st.integers(1, 9)
)
def test_selects_region_with_most_text_from_plain_divs(sizes, window):
    texts = [chr(ord("a") + i) * size for i, size in enumerate(sizes)]
    page = "".join(f"<div>{text or '<a>link</a>'}</div>" for text in texts)
    lines = [line for text in texts for line in (text or "link", "", "", "")]
    lengths = [len(line.replace("link", "")) for line in lines]
    regions = brute_force_window_sums(lengths, window)
    threshold = min(80, max((peak for *_, peak in regions), default=0))
    candidates = [
        slice(start, stop) for start, stop, peak in regions if peak >= threshold
    ]
    best_region = max(
        candidates, key=lambda region: sum(lengths[region]), default=slice(0)
    )
    assert extract_page_text(page, LineBlockConfig(window, 80)) == "\n".join(
        filter(None, lines[best_region])
    )


def test_threshold_controls_inclusion_of_trailing_block():
    page = "<div>{h}<div>{p}</div><div>{x}</div></div>".format(**HTML_FRAGMENTS)
    line_counts = (
        extract_page_text(page, LineBlockConfig(3, threshold)).count("\n") + 1
        for threshold in (80, 500)
    )
    assert list(line_counts) == [len(BODY_PARAGRAPHS) + 2, len(BODY_PARAGRAPHS) + 1]


def test_extracts_stored_pages_without_semantic_tags_or_classes(data_dir):
    for (page,) in read_table_rows(data_dir, "pages", "html"):
        if text := extract_page_text(page or ""):
            plain_page = re.sub(
                r"<(/?)(?:article|div|footer|nav)\b[^>]*>", r"<\1div>", page
            )
            assert (
                extract_page_text(plain_page)
                == text
                != extract_page_text(plain_page, LineBlockConfig(window=50))
            )


def test_falls_back_to_text_density_without_markup_hints():
    page = "<div>{x}</div><div>{links}</div><div>{p}</div><div><p>{x}</p></div>".format(
        **HTML_FRAGMENTS
    )
    assert extract_page_text(page) == "\n".join(BODY_PARAGRAPHS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b &lt;p&gt;\n\t&eacute;&#x1F600;&nbsp;&amp;amp; </p>",
            "a&b <p> é😀 &amp;",
        ),
        (
            "<p>un<b>bro</b>ken, <a href=x>link</a>, 1 < 2<br>next",
            "unbroken, link, 1 < 2\nnext",
        ),
        (
            "<nav>menu</nav><article><h1>Hi</h1><p>Hi</article><footer>" + "long " * 99,
            "Hi\nHi",
        ),
        (
            "<article><p>a<p><a>all link</a><ul><li>b<li>c</ul></i></div>",
            "a\nall link\nb\nc",
        ),
        ("﻿plain text", "plain text"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<div><h1>a</h1><p>body<div><div><div>deep</div></div></div><p>c",
            "a\nbody\ndeep\nc",
        ),
        (
            "<p>a <span class=search-term>found</span> <b class=ad>word</b>",
            "a found word",
        ),
        (
            "<div class=ad>Buy</div><article><h1></h1></article><footer>Site</footer>",
            "",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<nav><a>menu</a></nav><script>never closed", ""),
    ],
)
def test_decodes_and_normalizes_text(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/'\"=& ax\n", "<div>", "</div>", "<p>", "<h1>", "<article>"]
        )
    )
)
def test_output_lines_are_trimmed_and_non_empty(parts):
    text = extract_page_text("".join(parts))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>", "</p>", "<a ", "<a b='", "<!--", "<title ", "&#9"]
)
def test_parses_pathological_pages_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000 + "9" * 5000)
    assert time.process_time() - start_time < 5


def test_preserves_edge_case_rows_without_shuffle(spark):
    schema = "page_id long, url string, html string"
    long_text = "word " * 300_000
    rows = [
        (None, None, "<p>é😀"),
        (1, "u", None),
        (1, "u", None),
        (2, "", ""),
        (3, "u", long_text),
    ]
    result_df = extract_main_text(add_conflicting_columns(table(spark, schema, rows)))
    assert to_multiset(result_df) == to_multiset(
        [
            (None, None, "é😀", 2),
            (2, "", "", 0),
            (3, "u", long_text.strip(), len(long_text) - 1),
        ]
        + [(1, "u", "", 0)] * 2
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(table(spark, schema, [])).isEmpty()


def test_stored_page_texts_match_article_elements(spark, data_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == sorted(expected)

"""Tests for HTML selectors. The malformed markup used here is synthetic."""

import subprocess
import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from shelfpulse.functions import html
from shelfpulse.functions.markup import Page
from tests import page_model
from tests.support import create_df

TOKENS = [
    *(
        "<div>",
        "</div>",
        "<DIV class='a b'>",
        "<div class=a>",
        '<div title="x > y" class="ab">',
    ),
    *("<span>", "</SPAN >", "<span/>", "<br>", "<p>", "</p>", "<a href=/x/>", "</a>"),
    *(
        "<!-- <div class=a> -->",
        "<script>'<div class=a>'</script>",
        "<style>p > a {}</style>",
    ),
    *("word", " ", "&amp;", "&nbsp;", "&#x27;", "1 < 2", "é"),
]


def read(field: html.Field, source: str):
    page = Page(source)
    return field.read(page, page.root)


@given(st.lists(st.sampled_from(TOKENS), max_size=25).map("".join))
def test_matches_standard_parser(source):
    field = html.select_all(
        "div.a", whole=html.text(), inner=html.joined_text("span", "|")
    )
    expected = [
        (
            page_model.find_first_text(div)[0],
            page_model.first(page_model.pieces(div, "|", "span"), None),
        )
        for div in page_model.find_all(page_model.parse_html(source), "div[@class-a]")
    ]
    assert read(field, source) == expected


@given(st.text(alphabet="<>/=\"' !-&#;adiv1\n", max_size=60))
def test_arbitrary_markup_does_not_raise(source):
    read(
        html.select_all("a", link=html.attribute("", "a"), text=html.text("div")),
        source,
    )


@pytest.mark.parametrize(
    "tail",
    [
        "<div " * 50_000,
        "<div>" * 50_000,
        "</b>" * 50_000,
        "<!--" * 50_000,
        f"&#{'9' * 5000};",
    ],
    ids=[
        "unclosed tags",
        "deep nesting",
        "stray end tags",
        "open comments",
        "huge entity",
    ],
)
def test_parses_pathological_markup(tail):
    assert read(html.text("p"), f"<p>kept</p>{tail}") == "kept"
    assert read(html.text(), f"kept{tail}").startswith("kept")


def test_preserves_text_before_truncated_tag():
    assert read(html.text("span"), '<span>12.<b class="a') == "12."


def test_descendant_selector_searches_only_within_first_match():
    assert read(html.text("ul a"), "<ul></ul><ul><a>second list</a></ul>") is None


def test_rejects_unsupported_selectors():
    with pytest.raises(ValueError, match="Unsupported"):
        html.text("ul > li")


def test_select_html_returns_struct_column(spark):
    pages_df = create_df(
        spark, "html string", [("<h1>Hi</h1><a href=1></a><a></a>",), (None,)]
    )
    links = html.select_all("a", target=html.attribute("", "href"))
    parsed_df = pages_df.select(
        html.select_html("html", title=html.text("h1"), links=links).alias("found")
    )
    rows = parsed_df.select("found.title", "found.links.target").collect()
    assert list(map(tuple, rows)) == [("Hi", ["1", None]), (None, [])]


def test_pickled_fields_work_without_package_installed(tmp_path):
    payload = cloudpickle.dumps((Page, html.text("p.a")))
    script = """
import pickle, sys
sys.modules["shelfpulse"] = None
Page, field = pickle.load(sys.stdin.buffer)
page = Page("<p class=a>found</p>")
print(field.read(page, page.root))
"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert stdout.strip() == b"found"

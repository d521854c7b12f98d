"""Tests for URL filtering. All pages and URLs are synthetic."""

import pytest

from lendsift.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, link_target
from tests.llm.corpus import LONG_TEXT, PAGES_SCHEMA, with_extra_columns
from tests.support import assert_same_rows, create_dataframe, to_tuples

RULES = [
    UrlRule(BLOCK, "bad.test"),
    UrlRule(ALLOW, "bad.test", "/help/"),
    UrlRule(BLOCK, "tie.test"),
    UrlRule(ALLOW, "tie.test"),
    UrlRule(ALLOW, "good.test"),
]


def build_canonical_link_html(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def build_meta_refresh_html(target):
    return f"<META HTTP-EQUIV='Refresh' CONTENT='0; URL={target}'>"


@pytest.mark.parametrize(
    "tag, target",
    [
        ('<link rel="canonical" href="../c?x=1&amp;y=2">', "http://a.test/c?x=1&y=2"),
        ("<link rel=canonical href=//b.test/>", "http://b.test/"),
        ("""<meta http-equiv="refresh" content="5;url='/new'">""", "http://a.test/new"),
        ('<meta http-equiv="refresh" content="30">', None),
        ('<link rel="stylesheet" href="canonical.css">', None),
        ('<link rel="canonical">', None),
        ('<link rel="canonical" href="http://[broken">', None),
    ],
)
def test_link_targets_are_resolved_against_page_url(tag, target):
    assert link_target("http://a.test/b/page", tag) == target


def test_classifies_typical_and_edge_case_urls_by_longest_matching_rule(spark):
    expected = [
        ("HTTP://WWW.Bad.Test/A?b#c", "www.bad.test", "/A", "bad.test/", BLOCK),
        ("https://bad.test/help/faq", "bad.test", "/help/faq", "bad.test/help/", ALLOW),
        ("https://bad.test/Help/faq", "bad.test", "/Help/faq", "bad.test/", BLOCK),
        ("https://notbad.test/", "notbad.test", "/", None, ALLOW),
        ("https://tie.test/", "tie.test", "/", "tie.test/", ALLOW),
        ("https://tie.test/", "tie.test", "/", "tie.test/", ALLOW),
        ("https://bad.test?to=http://x/y", "bad.test", "", None, ALLOW),
        ("://ÄB.test/a\nb", "Äb.test", "/a\nb", None, ALLOW),
        ("bad.test/page", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = create_dataframe(
        spark, [(None, url, None) for url, *_ in expected], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        with_extra_columns(pages, "host", "node", "verdict", "source"), RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_block_propagates_to_aliases_unless_allowlisted(shuffling_spark):
    blocked_url = "https://bad.test/x"
    rows = [
        ("http://a.test/1", build_meta_refresh_html("/2"), BLOCK, blocked_url),
        (
            "https://A.test/2#top",
            LONG_TEXT + build_canonical_link_html("http://bad.test/x"),
            BLOCK,
            blocked_url,
        ),
        ("http://short.test/q", "", BLOCK, blocked_url),
        (
            "http://good.test/mirror",
            build_canonical_link_html(blocked_url),
            ALLOW,
            None,
        ),
        (
            "http://bad.test/y",
            build_canonical_link_html("http://b.test/home"),
            BLOCK,
            None,
        ),
        (
            "http://b.test/home",
            build_canonical_link_html("/home"),
            BLOCK,
            "https://bad.test/y",
        ),
        ("http://c.test/1", build_canonical_link_html("/2"), ALLOW, None),
        ("http://c.test/2", build_meta_refresh_html("/1"), ALLOW, None),
        (
            "http://d.test/",
            f"<!-- {build_canonical_link_html(blocked_url)} --><script>{build_meta_refresh_html(blocked_url)}",
            ALLOW,
            None,
        ),
        (None, build_canonical_link_html(blocked_url), ALLOW, None),
    ]
    pages = create_dataframe(
        shuffling_spark, [(n, *row[:2]) for n, row in enumerate(rows)], PAGES_SCHEMA
    )
    redirect_chain = [
        ("http://short.test/q", "http://hop.test/"),
        ("http://hop.test/", "http://a.test/1"),
    ]
    redirects = create_dataframe(
        shuffling_spark,
        [*redirect_chain, (None, blocked_url)],
        "source string, target string",
    )
    classified_df = classify_urls(pages, RULES, redirects).select(
        "page_id", "verdict", "blocked_alias"
    )
    assert_same_rows(classified_df, [(n, *row[2:]) for n, row in enumerate(rows)])


def test_empty_input_returns_no_rows_and_empty_rules_allow_all(spark):
    assert (
        to_tuples(classify_urls(create_dataframe(spark, [], PAGES_SCHEMA), RULES)) == []
    )
    assert (
        classify_urls(
            create_dataframe(spark, [(1, "http://a.test/", "")], PAGES_SCHEMA), []
        )
        .first()
        .verdict
        == ALLOW
    )

"""Tests for URL filtering rules. All URLs are synthetic."""

from __future__ import annotations

import hashlib
from itertools import count

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.rows import create_df
from tillroll.llm.url_filter import CRAWL_RULES, classify_urls, rule_table

LONG_PATH = "/es/" + "x/" * 50_000
EXPECTED_VERDICTS = {
    "https://Blog.EXAMPLE.org/es/a?x=/#y": (
        "blog.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/23": ("example.org", "/en/23", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "://com/de/#://org/": ("com", "/de/", "com/de/", "block"),
    "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
    f"http://example.org{LONG_PATH}": (
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_pages_df(spark, urls):
    return create_df(spark, "url string", zip(urls)).coalesce(2)


def create_rules_df(spark, *rows):
    return create_df(spark, "host string, path string, verdict string", rows)


def test_edge_case_and_duplicate_urls_use_longest_matching_rule(any_spark):
    urls = [*EXPECTED_VERDICTS, *["http://example.org/en/123", None] * 50]
    pages = with_conflicting_columns(
        create_pages_df(any_spark, urls), "host", "rule", "_address", "_winner", "text"
    )
    rows = classify_urls(pages, rule_table(any_spark, CRAWL_RULES)).collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert_same_rows(actual, [(url, *EXPECTED_VERDICTS[url]) for url in urls])
    assert_columns_preserved(rows, "_address", "_winner", "text")


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        ("b.test", "/", "allow"),
        ("test", "/ab", "block"),
        ("C.test", None, "allow"),
        ("c.test", "", "block"),
    ]
    rules += [rules[0], (None, "/", "block"), ("d.test", "/", None)]
    pages = create_pages_df(spark, ["x://b.test/ab", "x://c.test", "x://d.test/"])
    actual = classify_urls(
        pages, create_rules_df(spark, *rules), default="block"
    ).select("host", "rule", "verdict")
    assert_same_rows(
        actual,
        [
            ("b.test", "b.test/", "allow"),
            ("c.test", "c.test", "block"),
            ("d.test", None, "block"),
        ],
    )


def test_hash_prefix_collision_does_not_match_rule(spark):
    host_by_hash_prefix = {}
    for host in (f"h{i}.test" for i in count()):
        colliding_host = host_by_hash_prefix.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    actual = classify_urls(
        create_pages_df(spark, [f"x://{host}/", f"x://{colliding_host}/"]),
        create_rules_df(spark, (colliding_host, "/", "block")),
    )
    assert_same_rows(
        actual.select("host", "verdict"), [(host, "allow"), (colliding_host, "block")]
    )


@pytest.mark.parametrize(
    "rule",
    [("a.test", "/", "maybe"), ("a.test/x", "/", "block"), ("a.test", "x", "block")],
)
def test_malformed_rule_raises(spark, rule):
    with pytest.raises(ValueError, match="not a usable rule"):
        classify_urls(
            create_pages_df(spark, ["x://a.test/"]), create_rules_df(spark, rule)
        )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), rule_table(spark, CRAWL_RULES)
        ).collect()
        == []
    )
    assert [
        row.verdict
        for row in classify_urls(
            create_pages_df(spark, ["x://a/"]), rule_table(spark, [])
        ).collect()
    ] == ["allow"]

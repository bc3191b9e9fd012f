"""Tests that the filter plus exact join matches brute-force rule matching. URLs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_df, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.url_filter import canonical_url, classify_urls

RULES = [tuple(rule.values()) for rule in queries.URL_RULES]
HOSTS = "com example.com WWW.Example.com a.www.example.com myexample.com x.net net.org É.net"
PATHS = [
    "",
    "/",
    "/en",
    "/en/a",
    "/EN/",
    "/es/?q=/en/",
    "?/en/",
    "#/fr/",
    "/fr/#x",
    ":80/en/",
]


def brute_force_match_url(url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def create_pages_df(spark, rows):
    extra_columns = {
        name: lit(1) for name in ("host", "path", "rule", "key", "verdict")
    }
    return create_df(spark, "page_id long, url string", rows).withColumns(extra_columns)


def rules(spark, rows):
    return create_df(spark, "host string, path string, verdict string", rows)


def test_query_matches_brute_force(spark, corpus_dir, given):
    urls = given("pages", "page_id", "url")
    expected = [
        (page_id, *brute_force_match_url(urls[page_id])) for page_id in sorted(urls)
    ]
    assert (
        collect_sorted_tuples(queries.url_verdicts(spark, corpus_dir).drop("is_listed"))
        == expected
    )


def test_edge_case_urls_and_rules(spark):
    urls = [f"http://{host}{path}" for host, path in product(HOSTS.split(), PATHS)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        "a://b://example.com/en/",
        "x://a\n.net/es/\n",
    ]
    urls += [f"http://{'a.' * 50_000}net/fr/{'b' * 100_000}"]
    rows = [*enumerate(urls), (3, urls[3]), (3, urls[13]), (None, urls[13])]
    rules_df = rules(spark, [*RULES, *RULES, (None, "/", "block"), ("org", "/", None)])
    actual = (
        classify_urls(create_pages_df(spark, rows), rules_df)
        .drop("is_listed")
        .collect()
    )
    expected = [(page_id, *brute_force_match_url(url)) for page_id, url in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://bad.example/a/b?x=1&y=2",
        "HTTPS://user@WWW.Bad.Example.:443//a/./b/?y=2&utm_source=feed&x=1#top",
        "http://bad.example:80/a/b/index.html?ref=z&x=1&&y=2",
        "http://bad.example/../%61/c/d/../%2e%2E/b?%78=%31&y=2",
    ]
    other_urls = [
        "http://bad.example/A/b?x=1&y=2",
        "http://bad.example:8080/a/b",
        "nothing",
        None,
    ]
    other_urls += ["http://bad.example/a%2fb/..c/%zz%/%2561"]
    canonical_df = create_pages_df(
        spark, enumerate(equivalent_urls + other_urls)
    ).select("page_id", canonical_url(col("url")))
    assert [url for _, url in sorted(canonical_df.collect())] == [
        *["bad.example/a/b?x=1&y=2"] * 4,
        *["bad.example/A/b?x=1&y=2", "bad.example:8080/a/b", None, None],
        "bad.example/a%2Fb/..c/%zz%/%2561",
    ]


@pytest.mark.parametrize("max_blocks", [1, 1 << 20])
def test_blocklist_matching_is_exact_even_when_filter_is_saturated(spark, max_blocks):
    pages_df = spark.range(3000).selectExpr(
        "id AS page_id", "concat('http://s.example/', id) AS url"
    )
    blocklist_df = pages_df.filter("page_id % 3 = 0").selectExpr(
        "url || '/#copy' AS url"
    )
    allow_rules_df = rules(spark, [("S.example", "/99", "allow")])
    classified_df = classify_urls(
        pages_df,
        allow_rules_df,
        blocklist_df.union(blocklist_df),
        max_blocks=max_blocks,
    )
    expected_blocked = [(n,) for n in range(0, 3000, 3) if not str(n).startswith("99")]
    assert (
        collect_sorted_tuples(classified_df.filter("verdict = 'block'"), "page_id")
        == expected_blocked
    )


def test_ties_resolve_to_block_and_empty_tables_are_handled(spark):
    pages_df = create_pages_df(spark, [(1, "http://a.org/")])
    tied_rules_df = rules(spark, [("a.org", None, "allow"), ("a.org", "", "block")])
    assert collect_sorted_tuples(
        classify_urls(pages_df, tied_rules_df), "rule", "verdict"
    ) == [("a.org", "block")]
    assert collect_sorted_tuples(
        classify_urls(pages_df, rules(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        classify_urls(
            create_pages_df(spark, []), tied_rules_df, create_pages_df(spark, [])
        ).collect()
        == []
    )

"""Test URL filtering against a brute-force reference that checks every rule on every URL."""

import random
import re
from collections import Counter

import pytest

from riskfold.llm import url_filters
from riskfold.llm.queries import URL_RULES
from riskfold.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.llm.corpus import to_multiset, lower, create_partitioned_df

# All URLs in this module are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "https://example.net",
    "https://example.net?to=/en/",
    "HTTP://WWW.Example.NET/en/page#top",
    "https://example.net/EN/",
    "https://notexample.net/en/",
    "https://example.net.evil.org/fr/",
    "https://example.net:8080/en/",
    "https://example.net./en/",
    "https://example.com/de",
    "https://a.example.com/de/?next=https://example.net/en/",
    "https://É.net/\nline",
    "://net/",
    "file:///de/",
    "https://" + "a." * 5000 + "net/" + "x" * 100_000,
]


def create_pages_df(spark, urls):
    return create_partitioned_df(spark, urls, "page_id long, url string")


def brute_force_verdict(page_id, url, rules, default):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return page_id, url, host, path, rule, verdict


def assert_matches_brute_force(spark, urls, rules, default=ALLOW):
    result_df = apply_url_rules(
        create_pages_df(spark, urls), create_rule_table(spark, rules), default
    )
    assert to_multiset(result_df, "*") == Counter(
        brute_force_verdict(*row, rules, default) for row in urls
    )


def test_edge_case_urls_and_duplicate_rows_each_get_a_verdict(spark):
    assert_matches_brute_force(
        spark, [*enumerate(EDGE_CASE_URLS), *[(None, "http://a.net/")] * 2], URL_RULES
    )


def test_nested_rules_apply_across_slices_with_skewed_host(spark, large_table_paths):
    rng = random.Random(1)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "a-b", "ab"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_parts):
        return "/" + "".join(rng.choices(["x", "y/"], k=rng.randint(0, max_parts)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), generate_host(3), generate_path(2))
        for _ in range(40)
    ]
    urls = [
        (i, f"http://{generate_host(4) if i % 2 else 'a.b.a'}{generate_path(3)}")
        for i in range(1500)
    ]
    assert_matches_brute_force(
        spark, urls, [*rules, (ALLOW, "b.a", "/x"), (BLOCK, "b.a", "/x")], BLOCK
    )


def test_handles_empty_tables_and_incomplete_rules(spark):
    assert_matches_brute_force(spark, [], URL_RULES)
    assert_matches_brute_force(spark, list(enumerate(EDGE_CASE_URLS)), [])
    rules_df = create_rule_table(
        spark, [(BLOCK, "NET", None), (None, "a.net", "/"), (ALLOW, None, "/")]
    )
    result_df = apply_url_rules(
        create_pages_df(spark, [(1, "http://a.net/")]), rules_df
    )
    assert to_multiset(result_df, "rule", "verdict") == Counter([("net", BLOCK)])


def test_rejects_too_many_rules_per_host(spark, monkeypatch):
    monkeypatch.setattr(url_filters, "MAX_RULES_PER_HOST", 1)
    with pytest.raises(ValueError, match="at most 1 rules"):
        apply_url_rules(
            create_pages_df(spark, []),
            create_rule_table(spark, [(BLOCK, "a", "/"), (ALLOW, "a", "/b")]),
        )

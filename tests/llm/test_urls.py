"""Test URL rule matching against a brute-force scan of all rules. The URLs are synthetic."""

import random
import re
from collections import Counter

from fleetlens.llm import queries
from fleetlens.llm.urls import (
    UrlRule,
    index_rules,
    apply_url_rules,
    pattern_rule,
    site_rule,
)
from tests.llm.texts import create_df, read_parquet_rows

SCHEMA = "page_id long, url string"
SITE_RULES = {
    ("com", "/"): "allow",
    ("example.com", "/en/"): "block",
    ("www.example.com", "/en/"): "allow",
    ("net", "/es/"): "block",
    ("net", "/fr/"): "block",
}


def classify_by_site_rules(page_id, url, default_verdict):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_sites = [
        site
        for site in SITE_RULES
        if f".{host}".endswith(f".{site[0]}") and path.startswith(site[1])
    ]
    site = max(matching_sites, key=lambda site: len("".join(site)), default=None)
    return (
        page_id,
        host,
        path,
        site and "".join(site),
        SITE_RULES.get(site, default_verdict),
    )


def test_site_and_pattern_rules_handle_edge_case_urls(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/casino": None,
        "http://awww.example.com/en/x?y#z": None,
        "http://notexample.com/en/": None,
        "http://example.com/EN/": None,
        "http://example.com": "allow",
        "http://example.com?next=/en/": "allow",
        "http://example.com:8080/en/": "allow",
        "http://a.org/b.example.com/en/?u=http://c.net/es/": "allow",
        "http://ÄÖ.\nnet/es/\n": "allow",
        "http://net/fr/" + "x/" * 20_000: None,
        "http://best-CASINO.example.org/": "block",
        "http://example.org/occasinos": "allow",
        "http://example.org/a?PHPSESSID=1": "block",
        "http://example.org/#casino": "allow",
        "file:///etc": "block",
        "example.com/en/": "block",
        "": "block",
        None: "block",
    }
    rows = [(n or None, url) for n, url in enumerate(cases)] * 2
    result = apply_url_rules(create_df(spark, rows, SCHEMA), queries.URL_RULES)
    result = result.select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, result)) == Counter(
        classify_by_site_rules(*row, cases[row[1]]) for row in rows
    )


def test_rules_are_indexed_by_least_frequent_url_token(spark):
    urls = (
        ["http://shop.test/ads/"] * 5
        + ["http://shop.test/popup/"] * 2
        + ["http://a.test/"]
    )
    patterns = [
        pattern_rule("block", text) for text in ("/ads/popup/", "/ads/pop", "ban*er")
    ]
    index = index_rules(
        create_df(spark, enumerate(urls), SCHEMA),
        [*patterns, site_rule("allow", "shop.test")],
    )
    assert {rule.name: token for token, rules in index.items() for rule in rules} == {
        "/ads/popup/": "popup",
        "/ads/pop": "ads",
        "ban*er": "",
        "shop.test/": "shop",
    }


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    rules = [
        pattern_rule(rng.choice(["allow", "block"]), random_string("abC/-^*", 7))
        for _ in range(60)
    ]
    rules += [
        site_rule("block", random_string("ab.", 3), "/" + random_string("abC/", n % 4))
        for n in range(20)
    ]
    urls = [
        f"{random_string('ab.', 4)}/{random_string('abcC/-', 9)}" for _ in range(1500)
    ]
    pages_df = create_df(
        spark, [(n, f"http://{url}") for n, url in enumerate(urls)], SCHEMA
    )
    matched_rules = [
        row.rule or row.pattern
        for row in sorted(apply_url_rules(pages_df, rules).collect())
    ]
    rules.sort(key=UrlRule.precedence, reverse=True)
    assert matched_rules == [
        next((rule.name for rule in rules if re.search(rule.regex, url)), None)
        for url in urls
    ]
    assert len(set(matched_rules)) > 20


def test_job_matches_brute_force(spark, corpus):
    patterns = [rule.regex for rule in queries.URL_RULES if not rule.is_site]
    expected = []
    for row in read_parquet_rows(corpus, "pages"):
        matches_block_pattern = any(
            re.search(pattern, row["url"]) for pattern in patterns
        )
        verdict = "block" if matches_block_pattern else "allow"
        expected.append(classify_by_site_rules(row["page_id"], row["url"], verdict))
    result = queries.url_verdicts(spark, corpus).collect()
    assert sorted(row[:5] for row in result) == sorted(expected)
    assert any(row.pattern for row in result)

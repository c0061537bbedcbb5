"""Tests for URL filtering by rules and host reputation. All URLs are synthetic."""

import random
import re

from snapharbor.llm import queries
from snapharbor.llm.url_filter import classify_urls
from tests.helpers import assert_same_rows, rows


def run_url_filter(spark, urls, outcomes, rules=()):
    schema = "page_id long, url string, host string, weight string"
    pages_df = spark.createDataFrame(
        [(page_id, url, "x", "y") for page_id, url in urls], schema
    )
    return classify_urls(
        pages_df, spark.createDataFrame(outcomes, "url string, is_bad boolean"), rules
    )


def reference_rule_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        candidate
        for candidate in queries.URL_RULES
        if f".{host}".endswith(f".{candidate.host}") and path.startswith(candidate.path)
    ]
    rule = max(
        matching_rules,
        key=lambda candidate: len(candidate.host + candidate.path),
        default=None,
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            1,
            "https://WWW.Example.com/en/a?b=/c#d",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (5, "http://example.com?x=http://a.net/es/", "example.com", "", None, "allow"),
        (6, "://É.NET/es/\nx", "É.net", "/es/\nx", "net/es/", "block"),
        (7, "http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (
            8,
            "x://net/fr/" + "a" * 100_000,
            "net",
            "/fr/" + "a" * 100_000,
            "net/fr/",
            "block",
        ),
        *[
            (None, url, "", "", None, "allow")
            for url in (None, None, "", "example.com/en/")
        ],
    ]
    result_df = run_url_filter(
        spark, [case[:2] for case in cases], [], queries.URL_RULES
    )
    assert_same_rows(
        result_df.drop("bad_share", "bad_share_floor"),
        [(page_id, *expected) for page_id, _, *expected in cases],
    )


def generate_uniform_domain_outcomes():
    rng = random.Random(0)
    bad_rates = {"spam.co.uk": 0.95, **{f"site{i}.co.uk": 0.05 for i in range(8)}}
    return [
        (f"http://h{i % 10}.{domain}/", rng.random() < bad_rate)
        for domain, bad_rate in bad_rates.items()
        for i in range(300)
    ]


def assert_verdicts(spark, outcomes, expected):
    result_rows = run_url_filter(
        spark, [(1, f"http://{host}/") for host in expected], outcomes
    ).collect()
    assert {row.host: row.verdict for row in result_rows} == expected
    assert all(0 <= row.bad_share_floor < row.bad_share < 1 for row in result_rows)


def test_host_with_few_labels_inherits_registered_domain_reputation(spark):
    sparse_outcomes = [
        ("http://lucky.spam.co.uk/", False),
        ("http://unlucky.site1.co.uk/", True),
        (None, True),
        ("x://a.uk", None),
    ]
    blocked = dict.fromkeys(["lucky.spam.co.uk", "new.spam.co.uk:8080"], "block")
    allowed = dict.fromkeys(["unlucky.site1.co.uk", "new.co.uk", "10.0.0.1"], "allow")
    assert_verdicts(
        spark, generate_uniform_domain_outcomes() + sparse_outcomes, blocked | allowed
    )


def test_host_with_many_labels_overrides_domain_reputation(spark):
    host_outcomes = [("http://hacked.site0.co.uk/", True)] * 200 + [
        ("http://honest.spam.co.uk/", False)
    ] * 20
    expected = {
        "h1.spam.co.uk": "block",
        "hacked.site0.co.uk": "block",
        "honest.spam.co.uk": "allow",
    }
    assert_verdicts(spark, generate_uniform_domain_outcomes() + host_outcomes, expected)


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], []).count() == 0


def test_query_matches_reference_rules_for_every_page(spark, sample_dir):
    pages = rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet").select("page_id", "url")
    )
    result_df = queries.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        result_df, [(page_id, *reference_rule_verdict(url)) for page_id, url in pages]
    )

"""Tests for the Bloom filter cascade and for URL filtering against brute-force rule matching."""

import random

import pytest
from pyspark.sql import functions as F

from seqledger.llm.cascade import BloomCascade
from seqledger.llm.jobs import URL_RULES
from seqledger.llm.url_filter import judge_urls
from tests.llm.corpora import frame
from tests.site import rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_cascade_is_exact_on_its_universe_within_size_limit(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.build(
        universe_df.where("id % 97 = 0"), universe_df, max_bytes=8000
    )
    matched_df = universe_df.where(cascade.first_listed(F.array("key")).isNotNull())
    assert rows(matched_df, "id") == [(i,) for i in range(0, 200_000, 97)]
    assert len(cascade.levels) >= 3


def test_rejects_cascade_exceeding_broadcast_limit(spark):
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="more than 100 bytes"):
        BloomCascade.build(keys_df, keys_df, max_bytes=100)


def test_rejects_size_limit_too_small_for_one_key(spark):
    keys_df = spark.range(2).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="more than 1 bytes"):
        list(BloomCascade.covering(keys_df, keys_df, max_bytes=1))


def test_parses_urls_and_applies_rules(spark):
    cases = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com/de/\n://x": (
            "example.com",
            "/de/\n://x",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, None), (0, next(iter(cases))), *enumerate(cases)]
    result_df = judge_urls(frame(spark, pages, PAGES), frame(spark, URL_RULES, RULES))
    assert rows(result_df) == [(page_id, *cases[url]) for page_id, url in pages]


@pytest.mark.parametrize("max_bytes", [2**20, 70], ids=["one cascade", "several"])
def test_longest_matching_rule_takes_precedence(spark, max_bytes):
    rng = random.Random(7)

    def generate_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_parts + 1)))

    def reference_match(host: str, path: str) -> tuple:
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        return host, path, rule, verdict

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("a/x", "/", "block"),
        ("a", "x", "block"),
    ]
    url_parts = [generate_host_and_path(5) for _ in range(2000)]
    pages = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    rules_df = frame(spark, rules + invalid_rules, RULES)
    result_df = judge_urls(frame(spark, pages, PAGES), rules_df, "block", max_bytes)
    assert rows(result_df) == [
        (page_id, *reference_match(*parts)) for page_id, parts in enumerate(url_parts)
    ]
    assert bool(result_df.inputFiles()) == (max_bytes == 70)


def test_applies_default_verdict_when_rules_are_empty(spark):
    result_df = judge_urls(
        frame(spark, [(1, "http://a.net/")], PAGES), frame(spark, [], RULES)
    )
    assert rows(result_df) == [(1, "a.net", "/", None, "allow")]

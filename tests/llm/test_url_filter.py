import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from wickline.llm import queries, url_filter


def make_rules(spark, sites=(), patterns=()):
    site_rules = url_filter.build_site_rules(
        table(spark, "host string, path string, verdict string", sites)
    )
    return site_rules.union(
        url_filter.build_pattern_rules(
            table(spark, "pattern string, verdict string", patterns)
        )
    )


def collect_verdicts(spark, rows, rules):
    return url_filter.classify_urls(
        with_conflicting_columns(table(spark, "page_id long, url string", rows)), rules
    ).collect()


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir), run_sql("url_verdicts", sample_dir)
    )


def test_classifies_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://NET/": ("net", "/", "net/", "block"),
        "HTTP://Ä.Example.NET/en/A?x=/#y": (
            "Ä.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
        "http://a.com?u=http://example.net/": ("a.com", "", None, "allow"),
        "http://a.com/example.com/de/": ("a.com", "/example.com/de/", None, "allow"),
        "://a\n.org/fr/\n": ("a\n.org", "/fr/\n", "org/fr/", "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://a.org/?go=Casino": ("a.org", "/", None, "block"),
        "http://casinos.org/"
        + "x/" * 50_000: ("casinos.org", "/" + "x/" * 50_000, None, "allow"),
    }
    rows = [*enumerate(cases), (4, "http://NET/"), (None, "http://NET/"), (None, None)]
    actual = collect_verdicts(
        spark,
        rows,
        make_rules(spark, queries.SITE_RULES, [("^casino^", "block"), (None, "block")]),
    )
    assert Counter(tuple(row[:5]) for row in actual) == Counter(
        (page_id, *cases[url]) for page_id, url in rows
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_indexed_pattern_lookup_matches_brute_force(spark, settings, broadcast_limit):
    rng = random.Random(5)
    parts = ["ab", "Cd", "x1", "-", "/", ".", "?", "é"]
    texts = {
        "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(3, 5)))
        for _ in range(150)
    }
    patterns = [(text, rng.choice(["allow", "block"])) for text in sorted(texts)]
    addresses = ["".join(rng.choices(parts, k=7)) for _ in range(300)]

    def find_best_match(address):
        def matches_address(pattern):
            regex = (
                re.escape(pattern)
                .replace(r"\*", ".*")
                .replace(r"\^", r"(?:[^a-z0-9]|\A|\Z)")
            )
            return re.search(regex, address, re.ASCII | re.IGNORECASE)

        matches = [
            (len(pattern), verdict == "block", pattern, verdict)
            for pattern, verdict in patterns
            if matches_address(pattern)
        ]
        return max(matches, default=(0, False, None, "allow"))[2:]

    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_verdicts(
            spark,
            enumerate(f"http://{address}" for address in addresses),
            make_rules(spark, [], patterns),
        )
    assert [(row.pattern, row.verdict) for row in sorted(actual)] == list(
        map(find_best_match, addresses)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = make_rules(
        spark, [("shop.example.com", "/cart", "block")], [("ad*ver", "block")]
    )
    tokens_df = table(
        spark, "token string", [("com",)] * 3 + [("shop",)] * 2 + [("example",)]
    )
    token_by_rule = {
        row.name: row.token
        for row in url_filter.index_rules(rules, tokens_df).collect()
    }
    assert token_by_rule == {"shop.example.com/cart": "example", "ad*ver": ""}


def test_handles_empty_pages_or_rules(spark):
    assert collect_verdicts(spark, [], make_rules(spark, queries.SITE_RULES)) == []
    assert [
        row.verdict
        for row in collect_verdicts(spark, [(1, "http://a.net/")], make_rules(spark))
    ] == ["allow"]

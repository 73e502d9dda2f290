"""Tests for URL filtering against brute-force rule evaluation. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from placeweave.llm.frames import literal_table
from placeweave.llm.queries import URL_RULES
from placeweave.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    assert_native,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)


def test_parses_and_classifies_edge_case_urls(spark, frame):
    expected = [
        (
            "https://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://É.net/fr/\n://com/", "É.net", "/fr/\n://com/", "net/fr/", "block"),
        (
            "://net/es/" + "x" * 100_000,
            "net",
            "/es/" + "x" * 100_000,
            "net/es/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
    ]
    pages = with_conflicting_columns(
        frame([row[:1] for row in expected], "url string"), "host", "rule"
    )
    result = apply_url_rules(pages, literal_table(spark, URL_RULES, RULE_SCHEMA))
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)
    assert_extra_columns_preserved(result)
    assert_native(result)


def test_deeply_nested_rules_across_tasks_match_brute_force(
    frame, several_tasks, either_size
):
    rng = random.Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "ab", "a-"], k=rng.randint(1, 4)))
        return (
            host,
            ("/" + "".join(rng.choices("/é\U0010ffff", k=4)))[: rng.randint(0, 5)],
        )

    def match_longest_rule(host, path):
        matches = (
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        )
        return max(matches, default=(0, 0, None, "block"))[2:]

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(300)]
    addresses = [generate_address() for _ in range(2000)] + [("other", "/")]
    invalid_rules = [(None, "a", "/"), ("allow", None, "/"), ("allow", "", "/")]
    rule_rows = [
        (verdict, host.upper(), path or None) for verdict, host, path in rules
    ] + invalid_rules
    pages = frame([(f"http://{host}{path}",) for host, path in addresses], "url string")
    result = apply_url_rules(
        pages, frame(rule_rows, RULE_SCHEMA), default="block"
    ).drop("url")
    assert_same_rows(
        result, [(*address, *match_longest_rule(*address)) for address in addresses]
    )


@pytest.mark.parametrize(
    "urls, rules", [([], URL_RULES), ([("http://a.net/es/",)], [])]
)
def test_handles_empty_urls_or_rules(spark, frame, urls, rules):
    result = apply_url_rules(
        frame(urls, "url string"), literal_table(spark, rules, RULE_SCHEMA)
    )
    assert_same_rows(result.select("rule", "verdict"), [(None, "allow")] * len(urls))

"""Test the wildcard automaton against known examples and equivalent regular expressions."""

import random
import re

import pytest

from matinee.llm.queries import URL_RULES
from matinee.llm.url_filter import Rule, classify_urls
from tests.llm.support import collect_columns, assert_same_rows, table
from tests.support import plan_of

RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def run_url_filter(spark, urls, rules, **kwargs):
    pages = table(spark, [(url,) for url in urls], "url string", *RESULT_COLUMNS)
    result = classify_urls(pages, rules, **kwargs)
    assert "Exchange" not in plan_of(result)
    return collect_columns(result, "url", *RESULT_COLUMNS)


def test_classifies_example_urls(spark):
    long_host = "net." * 500_000 + "net"
    long_path = "/es/" + "x" * 1_000_000
    cases = [
        (
            "http://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://a.org/b.net/fr/", "a.org", "/b.net/fr/", None, "allow"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("?to=x://É.net/es/\n://b", "É.net", "/es/\n://b", "net/es/", "block"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/es/", "block"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(
        run_url_filter(spark, [case[0] for case in cases], URL_RULES), cases
    )


def test_random_wildcard_rules_match_regex_reference(spark):
    rng = random.Random(2)

    def random_str(alphabet: str, min_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, 6)))

    def matches(pattern: str, host: str, path: str) -> bool:
        host_re, slash, path_re = (
            re.escape(part).replace(r"\*", ".*").replace(r"\?", ".")
            for part in pattern.partition("/")
        )
        return bool(
            re.fullmatch(rf"(.*\.)?{host_re}", host) and re.match(slash + path_re, path)
        )

    patterns = [
        random_str("aabbé.*?", 3) + rng.choice(["", "/" + random_str("ab漢/*?", 0)])
        for _ in range(80)
    ]
    rules = [Rule(rng.choice(["allow", "block"]), pattern) for pattern in patterns]
    urls = [
        f"x://{random_str('abé.', 0)}/{random_str('ab漢/', 0)}" for _ in range(3000)
    ]
    rows = run_url_filter(spark, urls, rules, default="block")
    for _, host, path, rule, verdict in rows:
        matching = [rule for rule in rules if matches(rule.pattern, host, path)]
        expected = max(
            matching, key=lambda r: (len(r.pattern), r.verdict), default=("block", None)
        )
        assert (verdict, rule) == expected
    assert len(rows) == len(urls) and len({row[3] for row in rows}) > 20


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, ["x://a/b"], []) == [
        ("x://a/b", "a", "/b", None, "allow")
    ]
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], [Rule("maybe", "com")])

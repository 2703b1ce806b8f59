"""Tests for URL filtering. All URLs are fictitious."""

import random

import pytest

from shoptrail.llm import url_filter
from shoptrail.llm.queries import URL_RULES
from shoptrail.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.builders import make_df
from tests.comparing import assert_rows_equal


def run_url_filter(spark, urls, rules=URL_RULES, **options):
    pages_df = make_df(spark, "url string", [(url,) for url in urls])
    result_df = apply_url_rules(pages_df, make_df(spark, RULE_SCHEMA, rules), **options)
    return result_df.select("url", "host", "path", "rule", "verdict")


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 5000 + "net"
    long_path = "/fr/" + "x/" * 5000
    expected = [
        (
            "http://example.com/en/a?b/#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "x://A.WWW.Example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        ("x://É.net/es/\n://b.com/", "É.net", "/es/\n://b.com/", "net/es/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    assert_rows_equal(run_url_filter(spark, [row[0] for row in expected]), expected)


def test_ties_resolve_to_block_and_null_rule_fields_are_handled(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("B.test", None, "allow"),
    ]
    rules += [(None, "/", "allow"), ("c.test", "/", None)]
    result_df = run_url_filter(
        spark, ["x://a.test/xyz", "x://b.test", "x://c.test/"], rules, default="block"
    )
    expected = [("test/xy", "block"), ("b.test", "allow"), (None, "block")]
    assert_rows_equal(result_df.select("rule", "verdict"), expected)


def test_shuffle_join_with_prefix_collisions_matches_brute_force(
    spark, monkeypatch, no_broadcast
):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def match_rule(host, path):
        matches = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return max(matches)[:0:-1] if matches else (None, "allow")

    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rules = [
        (*random_host_and_path(), rng.choice(url_filter.VERDICTS)) for _ in range(300)
    ]
    urls = [random_host_and_path() for _ in range(500)]
    result_df = run_url_filter(
        spark, [f"x://{host}{path}" for host, path in urls], rules
    )
    assert_rows_equal(
        result_df.drop("url"), [(*url, *match_rule(*url)) for url in urls]
    )


def test_overwrites_existing_output_columns(spark):
    schema = "url string, host int, rule int, verdict int, prefix int"
    pages_df = make_df(spark, schema, [("x://a.com/", 1, 2, 3, 4)])
    assert apply_url_rules(
        pages_df, make_df(spark, RULE_SCHEMA, URL_RULES)
    ).first().asDict() == {
        "url": "x://a.com/",
        "host": "a.com",
        "path": "/",
        "rule": "com/",
        "verdict": "allow",
        "prefix": 4,
    }


def test_empty_tables(spark):
    assert_rows_equal(run_url_filter(spark, []), [])
    assert_rows_equal(
        run_url_filter(spark, ["x://a/"], []), [("x://a/", "a", "/", None, "allow")]
    )


@pytest.mark.parametrize(
    "rule", [("a", "/", "maybe"), ("a/b", "/", "block"), ("a", "b", "block")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="Not a valid rule"):
        run_url_filter(spark, [], [rule])

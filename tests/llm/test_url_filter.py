"""Tests for rule-based and vocabulary-based URL filtering. All URLs are synthetic."""

from tests.helpers import assert_same_rows, get_executed_plan
from weekfeat.llm.queries import URL_RULES
from weekfeat.llm.url_filter import ALLOW, BLOCK, Rule, UrlVocabulary, classify_urls


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.NET/x?y/z#w", "a.net", "/x", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://a.net", "a.net", "", None, ALLOW),
        ("http://planet/x", "planet", "/x", None, ALLOW),
        ("http://a.net:80/x", "a.net:80", "/x", None, ALLOW),
        (
            "https://casino.example.net/en/1",
            "casino.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("https://myexample.com/de/", "myexample.com", "/de/", None, ALLOW),
        (
            "x://É.Example.com/de/://b",
            "É.example.com",
            "/de/://b",
            "example.com/de/",
            BLOCK,
        ),
        ("http://a.org?/fr/", "a.org", "", None, ALLOW),
        ("http://a\n.org/fr/\n", "a\n.org", "/fr/\n", "org/fr/", ALLOW),
        ("a.net/x", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    classified_df = classify_urls(pages(spark, [case[0] for case in cases]), URL_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert "Exchange" not in get_executed_plan(classified_df)


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    vocabulary = UrlVocabulary(
        ["casino", "free-spins"], {"bet": 1.0, "free": 0.5, "pills": 2.5, "sex": 1.0}
    )
    cases = [
        ("http://my-CASINO24.test/", ["casino"], [], BLOCK),
        ("http://a.test/%63asino", ["casino"], [], BLOCK),
        ("http://a.test/free-spins", ["free-spins"], ["free"], BLOCK),
        ("http://essex.test/alphabet/casinoé", [], [], ALLOW),
        ("http://bet.test/bet/bet", [], ["bet"], ALLOW),
        ("http://a.test/pills", [], ["pills"], ALLOW),
        ("http://free.test/bet", [], ["bet", "free"], ALLOW),
        ("http://sex.test/?q=bet", [], ["bet", "sex"], BLOCK),
        ("casino", ["casino"], [], BLOCK),
        ("http://a.test/" + "x/" * 500_000 + "casino", ["casino"], [], BLOCK),
    ]
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), vocabulary=vocabulary
    )
    assert_same_rows(
        classified_df.select("url", "strict_terms", "soft_terms", "verdict"), cases
    )


def test_blocks_on_ties_keeps_duplicates_and_overwrites_conflicting_columns(spark):
    pages_df = pages(spark, ["http://a.test/x"] * 2).selectExpr(
        "url", "1 AS host", "2 AS verdict", "3 AS other"
    )
    classified_df = classify_urls(
        pages_df, [Rule(ALLOW, "a.test"), Rule(BLOCK, "a.test")], UrlVocabulary([], {})
    )
    assert_same_rows(
        classified_df.select("host", "verdict", "other"), [("a.test", BLOCK, 3)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), URL_RULES).collect() == []

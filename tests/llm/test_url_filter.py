"""Test URL parsing, rule precedence and classifier accuracy on unseen synthetic hosts."""

import random

import pytest

from chalkline.llm.queries import URL_RULES
from chalkline.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tests.llm.support import (
    generate_text,
    find_python_operators,
    add_conflicting_columns,
)
from tests.support.rows import assert_same_rows, create_df, records

LABELLED_URL_SCHEMA = "url string, blocked boolean"
LONG_PATH = "/" + "news/" * 40_000
CASES = [
    (
        "https://A.Example.NET/en/x?y=/de/#z",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    (
        "http://casino.example.net/en/",
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("x://net/", "net", "/", "net/", "block"),
    ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://pills.org/fr/", "pills.org", "/fr/", "org/fr/", "allow"),
    ("http://pills.org/fr", "pills.org", "/fr", None, "block"),
    ("http://news.net?next=http://a.org/fr/", "news.net", "", None, "allow"),
    ("http://É-news.cabinet/a\nb", "É-news.cabinet", "/a\nb", None, "allow"),
    (f"http://news.org{LONG_PATH}", "news.org", LONG_PATH, None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    *[(None, "", "", None, "allow")] * 2,
]


def generate_labelled_urls(seed, n_urls):
    rng = random.Random(seed)
    for i in range(n_urls):
        blocked = i % 4 == 0
        random_word = generate_text(rng.random(), 1)
        keyword = rng.choice(
            ["casino", "pills"] if blocked else ["news", generate_text(rng.random(), 1)]
        )
        yield rng.choice(
            [
                f"http://{random_word}-{keyword}.com/",
                f"http://{random_word}.org/{keyword}/1",
            ]
        ), blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 400),
        (None, True),
        ("http://a.org/", None),
        ("junk", False),
    ]
    return fit_url_model(
        add_conflicting_columns(
            create_df(spark, LABELLED_URL_SCHEMA, rows * 2), "host"
        ),
        max_examples=350,
    )


def test_parses_urls_matches_rules_and_assigns_verdicts(spark, model):
    pages_df = add_conflicting_columns(
        create_df(spark, "url string", CASES), "host", "Verdict", "rule"
    )
    classified_df = classify_urls(pages_df, model, URL_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES
    )
    assert "odd.name" in classified_df.columns and not find_python_operators(
        classified_df
    )


def test_generalizes_to_unseen_hosts_and_paths(spark, model):
    classified_rows = records(
        classify_urls(
            create_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 200)), model
        )
    )
    assert (
        sum((row["verdict"] == "block") == row["blocked"] for row in classified_rows)
        >= 198
    )


def test_first_rule_wins_ties_and_untrained_model_blocks_nothing(spark):
    untrained_model = fit_url_model(create_df(spark, LABELLED_URL_SCHEMA, []))
    pages_df = create_df(
        spark, "url string", [("http://a.org/",), ("http://casino.com/",)]
    )
    classified_df = classify_urls(
        pages_df, untrained_model, [UrlRule("block", "org"), UrlRule("allow", "org")]
    )
    assert [row["verdict"] for row in records(classified_df)] == ["block", "allow"]
    assert classify_urls(pages_df.limit(0), untrained_model, URL_RULES).collect() == []

"""All sites in this file are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from holdfast.llm.queries import LISTED_URL_RULES, url_verdicts
from holdfast.llm.url_filter import MiningSettings, classify_urls, mine_url_rules
from holdfast.runtime.small import create_small_df
from tests.llm.support import documents, preserves_extra_columns, sort_null_safe


def create_pages_df(spark, urls):
    pages_df = documents(spark, enumerate(urls)).withColumnRenamed("text", "url")
    return pages_df.selectExpr("*", "1 AS verdict", "2 AS host")


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "url string, verdict string")


def tokenize_url(url: str) -> list[str]:
    components = re.search(
        "://(?P<host>[^/?#]*)(?P<path>[^?#]*)(?P<query>[^#]*)", url.lower()
    ).groupdict()
    return sorted(
        {
            f"{component}:{word}"
            for component, text in components.items()
            for word in re.findall("[a-z]+", text)
        }
    )


def test_mined_rules_and_verdicts_match_brute_force(spark):
    rng = random.Random(8)

    def make_url():
        host, path = (
            "-".join(rng.sample(["free", "win", "news", "shop", "blog"], 2))
            for _ in range(2)
        )
        return f"https://{host}.test/{path}/{rng.randrange(10**6)}{rng.choice(['', '?ref=1', '#top'])}"

    urls = [make_url() for _ in range(300)]
    block_flags = [
        {"host:free", "path:win"} <= set(tokenize_url(url)) or rng.random() < 0.1
        for url in urls
    ]
    labels = [
        (url, "block" if is_blocked else "allow")
        for url, is_blocked in zip(urls, block_flags)
    ]
    # Add a frequent host whose URLs have too many tokens to enumerate every subset.
    labels += [
        (f"http://deep.test/{'/'.join('abcdefghijklmnopqrstuvwxyz')}/{i}", "block")
        for i in range(12)
    ]
    counts = Counter(
        (itemset, verdict)
        for url, verdict in labels
        for size in (1, 2, 3)
        for itemset in combinations(tokenize_url(url), size)
    )
    confidences = {
        (itemset, verdict): n / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, verdict), n in counts.items()
    }
    expected = {
        rule: (counts[rule], confidence)
        for rule, confidence in confidences.items()
        if counts[rule] >= 10 and confidence >= 0.85
    }

    edge_case_labels = [labels[0], (None, "block"), (urls[1], None), (urls[2], "maybe")]
    rules_df = mine_url_rules(
        create_labels_df(spark, labels + edge_case_labels),
        MiningSettings(min_support=0.03, min_confidence=0.85),
    )
    assert {
        (tuple(row.tokens), row.verdict): (row.support, row.confidence)
        for row in rules_df.collect()
    } == expected
    assert (("host:free", "path:win"), "block") in expected and (
        ("host:free",),
        "block",
    ) not in expected

    ranked_rules = sorted(
        expected,
        key=lambda rule: (-confidences[rule], -counts[rule], len(rule[0]), rule),
    )
    for row in classify_urls(
        create_pages_df(spark, [make_url() for _ in range(100)] + ["x://other"]),
        [],
        rules_df,
    ).collect():
        matching_rules = [
            (" ".join(itemset), verdict)
            for itemset, verdict in ranked_rules
            if set(itemset) <= set(tokenize_url(row.url))
        ]
        assert (row.mined_rule, row.verdict) == [*matching_rules, (None, "allow")][0]


def test_applies_longest_listed_rule_and_allows_malformed_urls(spark):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "a://É.example.com/de/\nb://org/fr/",
            "É.example.com",
            "/de/\nb://org/fr/",
            "example.com/de/",
            "block",
        ),
        (
            "http://x.org/fr/" + "long/" * 50_000,
            "x.org",
            "/fr/" + "long/" * 50_000,
            "org/fr/",
            "allow",
        ),
        *[
            (url, "", "", None, "allow")
            for url in (None, "", "example.net/x", "example.net/x")
        ],
    ]
    empty_rules_df = mine_url_rules(create_labels_df(spark, []))
    actual = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]),
        LISTED_URL_RULES,
        empty_rules_df,
    ).collect()
    assert sort_null_safe(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ) == sort_null_safe(expected)
    assert preserves_extra_columns(actual)
    assert (
        classify_urls(
            create_pages_df(spark, []), LISTED_URL_RULES, empty_rules_df
        ).collect()
        == []
    )


@pytest.fixture
def crawl(spark, tmp_path) -> str:
    hosts = (
        ["casino-jackpot.example.com"] * 30
        + ["news.example.com"] * 60
        + ["jackpot.org", "casino.example.net"]
    )
    urls = [f"https://{host}/en/{i}" for i, host in enumerate(hosts)]
    create_small_df(spark, enumerate(urls), "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    return str(tmp_path)


def test_mined_rules_generalize_beyond_seed_words_and_listed_rules_take_precedence(
    spark, crawl
):
    verdicts = {
        (row.host, row.verdict, row.rule, row.mined_rule)
        for row in url_verdicts(spark, crawl).collect()
    }
    assert verdicts == {
        ("casino-jackpot.example.com", "block", None, "host:casino"),
        ("news.example.com", "allow", None, "host:news"),
        ("jackpot.org", "block", None, "host:jackpot"),
        ("casino.example.net", "allow", "example.net/en/", None),
    }

"""Tests for URL filter rules and character n-gram models. The URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from starsift.llm import queries, sql
from starsift.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.support import (
    NO_BROADCAST_CONF,
    collect_by_id,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured, create_dataframe

PAGES = "page_id bigint, url string"
TLD_RULES = [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")]


def _generate_url(seed: int, is_spam: bool, tld: str) -> str:
    rng = random.Random(seed)
    words = (
        ["casino", "win", "xx7", "free", "pillz"]
        if is_spam
        else ["library", "news", "guide", "école", "🙂"]
    )
    return f"https://{'-'.join(rng.choices(words, k=2))}.{tld}/{'/'.join(rng.choices(words, k=3))}?id={seed}"


def _log_likelihood(url: str, counts: dict[str, Counter]) -> float:
    padded, total = f"\x02\x02\x02\x02{url}\x03", 0.0
    for i in range(4, len(padded)):
        probability = 1 / 128
        for order in range(5):
            char_counts = counts[padded[i - order : i]]
            if char_counts.total() >= 2:
                probability = (
                    char_counts[padded[i]] + len(char_counts) * probability
                ) / (char_counts.total() + len(char_counts))
        total += math.log(probability)
    return total / (len(url) + 1)


def _count_ngrams(urls: list[str]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for padded in (f"\x02\x02\x02\x02{url}\x03" for url in urls):
        for i in range(4, len(padded)):
            for order in range(5):
                counts[padded[i - order : i]][padded[i]] += 1
    return counts


def test_sample_rules_match_reference_sql(spark, data_dir):
    result = queries.url_filter_results(spark, data_dir)
    rule_matches = result.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_matches, run_reference_sql(data_dir, sql.URL_RULE_MATCHES))


def test_scores_match_brute_force_and_classify_unmatched_urls(spark):
    allowed_urls = [_generate_url(n, False, "good") for n in range(150)]
    blocked_urls = [_generate_url(n, True, "bad") for n in range(100)]
    unmatched_urls = [_generate_url(n, n % 2 == 1, "test") for n in range(1000, 1060)]
    urls = [*unmatched_urls, *allowed_urls, *blocked_urls, *[blocked_urls[0]] * 100]

    with configured(spark, NO_BROADCAST_CONF):
        actual = collect_by_id(
            classify_urls(
                create_dataframe(spark, PAGES, list(enumerate(urls))), TLD_RULES
            ),
            "page_id",
        )

    allowed_counts = _count_ngrams(allowed_urls)
    blocked_counts = _count_ngrams(blocked_urls)
    expected = [
        _log_likelihood(url, allowed_counts) - _log_likelihood(url, blocked_counts)
        for url in urls
    ]
    assert [actual[page_id].score for page_id in range(len(urls))] == pytest.approx(
        expected, abs=1e-7
    )
    assert [actual[page_id].verdict for page_id in range(60)] == [ALLOW, BLOCK] * 30
    assert actual[0].allow_probability > 0.8 > 0.2 > actual[1].allow_probability


def test_longest_rule_match_handles_edge_case_urls_duplicates_and_extra_columns(spark):
    long_path = "/en/" + "é" * 200_000
    cases = {
        "http://A.Example.COM/en/x?q=/es/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/a://com/": ("net", "/fr/a://com/", "net/fr/", BLOCK),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        "http://É.com?/": ("É.com", "", None),
        "http://example.com:80/": ("example.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = create_dataframe(
        spark, PAGES, [*enumerate(cases), (None, None), (None, None)]
    )

    rows = classify_urls(with_clashing_columns(pages), queries.URL_RULES).collect()

    actual = {row.page_id: row for row in rows}
    assert len(rows) == len(cases) + 2 and {row.verdict for row in rows} <= {
        ALLOW,
        BLOCK,
    }
    assert [
        actual[n][1 : 1 + len(expected)] for n, expected in enumerate(cases.values())
    ] == list(cases.values())


def test_allows_unmatched_urls_when_training_data_lacks_a_class(spark):
    actual = collect_by_id(
        classify_urls(
            create_dataframe(spark, PAGES, [(1, "x://a.bad/"), (2, "x://a.test/")]),
            TLD_RULES,
        ),
        "page_id",
    )
    assert (actual[1].verdict, actual[2].verdict, actual[2].allow_probability) == (
        BLOCK,
        ALLOW,
        0.5,
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_dataframe(spark, PAGES, []), []).collect() == []

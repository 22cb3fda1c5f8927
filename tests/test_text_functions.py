"""Edge case tests for text column expressions. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit, md5

from starsift.functions import text
from starsift.functions.cleaning import RewriteRule, clean_text
from starsift.functions.columns import fingerprint_columns, hash_sort_key
from starsift.functions.json_text import string_elements
from starsift.queries.text import clean_review_text
from tests import brute_force
from tests.support import (
    assert_column_mapping,
    assert_same_rows,
    create_dataframe,
    read_input,
)

REWRITES = [
    RewriteRule("won t", "will not"),
    RewriteRule("will not focus", "no_focus"),
    RewriteRule("ha ha", "laugh"),
    RewriteRule("laugh laugh", "ha ha ha"),
    RewriteRule("ha", "hum"),
    RewriteRule("1440p", "quad_hd"),
    RewriteRule("um", ""),
]


def test_tidy_strips_unicode_whitespace_but_collapses_only_ascii_whitespace(spark):
    cases = {
        None: None,
        "": None,
        "\u00a0 \t\u3000": None,
        "\u2003 a \r\n b\tc  d\u00a0": "a b c d",
        "a\u00a0\u00a0b\x0bc": "a\u00a0\u00a0b\x0bc",
        "\x1c\u200ba": "\x1c\u200ba",
    }
    assert_column_mapping(spark, text.tidy, cases)


def test_plain_tokens_drop_lower_case_urls_only(spark):
    cases = {
        None: "",
        "!!! ???": "",
        "Won't fit_my TV, café 4K": "won t fit my tv caf 4k",
        "see https://a.example/x\u00a0y and www.b.example.": "see and",
        "WWW.B.EXAMPLE www. http://": "www b example www http",
    }
    assert_column_mapping(spark, text.plain_tokens, cases)


def test_word_ngrams(spark):
    cases = {
        "": [],
        "a": [],
        "a b": ["a b"],
        "a b a b": ["a b", "b a", "a b", "a b a", "b a b"],
    }
    assert_column_mapping(
        spark, lambda col: text.word_ngrams(text.split_words(col), 2, 3), cases
    )


def test_string_elements_requires_valid_flat_json_array(spark):
    cases = {
        ' ["a", "\\u00e9", "a", "", null, 1, true, "[x]"] ': ["a", "é", "", "[x]"],
        **dict.fromkeys(
            [None, "", "null", "[]", '"a"', '{"a": "b"}', '["a", ["b"]]', '["a", {}]'],
            [],
        ),
        **dict.fromkeys(
            [
                '["a"',
                '["a"] x',
                '["a"],["b"]',
                "['a']",
                '["a",]',
                '["a", NaN]',
                '["a"]]}',
            ],
            [],
        ),
    }
    assert_column_mapping(spark, string_elements, cases)


def test_fingerprints_distinguish_nulls_and_column_boundaries(spark):
    rows = [
        (None, None),
        ("", None),
        (None, ""),
        ("", ""),
        ("ab", "c"),
        ("a", "bc"),
        ("x", None),
        (None, "x"),
    ]
    fingerprints_df = create_dataframe(spark, "a string, b string", rows + rows).select(
        *fingerprint_columns("a", "b").values()
    )
    assert fingerprints_df.distinct().count() == len(rows)


def test_hash_sort_key_treats_null_as_empty_string(spark):
    row = (
        spark.range(1)
        .select(hash_sort_key("'a'", "string(NULL)", "7"), md5(lit("a||7")))
        .first()
    )
    assert row[0] == row[1]


def test_cleaning_steps(spark):
    cases = {
        None: "",
        "It WON&#39;T<br />focus &amp;amp; more": "it no_focus more",
        "ＡＢＣ ﬁne": "abc fine",
        "go HTTP://x.example/a\u2028on": "go on",
        "ha ha ha ha ha": "hum hum",
        "my 3 years 2nd old boy, week 5 old": "my boy week old",
        "deadbeefcafe sku_1234 ab12 101st 1440p _": "ab12 101st quad_hd _",
        "no a no 7 no no nope": "no no nope",
        "&#" + "9" * 5000 + ";ok &#00000000065;bc": "ok abc",
        "amp " * 20_000
        + "year "
        + "amp " * 20_000
        + "old "
        + "end " * 20_000: "end end",
    }
    assert_column_mapping(spark, lambda col: clean_text(col, REWRITES), cases)


@pytest.mark.parametrize("rewrites", [REWRITES, []])
def test_cleaning_matches_brute_force_on_random_texts(spark, rewrites):
    words = "won t will not focus ha ha laugh um br videoid year days old amp 1st 22 a abcdefabcdef x1234567 www. _"
    separators = [
        " ",
        " ",
        " ",
        "  ",
        "'",
        "-",
        "\n",
        "\u00a0",
        "&amp;",
        "&nbsp",
        "é",
        "",
    ]
    rng = random.Random(3)
    texts = {
        "".join(
            rng.choice(words.split()) + rng.choice(separators)
            for _ in range(rng.randint(0, 14))
        )
        for _ in range(4000)
    }
    expected = {value: brute_force.clean_text(value, rewrites) for value in texts}
    assert_column_mapping(spark, lambda col: clean_text(col, rewrites), expected)


def test_clean_review_text_matches_brute_force(spark, data_dir):
    rules = sorted(
        read_input(data_dir, "text_rewrites"), key=lambda rule: rule["rule_order"]
    )
    rewrites = [(rule["phrase"], rule["replacement"]) for rule in rules]
    expected = [
        {
            name: review[name]
            for name in ("category_name", "parent_asin", "user_id", "timestamp_ms")
        }
        | {"clean_text": brute_force.clean_text(review["text"], rewrites)}
        for review in read_input(data_dir, "raw_reviews")
    ]
    assert_same_rows(clean_review_text(spark, data_dir), expected)

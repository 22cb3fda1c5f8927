"""Tests for text cleaning in Arrow batches. All test texts are synthetic."""

from __future__ import annotations

import random

import pytest

from starsift.functions.cleaning import RewriteRule, clean_text
from starsift.operators.text import preparation
from starsift.operators.text.preparation import (
    VIEWS,
    TokenPolicy,
    WordLists,
    clean_documents,
)
from starsift.plans.corpus import CorpusPlan
from starsift.plans.warehouse import WarehousePlan
from starsift.queries import issues, topics
from starsift.queries import text as text_queries
from starsift.settings import CorpusSettings
from starsift.sources.inputs import Inputs
from tests.support import assert_column_mapping, create_dataframe, write_inputs
from tests.test_text_functions import REWRITES


def test_rows_in_a_batch_are_cleaned_independently(spark):
    texts = ["won", "t year", "old no", "no", "no no no", "", None, "go bad go bad go"]
    df = create_dataframe(spark, "text string", [(text,) for text in texts]).coalesce(1)

    cleaned_df = df.select(clean_text(df["text"], REWRITES, left_out={"bad"}))

    assert [text for (text,) in cleaned_df.collect()] == [
        "won",
        "year",
        "old no",
        "no",
        "no no",
        "",
        "",
        "go go go",
    ]
    assert (
        "regexp_replace"
        not in cleaned_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_rewrite_rules_allow_empty_patterns_and_arbitrary_replacements(spark):
    rules = [
        RewriteRule("", "never"),
        RewriteRule("wifi", "Wi-Fi é"),
        RewriteRule("é on", "up"),
    ]
    assert_column_mapping(
        spark,
        lambda text: clean_text(text, rules),
        {"WiFi on, wifi": "Wi-Fi up Wi-Fi é", "!": ""},
    )


def test_batch_cleaning_matches_column_expression(spark):
    words = (
        "won t will not focus ha ha um br year days old amp 1st 22 a x1234567".split()
    )
    rng = random.Random(8)

    def generate_document(review_count: int) -> str:
        return " review_boundary ".join(
            " ".join(rng.choices(words, k=rng.randint(1, 9)))
            for _ in range(review_count)
        )

    rows = [
        (generate_document(review_count), review_count)
        for review_count in range(20, 170)
    ]
    documents_df = create_dataframe(
        spark, "aggregated_text string, sampled_review_count bigint", rows
    ).coalesce(1)

    actual, expected = (
        clean_documents(documents_df, REWRITES, CorpusSettings(), in_batches).collect()
        for in_batches in (True, False)
    )

    assert actual == expected and len(expected) == 145


@pytest.mark.parametrize(
    "query",
    [
        issues.issue_evidence_scope,
        topics.topic_driver_report,
        topics.topic_driver_evaluation,
        text_queries.text_preparation_audit,
        topics.topic_summary,
        topics.cause_topic_evidence,
        topics.topic_model,
        topics.topic_clipping_bias,
        topics.topic_segments,
        topics.topic_top_terms,
    ],
)
def test_full_corpus_queries_use_batch_cleaning(spark, query, tmp_path, monkeypatch):
    def stub_clean_documents(documents, rewrites, settings, in_batches=False):
        raise InterruptedError(f"in batches: {in_batches}")

    monkeypatch.setattr(CorpusPlan, "source_documents", None)
    monkeypatch.setattr(preparation, "clean_documents", stub_clean_documents)
    with pytest.raises(InterruptedError, match="in batches: True"):
        query(spark, write_inputs(tmp_path))


@pytest.mark.parametrize("view", VIEWS)
def test_batch_tokenisation_matches_column_expression(
    spark, view, tmp_path, monkeypatch
):
    word_lists = {
        "stopword": {"the"},
        "technical": {"tv", "42"},
        "remedy": {"refund"},
        "delivery": {"box"},
    }
    policy = TokenPolicy(
        {"boxes": "box", "tvs": "tv", "went": "go", "ten": "100"}, WordLists(word_lists)
    )
    words = "the tv tvs 42 100 ten 4k 1080p ²³⁴ éé café refund boxes went fan ".split(
        " "
    )
    rng = random.Random(3)
    rows = [
        [" ".join(rng.choices(words, k=4)) for _ in range(rng.randint(0, 3))]
        for _ in range(2500)
    ]
    cleaned_df = spark.createDataFrame(
        enumerate([None, *rows, None]), "id int, reviews array<string>"
    ).coalesce(1)
    expected = preparation.tokenise_documents(cleaned_df, policy, view).collect()
    plan = CorpusPlan(WarehousePlan(Inputs(spark, str(tmp_path))))
    plan.cleaned_documents, plan.token_policy = cleaned_df, policy

    monkeypatch.delattr(TokenPolicy, "tokens")

    assert plan.tokenised(view).collect() == expected

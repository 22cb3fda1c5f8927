"""Tests for applying issue rules to all reviews, using a synthetic dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from starsift.plans.corpus import CorpusPlan
from starsift.plans.issues import IssuePlan
from starsift.plans.warehouse import WarehousePlan
from starsift.settings import Settings
from starsift.sources.inputs import Inputs
from tests.support import write_inputs

JANUARY = date(1970, 1, 1)
MARCH = date(1970, 3, 1)
# (parent_asin, rating, days since the Unix epoch, text)
REVIEWS = [
    ("lamp", 1, 0, "It is DEAD, refund!"),
    ("lamp", 2, 0, "dead and won't start, the case cracked"),
    ("lamp", 1, 60, "the case soon cracked <br>"),
    ("lamp", 5, 60, "dead quiet"),
    ("lamp", 3, 60, "dead"),
    ("other", 1, 60, "battery dead"),
    ("other", 1, 60, "dead"),
    ("other", 1, None, "refund"),
]
TERMS = [
    ("power", "title", "lamp", None),
    ("power", "review", "battery", None),
    ("power", "failure", "dead", None),
    ("power", "failure", "no_start", None),
    ("power", "exclude", "quiet", None),
    ("body", "title", "lamp", None),
    ("body", "review", "case", None),
    ("body", "failure", "case", "cracked"),
    ("body", "failure", "cracked", "case"),
    ("body", "comment", "case", None),
    ("unlisted", "failure", "dead", None),
]
SMALL_DATASET_SETTINGS = Settings().override(
    warehouse={"product_peer_reviews": 3, "month_reviews": {"middle": 2}},
    corpus={
        **dict.fromkeys(
            ["min_review_length", "min_review_tokens", "min_review_alphabetic_tokens"],
            1,
        ),
        **dict.fromkeys(
            ["min_group_reviews", "usable_document_length", "usable_document_reviews"],
            2,
        ),
    },
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> IssuePlan:
    category_key = {"category_name": "Electronics"}
    reviews = [
        category_key
        | {
            "parent_asin": parent_asin,
            "user_id": str(user_id),
            "rating": rating,
            "text": text,
            "verified_purchase": True,
        }
        | {"timestamp_ms": epoch_day and epoch_day * 86_400_000}
        for user_id, (parent_asin, rating, epoch_day, text) in enumerate(REVIEWS)
    ]
    base_product = category_key | {"main_category": "Gear", "price": "5"}
    input_dir = write_inputs(
        tmp_path_factory.mktemp("reviews"),
        raw_reviews=[*reviews, reviews[0]],
        raw_products=[
            base_product | {"parent_asin": "lamp", "title": "Desk Lamp"},
            base_product | {"parent_asin": "other"},
        ],
        category_policy=[("Electronics", "allow_main", "Gear")],
        text_rewrites=[(1, "won t start", "no_start"), (2, "fell apart", "fell_apart")],
        token_lists=[("remedy", "refund"), ("protected", "start")],
        issue_buckets=[
            ("power", 1, 2, False, 0.85, "Power", ""),
            ("body", 2, 1, True, 0.85, "Body", ""),
        ],
        issue_terms=TERMS,
    )
    plan = IssuePlan(
        CorpusPlan(WarehousePlan(Inputs(spark, input_dir), SMALL_DATASET_SETTINGS))
    )
    plan.corpus.reused("text_foundation")
    return plan


def test_classifies_each_deduplicated_review_independently(shop):
    assert [
        row[-4:] for row in shop.classify_all_reviews.orderBy("user_id").collect()
    ] == [
        ("it is dead", "power", 1, "power"),
        ("dead and no_start the case cracked", "power,body", 2, "body"),
        ("the case soon cracked", "body", 1, "body"),
        ("dead quiet", "", 0, None),
        ("dead", "power", 1, "power"),
        ("battery dead", "power", 1, "power"),
        ("dead", "", 0, None),
        ("", "", 0, None),
    ]


def test_trends_count_dissatisfied_matches_and_average_over_eligible_months(shop):
    rows = shop.monthly_issue_trends.collect()
    assert len(rows) == 6
    assert {
        row.review_month: row[2:] for row in rows if row.bucket_name == "power"
    } == {
        None: ("Power", 1, 1, 0, 0.0, 0.0, False, None),
        JANUARY: ("Power", 2, 2, 2, 1.0, 1.0, True, 1.0),
        MARCH: ("Power", 5, 3, 1, 0.2, 1 / 3, True, 0.6),
    }


def test_diagnosis_ranks_recurring_issues_against_peer_products(shop):
    lamp_attributes = ("Desk Lamp", "Monitor")
    assert sorted(shop.product_issue_diagnosis.collect()) == [
        (
            "lamp",
            "body",
            *lamp_attributes,
            "Body",
            2,
            3,
            2 / 3,
            0.0,
            pytest.approx(666_667.67),
            1,
        ),
        (
            "lamp",
            "power",
            *lamp_attributes,
            "Power",
            2,
            3,
            2 / 3,
            1 / 3,
            pytest.approx(2, rel=1e-5),
            2,
        ),
    ]


def test_term_impact_counts_hits_matches_and_exclusions(shop):
    impact_by_term = {row[:4]: row[4:] for row in shop.issue_term_impact.collect()}
    assert [impact_by_term[term] for term in TERMS] == [
        (5, 3, 3, 0, False),
        (1, 1, 1, 0, False),
        (6, 4, 3, 0, False),
        (1, 1, 0, 0, False),
        (1, 0, 0, 1, False),
        (5, 2, 2, 0, False),
        (2, 2, 0, 0, False),
        (2, 2, 2, 0, False),
        *[(0, 0, 0, 0, True)] * 3,
    ]


def test_evidence_scope_counts_reviews_at_each_pipeline_stage(shop):
    assert {row[0]: row[1:-1] for row in shop.issue_evidence_scope.collect()} == {
        "Dissatisfaction": (6, 6, 6, 6, 6, 5, 4, 4, 5 / 6, 1.0, 2, 0, 0, 0.0, 0.0),
        "Satisfaction": (1, 1, 0, 0, 0, 0, 0, 0, 0.0, None, 0, 0, 0, None, None),
    }


def test_text_checks_include_tokens_removed_by_cleaning(shop):
    assert {row[:2]: row[2:] for row in shop.corpus.cleaned_text_checks.collect()} == {
        ("phrase", "no_start"): (2, 0, 1, 1, "Present"),
        ("phrase", "fell_apart"): (2, 0, 0, 0, "Absent"),
        ("protected", "start"): (2, 1, 0, 0, "Removed"),
        ("residue", "br"): (2, 1, 0, 0, "Removed"),
        ("residue", "review_boundary"): (2, 2, 2, 0, "Removed"),
        ("non_ascii", ""): (2, 0, 0, 0, "Absent"),
    }

"""Check that topic queries skip unnecessary computation without changing results. All reviews are synthetic."""

from __future__ import annotations

import random

import pytest

from starsift.domain import DISSATISFACTION
from starsift.operators.text import foundation, preparation
from starsift.plans.corpus import CorpusPlan
from starsift.plans.topics import TopicPlan
from starsift.plans.warehouse import WarehousePlan
from starsift.queries import Source
from starsift.queries import topics as topic_queries
from starsift.settings import Quota, Settings, VocabularyLimits
from starsift.sources.inputs import Inputs
from tests.support import assert_same_rows, write_inputs

SETTINGS = Settings().override(
    topics={"topic_count": 3, "vocabulary": VocabularyLimits(1, 2, Quota(2), 50, 100)}
)
THEMES = [
    "battery charger cable socket",
    "screen pixel flicker glare",
    "speaker static volume crackle",
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write inputs for nine products across three themes, each with a document in both cohorts."""
    category = {"category_name": "Electronics"}
    rng = random.Random(4)
    products = [
        category
        | {"parent_asin": f"P{n}", "main_category": "Gear", "price": f"{n + 1}.99"}
        for n in range(9)
    ]
    reviews = [
        category
        | {
            "parent_asin": f"P{n % 9}",
            "user_id": f"U{n}",
            "rating": 1.0 + n % 2 * 4,
            "verified_purchase": True,
        }
        | {
            "timestamp_ms": n,
            "text": " ".join(rng.choices(THEMES[n % 3].split(), k=12)),
        }
        for n in range(2700)
    ]
    tables = {"raw_reviews": reviews + reviews[::100], "raw_products": products}
    policy = [("Electronics", "allow_main", "Gear")]
    return write_inputs(
        tmp_path_factory.mktemp("shop"), category_policy=policy, **tables
    )


@pytest.fixture(scope="module")
def both_cohorts(spark, shop) -> TopicPlan:
    plan = TopicPlan(CorpusPlan(WarehousePlan(Inputs(spark, shop), SETTINGS)))
    assert plan.documents.count() == 18 and len(plan.topic_matrix) == 3
    return plan


@pytest.fixture
def cleaned_cohorts(monkeypatch) -> set[str]:
    """Record the cohorts of the documents passed to `clean_documents`."""
    seen_cohorts = set()
    original_clean_documents = preparation.clean_documents

    def clean_documents_spy(documents, *rules):
        seen_cohorts.update(
            cohort for (cohort,) in documents.select("sentiment_cohort").collect()
        )
        return original_clean_documents(documents, *rules)

    monkeypatch.setattr(preparation, "clean_documents", clean_documents_spy)
    return seen_cohorts


def test_topic_model_preprocesses_only_training_cohort(
    spark, shop, both_cohorts, cleaned_cohorts
):
    assert_same_rows(
        topic_queries.topic_model(spark, Source(shop, SETTINGS)),
        both_cohorts.topic_model,
    )
    assert cleaned_cohorts == {DISSATISFACTION}


def test_product_segmentation_skips_review_text_metrics(spark, shop, monkeypatch):
    warehouse = WarehousePlan(Inputs(spark, shop))
    expected = foundation.product_segments(warehouse.product_standing).toArrow()
    checkpointed_columns = set()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or original_checkpoint(df),
    )
    plan = CorpusPlan(warehouse)

    assert_same_rows(plan.product_segments, expected)
    assert plan.crowded_products is None
    assert "review_count" in checkpointed_columns and not checkpointed_columns & {
        "characters",
        "long_reviews",
        "text_reviews",
    }


def test_topic_top_terms_preprocesses_only_training_cohort(
    spark, shop, both_cohorts, cleaned_cohorts
):
    assert_same_rows(
        topic_queries.topic_top_terms(spark, Source(shop, SETTINGS)),
        both_cohorts.topic_top_terms,
    )
    assert cleaned_cohorts == {DISSATISFACTION}

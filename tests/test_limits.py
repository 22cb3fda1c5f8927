"""Boundary tests for each threshold, using synthetic datasets small enough to verify by hand."""

from __future__ import annotations

import itertools
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import DataFrame

from starsift.plans.corpus import CorpusPlan
from starsift.plans.warehouse import WarehousePlan
from starsift.settings import Settings
from starsift.sources.inputs import Inputs
from tests.support import write_inputs

RICH = {"features": '["sturdy"]'}
THIN = {"details": '{"size": 1}'}
BARE = {}
_user_ids = itertools.count()


def _make_product(
    category: str, parent_asin: str, content: dict = RICH, **overrides
) -> dict:
    return {
        "category_name": category,
        "parent_asin": parent_asin,
        "title": parent_asin,
        "main_category": "Main",
        **content,
        **overrides,
    }


def _make_reviews(
    category: str, parent_asin: str, count: int, low: int = 0, month: int = 1
) -> list[dict]:
    """Create ``count`` reviews in the given month of 2020: ``low`` with one star and the rest with five."""
    base_review = {
        "category_name": category,
        "parent_asin": parent_asin,
        "text": "This thing arrived and does its job somehow",
        "timestamp_ms": int(datetime(2020, month, 1, tzinfo=UTC).timestamp() * 1000),
        "verified_purchase": True,
    }
    return [
        {
            **base_review,
            "user_id": str(next(_user_ids)),
            "rating": 1.0 if i < low else 5.0,
        }
        for i in range(count)
    ]


def _get_columns_by_key(
    df: DataFrame, category: str, key_column: str, *value_columns: str
) -> dict:
    rows = (
        df.filter(df["category_name"] == category)
        .select(key_column, *value_columns)
        .collect()
    )
    return {row[0]: row[1:] if len(value_columns) > 1 else row[1] for row in rows}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> WarehousePlan:
    products, reviews = [], []
    for count in (99, 100, 249, 250, 999, 1000):
        products.append(_make_product("Sizes", str(count)))
        reviews += _make_reviews(
            "Sizes", str(count), count, low=count if count == 999 else 0
        )
    products += [_make_product("Sizes", "twin"), _make_product("Months", "any")]
    reviews += _make_reviews("Sizes", "twin", 1000)
    for month, (count, low) in {
        1: (1000, 100),
        2: (999, 999),
        3: (9999, 0),
        4: (249, 0),
        5: (250, 0),
    }.items():
        reviews += _make_reviews("Months", "any", count, low, month)
    reviews += _make_reviews("Months", "any", 10_000, 5000, 9) + _make_reviews(
        "Months", "any", 1000, 400, 12
    )
    for parent_asin, price, count in [
        ("a", "10", 40),
        ("b", "10", 35),
        ("c", "20", 20),
        ("d", "30", 5),
        ("e", "0", 9),
    ]:
        products.append(_make_product("Prices", parent_asin, price=price))
        reviews += _make_reviews("Prices", parent_asin, count)
    content_cases = {
        "worst": (THIN, 250, 250),
        "nearly": (THIN, 249, 249),
        "bare": (BARE, 100, 50),
        "few": (BARE, 99, 50),
    }
    for parent_asin, (content, count, low) in (
        content_cases | {f"fine{i}": (RICH, 1, 0) for i in range(15)}
    ).items():
        products.append(_make_product("Pages", parent_asin, content))
        reviews += _make_reviews("Pages", parent_asin, count, low)
    products += [
        _make_product("Pages", "untitled", title=" "),
        _make_product("Sparse", "empty", BARE),
    ]
    reviews += _make_reviews("Pages", "untitled", 1) + _make_reviews(
        "Sparse", "empty", 300, 300
    )
    for parent_asin, (count, low) in {
        "A": (250 + 140, 140),
        "B": (251 + 141, 141),
        "C": (250 + 24, 24),
    }.items():
        products.append(_make_product("Electronics", parent_asin, price="5"))
        reviews += _make_reviews("Electronics", parent_asin, count, low)
    policy = [
        (category, "allow_main", "Main")
        for category in {product["category_name"] for product in products}
    ]
    tables = {
        "raw_products": products,
        "raw_reviews": reviews,
        "category_policy": policy,
    }
    return WarehousePlan(
        Inputs(spark, write_inputs(tmp_path_factory.mktemp("limits"), **tables))
    )


def test_products_require_100_reviews_for_signals_250_for_priority_and_1000_for_high_confidence(
    shop,
):
    review_counts = _get_columns_by_key(
        shop.product_risk_signals, "Sizes", "parent_asin", "review_count"
    )
    assert sorted(review_counts.values()) == [100, 249, 250, 999, 1000, 1000]
    priority_columns = ["issue_priority_level", "evidence_confidence_level"]
    assert _get_columns_by_key(
        shop.product_issue_priority, "Sizes", "review_count", *priority_columns
    ) == {
        250: ("Monitor", "Moderate"),
        999: ("Priority review", "Moderate"),
        1000: ("Monitor", "High"),
    }


def test_products_tied_on_risk_score_and_review_count_share_a_rank(shop):
    ranking = _get_columns_by_key(
        shop.product_risk_ranking,
        "Sizes",
        "parent_asin",
        "product_risk_score",
        "category_risk_rank",
    )
    assert ranking == {
        "999": (pytest.approx(0.35 + 0.20 + 0.12), 1),
        "1000": (0, 2),
        "twin": (0, 2),
        "250": (0, 3),
    }


def test_monthly_sample_size_bands_start_at_250_1000_and_10000_reviews(shop):
    evidence_columns = [
        "monthly_sample_size_band",
        "is_trend_analysis_eligible",
        "is_high_confidence_trend_period",
    ]
    assert _get_columns_by_key(
        shop.monthly_category_signals, "Months", "review_count", *evidence_columns
    ) == {
        249: ("Very low", False, False),
        250: ("Low", False, False),
        999: ("Low", False, False),
        1000: ("Moderate", True, False),
        9999: ("Moderate", True, False),
        10_000: ("High", True, True),
    }


def test_moving_average_skips_low_volume_and_missing_months(shop):
    trend = _get_columns_by_key(
        shop.category_trends,
        "Months",
        "review_month",
        "low_rating_ratio_3_month_moving_average",
    )
    expected = {1: 0.1, 2: None, 3: 0.05, 4: None, 5: None, 9: 0.2, 12: 0.3}
    assert trend == pytest.approx(
        {date(2020, month, 1): value for month, value in expected.items()}
    )


def test_equal_price_cutoffs_leave_intermediate_bands_empty(shop):
    bands = _get_columns_by_key(
        shop.product_price_bands, "Prices", "parent_asin", "price_band"
    )
    assert bands == {"a": "Budget", "b": "Budget", "c": "Premium", "d": "Very premium"}


def test_assigns_each_content_priority_and_basis(shop):
    basis_df = shop.reused("product_content_basis")
    priority_columns = [
        "metadata_improvement_priority",
        "evidence_confidence_level",
        "basis_type",
    ]

    assert _get_columns_by_key(basis_df, "Pages", "parent_asin", *priority_columns) == {
        "worst": ("Highest priority", "High", "High volume with thin content"),
        "nearly": ("Priority review", "Moderate", "Below category content standard"),
        "bare": ("Priority review", "Moderate", "Minimum content missing"),
        "few": ("Monitor", "Low", "Monitor only"),
        "untitled": ("Use with caution", "Low", "Missing title"),
        **{f"fine{i}": ("Monitor", "Low", "Monitor only") for i in range(15)},
    }
    benchmark_columns = [
        "rich_content_support_product_ratio",
        "review_count_p75",
        "average_rating_p25",
        "low_rating_ratio_p90",
    ]
    support_columns = ["has_minimum_content_support", "has_rich_content_support"]
    assert _get_columns_by_key(
        basis_df, "Pages", "parent_asin", *benchmark_columns, *support_columns
    )["worst"] == (0.75, 1, 5.0, 50 / 99, True, False)
    assert _get_columns_by_key(
        basis_df, "Sparse", "parent_asin", *priority_columns, *benchmark_columns
    ) == {
        "empty": (
            "Use with caution",
            "Low",
            "Weak category metadata",
            0.0,
            None,
            None,
            None,
        )
    }
    assert basis_df.select("business_basis").dropna().distinct().count() == 6


def test_documents_split_above_250_reviews_and_are_clipped_above_140(shop):
    corpus = CorpusPlan(shop)
    document_sizes = (
        corpus.reused("review_documents")
        .select("parent_asin", "sampled_review_count")
        .collect()
    )
    unclipped_corpus = CorpusPlan(
        WarehousePlan(
            shop.inputs, Settings().override(corpus={"clip_above_reviews": 0})
        )
    )
    unclipped_corpus.review_documents = corpus.review_documents

    def get_kept_review_counts(plan: CorpusPlan) -> dict[int, int]:
        return dict(
            plan.clipped_documents.select(
                "clean_review_count", "kept_review_count"
            ).collect()
        )

    assert sorted(document_sizes) == [
        ("A", 140),
        ("A", 250),
        ("B", 1),
        ("B", 141),
        ("B", 250),
        ("C", 250),
    ]
    assert get_kept_review_counts(corpus) == {140: 140, 141: 120, 250: 120}
    assert get_kept_review_counts(unclipped_corpus) == {140: 140, 141: 141, 250: 250}


def test_only_reviews_after_run_date_count_as_future_dated(spark, tmp_path):
    now_ms = int(datetime.now(UTC).timestamp() * 1000)
    ms_per_day = 86_400_000
    tables = {
        "raw_products": [_make_product("Books", "any")],
        "raw_reviews": [
            {
                **_make_reviews("Books", "any", 1)[0],
                "timestamp_ms": now_ms + days * ms_per_day,
            }
            for days in (-1, 0, 2)
        ],
        "category_policy": [("Books", "allow_main", "Main")],
    }
    profile = WarehousePlan(
        Inputs(spark, write_inputs(tmp_path, **tables))
    ).review_value_profile
    assert profile.first().future_review_date_count == 1

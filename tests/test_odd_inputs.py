"""Tests on a synthetic dataset of boundary values and skewed keys, using a cluster-like configuration.

Size-based broadcasts are disabled, skewed groups are split, and the session time zone is not UTC.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from starsift.operators.frames import BROADCAST_BYTES_SETTING
from starsift.operators.ordering import SKEW_THRESHOLD_SETTING
from starsift.plans.corpus import CorpusPlan
from starsift.plans.issues import IssuePlan
from starsift.plans.warehouse import WarehousePlan
from starsift.sources.inputs import Inputs
from starsift.sources.store import TableStore
from tests.sketch_checks import check_approximate_cutoffs, check_price_distribution
from tests.stated_tables import CORPUS_TABLES, WAREHOUSE_TABLES
from tests.support import (
    REFERENCE_SETTINGS,
    SqlTables,
    assert_same_rows,
    configured,
    read_input,
    compute_tables,
    write_inputs,
)

CLUSTER_LIKE_CONF = {
    SKEW_THRESHOLD_SETTING: 100,
    BROADCAST_BYTES_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "Pacific/Auckland",
}
RULE_TABLES = (
    "text_rewrites",
    "token_forms",
    "token_lists",
    "issue_buckets",
    "issue_terms",
)

POLICY = [
    ("Electronics", "allow_main", "Gear"),
    ("Electronics", "allow_entity", "Café 😀"),
    ("Electronics", "allow_entity", 'ｚ "5"'),
    ("Electronics", "allow_entity", "7"),
    ("Electronics", "exclude_main", "Vouchers"),
    ("Electronics", "exclude_main", ""),
    ("Books", "allow_main", "Gear"),
]
SENTENCES = [
    "The battery won't hold a charge at all.",
    "It crackles, so I want my money back.",
    "The button quit responding after 2 weeks old use.",
    "Sturdy sturdy sturdy sturdy case, see www.shop.example/x",
    "My televisions show 3d advertisements<br />at 1440p.",
    "The courier left the parcels in the rain.",
]
# Product 7 has phrases unique to it; product 8's reviews are empty after cleaning.
REVIEW_TEXT_OVERRIDES = {
    7: "Echo tone echo tone echo 3d tone 4ever.",
    8: "12 34 56 78 90 amp quot nbsp 1st",
}
EDGE_CASE_REVIEW_VALUES = {
    "asin": [None, ""],
    "parent_asin": [None, "", "p0", "no metadata"],
    "user_id": [None, ""],
    "rating": [
        None,
        math.nan,
        math.inf,
        -0.0,
        0.0,
        0.999,
        1.5,
        2.4999,
        2.5,
        5.0,
        5.001,
    ],
    "title": [None, "", "　"],
    "text": [
        None,
        "",
        "  ",
        "?" * 40,
        "KK " * 15,
        "😀" * 29,
        "x" * 250,
        "a\x0b\x0bb  c\x85",
    ],
    "timestamp_ms": [
        None,
        -1,
        -62_135_596_800_000,
        -62_135_596_800_001,
        253_402_300_799_999,
        2**63 - 1,
    ],
    "helpful_vote": [None, -1, -2, 2**63 - 1, 2**63 - 1],
    "verified_purchase": [None],
    "category_name": ["Books", "Toys"],
}


def _generate_products() -> Iterator[dict]:
    defaults = {
        "category_name": "Electronics",
        "main_category": "Gear",
        "store": "Shop",
        "title": "Cable",
    }
    defaults |= {"features": '["a"]', "details": '{"a":1}'}
    for index in range(9):
        title = {1: "  ", 2: "Wall  CHARGER\n", 3: "Speaker, aerial"}.get(
            index, "Speaker"
        )
        features = "[]" if index in (0, 4) else '["a"]'
        yield defaults | {
            "parent_asin": f"P{index}",
            "title": title,
            "price": f"${index // 2}.50",
            "features": features,
        }
    yield defaults | {"parent_asin": "P0", "category_name": "Books"}
    yield defaults | {"parent_asin": None}
    for price in (None, "", "0.00", "-3", "1,299.00", "٣", "5."):
        yield defaults | {"parent_asin": f"priced {price}", "price": price}
        yield defaults | {"parent_asin": "tied", "price": price}
    for main_category in (None, " ", "gear", "Gear ", " Vouchers"):
        for categories in (
            '["ｚ \\"5\\"", "Caf\\u00e9 😀", null, "Café 😀"]',
            "[7]",
            '["7", []]',
            '"7"',
            '["7"',
        ):
            yield defaults | {
                "parent_asin": f"{main_category} {categories}",
                "main_category": main_category,
                "categories": categories,
            }


def _generate_reviews() -> Iterator[dict]:
    rng = random.Random(1)

    def make_review(product_index: int) -> dict:
        return {
            "category_name": "Electronics",
            "asin": rng.choice("AB"),
            "parent_asin": f"P{product_index}",
            "user_id": f"U{rng.randrange(10**6)}",
            "rating": float(
                rng.choice(
                    [1, 1, 1, 1, 2, 5] if product_index == 0 else [1, 2, 3, 4, 5, 5]
                )
            ),
            "text": REVIEW_TEXT_OVERRIDES.get(
                product_index, " ".join(rng.sample(SENTENCES, 2))
            ),
            "timestamp_ms": 1_600_000_000_000 + rng.randrange(4) * 2_600_000_000,
            "helpful_vote": rng.choice([1, 2] if product_index == 0 else [0, 3]),
            "verified_purchase": rng.random() < 0.85,
        }

    for product_index in range(9):
        yield from (make_review(product_index) for _ in range(249 + product_index))
    base_review = make_review(0) | {"rating": 1.0}
    # Thousands of duplicates of one review, and as many distinct reviews that tie in the sampling order.
    yield from (
        base_review | {"helpful_vote": rng.choice([None, -1, 5, index])}
        for index in range(2500)
    )
    yield from (
        base_review | {"timestamp_ms": base_review["timestamp_ms"] + offset_ms}
        for offset_ms in range(1, 2500)
    )
    for column, values in EDGE_CASE_REVIEW_VALUES.items():
        for value in values:
            yield from [make_review(5) | {column: value}] * 2


@pytest.fixture(scope="module")
def shop(spark, small_data_dir, tmp_path_factory) -> Iterator[WarehousePlan]:
    rules = {name: read_input(small_data_dir, name) for name in RULE_TABLES}
    tables = {
        "raw_reviews": list(_generate_reviews()),
        "raw_products": list(_generate_products()),
        "category_policy": POLICY,
    }
    with configured(spark, CLUSTER_LIKE_CONF):
        input_dir = write_inputs(tmp_path_factory.mktemp("shop"), **tables, **rules)
        yield WarehousePlan(Inputs(spark, input_dir), REFERENCE_SETTINGS)


@pytest.fixture(scope="module")
def shop_stated(shop) -> SqlTables:
    return SqlTables(shop.inputs.folder)


@pytest.fixture(scope="module")
def shop_corpus(shop) -> CorpusPlan:
    plan = CorpusPlan(shop)
    plan.reused("review_documents")
    assert plan.crowded_products is not None
    return plan


@pytest.fixture(scope="module")
def computed(shop, shop_corpus) -> dict[str, Future]:
    return compute_tables(shop, WAREHOUSE_TABLES) | compute_tables(
        shop_corpus, CORPUS_TABLES
    )


@pytest.mark.parametrize("name", WAREHOUSE_TABLES + CORPUS_TABLES)
def test_table_matches_reference_sql(computed, shop_stated, name):
    assert len(shop_stated[name]) > 0
    assert_same_rows(computed[name].result(), shop_stated[name])


def test_approximate_percentiles(shop, shop_stated):
    check_price_distribution(shop, shop_stated)
    check_approximate_cutoffs(shop, shop_stated)


def test_issue_classification(shop_corpus, shop_stated):
    issues = IssuePlan(shop_corpus)
    assert_same_rows(issues.document_issues, shop_stated["classify_document_issues"])
    assert_same_rows(issues.review_issue_matches, shop_stated["review_issue_matches"])


def test_extreme_and_null_months_round_trip_through_storage(
    spark, shop, shop_stated, tmp_path
):
    plan = WarehousePlan(shop.inputs)
    plan.save(TableStore(spark, str(tmp_path)), "core_reviews")
    assert_same_rows(plan.core_reviews, shop_stated["core_reviews"])

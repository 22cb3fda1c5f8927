"""Checks that approximate percentiles have a rank error of at most 1% against the exact values."""

from __future__ import annotations

from collections import defaultdict

from starsift.plans.warehouse import WarehousePlan
from tests.support import SqlTables, to_records


def _assert_near_percentile(
    cutoff: float | None, values: list[float], percentile: int
) -> None:
    assert cutoff in (values or [None])
    assert 100 * sum(value <= cutoff for value in values) >= (percentile - 1) * len(
        values
    )
    assert 100 * sum(value < cutoff for value in values) <= (percentile + 1) * len(
        values
    )


def check_price_distribution(
    warehouse: WarehousePlan, reference_tables: SqlTables
) -> None:
    prices_by_category = defaultdict(list)
    for product in to_records(reference_tables["filtered_products"]):
        prices_by_category[product["category_name"]].append(product["price_amount"])

    distribution = to_records(warehouse.price_distribution)

    assert len(distribution) == len(prices_by_category)
    for row in distribution:
        prices = prices_by_category[row["category_name"]]
        positive_prices = [price for price in prices if price]
        assert (row["product_count"], row["max_price_amount"]) == (
            len(prices),
            max(positive_prices, default=None),
        )
        assert (row["missing_price_count"], row["non_positive_price_count"]) == (
            prices.count(None),
            prices.count(0),
        )
        for percentile in (5, 25, 50, 75, 95):
            _assert_near_percentile(
                row[f"price_p{percentile:02}"], positive_prices, percentile
            )


def check_approximate_cutoffs(
    warehouse: WarehousePlan, reference_tables: SqlTables
) -> None:
    values_by_group = defaultdict(list)
    for product in to_records(reference_tables["product_measures"]):
        values_by_group[product["category_name"], "price_amount"] += [
            product.pop("price_amount")
        ] * product["review_count"]
        for measure, value in product.items():
            values_by_group[product["category_name"], measure] += [value] * (
                product["review_count"] >= 250
            )

    cutoffs = to_records(warehouse.approx_category_cutoffs)

    assert len(cutoffs) == 11 * len(reference_tables["peer_cutoffs"])
    for row in cutoffs:
        values = values_by_group[row["category_name"], row["measure"]]
        values = (
            [price for price in values if price]
            if row["measure"] == "price_amount"
            else values
        )
        assert row["value_count"] == len(values)
        _assert_near_percentile(row["cutoff"], values, row["percentile"])

"""Reports by price band."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.domain import PRICE_BANDS, PRODUCT_KEY
from starsift.functions.columns import level, label_position
from starsift.operators.frames import with_category_facts
from starsift.operators.warehouse.scopes import LIMITED
from starsift.operators.warehouse.tallies import (
    ENGAGEMENT_MEASURES,
    measure_columns,
    roll_up,
)
from starsift.settings import WarehouseSettings

_PRICE_BAND_COLUMNS = ["price_band", "price_band_order"]


def _get_price_banded_products(products: DataFrame) -> DataFrame:
    return products.filter("has_usable_price").withColumn(
        "price_band_order", label_position(PRICE_BANDS, "price_band")
    )


def product_price_bands(products: DataFrame) -> DataFrame:
    """Return the price band of each reviewed product with a usable price."""
    return _get_price_banded_products(products).select(
        *PRODUCT_KEY, "price_amount", "review_count", *_PRICE_BAND_COLUMNS
    )


def price_band_behavior(
    products: DataFrame, price_coverage: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Aggregate ratings and engagement by category and price band, grading reliability by price coverage."""
    strength_labels = ("Strong", "Usable with caution", LIMITED)
    strength = level(
        "price_analysis_coverage_ratio", settings.price_coverage, strength_labels
    )
    return with_category_facts(
        roll_up(_get_price_banded_products(products), _PRICE_BAND_COLUMNS),
        price_coverage,
    ).select(
        "category_name",
        *_PRICE_BAND_COLUMNS,
        "review_count",
        *measure_columns("average_rating", "low_rating_ratio", "one_star_ratio"),
        *measure_columns(*ENGAGEMENT_MEASURES, "verified_purchase_ratio"),
        "price_analysis_coverage_ratio",
        strength.alias("price_interpretation_strength"),
    )

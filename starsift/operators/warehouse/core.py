"""Core layer: standardise the column names and types of raw data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc_nulls_last,
    floor,
    regexp_extract,
    timestamp_millis,
    trunc,
    when,
)

from starsift.domain import PRODUCT_KEY
from starsift.functions.columns import alias_columns
from starsift.operators.ordering import top_n_per_group

_DAY_MS = 86_400_000
# The first and last millisecond of the years 1 to 9999.
_VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_PRICE_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

_TIE_BREAKERS = [
    "product_title",
    "main_category",
    "store",
    "average_rating",
    "price_amount",
    "categories_json",
    "features_json",
    "description_json",
    "details_json",
]


def _review_time_columns(epoch_ms: Column) -> dict[str, Column]:
    valid_epoch_ms = when(epoch_ms.between(*_VALID_EPOCH_MS_RANGE), epoch_ms)
    # Derive the date from epoch days so it does not depend on the session time zone.
    review_date = date_from_unix_date(floor(valid_epoch_ms / _DAY_MS).cast("int"))
    return {
        "review_timestamp_utc": timestamp_millis(valid_epoch_ms),
        "review_date": review_date,
        "review_month": trunc(review_date, "month"),
    }


def standardise_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Standardise review columns and add the UTC timestamp, date and month. No rows are dropped or cleaned."""
    return raw_reviews.selectExpr(
        "category_name",
        "asin",
        "parent_asin",
        "user_id",
        "rating",
        "helpful_vote",
        "verified_purchase",
        "title AS review_title",
        "text AS review_text",
        "timestamp_ms AS review_timestamp_ms",
    ).select("*", *alias_columns(_review_time_columns(col("review_timestamp_ms"))))


def standardise_products(raw_products: DataFrame) -> DataFrame:
    """Standardise records with a non-null ``parent_asin``, parsing the first number in the price text as the price."""
    parsed = raw_products.withColumn(
        "price", regexp_extract("price", _PRICE_PATTERN, 0).try_cast("double")
    )
    return parsed.filter("parent_asin IS NOT NULL").selectExpr(
        *PRODUCT_KEY,
        "title AS product_title",
        "main_category",
        "store",
        "average_rating",
        "rating_number",
        "price AS price_amount",
        "categories AS categories_json",
        "features AS features_json",
        "description AS description_json",
        "details AS details_json",
    )


def winning_products(records: DataFrame) -> DataFrame:
    """Deduplicate products, keeping the whole record with the most ratings and breaking ties deterministically."""
    order_by = [desc_nulls_last("rating_number"), *_TIE_BREAKERS]
    return top_n_per_group(records, PRODUCT_KEY, order_by, 1, "record_rank").drop(
        "record_rank"
    )

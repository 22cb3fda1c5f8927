"""Per-category data quality profiles of the reviews and products allowed by the category policy.

Review profiles accept unfiltered reviews along with the allowed products. They pre-aggregate by product and
apply the policy to those partial aggregates, which avoids shuffling review rows for a join. To share one scan
across several profiles, pass each the output of ``compute_partial_aggregates`` as ``partials``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, percentile_approx

from starsift.domain import PRODUCT_KEY
from starsift.functions import text
from starsift.functions.columns import to_column, fingerprint_columns, alias_columns
from starsift.operators.percentiles import SKETCH_ACCURACY
from starsift.operators.warehouse.base import (
    REVIEW_EVENT_KEY,
    USABLE_CONTENT_CONDITIONS,
)
from starsift.operators.warehouse.repeats import DuplicateBloomFilter
from starsift.settings import WarehouseSettings

_PRICE_PERCENTILES = (5, 25, 50, 75, 95)

# A per-product partial aggregate and the name of the SQL function that merges its results.
_Measure = tuple[Column, str]


def _count(condition: Column | str = "true") -> _Measure:
    return count_if(to_column(condition)), "sum"


def _sum(expr: Column | str) -> _Measure:
    return F.sum(to_column(expr)), "sum"


def _min(column: str) -> _Measure:
    return F.min(column), "min"


def _max(column: str) -> _Measure:
    return F.max(column), "max"


def _aggregate_by_product(
    reviews: DataFrame, measures: Mapping[str, _Measure], by: Sequence[str] = ()
) -> DataFrame:
    return reviews.groupBy(*PRODUCT_KEY, *by).agg(
        *[partial.alias(name) for name, (partial, _) in measures.items()]
    )


def _build_profile(
    reviews: DataFrame,
    products: DataFrame,
    measures: Mapping[str, _Measure],
    by: Sequence[str] = (),
    partials: DataFrame | None = None,
) -> DataFrame:
    if partials is None:
        partials = _aggregate_by_product(reviews, measures, by)
    return (
        partials.join(products.select(*PRODUCT_KEY), PRODUCT_KEY)
        .groupBy("category_name", *by)
        .agg(
            *alias_columns(
                {
                    name: f"{merge_func}({name})"
                    for name, (_, merge_func) in measures.items()
                }
            )
        )
    )


def compute_partial_aggregates(
    reviews: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Aggregate ``review_count`` and the overview, text and value measures by product, without policy filtering."""
    measures = (
        _overview_counts()
        | _overview_sums()
        | _text_counts()
        | _text_lengths()
        | _value_measures(settings)
    )
    return _aggregate_by_product(_with_text_length(reviews), measures)


def get_review_weights(
    reviews: DataFrame, partials: DataFrame | None = None
) -> DataFrame:
    """Return product keys with a ``weight`` column holding the number of reviews each row represents."""
    if partials is None:
        return reviews.selectExpr(*PRODUCT_KEY, "1L AS weight")
    return partials.selectExpr(*PRODUCT_KEY, "review_count AS weight")


def _overview_counts() -> dict[str, _Measure]:
    return {
        "review_count": _count(),
        "min_review_date": _min("review_date"),
        "max_review_date": _max("review_date"),
        "missing_parent_asin_count": _count("parent_asin IS NULL"),
        "missing_asin_count": _count("asin IS NULL"),
        "missing_user_id_count": _count("user_id IS NULL"),
        "missing_rating_count": _count("rating IS NULL"),
        "null_review_text_count": _count("review_text IS NULL"),
        "blank_review_text_count": _count(text.is_blank("review_text")),
        "null_review_title_count": _count("review_title IS NULL"),
        "blank_review_title_count": _count(text.is_blank("review_title")),
        "missing_review_timestamp_count": _count("review_timestamp_ms IS NULL"),
        "missing_review_date_count": _count("review_date IS NULL"),
        "verified_purchase_count": _count("verified_purchase"),
        "non_verified_purchase_count": _count("NOT verified_purchase"),
        "missing_verified_purchase_count": _count("verified_purchase IS NULL"),
    }


def _overview_sums() -> dict[str, _Measure]:
    return {
        "stars": _sum("rating"),
        "votes": _sum("double(coalesce(helpful_vote, 0))"),
        "characters": _sum(text.stripped_length("review_text")),
    }


def profile_review_overview(
    reviews: DataFrame, products: DataFrame, partials: DataFrame | None = None
) -> DataFrame:
    """Profile the date range, missing values, verified purchases and averages of reviews."""
    counts = _overview_counts()
    return _build_profile(
        reviews, products, counts | _overview_sums(), partials=partials
    ).selectExpr(
        "category_name",
        *counts,
        "try_divide(stars, review_count - missing_rating_count) AS average_rating",
        "votes / review_count AS average_helpful_vote",
        "characters / review_count AS average_review_text_length",
    )


def rating_distribution(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count reviews by category and raw rating, including invalid ratings."""
    return _build_profile(reviews, products, {"review_count": _count()}, by=["rating"])


def _with_text_length(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("length", text.stripped_length("review_text"))


def _text_counts() -> dict[str, _Measure]:
    return {
        "review_count": _count(),
        "blank_review_text_count": _count("length = 0"),
        "non_blank_review_text_count": _count("length > 0"),
        "very_short_review_count": _count("length BETWEEN 1 AND 20"),
        "short_review_count": _count("length BETWEEN 21 AND 50"),
        "long_review_count": _count("length > 1000"),
        **{
            f"review_text_{min_length}_plus_count": _count(f"length >= {min_length}")
            for min_length in (30, 50, 100)
        },
        "no_alphabetic_character_count": _count(~text.has_letter("review_text")),
        "alphabetic_word_pattern_count": _count(text.has_word("review_text")),
        "symbol_only_or_empty_count": _count(text.is_symbols_only("review_text")),
        "url_present_count": _count(text.contains_any("review_text", text.URL_SCHEMES)),
    }


def _text_lengths() -> dict[str, _Measure]:
    return {"characters": _sum("length"), "max_review_text_length": _max("length")}


def review_text(
    reviews: DataFrame, products: DataFrame, partials: DataFrame | None = None
) -> DataFrame:
    """Profile text lengths and count reviews that are blank, have no words or contain a URL."""
    counts = _text_counts()
    return _build_profile(
        _with_text_length(reviews),
        products,
        counts | _text_lengths(),
        partials=partials,
    ).selectExpr(
        "category_name",
        *counts,
        "characters / review_count AS average_review_text_length",
        "max_review_text_length",
    )


def _value_measures(settings: WarehouseSettings) -> dict[str, _Measure]:
    review_date = col("review_date")
    return {
        "review_count": _count(),
        "invalid_rating_count": _count("(rating BETWEEN 1 AND 5) IS NOT TRUE"),
        "zero_rating_count": _count("rating = 0"),
        "missing_helpful_vote_count": _count("helpful_vote IS NULL"),
        "negative_helpful_vote_count": _count("helpful_vote < 0"),
        "max_helpful_vote": _max("helpful_vote"),
        "suspicious_early_review_date_count": _count(
            review_date < settings.earliest_plausible_date
        ),
        "future_review_date_count": _count(
            review_date > (settings.today or datetime.now(UTC).date())
        ),
    }


def profile_review_values(
    reviews: DataFrame,
    products: DataFrame,
    settings: WarehouseSettings,
    partials: DataFrame | None = None,
) -> DataFrame:
    """Profile invalid ratings, invalid vote counts and out-of-range dates."""
    return _build_profile(
        reviews, products, _value_measures(settings), partials=partials
    )


def profile_duplicate_reviews(
    reviews: DataFrame,
    products: DataFrame,
    bloom: DuplicateBloomFilter | None = None,
    partials: DataFrame | None = None,
) -> DataFrame:
    """Count exact duplicate reviews before any cleaning.

    Only the Bloom filter's duplicate candidates are grouped. Every other review counts as a group of one.
    """
    unique_reviews, candidates = (bloom or DuplicateBloomFilter(reviews)).split(reviews)
    fingerprints = alias_columns(fingerprint_columns("review_title", "review_text"))
    candidate_groups = candidates.groupBy(
        *REVIEW_EVENT_KEY, "rating", *fingerprints
    ).agg(F.count("*").alias("copies"))
    # Partial aggregates include all reviews, so subtract the candidates to avoid double counting.
    adjustment = "0L" if partials is None else "-copies"
    groups = (
        get_review_weights(unique_reviews, partials)
        .selectExpr(*PRODUCT_KEY, "weight AS singles", "0L AS copies")
        .unionByName(
            candidate_groups.selectExpr(
                *PRODUCT_KEY, f"{adjustment} AS singles", "copies"
            )
        )
    )
    measures = {
        "unique_review_groups": _sum("singles + if(copies > 0, 1, 0)"),
        "duplicated_review_groups": _count("copies > 1"),
        "total_rows_in_grouping": _sum("singles + copies"),
        "duplicated_rows": _sum("if(copies > 1, copies, 0)"),
    }
    return _build_profile(groups, products, measures)


def profile_product_quality(
    products: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Profile missing product metadata and price anomalies."""
    measures = {"product_count": "count(*)"}
    for name in ("product_title", "main_category", "store"):
        measures[f"null_{name}_count"] = f"count_if({name} IS NULL)"
        measures[f"blank_{name}_count"] = count_if(text.is_blank(name))
    measures |= {
        "missing_price_count": "count_if(price_amount IS NULL)",
        "non_positive_price_count": "count_if(price_amount <= 0)",
        "usable_price_count": "count_if(price_amount > 0)",
        "high_price_count": f"count_if(price_amount > {settings.high_price})",
        "missing_average_rating_count": "count_if(average_rating IS NULL)",
        "missing_rating_number_count": "count_if(rating_number IS NULL)",
        **{
            f"missing_{name}_json_count": f"count_if(NOT {expr})"
            for name, expr in USABLE_CONTENT_CONDITIONS.items()
        },
        "average_price_amount": "avg(price_amount)",
        "max_price_amount": "max(price_amount)",
    }
    return products.groupBy("category_name").agg(*alias_columns(measures))


def profile_usable_metadata(quality: DataFrame) -> DataFrame:
    """Count products with a usable value in each field, using the output of ``profile_product_quality``."""
    unusable_counts = {
        name: f"blank_{name}_count"
        for name in ("product_title", "main_category", "store")
    }
    unusable_counts |= {
        name: f"missing_{name}_json_count" for name in USABLE_CONTENT_CONDITIONS
    }
    usable_counts = {
        f"usable_{name}_count": f"product_count - {count}"
        for name, count in unusable_counts.items()
    }
    return quality.select(
        "category_name",
        "product_count",
        "usable_price_count",
        *alias_columns(usable_counts),
    )


def price_distribution(products: DataFrame) -> DataFrame:
    """Compute approximate percentiles of positive prices, using one mergeable sketch per category."""
    percentiles = percentile_approx(
        F.expr("if(price_amount > 0, price_amount, NULL)"),
        [percent / 100 for percent in _PRICE_PERCENTILES],
        SKETCH_ACCURACY,
    )
    measures = {
        "product_count": "count(*)",
        "missing_price_count": "count_if(price_amount IS NULL)",
        "non_positive_price_count": "count_if(price_amount <= 0)",
        **{
            f"price_p{percent:02d}": percentiles[index]
            for index, percent in enumerate(_PRICE_PERCENTILES)
        },
        "max_price_amount": "max(price_amount)",
    }
    return products.groupBy("category_name").agg(*alias_columns(measures))

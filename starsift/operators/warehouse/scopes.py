"""Analysis scopes and governance: review eligibility, coverage and exclusion reasons for each type of analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from starsift.functions.columns import level, alias_columns
from starsift.operators.frames import with_category_facts
from starsift.operators.warehouse.tallies import (
    HAS_ANY_CONTENT,
    HAS_RICH_CONTENT,
    SUPPORTS_CONTENT_ANALYSIS,
)
from starsift.settings import LevelThresholds, WarehouseSettings

LIMITED = "Limited"
_COVERAGE_LEVELS = ("Strong", "Usable", LIMITED)

# Each scope's predicate on primary records of the wide fact table, and the aggregate that counts matching records.
_SCOPE_CONDITIONS = {
    "general": "true",
    "text": "is_text_analysis_ready",
    "price": "has_usable_price",
    "content": SUPPORTS_CONTENT_ANALYSIS,
}
_SCOPE_COUNTS = {
    "general": "sum(review_count)",
    "text": "sum(text_reviews)",
    "price": "sum(price_reviews)",
    "content": "sum(content_reviews)",
}
SCOPES = tuple(_SCOPE_CONDITIONS)

_METADATA_CHECKS = {
    "title_analysis_ready": "has_usable_product_title",
    "store_analysis_ready": "has_usable_store",
    "features_analysis_ready": "has_usable_features",
    "description_analysis_ready": "has_usable_description",
    "details_analysis_ready": "has_usable_details",
    "minimum_content_support": SUPPORTS_CONTENT_ANALYSIS,
    "rich_content_support": f"has_usable_product_title AND {HAS_RICH_CONTENT}",
}

# Exclusion type -> (reason shown in reports, expression for a product's excluded review count).
_EXCLUSIONS = {
    "duplicate": ("Duplicate review record", "total_review_count - review_count"),
    "blank_text": ("Blank review text", "total_blank_reviews"),
    "text_analysis": (
        "Not ready for text analysis",
        "total_review_count - total_text_reviews",
    ),
    "price_analysis": (
        "Missing usable price",
        "if(has_usable_price, 0, total_review_count)",
    ),
    "title_analysis": (
        "Missing usable product title",
        "if(has_usable_product_title, 0, total_review_count)",
    ),
    "store_analysis": (
        "Missing usable store",
        "if(has_usable_store, 0, total_review_count)",
    ),
    "content_analysis": (
        "Missing usable content metadata",
        f"if({HAS_ANY_CONTENT}, 0, total_review_count)",
    ),
}


def scope_condition(scope: str) -> str:
    """Return the SQL predicate for wide fact table rows in ``scope``, which must be one of ``SCOPES``."""
    return f"is_primary_duplicate_record AND {_SCOPE_CONDITIONS[scope]}"


def filter_by_scope(fact: DataFrame, scope: str) -> DataFrame:
    """Filter the wide fact table to ``scope``, which must be one of ``SCOPES``."""
    return fact.filter(scope_condition(scope))


def _aggregate_by_category(
    tallies: DataFrame, aggregates: Mapping[str, Column | str]
) -> DataFrame:
    total = {"total_review_count": "sum(total_review_count)"}
    return tallies.groupBy("category_name").agg(*alias_columns({**total, **aggregates}))


def _count_reviews_where(condition: str) -> str:
    return f"sum(if({condition}, review_count, 0))"


def compute_scope_sizes(product_tallies: DataFrame) -> DataFrame:
    """Count reviews per category in the four main scopes and four scopes that each require one metadata field."""
    scope_counts = _SCOPE_COUNTS | {
        field: _count_reviews_where(_METADATA_CHECKS[f"{field}_analysis_ready"])
        for field in ("title", "store", "features", "description")
    }
    return (
        _aggregate_by_category(product_tallies, scope_counts)
        .unpivot(
            ["category_name", "total_review_count"],
            list(scope_counts),
            "scope_name",
            "review_count",
        )
        .selectExpr(
            "category_name",
            "scope_name",
            "review_count",
            "total_review_count",
            "review_count / total_review_count AS ready_ratio",
        )
    )


def summarise_exclusions(product_tallies: DataFrame) -> DataFrame:
    """Count excluded reviews by reason and included reviews by scope, with one row per category."""
    excluded = {
        f"excluded_{kind}_review_count": f"sum({count})"
        for kind, (_, count) in _EXCLUSIONS.items()
    }
    included = {
        f"included_{scope}_analysis_review_count": count
        for scope, count in _SCOPE_COUNTS.items()
    }
    return _aggregate_by_category(product_tallies, excluded | included)


def unpivot_exclusion_reasons(summary: DataFrame) -> DataFrame:
    """Unpivot the output of ``summarise_exclusions`` to one row per category and reason, dropping zero counts."""
    pairs = [
        f"'{reason}', excluded_{kind}_review_count"
        for kind, (reason, _) in _EXCLUSIONS.items()
    ]
    stack_expr = (
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (exclusion_reason, review_count)"
    )
    return summary.selectExpr("category_name", stack_expr).filter("review_count > 0")


def _coverage_thresholds(settings: WarehouseSettings) -> dict[str, LevelThresholds]:
    return {
        "general": settings.general_coverage,
        "text": settings.text_coverage,
        "price": settings.price_coverage,
        "content": settings.content_coverage,
    }


def _coverage_aggs(settings: WarehouseSettings) -> dict[str, Column | str]:
    ratios = {
        scope: f"{count} / sum(total_review_count)"
        for scope, count in _SCOPE_COUNTS.items()
    }
    return {
        **{
            f"{scope}_analysis_review_count": count
            for scope, count in _SCOPE_COUNTS.items()
        },
        **{
            f"{scope}_analysis_coverage_ratio": ratio for scope, ratio in ratios.items()
        },
        **{
            f"{scope}_analysis_coverage_level": level(
                ratios[scope], thresholds, _COVERAGE_LEVELS
            )
            for scope, thresholds in _coverage_thresholds(settings).items()
        },
    }


def compute_scope_coverage(
    tallies: DataFrame, scope: str, settings: WarehouseSettings
) -> DataFrame:
    """Compute one scope's coverage ratio and level per category from aggregates of any grain."""
    return _aggregate_by_category(tallies, _coverage_aggs(settings)).select(
        "category_name",
        f"{scope}_analysis_coverage_ratio",
        f"{scope}_analysis_coverage_level",
    )


def category_coverage(
    monthly_tallies: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Compute each category's scope coverage and count the months with enough reviews for trend analysis."""
    month_aggregates = {
        "total_month_count": "count(*)",
        "eligible_month_count": f"count_if(review_count >= {settings.month_reviews.middle})",
        "high_confidence_month_count": f"count_if(review_count >= {settings.month_reviews.top})",
        "first_review_month": "min(review_month)",
        "last_review_month": "max(review_month)",
    }
    return _aggregate_by_category(
        monthly_tallies, _coverage_aggs(settings) | month_aggregates
    )


def use_case_readiness(coverage: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Classify the ``category_coverage`` ratios as High, Moderate or Low analysis readiness."""
    ratios = {
        f"{scope}_analysis_readiness_ratio": f"{scope}_analysis_coverage_ratio"
        for scope in SCOPES
    }
    levels = {
        f"{scope}_analysis_readiness_level": level(
            f"{scope}_analysis_coverage_ratio", thresholds, ("High", "Moderate", "Low")
        )
        for scope, thresholds in _coverage_thresholds(settings).items()
    }
    return coverage.select(
        "category_name", "total_review_count", *alias_columns(ratios | levels)
    )


def summarise_metadata_checks(
    product_tallies: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the deduplicated reviews and the products that pass and fail each metadata check, per reviewed category."""

    def count_check_results(df: DataFrame, entity: str, weight: str) -> DataFrame:
        aggregates = {f"total_{entity}_count": f"sum({weight})"}
        for name, condition in _METADATA_CHECKS.items():
            aggregates[f"{name}_{entity}_count"] = f"sum(if({condition}, {weight}, 0))"
            aggregates[f"excluded_{name.removesuffix('_ready')}_{entity}_count"] = (
                f"sum(if({condition}, 0, {weight}))"
            )
        return df.groupBy("category_name").agg(*alias_columns(aggregates))

    review_counts = count_check_results(product_tallies, "review", "review_count")
    return with_category_facts(
        review_counts, count_check_results(products, "product", "1")
    )


def metadata_readiness(counts: DataFrame, content_coverage: DataFrame) -> DataFrame:
    """Convert the ``summarise_metadata_checks`` counts to ratios and join each category's content coverage."""
    ratios = {
        f"{name}_{entity}_ratio": f"{name}_{entity}_count / total_{entity}_count"
        for entity in ("review", "product")
        for name in _METADATA_CHECKS
    }
    readiness = counts.select(
        "category_name",
        "total_review_count",
        "total_product_count",
        *alias_columns(ratios),
    )
    return with_category_facts(readiness, content_coverage)

"""Filter products and reviews by the category policy and audit the exclusions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    count,
    create_map,
    explode,
    lit,
    size,
    sort_array,
    to_json,
)

from starsift.domain import PRODUCT_KEY
from starsift.functions.columns import alias_columns
from starsift.functions.json_text import string_elements
from starsift.functions.text import is_blank, strip
from starsift.operators.frames import join_lookup, join_skewed, union_all
from starsift.operators.warehouse.profiles import get_review_weights

_RULE_TYPES = ("allow_main", "allow_entity", "exclude_main")


def count_category_values(raw_products: DataFrame) -> DataFrame:
    """Count the occurrences of each main category and category element in the raw records."""
    elements = F.filter(
        string_elements("categories"), lambda element: ~is_blank(element)
    )
    fields = create_map(
        lit("main_category"), array("main_category"), lit("categories"), elements
    )
    return (
        raw_products.select(
            "category_name", explode(fields).alias("field", "field_values")
        )
        .select(
            "category_name", "field", explode("field_values").alias("category_value")
        )
        .groupBy("category_name", "field", "category_value")
        .agg(count("*").alias("row_count"))
    )


def filter_products_by_policy(products: DataFrame, policy: DataFrame) -> DataFrame:
    """Keep products with an allowed main category or element, unless their main category is excluded.

    ``categories_json`` is filtered to the allowed elements. Rules are aggregated into one row per category,
    so each product is evaluated row by row without being exploded and regrouped.
    """
    rules = policy.groupBy("category_name").agg(
        *alias_columns(
            {
                kind: f"collect_set(rule_value) FILTER (WHERE rule_type = '{kind}')"
                for kind in _RULE_TYPES
            }
        )
    )
    main_category = col("main_category")
    allowed_elements = array_intersect(
        string_elements("categories_json"), "allow_entity"
    )
    is_allowed = array_contains("allow_main", main_category) | (
        size(allowed_elements) > 0
    )
    is_excluded = ~is_blank(main_category) & array_contains(
        "exclude_main", strip(main_category)
    )
    return (
        products.join(rules, "category_name")
        .filter(~is_excluded & is_allowed)
        .withColumn("categories_json", to_json(sort_array(allowed_elements)))
        .drop(*_RULE_TYPES)
    )


def filter_reviews_by_products(
    reviews: DataFrame, products: DataFrame, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Semi-join batch or streaming reviews to ``products`` on the product key.

    Batch reviews already clustered by the ``cluster_by`` columns keep that clustering.
    """
    product_keys = products.select(*PRODUCT_KEY)
    if cluster_by:
        return join_skewed(
            reviews, product_keys, PRODUCT_KEY, "left_semi", cluster_by
        ).select(*reviews.columns)
    return join_lookup(reviews, product_keys, PRODUCT_KEY, "left_semi").select(
        *reviews.columns
    )


def policy_filter_audit(
    products: DataFrame,
    filtered_products: DataFrame,
    reviews: DataFrame,
    filtered_reviews: DataFrame,
    partials: DataFrame | None = None,
) -> DataFrame:
    """Count products and reviews per category before and after filtering, plus retained reviews with no product.

    ``reviews`` is not scanned if ``partials`` from ``compute_partial_aggregates`` is provided.
    """
    tables = {
        "products": products.selectExpr(*PRODUCT_KEY, "1L AS weight"),
        "kept_products": filtered_products.selectExpr(*PRODUCT_KEY, "1L AS weight"),
        "reviews": get_review_weights(reviews, partials),
        "kept_reviews": get_review_weights(filtered_reviews),
    }
    counts_by_product = (
        union_all(
            table.withColumn("origin", lit(name)) for name, table in tables.items()
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            *alias_columns(
                {name: f"sum(if(origin = '{name}', weight, 0))" for name in tables}
            )
        )
    )
    measures = {}
    for entity in ("product", "review"):
        original_count = f"sum({entity}s)"
        filtered_count = f"sum(kept_{entity}s)"
        measures |= {
            f"original_{entity}_count": original_count,
            f"filtered_{entity}_count": filtered_count,
            f"excluded_{entity}_count": f"{original_count} - {filtered_count}",
            f"retained_{entity}_ratio": f"try_divide({filtered_count}, {original_count})",
        }
    measures |= {
        "original_distinct_parent_asin_count": "count(parent_asin) FILTER (WHERE reviews > 0)",
        "filtered_distinct_parent_asin_count": "count(parent_asin) FILTER (WHERE kept_reviews > 0)",
        "unmatched_filtered_review_count": "sum(if(kept_products = 0, kept_reviews, 0))",
    }
    return counts_by_product.groupBy("category_name").agg(*alias_columns(measures))


def review_match_profile(
    reviews: DataFrame,
    products: DataFrame,
    filtered_products: DataFrame,
    partials: DataFrame | None = None,
) -> DataFrame:
    """Count reviews per category that match an allowed product, and break down unmatched reviews by reason.

    ``reviews`` is not scanned if ``partials`` from ``compute_partial_aggregates`` is provided.
    """
    counts_by_product = (
        get_review_weights(reviews, partials)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("weight").alias("reviews"))
        .join(products.selectExpr(*PRODUCT_KEY, "true AS known"), PRODUCT_KEY, "left")
        .join(
            filtered_products.selectExpr(*PRODUCT_KEY, "true AS kept"),
            PRODUCT_KEY,
            "left",
        )
    )
    conditions = {
        "review_count": "true",
        "matched_review_count": "kept",
        "unmatched_review_count": "kept IS NULL",
        "missing_product_id_count": "parent_asin IS NULL",
        "missing_metadata_count": "parent_asin IS NOT NULL AND known IS NULL",
        "excluded_by_policy_count": "known AND kept IS NULL",
    }
    return (
        counts_by_product.groupBy("category_name")
        .agg(
            *alias_columns(
                {
                    name: f"sum(if({condition}, reviews, 0))"
                    for name, condition in conditions.items()
                }
            )
        )
        .selectExpr(
            "*",
            "matched_review_count / review_count AS matched_review_ratio",
            "unmatched_review_count / review_count AS unmatched_review_ratio",
        )
    )

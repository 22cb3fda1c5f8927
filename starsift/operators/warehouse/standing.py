"""Price band and issue priority of each reviewed product, relative to its category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    map_filter,
    map_from_arrays,
    percentile_approx,
)

from starsift.domain import HIGHEST_PRIORITY, MONITOR, PRICE_BANDS, PRIORITY_REVIEW
from starsift.functions.columns import nested_literal, first_matching_label
from starsift.operators.frames import with_category_facts
from starsift.operators.percentiles import (
    SKETCH_ACCURACY,
    PercentileSpec,
    compute_percentile_cutoffs,
    unpivot_measures,
)
from starsift.operators.warehouse.tallies import roll_up, with_all_measures
from starsift.settings import WarehouseSettings

# Upper bounds of every price band except the last. Percentiles are weighted by each product's review count.
_PRICE_BAND_SPEC = PercentileSpec(
    "price_amount", (25, 50, 75, 95), where="has_usable_price", weight="review_count"
)

# Peer group percentiles used to assign a product's priority.
PEER_PERCENTILES = {
    "review_count": (75,),
    "low_rating_ratio": (75, 90),
    "one_star_ratio": (75,),
    "helpful_vote_presence_ratio": (75,),
    "average_rating": (10, 25),
}

# SQL predicates that require the percentile cutoffs to be joined onto each product.
IS_RISK_OUTLIER = (
    "review_count >= review_count_p75 AND low_rating_ratio >= low_rating_ratio_p90 "
    "AND helpful_vote_presence_ratio >= helpful_vote_presence_ratio_p75"
)
UNDERPERFORMS_PEERS = (
    "low_rating_ratio >= low_rating_ratio_p75 AND average_rating <= average_rating_p25"
)
_IS_WORST_RATED = (
    "(one_star_ratio >= one_star_ratio_p75 OR average_rating <= average_rating_p10)"
)


def is_peer(settings: WarehouseSettings) -> str:
    """Return a SQL predicate for products with enough reviews for peer comparison."""
    return f"review_count >= {settings.product_peer_reviews}"


def peer_percentile_specs(peers: str) -> list[PercentileSpec]:
    """Build a spec for each measure in ``PEER_PERCENTILES``, filtered by the SQL predicate ``peers``."""
    return [
        PercentileSpec(column, percentiles, where=peers)
        for column, percentiles in PEER_PERCENTILES.items()
    ]


def product_standing(
    product_counters: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Add measures, category cutoffs, ``price_band`` and ``issue_priority_level`` to the product counters.

    The band is null if the product has no usable price. The priority is null if it has too few reviews.
    """
    products = with_all_measures(product_counters)
    cutoffs = compute_percentile_cutoffs(
        products,
        ["category_name"],
        [_PRICE_BAND_SPEC, *peer_percentile_specs(is_peer(settings))],
    )
    band_conditions = {
        None: "NOT has_usable_price",
        **{
            band: f"price_amount <= price_amount_p{pct}"
            for band, pct in zip(PRICE_BANDS, _PRICE_BAND_SPEC.percents)
        },
    }
    priority_conditions = {
        None: f"NOT {is_peer(settings)}",
        HIGHEST_PRIORITY: f"review_count >= {settings.product_confident_reviews} AND {IS_RISK_OUTLIER} AND {_IS_WORST_RATED}",
        PRIORITY_REVIEW: UNDERPERFORMS_PEERS,
    }
    return (
        with_category_facts(products, cutoffs)
        .withColumn(
            "price_band", first_matching_label(band_conditions, PRICE_BANDS[-1])
        )
        .withColumn(
            "issue_priority_level", first_matching_label(priority_conditions, MONITOR)
        )
    )


def compute_approximate_cutoffs(
    product_counters: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Return the priority and price band cutoffs, one row per category, measure and percentile.

    Peer percentiles are approximated in a single pass. Price percentiles are weighted by review count, so
    ``percentile_approx`` would need one row per review; they are computed exactly from the much smaller table of
    distinct prices instead.
    """
    percentiles = sorted(
        {
            pct
            for measure_percentiles in PEER_PERCENTILES.values()
            for pct in measure_percentiles
        }
    )
    approx_values = percentile_approx(
        "value", [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    cutoff_map = map_from_arrays(
        nested_literal(percentiles, "array<int>"), approx_values
    )
    measure_percentiles = nested_literal(PEER_PERCENTILES, "map<string, array<int>>")[
        col("measure")
    ]
    peer_cutoffs = (
        unpivot_measures(
            with_all_measures(product_counters),
            ["category_name"],
            peer_percentile_specs(is_peer(settings)),
        )
        .groupBy("category_name", "measure")
        .agg(count("*").alias("value_count"), cutoff_map.alias("cutoffs"))
        .withColumn(
            "cutoffs",
            map_filter(
                "cutoffs", lambda pct, _: array_contains(measure_percentiles, pct)
            ),
        )
    )
    price_map_args = ", ".join(
        f"{pct}, price_amount_p{pct}" for pct in _PRICE_BAND_SPEC.percents
    )
    prices = with_category_facts(
        compute_percentile_cutoffs(
            product_counters, ["category_name"], [_PRICE_BAND_SPEC]
        ),
        roll_up(product_counters),
    )
    price_cutoffs = prices.selectExpr(
        "category_name",
        "'price_amount' AS measure",
        "price_reviews AS value_count",
        f"map({price_map_args}) AS cutoffs",
    )
    return (
        peer_cutoffs.unionByName(price_cutoffs)
        .selectExpr("*", "explode(cutoffs) AS (percentile, cutoff)")
        .select("category_name", "measure", "percentile", "value_count", "cutoff")
    )

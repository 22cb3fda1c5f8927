"""Cohort-balanced sampling, so that price and priority do not confound cohort comparisons.

Budgets are allocated using integer arithmetic on decimals, which is exact at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length, lit, substring

from starsift.domain import (
    COHORTS,
    DISSATISFACTION,
    PRODUCT_GROUP_KEY,
    SEGMENT_KEY,
    STRATUM_KEY,
)
from starsift.functions.columns import (
    first_matching_label,
    hash_sort_key,
    alias_columns,
)
from starsift.operators.frames import join_lookup, union_all
from starsift.operators.ordering import (
    detect_skewed_keys,
    number_rows_skew_aware,
    with_running_totals,
    top_n_per_group,
)
from starsift.operators.text.documents import (
    SAMPLING_COLUMNS,
    is_usable,
    pack_documents,
    with_sampling_key,
)
from starsift.settings import CorpusSettings, Quota
from starsift.sources.scratch import materialize

_USABLE = "Usable"
_TARGET = "target_review_count_per_sentiment"


def plan_strata(groups: DataFrame, settings: CorpusSettings) -> DataFrame:
    """Compute each stratum's cohort capacities, evidence level and share of the review budget."""
    total_reviews = groups.selectExpr("coalesce(sum(review_count), 0)").first()[0]
    capacity_aggs = {}
    for cohort in COHORTS:
        in_cohort = f"sentiment_cohort = '{cohort}'"
        capacity_aggs[f"{cohort.lower()}_product_group_count"] = (
            f"count_if({in_cohort})"
        )
        capacity_aggs[f"{cohort.lower()}_review_capacity"] = (
            f"sum(if({in_cohort}, review_count, 0))"
        )
    min_group_count = (
        "least(dissatisfaction_product_group_count, satisfaction_product_group_count)"
    )
    capacity = "least(dissatisfaction_review_capacity, satisfaction_review_capacity)"
    low_evidence_rules = {
        "Limited": f"{min_group_count} < {settings.stratum_groups.of(total_reviews)}",
        "Comparison thin": f"{capacity} < {settings.stratum_capacity.of(total_reviews)}",
    }
    evidence_columns = {
        "balanced_review_capacity": capacity,
        "stratum_evidence_level": first_matching_label(low_evidence_rules, _USABLE),
    }
    strata = (
        groups.filter("is_packable")
        .groupBy(*STRATUM_KEY)
        .agg(*alias_columns(capacity_aggs))
        .filter(f"{min_group_count} > 0")
        .select("*", *alias_columns(evidence_columns))
    )
    usable_capacity = strata.filter(col("stratum_evidence_level") == _USABLE).agg(
        F.sum("balanced_review_capacity")
    )
    return (
        strata.withColumn("usable_capacity", usable_capacity.scalar())
        .withColumn(_TARGET, expr(_budget_share(settings.review_budget, total_reviews)))
        .drop("usable_capacity")
    )


def _budget_share(budget: Quota, total_reviews: int) -> str:
    """Build a SQL expression for the budget times a stratum's share of usable capacity, rounded half up."""
    scaled_budget = min(budget.count * budget.divisor, total_reviews)
    numerator = f"{scaled_budget}BD * balanced_review_capacity"
    denominator = f"{budget.divisor}BD * usable_capacity"
    return f"(2 * {numerator} + {denominator}) div (2 * {denominator})"


def _get_stratum_targets(strata: DataFrame) -> DataFrame:
    """Broadcast the usable strata with a positive target (at most 2 verification states x 5 bands x 3 priorities)."""
    return broadcast(
        strata.filter(f"stratum_evidence_level = '{_USABLE}' AND {_TARGET} > 0")
    )


def allocate_sample_sizes(groups: DataFrame, strata: DataFrame) -> DataFrame:
    """Allocate each stratum's target across its groups in proportion to group size, rounding up."""
    capacity = (
        f"if(sentiment_cohort = '{DISSATISFACTION}', "
        "dissatisfaction_review_capacity, satisfaction_review_capacity)"
    )
    sample_size = f"(CAST({_TARGET} AS DECIMAL(17)) * review_count + {capacity} - 1) div {capacity}"
    return (
        groups.filter("is_packable")
        .join(_get_stratum_targets(strata), STRATUM_KEY)
        .selectExpr(
            *PRODUCT_GROUP_KEY,
            "review_count",
            f"least(review_count, {sample_size}) AS allocated",
        )
    )


def _prefilter_sample_candidates(
    reviews: DataFrame, allocation: DataFrame
) -> DataFrame:
    """Return a superset of each group's first ``allocated`` reviews by sampling key, without a full sort.

    Sampling keys are uniform, so with high probability the smallest k of n fall in the first k/n of the key range
    plus a margin (Meng 2013). Any group left with too few candidates falls back to all of its reviews.
    """
    candidates = with_sampling_key(join_lookup(reviews, allocation, PRODUCT_GROUP_KEY))
    candidates = candidates.select(*SAMPLING_COLUMNS, "review_count", "allocated")
    normalised_key = "bigint(conv(left(draw, 12), 16, 10)) / pow(16, 12)"
    is_below_threshold = expr(
        f"{normalised_key} < (allocated + 7 * sqrt(allocated) + 16) / review_count"
    )
    prefiltered = materialize(candidates.filter(is_below_threshold))
    filled_groups = (
        prefiltered.groupBy(*PRODUCT_GROUP_KEY, "allocated")
        .count()
        .filter("count >= allocated")
    )
    underfilled_groups = allocation.join(filled_groups, PRODUCT_GROUP_KEY, "left_anti")
    if underfilled_groups.isEmpty():
        return prefiltered
    fallback = join_lookup(
        candidates.filter(~is_below_threshold),
        underfilled_groups,
        PRODUCT_GROUP_KEY,
        "left_semi",
    )
    return prefiltered.unionByName(materialize(fallback))


def balanced_documents(
    reviews: DataFrame, allocation: DataFrame, settings: CorpusSettings
) -> DataFrame:
    """Take each group's first ``allocated`` reviews by sampling key and pack them into documents."""
    candidates = _prefilter_sample_candidates(reviews, allocation)
    group_columns = {
        "review_count": "review_count",
        "target_review_count_for_product": "allocated",
    }
    ranked_dfs = number_rows_skew_aware(
        candidates,
        PRODUCT_GROUP_KEY,
        ["draw"],
        {},
        detect_skewed_keys(candidates, PRODUCT_GROUP_KEY),
    )
    return union_all(
        pack_documents(df.filter("position <= allocated"), group_columns, settings)
        for df in ranked_dfs
    ).selectExpr(
        "document_id",
        *PRODUCT_GROUP_KEY,
        "product_display_name",
        "document_chunk_number",
        *group_columns,
        "sampled_review_count",
        "sampled_review_count / review_count AS sampled_review_ratio",
        "aggregated_text",
    )


def trim_to_budget(documents: DataFrame, strata: DataFrame) -> DataFrame:
    """Keep documents in hash order per cohort and stratum, up to and including the one that reaches the target.

    Rounding up each group's allocation overshoots the target, more so in the cohort with more groups.
    """
    running_totals = with_running_totals(
        documents.withColumn("draw", hash_sort_key("document_id")),
        ["sentiment_cohort", *STRATUM_KEY],
        block=substring("draw", 1, 3),
        order=["draw", "document_id"],
        weight="sampled_review_count",
    )
    role = f"if(sentiment_cohort = '{DISSATISFACTION}', 'Topic modeling target', 'Comparison baseline')"
    return (
        running_totals.join(_get_stratum_targets(strata), STRATUM_KEY)
        .filter(f"running_total - sampled_review_count < {_TARGET}")
        .selectExpr(
            "document_id",
            *PRODUCT_GROUP_KEY,
            "product_display_name",
            f"{role} AS analysis_pool_role",
            _TARGET,
            "sampled_review_count",
            "running_total AS cumulative_sampled_review_count",
            "aggregated_text",
            "length(aggregated_text) AS aggregated_text_length",
        )
    )


def stratified_sample(documents: DataFrame, settings: CorpusSettings) -> DataFrame:
    """Return a deterministic sample of usable documents, stratified by cohort, price band and priority."""
    candidates = documents.filter(is_usable(settings)).withColumn(
        "aggregated_text_length", length("aggregated_text")
    )
    sampling_key = hash_sort_key(lit(settings.sample_seed), "document_id")
    return top_n_per_group(
        candidates, SEGMENT_KEY, [sampling_key], settings.sample_size, "sample_rank"
    ).select(
        "document_id",
        *SEGMENT_KEY,
        "sample_rank",
        "sampled_review_count",
        "aggregated_text_length",
    )


def summarise_sample(sample: DataFrame) -> DataFrame:
    """Compute the document count, review count and mean text length per sampled segment."""
    aggs = {
        "document_count": "count(*)",
        "total_sampled_reviews": "sum(sampled_review_count)",
        "average_text_length": "avg(aggregated_text_length)",
    }
    return sample.groupBy(*SEGMENT_KEY).agg(*alias_columns(aggs))

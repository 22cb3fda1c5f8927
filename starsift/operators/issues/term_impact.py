"""Per-term impact analysis of the issue rules, used to find unused terms and tighten overly broad rules.

Rules are evaluated only once. Whether a match depends on a term is derived from the hit counts per role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform

from starsift.functions.columns import (
    prevent_filter_pushdown,
    nested_literal,
    alias_columns,
)
from starsift.operators.issues.all_reviews import rule_title
from starsift.operators.issues.rules import IssueRules

_TERM_KEY = ["bucket_name", "term_role", "phrase", "later_phrase"]


def term_impact(
    reviews: DataFrame, rules: IssueRules, issue_terms: DataFrame
) -> DataFrame:
    """Count each term's review hits, those matching its bucket, and the matches lost or gained by removing it."""
    term_records = [
        {
            **dict(
                zip(
                    _TERM_KEY,
                    (
                        entry.bucket.name,
                        entry.role,
                        entry.term.phrase,
                        entry.term.later_phrase,
                    ),
                )
            ),
            "names_object": entry.names_object,
        }
        for entry in rules.terms
    ]
    key_schema = ", ".join(f"{name}: string" for name in _TERM_KEY)
    term_lookup = nested_literal(
        term_records, f"array<struct<{key_schema}, names_object: boolean>>"
    )

    def count_bucket_hits(condition: str) -> str:
        return (
            f"size(filter(hits, hit -> hit.bucket_name = bucket_name AND {condition}))"
        )

    term_ids = rules.term_hits(col("rule_text"), rule_title())
    hit_counts = {
        "failures": count_bucket_hits("hit.term_role = 'failure'"),
        "objects": count_bucket_hits("hit.names_object"),
        "exclusions": count_bucket_hits("hit.term_role = 'exclude'"),
    }
    is_reported = "failures > 0 AND objects > 0"
    is_required_term = (
        "(term_role = 'failure' AND failures = 1 OR names_object AND objects = 1)"
    )
    metric_conditions = {
        "hit_review_count": "true",
        "matched_review_count": f"{is_reported} AND exclusions = 0",
        "lost_match_count": f"{is_reported} AND exclusions = 0 AND {is_required_term}",
        "gained_match_count": f"{is_reported} AND exclusions = 1 AND term_role = 'exclude'",
    }
    term_counts = (
        reviews.filter("rule_text != ''")
        .select(term_ids.alias("numbers"))
        .groupBy("numbers")
        .count()
        .withColumn(
            "hits",
            prevent_filter_pushdown(
                transform("numbers", lambda term_id: term_lookup[term_id])
            ),
        )
        .selectExpr("count", "hits", "inline(hits)")
        .select(*_TERM_KEY, "names_object", "count", *alias_columns(hit_counts))
    )
    return (
        issue_terms.select(*_TERM_KEY)
        .unionByName(term_counts, allowMissingColumns=True)
        .groupBy(*_TERM_KEY)
        .agg(
            *alias_columns(
                {
                    name: f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"
                    for name, condition in metric_conditions.items()
                }
            )
        )
        .withColumn("is_dead", col("hit_review_count") == 0)
    )

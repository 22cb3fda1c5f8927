"""Tests for matching issue rule terms against batches of reviews. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from starsift.operators.issues.all_reviews import match_reviews
from starsift.operators.issues.rules import Bucket, IssueRules, Term
from starsift.operators.issues.term_impact import term_impact
from tests.support import create_dataframe, create_input_table
from tests.test_issue_rules import BUCKETS, TERMS

REVIEW_COLUMNS = "rule_text string, product_title_clean string, parent_asin string"


def test_term_impact_avoids_per_term_regex(spark):
    terms = [Term(f"fault{i}") for i in range(300)]
    rules = IssueRules(
        [Bucket("power", 1, 1, False, {"failure": terms, "title": [Term("lamp")]})]
    )
    terms_df = spark.createDataFrame(
        create_input_table(
            "issue_terms", [("power", "failure", t.phrase, None) for t in terms]
        )
    )
    texts = ["fault7", "fault7 fault8", "éfault9"]

    impact_df = term_impact(
        create_dataframe(
            spark, REVIEW_COLUMNS, [(text, "Lamp", "P") for text in texts]
        ),
        rules,
        terms_df,
    )

    assert "RLIKE" not in impact_df._jdf.queryExecution().optimizedPlan().toString()
    counts = {
        row.phrase: (row.hit_review_count, row.lost_match_count)
        for row in impact_df.collect()
        if not row.is_dead
    }
    assert counts == {"fault7": (2, 1), "fault8": (1, 0), "lamp": (3, 2)}


def test_term_hit_matching_agrees_with_regex_matching(spark):
    rules = IssueRules.read(
        spark.createDataFrame(BUCKETS), spark.createDataFrame(TERMS)
    )
    rng = random.Random(5)
    words = "charger a.c+ a c battery dead no_power power cut button stuck aerial 坏 fine".split()

    def generate_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice("    -é²_\n")
            for _ in range(rng.randint(0, 6))
        )

    matched_df = match_reviews(
        create_dataframe(
            spark,
            REVIEW_COLUMNS,
            [(generate_text(), generate_text() or None, None) for _ in range(3000)],
        ),
        rules,
    )

    assert "RLIKE" not in matched_df._jdf.queryExecution().analyzed().toString()
    regex_matches = rules.matches(
        col("rule_text"), rules.title_evidence(col("product_title_clean"))
    )
    actual, expected = zip(*matched_df.select("buckets", regex_matches).collect())
    assert actual == expected and any(actual)

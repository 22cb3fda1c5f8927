"""Tests for issue rule matching and CSV label sheets. The review texts defined here are synthetic."""

from __future__ import annotations

import csv
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starsift.jobs.issues import write_sample_sheet
from starsift.operators.issues import matching, reports
from starsift.operators.issues.rules import IssueRules
from starsift.operators.text.preparation import (
    PRODUCT_CAUSE,
    TokenPolicy,
    WordLists,
    filter_documents_with_tokens,
)
from starsift.queries import issues as issue_queries
from starsift.settings import IssueSettings
from starsift.sources.inputs import INPUT_SCHEMAS
from starsift.sources.sheets import read_sheet, write_sheet
from starsift.sources.store import TableStore
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_dataframe,
    create_input_table,
    to_records,
)

BUCKETS = create_input_table(
    "issue_buckets",
    [
        ("power", 2, 1, False, 0.85, "Power", ""),
        ("input", 1, 2, False, 0.85, "Input", ""),
        ("aerial", 2, 3, True, 0.75, "Aerial", ""),
        ("unused", 4, 4, False, 0.85, "Unused", ""),
    ],
)
TERMS = create_input_table(
    "issue_terms",
    [
        ("power", "title", "charger", None),
        ("power", "title", "a.c+", None),
        ("power", "review", "battery", None),
        ("power", "failure", "dead", None),
        ("power", "failure", "no_power", None),
        ("power", "exclude", "power cut", None),
        ("input", "review", "button", None),
        ("input", "failure", "button", "dead"),
        ("input", "failure", "stuck", "stuck"),
        ("aerial", "title", "aerial", None),
        ("aerial", "review", "aerial", None),
        ("aerial", "failure", "坏", None),
        ("unknown", "failure", "dead", None),
    ],
)


@pytest.fixture(scope="module")
def rules(spark) -> IssueRules:
    return IssueRules.read(spark.createDataFrame(BUCKETS), spark.createDataFrame(TERMS))


def _match_buckets(spark, rules, cases) -> dict[tuple[str, str], list[str]]:
    buckets_col = rules.matches(col("text"), rules.title_evidence(col("title")))
    rows = (
        create_dataframe(spark, "text string, title string", list(cases))
        .select("text", "title", buckets_col)
        .collect()
    )
    return {(text, title): buckets for text, title, buckets in rows}


def test_applies_each_rule_condition(spark, rules):
    cases = {
        ("battery dead", "lamp"): ["power"],
        ("dead", "usb-charger"): ["power"],
        ("dead", "a.c+ plug"): ["power"],
        ("dead", "abcc plug"): [],
        ("dead", "écharger charger2 charger_x"): [],
        ("battery deadly", "charger"): [],
        ("battery dead after power cut", "lamp"): [],
        ("battery dead", "power cut alarm"): [],
        ("button and battery dead", "lamp"): ["input", "power"],
        ("dead button", "lamp"): [],
        ("button stuck", "lamp"): [],
        ("button stuck stuck", "lamp"): ["input"],
        ("aerial 坏", "lamp"): [],
        ("坏", "aerial"): ["aerial"],
    }
    assert _match_buckets(spark, rules, cases) == cases


def test_rules_match_brute_force_on_random_reviews(spark, rules):
    words = "charger a.c+ battery dead no_power power cut button stuck aerial 坏 fine".split()
    rng = random.Random(11)

    def generate_text(max_words: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice("     -\n_é")
            for _ in range(rng.randint(0, max_words))
        )

    cases = {(generate_text(8), generate_text(3)) for _ in range(3000)}
    expected = {
        case: brute_force.find_matching_buckets(
            *case, BUCKETS.to_pylist(), TERMS.to_pylist()
        )
        for case in cases
    }
    assert _match_buckets(spark, rules, cases) == expected


def test_document_match_requires_two_reviews_and_preserves_review_indices(spark, rules):
    reviews = {
        "twice": [
            "refund",
            "battery dead",
            "fine",
            "battery refund dead",
            "button dead",
        ],
        "tied": ["button battery dead"] * 2,
        "once": ["battery dead"],
        "only remedies": ["refund", "the"],
    }
    metadata = dict.fromkeys(
        ["sentiment_cohort", "price_band", "issue_priority_level", "parent_asin"], "x"
    )
    documents = [
        {
            "document_id": document_id,
            **metadata,
            "product_display_name": "Lamp",
            "sampled_review_count": 9,
            "reviews": texts,
        }
        for document_id, texts in reviews.items()
    ]
    policy = TokenPolicy({}, WordLists({"remedy": {"refund"}, "stopword": {"the"}}))

    cleaned_df = filter_documents_with_tokens(
        spark.createDataFrame(pa.Table.from_pylist(documents)), policy, PRODUCT_CAUSE
    )
    matched_df = matching.match_documents(
        cleaned_df,
        matching.matched_reviews(rules, policy.lists),
        rules,
        IssueSettings(),
    )

    result_columns = [
        "document_id",
        "buckets",
        "primary_bucket",
        "rule_review_count",
        "matched_review_count",
    ]
    assert sorted(
        map(
            tuple,
            matching.document_matches(matched_df).select(*result_columns).collect(),
        )
    ) == [
        ("once", "", None, 1, 1),
        ("tied", "input,power", "input", 2, 2),
        ("twice", "power", "power", 4, 3),
    ]
    review_rows = to_records(
        matching.review_match_report(matching.review_matches(matched_df), rules)
    )
    assert [
        row["review_index"] for row in review_rows if row["document_id"] == "twice"
    ] == [2, 3, 4, 5]
    assert {
        row["review_primary_bucket"]
        for row in review_rows
        if row["document_id"] == "tied"
    } == {"power"}


def test_business_signals_at_dashboard_volumes(spark, rules):
    match_counts = {
        "power": (1000, 100),
        "input": (300, 49),
        "aerial": (800, 700),
        "unused": (100, 60),
    }
    documents = [
        {
            "sentiment_cohort": cohort,
            "bucket_names": [
                name
                for name, counts in match_counts.items()
                if i < counts[cohort_index]
            ],
        }
        for cohort_index, cohort in enumerate(["Dissatisfaction", "Satisfaction"])
        for i in range(10_000)
    ]
    documents_df = spark.createDataFrame(pa.Table.from_pylist(documents))
    buckets_df = spark.createDataFrame(BUCKETS)

    overview = to_records(
        reports.bucket_overview(documents_df, rules, buckets_df, IssueSettings())
    )

    suitable_note = "Suitable for business interpretation"
    small_baseline_note = "Small comparison baseline; interpret lift cautiously"
    assert {row["bucket_name"]: tuple(row.values())[-3:] for row in overview} == {
        "power": ("Strong dissatisfaction separator", "High", suitable_note),
        "input": (
            "Moderate dissatisfaction separator",
            "Moderate",
            small_baseline_note,
        ),
        "aerial": ("Broad operational risk", "Moderate", suitable_note),
        "unused": ("Supporting signal", "Limited", suitable_note),
    }


def test_sheet_round_trip_preserves_quotes_commas_newlines_and_whitespace(
    spark, tmp_path
):
    rows = [
        ("power", 'The "Best", 2', "a\\b", " TRUE ", None, 'one,\n"two"'),
        ("", None, None, None, None, "x"),
    ]
    labels_df = create_dataframe(spark, INPUT_SCHEMAS["match_labels"], rows)

    write_sheet(
        labels_df.select(*reversed(labels_df.columns)),
        str(tmp_path / "sheet"),
        ["extra"],
    )

    assert_same_rows(
        read_sheet(spark, str(tmp_path / "sheet"), INPUT_SCHEMAS["match_labels"]),
        labels_df,
    )
    with pytest.raises(ValueError, match="is_missed_match"):
        read_sheet(spark, str(tmp_path / "sheet"), INPUT_SCHEMAS["miss_labels"])


def _write_manual_labels(
    output_dir, sample_name: str, label_column: str
) -> tuple[str, list[dict[str, str]]]:
    [sample_path] = (output_dir / f"{sample_name}.csv").glob("*.csv")
    with sample_path.open(newline="", encoding="utf-8") as csv_file:
        rows = list(csv.DictReader(csv_file))
    assert {row[label_column] + row["validation_note"] for row in rows} == {""}
    for row in rows:
        row |= {
            label_column: "false" if row["sample_rank"] == "1" else "TRUE",
            "validation_note": 'a,\n"b"',
        }
    with (output_dir / "labelled.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as csv_file:
        writer = csv.DictWriter(csv_file, rows[0])
        writer.writeheader()
        writer.writerows(rows)
    return str(output_dir / "labelled.csv"), rows


def test_computes_precision_from_labelled_match_sample(
    spark, issues, data_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    write_sample_sheet(issues, store, "match_validation_sample")
    labels_path, rows = _write_manual_labels(
        tmp_path, "match_validation_sample", "is_valid_match"
    )

    scores = to_records(
        issue_queries.bucket_precision(spark, data_dir, store.root, labels_path)
    )

    assert sum(score["reviewed_count"] for score in scores) == len(rows)
    assert all(score["valid_count"] == score["reviewed_count"] - 1 for score in scores)
    assert [
        row["validation_note"] for row in to_records(store.read("false_matches"))
    ] == ['a,\n"b"'] * len(scores)


def test_computes_false_negative_rates_from_labelled_miss_sample(
    spark, issues, data_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    write_sample_sheet(issues, store, "miss_validation_sample")
    labels_path, rows = _write_manual_labels(
        tmp_path, "miss_validation_sample", "is_missed_match"
    )

    rates = to_records(
        issue_queries.false_negative_rates(spark, data_dir, store.root, labels_path)
    )

    assert {rate["cohort_role"] for rate in rates} == {
        row["sentiment_cohort"] for row in rows
    }
    assert sum(rate["reviewed_count"] for rate in rates) == len(rows)
    assert (
        sum(rate["missed_match_count"] for rate in rates)
        == store.read("missed_reviews").count()
        > 0
    )

"""Validate the topic factorisation against dense linear algebra and test downstream topic evaluation."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from starsift.domain import ACTIONABLE_PRIORITIES, COHORTS, MONITOR, PRICE_BANDS
from starsift.functions import linalg
from starsift.functions.linalg import nonnegative_least_squares
from starsift.operators.topics import evaluation, model, reports
from starsift.operators.topics.factorisation import factorise
from starsift.plans.corpus import CorpusPlan
from starsift.plans.topics import TopicPlan, build_pilot_plan
from starsift.plans.warehouse import WarehousePlan
from starsift.settings import Settings, TopicSettings
from starsift.sources.scratch import materialize
from starsift.sources.store import TableStore
from tests.support import SqlTables, assert_same_rows, to_records

SETTINGS = TopicSettings()


def _create_vectors_df(spark, matrix: np.ndarray, partitions: int = 3):
    columns = {
        "id": range(len(matrix)),
        "term_indices": pa.array(
            [np.flatnonzero(row) for row in matrix], pa.list_(pa.int64())
        ),
        "weights": pa.array([row[row > 0] for row in matrix], pa.list_(pa.float64())),
    }
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(partitions))


def _generate_synthetic_documents(
    documents: int, topics: int, terms_per_topic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised document vectors, each dominated by one latent topic, and their topic labels."""
    rng = np.random.default_rng(5)
    labels = rng.integers(topics, size=documents)
    is_topic_term = (
        np.arange(topics * terms_per_topic) // terms_per_topic == labels[:, None]
    )
    matrix = rng.poisson(np.where(is_topic_term, 2.0, 0.1)).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), labels


def _collect_dense_results(
    plan: TopicPlan,
) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """Collect the topic assignments, dense TF-IDF matrix and topic matrix from the plan's output tables."""
    assignments = to_records(plan.topic_assignments)
    topics = model.topic_matrix(plan.topic_model)
    document_index = {row["document_id"]: i for i, row in enumerate(assignments)}
    term_index = {
        term: i
        for i, term in enumerate(
            sorted({row["term"] for row in to_records(plan.topic_model)})
        )
    }
    matrix = np.zeros((len(document_index), len(term_index)))
    for entry in to_records(plan.tfidf_vectors):
        matrix[document_index[entry["document_id"]], term_index[entry["term"]]] = entry[
            "weight"
        ]
    return assignments, matrix, topics


def test_nonnegative_least_squares_matches_brute_force():
    rng = np.random.default_rng(1)
    basis = rng.random((4, 9))
    targets = rng.standard_normal((9, 30))

    solution = nonnegative_least_squares(basis @ basis.T, basis @ targets)

    for coefficients, target in zip(solution.T, targets.T):
        errors = [target @ target]
        for support in filter(any, itertools.product([False, True], repeat=4)):
            weights, error, *_ = np.linalg.lstsq(basis[list(support)].T, target)
            errors += list(error) if weights.min() >= 0 else []
        assert coefficients.min() >= 0
        assert np.sum((target - coefficients @ basis) ** 2) == pytest.approx(
            min(errors), abs=1e-9
        )


def test_nonnegative_least_squares_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(linalg, "_MAX_SWEEPS", 3)
    with pytest.raises(ArithmeticError, match="not solved"):
        nonnegative_least_squares(np.array([[1, 0.99], [0.99, 1]]), np.ones((2, 1)))


def test_fit_metrics_report_quality_ratio_and_warn_on_poor_fit(spark, caplog):
    noise = (np.random.default_rng(3).random((300, 400)) < 0.03) * 1.0
    for matrix, is_poor_fit in [
        (_generate_synthetic_documents(300, 15, 4)[0], False),
        (noise / np.linalg.norm(noise, axis=1)[:, None], True),
    ]:
        vectors_df = _create_vectors_df(spark, matrix, partitions=1)
        [fit] = factorise(vectors_df, matrix.shape[1], [15], SETTINGS)

        ratio = (
            model.build_fit_metrics(vectors_df, [fit], SETTINGS).first().quality_ratio
        )

        svd_energy = np.sum(np.linalg.svd(matrix, compute_uv=False)[:15] ** 2)
        assert ratio == pytest.approx(
            (len(matrix) - fit.error**2) / svd_energy, abs=0.005
        )
        assert ("explain only" in caplog.text) == (ratio < 0.9) == is_poor_fit


def test_driver_report_joins_verdicts_to_insights_in_report_order(topics):
    report = to_records(topics.topic_driver_report.orderBy("report_order"))

    insights, verdicts = (
        {row["topic_id"]: row for row in to_records(df)}
        for df in (topics.topic_insight_table, topics.topic_driver_evaluation)
    )
    assert [row["report_order"] for row in report] == list(range(1, len(verdicts) + 1))
    for row in report:
        expected = insights[row["topic_id"]] | verdicts[row["topic_id"]]
        common_columns = set(expected) & set(row)
        assert {name: row[name] for name in common_columns} == pytest.approx(
            {name: expected[name] for name in common_columns}
        )
        assert row["top_accepted_phrases"] == expected["top_phrases"]
        assert row["remedy_share"] == (
            None if row["root_cause_share"] is None else 1 - row["root_cause_share"]
        )
    sort_keys = [
        (row["driver_interpretation_status"], -(row["document_share_lift"] or 0))
        for row in report
    ]
    assert sort_keys == sorted(sort_keys)


def test_model_recovers_true_topics_of_held_out_documents(spark):
    matrix, labels = _generate_synthetic_documents(
        documents=600, topics=5, terms_per_topic=12
    )

    [fit] = factorise(_create_vectors_df(spark, matrix[:400]), 60, [5], SETTINGS)
    assignments = to_records(
        model.assign_topics(
            _create_vectors_df(spark, matrix[400:]), fit.topics, SETTINGS
        )
    )

    topic_to_label = fit.topics.argmax(axis=1) // 12
    assert sorted(topic_to_label) == list(range(5))
    assert all(
        topic_to_label[row["topic_id"]] == labels[400 + row["id"]]
        for row in assignments
    )


def test_model_is_independent_of_partitioning_and_jointly_fitted_models(spark):
    matrix, _ = _generate_synthetic_documents(
        documents=900, topics=3, terms_per_topic=8
    )

    [standalone_fit] = factorise(
        _create_vectors_df(spark, matrix, partitions=1), 24, [3], SETTINGS
    )
    _, joint_fit = factorise(
        _create_vectors_df(spark, matrix[::-1], partitions=20), 24, [1, 3], SETTINGS
    )

    assert np.array_equal(standalone_fit.topics, joint_fit.topics)
    assert standalone_fit.error == joint_fit.error


def test_model_stays_finite_with_duplicate_and_empty_documents(spark):
    matrix = np.array([[0.6, 0.8, 0, 0]] * 4 + [[0, 0, 0, 0]])

    [fit] = factorise(_create_vectors_df(spark, matrix), 4, [15], SETTINGS)
    assignments = to_records(
        model.assign_topics(
            _create_vectors_df(spark, matrix), fit.topics, SETTINGS
        ).orderBy("id")
    )

    assert fit.topics.shape == (4, 4) and fit.topics.min() >= 0
    assert np.array(
        [row["topic_weights"] for row in assignments]
    ) @ fit.topics == pytest.approx(matrix, abs=1e-6)
    assert (
        assignments[-1].items()
        >= {
            "topic_id": 0,
            "topic_strength": 0,
            "topic_margin": 0,
            "is_core": False,
        }.items()
    )


def test_sample_model_is_near_optimal_for_its_rank(topics):
    assignments, matrix, basis = _collect_dense_results(topics)
    weights = np.array([row["topic_weights"] for row in assignments])
    train_mask = np.array(
        [row["sentiment_cohort"] == "Dissatisfaction" for row in assignments]
    )
    residual = matrix - weights @ basis

    assert basis.shape[0] == 15 and basis.min() >= 0 and weights.min() >= 0
    svd_energy = np.sum(np.linalg.svd(matrix[train_mask], compute_uv=False)[:15] ** 2)
    assert (
        np.sum(matrix[train_mask] ** 2) - np.sum(residual[train_mask] ** 2)
        >= 0.98 * svd_energy
    )
    assert np.linalg.norm(weights[train_mask], axis=0) == pytest.approx(
        np.linalg.norm(basis, axis=1), rel=1e-5
    )

    negative_gradient = residual @ basis.T
    assert (
        negative_gradient.max() < 1e-6
        and np.abs(negative_gradient[weights > 0]).max() < 1e-6
    )
    for row, topic_weights in zip(assignments, weights):
        second_weight, top_weight = np.sort(topic_weights)[-2:]
        assert (row["topic_id"], row["topic_strength"]) == (
            topic_weights.argmax(),
            top_weight,
        )
        assert row["topic_margin"] == top_weight - second_weight
        assert row["is_core"] == (
            top_weight >= 0.06 and top_weight - second_weight >= 0.03
        )


def test_topic_count_sweep_reports_metrics_within_error_bounds(topics):
    assignments, matrix, _ = _collect_dense_results(topics)
    train_indices = [
        i
        for i, row in enumerate(assignments)
        if row["sentiment_cohort"] == "Dissatisfaction"
    ]
    energies = np.linalg.svd(matrix[train_indices], compute_uv=False) ** 2

    sweep = {row["topic_count"]: row for row in to_records(topics.topic_count_sweep)}

    assert sorted(sweep) == [10, 12, 15, 18]
    for topic_count, row in sweep.items():
        assert row["document_count"] == len(train_indices)
        assert (
            0.98
            <= (energies.sum() - row["reconstruction_error"] ** 2)
            / energies[:topic_count].sum()
            <= 1
        )
    strengths = [assignments[i]["topic_strength"] for i in train_indices]
    _, sizes = np.unique(
        [assignments[i]["topic_id"] for i in train_indices], return_counts=True
    )
    expected = [
        np.mean(strengths),
        np.median(strengths),
        sizes.min(),
        sizes.max(),
        sizes.max() / sizes.min(),
    ]
    assert list(sweep[15].values())[3:] == pytest.approx(expected)


def test_cause_view_fits_separate_model_without_remedy_terms(corpus, data_dir):
    plan = TopicPlan(corpus, "product_cause")

    evidence = to_records(plan.cause_topic_evidence)

    excluded_tokens = corpus.token_policy.lists.left_out_of("product_cause")
    assert excluded_tokens and not excluded_tokens & {
        word for row in to_records(plan.vocabulary) for word in row["term"].split()
    }
    documents = corpus.modeling_texts.filter(
        "sentiment_cohort = 'Dissatisfaction' AND product_cause_text != ''"
    )
    assert sum(row["document_count"] for row in evidence) == documents.count()
    model_tables = {
        "topic_model": plan.topic_model.toArrow(),
        "topic_assignments": plan.topic_assignments.toArrow(),
    }
    expected = to_records(SqlTables(data_dir, **model_tables)["topic_evidence"])
    assert_same_rows(
        evidence, [{"text_view": "product_cause", **row} for row in expected]
    )


def test_reports_match_reference_sql_with_eligible_segments(spark, data_dir):
    rng, rows = np.random.default_rng(2), []
    # Topic 2 appears only in the dissatisfaction cohort, topic 3 only in the satisfaction cohort, topic 4 in neither.
    for doc_id, topic_id in enumerate(
        rng.choice(4, size=3000, p=[0.6, 0.3, 0.05, 0.05]).tolist()
    ):
        weights = rng.random(5) * 0.05 + 0.05 * (np.arange(5) == topic_id)
        rows.append(
            {
                "document_id": str(doc_id),
                "sentiment_cohort": COHORTS[(topic_id if topic_id > 1 else doc_id) % 2],
                "price_band": PRICE_BANDS[rng.integers([5, 2, 1, 5][topic_id])],
                "issue_priority_level": rng.choice(
                    [MONITOR, *ACTIONABLE_PRIORITIES], p=[0.5, 0.06, 0.44]
                ),
                "sampled_review_count": int(rng.integers(25, 251)),
                "topic_weights": weights.tolist(),
                "topic_id": topic_id,
                "topic_strength": weights.max(),
            }
        )
    table = pa.Table.from_pylist(rows)
    expected = SqlTables(
        data_dir, topic_assignments=table, topic_model=pa.table({"topic_id": range(5)})
    )
    assignments_df = spark.createDataFrame(table)

    segments_df = reports.topic_segments(assignments_df, SETTINGS)

    assert (
        len(expected["topic_segments"]["is_segment_reporting_eligible"].unique()) == 2
    )
    assert len(expected["topic_breadth"]["breadth_type"].unique()) == 3
    assert_same_rows(segments_df, expected["topic_segments"])
    assert_same_rows(
        reports.topic_breadth(segments_df, SETTINGS), expected["topic_breadth"]
    )
    assert_same_rows(
        reports.compute_cohort_lift(assignments_df), expected["topic_cohort_lift"]
    )
    assert_same_rows(reports.topic_exposure(assignments_df), expected["topic_exposure"])


def test_insight_table_ranks_every_topic_in_dissatisfaction_cohort(topics):
    insights = sorted(
        to_records(topics.topic_insight_table), key=lambda row: row["insight_rank"]
    )

    assert {row["topic_id"] for row in insights} == {
        row["topic_id"] for row in to_records(topics.topic_breadth)
    }
    assert [row["insight_rank"] for row in insights] == list(
        range(1, len(insights) + 1)
    )
    scores = [row["signal_strength_rank"] for row in insights]
    assert scores == sorted(scores, reverse=True)
    for row in insights:
        lift = row["document_share_lift"] or 0
        assert row["signal_strength_rank"] == 1 + (lift >= 1.08) + (lift >= 1.15)
        assert row["document_count"] == row["document_count_dissatisfaction"]
        assert len((row["top_phrases"] or "").split(", ")) == min(
            12, row["phrase_count"] or 1
        )


def test_reloaded_model_produces_same_assignments(spark, topics, corpus, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for name in ("vocabulary", "topic_model"):
        store.write(name, getattr(topics, name))

    reloaded_plan = TopicPlan(corpus)
    reloaded_plan.load(store, "vocabulary", "topic_model")

    assert sorted(reloaded_plan.topic_assignments.collect()) == sorted(
        topics.topic_assignments.collect()
    )


def test_pilot_plan_fits_only_sampled_documents(warehouse):
    pilot_overrides = {
        "pilot_topic_count": 3,
        "pilot_vocabulary": {"min_documents": {"count": 1}},
    }
    settings = Settings().override(corpus={"sample_size": 1}, topics=pilot_overrides)
    plan = build_pilot_plan(CorpusPlan(WarehousePlan(warehouse.inputs, settings)))

    overview = to_records(plan.topic_overview)

    sample_count = plan.corpus.stratified_document_sample.filter(
        "sentiment_cohort = 'Dissatisfaction'"
    ).count()
    assert len(overview) == 3
    assert sum(row["document_count"] for row in overview) == sample_count < 15
    matched_df = plan.representative_documents.join(
        plan.corpus.stratified_document_sample, "document_id"
    )
    assert 3 <= matched_df.count() == plan.representative_documents.count()


def test_report_sorts_by_verdict_then_lift(spark):
    string_columns = [
        "top_terms",
        "top_phrases",
        "assignment_confidence",
        "breadth_type",
        "dominant_driver_family",
    ]
    ratio_columns = [
        "weight_share_lift",
        "eligible_segment_ratio",
        "premium_share_lift",
        "priority_share_lift",
    ]
    base_row = {
        **{
            name: name
            for name in [
                *string_columns,
                "premium_exposure_type",
                "priority_exposure_type",
            ]
        },
        **dict.fromkeys(ratio_columns, 1.1),
        **dict.fromkeys(
            [
                "document_count",
                "document_count_dissatisfaction",
                "document_count_satisfaction",
            ],
            800,
        ),
        **dict.fromkeys(
            ["average_topic_margin", "low_margin_ratio", "largest_family_gap_share"],
            0.2,
        ),
    }
    rows = [
        base_row
        | {
            "topic_id": topic_id,
            "root_cause_share": cause_share,
            "document_share_lift": lift,
        }
        for topic_id, (cause_share, lift) in enumerate(
            [(None, None), (0.75, 1.2), (0.25, 1.2), (0.75, 1.3), (None, 0.5)]
        )
    ]

    report = sorted(
        evaluation.build_verdict_report(
            spark.createDataFrame(pa.Table.from_pylist(rows)), SETTINGS
        ).collect()
    )

    assert [
        (row.report_order, row.driver_interpretation_status, row.remedy_share)
        for row in report
    ] == [
        (5, "Watch / low-confidence candidate", None),
        (3, "Root-cause dominant candidate", 0.25),
        (1, "Remedy-heavy candidate", 0.75),
        (2, "Root-cause dominant candidate", 0.25),
        (4, "Watch / low-confidence candidate", None),
    ]
    assert (report[0].top_accepted_phrases, report[0].dominant_driver_family_share) == (
        "top_phrases",
        0.2,
    )


def test_only_large_reliable_topics_become_candidates(spark):
    base_row = {
        "document_count": 800,
        "average_topic_margin": 0.06,
        "low_margin_ratio": 0.25,
        "document_share_lift": 1.12,
        "weight_share_lift": 1.08,
        "eligible_segment_ratio": 0.75,
        "root_cause_share": 0.60,
    }
    watch_status = "Watch / low-confidence candidate"
    cases = [
        ({}, "Root-cause dominant candidate"),
        (
            {"average_topic_margin": 0.04, "low_margin_ratio": 0.35},
            "Root-cause dominant candidate",
        ),
        ({"root_cause_share": 0.5, "weight_share_lift": 1.03}, "Mixed candidate"),
        ({"root_cause_share": None}, "Mixed candidate"),
        (
            {"root_cause_share": 0.4, "document_share_lift": None},
            "Remedy-heavy candidate",
        ),
        ({"root_cause_share": 0.5, "document_share_lift": None}, watch_status),
        ({"weight_share_lift": 1.07}, watch_status),
        ({"document_count": 799}, watch_status),
        ({"eligible_segment_ratio": 0.74}, watch_status),
        ({"low_margin_ratio": 0.36}, watch_status),
    ]
    topic_metrics = pa.Table.from_pylist(
        [
            {"topic_id": i, **base_row, **overrides}
            for i, (overrides, _) in enumerate(cases)
        ]
    )

    verdicts_df = evaluation.evaluate_root_causes(
        spark.createDataFrame(topic_metrics), SETTINGS
    ).orderBy("topic_id")

    assert [row["driver_interpretation_status"] for row in to_records(verdicts_df)] == [
        status for _, status in cases
    ]

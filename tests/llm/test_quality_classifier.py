"""Tests for the hierarchical quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starsift.llm import quality_classifier as classifier
from starsift.llm.logistic import fit_logistic
from starsift.llm.queries import document_quality_scores, read_table
from tests.llm.support import (
    NO_BROADCAST_CONF,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import configured, create_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int"
GOOD, DOUBTFUL, BAD = "abcd", "Abcd", "ABCD"
# Uses only the uppercase ratio feature, giving the three texts above log-odds of 3, 0 and -3.
UPPERCASE_PENALTY_MODEL = classifier.DocumentModel(
    -6.0 * np.eye(len(classifier.text_features("")))[0], 3.0, 0.5
)


def _make_site_documents(spark, texts_by_section):
    rows = [
        (text, path, host)
        for (host, path), texts in texts_by_section.items()
        for text in texts
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = classifier.fit_document_model(
        docs, labels.filter("doc_id % 2 = 0"), sample_size=150
    )

    predictions = collect_by_id(
        classifier.score_documents(docs, model, "source", "lang")
    )

    held_out = labels.filter("doc_id % 2 = 1").collect()
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        assert (
            np.mean(
                [
                    predictions[row.doc_id].kept == quality
                    for row in held_out
                    if row.quality == quality
                ]
            )
            >= min_recall
        )


def test_query_scores_every_document(spark, small_data_dir):
    predictions = collect_by_id(document_quality_scores(spark, small_data_dir))
    assert len(predictions) == read_table(spark, small_data_dir, "documents").count()
    assert {row.kept for row in predictions.values()} == {True, False}


def test_ambiguous_text_falls_back_to_path_then_host_then_global_prior(spark):
    texts_by_section = {
        (f"fine{site}", path): [GOOD] * 38 + [BAD] * 2
        for site in range(4)
        for path in "abc"
    }
    texts_by_section |= {
        (f"spam{site}", path): [GOOD] * 2 + [BAD] * 38
        for site in range(3)
        for path in "abc"
    }
    texts_by_section["fine0", "forum"] = [BAD] * 40
    target_sections = [
        ("fine0", "a"),
        ("fine0", "forum"),
        ("fine1", "new"),
        ("spam1", "new"),
        ("unknown", "new"),
    ]
    for section in target_sections:
        texts_by_section[section] = [*texts_by_section.get(section, []), DOUBTFUL]
    docs = _make_site_documents(spark, texts_by_section)

    rows = (
        classifier.score_documents(docs, UPPERCASE_PENALTY_MODEL, "source", "lang")
        .join(docs, "doc_id")
        .collect()
    )

    ambiguous_scores = {
        (row.source, row.lang): row.quality for row in rows if row.text == DOUBTFUL
    }
    good_path, bad_path, good_host, spam_host, unknown_host = (
        ambiguous_scores[section] for section in target_sections
    )
    assert bad_path < spam_host < 0.5 < unknown_host < good_host < good_path
    assert unknown_host == pytest.approx(np.mean([row.text_quality for row in rows]))
    assert all(row.kept for row in rows if row.text == GOOD)


def test_identical_sites_get_global_prior(spark):
    docs = _make_site_documents(
        spark, {(host, path): [GOOD] * 8 + [BAD] * 2 for host in "xyz" for path in "ab"}
    )

    rows = classifier.score_documents(
        docs, UPPERCASE_PENALTY_MODEL, "source", "lang"
    ).collect()

    global_prior = 0.8 / (1 + math.exp(-3)) + 0.2 / (1 + math.exp(3))
    assert [row.path_quality for row in rows] == pytest.approx([global_prior] * 60)


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark, conf):
    def generate_junk_text(seed: int) -> str:
        return generate_text(seed).upper().replace(" ", "!! ")

    clean_rows = [(n, generate_text(n), "en", "web") for n in range(20)] + [
        (None, generate_text(50)),
        (60, generate_text(60, 200_000)),
    ]
    clean_rows += [(61, generate_text(61))] * 2 + [(62, None), (63, "")]
    junk_rows = [(n, generate_junk_text(n), None, "web") for n in range(20, 30)] + [
        (None, generate_junk_text(51)),
        (61, generate_junk_text(61)),
    ]
    labels = [(n, int(n < 20)) for n in range(30)] + [
        (0, 1),
        (None, 0),
        (60, None),
        (62, 1),
        (63, 1),
        (99, 0),
    ]
    docs = with_clashing_columns(documents(spark, clean_rows + junk_rows))

    with configured(spark, conf):
        model = classifier.fit_document_model(
            docs, create_dataframe(spark, LABEL_SCHEMA, labels)
        )
        filtered = classifier.filter_by_quality(docs, model, "source", "lang")
        actual = [row[:2] for row in filtered.collect()]

    assert filtered.columns == docs.columns
    assert sorted(actual, key=repr) == sorted((row[:2] for row in clean_rows), key=repr)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "only one")], [(1, GOOD, "a", "x"), (2, BAD, "b", "x"), (3, None)]],
)
def test_keeps_all_documents_when_labels_lack_a_class(spark, rows):
    docs = documents(spark, rows)
    model = classifier.fit_document_model(
        docs, create_dataframe(spark, LABEL_SCHEMA, [(1, 0)])
    )
    predictions = classifier.score_documents(docs, model, "source", "lang").collect()
    assert [row.kept for row in predictions] == [True] * len(rows)


def test_logistic_regression_recovers_known_weights_from_a_histogram():
    values = np.linspace(-2, 3, 11)
    probabilities = 1 / (1 + np.exp(-(1.5 * values - 0.5)))
    counts = 1e7 * np.concatenate([probabilities, 1 - probabilities])

    (slope,), intercept = fit_logistic(
        np.tile(values, 2)[:, None], np.repeat([1.0, 0.0], 11), counts
    )

    assert (slope, intercept) == pytest.approx((1.5, -0.5), abs=1e-3)

"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from starsift.sources.store import TableStore
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import create_dataframe


def _run_pipeline(spark, work_dir, rows, labels) -> list[list]:
    """Run the stages in order, adding unexpected columns to each input, and return each stage's output rows."""
    create_dataframe(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(work_dir / "labels.parquet")
    )
    store = TableStore(spark, str(work_dir))
    docs = documents(spark, rows)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        store.write(name, stage(spark, with_clashing_columns(docs), str(work_dir)))
        docs = store.read(name)
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(99, 240)
    clean_rows = [(n, f"{generate_text(n)}\n{footer}", "en", "b", 0) for n in range(10)]
    # Synthetic low-quality documents.
    junk_rows = [
        (n, generate_text(n).upper().replace(" ", "!! "), "en", "b")
        for n in range(10, 16)
    ]
    # Document 20 is a near-duplicate of document 0 only after the footer is removed.
    edge_cases = [
        (20, generate_text(0) + " more", "en", "b"),
        (21, None),
        (22, ""),
        (None, generate_text(23)),
        (24, generate_text(24, 100_000)),
    ]
    edge_cases += [(25, generate_text(25), None, "a")] * 2
    labels = [(n, int(n < 10)) for n in range(14)] + [(21, 1), (22, 1), (24, None)]

    filtered, trimmed, deduplicated, mixed, encoded = _run_pipeline(
        spark, tmp_path, clean_rows + junk_rows + edge_cases, labels
    )

    for rows in (filtered, trimmed, deduplicated, mixed):
        assert list(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
    assert Counter(row.doc_id for row in filtered) == Counter(
        row[0] for row in clean_rows + edge_cases
    )
    assert [row.doc_id for row in trimmed if footer in (row.text or "")] == [9]
    assert len(trimmed) == len(filtered) and all(
        row.n_chars == len(row.text) for row in trimmed if row.text
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(10), 21, None, 24, 25]
    )
    assert Counter(row.doc_id for row in mixed if row.source) == dict.fromkeys(
        [*range(10), 25], 2
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.parity and row.round_trip for row in encoded)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert _run_pipeline(spark, tmp_path, [], []) == [[]] * 5


def test_run_writes_output_of_every_stage(spark, small_data_dir, tmp_path):
    encoded = corpus_pipeline.run(spark, small_data_dir, str(tmp_path))

    store = TableStore(spark, str(tmp_path))
    filtered_count, trimmed_count, deduplicated_count, mixed_count, _ = (
        store.read(name).count() for name, _ in corpus_pipeline.STAGES
    )
    assert 200 > filtered_count == trimmed_count > deduplicated_count > 120
    assert (
        encoded.count()
        == mixed_count
        == pytest.approx(1.5 * deduplicated_count, rel=0.15)
    )

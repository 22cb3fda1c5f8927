"""Tests for the compression-ratio quality rules. The repetitive and random texts are synthetic."""

from __future__ import annotations

import base64
import random

from starsift.llm import queries, sql
from starsift.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def _make_base64_noise(num_words: int) -> str:
    rng = random.Random(0)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(num_words)
    )


def _make_templated_text(num_words: int) -> str:
    return " ".join(f"item-{'=' * 40}-{i}" for i in range(num_words))


def test_sample_documents_match_reference_sql_and_clean_documents_are_kept(
    spark, data_dir
):
    result = queries.compression_filter_results(spark, data_dir)
    expected = run_reference_sql(data_dir, sql.WORD_STATISTICS)

    assert_same_rows(result.select(*expected.column_names), expected)
    clean_labels = queries.read_table(spark, data_dir, "labels").filter("quality = 1")
    assert result.join(clean_labels, "doc_id").filter("kept = base_failed").isEmpty()


def test_reports_each_rejection_reason(spark):
    cases = [
        (generate_text(1, 50), None),
        (generate_text(2, 200_000), None),
        (generate_text(3, 49), "base"),
        ("again " * 60, "base"),
        (_make_templated_text(100), "repetitive"),
        (_make_base64_noise(100), "incompressible"),
        (f"{_make_templated_text(100)} {_make_base64_noise(100)}", "uneven"),
        (f"{generate_text(4, 2000)} {_make_templated_text(200)}", "uneven"),
    ]

    actual = collect_by_id(
        apply_quality_rules(
            documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
        )
    )

    assert [(actual[n].reason, actual[n].kept) for n in range(len(cases))] == [
        (reason, reason is None) for _, reason in cases
    ]


def test_compression_thresholds_depend_on_text_length():
    assert [
        QualityRules().band(size).min_bytes for size in (0, 127, 128, 1023, 1024, 10**9)
    ] == [0, 0, 128, 512, 1024, 32768]
    assert QualityRules().band(300).lowest > 0.2 > QualityRules().band(50_000).lowest


def test_word_statistics_handle_nulls_duplicates_and_extra_columns(spark):
    repeated_passage = " ".join(f"w{i}" for i in range(15))
    boundary_text = f"{repeated_passage} {repeated_passage} " + " ".join(
        f"x{i}" for i in range(30)
    )
    rows = [
        (1, None),
        (2, ""),
        *[(None, "é#\xa0b c d\n \né#\xa0b c d\n \né#\xa0b c e <")] * 2,
        (3, boundary_text),
    ]

    actual = apply_quality_rules(
        with_clashing_columns(documents(spark, rows))
    ).collect()

    assert [row[:7] for row in actual] == [
        (1, 0, 0, 0, 0, 0, True),
        (2, 0, 0, 0, 0, 0, True),
        *[(None, 10, 19, 4, 1, 8, True)] * 2,
        (3, 60, 150, 0, 0, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []

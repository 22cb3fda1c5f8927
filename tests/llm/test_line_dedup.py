"""Tests for line-level deduplication across documents."""

from __future__ import annotations

from collections import Counter

import pytest

from starsift.llm import queries, sql
from starsift.llm.line_dedup import deduplicate_lines, remove_duplicate_lines
from tests.llm.support import (
    NO_BROADCAST_CONF,
    collect_by_id,
    documents,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured, get_executed_plan

FOOTER = "All rights reserved by the Café Éclair 🙂"


def test_sample_documents_match_reference_sql_without_python_udfs(spark, data_dir):
    result_df = queries.shared_line_removal(spark, data_dir)
    assert_same_rows(result_df, run_reference_sql(data_dir, sql.SHARED_LINE_REMOVAL))
    plan = get_executed_plan(result_df)
    assert "ShuffledHashJoin" in plan and not any(
        operator in plan for operator in ("Python", "Arrow", "Sort")
    )


def test_length_and_frequency_thresholds_are_exact_and_only_ascii_is_normalised(spark):
    assert len(FOOTER) == 40
    infrequent_line = "a line of enough length, in four documents"
    short_line = FOOTER[1:]
    rows = [
        (
            1,
            f"{FOOTER}\nown\n{FOOTER}\n{short_line}\n{infrequent_line}\n{infrequent_line}",
        ),
        (2, f" \t{FOOTER.replace('All', 'aLL')}\r\n{short_line}\n{infrequent_line}"),
        (3, f"{short_line}\n\n{FOOTER}\n{infrequent_line}\n"),
        (
            4,
            f"{short_line}\n{infrequent_line}\n{FOOTER.replace('É', 'é')}\n\xa0{FOOTER}",
        ),
        (5, FOOTER),
        (6, f"{FOOTER}\n{FOOTER}\n{short_line}"),
    ]

    actual = {
        row.doc_id: row[1:]
        for row in deduplicate_lines(documents(spark, rows)).collect()
    }

    assert actual == {
        1: (6, 2, f"own\n{short_line}\n{infrequent_line}\n{infrequent_line}"),
        2: (3, 1, f"{short_line}\n{infrequent_line}"),
        3: (5, 1, f"{short_line}\n\n{infrequent_line}\n"),
        4: (4, 0, rows[3][1]),
        5: (1, 1, ""),
        6: (3, 0, rows[5][1]),
    }


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_handles_nulls_duplicates_long_text_and_extra_columns(spark, conf):
    long_text = generate_text(0, 200_000)
    duplicate_text = "a long line that only one repeated row holds"
    rows = [
        *[(doc_id, f"{FOOTER}\n{doc_id}") for doc_id in (None, 1, 2, 2, 9)],
        (2, f"other text\n{FOOTER}"),
        (3, f"{FOOTER}\n" * 20_000 + long_text),
        *[(4, duplicate_text)] * 6,
        (5, None),
        (6, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    with configured(spark, conf):
        result_df = remove_duplicate_lines(docs_df)
        stats_by_id = collect_by_id(deduplicate_lines(docs_df))
        actual = result_df.collect()

    assert result_df.columns == docs_df.columns and {row[5:] for row in actual} == {
        docs_df.first()[5:]
    }
    expected = [
        (None, "None"),
        (1, "1"),
        (2, "2"),
        (2, "2"),
        rows[4],
        (2, "other text"),
        (3, long_text),
        *rows[7:],
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert stats_by_id[5][1:3] == stats_by_id[6][1:3] == (1, 0)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []

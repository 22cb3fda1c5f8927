"""Tests for the landing file readers and the ingestion job. The malformed lines are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from starsift.queries import Source, ingestion
from starsift.settings import Settings
from starsift.sources.store import TableStore
from tests import brute_force
from tests.support import (
    SqlTables,
    assert_same_rows,
    get_modification_times,
    read_input,
    to_records,
    write_inputs,
)

REVIEW = dict(
    asin="A",
    parent_asin="P",
    user_id="U",
    rating=5,
    title=None,
    text="fine",
    timestamp=1_600_000_000_000,
)
PRODUCT = dict(
    parent_asin="P",
    title="Lamp",
    main_category="M",
    store="S",
    average_rating=4,
    rating_number=1,
    price=2,
)

READERS = [
    (ingestion.read_review_files, "review"),
    (ingestion.read_product_files, "meta"),
]

MALFORMED_JSON_LINES = [
    '{"asin": "A"',
    '{"asin": "A"} trailing',
    '{"asin": "A"}{"asin": "B"}',
    '{"asin": "A"},{"asin": "B"}',
    '{"asin": "A"}],"seal":0}',
    '[{"asin": "A"}]',
    "{'asin': 'A'}",
    '{"asin": "A",}',
    '{"rating": NaN}',
    '{"unknown": 01}',
    '{"unknown": "\\q"}',
    "null",
    '""',
    "12",
]


def _read(
    spark, base_dir: Path, query, entity: str, lines: list[str], category: str = "Books"
) -> list[dict]:
    rows = [
        (line_number, entity, category, line) for line_number, line in enumerate(lines)
    ]
    return to_records(
        query(
            spark,
            write_inputs(base_dir / "in", landing_lines=rows),
            str(base_dir / "out"),
        )
    )


def _normalize_json_fields(table) -> list[dict]:
    """Return rows with nested JSON fields in canonical form, since their formatting is not guaranteed."""

    def normalize_field(name: str, value):
        is_nested = (
            name.startswith(("categories", "features", "description", "details"))
            and value
        )
        return json.dumps(json.loads(value), sort_keys=True) if is_nested else value

    return [
        {name: normalize_field(name, value) for name, value in row.items()}
        for row in to_records(table)
    ]


def _write_landing_file(landing_dir: Path, entity: str, *records: dict) -> None:
    partition_dir = landing_dir / f"entity_type={entity}" / "category_name=Books"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "delivery.jsonl").write_text(
        "".join(json.dumps(record) + "\r\n" for record in records)
    )


def test_reads_only_lines_with_exactly_one_json_object(spark, tmp_path):
    rows = _read(
        spark,
        tmp_path,
        ingestion.read_review_files,
        "review",
        [*MALFORMED_JSON_LINES, "", " \t", " {\r} ", "{}"],
    )

    assert len(rows) == 2
    rejected = to_records(
        TableStore(spark, str(tmp_path / "out")).read("rejected_lines")
    )
    assert sorted(row["line"] for row in rejected) == sorted(MALFORMED_JSON_LINES)
    assert all("category_name=Books" in row["file_name"] for row in rejected)


def test_review_fields_are_cast_independently(spark, tmp_path):
    cases = [
        ('"rating": 4', "rating", 4.0),
        ('"rating": "4.5e0"', "rating", 4.5),
        *[
            (f'"rating": {value}', "rating", None)
            for value in ('"five"', '" 4"', '"NaN"', '"4d"', "true", "[4]")
        ],
        ('"timestamp": "-9223372036854775808"', "timestamp_ms", -(2**63)),
        *[
            (f'"helpful_vote": {value}', "helpful_vote", None)
            for value in ("9223372036854775808", "1.5", '"+1"')
        ],
        ('"verified_purchase": "false"', "verified_purchase", False),
        *[
            (f'"verified_purchase": {value}', "verified_purchase", None)
            for value in ("1", '"yes"', '"TRUE"')
        ],
        ('"title": " caf\\u00e9 \\"x\\" "', "title", ' café "x" '),
        ('"title": "[1,  2]"', "title", "[1,  2]"),
        *[
            (f'"title": {value}', "title", value)
            for value in ("12.50", "1e3", "-0", "true", '{"a": [1,  "\\u00e9"]}')
        ],
        ('"title": "first", "title": 2.10', "title", "2.10"),
        ('"title": 2.10, "text": 1.0, "title": null', "title", None),
        ('"Title": "x", "nested": {"title": "y"}', "title", None),
    ]
    lines = [
        f'{{"asin": "{i}", {json_fields}}}'
        for i, (json_fields, _, _) in enumerate(cases)
    ]

    rows = {
        int(row["asin"]): row
        for row in _read(spark, tmp_path, ingestion.read_review_files, "review", lines)
    }

    assert [
        (json_fields, column, rows[i][column])
        for i, (json_fields, column, _) in enumerate(cases)
    ] == cases


@pytest.mark.parametrize("category", ["a/b=c 100%", ""])
def test_nested_product_fields_are_preserved_as_json_strings(spark, tmp_path, category):
    line = '{"price": 7.50, "categories": "[]", "features": [ ], "description": null, "details": {  }}'

    [row] = _read(
        spark, tmp_path, ingestion.read_product_files, "meta", [line], category
    )

    expected = {
        "category_name": category,
        "price": "7.50",
        "categories": '"[]"',
        "features": "[]",
        "details": "{}",
    }
    assert {name: value for name, value in row.items() if value is not None} == expected


@pytest.mark.parametrize(("query", "entity"), READERS)
def test_readers_match_brute_force_on_sample_data(spark, data_dir, query, entity):
    expected = brute_force.parse_raw_rows(read_input(data_dir, "landing_lines"), entity)
    assert_same_rows(
        _normalize_json_fields(query(spark, data_dir)), _normalize_json_fields(expected)
    )


def test_ingestion_builds_core_tables_and_skips_completed_steps_on_rerun(
    spark, small_data_dir, tmp_path
):
    lines = read_input(small_data_dir, "landing_lines")
    output_dir = tmp_path / "out"
    raw_rows = {
        entity: brute_force.parse_raw_rows(lines, entity)
        for entity in ("review", "meta")
    }
    reference = SqlTables(
        write_inputs(
            tmp_path / "raw",
            raw_reviews=raw_rows["review"],
            raw_products=raw_rows["meta"],
        )
    )
    core_tables = {"review": "core_reviews", "meta": "core_products"}

    report = to_records(
        ingestion.ingest_to_core(spark, small_data_dir, str(output_dir))
    )

    assert len(report) == 10
    for row in report:
        entity, category = row["entity_type"], row["category_name"]
        partition_lines = [
            line["line"]
            for line in lines
            if (line["entity_type"], line["category_name"]) == (entity, category)
        ]
        assert row["loaded_count"] == sum(
            brute_force.parse_json_object(line) is not None for line in partition_lines
        )
        assert row["loaded_count"] + row["rejected_count"] == sum(
            bool(line.strip()) for line in partition_lines
        )
        assert row["core_row_count"] == reference[core_tables[entity]][
            "category_name"
        ].to_pylist().count(category)
    for name in core_tables.values():
        assert_same_rows(
            _normalize_json_fields(TableStore(spark, str(output_dir)).read(name)),
            _normalize_json_fields(reference[name]),
        )
    assert any((output_dir / "core_reviews").glob("*/review_month=*"))

    initial_mtimes = [
        get_modification_times(output_dir / layer)
        for layer in ("landing", "raw", "quarantine")
    ]
    assert_same_rows(
        ingestion.ingest_to_core(spark, small_data_dir, str(output_dir)), report
    )
    assert [
        get_modification_times(output_dir / layer)
        for layer in ("landing", "raw", "quarantine")
    ] == initial_mtimes


def test_reingesting_changed_input_into_same_directory_matches_fresh_run(
    spark, tmp_path
):
    def run_ingestion(output_dir: str, *records: tuple[str, dict]) -> list[dict]:
        rows = [
            (line_number, entity, "Books", json.dumps(record))
            for line_number, (entity, record) in enumerate(records)
        ]
        settings = Settings().override(warehouse={"categories": ["Books"]})
        source = Source(write_inputs(tmp_path / "in", landing_lines=rows), settings)
        return to_records(
            ingestion.ingest_to_core(spark, source, str(tmp_path / output_dir))
        )

    assert all(
        row["is_valid"]
        for row in run_ingestion("reused", ("review", REVIEW), ("meta", PRODUCT))
    )
    rerun_report, fresh_report = (
        run_ingestion(output_dir, ("review", REVIEW), ("review", REVIEW))
        for output_dir in ("reused", "fresh")
    )

    assert rerun_report == fresh_report
    assert [(row["loaded_count"], row["is_valid"]) for row in rerun_report] == [
        (2, True),
        (0, False),
    ]


@pytest.mark.parametrize(("query", "entity"), READERS)
def test_reader_returns_no_stale_rows_from_previous_run(spark, tmp_path, query, entity):
    _read(spark, tmp_path, query, entity, ["{}", "{cut off"], "Books")

    assert [
        row["category_name"]
        for row in _read(spark, tmp_path, query, entity, ["{}"], "Toys")
    ] == ["Toys"]
    assert TableStore(spark, str(tmp_path / "out")).read("rejected_lines").isEmpty()


def test_reads_lines_exceeding_spark_parser_limits_and_rejects_bom_prefixed_lines(
    spark, tmp_path
):
    bom_line = '\ufeff{"title": "marked"}'
    lines = [
        bom_line,
        f'{{"title": "huge", "unknown": {"9" * 12_000}, "rating_number": "7", "features": [ ], "store": null}}',
        '{"title": "twice", "details": {"key": 1, "key": 2}}',
        '{"title": "precise", "details": [1e999, 0.12345678901234567890123456789012345678901]}',
        bom_line,
    ]

    rows = {
        row["title"]: row
        for row in _read(spark, tmp_path, ingestion.read_product_files, "meta", lines)
    }

    assert sorted(rows) == ["huge", "precise", "twice"]
    assert [rows["huge"][key] for key in ("rating_number", "features", "store")] == [
        7,
        "[]",
        None,
    ]
    assert (
        json.loads(rows["twice"]["details"]) == {"key": 2}
        and rows["precise"]["details"] in lines[3]
    )

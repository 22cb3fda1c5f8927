"""Compare streaming and batch results across micro-batches and restarts. All reviews are synthetic."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starsift.jobs.warehouse import build_stage
from starsift.plans.warehouse import WarehousePlan
from starsift.queries import streams
from starsift.sources.inputs import Inputs
from starsift.sources.store import MissingTableError, TableStore
from starsift.streaming.arrivals import FileStreamSource
from starsift.streaming.merged_table import UpsertTable
from starsift.streaming.streams import (
    IssueCounts,
    MonthlySignals,
    ProductUpsert,
    ReviewIngest,
)
from tests import brute_force
from tests.support import (
    SqlTables,
    assert_same_rows,
    create_dataframe,
    create_input_table,
    read_input,
    to_records,
    write_inputs,
)

KEY = {"category_name": "Electronics", "parent_asin": "P"}
REVIEW = {
    **KEY,
    "user_id": "U",
    "rating": 1.0,
    "text": "The battery is dead",
    "timestamp_ms": 0,
}


@pytest.fixture
def shop(spark, tmp_path) -> WarehousePlan:
    input_dir = write_inputs(
        tmp_path / "in",
        raw_products=[{**KEY, "main_category": "Gear"}],
        category_policy=[("Electronics", "allow_main", "Gear")],
        issue_buckets=[("power", 1, 1, True, 0.85, "Power", "")],
        issue_terms=[
            ("power", "title", "asin p", None),
            ("power", "failure", "dead", None),
        ],
    )
    return WarehousePlan(Inputs(spark, input_dir))


def _append_input_file(input_dir: Path, table_name: str, *rows: dict) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_input_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def _delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_upsert_table_file_count_stays_bounded_across_replays_and_restarts(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))

    def upsert_batches(*batch_ids: int) -> None:
        table = UpsertTable(
            store, "sums", ["k"], lambda df: df.groupBy("k").sum().toDF("k", "n"), 1
        )
        for batch_id in batch_ids:
            batch_df = create_dataframe(
                spark,
                "k string, n bigint, unmerged string",
                [("all", 1), (f"only {batch_id}", 1)],
            )
            table.upsert(batch_df, batch_id)

    with pytest.raises(MissingTableError):
        store.read("sums")
    upsert_batches(0, *range(20))
    upsert_batches(*range(19, 44))
    previous_parts = store.version("sums").parts
    upsert_batches(44)

    assert sorted(store.read("sums").collect()) == sorted(
        [("all", 45), *((f"only {n}", 1) for n in range(45))]
    )
    assert (
        len(previous_parts) == 8
        and len(set(store.version("sums").parts) - set(previous_parts)) <= 2
    )
    # Each of the two multi-batch runs retains its eight buckets plus the two superseded by its last batch.
    assert (
        len(list(tmp_path.rglob("*.parquet"))) <= 22
        and len(list(tmp_path.rglob("*.json"))) == 5
    )


def test_monthly_signals_deduplicate_late_reviews_after_crash(spark, shop, tmp_path):
    stream = MonthlySignals(shop, TableStore(spark, str(tmp_path / "out")))
    source = FileStreamSource(spark, str(tmp_path / "new"))
    _append_input_file(
        tmp_path / "new",
        "raw_reviews",
        REVIEW,
        {**REVIEW, "parent_asin": "unknown"},
        {**REVIEW, "rating": 0.0},
    )
    stream.run(source)
    _delete_last_commit(Path(stream.table.checkpoint_dir))

    duplicate = {
        **REVIEW,
        "asin": "other",
        "rating": 1.4,
        "text": " The battery  is dead",
    }
    _append_input_file(
        tmp_path / "new",
        "raw_reviews",
        duplicate,
        {**REVIEW, "rating": 4.5},
        {**REVIEW, "timestamp_ms": None},
    )

    monthly_rows = (
        stream.run(source)
        .result()
        .select("review_month", "review_count", "average_rating")
        .collect()
    )
    assert set(map(tuple, monthly_rows)) == {(date(1970, 1, 1), 2, 3.0), (None, 1, 1.0)}


def test_issue_counts_do_not_double_count_replayed_batch(spark, shop, tmp_path):
    stream = IssueCounts(shop, TableStore(spark, str(tmp_path / "out")))
    source = FileStreamSource(spark, str(tmp_path / "new"))
    _append_input_file(
        tmp_path / "new", "raw_reviews", REVIEW, REVIEW, {**REVIEW, "rating": 2.5}
    )
    stream.run(source)
    _delete_last_commit(Path(stream.table.checkpoint_dir))

    _append_input_file(
        tmp_path / "new",
        "raw_reviews",
        {**REVIEW, "timestamp_ms": -5},
        {**REVIEW, "timestamp_ms": None},
    )

    assert list(map(tuple, stream.run(source).result().collect())) == [
        ("P", "power", 4, -5, 0)
    ]


def test_product_upsert_merges_into_table_written_by_batch_job(spark, shop, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    shop.save(store, "core_products")
    _append_input_file(tmp_path / "new", "raw_products", {**KEY, "parent_asin": "Q"})

    products_df = (
        ProductUpsert(shop, store)
        .run(FileStreamSource(spark, str(tmp_path / "new")))
        .result()
    )

    assert sorted(row["parent_asin"] for row in to_records(products_df)) == ["P", "Q"]


def test_review_ingest_starts_on_empty_directory_and_processes_lines_exactly_once(
    spark, shop, tmp_path
):
    stream = ReviewIngest(shop, TableStore(spark, str(tmp_path / "out")))
    partition_dir = tmp_path / "new/entity_type=review/category_name=Electronics"
    line = json.dumps({"parent_asin": "P"})
    query = stream.start(FileStreamSource(spark, str(tmp_path / "new"), drain=False))
    (tmp_path / "first.jsonl").write_text(f"{line}\n{line}\n{{cut off\n")
    partition_dir.mkdir()
    (partition_dir / "first.jsonl").hardlink_to(tmp_path / "first.jsonl")
    query.processAllAvailable()
    assert len(spark.streams.active) == 1
    query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    _delete_last_commit(tmp_path / "out/_checkpoint_filtered_reviews")

    (partition_dir / "second.jsonl").write_text(
        '{"parent_asin": "P", "timestamp": 0, "rating": 2}\n{"parent_asin": "other"}'
    )
    os.utime(partition_dir / "second.jsonl", (1e9, 1e9))
    reviews = to_records(
        stream.run(FileStreamSource(spark, str(tmp_path / "new"))).result()
    )

    assert sorted(str(row["review_month"]) for row in reviews) == [
        "1970-01-01",
        "None",
        "None",
    ]
    assert [row.line for row in stream.store.read("rejected_lines").collect()] == [
        "{cut off"
    ]
    shop.save(stream.store, "filtered_products")
    build_stage(WarehousePlan(shop.inputs), stream.store, "base")
    assert [
        row["rating"] for row in to_records(stream.store.read("review_product_base"))
    ] == [2]


def test_streaming_review_ingest_matches_batch_result(spark, small_data_dir, tmp_path):
    tables = {
        name: read_input(small_data_dir, name)
        for name in ("raw_products", "category_policy")
    }
    reviews = brute_force.parse_raw_rows(
        read_input(small_data_dir, "landing_lines"), "review"
    )
    expected = SqlTables(write_inputs(tmp_path, raw_reviews=reviews, **tables))[
        "filtered_reviews"
    ]

    assert_same_rows(streams.stream_review_ingest(spark, small_data_dir), expected)


def test_streaming_issue_counts_match_brute_force(spark, data_dir, stated):
    rewrites = [
        row[1:]
        for row in sorted(
            tuple(rule.values()) for rule in read_input(data_dir, "text_rewrites")
        )
    ]
    token_lists, buckets, terms = (
        read_input(data_dir, name)
        for name in ("token_lists", "issue_buckets", "issue_terms")
    )
    excluded_tokens = {
        row["token"]
        for row in token_lists
        if row["list_name"] in ("remedy", "delivery", "evaluative")
    }
    titles = {
        product["parent_asin"]: (
            product["product_title_clean"] or f"asin {product['parent_asin']}"
        ).lower()
        for product in to_records(stated["product_base"])
        if product["category_name"] == "Electronics"
    }
    timestamps = defaultdict(list)
    for review in read_input(data_dir, "raw_reviews"):
        product = review["parent_asin"]
        if (
            review["category_name"] == "Electronics"
            and product in titles
            and 1 <= (review["rating"] or 0) < 2.5
        ):
            words = [
                word
                for word in brute_force.clean_text(review["text"], rewrites).split()
                if word not in excluded_tokens
            ]
            for bucket in brute_force.find_matching_buckets(
                " ".join(words), titles[product], buckets, terms
            ):
                timestamps[product, bucket].append(review["timestamp_ms"])
    non_null_timestamps = {
        key: [ts for ts in values if ts is not None]
        for key, values in timestamps.items()
    }
    expected = [
        (
            *key,
            len(timestamps[key]),
            min(non_null_timestamps[key], default=None),
            max(non_null_timestamps[key], default=None),
        )
        for key in timestamps
    ]

    assert sorted(
        map(tuple, streams.stream_issue_counts(spark, data_dir).collect())
    ) == sorted(expected)

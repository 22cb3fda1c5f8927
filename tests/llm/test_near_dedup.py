"""Tests for Order MinHash, banded alignment and near-duplicate clustering."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import near_dedup, queries
from starsift.llm.components import connected_components
from starsift.llm.order_minhash import OrderMinHash, is_within_edit_distance
from tests.llm.support import (
    NO_BROADCAST_CONF,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import configured, create_dataframe, read_input


def _edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_symbol != right_symbol),
                )
            )
    return row[-1]


def _brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    kmers = {
        doc_id: list(zip(*(text.lower().split()[shift:] for shift in range(5))))
        for doc_id, text in texts.items()
    }
    kmer_counts, labels = {
        doc_id: Counter(doc_kmers) for doc_id, doc_kmers in kmers.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        max_length = max(len(kmers[left]), len(kmers[right]))
        if (
            labels[left] == labels[right]
            or 5 * (kmer_counts[left] & kmer_counts[right]).total() < 4 * max_length
        ):
            continue
        if 5 * _edit_distance(kmers[left], kmers[right]) <= max_length and (
            max_length or texts[left] == texts[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def _replace_words(text: str, *positions: int, tag: object = "") -> str:
    return " ".join(
        f"new{i}{tag}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def _collect_duplicate_classes(spark, texts: list[str]) -> dict[int, int]:
    rows = near_dedup.find_duplicate_clusters(
        documents(spark, list(enumerate(texts)))
    ).collect()
    assert {row.class_id: row.class_size for row in rows} == Counter(
        row.class_id for row in rows
    )
    return {row.doc_id: row.class_id for row in rows}


@settings(max_examples=500, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=14)] * 2)
def test_banded_alignment_matches_exact_edit_distance(left, right):
    distance = _edit_distance(left, right)
    pair = [np.array(sequence, np.uint64) for sequence in (left, right)]
    assert is_within_edit_distance(*pair, distance) and not is_within_edit_distance(
        *pair, distance - 1
    )


def test_alignment_band_widens_for_moved_passage():
    text = np.arange(1, 5001, dtype=np.uint64)
    assert is_within_edit_distance(
        text, np.roll(text, 300), 600
    ) and not is_within_edit_distance(text, np.roll(text, 300), 599)


def test_sketches_are_sensitive_to_kmer_order_and_repetition():
    minhash = OrderMinHash(kmer_words=1, minima=3, sketches=3000)
    words = [f"w{i}" for i in range(200)]

    def collision_rate(other_words: list[str]) -> float:
        return np.mean(
            minhash.sketch(" ".join(words)) == minhash.sketch(" ".join(other_words))
        )

    assert collision_rate([word.upper() + " " for word in words]) == 1
    assert collision_rate(words[::-1]) == 0
    assert collision_rate(words * 2) == pytest.approx(0.5**3, abs=0.025)
    assert collision_rate(words[:160]) == pytest.approx(0.8**3, abs=0.035)


def test_texts_at_similarity_threshold_share_lsh_key():
    minhash = OrderMinHash()
    texts = [generate_text(seed, 104) for seed in range(500)]
    collisions = [
        (
            minhash.sketch(text) == minhash.sketch(_replace_words(text, 10, 30, 50, 70))
        ).any()
        for text in texts
    ]
    assert np.mean(collisions) >= 0.99


@pytest.mark.parametrize("kmers", [5, 10, 20, 35, 40, 45])
def test_lsh_recall_at_similarity_threshold_holds_for_short_texts(kmers):
    minhash = OrderMinHash()
    texts = [generate_text(seed, kmers + 4) for seed in range(2000)]
    pairs = [(text, _replace_words(text, *range(kmers // 5))) for text in texts]

    assert all(minhash.are_alike(*map(minhash.kmers, pair)) for pair in pairs)
    assert (
        np.mean([np.isin(*map(minhash.sketch, pair)).any() for pair in pairs]) >= 0.996
    )


def test_text_and_shortest_similar_excerpt_share_lsh_key_at_every_length():
    minhash = OrderMinHash()
    for kmers in range(1, 80):
        words = generate_text(kmers, kmers + 4).split()
        excerpt = words[: len(words) - kmers // 5]
        assert np.isin(
            minhash.sketch(" ".join(words)), minhash.sketch(" ".join(excerpt))
        ).any()


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_labels_long_chain_and_star(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(7, 7), (1, 0)]
    )

    labels = dict(
        connected_components(
            create_dataframe(spark, "left bigint, right bigint", edges), links_per_task
        ).collect()
    )

    assert Counter(labels.values()) == {labels[0]: 201, labels[1000]: 300}


def test_sample_documents_match_brute_force(spark, small_data_dir):
    actual = queries.near_duplicate_clusters(spark, small_data_dir).collect()

    expected = _brute_force_classes(
        {row["doc_id"]: row["text"] for row in read_input(small_data_dir, "documents")}
    )
    assert sorted(actual) == sorted(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    )


def test_chained_borderline_and_reordered_texts_match_brute_force(spark):
    rng = random.Random(0)
    base_text = generate_text(1, 104)
    lines = generate_text(2, 400).split("\n")
    chain = [
        _replace_words(generate_text(3, 104), *range(5, 5 + 18 * step, 6))
        for step in range(6)
    ]
    variants = [
        _replace_words(base_text, *rng.sample(range(5, 100, 10), 3), tag=i)
        for i in range(60)
    ]
    boundary_cases = [
        _replace_words(text, *edits)
        for text in (generate_text(4, 104), generate_text(5, 103))
        for edits in ((), (10, 30, 50, 70))
    ]
    texts = [
        *boundary_cases,
        *chain,
        *variants,
        "\n".join(lines),
        "\n".join(lines[17:] + lines[:17]),
    ]

    actual = _collect_duplicate_classes(spark, texts)

    assert actual == _brute_force_classes(dict(enumerate(texts)))
    assert [actual[doc_id] for doc_id in range(10)] == [0, 0, 2, 3, 4, 4, 4, 4, 4, 4]
    assert actual[len(texts) - 1] == len(texts) - 1


@pytest.fixture
def aligned(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each alignment call."""
    pair_counts = []
    original_align = near_dedup._aligned

    def count_and_align(candidates, *args):
        pair_counts.append(candidates.count())
        return original_align(candidates, *args)

    monkeypatch.setattr(near_dedup, "_aligned", count_and_align)
    return pair_counts


def test_avoids_all_pairs_alignment_between_copies_of_text_and_its_excerpts(
    spark, aligned
):
    words = generate_text(1, 200).split()
    excerpts = [" ".join(part) for part in (words, words[:140], words[100:])]

    actual = _collect_duplicate_classes(
        spark,
        [_replace_words(text, i % 100, tag=i) for text in excerpts for i in range(300)],
    )

    assert actual == {doc_id: doc_id // 300 * 300 for doc_id in range(900)}
    assert sum(aligned) < 12_000


def test_prefix_filter_finds_all_similar_pairs_regardless_of_length(spark):
    minhash = OrderMinHash()
    rng = random.Random(1)
    words = generate_text(6, 90).split()
    texts = [
        " ".join(words[rng.randrange(6) : rng.randrange(6, 90)]) for _ in range(150)
    ]
    nodes = create_dataframe(
        spark,
        "node bigint, component bigint, text string",
        [(n, n, text) for n, text in enumerate(texts)],
    )

    bucket_members = near_dedup._find_unresolved_buckets(
        near_dedup._build_prefix_filter_buckets(nodes, minhash), pivots=1000
    )
    candidate_pairs = {
        tuple(sorted(pair[:2]))
        for pair in near_dedup._generate_candidate_pairs(bucket_members).collect()
    }

    kmers = [minhash.kmers(text) for text in texts]
    similar_pairs = {
        (a, b)
        for a, b in itertools.combinations(range(150), 2)
        if minhash.are_alike(kmers[a], kmers[b])
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 1.5 * len(
        similar_pairs
    )


def test_alignment_count_is_linear_for_large_clusters_and_shared_passages(
    spark, aligned
):
    duplicates = [
        _replace_words(generate_text(1, 200), i % 200, tag=i) for i in range(600)
    ] + [generate_text(1, 200)] * 600
    overlapping_texts = [
        f"{generate_text(2, 90)} {generate_text(seed, 50)}"
        for seed in range(1000, 1600)
    ]
    indexed_words = list(enumerate(generate_text(1, 200).split()))
    # Each edit in an outlier also occurs in some duplicate, but an outlier has too many edits to match any of them.
    outliers = [
        " ".join(
            duplicates[i].split()[i] if i % 18 == n else word
            for i, word in indexed_words
        )
        for n in range(18)
    ]

    actual = _collect_duplicate_classes(
        spark,
        [
            *duplicates,
            *outliers,
            *overlapping_texts,
            _replace_words(overlapping_texts[-1], 120),
        ],
    )

    assert actual == {
        **dict.fromkeys(range(1200), 0),
        **{n: n for n in range(1200, 1818)},
        1818: 1817,
    }
    assert sum(aligned) < 4000


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    long_text = generate_text(9, 200_000)
    expected_rows = [
        (1, None),
        (4, "Two words"),
        (6, "two others"),
        (7, generate_text(7), "a"),
        (None, generate_text(8)),
        (10, long_text),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (5, "two  WORDS"),
        (7, generate_text(7), "b"),
        (7, generate_text(7), "a"),
        (None, generate_text(7)),
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *duplicate_rows,
                *expected_rows,
                (11, f"more {_replace_words(long_text, 500)} more"),
            ],
        )
    )

    with configured(spark, NO_BROADCAST_CONF):
        result = near_dedup.deduplicate_documents(docs)
        actual = [row[:3] for row in result.collect()]

    assert result.columns == docs.columns
    assert Counter(actual) == Counter((*row, None)[:3] for row in expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_duplicate_clusters(documents(spark, [])).collect() == []

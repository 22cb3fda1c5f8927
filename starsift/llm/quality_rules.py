"""Document quality filter based on word statistics and compression ratio.

Repetitive or templated text compresses very well, while encoded or random data barely compresses. Longer prose
compresses better than shorter prose, so the accepted ratio band depends on text length. Fixed-size chunks are also
checked, to catch documents where repetitive and random sections average out or good prose masks low-quality content.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.columns import first_matching_label
from starsift.llm.batches import iter_rows, to_batches
from starsift.llm.keys import WHITESPACE, null_to_empty

SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3

_BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_RATIO_COLUMNS = ["ratio", "lowest_ratio", "highest_ratio"]
_CHUNK_COUNT_COLUMNS = ["n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"]
_MEASURES = pa.schema(
    [
        (name, pa.int64())
        for name in ["doc_id", *_BASE_COUNT_COLUMNS, *_CHUNK_COUNT_COLUMNS]
    ]
    + [(name, pa.float64()) for name in _RATIO_COLUMNS]
)


class CompressionBand(NamedTuple):
    """Accepted range of compression ratios (compressed / original size) for texts of at least ``min_bytes``."""

    min_bytes: int
    lowest: float
    highest: float


# At zstandard level 3, the ratio for alphabetic prose falls from about 0.75 at 128 bytes to about 0.35 at 32 KiB,
# while Base64 stays above 0.75. Scripts with thousands of characters need higher upper bounds.
PROSE_BANDS = (
    CompressionBand(0, 0.45, math.inf),
    CompressionBand(128, 0.36, 1.05),
    CompressionBand(256, 0.33, 0.88),
    CompressionBand(512, 0.30, 0.79),
    CompressionBand(1024, 0.27, 0.74),
    CompressionBand(2048, 0.23, 0.71),
    CompressionBand(8192, 0.19, 0.68),
    CompressionBand(32768, 0.15, 0.66),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. ``bands`` must be sorted by ``min_bytes`` and start at 0."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    level: int = 3

    def band(self, size: int) -> CompressionBand:
        """Return the compression band for a text of ``size`` bytes."""
        return self.bands[
            bisect.bisect_right(self.bands, size, key=lambda band: band.min_bytes) - 1
        ]


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed``, ``kept`` and the rejection ``reason`` for each document.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated word trigram. A document fails the base check if it has too
    few words or too many repeated words. Otherwise it is kept if its compression ratio is within its band (bounds
    inclusive) and at most ``max_odd_chunk_percent`` percent of its chunks fall outside theirs.

    Texts are never truncated and no shuffle is needed. Null text is treated as empty: it has a null ratio and fails the
    base check. Rows are processed independently, so ids may be null or duplicated. Extra columns are ignored, and empty
    input returns an empty result.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        metrics = (
            {
                "doc_id": row["doc_id"],
                **_compute_base_counts(row["text"]),
                **_compute_compression_stats(row["text"], compressor, rules),
            }
            for row in iter_rows(batches)
        )
        return to_batches(metrics, _MEASURES, at_once=4096)

    exceeds_repeat_limit = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | exceeds_repeat_limit
    n_outlier_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = first_matching_label(
        {
            "base": base_failed,
            "repetitive": "ratio < lowest_ratio",
            "incompressible": "ratio > highest_ratio",
            "uneven": 100 * n_outlier_chunks
            > rules.max_odd_chunk_percent * col("n_chunks"),
        }
    )
    result_columns = [
        base_failed.alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    ]
    return (
        docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
        .mapInArrow(compute_metrics, from_arrow_schema(_MEASURES))
        .select(
            "doc_id",
            *_BASE_COUNT_COLUMNS,
            *result_columns,
            "ratio",
            *_CHUNK_COUNT_COLUMNS,
        )
    )


def _compute_base_counts(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return {
        "n_words": len(words),
        "word_chars": len(
            text.translate(None, WHITESPACE.encode()).decode(errors="replace")
        ),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS))))


def _compute_compression_stats(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> dict[str, Any]:
    size = rules.chunk_bytes
    # Align the last chunk to the end of the text, overlapping if needed, so equal-sized chunks cover every byte.
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) >= size
        else []
    )
    chunk_ratios = [
        len(compressor.compress(text[start : start + size])) / size for start in starts
    ]
    band = rules.band(len(text))
    chunk_band = rules.band(size)
    return {
        "ratio": len(compressor.compress(text)) / len(text) if text else None,
        "lowest_ratio": band.lowest,
        "highest_ratio": band.highest,
        "n_chunks": len(chunk_ratios),
        "n_repetitive_chunks": sum(ratio < chunk_band.lowest for ratio in chunk_ratios),
        "n_incompressible_chunks": sum(
            ratio > chunk_band.highest for ratio in chunk_ratios
        ),
    }

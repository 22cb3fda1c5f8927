"""Separate duplicate candidates from unique reviews without shuffling review text."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from starsift.domain import PRODUCT_KEY
from starsift.functions.columns import alias_columns
from starsift.operators.frames import get_broadcast_threshold
from starsift.operators.ordering import detect_skewed_keys
from starsift.sources.scratch import materialize

# Duplicates of a review have the same values in these columns.
REVIEW_EVENT_KEY = ["review_timestamp_ms", "user_id", *PRODUCT_KEY]
BLOOM_SLOT_COLUMN = "origin_slot"

_BYTES_PER_SLOT = 32
_EVENT_KEY_HASH = f"xxhash64({', '.join(REVIEW_EVENT_KEY)})"


def _bloom_bit_mask(key_hash: str) -> str:
    """Build the SQL bit mask that sets up to three of a slot's 64 bits for ``key_hash``."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )


class DuplicateBloomFilter:
    """A Bloom filter of duplicated review event keys. False positives only cost an extra duplicate check.

    The filter is stored as a table of slots, sized to fit within the broadcast threshold.
    """

    def __init__(self, reviews: DataFrame) -> None:
        self.reviews = reviews
        self._slots = max(get_broadcast_threshold(reviews) // _BYTES_PER_SLOT, 1)
        self._filter = materialize(
            reviews.groupBy(expr(_EVENT_KEY_HASH).alias("origin"))
            .count()
            .filter("count > 1")
            .groupBy(expr(f"pmod(origin, {self._slots})").alias(BLOOM_SLOT_COLUMN))
            .agg(
                *alias_columns(
                    {
                        "origin_bits": f"bit_or({_bloom_bit_mask('origin')})",
                        "copies": "sum(count)",
                    }
                )
            )
        )
        bits_set = self._filter.selectExpr(
            "coalesce(sum(bit_count(origin_bits)), 0)"
        ).first()[0]
        # At 80% saturation the false positive rate is about 50%, so pre-filtering is no longer worthwhile.
        self._is_full = bits_set >= 0.8 * 64 * self._slots

    @cached_property
    def crowded(self) -> Column | None:
        """A predicate on ``BLOOM_SLOT_COLUMN`` for skewed slots too large for one task, or None if there is no skew."""
        return detect_skewed_keys(self._filter, [BLOOM_SLOT_COLUMN], "copies")

    def split(self, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split any subset of the reviews into unique rows and duplicate candidates, adding ``BLOOM_SLOT_COLUMN``."""
        with_slot = reviews.withColumn(
            BLOOM_SLOT_COLUMN, expr(f"pmod({_EVENT_KEY_HASH}, {self._slots})")
        )
        if self._is_full:
            return with_slot.filter("false"), with_slot
        joined = with_slot.join(
            broadcast(self._filter.drop("copies")), BLOOM_SLOT_COLUMN, "left"
        )
        is_candidate = expr(
            f"~coalesce(origin_bits, 0) & ({_bloom_bit_mask(_EVENT_KEY_HASH)}) = 0"
        )
        return joined.filter(~is_candidate).drop("origin_bits"), joined.filter(
            is_candidate
        ).drop("origin_bits")

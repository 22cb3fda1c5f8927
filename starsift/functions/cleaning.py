"""Review text normalisation: decode, apply the rewrite rules in order, and drop noise.

Texts are cleaned in Arrow batches. ``clean_words`` produces the same words without Python workers, but is slower. It
pads every word with a space on each side, so phrases match as plain substrings and adjacent matches do not overlap on
a shared space.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    flatten,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    sort_array,
    transform,
    trim,
)
from pyspark.sql.types import ArrayType, StringType

from starsift.functions.columns import nested_literal, bind_once
from starsift.functions.text import URL_PREFIX_PATTERN, WHITE_SPACE, is_in_list
from starsift.functions.word_batch import WordBatch


class RewriteRule(NamedTuple):
    """A rule that replaces every whole-word occurrence of ``phrase`` with ``replacement``."""

    phrase: str
    replacement: str


# HTML markup artefacts. Removed first so that they cannot split a phrase.
_MARKUP_REWRITES = (RewriteRule("br", ""), RewriteRule("videoid", ""))

_NOISE_PATTERN = "|".join(
    [
        r"[0-9a-f]{12,}+",  # hashes
        r"(?=\w{8})(?=\w*[0-9])(?=\w*[a-z])\w++",  # order and model numbers
        r"amp|quot|nbsp",  # malformed HTML entities
        r"[0-9]{1,2}(?:st|nd|rd|th)",  # ordinals
    ]
)
_AGE_UNIT_PATTERN = "(?:year|month|week|day)s?"
_NUMBER_OR_LETTER_PATTERN = "[0-9]++|[a-z]"
# Match age phrases such as "years old" even with noise tokens between the two words.
_AGE_PATTERN = rf"{_AGE_UNIT_PATTERN}(?:  (?:{_NOISE_PATTERN})(?= ))*+  old"
_DROP_PATTERN = (
    rf" (?! )(?:{_NOISE_PATTERN}|{_AGE_PATTERN}|{_NUMBER_OR_LETTER_PATTERN}) "
)
_REPEATED_WORD_PATTERN = r"( [^ ]++ )\1\1++"
_URL_PATTERN = re.compile(f"{URL_PREFIX_PATTERN}[^{WHITE_SPACE}]+")
_TEXT_BATCH_SIZE = 10_000


def clean_text(
    text: Column, rewrites: Sequence[RewriteRule], left_out: Collection[str] = ()
) -> Column:
    """Normalise review text to single-spaced lower-case words; null becomes ''. ``left_out`` words are removed last."""
    clean_udf = arrow_udf(_make_batch_cleaner(rewrites, left_out), StringType())
    return clean_udf(make_valid_utf8(coalesce(text, lit(""))))


def clean_text_array(texts: Column, rewrites: Sequence[RewriteRule]) -> Column:
    """Apply the ``clean_text`` normalisation to each element of an array, which must not contain nulls."""
    clean_batch = _make_batch_cleaner(rewrites, ())

    def clean_arrays(arrays: pa.Array) -> pa.Array:
        flat_texts = arrays.flatten()
        offsets = arrays.offsets.to_numpy()
        chunks = [
            clean_batch(flat_texts.slice(i, _TEXT_BATCH_SIZE))
            for i in range(0, len(flat_texts), _TEXT_BATCH_SIZE)
        ]
        return pa.ListArray.from_arrays(
            offsets - offsets[0], pa.chunked_array(chunks, pa.string()).combine_chunks()
        )

    return arrow_udf(clean_arrays, ArrayType(StringType()))(texts)


def _make_batch_cleaner(
    rewrites: Sequence[RewriteRule], left_out: Collection[str]
) -> Callable[[pa.Array], pa.Array]:
    rules = [[part.split() for part in rule] for rule in [*_MARKUP_REWRITES, *rewrites]]
    stop_words = frozenset(left_out)
    is_noise, is_age_unit, is_number_or_letter = (
        re.compile(pattern, re.ASCII).fullmatch
        for pattern in (_NOISE_PATTERN, _AGE_UNIT_PATTERN, _NUMBER_OR_LETTER_PATTERN)
    )

    def clean_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(_normalise_texts(texts))
        for phrase, replacement in rules:
            words.replace(phrase, replacement)
        words.drop(words.passing(is_noise))
        is_age_start = words.passing(is_age_unit) & np.roll(
            words.passing("old".__eq__), -1
        )
        words.drop(
            is_age_start | np.roll(is_age_start, 1) | words.passing(is_number_or_letter)
        )
        is_repeat = words.repeats()
        words.drop(
            (is_repeat & np.roll(is_repeat, 1)) | words.passing(stop_words.__contains__)
        )
        return words.joined()

    return clean_batch


def clean_words(words: Column, rewrites: Sequence[RewriteRule]) -> Column:
    """Apply the post-tokenisation steps of ``clean_text`` to an array of lower-case words."""
    rewritten = bind_once(
        words,
        lambda bound_words: _apply_rewrites(
            bound_words, [*_MARKUP_REWRITES, *rewrites]
        ),
    )
    denoised = regexp_replace(rewritten, _DROP_PATTERN, "")
    repeats_capped = regexp_replace(denoised, _REPEATED_WORD_PATTERN, "$1$1")
    return trim(replace(repeats_capped, lit("  "), lit(" ")))


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Decode and lower-case texts and remove URLs. Only the few needing more than lower-casing are processed per row."""
    lowered = pc.ascii_lower(texts)
    is_ascii = pc.string_is_ascii(texts)
    needs_cleanup = pc.or_(
        pc.match_substring_regex(lowered, f"&|{URL_PREFIX_PATTERN}"),
        pc.invert(is_ascii),
    )
    cleaned = [
        _URL_PATTERN.sub(" ", _decode(text).lower())
        for text in texts.filter(needs_cleanup).to_numpy(zero_copy_only=False)
    ]
    return pc.replace_with_mask(lowered, needs_cleanup, pa.array(cleaned, texts.type))


def _decode(text: str) -> str:
    """Decode HTML character references and apply NFKC normalisation."""
    # Python rejects integers with thousands of digits. Truncate to eight, which already exceeds the maximum code point.
    bounded = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unicodedata.normalize("NFKC", html.unescape(bounded))


def _apply_rewrites(words: Column, rewrites: Sequence[RewriteRule]) -> Column:
    """Apply the rules in order, skipping those whose trigger word is absent. Most reviews need only one or two."""
    by_trigger, unconditional = _index_by_trigger_word(rewrites)
    trigger_map = nested_literal(by_trigger, "map<string, array<int>>")
    rules = nested_literal(
        [[_pad_words(part) for part in rule] for rule in rewrites],
        "array<array<string>>",
    )

    triggers = array_distinct(
        F.filter(words, lambda word: is_in_list(word, by_trigger))
    )
    triggered = flatten(transform(triggers, lambda trigger: trigger_map[trigger]))
    rule_indices = sort_array(
        concat(triggered, nested_literal(unconditional, "array<int>"))
    )
    padded = concat(lit(" "), array_join(words, "  "), lit(" "))
    return aggregate(
        rule_indices, padded, lambda text, i: replace(text, rules[i][0], rules[i][1])
    )


def _index_by_trigger_word(
    rewrites: Sequence[RewriteRule],
) -> tuple[dict[str, list[int]], list[int]]:
    """Return rule indices grouped by trigger word, and the indices of rules without a trigger.

    A trigger is a word the original text must contain for the rule to match, so words produced by an earlier rule do
    not qualify. The longest candidate is chosen because it tends to be the rarest.
    """
    by_trigger: dict[str, list[int]] = {}
    unconditional: list[int] = []
    produced_words: set[str] = set()
    for rule_index, (phrase, replacement) in enumerate(rewrites):
        candidates = [word for word in phrase.split() if word not in produced_words]
        if candidates:
            by_trigger.setdefault(max(candidates, key=len), []).append(rule_index)
        else:
            unconditional.append(rule_index)
        produced_words.update(replacement.split())
    return by_trigger, unconditional


def _pad_words(phrase: str) -> str:
    return "".join(f" {word} " for word in phrase.split())

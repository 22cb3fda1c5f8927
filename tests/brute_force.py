"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import html
import itertools
import json
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _replace_runs(
    words: list[str], phrase: list[str], replacement: list[str]
) -> list[str]:
    if phrase[0] not in words:
        return words
    result, index = [], 0
    while index < len(words):
        is_match = words[index : index + len(phrase)] == phrase
        result += replacement if is_match else [words[index]]
        index += len(phrase) if is_match else 1
    return result


def _is_noise(word: str) -> bool:
    is_hash = len(word) >= 12 and set(word) <= set("0123456789abcdef")
    is_code = (
        len(word) >= 8 and any(map(str.isalpha, word)) and any(map(str.isdigit, word))
    )
    is_ordinal = (
        len(word) <= 4 and word[:-2].isdigit() and word[-2:] in ("st", "nd", "rd", "th")
    )
    return is_hash or is_code or is_ordinal or word in ("amp", "quot", "nbsp")


def clean_text(text: str | None, rewrites: Sequence[tuple[str, str]]) -> str:
    text = unicodedata.normalize("NFKC", html.unescape(text or "")).lower()
    words = re.findall(
        "[a-z0-9_]+", re.sub(rf"(https?://|www\.)[^{_WHITESPACE_CHARS}]+", " ", text)
    )
    words = [word for word in words if word not in ("br", "videoid")]
    for phrase, replacement in rewrites:
        words = _replace_runs(words, phrase.split(), replacement.split())
    words = [word for word in words if not _is_noise(word)]
    age_indices = [
        index
        for index, (unit, next_word) in enumerate(itertools.pairwise(words))
        if unit.removesuffix("s") in ("year", "month", "week", "day")
        and next_word == "old"
    ]
    words = [
        word
        for index, word in enumerate(words)
        if index not in age_indices and index - 1 not in age_indices
    ]
    words = [
        word
        for word in words
        if not word.isdigit() and not (len(word) == 1 and word.isalpha())
    ]
    return " ".join(
        word for _, run in itertools.groupby(words) for word in itertools.islice(run, 2)
    )


def _find_phrase_spans(phrase: str, text: str) -> Iterator[tuple[int, int]]:
    start = text.find(phrase)
    while start >= 0:
        end = start + len(phrase)
        if not any(
            char.isalnum() or char == "_" for char in text[:start][-1:] + text[end:][:1]
        ):
            yield start, end
        start = text.find(phrase, start + 1)


def _matches_term(term: Mapping[str, Any], text: str) -> bool:
    end_offsets = [end for _, end in _find_phrase_spans(term["phrase"], text)]
    if not end_offsets or term["later_phrase"] is None:
        return bool(end_offsets)
    return any(
        start >= end
        for end in end_offsets
        for start, _ in _find_phrase_spans(term["later_phrase"], text)
    )


def find_matching_buckets(
    text: str,
    title: str,
    buckets: Sequence[Mapping[str, Any]],
    terms: Sequence[Mapping[str, Any]],
) -> list[str]:
    text_matches, title_matches = (
        {
            (term["bucket_name"], term["term_role"])
            for term in terms
            if _matches_term(term, content)
        }
        for content in (text, title)
    )
    matched_buckets = []
    for bucket in sorted(
        buckets, key=lambda row: (row["bucket_order"], row["bucket_name"])
    ):
        name = bucket["bucket_name"]
        is_relevant = (name, "title") in title_matches or (
            not bucket["title_only"] and (name, "review") in text_matches
        )
        if (
            (name, "failure") in text_matches
            and (name, "exclude") not in text_matches | title_matches
            and is_relevant
        ):
            matched_buckets.append(name)
    return matched_buckets


def parse_json_object(line: str) -> dict[str, Any] | None:
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _to_text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _cast_or_none(value: Any, *allowed_types: type) -> Any:
    if isinstance(value, str):
        value = (parse_json_object(f'{{"value":{value}}}') or {}).get("value")
    return allowed_types[0](value) if type(value) in allowed_types else None


def parse_raw_rows(
    lines: Sequence[Mapping[str, Any]], entity_type: str
) -> list[dict[str, Any]]:
    """Parse the JSON lines of one entity type into raw rows.

    Assumes the lines were written by ``json.dumps``, so re-serialising a value reproduces its source text.
    """
    rows = []
    for line in lines:
        record = parse_json_object(line["line"])
        if line["entity_type"] != entity_type or record is None:
            continue
        get, row = record.get, {"category_name": line["category_name"]}
        if entity_type == "review":
            row |= {
                key: _to_text(get(key)) for key in ("asin", "parent_asin", "user_id")
            }
            row |= {
                "rating": _cast_or_none(get("rating"), float, int),
                "title": _to_text(get("title")),
            }
            row |= {
                "text": _to_text(get("text")),
                "timestamp_ms": _cast_or_none(get("timestamp"), int),
            }
            row |= {"helpful_vote": _cast_or_none(get("helpful_vote"), int)}
            row |= {"verified_purchase": _cast_or_none(get("verified_purchase"), bool)}
        else:
            row |= {
                key: _to_text(get(key))
                for key in ("parent_asin", "title", "main_category", "store")
            }
            row |= {"average_rating": _cast_or_none(get("average_rating"), float, int)}
            row |= {
                "rating_number": _cast_or_none(get("rating_number"), int),
                "price": _to_text(get("price")),
            }
            for key in ("categories", "features", "description", "details"):
                row[key] = (
                    None
                    if get(key) is None
                    else json.dumps(get(key), ensure_ascii=line["line"].isascii())
                )
        rows.append(row)
    return rows

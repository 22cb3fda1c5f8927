"""The issue rules as column expressions.

A bucket applies to a review that reports one of its failures, on the kind of object that it covers, with
nothing that rules it out. The review and the product title are examined separately: a title is then read
once for all reviews of its product, and reviews can be counted before they meet their product.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_union,
    arrays_overlap,
    arrow_udf,
    get,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType

from starsift.functions.columns import nested_literal, bind_once
from starsift.functions.text import is_in_list
from starsift.functions.word_batch import WordBatch
from starsift.sources.inputs import collect_rules

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_NEVER_MATCH_PATTERN = r"\A(?!)"

_FIELDS_BY_ROLE = {
    "title": ["title"],
    "review": ["text"],
    "failure": ["text"],
    "exclude": ["text", "title"],
}


def _ascii_words(phrase: str) -> list[str]:
    return re.findall(r"\w+", phrase, re.ASCII)


def _whole_phrase_pattern(
    phrases: Sequence[str], word_character: str = _WORD_CHARACTER
) -> str:
    return f"(?<!{word_character})(?:{'|'.join(map(re.escape, phrases))})(?!{word_character})"


@dataclass(frozen=True)
class Term:
    """A literal phrase, and optionally another that has to follow it somewhere."""

    phrase: str
    later_phrase: str | None = None

    @property
    def cue(self) -> str | None:
        """An ASCII word that every text hit by this term holds."""
        return max(
            _ascii_words(f"{self.phrase} {self.later_phrase or ''}"),
            key=len,
            default=None,
        )

    def pattern(self, word_character: str = _WORD_CHARACTER) -> str:
        """Finds the term with no letter, digit or underscore adjoining its phrases; Java's class of them by default."""
        first = _whole_phrase_pattern([self.phrase], word_character)
        if self.later_phrase is None:
            return first
        # If the later phrase does not follow the first occurrence, it follows none; so only that is tried.
        return rf"\A(?s:(?>.*?{first}).*?){_whole_phrase_pattern([self.later_phrase], word_character)}"


def _match_terms_batch(texts: pa.Array, terms: Mapping[int, Term]) -> pa.ListArray:
    """For each text, the numbers of the terms that stand in it. A pattern is only tried where its words are."""
    encoded = texts.fill_null("").dictionary_encode()
    distinct = encoded.dictionary
    words = WordBatch(encoded.dictionary)
    ends = words.ends()
    is_ascii = pc.string_is_ascii(distinct).to_numpy(zero_copy_only=False)
    holders = [np.empty(0, np.intp)]
    for term in terms.values():
        runs = filter(None, map(_ascii_words, [term.phrase, term.later_phrase or ""]))
        found = [np.unique(ends.searchsorted(words.find(run))) for run in runs]
        rows = (
            functools.reduce(np.intersect1d, found) if found else np.arange(words.count)
        )
        # In ASCII text, finding the word of a one-word term is all that it takes.
        is_hit = is_ascii[rows] & (term == Term(term.cue))
        unsure = distinct.take(rows[~is_hit]).to_numpy(zero_copy_only=False)
        is_hit[~is_hit] = list(
            map(bool, map(re.compile(term.pattern(r"\w")).search, unsure))
        )
        holders.append(rows[is_hit])
    rows = np.concatenate(holders)
    numbers = np.repeat([0, *terms], list(map(len, holders)))
    offsets = np.append(0, np.bincount(rows, minlength=words.count).cumsum())
    hits = pa.ListArray.from_arrays(
        offsets, pa.array(numbers[rows.argsort()], pa.int32())
    )
    return hits.take(encoded.indices)


def extract_trigger_words(text: Column, terms: Iterable[Term]) -> Column:
    """The words of ``text`` that are the cue of one of the terms."""
    cues = {term.cue for term in terms} - {None}
    return F.filter(split(text, r"\W+"), lambda word: is_in_list(word, cues))


@dataclass(frozen=True)
class Bucket:
    """An issue theme with its terms by role: title, review, failure or exclude."""

    name: str
    order: int
    primary_rank: int
    title_only: bool
    terms: Mapping[str, Sequence[Term]]

    def hit(self, role: str, text: Column) -> Column:
        """Whether a term of ``role`` stands in ``text`` with no letter, digit or underscore adjoining."""
        terms = self.terms.get(role, ())
        simple = [term.phrase for term in terms if term.later_phrase is None]
        patterns = [_whole_phrase_pattern(simple)] if simple else []
        patterns += [term.pattern() for term in terms if term.later_phrase is not None]
        return text.rlike("|".join(patterns) or _NEVER_MATCH_PATTERN)

    def may_fail(self, cues: Column) -> Column:
        """A cheap test that is false only where no failure term can hit a text holding ``cues``."""
        own = [term.cue for term in self.terms.get("failure", ())]
        return (
            lit(True)
            if None in own
            else arrays_overlap(cues, nested_literal(own, "array<string>"))
        )


class BucketTerm(NamedTuple):
    """A term in one of its bucket's roles."""

    bucket: Bucket
    role: str
    term: Term

    @property
    def names_object(self) -> bool:
        """Whether a hit shows that a review is about the bucket's kind of object."""
        return self.role == "title" or (
            self.role == "review" and not self.bucket.title_only
        )


@dataclass(frozen=True)
class IssueRules:
    """All buckets, in display order."""

    buckets: Sequence[Bucket]

    @classmethod
    def read(cls, issue_buckets: DataFrame, issue_terms: DataFrame) -> IssueRules:
        """The rules in the two rule tables. Terms of a bucket that is not listed are ignored."""
        terms: dict[str, dict[str, list[Term]]] = defaultdict(lambda: defaultdict(list))
        for row in collect_rules(issue_terms):
            terms[row.bucket_name][row.term_role].append(
                Term(row.phrase, row.later_phrase)
            )
        buckets = [
            Bucket(
                row.bucket_name,
                row.bucket_order,
                row.primary_rank,
                row.title_only,
                terms[row.bucket_name],
            )
            for row in collect_rules(issue_buckets)
        ]
        return cls(sorted(buckets, key=lambda bucket: (bucket.order, bucket.name)))

    @property
    def names(self) -> list[str]:
        """The bucket names in display order."""
        return [bucket.name for bucket in self.buckets]

    @property
    def terms(self) -> list[BucketTerm]:
        """The distinct terms of all buckets that have a known role."""
        return [
            BucketTerm(bucket, role, term)
            for bucket in self.buckets
            for role in _FIELDS_BY_ROLE
            for term in dict.fromkeys(bucket.terms.get(role, ()))
        ]

    def term_hits(self, text: Column, title: Column) -> Column:
        """The positions among ``terms``, ascending, of those that hit a review or its product's lower-case title.

        Texts are split into words once per Arrow batch, and a title that recurs in it is read only once.
        """

        def hits(side: str, read: Column) -> Column:
            terms = {
                number: each.term
                for number, each in enumerate(self.terms)
                if side in _FIELDS_BY_ROLE[each.role]
            }

            def find_terms(texts: pa.Array) -> pa.Array:
                return _match_terms_batch(texts, terms)

            return arrow_udf(find_terms, ArrayType(IntegerType()))(
                make_valid_utf8(read)
            )

        return sort_array(array_union(hits("text", text), hits("title", title)))

    def _where(self, test: Callable[[Bucket], Column]) -> Column:
        """The names of the buckets that pass ``test``, in display order."""
        names = array(*[when(test(bucket), bucket.name) for bucket in self.buckets])
        return array_compact(names.cast("array<string>"))

    def hits(self, role: str, text: Column) -> Column:
        """The buckets that have a term of ``role`` in ``text``."""
        return self._where(lambda bucket: bucket.hit(role, text))

    def title_evidence(self, title: Column) -> Column:
        """The buckets whose object a lower-case product title ``names``, and those that it ``excludes``."""
        return struct(
            self.hits("title", title).alias("names"),
            self.hits("exclude", title).alias("excludes"),
        )

    def complaints(self, text: Column) -> Column:
        """For each bucket whose failure a review reports without ruling it out: whether it ``names_object``.

        Most reviews report no failure, which a look at their words shows before any pattern runs.
        """

        def complaint(bucket: Bucket, cues: Column) -> Column:
            is_reported = (
                bucket.may_fail(cues)
                & bucket.hit("failure", text)
                & ~bucket.hit("exclude", text)
            )
            names_object = (
                lit(False) if bucket.title_only else bucket.hit("review", text)
            )
            return when(is_reported, struct(lit(bucket.name), names_object))

        found = extract_trigger_words(
            text,
            [
                term
                for bucket in self.buckets
                for term in bucket.terms.get("failure", ())
            ],
        )
        reported = bind_once(
            found,
            lambda cues: array(*[complaint(bucket, cues) for bucket in self.buckets]),
        )
        return array_compact(reported).cast(
            "array<struct<bucket_name: string, names_object: boolean>>"
        )

    @staticmethod
    def applies(complaint: Column, title_evidence: Column) -> Column:
        """Whether one of a review's ``complaints`` holds, given the evidence of its product's title."""
        bucket = complaint["bucket_name"]
        is_about_object = complaint["names_object"] | array_contains(
            title_evidence["names"], bucket
        )
        return is_about_object & ~array_contains(title_evidence["excludes"], bucket)

    def matches(self, text: Column, title_evidence: Column) -> Column:
        """The names of the buckets that apply to a review, in display order."""
        held = F.filter(
            self.complaints(text),
            lambda complaint: self.applies(complaint, title_evidence),
        )
        return held["bucket_name"]

    def matches_by_hits(self, hits: Column) -> Column:
        """``matches`` for a review whose ``term_hits`` are at hand."""

        def is_matched(bucket: Bucket) -> Column:
            def has(test: Callable[[BucketTerm], bool]) -> Column:
                numbers = [
                    number
                    for number, each in enumerate(self.terms)
                    if each.bucket is bucket and test(each)
                ]
                return arrays_overlap(hits, nested_literal(numbers, "array<int>"))

            is_reported = has(lambda each: each.role == "failure") & has(
                lambda each: each.names_object
            )
            return is_reported & ~has(lambda each: each.role == "exclude")

        return self._where(is_matched)

    def in_display_order(self, names: Column | str) -> Column:
        """The distinct bucket ``names`` in display order."""
        return array_intersect(nested_literal(self.names, "array<string>"), names)

    def primary(self, names: Column | str) -> Column:
        """Of the bucket ``names``, the one with the lowest primary rank; null if there are none."""
        ranked = sorted(
            self.buckets, key=lambda bucket: (bucket.primary_rank, bucket.name)
        )
        return get(
            array_intersect(
                nested_literal([bucket.name for bucket in ranked], "array<string>"),
                names,
            ),
            0,
        )

    def flattened(self, names: str) -> list[Column]:
        """A review's bucket ``names`` as a text, their number, and the one that takes precedence."""
        return [
            array_join(names, ",").alias("matched_buckets"),
            size(names).alias("matched_bucket_count"),
            self.primary(names).alias("review_primary_bucket"),
        ]

"""Column expressions for text: whitespace handling, character checks, tokenisation and n-grams."""

from __future__ import annotations

import functools
import operator
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    split,
    trim,
    when,
    zip_with,
)

from starsift.functions.columns import to_column, bind_once

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

URL_SCHEMES = ("http://", "https://")
URL_PREFIXES = (*URL_SCHEMES, "www.")
URL_PREFIX_PATTERN = r"(?:https?://|www\.)"


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the literal ``substrings``. Several times faster than a regex."""
    text = to_column(text)
    return functools.reduce(
        operator.or_, [text.contains(substring) for substring in substrings]
    )


def replace_with_space(
    text: Column, pattern: str, prefilter_substrings: Iterable[str]
) -> Column:
    """Replace matches of ``pattern`` with a space.

    Every match must contain one of ``prefilter_substrings``, because texts without any skip the regex.
    """
    return when(
        contains_any(text, prefilter_substrings), regexp_replace(text, pattern, " ")
    ).otherwise(text)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def stripped_length(text: Column | str) -> Column:
    """Return the length in code points after ``strip``, or 0 for null."""
    return coalesce(F.length(strip(text)), lit(0))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return coalesce(strip(text) == "", lit(True))


def tidy(text: Column | str) -> Column:
    """Strip ``text`` and collapse internal ASCII whitespace to single spaces. Return null if the result is empty."""
    single_spaced = replace_with_space(
        to_column(text),
        _separator_pattern(r"[ \t\r\n\f]"),
        ["  ", "\n", "\t", "\r", "\f"],
    )
    return nullif(strip(single_spaced), lit(""))


def _separator_pattern(char_class: str) -> str:
    """Build a regex for runs of ``char_class``, excluding a lone space because replacing it would be a no-op."""
    return f"{char_class}(?:{char_class}+|(?<! ))"


def has_letter(text: Column | str) -> Column:
    """Check whether ``text`` contains an ASCII letter; false for null."""
    return _matches_pattern(text, "[A-Za-z]")


def has_word(text: Column | str) -> Column:
    """Check whether ``text`` contains three consecutive ASCII letters; false for null."""
    return _matches_pattern(text, "[A-Za-z]{3}")


def is_symbols_only(text: Column | str) -> Column:
    """Check whether ``text`` contains no ASCII letters or digits; true for null."""
    return ~_matches_pattern(text, "[A-Za-z0-9]")


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return coalesce(to_column(text).rlike(pattern), lit(False))


def plain_tokens(text: Column | str) -> Column:
    """Remove URLs and return the lower-case alphanumeric tokens joined by spaces, or '' if there are none."""
    without_urls = replace_with_space(
        to_column(text), URL_PREFIX_PATTERN + "[^ ]+", URL_PREFIXES
    )
    single_spaced = regexp_replace(
        lower(without_urls), _separator_pattern(r"\P{Alnum}"), " "
    )
    return coalesce(trim(single_spaced), lit(""))


def split_words(text: Column | str) -> Column:
    """Split single-spaced text into words, returning an empty array for ''."""
    return array_remove(split(text, " "), "")


def word_count(text: Column | str) -> Column:
    """Count the words in single-spaced text."""
    return size(split_words(text))


def starts_with_digit(word: Column) -> Column:
    """Check whether ``word`` starts with 0-9 using a range comparison (':' follows '9' in ASCII)."""
    return (word < ":") & (word >= "0")


def is_in_list(word: Column, values: Collection[str]) -> Column:
    """Check whether ``word`` is in ``values``."""
    return word.isin(sorted(values)) if values else lit(False)


def remove_tokens(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove ``stop_words`` from a token array, preserving order."""
    return (
        F.filter(tokens, lambda token: ~is_in_list(token, stop_words))
        if stop_words
        else to_column(tokens)
    )


def word_ngrams(tokens: Column, min_n: int, max_n: int) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` tokens as space-separated strings."""

    def build_ngrams(words: Column, length: int) -> Column:
        count = greatest(size(words) - (length - 1), lit(0))
        shifted = [F.slice(words, start + 1, count) for start in range(length)]
        return functools.reduce(
            lambda acc, next_words: zip_with(acc, next_words, _concat_with_space),
            shifted,
        )

    return bind_once(
        tokens,
        lambda words: concat(
            *[build_ngrams(words, n) for n in range(min_n, max_n + 1)]
        ),
    )


def _concat_with_space(first: Column, second: Column) -> Column:
    return concat(first, lit(" "), second)

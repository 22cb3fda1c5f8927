"""Preprocess documents for modelling: clean reviews, clip long documents and tokenise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    exists,
    length,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from starsift.domain import REVIEW_SEPARATOR, SEGMENT_KEY
from starsift.functions.cleaning import RewriteRule, clean_text_array, clean_words
from starsift.functions.columns import prevent_filter_pushdown, nested_literal
from starsift.functions.text import (
    is_in_list,
    starts_with_digit,
    remove_tokens,
    split_words,
)
from starsift.operators.text.documents import is_usable
from starsift.settings import CorpusSettings
from starsift.sources.inputs import collect_rules

BROAD = "broad"
ROOT_CAUSE = "root_cause"
PRODUCT_CAUSE = "product_cause"

# Word lists excluded from each text view, to separate the causes of a problem from buyers' reactions to it.
_EXCLUDED_LISTS_BY_VIEW = {
    BROAD: (),
    ROOT_CAUSE: ("remedy", "evaluative"),
    PRODUCT_CAUSE: ("remedy", "evaluative", "delivery"),
}
VIEWS = tuple(_EXCLUDED_LISTS_BY_VIEW)
CAUSE_VIEWS = (ROOT_CAUSE, PRODUCT_CAUSE)

_MIN_TOKEN_LENGTH = 3
_DOCUMENT_BATCH_SIZE = 1024


def read_rewrites(text_rewrites: DataFrame) -> list[RewriteRule]:
    """Collect the rewrite rules in the order they are applied."""
    rows = sorted(collect_rules(text_rewrites), key=lambda row: row.rule_order)
    return [RewriteRule(row.phrase, row.replacement) for row in rows]


@dataclass(frozen=True)
class WordLists:
    """Named sets of words. Unknown names are treated as empty sets."""

    by_name: Mapping[str, set[str]]

    @classmethod
    def read(cls, token_lists: DataFrame) -> WordLists:
        """Load the word lists from a table with one row per list and word."""
        by_name: dict[str, set[str]] = {}
        for row in collect_rules(token_lists):
            by_name.setdefault(row.list_name, set()).add(row.token)
        return cls(by_name)

    def union(self, *names: str) -> set[str]:
        """Return the union of the named lists."""
        return set().union(*[self.by_name.get(name, ()) for name in names])

    def left_out_of(self, view: str) -> set[str]:
        """Return the words that ``view`` excludes from the broad text."""
        return self.union(*_EXCLUDED_LISTS_BY_VIEW[view])


@dataclass(frozen=True)
class TokenPolicy:
    """Rules for normalising and filtering modelling tokens."""

    base_forms: Mapping[str, str]
    lists: WordLists

    @classmethod
    def read(cls, token_forms: DataFrame, token_lists: DataFrame) -> TokenPolicy:
        """Load the policy from the base form and word list tables."""
        return cls(
            {row.token: row.base_form for row in collect_rules(token_forms)},
            WordLists.read(token_lists),
        )

    def _exceptions(self, view: str) -> tuple[set[str], set[str]]:
        """Return the words excluded from ``view`` and the words exempt from the minimum token length."""
        excluded = self.lists.union("stopword") | self.lists.left_out_of(view)
        return excluded, {
            word
            for word in self.lists.union("protected", "technical")
            if len(word) < _MIN_TOKEN_LENGTH
        }

    def tokens(self, text: Column, view: str) -> Column:
        """Tokenise cleaned text for one of ``VIEWS``."""
        base_forms = nested_literal(self.base_forms, "map<string, string>")
        excluded, short_allowlist = self._exceptions(view)

        def to_base_form(word: Column) -> Column:
            # Spark map lookups are linear scans, so check set membership first to skip the scan for most words.
            return when(is_in_list(word, self.base_forms), base_forms[word]).otherwise(
                word
            )

        def is_valid_token(word: Column) -> Column:
            is_long_enough = (length(word) >= _MIN_TOKEN_LENGTH) | is_in_list(
                word, short_allowlist
            )
            is_number = starts_with_digit(word) & word.rlike(r"\A[0-9]+\z")
            return is_long_enough & ~is_in_list(word, excluded) & ~is_number

        return F.filter(transform(split(text, " "), to_base_form), is_valid_token)

    def tokens_in_batches(self, text: Column, view: str) -> Column:
        """Return the same result as ``tokens``, using an Arrow UDF that evaluates each distinct word once per batch."""
        base_forms, (excluded, short_allowlist) = dict(
            self.base_forms
        ), self._exceptions(view)

        def to_token(word: str) -> str | None:
            word = base_forms.get(word, word)
            is_long_enough = len(word) >= _MIN_TOKEN_LENGTH or word in short_allowlist
            is_number = word.isascii() and word.isdigit()
            return (
                word
                if is_long_enough and word not in excluded and not is_number
                else None
            )

        def tokenise(texts: pa.Array) -> pa.Array:
            words = pc.split_pattern(texts, " ")
            encoded = words.flatten().dictionary_encode()
            tokens = pa.array(
                map(to_token, encoded.dictionary.to_pylist()), pa.string()
            ).take(encoded.indices)
            valid_indices = np.flatnonzero(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            offsets = valid_indices.searchsorted(words.offsets.to_numpy())
            return pa.ListArray.from_arrays(
                offsets, tokens.drop_null(), mask=texts.is_null()
            )

        def tokenise_batch(texts: pa.Array) -> pa.Array:
            chunks = [
                tokenise(texts.slice(start, _DOCUMENT_BATCH_SIZE))
                for start in range(0, len(texts), _DOCUMENT_BATCH_SIZE)
            ]
            return pa.chunked_array(chunks, pa.list_(pa.string())).combine_chunks()

        return arrow_udf(tokenise_batch, ArrayType(StringType()))(text)


def clean_documents(
    documents: DataFrame,
    rewrites: Sequence[RewriteRule],
    settings: CorpusSettings,
    in_batches: bool = False,
) -> DataFrame:
    """Clean the usable documents, adding ``clean_reviews`` and its clipped subset, ``reviews``.

    Long documents are clipped to blocks from the start, middle and end so they do not dominate the corpus.
    """
    raw_reviews = split("aggregated_text", REVIEW_SEPARATOR)
    if in_batches:
        cleaned = prevent_filter_pushdown(
            array_remove(clean_text_array(raw_reviews, rewrites), "")
        )
    else:
        cleaned = array_remove(
            transform(
                raw_reviews, lambda review: clean_words(split(review, " "), rewrites)
            ),
            "",
        )
    block_size = settings.clip_block_reviews
    review_count = "size(clean_reviews)"
    block_starts = [
        "1",
        f"int({review_count} div 2) - {block_size // 2} + 1",
        f"-{block_size}",
    ]
    blocks = ", ".join(
        f"slice(clean_reviews, {start}, {block_size})" for start in block_starts
    )
    is_long = (
        f"{review_count} > {settings.clip_above_reviews}"
        if settings.clip_above_reviews
        else "false"
    )
    return (
        documents.filter(is_usable(settings))
        .withColumn("clean_reviews", cleaned)
        .selectExpr(
            "*",
            f"{review_count} AS clean_review_count",
            f"{is_long} AS clipping_applied",
            f"if({is_long}, concat({blocks}), clean_reviews) AS reviews",
        )
    )


def drop_source_text(cleaned: DataFrame) -> DataFrame:
    """Drop the two large text columns that only the preparation audit needs."""
    return cleaned.drop("aggregated_text", "clean_reviews")


def clipped_documents(cleaned: DataFrame) -> DataFrame:
    """Return each cleaned document as a single string, with its clipping statistics."""
    return cleaned.selectExpr(
        "document_id",
        *SEGMENT_KEY,
        "sampled_review_count",
        "clean_review_count",
        "size(reviews) AS kept_review_count",
        "clipping_applied",
        f"array_join(reviews, '{REVIEW_SEPARATOR}') AS clipped_text",
    )


def document_tokens(policy: TokenPolicy, view: str, in_batches: bool = False) -> Column:
    """Return the tokens of all reviews retained in a cleaned document."""
    tokenise = policy.tokens_in_batches if in_batches else policy.tokens
    return tokenise(array_join("reviews", " "), view)


def tokenise_documents(
    cleaned: DataFrame, policy: TokenPolicy, view: str, in_batches: bool = False
) -> DataFrame:
    """Replace each cleaned document's reviews with its ``tokens`` for ``view``."""
    return (
        drop_source_text(cleaned)
        .withColumn("tokens", document_tokens(policy, view, in_batches))
        .drop("reviews")
    )


def filter_documents_with_tokens(
    cleaned: DataFrame, policy: TokenPolicy, view: str
) -> DataFrame:
    """Keep documents with at least one token in ``view``. The check usually short-circuits on the first review."""
    has_token = exists("reviews", lambda review: size(policy.tokens(review, view)) > 0)
    return cleaned.withColumn(
        "reviews", prevent_filter_pushdown(col("reviews"))
    ).filter(has_token)


def modeling_texts(cleaned: DataFrame, policy: TokenPolicy) -> DataFrame:
    """Return each document's text and token count for all three views."""
    tokens_by_view = {
        view: remove_tokens("tokens", policy.lists.left_out_of(view)) for view in VIEWS
    }
    return (
        tokenise_documents(cleaned, policy, BROAD)
        .withColumns(tokens_by_view)
        .selectExpr(
            "document_id",
            "sentiment_cohort",
            *[f"array_join({view}, ' ') AS {view}_text" for view in VIEWS],
            *[f"size({view}) AS {view}_token_count" for view in VIEWS],
        )
    )


def rule_text(review: Column, word_lists: WordLists) -> Column:
    """Remove remedy, delivery and evaluative words from a cleaned review for issue rule matching."""
    return array_join(
        remove_tokens(split_words(review), word_lists.left_out_of(PRODUCT_CAUSE)), " "
    )

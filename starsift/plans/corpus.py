"""The text corpus of one category: base review table, documents, samples and cleaned text."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starsift.domain import PRODUCT_GROUP_KEY
from starsift.functions.cleaning import RewriteRule
from starsift.operators.ordering import detect_skewed_keys
from starsift.operators.text import (
    audits,
    documents,
    foundation,
    preparation,
    sampling,
    terms,
)
from starsift.operators.text.preparation import BROAD, TokenPolicy
from starsift.plans.tables import Tables, fingerprint_sources, table
from starsift.plans.warehouse import WarehousePlan
from starsift.sources.scratch import materialize
from starsift.sources.store import TableStore


class CorpusPlan(Tables):
    """Corpus tables derived from a warehouse plan. Reads ``text_rewrites``, ``token_forms`` and ``token_lists``."""

    def __init__(self, warehouse: WarehousePlan) -> None:
        super().__init__(warehouse.inputs, warehouse.settings)
        self.limits = self.settings.corpus
        self.warehouse = warehouse.restricted_to(self.limits.category)
        self._tokenised: dict[str, DataFrame] = {}
        self._selection = "all documents"
        self._cohort: str | None = None
        self._in_batches = False

    @property
    def basis(self) -> str:
        """Fingerprint of all upstream dependencies of the cleaned documents."""
        if "cleaned_documents" in self.stored:
            return fingerprint_sources(self.stored_versions())
        rewrites = self.inputs.rule_content("text_rewrites")
        return fingerprint_sources(
            self.warehouse.basis,
            self.stored_versions(),
            self._selection,
            rewrites,
            self.limits,
        )

    # Reviews

    @table
    def product_segments(self) -> DataFrame:
        return foundation.product_segments(self.warehouse.bands_and_priorities)

    @cached_property
    def crowded_products(self) -> Column | None:
        """Predicate for skewed product keys (too many reviews for one task), or ``None`` if there are none."""
        return detect_skewed_keys(
            self.warehouse.standing_tallies, ["parent_asin"], "review_count"
        )

    @table
    def text_foundation(self) -> DataFrame:
        return foundation.text_foundation(
            self.warehouse.distinct_reviews_of(self.product_segments), self.limits
        )

    @table
    def modeling_scope(self) -> DataFrame:
        if "text_foundation" in self.stored:
            return foundation.filter_comparison_scope(self.text_foundation)
        reviews = self.warehouse.distinct_reviews_of(
            foundation.get_comparable_products(self.product_segments)
        )
        return foundation.modeling_scope(reviews, self.limits)

    def share_reviews(self) -> None:
        """Materialize reviews and segments if neither ``text_foundation`` nor ``cleaned_documents`` exists yet."""
        if not any(
            name in self.stored or name in vars(self)
            for name in ("text_foundation", "cleaned_documents")
        ):
            self.warehouse.keep_distinct_reviews()
            self.reused("product_segments")

    # Documents

    @table
    def product_groups(self) -> DataFrame:
        return documents.product_groups(self.modeling_scope, self.limits)

    @table
    def review_documents(self) -> DataFrame:
        return documents.review_documents(
            self.modeling_scope, self.crowded_products, self.limits
        )

    @table
    def document_profile(self) -> DataFrame:
        return audits.document_profile(self.review_documents, self.limits)

    @table
    def document_quality(self) -> DataFrame:
        return audits.document_quality(self.review_documents)

    @table
    def document_length_distribution(self) -> DataFrame:
        return audits.compute_length_distribution(self.review_documents)

    # Samples

    @table
    def text_strata(self) -> DataFrame:
        return materialize(
            sampling.plan_strata(self.reused("product_groups"), self.limits)
        )

    @table
    def balanced_documents(self) -> DataFrame:
        reviews = self.reused("modeling_scope")
        strata = self.text_strata
        allocation = sampling.allocate_sample_sizes(self.product_groups, strata)
        return sampling.balanced_documents(reviews, allocation, self.limits)

    @table
    def modeling_corpus(self) -> DataFrame:
        return sampling.trim_to_budget(
            self.reused("balanced_documents"), self.text_strata
        )

    @table
    def stratified_document_sample(self) -> DataFrame:
        return sampling.stratified_sample(self.review_documents, self.limits)

    @table
    def document_sample_summary(self) -> DataFrame:
        return sampling.summarise_sample(self.stratified_document_sample)

    # Cleaned text

    @table
    def source_documents(self) -> DataFrame:
        """Documents to clean and analyse. Includes all documents unless a ``narrow_to_*`` method was called first."""
        if self._cohort is None:
            return self.review_documents
        cohort_reviews = self.modeling_scope.filter(
            col("sentiment_cohort") == self._cohort
        )
        return documents.review_documents(
            cohort_reviews, self.crowded_products, self.limits
        )

    def narrow_to_cohort(self, cohort: str) -> None:
        """Restrict analysis to one cohort. Documents never span cohorts, so the others can be filtered out early."""
        self._cohort = self._selection = cohort

    def narrow_to_stored_corpus(self, store: TableStore) -> None:
        """Restrict analysis to the balanced corpus that the corpus job wrote to ``store``."""
        averages = store.read("product_groups").select(
            *PRODUCT_GROUP_KEY, *documents.GROUP_AVERAGES
        )
        self.source_documents = store.read("modeling_corpus").join(
            averages, PRODUCT_GROUP_KEY
        )
        self._selection = fingerprint_sources(
            [store.version(name).id for name in ("modeling_corpus", "product_groups")]
        )

    def narrow_to_sample(self) -> None:
        """Restrict analysis to the stratified sample, as a pilot run before processing the full corpus."""
        all_documents = self.reused("review_documents")
        self.source_documents = all_documents.join(
            self.stratified_document_sample, "document_id", "left_semi"
        )
        self._selection = "stratified sample"

    def clean_in_batches(self) -> None:
        """Enable cleaning in Arrow batches. This is faster and gives the same rows, but requires Python workers."""
        self._in_batches = True

    @cached_property
    def rewrites(self) -> list[RewriteRule]:
        return preparation.read_rewrites(self.inputs["text_rewrites"])

    @cached_property
    def token_policy(self) -> TokenPolicy:
        return TokenPolicy.read(self.inputs["token_forms"], self.inputs["token_lists"])

    @table
    def cleaning_steps(self) -> DataFrame:
        """Documents with their original, cleaned and truncated text."""
        self.prepare("source_documents", "rewrites")
        return preparation.clean_documents(
            self.source_documents, self.rewrites, self.limits, self._in_batches
        )

    @table
    def cleaned_documents(self) -> DataFrame:
        return preparation.drop_source_text(self.cleaning_steps)

    @table
    def clipped_documents(self) -> DataFrame:
        return preparation.clipped_documents(self.cleaned_documents)

    @table
    def modeling_texts(self) -> DataFrame:
        return preparation.modeling_texts(self.cleaned_documents, self.token_policy)

    @table
    def cause_text_quality(self) -> DataFrame:
        return audits.cause_text_quality(self.modeling_texts)

    @table
    def text_preparation_audit(self) -> DataFrame:
        self.clean_in_batches()
        return audits.audit_preparation(self.cleaning_steps, self.token_policy)

    @table
    def cleaned_text_checks(self) -> DataFrame:
        return audits.audit_token_retention(
            self.cleaning_steps, self.rewrites, self.token_policy
        )

    # Tokens and terms

    def tokenised(self, view: str) -> DataFrame:
        """Tokenise the cleaned documents for a text view, materializing the result once per view."""
        if view not in self._tokenised:
            self.clean_in_batches()
            self.prepare("cleaned_documents", "token_policy")
            tokens = preparation.tokenise_documents(
                self.cleaned_documents, self.token_policy, view, in_batches=True
            )
            self._tokenised[view] = materialize(tokens)
        return self._tokenised[view]

    @table
    def token_policy_audit(self) -> DataFrame:
        return audits.token_policy_audit(self.tokenised(BROAD), self.token_policy.lists)

    @table
    def top_tokens(self) -> DataFrame:
        return terms.top_tokens(self.tokenised(BROAD), self.limits)

    @table
    def phrase_vocabulary(self) -> DataFrame:
        return terms.phrase_vocabulary(self.tokenised(BROAD), self.limits.phrases)

    @table
    def term_lift(self) -> DataFrame:
        return terms.term_lift(
            self.reused("cleaned_documents"), self.token_policy, self.limits
        )

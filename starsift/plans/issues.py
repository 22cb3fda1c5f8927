"""Rule-based issue classification of a corpus, and evaluation of the rules against manual labels."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame

from starsift.operators.issues import all_reviews, matching, reports, validation
from starsift.operators.issues.rules import IssueRules
from starsift.operators.issues.term_impact import term_impact
from starsift.operators.text.preparation import (
    PRODUCT_CAUSE,
    WordLists,
    filter_documents_with_tokens,
)
from starsift.plans.corpus import CorpusPlan
from starsift.plans.tables import Tables, fingerprint_sources, table
from starsift.sources.inputs import INPUT_SCHEMAS
from starsift.sources.sheets import read_sheet


class IssuePlan(Tables):
    """Issue classification tables derived from a corpus plan. Reads ``issue_buckets`` and ``issue_terms``.

    Each report cleans, matches and aggregates in one pass without persisting intermediate text. Before building
    several reports, call ``reused`` on ``document_matches``, or on ``matched_documents`` if any report includes
    individual reviews.
    """

    def __init__(self, corpus: CorpusPlan) -> None:
        super().__init__(corpus.inputs, corpus.settings)
        self.corpus = corpus
        self.limits = self.settings.issues

    @cached_property
    def rules(self) -> IssueRules:
        return IssueRules.read(self.inputs["issue_buckets"], self.inputs["issue_terms"])

    @cached_property
    def rules_version(self) -> str:
        """Fingerprint of the issue buckets and their terms."""
        return fingerprint_sources(
            self.inputs.rule_content("issue_buckets", "issue_terms")
        )

    @property
    def basis(self) -> str:
        """Fingerprint of all upstream dependencies of the document classification."""
        token_rules = self.inputs.rule_content("token_forms", "token_lists")
        return fingerprint_sources(
            self.corpus.basis, token_rules, self.rules_version, self.limits
        )

    @table
    def bucket_dictionary(self) -> DataFrame:
        return reports.bucket_dictionary(self.inputs["issue_buckets"])

    # Matches

    @table
    def documents(self) -> DataFrame:
        """Cleaned documents with at least one token in the ``PRODUCT_CAUSE`` view."""
        return filter_documents_with_tokens(
            self.corpus.cleaned_documents, self.corpus.token_policy, PRODUCT_CAUSE
        )

    @cached_property
    def matched_reviews(self) -> Column:
        return matching.matched_reviews(self.rules, self.corpus.token_policy.lists)

    @table
    def matched_documents(self) -> DataFrame:
        self.prepare("documents", "matched_reviews")
        return matching.match_documents(
            self.documents, self.matched_reviews, self.rules, self.limits
        )

    @table
    def review_matches(self) -> DataFrame:
        return matching.review_matches(self.matched_documents)

    @table
    def document_bucket_counts(self) -> DataFrame:
        return matching.bucket_counts(self.matched_documents)

    @table
    def document_matches(self) -> DataFrame:
        return matching.document_matches(self.matched_documents)

    @table
    def review_issue_matches(self) -> DataFrame:
        return matching.review_match_report(self.review_matches, self.rules)

    @table
    def document_issues(self) -> DataFrame:
        return self.document_matches.drop("bucket_names")

    # Reports

    @table
    def issue_coverage(self) -> DataFrame:
        return reports.issue_coverage(self.document_matches, self.limits)

    @table
    def threshold_sensitivity(self) -> DataFrame:
        return reports.threshold_sensitivity(self.document_bucket_counts)

    @table
    def bucket_overview(self) -> DataFrame:
        return reports.bucket_overview(
            self.document_matches, self.rules, self.bucket_dictionary, self.limits
        )

    @table
    def bucket_price_exposure(self) -> DataFrame:
        return reports.price_exposure(
            self.document_matches, self.rules, self.bucket_dictionary
        )

    @table
    def bucket_priority_exposure(self) -> DataFrame:
        return reports.priority_exposure(
            self.document_matches, self.rules, self.bucket_dictionary
        )

    @table
    def bucket_cooccurrence(self) -> DataFrame:
        return reports.cooccurrence(self.document_matches, self.rules)

    @table
    def multibucket_intensity(self) -> DataFrame:
        return reports.multibucket_intensity(self.document_matches)

    @table
    def top_products_by_bucket(self) -> DataFrame:
        return reports.top_dissatisfied_products(
            self.document_matches, self.bucket_dictionary, self.limits
        )

    @table
    def most_affected_products(self) -> DataFrame:
        return reports.top_products(
            self.document_matches, self.bucket_dictionary, self.limits
        )

    # Classification of all reviews, without grouping into documents

    @table
    def rule_reviews(self) -> DataFrame:
        corpus = self.corpus
        corpus.prepare("text_foundation", "rewrites")
        word_lists = WordLists.read(self.inputs["token_lists"])
        return all_reviews.with_rule_text(
            corpus.text_foundation, corpus.rewrites, word_lists
        )

    @table
    def all_matches(self) -> DataFrame:
        self.prepare("rule_reviews", "rules")
        return all_reviews.match_reviews(self.rule_reviews, self.rules)

    @table
    def classify_all_reviews(self) -> DataFrame:
        return all_reviews.flatten_review_matches(self.all_matches, self.rules)

    @table
    def monthly_issue_trends(self) -> DataFrame:
        return all_reviews.monthly_trends(
            self.all_matches, self.rules, self.bucket_dictionary, self.settings
        )

    @table
    def product_issue_diagnosis(self) -> DataFrame:
        return all_reviews.product_diagnosis(
            self.all_matches, self.rules, self.bucket_dictionary, self.settings
        )

    @table
    def issue_term_impact(self) -> DataFrame:
        return term_impact(self.rule_reviews, self.rules, self.inputs["issue_terms"])

    @table
    def issue_evidence_scope(self) -> DataFrame:
        self.corpus.share_reviews()
        self.corpus.clean_in_batches()
        cleaned_documents = self.corpus.reused("cleaned_documents")
        return all_reviews.evidence_funnel(
            self.all_matches, cleaned_documents, self.document_matches, self.settings
        )

    # Samples for manual labelling

    @table
    def match_validation_sample(self) -> DataFrame:
        return validation.sample_matched_reviews(
            self.review_matches, self.rules, self.limits
        )

    @table
    def miss_validation_sample(self) -> DataFrame:
        return validation.sample_unmatched_reviews(self.review_matches, self.limits)


class Labels(Tables):
    """Tables that evaluate the issue rules against manual labels.

    Reads ``issue_buckets``, ``match_labels`` and ``miss_labels``. CSV files can override the label inputs.
    """

    def use_sheets(self, **paths: str | None) -> Labels:
        """Override ``match_labels`` or ``miss_labels`` with a CSV file, skipping paths that are ``None``."""
        for name, path in paths.items():
            if path is not None:
                setattr(self, name, read_sheet(self.spark, path, INPUT_SCHEMAS[name]))
        return self

    @table
    def match_labels(self) -> DataFrame:
        return self.inputs["match_labels"]

    @table
    def miss_labels(self) -> DataFrame:
        return self.inputs["miss_labels"]

    @table
    def bucket_precision(self) -> DataFrame:
        return validation.bucket_precision(
            self.match_labels, self.inputs["issue_buckets"]
        )

    @table
    def false_matches(self) -> DataFrame:
        return validation.false_matches(self.match_labels)

    @table
    def false_match_counts(self) -> DataFrame:
        return validation.false_match_counts(self.match_labels)

    @table
    def false_negative_rates(self) -> DataFrame:
        return validation.false_negative_rates(self.miss_labels)

    @table
    def missed_reviews(self) -> DataFrame:
        return validation.missed_reviews(self.miss_labels)

    @table
    def missed_bucket_counts(self) -> DataFrame:
        return validation.missed_bucket_counts(self.miss_labels)

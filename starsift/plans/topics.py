"""Topic model training and reporting for one text view."""

from __future__ import annotations

import dataclasses
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.domain import DISSATISFACTION
from starsift.operators.text import terms
from starsift.operators.text.preparation import BROAD
from starsift.operators.topics import evaluation, model, phrases, reports
from starsift.operators.topics.factorisation import Factorisation, factorise
from starsift.plans.corpus import CorpusPlan
from starsift.plans.tables import Tables, table
from starsift.settings import TopicSettings


def _filter_dissatisfied(documents: DataFrame) -> DataFrame:
    return documents.filter(col("sentiment_cohort") == DISSATISFACTION)


class TopicPlan(Tables):
    """Topic model fitted on a corpus's dissatisfaction cohort. The satisfaction cohort is only used for inference."""

    def __init__(
        self, corpus: CorpusPlan, view: str = BROAD, limits: TopicSettings | None = None
    ) -> None:
        super().__init__(corpus.inputs, corpus.settings)
        self.corpus = corpus
        self.view = view
        self.limits = limits or corpus.settings.topics

    # Vectors

    @table
    def documents(self) -> DataFrame:
        return self.corpus.tokenised(self.view).filter("size(tokens) > 0")

    @table
    def vocabulary(self) -> DataFrame:
        return terms.fit_vocabulary(
            _filter_dissatisfied(self.documents), self.limits.vocabulary
        )

    @cached_property
    def vocabulary_size(self) -> int:
        return self.vocabulary.count()

    @table
    def vectors(self) -> DataFrame:
        return terms.vectorise(self.documents, self.vocabulary, self.limits.vocabulary)

    @table
    def tfidf_vectors(self) -> DataFrame:
        return terms.explode_vectors(self.vectors, self.vocabulary)

    # Model training and inference

    def _factorise(self, *topic_counts: int) -> list[Factorisation]:
        return factorise(
            _filter_dissatisfied(self.reused("vectors")),
            self.vocabulary_size,
            topic_counts,
            self.limits,
        )

    @cached_property
    def _fitted(self) -> Factorisation:
        return self._factorise(self.limits.topic_count)[0]

    @cached_property
    def _swept(self) -> list[Factorisation]:
        return self._factorise(*self.limits.swept_topic_counts)

    @cached_property
    def topic_matrix(self) -> np.ndarray:
        """Topic-term matrix, loaded from the stored model if available and fitted otherwise."""
        if "topic_model" in self.stored:
            return model.topic_matrix(self.topic_model)
        return self._fitted.topics

    @table
    def topic_model(self) -> DataFrame:
        return model.build_topic_term_table(self.topic_matrix, self.vocabulary)

    @table
    def topic_fit(self) -> DataFrame:
        return model.build_fit_metrics(
            _filter_dissatisfied(self.reused("vectors")), [self._fitted], self.limits
        )

    @table
    def swept_topic_fits(self) -> DataFrame:
        return model.build_fit_metrics(
            _filter_dissatisfied(self.reused("vectors")), self._swept, self.limits
        )

    @table
    def topic_top_terms(self) -> DataFrame:
        return model.top_terms(self.topic_model, len(self.topic_matrix), self.limits)

    @table
    def topic_count_sweep(self) -> DataFrame:
        models = dict(zip(self.limits.swept_topic_counts, self._swept))
        return model.compare_topic_counts(
            _filter_dissatisfied(self.vectors), models, self.limits
        )

    @table
    def assigned_documents(self) -> DataFrame:
        topic_matrix = self.topic_matrix
        return model.assign_topics(self.vectors, topic_matrix, self.limits)

    # Topic assignment reports

    @table
    def topic_assignments(self) -> DataFrame:
        return reports.topic_assignments(self.assigned_documents)

    @table
    def topic_summary(self) -> DataFrame:
        return reports.topic_summary(self.reused("assigned_documents"), self.limits)

    @table
    def topic_clipping_bias(self) -> DataFrame:
        return reports.compute_clipping_bias(self.assigned_documents)

    @table
    def representative_documents(self) -> DataFrame:
        return reports.representative_documents(
            self.assigned_documents, self.documents, self.limits
        )

    @table
    def topic_cohort_lift(self) -> DataFrame:
        return reports.compute_cohort_lift(self.assigned_documents)

    @table
    def topic_segments(self) -> DataFrame:
        return reports.topic_segments(self.assigned_documents, self.limits)

    @table
    def topic_breadth(self) -> DataFrame:
        return reports.topic_breadth(self.topic_segments, self.limits)

    @table
    def topic_exposure(self) -> DataFrame:
        return reports.topic_exposure(self.assigned_documents)

    @table
    def model_summary(self) -> DataFrame:
        return reports.model_summary(
            self.documents, self.topic_cohort_lift, self.view, self.vocabulary_size
        )

    # Phrases

    @table
    def phrase_vocabulary(self) -> DataFrame:
        return self.corpus.reused("phrase_vocabulary")

    @table
    def topic_phrase_lift(self) -> DataFrame:
        tokenised = self.corpus.tokenised(BROAD)
        phrase_settings = self.corpus.limits.phrases
        self.prepare("assigned_documents", "phrase_vocabulary")
        assignments = self.reused("assigned_documents")
        return phrases.compute_phrase_lift(
            assignments, tokenised, self.phrase_vocabulary, phrase_settings, self.limits
        )

    @table
    def topic_phrase_summary(self) -> DataFrame:
        return phrases.summarise_phrases(self.topic_phrase_lift, self.limits)

    @table
    def topic_phrase_families(self) -> DataFrame:
        return phrases.summarise_phrase_families(
            self.topic_phrase_lift, self.corpus.token_policy.lists, self.limits
        )

    # Topic evaluation

    def _facts(self, *topic_metrics: DataFrame) -> DataFrame:
        return evaluation.join_topic_metrics(
            reports.compute_topic_sizes(self.assigned_documents, self.limits),
            *topic_metrics,
        )

    @table
    def topic_overview(self) -> DataFrame:
        return self._facts(self.topic_top_terms)

    @table
    def topic_insight_table(self) -> DataFrame:
        self.reused("topic_phrase_lift")
        metrics = self._facts(
            self.topic_top_terms,
            self.topic_cohort_lift,
            self.topic_breadth,
            evaluation.compute_exposure_metrics(self.topic_exposure, self.limits),
            evaluation.compute_family_metrics(self.topic_phrase_families),
            self.topic_phrase_summary,
        )
        return evaluation.build_insight_table(metrics, self.limits)

    @table
    def topic_driver_evaluation(self) -> DataFrame:
        family_metrics = evaluation.compute_family_metrics(self.topic_phrase_families)
        metrics = self._facts(
            self.topic_cohort_lift, self.topic_breadth, family_metrics
        )
        return evaluation.evaluate_root_causes(metrics, self.limits)

    @table
    def topic_driver_report(self) -> DataFrame:
        return evaluation.build_verdict_report(
            self.reused("topic_insight_table"), self.limits
        )

    @table
    def cause_topic_evidence(self) -> DataFrame:
        self.reused("assigned_documents")
        exposure_metrics = evaluation.compute_exposure_metrics(
            self.topic_exposure, self.limits
        )
        metrics = self._facts(
            self.topic_top_terms,
            self.topic_cohort_lift,
            self.topic_breadth,
            exposure_metrics,
        )
        return evaluation.evaluate_cause_evidence(metrics, self.view, self.limits)


def build_training_plan(corpus: CorpusPlan, view: str = BROAD) -> TopicPlan:
    """Restrict ``corpus`` to the dissatisfaction cohort and return a plan for training only, not topic assignment."""
    corpus.narrow_to_cohort(DISSATISFACTION)
    return TopicPlan(corpus, view)


def build_pilot_plan(corpus: CorpusPlan) -> TopicPlan:
    """Restrict ``corpus`` to its stratified sample and return a plan for a smaller pilot model."""
    corpus.narrow_to_sample()
    settings = corpus.settings.topics
    pilot_settings = dataclasses.replace(
        settings,
        vocabulary=settings.pilot_vocabulary,
        topic_count=settings.pilot_topic_count,
    )
    return TopicPlan(corpus, limits=pilot_settings)

"""Topic models of dissatisfaction. ``view`` is ``broad``, ``root_cause`` or ``product_cause``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import topic_study
from starsift.operators.frames import union_all
from starsift.operators.text.preparation import BROAD, CAUSE_VIEWS
from starsift.plans.topics import TopicPlan, build_training_plan, build_pilot_plan
from starsift.queries._plans import Data, corpus
from starsift.session import run_concurrently
from starsift.sources.store import TableStore


def run_topic_study(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model for each of the three views, and compare how well they separate the cohorts."""
    return topic_study.run(corpus(spark, data_dir), TableStore.at(spark, output_dir))


def topic_driver_report(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Report each topic's evaluation, terms, phrases, remedy share and exposure, and save the report with the study."""
    return topic_study.build_topic_report(
        corpus(spark, data_dir), TableStore.at(spark, output_dir)
    )


def pilot_topics(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Fit a pilot model on the stratified document sample and return its topics with their sizes and top terms.

    The ``pilot_vocabulary`` setting limits the vocabulary regardless of sample size. If the sample is too small for
    any term to qualify, no topics are returned.
    """
    return build_pilot_plan(corpus(spark, data_dir)).topic_overview


def pilot_representative_documents(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the top documents per pilot topic, for manual review before modelling the full corpus."""
    return build_pilot_plan(corpus(spark, data_dir)).representative_documents


def tfidf_vectors(
    spark: SparkSession,
    data_dir: Data,
    view: str = BROAD,
    output_dir: str | None = None,
) -> DataFrame:
    """Return unit-length TF-IDF vectors for both cohorts, and save the vocabulary fitted on dissatisfied documents."""
    plan = TopicPlan(corpus(spark, data_dir), view)
    plan.save(TableStore.at(spark, output_dir), "vocabulary")
    return plan.tfidf_vectors


def topic_model(
    spark: SparkSession,
    data_dir: Data,
    view: str = BROAD,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the topic-term weights, and save them with the vocabulary and fit metrics for scoring other documents."""
    plan = build_training_plan(corpus(spark, data_dir), view)
    plan.save(
        TableStore.at(spark, output_dir), "vocabulary", "topic_model", "topic_fit"
    )
    return plan.topic_model


def topic_assignments(
    spark: SparkSession, data_dir: Data, view: str = BROAD
) -> DataFrame:
    """Project both cohorts onto the topics and return each document's dominant topic and margin."""
    return TopicPlan(corpus(spark, data_dir), view).topic_assignments


def topic_count_sweep(
    spark: SparkSession,
    data_dir: Data,
    view: str = BROAD,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare fit and balance across topic counts for model selection, and save the results with quality metrics."""
    return TopicPlan(corpus(spark, data_dir), view).deliver(
        output_dir, "topic_count_sweep", "swept_topic_fits"
    )


def topic_top_terms(
    spark: SparkSession, data_dir: Data, view: str = BROAD
) -> DataFrame:
    """Return each topic's highest-weighted terms and their overlap with other topics."""
    return build_training_plan(corpus(spark, data_dir), view).topic_top_terms


def topic_summary(spark: SparkSession, data_dir: Data, view: str = BROAD) -> DataFrame:
    """Summarise size, assignment confidence and share of clipped documents per cohort and topic."""
    return TopicPlan(corpus(spark, data_dir), view).topic_summary


def topic_clipping_bias(
    spark: SparkSession, data_dir: Data, view: str = BROAD
) -> DataFrame:
    """Compare clipped and unclipped documents per cohort and topic to detect clipping bias."""
    return TopicPlan(corpus(spark, data_dir), view).topic_clipping_bias


def representative_documents(
    spark: SparkSession, data_dir: Data, view: str = BROAD
) -> DataFrame:
    """Return the top documents per cohort and topic, with a text preview."""
    return TopicPlan(corpus(spark, data_dir), view).representative_documents


def topic_cohort_lift(
    spark: SparkSession, data_dir: Data, view: str = BROAD
) -> DataFrame:
    """Return each topic's lift in the dissatisfied cohort relative to the satisfied cohort."""
    return TopicPlan(corpus(spark, data_dir), view).topic_cohort_lift


def topic_segments(spark: SparkSession, data_dir: Data, view: str = BROAD) -> DataFrame:
    """Break down topics by price band and priority, flagging segments large enough to report."""
    return TopicPlan(corpus(spark, data_dir), view).topic_segments


def topic_breadth(spark: SparkSession, data_dir: Data, view: str = BROAD) -> DataFrame:
    """Report whether each topic is spread across many segments or concentrated in a few."""
    return TopicPlan(corpus(spark, data_dir), view).topic_breadth


def topic_exposure(spark: SparkSession, data_dir: Data, view: str = BROAD) -> DataFrame:
    """Return each cohort's distribution of price bands, premium products and priorities per topic."""
    return TopicPlan(corpus(spark, data_dir), view).topic_exposure


def topic_phrase_lift(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Return distinctive phrases in each topic's dissatisfied documents, and save them with a top-phrase summary."""
    return TopicPlan(corpus(spark, data_dir)).deliver(
        output_dir, "topic_phrase_lift", "topic_phrase_summary"
    )


def topic_phrase_families(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Group each topic's distinctive phrases into signal families and identify the dominant family."""
    return TopicPlan(corpus(spark, data_dir)).topic_phrase_families


def topic_insight_table(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return one wide row per topic with all its metrics, labels and display order."""
    return TopicPlan(corpus(spark, data_dir)).topic_insight_table


def topic_driver_evaluation(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Evaluate which topics are credible root causes of dissatisfaction rather than mentions of remedies."""
    return TopicPlan(corpus(spark, data_dir)).topic_driver_evaluation


def cause_topic_evidence(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return signal, confidence, breadth and exposure per topic for the root-cause and product-cause models."""
    plan = corpus(spark, data_dir)
    plan.clean_in_batches()
    plan.reused("cleaned_documents")
    return union_all(
        run_concurrently(
            spark, lambda view: TopicPlan(plan, view).cause_topic_evidence, CAUSE_VIEWS
        )
    )

"""Phrases overrepresented in each topic's dissatisfaction cohort, and their signal families."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr, first, row_number

from starsift.domain import COHORTS
from starsift.functions.columns import nested_literal, lift, alias_columns
from starsift.operators.frames import join_lookup
from starsift.operators.text.preparation import WordLists
from starsift.operators.text.terms import (
    cohort_frequency_aggs,
    explode_document_phrases,
)
from starsift.settings import TopicSettings, VocabularyLimits

_FAMILY_PREFIX = "family_"


def compute_phrase_lift(
    assignments: DataFrame,
    tokenised: DataFrame,
    phrases: DataFrame,
    limits: VocabularyLimits,
    settings: TopicSettings,
) -> DataFrame:
    """Return the vocabulary phrases overrepresented in each topic's dissatisfaction cohort, ranked by lift.

    Each window partition is bounded by the vocabulary size.
    """
    document_count = assignments.count()
    cohort_sizes = (
        assignments.groupBy("topic_id")
        .agg(
            *alias_columns(
                {
                    f"{c.lower()}_documents": f"count_if(sentiment_cohort = '{c}')"
                    for c in COHORTS
                }
            )
        )
        .filter("dissatisfaction_documents > 0 AND satisfaction_documents > 0")
    )
    topic_lookup = assignments.select("document_id", "sentiment_cohort", "topic_id")
    documents = join_lookup(
        tokenised.select("document_id", "tokens"), topic_lookup, ["document_id"]
    )
    dissatisfied_freq, satisfied_freq = (
        f"{cohort.lower()}_document_frequency" for cohort in COHORTS
    )
    ratio = f"try_divide({dissatisfied_freq}, dissatisfaction_documents)"
    baseline = f"try_divide({satisfied_freq}, satisfaction_documents)"
    lift_metrics = {
        "phrase_ratio_lift": lift(ratio, baseline),
        "phrase_ratio_gap": f"{ratio} - {baseline}",
    }
    rank_window = Window.partitionBy("topic_id").orderBy(
        *map(desc, [*lift_metrics, dissatisfied_freq]), "phrase"
    )
    return (
        explode_document_phrases(documents, phrases, limits)
        .groupBy("topic_id", "phrase")
        .agg(*cohort_frequency_aggs())
        .filter(
            f"{dissatisfied_freq} >= {settings.phrase_dissatisfied_documents.of(document_count)}"
        )
        .filter(
            f"{dissatisfied_freq} + {satisfied_freq} >= {settings.phrase_documents.of(document_count)}"
        )
        .join(broadcast(cohort_sizes), "topic_id")
        .select(
            "topic_id",
            "phrase",
            dissatisfied_freq,
            satisfied_freq,
            *alias_columns(lift_metrics),
        )
        .filter(f"phrase_ratio_gap >= {settings.phrase_gap}")
        .withColumn("phrase_rank", row_number().over(rank_window))
    )


def summarise_phrases(phrase_lift: DataFrame, settings: TopicSettings) -> DataFrame:
    """Return the number of distinctive phrases and the top-ranked phrases for each topic."""
    top_phrases = f"collect_list(struct(phrase_rank, phrase)) FILTER (WHERE phrase_rank <= {settings.top_phrase_count})"
    aggs = {
        "phrase_count": "count(*)",
        "top_phrases": f"array_join(sort_array({top_phrases}).phrase, ', ')",
    }
    return phrase_lift.groupBy("topic_id").agg(*alias_columns(aggs))


def summarise_phrase_families(
    phrase_lift: DataFrame, word_lists: WordLists, settings: TopicSettings
) -> DataFrame:
    """Compute each family's share of the total phrase ratio gap per topic, and label the dominant family, if any."""
    families = {
        name: sorted(words)
        for name, words in word_lists.by_name.items()
        if name.startswith(_FAMILY_PREFIX)
    }
    aggs = {
        "phrase_count": "count_if(belongs)",
        "gap_score": "sum(if(belongs, phrase_ratio_gap, 0))",
        "gap_share": "try_divide(sum(if(belongs, phrase_ratio_gap, 0)), sum(phrase_ratio_gap))",
    }
    # Round so that tie-breaking does not depend on floating-point summation order.
    share_window = Window.partitionBy("topic_id").orderBy(
        F.round("gap_share", 12).desc(), "family_name"
    )
    family_label = expr(
        f"if(gap_share >= {settings.dominant_family_share}, family_name, 'Mixed')"
    )
    return (
        phrase_lift.select(
            "*",
            explode(nested_literal(families, "map<string, array<string>>")).alias(
                "family_name", "words"
            ),
        )
        .withColumn("belongs", expr("arrays_overlap(split(phrase, ' '), words)"))
        .groupBy("topic_id", "family_name")
        .agg(*alias_columns(aggs))
        .withColumn("dominant_driver_family", first(family_label).over(share_window))
    )

"""Job that fits one topic model per text view concurrently and compares the models.

Checkpoints from earlier runs are reused when their inputs and settings match; everything else is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.frames import union_all
from starsift.operators.text.preparation import BROAD, VIEWS
from starsift.plans.corpus import CorpusPlan
from starsift.plans.tables import fingerprint_sources
from starsift.plans.topics import TopicPlan
from starsift.session import run_concurrently
from starsift.sources.store import TableStore


def run(corpus: CorpusPlan, store: TableStore, overwrite: bool = False) -> DataFrame:
    """Write the cleaned documents, each view's model and assignments, and the broad-topic report.

    Returns one summary row per view. Set ``overwrite`` to recompute existing checkpoints.
    """
    fingerprint = _store_documents(corpus, store, overwrite)
    return union_all(
        run_concurrently(
            store.spark,
            lambda view: _run_topic_study(
                corpus, store, view, fingerprint
            ).model_summary,
            VIEWS,
        )
    )


def build_topic_report(corpus: CorpusPlan, store: TableStore) -> DataFrame:
    """Return the broad-topic report, running and checkpointing only the steps it requires."""
    return _run_topic_study(
        corpus, store, BROAD, _store_documents(corpus, store)
    ).topic_driver_report


def _store_documents(
    corpus: CorpusPlan, store: TableStore, overwrite: bool = False
) -> str:
    corpus.clean_in_batches()
    version = corpus.resume(
        store, "cleaned_documents", built_on=corpus.basis, overwrite=overwrite
    )
    return fingerprint_sources(
        version,
        corpus.inputs.rule_content("token_forms", "token_lists"),
        corpus.settings.topics,
    )


def _run_topic_study(
    corpus: CorpusPlan, store: TableStore, view: str, fingerprint: str
) -> TopicPlan:
    topics = TopicPlan(corpus, view)
    view_store = store.section(view)
    model_version = topics.resume(
        view_store, "vocabulary", "topic_model", "topic_fit", built_on=fingerprint
    )
    assignment_version = topics.resume(
        view_store, "assigned_documents", built_on=model_version
    )
    if view == BROAD:
        topics.resume(store, "topic_driver_report", built_on=assignment_version)
    return topics

"""Job that builds and writes the cohort-balanced modelling corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.plans.corpus import CorpusPlan
from starsift.sources.store import TableStore

CORPUS_TABLES = (
    "text_foundation",
    "modeling_scope",
    "product_groups",
    "text_strata",
    "balanced_documents",
    "modeling_corpus",
)
VOLUME_TABLE = "corpus_volume"


def build(corpus: CorpusPlan, store: TableStore) -> DataFrame:
    """Overwrite each table in ``CORPUS_TABLES``, then write and return their row counts."""
    for name in CORPUS_TABLES:
        corpus.save(store, name)
    store.write(VOLUME_TABLE, store.row_counts(CORPUS_TABLES))
    return store.read(VOLUME_TABLE)

"""Job that builds and writes the warehouse tables in stages."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame

from starsift.plans.warehouse import SCOPE_TABLES, WarehousePlan
from starsift.sources import files
from starsift.sources.store import TableStore

_log = logging.getLogger(__name__)

REPORTING_TABLES = (
    "reporting_category_overview",
    "reporting_category_price_behavior",
    "reporting_category_review_trust",
    "reporting_product_issue_actions",
    "reporting_product_content_actions",
    "reporting_category_metadata",
    "reporting_category_trends",
)

# Each stage is a sequence of steps. Tables within a step are written concurrently.
STAGES = {
    "core": [("core_reviews", "core_products")],
    "filter": [("filtered_products",), ("filtered_reviews",)],
    "profile": [
        (
            "policy_filter_audit",
            "review_match_profile",
            "review_overview_profile",
            "rating_distribution",
            "review_text_profile",
            "review_value_profile",
            "duplicate_review_profile",
            "product_quality_profile",
            "price_distribution",
        ),
        ("usable_metadata_profile",),
    ],
    "base": [
        ("review_base", "product_base"),
        ("review_product_base", "review_base_check", "product_base_check"),
    ],
    "scopes": [(*SCOPE_TABLES, "review_product_base_check")],
    "tallies": [("product_tallies", "monthly_tallies", "rating_tallies")],
    "governance": [
        (
            "analysis_scopes",
            "scope_exclusion_summary",
            "category_coverage",
            "metadata_readiness_counts",
        ),
        ("scope_exclusions", "use_case_readiness"),
    ],
    "signals": [
        ("monthly_category_signals", "verified_rating_behavior", "product_risk_signals")
    ],
    "priorities": [
        ("product_risk_ranking", "product_standing", "content_assessment"),
        (
            "product_issue_priority",
            "product_priority_basis",
            "product_content_gaps",
            "product_content_basis",
        ),
    ],
    "reporting": [REPORTING_TABLES],
}

# Intermediate results reused by several tables within a stage.
_SHARED_TABLES = {"profile": ["profile_partials"], "priorities": ["content_coverage"]}

MAIN_TABLES = (
    "core_reviews",
    "core_products",
    "filtered_products",
    "filtered_reviews",
    "review_base",
    "product_base",
    "review_product_base",
    "category_coverage",
    "monthly_category_signals",
    "product_risk_signals",
    "product_risk_ranking",
    "product_issue_priority",
    "product_content_gaps",
    *REPORTING_TABLES,
)

ALL_TABLES = tuple(name for steps in STAGES.values() for step in steps for name in step)


def _progress(store: TableStore) -> files.Journal:
    """Return the build journal, which records ``next_stage`` (null once complete) and the ``built_on`` input fingerprint."""
    return files.Journal(store.spark, store.path("_progress"))


def is_complete(store: TableStore) -> bool:
    """Check whether all tables exist and no build was left unfinished."""
    is_interrupted = (_progress(store).latest() or {}).get("next_stage") is not None
    return not is_interrupted and all(map(store.has, ALL_TABLES))


def load_stages(
    warehouse: WarehousePlan, store: TableStore, before: str | None = None
) -> None:
    """Load stored tables into ``warehouse`` for all stages, or only for the stages preceding ``before``."""
    for stage in itertools.takewhile(lambda name: name != before, STAGES):
        warehouse.load(store, *itertools.chain(*STAGES[stage]))


def build_stage(warehouse: WarehousePlan, store: TableStore, stage: str) -> None:
    """Rebuild and overwrite one stage's tables from the stored output of upstream stages."""
    _log.info("Building stage %s", stage)
    steps = STAGES[stage]
    load_stages(warehouse, store, before=stage)
    for name in _SHARED_TABLES.get(stage, ()):
        warehouse.reused(name)
    for tables in steps:
        warehouse.save(store, *tables)


def build(
    warehouse: WarehousePlan, store: TableStore, first_stage: str | None = None
) -> DataFrame:
    """Run all stages starting at ``first_stage``, and return the row counts of the main tables.

    If ``first_stage`` is omitted, an interrupted build with the same inputs resumes at the failed stage. Any other
    build starts from the beginning.
    """
    stages = list(STAGES)
    progress = _progress(store)
    fingerprint = warehouse.basis
    last_entry = progress.latest() or {}
    resume_stage = (
        last_entry["next_stage"] if last_entry.get("built_on") == fingerprint else None
    )
    for stage in stages[stages.index(first_stage or resume_stage or stages[0]) :]:
        progress.add({"next_stage": stage, "built_on": fingerprint})
        build_stage(warehouse, store, stage)
    progress.add({"next_stage": None, "built_on": fingerprint})
    return store.row_counts(MAIN_TABLES)

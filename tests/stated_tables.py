"""Tables in each plan that have a DuckDB reference query of the same name."""

WAREHOUSE_TABLES = [
    "core_reviews",
    "core_products",
    "filtered_products",
    "filtered_reviews",
    "policy_filter_audit",
    "review_match_profile",
    "review_overview_profile",
    "rating_distribution",
    "review_text_profile",
    "review_value_profile",
    "duplicate_review_profile",
    "product_quality_profile",
    "usable_metadata_profile",
    "review_base",
    "product_base",
    "review_product_base",
    "metadata_readiness",
    "analysis_scopes",
    "scope_exclusions",
    "scope_exclusion_summary",
    "category_overview",
    "category_coverage",
    "use_case_readiness",
    "monthly_category_signals",
    "category_trends",
    "trend_evidence_counts",
    "review_trust_summary",
    "verified_rating_behavior",
    "product_price_bands",
    "price_band_behavior",
    "product_risk_signals",
    "most_reviewed_products",
    "product_risk_ranking",
    "product_issue_priority",
    "product_priority_basis",
    "product_issue_actions",
    "top_issue_actions",
    "product_content_gaps",
    "product_content_actions",
    "top_content_actions",
    "content_gap_counts",
    "content_caution_products",
]
CORPUS_TABLES = [
    "text_foundation",
    "modeling_scope",
    "text_strata",
    "review_documents",
    "balanced_documents",
    "document_profile",
    "document_quality",
    "document_length_distribution",
    "stratified_document_sample",
    "document_sample_summary",
    "term_lift",
    "clipped_documents",
    "modeling_texts",
    "cause_text_quality",
    "text_preparation_audit",
    "token_policy_audit",
    "cleaned_text_checks",
    "top_tokens",
    "phrase_vocabulary",
]
TOPIC_TABLES = [
    "tfidf_vectors",
    "topic_top_terms",
    "topic_summary",
    "topic_clipping_bias",
    "representative_documents",
    "topic_cohort_lift",
    "topic_segments",
    "topic_breadth",
    "topic_exposure",
    "topic_phrase_lift",
    "topic_phrase_summary",
    "topic_phrase_families",
    "topic_driver_evaluation",
]
ISSUE_TABLES = [
    "review_issue_matches",
    "document_bucket_counts",
    "issue_coverage",
    "threshold_sensitivity",
    "bucket_overview",
    "bucket_price_exposure",
    "bucket_priority_exposure",
    "bucket_cooccurrence",
    "multibucket_intensity",
    "top_products_by_bucket",
    "most_affected_products",
    "match_validation_sample",
    "miss_validation_sample",
    "classify_all_reviews",
    "monthly_issue_trends",
    "product_issue_diagnosis",
    "issue_term_impact",
    "issue_evidence_scope",
]
LABEL_TABLES = [
    "bucket_precision",
    "false_match_counts",
    "false_negative_rates",
    "missed_bucket_counts",
]

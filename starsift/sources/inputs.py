"""Input table schemas and readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from starsift.sources.files import join_path, listing_digest

INPUT_SCHEMAS = {
    "raw_reviews": (
        "category_name string, asin string, parent_asin string, user_id string, rating double, "
        "title string, text string, timestamp_ms bigint, helpful_vote bigint, verified_purchase boolean"
    ),
    "raw_products": (
        "category_name string, parent_asin string, title string, main_category string, store string, "
        "average_rating double, rating_number bigint, price string, "
        "categories string, features string, description string, details string"
    ),
    "landing_lines": "line_id bigint, entity_type string, category_name string, line string",
    "category_policy": "category_name string, rule_type string, rule_value string",
    "text_rewrites": "rule_order bigint, phrase string, replacement string",
    "token_forms": "token string, base_form string",
    "token_lists": "list_name string, token string",
    "issue_buckets": (
        "bucket_name string, bucket_order int, primary_rank int, title_only boolean, "
        "target_precision double, business_label string, dashboard_description string"
    ),
    "issue_terms": "bucket_name string, term_role string, phrase string, later_phrase string",
    "match_labels": (
        "bucket_name string, product_display_name string, review_text string, "
        "is_valid_match string, error_type string, validation_note string"
    ),
    "miss_labels": (
        "cohort_role string, product_display_name string, review_text string, "
        "is_missed_match string, missed_bucket_name string, validation_note string"
    ),
}

MAX_RULES_SETTING = "spark.starsift.maxRules"
_DEFAULT_MAX_RULES = 100_000


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored under ``folder`` as ``<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))

    def listing(self, *names: str) -> list[str]:
        """Return a digest for each named table that changes whenever one of its files does."""
        return [listing_digest(self.spark, self._path(name)) for name in names]

    def rule_content(self, *names: str) -> list[list[str]]:
        """Return the rows of the named rule tables in a canonical form, independent of row order and file layout."""
        return [sorted(map(repr, collect_rules(self[name]))) for name in names]

    def _path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")


def collect_rules(rules_df: DataFrame) -> list[Row]:
    """Collect a manually maintained rule table, enforcing a row limit because it is compiled into expressions."""
    max_rules = int(
        rules_df.sparkSession.conf.get(MAX_RULES_SETTING, str(_DEFAULT_MAX_RULES))
    )
    rows = rules_df.take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(
            f"The table with columns {rules_df.columns} has more than {max_rules} rows ({MAX_RULES_SETTING})"
        )
    return rows

"""Review text queries: document building, sampling, cleaning and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.cleaning import clean_text
from starsift.jobs import corpus as corpus_job
from starsift.operators.text.preparation import read_rewrites
from starsift.queries._plans import Data, corpus, inputs
from starsift.sources.store import TableStore


def build_text_corpus(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Build and return the cohort-balanced modelling corpus, writing all intermediate tables."""
    plan = corpus(spark, data_dir)
    corpus_job.build(plan, TableStore.at(spark, output_dir))
    return plan.modeling_corpus


def text_foundation(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Return tokenised reviews with cohort, segment and exclusion reason, and save them with the modelling scope."""
    return corpus(spark, data_dir).deliver(
        output_dir, "text_foundation", "modeling_scope"
    )


def text_strata(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the sampling plan: each stratum's capacity in both cohorts, evidence level and target review count."""
    return corpus(spark, data_dir).text_strata


def review_documents(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Group all comparable reviews into documents by product, cohort and stratum."""
    return corpus(spark, data_dir).review_documents


def balanced_documents(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Build documents from a deterministic sample across products, with equal review counts in both cohorts."""
    return corpus(spark, data_dir).balanced_documents


def document_profile(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Profile document volume, size, usability and artefacts per segment, and save the result with defect counts."""
    plan = corpus(spark, data_dir)
    plan.reused("review_documents")
    return plan.deliver(output_dir, "document_profile", "document_quality")


def document_length_distribution(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the distributions of document length, review count, rating and helpfulness."""
    return corpus(spark, data_dir).document_length_distribution


def stratified_document_sample(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Sample usable documents deterministically by cohort, price band and priority, and save them with a summary."""
    return corpus(spark, data_dir).deliver(
        output_dir, "stratified_document_sample", "document_sample_summary"
    )


def clean_review_text(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Clean each raw review's text: decode it, expand contractions, merge phrases and remove noise."""
    tables = inputs(spark, data_dir)
    key_columns = ["category_name", "parent_asin", "user_id", "timestamp_ms"]
    cleaned = clean_text(col("text"), read_rewrites(tables["text_rewrites"]))
    return tables["raw_reviews"].select(*key_columns, cleaned.alias("clean_text"))


def clipped_documents(
    spark: SparkSession, data_dir: Data, corpus_dir: str | None = None
) -> DataFrame:
    """Return cleaned, usable documents, with long ones clipped to their first, middle and last reviews.

    If ``corpus_dir`` is set, read the balanced corpus that ``build_text_corpus`` wrote there instead of all
    documents.
    """
    plan = corpus(spark, data_dir)
    if corpus_dir is not None:
        plan.narrow_to_stored_corpus(TableStore(spark, corpus_dir))
    return plan.clipped_documents


def modeling_texts(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Return each document's broad, root-cause and product-cause tokens, and save them with cause view checks."""
    return corpus(spark, data_dir).deliver(
        output_dir, "modeling_texts", "cause_text_quality"
    )


def text_preparation_audit(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Measure how much text is removed from clipped and unclipped documents by cleaning, clipping and token filters."""
    return corpus(spark, data_dir).text_preparation_audit


def token_policy_audit(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Check that cleaning preserves protected and technical tokens, and measure remaining remedy and delivery terms."""
    return corpus(spark, data_dir).token_policy_audit


def cleaned_text_checks(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Report which merged phrases, listed tokens and residual markup text preparation retains or removes."""
    return corpus(spark, data_dir).cleaned_text_checks


def top_tokens(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the most frequent modelling tokens."""
    return corpus(spark, data_dir).top_tokens


def phrase_vocabulary(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the most frequent bigrams and trigrams within the document frequency bounds."""
    return corpus(spark, data_dir).phrase_vocabulary


def term_lift(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the unigrams and bigrams of the corpus with their dissatisfaction lift."""
    return corpus(spark, data_dir).term_lift


def modeling_scope(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the tokenised reviews eligible for cohort comparison."""
    return corpus(spark, data_dir).modeling_scope


def document_quality(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count duplicate IDs, blank texts, missing labels and residual markup in the documents."""
    return corpus(spark, data_dir).document_quality


def cause_text_quality(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Report blank and short document counts and the typical token count for both cause views."""
    return corpus(spark, data_dir).cause_text_quality

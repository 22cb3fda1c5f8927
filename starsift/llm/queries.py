"""Query entry points that run the operators with production parameters, given a SparkSession and an input directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, sha2

from starsift.llm import (
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    quality_classifier,
    quality_rules,
    token_files,
)
from starsift.llm.keys import null_to_empty
from starsift.llm.sentence_pieces import encode_documents
from starsift.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from starsift.llm.word_encoding import tokenizer_path
from starsift.operators.ordering import with_running_totals
from starsift.sources.files import join_path
from starsift.sources.scratch import materialize, new_scratch_folder

# Documents have no URL. Use the source site as the host and, since sites have a section per language, lang as the path.
HOST_COLUMN, PATH_COLUMN = "source", "lang"

SOURCE_WEIGHTS = (5, 2, 1)

QUERY_ID_STEP = 100
NUM_NEIGHBOURS = 10
RELAXATION = 1.5

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``SOURCE_WEIGHTS`` in code point order, nulls last."""
    order = asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(order)
    # Range boundaries are sampled and this DataFrame is read twice, so checkpoint it to keep the partitions stable.
    sources = materialize(
        sources.selectExpr("source", "0 AS corpus", "spark_partition_id() AS task")
    )
    numbered = with_running_totals(sources, ["corpus"], col("task"), [order])
    weight_index = (col("running_total") - 1) % len(SOURCE_WEIGHTS)
    return numbered.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and return each document's total and dropped line counts and output text SHA-256."""
    result = line_dedup.deduplicate_lines(read_table(spark, sf_dir, "documents"))
    return result.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from its text and source site, and flag whether to keep it."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality_classifier.fit_document_model(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality_classifier.score_documents(docs, model, HOST_COLUMN, PATH_COLUMN)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.plan_mix(docs, assign_round_robin_weights(docs))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.search(
        neighbours.build_index(vectors), queries, NUM_NEIGHBOURS, RELAXATION
    )


def compression_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the compression ratio filter."""
    return quality_rules.apply_quality_rules(read_table(spark, sf_dir, "documents"))


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with reference library parity and round-trip checks."""
    return encode_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept as the representative."""
    return near_dedup.find_duplicate_clusters(
        read_table(spark, sf_dir, "documents")
    ).select("doc_id", "class_id", "kept")


def url_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a classifier trained on the rule-labelled URLs."""
    return classify_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def token_file_checksums(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and CRC-32."""
    folder = output_dir or new_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs, folder, tokenizer_path(BYTE_PAIR_TOKENIZER), END_ID
    )
    stored = token_files.read_token_files(spark, folder, packed=True)
    return stored.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )

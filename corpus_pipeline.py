"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages but the last
return only the columns of ``documents``. See the underlying operators for how nulls, empty or very long texts and
duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starsift.llm import (
    line_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    sentence_pieces,
)
from starsift.llm.queries import (
    HOST_COLUMN,
    PATH_COLUMN,
    PIECE_MODEL,
    assign_round_robin_weights,
    read_table,
)
from starsift.llm.word_encoding import tokenizer_path
from starsift.session import build_session
from starsift.sources.store import TableStore

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the ``labels`` table and drop the documents it rejects."""
    model = quality_classifier.fit_document_model(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality_classifier.filter_by_quality(
        docs, model, HOST_COLUMN, PATH_COLUMN
    ).select(*DOCUMENT_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Documents that become empty are kept."""
    deduplicated_df = line_dedup.remove_duplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return near_dedup.deduplicate_documents(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears at most twice and keeps its id."""
    return mixing.mix_documents(
        docs.select(*DOCUMENT_COLUMNS), assign_round_robin_weights(docs)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row of the mix as validated SentencePiece token ids."""
    return sentence_pieces.encode_documents(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    ``output_dir`` defaults to a new directory in the cluster's shared checkpoint location.
    """
    store = TableStore.at(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenised training mix."
    )
    parser.add_argument(
        "--data",
        metavar="DIR",
        required=True,
        help="folder with the tables documents and labels",
    )
    parser.add_argument(
        "--output", metavar="DIR", required=True, help="folder for a table per stage"
    )
    args = parser.parse_args()
    run(build_session("starsift corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()

"""Line-level deduplication of boilerplate such as menus, footers and licence notices, using only SQL functions.

Lines are counted by digest. The text itself is shuffled once, as whole documents, to join it with the line positions
to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from starsift.functions.columns import prevent_filter_pushdown
from starsift.llm.keys import (
    WHITESPACE,
    ascii_lower,
    digest,
    document_key,
    null_to_empty,
)
from starsift.operators.frames import Lookup, join_row_facts, unique_column_name
from starsift.sources.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def deduplicate_lines(
    docs_df: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each input row.

    Texts of any length are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. If a key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents, its lines are dropped everywhere except in the largest ``doc_id`` that contains it.

    Null or empty text counts as one empty line, and text with no dropped lines is returned unchanged. Rows sharing a
    ``doc_id`` count as one document but are rewritten independently; null is the smallest id. Other columns are
    ignored. Empty input produces empty output.
    """
    deduped_df, result_col = _with_dedup_result(
        docs_df.select("doc_id", "text"), min_chars, min_documents
    )
    return deduped_df.select("doc_id", f"{result_col}.*")


def remove_duplicate_lines(
    docs_df: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Rewrite ``text`` as in ``deduplicate_lines``, preserving all rows and all other columns regardless of name."""
    deduped_df, result_col = _with_dedup_result(docs_df, min_chars, min_documents)
    return deduped_df.withColumn("text", col(f"{result_col}.text")).drop(result_col)


def _with_dedup_result(
    docs_df: DataFrame, min_chars: int, min_documents: int
) -> tuple[DataFrame, str]:
    """Add a struct column of deduplication results, and return the DataFrame and that column's name."""
    dropped_col, lines_col, result_col = (
        unique_column_name(docs_df, prefix)
        for prefix in ("_dropped", "_lines", "_result")
    )
    positions_df = _find_duplicate_line_positions(
        docs_df, min_chars, min_documents
    ).toDF("document", dropped_col)
    joined_df = join_row_facts(docs_df, document_key(), positions_df, "left")
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_col
    )
    deduped_text = array_join(
        transform(retained_positions, lambda position: col(lines_col)[position]), "\n"
    )
    result_struct = struct(
        size(lines_col).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped_col), lit(0)).cast("bigint").alias("n_dropped"),
        when(isnull(dropped_col), col("text")).otherwise(deduped_text).alias("text"),
    )
    split_df = joined_df.withColumn(
        lines_col, prevent_filter_pushdown(split(null_to_empty("text"), "\n"))
    )
    return (
        split_df.withColumn(result_col, result_struct).drop(dropped_col, lines_col),
        result_col,
    )


def _find_duplicate_line_positions(
    docs_df: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the document key and the line positions to drop for each affected document."""
    lines_df = materialize(
        docs_df.select(
            document_key().alias("document"), split("text", "\n").alias("lines")
        )
        .select("document", posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_chars)
        .select("document", "position", digest(ascii_lower(col("line"))).alias("line"))
    )
    # Shuffle by line and document first to avoid skew from very common lines.
    duplicate_lookup = Lookup(
        lines_df.select("line", "document.doc_id")
        .distinct()
        .groupBy("line")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
        .select("line", "keeper")
    )
    return (
        duplicate_lookup.join(lines_df, col("line"))
        .filter(~col("document.doc_id").eqNullSafe(col("keeper")))
        .groupBy("document")
        .agg(collect_set("position"))
    )

"""Column expressions that identify and normalise documents."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    md5,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``. No collisions are expected, even across trillions of texts."""
    return unhex(md5(text))


def document_key(*extra_columns: str) -> Column:
    """Build the key for joining results back to their documents, even if ``doc_id`` is null or duplicated."""
    return struct(
        "doc_id", xxhash64(null_to_empty("text")).alias("text_hash"), *extra_columns
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)

"""Test helpers for building synthetic documents and running DuckDB reference queries on the sample tables."""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.operators.frames import BROADCAST_BYTES_SETTING
from tests.support import create_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "_key _KEY_ _lines _dropped _result _copies document digest line position size count node row whole kept "
    "quality label host path copies target sketch segment score rule verdict url_ dimension shard rank a.b"
).split()

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "a",
    " leading and trailing  ",
    "tabs\tand\r\nbreaks\x0b\x0c \n here\n\nthere \n\n end",
    "don't , it's 12.50, été. naïve, ×. Привет, мир!",
    "no\xa0 break\u2003 wide\u3000\n\u2028 x\x85 y\x1c z",
    "漢字かな交じり文。🙂🙂 𝔘nicode \x00 zero",
    "<s> </s> <unk> <0x41> a<|endoftext|>  <|endoftext|>.b",
    *(f"gap{' ' * width}after" for width in (2, 3, 15, 16, 17, 18, 31, 33, 50)),
    "x" * 5000,
]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus a e the on ing er st".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions. Rows may omit trailing columns."""
    return create_dataframe(spark, DOCUMENT_SCHEMA, rows).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_NAMES])


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[Any, Any]:
    return {row[id_column]: row for row in df.collect()}


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return pa.table(connection.sql(query))

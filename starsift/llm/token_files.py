"""Write a corpus to compressed token files sorted by ``doc_id``, and read them back in parallel.

Tasks write through PyArrow, so the output folder may be on a shared mount, HDFS, S3, GCS or Azure. Each task attempt
uses unique file names, and only files from successful attempts are committed to the manifest. A lost executor or
cancelled job may therefore leave orphan files, but never corrupts the corpus.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64
from tokenizers import Tokenizer

from starsift.llm.batches import (
    unflatten_bytes,
    iter_rows,
    cache_per_worker,
    split_batches,
)
from starsift.llm.keys import null_to_empty
from starsift.llm.token_format import BLOCK_TOKENS, TokenFile, write_tokens
from starsift.llm.word_encoding import (
    TOKEN_IDS_TYPE,
    WordSplitter,
    WordEncoder,
    encode_batch,
    set_tokenizer_threads,
)
from starsift.operators.frames import get_shuffle_partitions
from starsift.operators.ordering import with_running_totals
from starsift.sources import files
from starsift.sources.scratch import materialize
from starsift.sources.store import TableStore

MANIFEST = "manifest"


def build_encoder(definition: bytes) -> WordEncoder:
    """Build an encoder from the contents of a ``tokenizer.json``, with padding and truncation disabled.

    For a plain byte-level tokenizer, texts are pre-split into words, since its regex already puts a token boundary at
    each split point. Other tokenizers receive unsplit texts.
    """
    set_tokenizer_threads(1)
    tokenizer = Tokenizer.from_buffer(definition)
    spec = json.loads(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens") or []
    can_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not spec.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )

    def encode_words(words: Sequence[str]) -> pa.RecordBatch:
        return pa.record_batch(
            {"ids": pa.array(encode_batch(tokenizer, words), TOKEN_IDS_TYPE)}
        )

    splitter = (
        WordSplitter([token["content"] for token in added_tokens])
        if can_split
        else WordSplitter([], separators="")
    )
    return WordEncoder(splitter, encode_words)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 4 * 2**20,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, overwrite the corpus in ``folder`` and return its manifest.

    The manifest lists each ``file`` with its ``n_documents``, ``n_tokens`` and ``start`` (token offset in the corpus).
    Documents never span files, and a file is closed once it has at least ``file_tokens`` tokens. All blocks in a file
    share one static frequency table computed over that file's tokens.

    Texts are never truncated; null or empty text produces only ``end_id``. Rows are not deduplicated, and null ids sort
    first. Rows with the same id are ordered by a hash of their text, so a skewed id can be spread across partitions.
    Extra columns are ignored, and empty input produces a corpus with no token files.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, build_encoder, files.read_bytes(spark, tokenizer_path)
    )
    root = files.qualify_path(spark, folder)
    run_dir = f"tokens-{uuid.uuid4().hex}"
    files.make_folder(spark, files.join_path(folder, run_dir))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, _, _ = get_encoder().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays([batch["doc_id"]]),
                    "ids": _append_end_id(ids, end_id),
                }
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (file_system, path) = TaskContext.get(), FileSystem.from_uri(root)
        for file_index, file_batch in enumerate(
            _batch_by_file(encode_partition(batches), file_tokens)
        ):
            name = files.join_path(
                run_dir,
                f"{task.partitionId():06}-{file_index:05}-{task.taskAttemptId()}.rans",
            )
            with file_system.open_output_stream(files.join_path(path, name)) as sink:
                write_tokens(
                    sink, file_batch["doc_id"], file_batch["ids"], block_tokens
                )
            counts = {
                "n_documents": file_batch.num_rows,
                "n_tokens": len(file_batch["ids"].flatten()),
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": name,
                        "task": task.partitionId(),
                        "number": file_index,
                        **counts,
                    }
                ]
            )

    written_files = materialize(
        docs.select(col("doc_id").cast("bigint"), null_to_empty("text").alias("text"))
        .repartitionByRange("doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"), "text")
        .mapInArrow(
            write_partition,
            "file string, task bigint, number bigint, n_documents bigint, n_tokens bigint",
        )
    )
    ordered_files = with_running_totals(
        written_files.withColumn("run", lit(run_dir)),
        ["run"],
        col("task"),
        ["number"],
        "n_tokens",
    )
    store = TableStore(spark, folder)
    store.write(
        MANIFEST,
        ordered_files.selectExpr(
            "file", "running_total - n_tokens AS start", "n_documents", "n_tokens"
        ),
    )
    return store.read(MANIFEST)


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )


def _batch_by_file(
    batches: Iterable[pa.RecordBatch], file_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], file_tokens
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining_tokens)) + 1, batch.num_rows
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_tokens = remaining_tokens - end_offsets[n_rows - 1]
            if remaining_tokens <= 0:
                file_batch = pa.concat_batches(buffer)
                buffer = []
                remaining_tokens = file_tokens
                yield file_batch
    if buffer:
        yield pa.concat_batches(buffer)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False, span_tokens: int = 2**21
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus) and ``token_ids``.

    If ``packed`` is true, ``token_ids`` is binary (little-endian uint32) instead of an array. Files are split into
    spans of about ``span_tokens`` tokens, which any task can read independently from a block checkpoint. A corrupt file
    fails the job.
    """
    root = files.qualify_path(spark, folder)

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(root)
        for span in iter_rows(batches):
            with file_system.open_input_file(
                files.join_path(path, span["file"])
            ) as source:
                doc_ids, starts, tokens = TokenFile(source).documents(
                    span["first"], span["first"] + span_tokens
                )
            offsets = starts - starts[0]
            if packed:
                ids = unflatten_bytes(
                    tokens.view(np.uint8), tokens.itemsize * offsets
                ).cast(pa.binary())
            else:
                ids = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), tokens.astype(np.int32)
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": span["start"] + starts[:-1],
                    "token_ids": ids,
                }
            )

    span_starts = sequence(lit(0).cast("bigint"), col("n_tokens") - 1, lit(span_tokens))
    spans = (
        TableStore(spark, folder)
        .read(MANIFEST)
        .select("file", "start", explode(span_starts).alias("first"))
    )
    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    return spans.repartition(get_shuffle_partitions(spans), "file", "first").mapInArrow(
        read_spans, schema
    )

"""Chat template for formatting multimodal conversations as training text.

Each turn is rendered as ``<|turn|>ROLE<|body|>CONTENT<|end|>`` followed by a newline. Text parts are copied with
special tokens escaped. Images, audio and documents become numbered placeholders such as ``<|image_1|>``, and are
recorded with their URI and the number of tokens that the placeholder will expand to.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, expr, lit, named_struct
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.batches import iter_rows, to_batches

TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>\n"

# Matches the prefix of this template's markers and the special tokens of common instruction-tuned vocabularies:
# <|, <s>, </s>, [INST] and [/INST]. Each is escaped by inserting an extra backslash after its first character.
_ESCAPE_PATTERN = re.compile(r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))")
_UNESCAPE_PATTERN = re.compile(_ESCAPE_PATTERN.pattern + r"\\")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL
)

_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64())]
_ATTACHMENT_FIELDS = [
    ("number", pa.int32()),
    ("type", pa.string()),
    ("uri", pa.string()),
    ("tokens", pa.int64()),
    *_SPAN_FIELDS,
]
_FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("segment", pa.int64()),
        ("piece", pa.int32()),
        ("is_whole", pa.bool_()),
        ("text", pa.string()),
        ("loss_spans", pa.list_(pa.struct(_SPAN_FIELDS))),
        ("attachments", pa.list_(pa.struct(_ATTACHMENT_FIELDS))),
        ("attachment_tokens", pa.int64()),
    ]
)
_DIGESTS_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_attachments", pa.int64()),
        ("attachment_tokens", pa.int64()),
    ]
)
_PARTIAL_DIGESTS_SCHEMA = pa.schema(
    [*_FORMATTED_SCHEMA, ("digests", pa.struct(_DIGESTS_SCHEMA))]
)


@dataclass(frozen=True)
class ChatFormat:
    """Formatting options: roles included in the loss, attachment token costs and limits for splitting conversations."""

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    segment_turns: int = 1024
    piece_chars: int = 1_000_000


def escape(text: str) -> str:
    """Escape the special tokens in ``text``."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Restore the special tokens in ``text``. Inverse of ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class Text:
    """A plain text part."""

    text: str | None

    def accept(self, visitor: ChatFlattener) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment and its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: ChatFlattener) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment and its duration."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: ChatFlattener) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment and its page count."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: ChatFlattener) -> None:
        visitor.visit_document(self)


_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def _parse_part(part: dict[str, Any]) -> Text | Image | Audio | Document:
    part_cls = _PART_TYPES.get(part.get("type") or "text", Document)
    return part_cls(*(part.get(field.name) for field in fields(part_cls)))


def _count_units(amount: float | None, unit_size: float) -> int:
    """Return ``ceil(amount / unit_size)``, or 1 if ``amount`` is missing or out of range."""
    return (
        math.ceil(amount / unit_size)
        if amount is not None and 0 < amount < 2**31
        else 1
    )


class ChatFlattener:
    """Visitor that renders turns and their parts into a single string. Offsets are in code points."""

    def __init__(self, chat_format: ChatFormat) -> None:
        self.length = 0
        self._style = chat_format
        self._written: list[str] = []
        self._pending: list[str] = []
        self._is_learned = False
        self._loss_spans: list[dict[str, int]] = []
        self._attachments: list[dict[str, Any]] = []

    def visit_turn(
        self, role: str, parts: Iterable[Text | Image | Audio | Document]
    ) -> None:
        self._write(f"{TURN}{escape(role)}{BODY}")
        self._is_learned = role in self._style.loss_roles
        for part in parts:
            part.accept(self)
        self._flush_text()
        self._write(END)

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a special token may span several parts.
        self._pending.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        patch_size = self._style.patch_pixels
        self._attach(
            "image",
            part.uri,
            _count_units(part.width, patch_size)
            * _count_units(part.height, patch_size),
        )

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            _count_units((part.seconds or 0) * self._style.tokens_per_second, 1),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _count_units(part.pages, 1) * self._style.tokens_per_page,
        )

    def result(self) -> dict[str, Any]:
        """Return the text rendered so far, with its loss mask and attachments."""
        return {
            "text": "".join(self._written),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "attachment_tokens": sum(
                attachment["tokens"] for attachment in self._attachments
            ),
        }

    def _attach(self, part_type: str, uri: str | None, num_tokens: int) -> None:
        self._flush_text()
        number = len(self._attachments) + 1
        span = self._write(f"<|{part_type}_{number}|>")
        self._attachments.append(
            {
                "number": number,
                "type": part_type,
                "uri": uri,
                "tokens": num_tokens,
                **span,
            }
        )

    def _flush_text(self) -> None:
        text, self._pending = escape("".join(self._pending)), []
        span = self._write(text)
        if text and self._is_learned:
            self._loss_spans.append(span)

    def _write(self, text: str) -> dict[str, int]:
        self._written.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return array(named_struct(lit("type"), lit("text"), lit("text"), text))


def format_chats(
    turns_df: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as training text. Other columns are ignored.

    ``parts`` is an array of structs with a ``type`` and, as needed, ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` and ``pages``. The output contains the ``text``, the ``loss_spans`` covering text from ``loss_roles``,
    the ordered ``attachments`` and their total ``attachment_tokens``.

    A typical conversation produces one row. Very long ones are distributed across tasks, with one ``segment`` per
    ``segment_turns`` turn numbers, and a new ``piece`` starts after the turn in which the text reaches ``piece_chars``.
    Concatenating the texts by segment (nulls last) and piece reconstructs the conversation. ``is_whole`` flags a
    segment 0 row that is its conversation's only row, so consumers need not group it with others.

    Each row is a turn, including duplicates. Null turn numbers sort last, with ties broken by role and parts. Null
    ids form one conversation. A null role, text, part or parts array is treated as empty. A missing part type
    defaults to text, and an unknown type to document. An attachment of unknown size counts as one patch, frame or
    page. Empty input produces empty output.
    """

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            _format_pieces(iter_rows(batches), chat_format), _FORMATTED_SCHEMA
        )

    segmented_df = turns_df.select(
        col("conv_id").cast("bigint"), "turn", "role", "parts"
    ).withColumns(
        {
            "segment": expr(f"turn div {chat_format.segment_turns}"),
            "is_notice": lit(False),
        }
    )
    # Add a marker row to segment 0 of each conversation that has other segments. Finding them does not scan any text.
    split_ids_df = (
        segmented_df.where("segment IS DISTINCT FROM 0").select("conv_id").distinct()
    )
    markers_df = split_ids_df.selectExpr(
        "conv_id", "0L AS segment", "true AS is_notice"
    )
    return (
        segmented_df.unionByName(markers_df, allowMissingColumns=True)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id", "segment", asc_nulls_last("turn"), "role", "parts"
        )
        .mapInArrow(format_partition, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def _format_pieces(
    turns: Iterable[dict[str, Any]], chat_format: ChatFormat
) -> Iterator[dict[str, Any]]:
    for (conv_id, segment), segment_turns in itertools.groupby(
        turns, itemgetter("conv_id", "segment")
    ):
        segment_key = {"conv_id": conv_id, "segment": segment}
        flattener = ChatFlattener(chat_format)
        piece = 0
        is_whole = segment == 0
        for turn in segment_turns:
            if turn["is_notice"]:
                is_whole = False
                continue
            if flattener.length >= chat_format.piece_chars:
                yield {
                    **segment_key,
                    "piece": piece,
                    "is_whole": False,
                    **flattener.result(),
                }
                flattener = ChatFlattener(chat_format)
                piece = piece + 1
                is_whole = False
            flattener.visit_turn(
                turn["role"] or "",
                [_parse_part(part) for part in turn["parts"] or [] if part],
            )
        if flattener.length:
            yield {
                **segment_key,
                "piece": piece,
                "is_whole": is_whole,
                **flattener.result(),
            }


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into one unescaped ``(role, content)`` pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def compute_chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the formatted text and its loss mask.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Rows flagged ``is_whole`` are hashed map-side, so their text is not
    shuffled. Hashing is sequential, so other conversations are each shuffled to one partition and streamed in order.
    """

    def digest_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                {
                    "conv_id": row["conv_id"],
                    "digests": _digest_conversation(row["conv_id"], [row]),
                }
                if row["is_whole"]
                else row
            )
            for row in iter_rows(batches)
        )
        return to_batches(rows, _PARTIAL_DIGESTS_SCHEMA)

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(
            iter_rows(batches), itemgetter("conv_id", "digests")
        )
        rows = (
            digests or _digest_conversation(conv_id, pieces)
            for (conv_id, digests), pieces in conversations
        )
        return to_batches(rows, _DIGESTS_SCHEMA, at_once=4096)

    return (
        formatted_df.select(*_FORMATTED_SCHEMA.names)
        .mapInArrow(digest_unsplit, from_arrow_schema(_PARTIAL_DIGESTS_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("segment"), "piece")
        .mapInArrow(finalize_digests, from_arrow_schema(_DIGESTS_SCHEMA))
    )


def _digest_conversation(
    conv_id: int | None, pieces: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        [
            "n_turns",
            "loss_chars",
            "formatted_chars",
            "n_attachments",
            "attachment_tokens",
        ],
        0,
    )
    for piece in pieces:
        for role, content in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(piece["text"])
        totals["n_attachments"] += len(piece["attachments"])
        totals["attachment_tokens"] += piece["attachment_tokens"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }

"""Strict parsing of JSON string columns."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    make_valid_utf8,
    schema_of_variant,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, StringType

from starsift.functions.columns import nested_literal, to_column, bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# JSON literal syntax for each Spark type.
_SCALAR_PATTERNS = {
    "double": r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    "bigint": r"-?(?:0|[1-9][0-9]*)",
    "boolean": r"true|false",
}

_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*[{:,}][ \t\r\n]*")


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one valid JSON value of that type.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is wrapped in an
    envelope that ends with a checksum of the text, which the parser only reaches if the input is well formed.
    """
    text = to_column(text)
    checksum = xxhash64(text)
    envelope = concat(
        lit('{"content":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )

    def extract_content(parsed: Column) -> Column:
        is_valid = (
            parsed["fault"].isNull()
            & (parsed["seal"] == checksum)
            & (size(parsed["content"]) == 1)
        )
        return when(is_valid, get(parsed["content"], 0))

    schema = f"content array<{data_type}>, seal bigint, fault string"
    return bind_once(from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_content)


def string_elements(text: Column | str) -> Column:
    """Return the distinct strings in a JSON array of scalars, or an empty array for null or any other input."""

    def extract_strings(elements: Column) -> Column:
        is_flat = forall(
            elements,
            lambda element: ~schema_of_variant(element).rlike("^(?:ARRAY|OBJECT)"),
        )
        strings = F.filter(
            elements, lambda element: schema_of_variant(element) == "STRING"
        )
        return when(is_flat, array_distinct(strings.cast("array<string>")))

    return coalesce(
        bind_once(parse_json_strict(text, "array<variant>"), extract_strings),
        nested_literal([], "array<string>"),
    )


def scalar(text: Column, data_type: str) -> Column:
    """Cast ``text`` to double, bigint or boolean, returning null unless it is a valid JSON literal of that type."""
    return when(
        text.rlike(rf"\A(?:{_SCALAR_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )


def is_non_string(value: Column) -> Column:
    """Check whether a variant is neither a string nor null, meaning its source text (e.g. ``12.50``) is lost."""
    return ~schema_of_variant(value).isin("STRING", "VOID")


def may_have_lost_precision(value: Column) -> Column:
    """Check whether a variant may contain, at any depth, a number that was rounded to a double."""
    return schema_of_variant(value).rlike("DOUBLE|VARIANT")


def parse_json_object(text: Column, raw_keys: Collection[str]) -> Column:
    """Parse ``text`` into a map of top-level members, returning null unless it is exactly one valid JSON object.

    Duplicate keys keep their last value. Strings are decoded unless their key is in ``raw_keys``; other values keep
    their source text. Spark can neither preserve that text nor parse arbitrarily long numbers, so this runs as a
    Python UDF. Pass null for rows that do not need it.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=_reject_constant
        )
        parsed = [
            None if text is None else _parse_members(text, decoder, raw_keys)
            for text in texts.to_pylist()
        ]
        return pa.array(parsed, pa.map_(pa.string(), pa.string()))

    return arrow_udf(parse_batch, MapType(StringType(), StringType()))(
        make_valid_utf8(text)
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_members(
    text: str, decoder: json.JSONDecoder, raw_keys: Collection[str]
) -> list[tuple[str, str | None]] | None:
    try:
        if not isinstance(decoder.decode(text), dict):
            return None
    except (ValueError, RecursionError):
        return None
    members = {}
    pos = _DELIMITER_PATTERN.match(text).end()
    while text.startswith('"', pos):
        key, pos = decoder.raw_decode(text, pos)
        start = _DELIMITER_PATTERN.match(text, pos).end()
        value, end = decoder.raw_decode(text, start)
        value_text = (
            value if isinstance(value, str) and key not in raw_keys else text[start:end]
        )
        members[_replace_lone_surrogates(key)] = (
            None if value is None else _replace_lone_surrogates(value_text)
        )
        pos = _DELIMITER_PATTERN.match(text, end).end()
    return list(members.items())


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which are valid as JSON escapes but cannot be encoded in UTF-8."""
    return text.encode(errors="replace").decode()

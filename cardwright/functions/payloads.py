"""Strict JSON parsing. Input must be exactly one complete value, and duplicate keys resolve to the last occurrence.

Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in an array and
followed by its own checksum. The checksum is the second element only if the input was exactly one value.

Spark also rejects valid JSON that is deeply nested or contains a very long number, key or string. Only long inputs
that Spark rejects, which are rare, fall back to Python's ``json`` module.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Collection
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    parse_json,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cardwright.functions.rules import is_true, look_up

# Payload fields that can identify the payment device, in order of precedence.
TERMINAL_FIELDS = ("terminal_id", "atm_id", "teller_id", "device_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Inputs shorter than this cannot hit any of Spark's parser limits.
_LONG_TEXT_BYTES = 1000
# A placeholder value for each non-string JSON type.
_JSON_TYPE_EXAMPLES = {
    "number": "0",
    "boolean": "true",
    "null": "null",
    "object": "{}",
    "array": "[]",
}


def is_malformed(text: Column) -> Column:
    """Check whether a string is non-null and not valid JSON."""
    parse_failed = text.isNotNull() & ~is_true(
        _has_valid_checksum(try_parse_json(_wrap_with_checksum(text)), text)
    )
    return parse_failed & _fallback_parse(text, parse_failed)["type"].isNull()


def json_type(text: Column) -> Column:
    """Return the top-level JSON type (see ``value_type``), or null for invalid JSON."""
    parsed = _parse_strictly(text, "variant")
    return coalesce(
        _evaluate_once(parsed, value_type),
        _fallback_parse(text, parsed.isNull())["type"],
    )


def field_types(text: Column) -> Column:
    """Map each top-level key of a JSON object to its value's type. Return null for any other input."""
    parsed = _parse_strictly(text, "map<string,variant>")
    fallback = transform_values(
        _fallback_parse(text, parsed.isNull())["fields"], lambda _, field: field["type"]
    )
    return coalesce(
        transform_values(parsed, lambda _, value: value_type(value)), fallback
    )


def object_fields(text: Column, field_names: Collection[str]) -> Column:
    """Extract the given top-level fields of a JSON object as a struct of variants. Return null for any other input.

    A missing field is SQL null, while an explicit JSON null is a variant. Each variant's type is reliable, but its
    value is only guaranteed for strings. Unselected fields are validated but not materialized.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in field_names)
    document = concat(lit('{"items":'), _wrap_with_checksum(text), lit("}"))

    def verify_and_unwrap(parsed: Column) -> Column:
        checksum = get(parsed["items"], 1)["_seal"].try_cast("long")
        is_valid = parsed["corrupt"].isNull() & (checksum == xxhash64(text))
        return when(is_valid, get(parsed["items"], 0).dropFields("_seal"))

    def to_variant(_: Column, field: Column) -> Column:
        return coalesce(
            parse_json(look_up(_JSON_TYPE_EXAMPLES, field["type"])),
            field["text"].cast("variant"),
        )

    def select_fields(variants: Column) -> Column:
        return when(
            variants.isNotNull(),
            struct(*(variants[name].alias(name) for name in field_names)),
        )

    schema = f"items array<struct<{fields_ddl}, _seal: variant>>, corrupt string"
    parsed = _evaluate_once(
        from_json(document, schema, _STRICT_JSON_OPTIONS), verify_and_unwrap
    )
    fallback = transform_values(
        _fallback_parse(text, parsed.isNull())["fields"], to_variant
    )
    return coalesce(parsed, _evaluate_once(fallback, select_fields))


def raw_field_text(text: Column, fields: Column, name: str) -> Column:
    """Return a field from ``object_fields`` as a string, preserving the number formatting that a variant loses."""
    text_to_reparse = when(
        fields[name].isNotNull() & string_value(fields[name]).isNull(), text
    )
    return coalesce(
        _parse_json_structure(text_to_reparse)["fields"][name]["text"],
        fields[name].cast("string"),
    )


def value_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return when(
        value.isNotNull(), coalesce(look_up(json_types, spark_type), lit("number"))
    )


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type, including numbers."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def extract_terminal_id(fields: Column) -> Column:
    """Return the first string value among a payload's ``TERMINAL_FIELDS``, or null if there is none."""
    return coalesce(*(string_value(fields[name]) for name in TERMINAL_FIELDS))


def _parse_strictly(text: Column, target_type: str) -> Column:
    return _evaluate_once(
        try_parse_json(_wrap_with_checksum(text)),
        lambda parsed: when(
            _has_valid_checksum(parsed, text),
            try_variant_get(parsed, "$[0]", target_type),
        ),
    )


def _wrap_with_checksum(text: Column) -> Column:
    return concat(
        lit("["), text, lit(',{"_seal":'), xxhash64(text).cast("string"), lit("}]")
    )


def _has_valid_checksum(parsed: Column, text: Column) -> Column:
    return try_variant_get(parsed, "$[1]._seal", "long") == xxhash64(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda argument so Spark does not recompute it at every reference."""
    return transform(array(value), func)[0]


def _fallback_parse(text: Column, parse_failed: Column) -> Column:
    return _parse_json_structure(
        when((octet_length(text) >= _LONG_TEXT_BYTES) & parse_failed, text)
    )


def _parse_json_structure(text: Column) -> Column:
    """Parse valid JSON into its ``type`` and, for objects, ``fields`` with each one's ``type`` and scalar ``text``."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def decode_json(document: str) -> object:
        # Keep numbers as bytes to preserve their formatting and distinguish them from strings.
        parse_number = partial(str.encode, encoding="ascii")
        decoder = json.JSONDecoder(
            parse_int=parse_number,
            parse_float=parse_number,
            parse_constant=reject_constant,
        )
        try:
            return decoder.decode(document)
        except RecursionError:
            # The C scanner has a fixed depth limit, while the pure-Python scanner honors the recursion limit.
            decoder.scan_once, original_limit = (
                json.scanner.py_make_scanner(decoder),
                sys.getrecursionlimit(),
            )
        sys.setrecursionlimit(original_limit + len(document))
        try:
            return decoder.decode(document)
        finally:
            sys.setrecursionlimit(original_limit)

    def describe_value(value: object) -> tuple[str, str | None]:
        type_name = {
            str: "string",
            bytes: "number",
            bool: "boolean",
            dict: "object",
            list: "array",
        }.get(type(value), "null")
        encoded = value.encode(errors="replace") if type_name == "string" else value
        return type_name, (
            encoded.decode() if type_name in ("string", "number") else None
        )

    def parse_structure(document: str) -> tuple:
        try:
            value = decode_json(document)
        except (ValueError, RecursionError):
            return None, None
        if not isinstance(value, dict):
            return describe_value(value)[0], None
        return "object", {
            describe_value(key)[1]: describe_value(field)
            for key, field in value.items()
        }

    @arrow_udf("type string, fields map<string, struct<type: string, text: string>>")
    def parse_structure_udf(documents: pa.Array) -> pa.Array:
        fields_type = pa.map_(
            pa.string(), pa.struct({"type": pa.string(), "text": pa.string()})
        )
        rows = [
            None if document is None else parse_structure(document)
            for document in documents.to_numpy(False)
        ]
        return pa.array(rows, pa.struct({"type": pa.string(), "fields": fields_type}))

    # Mark as nondeterministic so the optimizer does not collapse consecutive parses and inline the first at every use.
    return parse_structure_udf.asNondeterministic()(text)

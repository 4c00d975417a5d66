"""Parse JSON messages.

A message contains one JSON object or an array of objects, each of which is a *document*. Any other
message is *malformed*.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A schema that matches every JSON object, since a string field accepts any value.
ANY_DOCUMENT_SCHEMA = "struct<_: string>"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "rejected",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_WHITESPACE = r"[ \t\r\n]*+"

# JSON numbers that the parser may reformat: those with a fractional part or an exponent, and negative zero.
_INEXACT_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][-+]?\d++)?|[eE][-+]?\d++)|-0"

_UNESCAPED = r'[^"\\\x00-\x1F]*+'
_STRING_BODY = rf'{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{{4}}){_UNESCAPED})*+'
_NEXT_SCALAR = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY}"{_WHITESPACE}:)*+)'
    rf'(?:("){_STRING_BODY}"|-?(?:0|[1-9]\d{{0,17}})(?:(\.)\d++)?(?={_WHITESPACE}[,}}\]]))'
)


def parse_object(message: Column, fields_ddl: str) -> Column:
    """Parse a bare JSON object into a struct of ``fields_ddl`` (fast path); null for other messages.

    Missing fields are null and unknown ones are ignored. A ``string`` field holds non-string values as
    JSON text, and a ``variant`` field accepts any value. If the JSON is invalid or another field has the
    wrong type, the corrupt-record field ``rejected`` is set.
    """
    is_bare_object = message.startswith("{") & message.endswith("}")
    return F.when(
        is_bare_object,
        F.from_json(message, f"{fields_ddl}, rejected string", _STRICT_JSON_OPTIONS),
    )


def may_be_reformatted_number(text: Column) -> Column:
    """Check whether a field from ``parse_object`` looks like a number that the parser reformatted."""
    return (
        text.isNotNull()
        & (text < ":")
        & text.rlike(r'^(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\z')
    )


def parse_document_list(message: Column, schema: str) -> Column:
    """Parse a JSON object or array into a struct of ``documents`` (an array of ``schema``) and ``rejected``.

    Behaves like ``parse_object``, except that numbers in string fields keep their original formatting.
    """
    quoted = _quote_numbers(message, schema)
    is_object = message.startswith("{") | message.rlike(r"^[ \t\r\n]*\{")
    wrapped = F.when(
        is_object, F.concat(F.lit('{"documents":['), quoted, F.lit("]}"))
    ).when(
        message.rlike(r"^[ \t\r\n]*\["),
        F.concat(F.lit('{"documents":'), quoted, F.lit("}")),
    )
    return F.from_json(
        wrapped, f"documents array<{schema}>, rejected string", _STRICT_JSON_OPTIONS
    )


def _quote_numbers(message: Column, schema: str) -> Column:
    """Quote numbers in the schema's string fields, so the parser does not turn ``0.0005`` into ``5.0E-4``."""
    fields = re.findall(r"(\w+) (\w+)", schema)
    string_fields = {name for name, dtype in fields if dtype == "string"} - {
        name for name, dtype in fields if dtype != "string"
    }
    if not string_fields:
        return message
    key_pattern = rf'("(?:{"|".join(sorted(string_fields))})"{_WHITESPACE})'
    number_pattern = rf":{_WHITESPACE}({_INEXACT_NUMBER})(?={_WHITESPACE}[,}}])"
    # Check the number pattern first, since it is much cheaper than matching the field names.
    return F.when(
        message.rlike(number_pattern),
        F.regexp_replace(message, key_pattern + number_pattern, '$1:"$2"'),
    ).otherwise(message)


def json_shape(message: Column) -> Column:
    """Replace string, integer and decimal values with the placeholders ``"11"``, ``11`` and ``1.1``.

    Keys, nesting and value types are preserved, as are syntax errors: replacement stops at the first
    string or number that does not clearly match one of these forms.
    """
    return F.regexp_replace(message, _NEXT_SCALAR, r"$1$2\1$3\1$2")


def is_accepted(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed["rejected"].isNull()


def accepted_documents(parsed: Column) -> Column:
    """Return the documents from ``parse_document_list``; null if parsing failed or any document is JSON null."""
    documents = parsed["documents"]
    # Nulls sort first. Checking this way avoids a higher-order function, preserving whole-stage codegen.
    first_sorted = F.get(F.sort_array(documents.cast("array<string>")), 0)
    return F.when(
        is_accepted(parsed)
        & (first_sorted.isNotNull() | (F.array_size(documents) == 0)),
        documents,
    )


def json_documents(message: Column, schema: str) -> Column:
    """Parse a message into an array of documents; null if it is malformed or does not match ``schema``."""

    def extract_documents(parsed: Column) -> Column:
        return F.when(
            is_accepted(parsed) & F.forall(parsed["documents"], F.isnotnull),
            parsed["documents"],
        )

    # Bind the result to a lambda variable so the optimizer does not repeat the parse for each reference.
    return F.transform(
        F.array(parse_document_list(message, schema)), extract_documents
    )[0]


def is_blank(message: Column) -> Column:
    return message.isNull() | message.rlike(r"^[ \t\r\n]*\z")


def malformed_reason(message: Column, schema: str = ANY_DOCUMENT_SCHEMA) -> Column:
    """Return why ``json_documents`` rejects a message: empty, not_json, not_object or wrong_type; null if valid."""
    # The parser stops after the first value, so wrap the message in brackets to detect trailing content.
    bracketed = F.try_parse_json(F.concat(F.lit("["), message, F.lit("]")))
    is_json = F.array_size(bracketed.try_cast("array<variant>")) == 1
    return (
        F.when(json_documents(message, schema).isNotNull(), F.lit(None))
        .when(is_blank(message), "empty")
        .when(json_documents(message, ANY_DOCUMENT_SCHEMA).isNotNull(), "wrong_type")
        .when(is_json, "not_object")
        .otherwise("not_json")
    )


# Maps the first three letters of a variant's Spark type name to its JSON type.
_KIND_OF_TYPE = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "fraction",
    "DOU": "fraction",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "list",
}


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type. ``integer`` means no decimal point, no exponent and at most 64 bits."""
    type_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{prefix}:{json_type}" for prefix, json_type in _KIND_OF_TYPE.items()
            )
        )
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer; null otherwise, including for numeric strings."""
    return F.when(json_kind(value) == "integer", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; null otherwise, including for numeric strings."""
    return F.when(
        json_kind(value).isin("integer", "fraction"), value.try_cast("double")
    )

"""Strict JSON Lines parsing, into either typed columns or raw tokens.

A *token* is a top-level value encoded as text that preserves its JSON type: a string is its content
prefixed with an apostrophe, a JSON null is null, and any other value is its JSON text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.schemas import INT, TEXT, FeedField, schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "'"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}])"
# A field is only recognized as top-level if the objects after it are nested less deeply than this.
_MAX_NESTING_DEPTH = 12


def has_content(line: Column) -> Column:
    """Check whether a line contains any non-whitespace character."""
    return line.rlike(r"\S")


def parse_typed_record(
    line: Column, fields: Sequence[FeedField], ints_as: DataType = INT
) -> Column:
    """Parse a line into a struct of typed columns, all null unless it is a single JSON object.

    A value of the wrong type becomes null, and the corrupt-record field ``misfit`` then holds the
    line. A number in a text field keeps its original digits.
    """
    field_types = {
        field: ints_as if field.kind == INT else field.kind for field in fields
    }
    source_schema = schema(
        **{field.name: dtype for field, dtype in field_types.items()}, misfit=TEXT
    )
    target_schema = schema(
        **{field.column: dtype for field, dtype in field_types.items()}, misfit=TEXT
    )
    quoted = _quote_numbers(
        line, [field.name for field in fields if field.kind == TEXT]
    )
    parsed = F.from_json(
        quoted,
        source_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )
    return F.when(_is_single_json_value(line), parsed.cast(target_schema))


def is_object(record: Column) -> Column:
    """Check whether a ``parse_typed_record`` result came from one complete JSON object."""
    return record.isNotNull() & (
        record["misfit"].isNull() | _parse_as_map(record["misfit"]).isNotNull()
    )


def parse_key_value_tokens(line: Column) -> Column:
    """Parse the top-level keys and values as tokens, preserving order and duplicate keys.

    Returns an array of (key, value), or null unless the line is one complete JSON object.
    """
    return F.when(
        _is_single_json_value(line), F.map_entries(_parse_as_map(_mark_strings(line)))
    )


def string_of(token: Column) -> Column:
    """Return the content of a string token, or null for other tokens."""
    return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))


def kind_of(token: Column) -> Column:
    """Return a token's JSON type. Numbers with a decimal point or an exponent are 'decimal'."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )


def _parse_as_map(line: Column) -> Column:
    return F.from_json(line, "map<string,string>", _STRICT_JSON_OPTIONS)


def _is_single_json_value(line: Column) -> Column:
    """Check that a line holds exactly one JSON value, as ``from_json`` ignores trailing content.

    The line is wrapped in an array and the elements are counted. A line containing ``]`` could
    close that array early and give the same count for any suffix, so it is checked with two.
    """

    def count_values(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), line, F.lit(suffix)))

    return (count_values(",0]") == 2) & (~line.contains("]") | (count_values("]") == 1))


def _quote_numbers(line: Column, field_names: Sequence[str]) -> Column:
    """Quote numeric values in the given top-level fields so the parser does not round them."""
    if not field_names:
        return line
    balanced = ""
    for _ in range(_MAX_NESTING_DEPTH):
        balanced = rf'(?:{_STRING_LITERAL}|[^"{{}}]++|\{{{balanced}\}})*+'
    key_pattern = rf'"(?:{"|".join(map(re.escape, field_names))})"\s*:\s*'
    return F.regexp_replace(
        line, rf"({key_pattern})({_NUMBER_PATTERN})(?={balanced}\}}\s*\z)", '$1"$2"'
    )


def _mark_strings(line: Column) -> Column:
    return F.regexp_replace(line, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')

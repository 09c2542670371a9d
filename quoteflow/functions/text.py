"""Message bytes to text and JSON.

All checks are JVM built-ins, so they never raise on dirty input (ANSI mode
is on in Spark 4).  Two parsers are used:

- ``from_json`` with a declared schema of text fields plus a corrupt-record
  column, for log messages: one streaming pass that keeps only the named
  fields, and flags any text that is not well-formed JSON;
- ``try_parse_json`` (VARIANT) for archive bodies, whose shape varies and
  which are re-encoded with all their keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# White space that JSON allows around a value: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"
CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}


def decode_value(value: Column) -> Column:
    """UTF-8 text of message bytes; NULL when the bytes are NULL or not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def json_trim(text: Column) -> Column:
    """Text without the JSON white space around it."""
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def _braced(trimmed: Column) -> Column:
    return trimmed.startswith("{") & trimmed.endswith("}")


def text_schema(*fields: str) -> StructType:
    """A message schema of text fields, plus the corrupt-record column.

    Text fields accept any JSON value: strings as decoded, numbers and nested
    values as their JSON text, so no field can fail to convert.
    """
    return StructType([StructField(f, StringType()) for f in fields] + [StructField(CORRUPT, StringType())])


def _in_array(trimmed: Column) -> Column:
    """The text as the only element of a JSON array.

    The parsers stop after the first complete value.  Inside an array, anything
    that follows the object makes the array malformed, or gives it more elements.
    """
    return F.concat(F.lit("["), trimmed, F.lit("]"))


def parse_message(text: Column, schema: StructType) -> Column:
    """The named fields of text that is exactly one JSON object; NULL for all other text."""
    trimmed = json_trim(text)
    parsed = F.when(_braced(trimmed), F.from_json(_in_array(trimmed), ArrayType(schema), JSON_OPTIONS))
    return F.get(F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)


def is_good(parsed: Column) -> Column:
    """TRUE for a result of :func:`parse_message` that is one complete JSON object."""
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT].isNull(), F.lit(False))


def is_json_message(value: Column) -> Column:
    """TRUE when message bytes are valid UTF-8 holding one complete JSON object."""
    return is_good(parse_message(decode_value(value), text_schema()))


def parse_object(text: Column) -> Column:
    """VARIANT of text that is exactly one JSON object, else NULL."""
    trimmed = json_trim(text)
    return F.when(_braced(trimmed) & (F.json_array_length(_in_array(trimmed)) == 1), F.try_parse_json(trimmed))


def is_json_object(text: Column) -> Column:
    """TRUE when text is one complete JSON object (surrounding white space allowed)."""
    return F.coalesce(parse_object(text).isNotNull(), F.lit(False))


def field_text(obj: Column, key: str) -> Column:
    """A top-level field of a VARIANT object as text; NULL when absent or JSON null."""
    return F.try_variant_get(obj, f"$.{key}", "string")


def field_variant(obj: Column, path: str) -> Column:
    """A field of a VARIANT at a JSON path, still as VARIANT."""
    return F.try_variant_get(obj, path, "variant")

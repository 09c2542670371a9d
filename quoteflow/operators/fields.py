"""Which JSON fields messages carry, and in which type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import decode_value, parse_object
from quoteflow.operators.messages import MESSAGE_KEY, dedupe_messages

#: JSON types by the beginning of the type that a parsed value has; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT, as written: quoted numbers are strings."""
    name = F.schema_of_variant(value)
    found = F.when(value.isNull(), "null")
    for start, kind in JSON_TYPES.items():
        found = found.when(name.startswith(start), kind)
    return found.otherwise("number")


def message_shape(value: Column) -> Column:
    """The outermost fields of a message and their types, in order; NULL unless it is one JSON object."""
    fields = F.map_entries(F.try_variant_get(parse_object(decode_value(value)), "$", "map<string,variant>"))
    return F.array_sort(F.transform(fields, lambda f: F.struct(f["key"].alias("field"), json_type(f["value"]).alias("json_type"))))


def message_fields(log: DataFrame, known: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per topic, UTC day, field and JSON type, the messages that have it and their share of the day's.

    ``known`` names the fields that are read, by topic.  A message that lacks one counts
    as ``absent`` there.  Most messages look alike, so they are counted by shape
    first, and only the few shapes are taken apart.
    """
    shaped = log.select(*MESSAGE_KEY, F.to_date("timestamp").alias("day"), message_shape(F.col("value")).alias("shape"))
    shapes = dedupe_messages(shaped).where("shape is not null").groupBy("topic", "day", "shape").agg(F.count("*").alias("n"))
    expected = F.lit(None).cast("array<string>")
    for topic, fields in known.items():
        expected = F.when(F.col("topic") == topic, F.array(*map(F.lit, fields))).otherwise(expected)
    expected = F.coalesce(expected, F.array().cast("array<string>"))
    absent = F.transform(F.array_except(expected, F.col("shape.field")), lambda f: F.struct(f.alias("field"), F.lit("absent").alias("json_type")))
    totals = shapes.withColumn("total", F.sum("n").over(Window.partitionBy("topic", "day")))
    rows = totals.select("topic", "day", "n", "total", expected.alias("expected"), F.inline(F.concat("shape", absent)))
    counted = rows.groupBy("topic", "day", "field", "json_type").agg(
        F.first(F.array_contains("expected", F.col("field"))).alias("known"), F.sum("n").alias("messages"), F.first("total").alias("total")
    )
    return counted.select("topic", "day", "field", "json_type", "known", "messages", (F.col("messages") / F.col("total")).alias("share"))

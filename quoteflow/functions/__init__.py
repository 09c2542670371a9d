"""Column expressions shared by the batch and streaming jobs."""

from quoteflow.functions.ids import stable_id, uuid_layout
from quoteflow.functions.numbers import to_int, to_number, variant_number
from quoteflow.functions.text import (
    CORRUPT,
    decode_value,
    is_good,
    is_json_message,
    parse_message,
    text_schema,
    field_text,
    field_variant,
    is_json_object,
    json_trim,
    parse_object,
)
from quoteflow.functions.times import (
    duration_micros,
    iso_utc_text,
    parse_date,
    parse_event_time,
    time_bucket,
    to_wall_clock,
    utc_day,
)

__all__ = [
    "CORRUPT",
    "decode_value",
    "is_good",
    "is_json_message",
    "parse_message",
    "text_schema",
    "duration_micros",
    "field_text",
    "field_variant",
    "is_json_object",
    "iso_utc_text",
    "json_trim",
    "parse_date",
    "parse_event_time",
    "parse_object",
    "stable_id",
    "time_bucket",
    "to_int",
    "to_number",
    "to_wall_clock",
    "utc_day",
    "uuid_layout",
    "variant_number",
]

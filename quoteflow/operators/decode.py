"""Typing of quote and rate messages from the message log.

Each message is parsed once with ``from_json`` into its wire fields, all
read as text; typing then works on those fields.  Filtering bad messages
and typing good ones happen in one generator step (``inline`` of a
one-element array that is NULL for bad messages), because a plain filter on
the parsed column would be pushed below the projection and parse every
message a second time.  Missing fields are NULL and unknown ones (``type``,
``explorer``, ``notes`` ...) are skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions import (
    decode_value,
    field_text,
    field_variant,
    is_good,
    parse_date,
    parse_event_time,
    parse_message,
    text_schema,
    to_int,
    to_number,
    variant_number,
)
from quoteflow.operators.messages import dedupe_messages

MESSAGE = "_msg"
QUOTE_WIRE = text_schema(
    "id", "rank", "symbol", "name", *[wire for wire, _ in schemas.QUOTE_MEASURE_FIELDS], "timestamp"
)
RATE_WIRE = text_schema("amount", "base", "date", "rates", "type", "timestamp")


# ------------------------------------------------------------ wire fields as text


def parse_quote(text: Column) -> Column:
    """Quote message text to its wire fields (all text), with the corrupt-record flag."""
    return parse_message(text, QUOTE_WIRE)


def parse_rate(text: Column) -> Column:
    """Rate message text to its wire fields (all text), with the corrupt-record flag."""
    return parse_message(text, RATE_WIRE)


def quote_fields(msg: Column, exact: bool = False) -> list[Column]:
    """Typed quote columns from a message parsed with ``QUOTE_WIRE``."""
    cols = [
        msg["id"].alias("asset_id"),
        to_int(msg["rank"]).alias("rank"),
        msg["symbol"].alias("symbol"),
        msg["name"].alias("name"),
    ]
    cols += [to_number(msg[wire], exact).alias(typed) for wire, typed in schemas.QUOTE_MEASURE_FIELDS]
    return cols


def rate_map_of_text(rates_json: Column) -> Column:
    """currency -> DOUBLE from the JSON text of a rates object; NULL unless it is an object.

    Values are read as text, so one bad value is NULL without touching the others.
    """
    raw = F.from_json(rates_json, "map<string,string>")
    return F.transform_values(raw, lambda _, v: to_number(v))


def rate_fields_of(msg: Column) -> list[Column]:
    """amount, base, rate_date, rates and type from a message parsed with ``RATE_WIRE``."""
    return [
        to_number(msg["amount"]).alias("amount"),
        msg["base"].alias("base"),
        parse_date(msg["date"]).alias("rate_date"),
        rate_map_of_text(msg["rates"]).alias("rates"),
        msg["type"].alias("type"),
    ]


def with_message(rows: DataFrame, wire) -> DataFrame:
    """Message-log rows plus ``_msg``, the parsed wire fields (NULL or flagged when bad)."""
    return rows.withColumn(MESSAGE, parse_message(decode_value(F.col("value")), wire))


def _typed_row(fields: list[Column]) -> Column:
    return F.struct(*fields, parse_event_time(F.col(MESSAGE)["timestamp"]).alias("_event_time"))


def _typed_table(rows: DataFrame) -> DataFrame:
    # From the log's own key and time, and the fields of a typed row.
    names = [c for c in rows.columns if c not in ("partition", "offset", "timestamp", "_event_time")]
    return rows.select(
        "partition", "offset", F.col("timestamp").alias("log_time"), *names, F.col("_event_time").alias("timestamp")
    )


def _typed_good(parsed: DataFrame, fields: list[Column]) -> DataFrame:
    # The log's own columns pass through the generator unchanged, so a hash
    # partitioning on (partition, offset) survives it and serves de-duplication.
    row = F.when(is_good(F.col(MESSAGE)), F.array(_typed_row(fields)))
    return _typed_table(parsed.select("partition", "offset", "timestamp", F.inline(row)))


def typed_or_raw(parsed: DataFrame, fields: list[Column]) -> DataFrame:
    """Log rows with the typed fields of a good message (``typed``) or the bytes of a bad one (``value``).

    For batches that are kept in memory: neither a good message's bytes nor its text
    fields stay beside the typed ones.  :func:`typed_part` and :func:`raw_part` take it apart.
    """
    good = is_good(F.col(MESSAGE))
    either = F.struct(F.when(~good, F.col("value")).alias("value"), F.when(good, _typed_row(fields)).alias("typed"))
    return parsed.select("topic", "partition", "offset", "timestamp", F.inline(F.array(either)))


def typed_part(rows: DataFrame) -> DataFrame:
    """The typed table of the good messages from :func:`typed_or_raw`."""
    return _typed_table(rows.where(F.col("typed").isNotNull()).select("partition", "offset", "timestamp", "typed.*"))


def raw_part(rows: DataFrame) -> DataFrame:
    """The bad messages from :func:`typed_or_raw`, with their bytes."""
    return rows.where(F.col("typed").isNull()).drop("typed")


def typed_quotes_of(parsed: DataFrame, exact: bool = False) -> DataFrame:
    """Typed quotes of the good rows of a DataFrame from ``with_message(rows, QUOTE_WIRE)``."""
    return _typed_good(parsed, quote_fields(F.col(MESSAGE), exact))


def typed_rates_of(parsed: DataFrame) -> DataFrame:
    """Typed rates of the good rows of a DataFrame from ``with_message(rows, RATE_WIRE)``."""
    return _typed_good(parsed, rate_fields_of(F.col(MESSAGE)))


def type_quotes(rows: DataFrame, exact: bool = False, dedupe: bool = True) -> DataFrame:
    """Typed quote table from message-log rows of the quote topic.

    Undecodable messages are dropped here (see ``operators.messages`` for the
    quarantine).  Output columns: partition, offset, log_time, asset_id, rank,
    symbol, name, the seven measures and timestamp (event time).
    """
    typed = typed_quotes_of(with_message(rows, QUOTE_WIRE), exact)
    return dedupe_messages(typed, ("partition", "offset")) if dedupe else typed


def type_rates(rows: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed rate table from message-log rows of the rate topic.

    Output columns: partition, offset, log_time, amount, base, rate_date,
    rates (MAP<STRING,DOUBLE>), type and timestamp (event time).
    """
    typed = typed_rates_of(with_message(rows, RATE_WIRE))
    return dedupe_messages(typed, ("partition", "offset")) if dedupe else typed


# ------------------------------------------------------------ VARIANT records


def asset_fields(record: Column, exact: bool = False) -> list[Column]:
    """Typed columns of one asset record held as a VARIANT object (archive bodies)."""
    cols = [
        field_text(record, "id").alias("asset_id"),
        to_int(field_text(record, "rank")).alias("rank"),
        field_text(record, "symbol").alias("symbol"),
        field_text(record, "name").alias("name"),
    ]
    cols += [to_number(field_text(record, wire), exact).alias(typed) for wire, typed in schemas.QUOTE_MEASURE_FIELDS]
    return cols


def rate_map(record: Column) -> Column:
    """currency -> DOUBLE rate of a VARIANT rate record; one bad value is NULL alone."""
    raw = F.try_variant_get(record, "$.rates", "map<string,variant>")
    return F.transform_values(raw, lambda _, v: variant_number(v))


def rate_fields(record: Column) -> list[Column]:
    """amount, base, rate_date and rates of one rate record held as a VARIANT object."""
    return [
        variant_number(field_variant(record, "$.amount")).alias("amount"),
        field_text(record, "base").alias("base"),
        parse_date(field_text(record, "date")).alias("rate_date"),
        rate_map(record).alias("rates"),
    ]

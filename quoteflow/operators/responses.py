"""The response archive: which fetches succeeded, and what the pollers publish.

A response counts when its status is below 400 and its body is one JSON
object.  Asset bodies are envelopes ``{"data": [records], "timestamp": ms}``;
rate bodies are ``{"amount", "base", "date", "rates"}``.  Each body is parsed
once into a VARIANT and every field is read from that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions import is_json_object, iso_utc_text, parse_object
from quoteflow.operators.messages import keep_where
from quoteflow.operators.decode import asset_fields, rate_fields

PARSED = "_parsed"


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``_parsed``: the body as a VARIANT object when the fetch succeeded, else NULL."""
    ok_status = F.col("status").isNotNull() & (F.col("status") < 400)
    return responses.withColumn(PARSED, F.when(ok_status, parse_object(F.col("body"))))


def keep_successful(responses: DataFrame) -> DataFrame:
    """Responses with a status below 400 and a body that is one JSON object."""
    ok_status = F.col("status").isNotNull() & (F.col("status") < 400)
    return keep_where(responses, ok_status & is_json_object(F.col("body")))


def failure_reason(status: Column, body: Column) -> Column:
    """Why the ingest drops a response, or NULL when it keeps it."""
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status >= 400, F.lit("http_error"))
        .when(parse_object(body).isNull(), F.lit("not_json"))
    )


def failed_responses(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """seq, feed, fetched_at, status and reason of every dropped response."""
    reason = failure_reason(F.col("status"), F.col("body"))
    cols = ["seq", "feed", "fetched_at", "status", reason.alias("reason")]
    if keep_body:
        cols.append("body")
    return responses.select(*cols).where(F.col("reason").isNotNull())


def _successful_feed(responses: DataFrame, feed: str) -> DataFrame:
    parsed = with_parsed_body(responses.where(F.col("feed") == feed))
    return keep_where(parsed, F.col(PARSED).isNotNull())


def first_asset(body: Column) -> Column:
    """The first record of an asset envelope's ``data`` array as VARIANT; NULL when empty or missing."""
    return F.try_variant_get(body, "$.data[0]", "variant")


def first_assets(responses: DataFrame) -> DataFrame:
    """Typed first record of each successful asset response; empty ``data`` gives no row."""
    first = first_asset(F.col(PARSED))
    records = _successful_feed(responses, "assets").select("seq", "fetched_at", first.alias("_record"))
    return records.where(F.col("_record").isNotNull()).select(
        "seq", "fetched_at", *asset_fields(F.col("_record"))
    )


def all_assets(responses: DataFrame) -> DataFrame:
    """Typed record of every element of every successful asset response, with its position."""
    elements = F.try_variant_get(F.col(PARSED), "$.data", "array<variant>")
    records = _successful_feed(responses, "assets").select(
        "seq", "fetched_at", F.posexplode(elements).alias("_pos", "_record")
    )
    return records.select(
        "seq",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "fetched_at",
        *asset_fields(F.col("_record")),
    )


def rate_bodies(responses: DataFrame) -> DataFrame:
    """Typed body of each successful rate response: seq, fetched_at, amount, base, rate_date, rates."""
    return _successful_feed(responses, "rates").select("seq", "fetched_at", *rate_fields(F.col(PARSED)))


def encode_message(record: Column, kind: str, at: Column) -> Column:
    """UTF-8 JSON bytes of a record with ``type`` and ``timestamp`` set.

    Keys and values of the record are kept as they are (JSON null stays
    present); a ``type`` or ``timestamp`` already in the record is replaced.
    """
    fields = F.try_variant_get(record, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: ~k.isin("type", "timestamp"))
    stamped = F.map_concat(
        kept,
        F.create_map(
            F.lit("type"),
            F.lit(kind).cast("variant"),
            F.lit("timestamp"),
            iso_utc_text(at).cast("variant"),
        ),
    )
    return F.to_json(stamped).cast("binary")


def quote_messages(responses: DataFrame) -> DataFrame:
    """Messages of the quote topic: the first asset record of each successful response.

    topic, partition 0, offset = seq, value = the record plus ``type`` and
    ``timestamp`` (fetched_at as zone-free ISO-8601 UTC with six fraction digits).
    """
    first = first_asset(F.col(PARSED))
    records = _successful_feed(responses, "assets").select("seq", "fetched_at", first.alias("_record"))
    records = records.where(F.try_variant_get(F.col("_record"), "$", "map<string,variant>").isNotNull())
    return records.select(
        F.lit(schemas.QUOTE_TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        encode_message(F.col("_record"), "cryptocurrency", F.col("fetched_at")).alias("value"),
    )


def rate_messages(responses: DataFrame) -> DataFrame:
    """Messages of the rate topic: each successful rate body plus ``type`` and ``timestamp``."""
    records = _successful_feed(responses, "rates")
    return records.select(
        F.lit(schemas.RATE_TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        encode_message(F.col(PARSED), "exchange_rate", F.col("fetched_at")).alias("value"),
    )

"""The response archive: kept and failed fetches, first records, and the ingest round trip."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.operators import (
    all_assets,
    failed_responses,
    first_assets,
    keep_successful,
    quote_messages,
    rate_bodies,
    rate_messages,
    type_quotes,
    type_rates,
)
from quoteflow.sources import read_api_responses

from .rows import SAMPLE_QUOTE, SAMPLE_RATE, at

ASSET = {k: v for k, v in SAMPLE_QUOTE.items() if k != "type"}


def archive(spark, rows):
    """Archive rows from (seq, feed, status, body) tuples, fetched a second apart."""
    return spark.createDataFrame(
        [(seq, feed, "req", at(0, seq), status, body) for seq, feed, status, body in rows], schemas.API_RESPONSES
    )


def envelope(*records):
    return json.dumps({"data": list(records), "timestamp": 1717408805000})


def test_keep_and_fail_are_complementary(spark):
    # Made-up fetch outcomes, including broken bodies.
    rows = [
        (1, "assets", 200, envelope(ASSET)),
        (2, "assets", None, None),
        (3, "assets", 429, '{"error": "slow down"}'),
        (4, "assets", 200, "<html>oops</html>"),
        (5, "assets", 200, ""),
        (6, "rates", 200, json.dumps(SAMPLE_RATE)),
        (7, "rates", 503, "<html>down</html>"),
        (8, "rates", 200, '{"amount": 1'),
        (9, "assets", 200, "[1]"),
    ]
    df = archive(spark, rows)
    kept = {r.seq for r in keep_successful(df).collect()}
    failed = {r.seq: r.reason for r in failed_responses(df).collect()}
    assert kept == {1, 6}
    assert failed == {2: "no_response", 3: "http_error", 4: "not_json", 5: "not_json", 7: "http_error", 8: "not_json", 9: "not_json"}


def test_empty_or_missing_data_gives_no_record_and_no_error(spark):
    rows = [(1, "assets", 200, '{"data": []}'), (2, "assets", 200, '{"timestamp": 1}'), (3, "assets", 200, '{"data": 5}')]
    df = archive(spark, rows)
    assert first_assets(df).count() == 0
    assert all_assets(df).count() == 0
    assert quote_messages(df).count() == 0


def test_all_assets_numbers_positions(spark):
    second = dict(ASSET, id="ether", symbol="ETH")
    df = archive(spark, [(1, "assets", 200, envelope(ASSET, second))])
    rows = sorted((r.position, r.asset_id) for r in all_assets(df).collect())
    assert rows == [(1, "testcoin"), (2, "ether")]
    assert [r.asset_id for r in first_assets(df).collect()] == ["testcoin"]


def test_quote_ingest_round_trip(spark):
    decoy = dict(ASSET, id="decoy", explorer="https://example.invalid", maxSupply=None)
    df = archive(spark, [(1, "assets", 200, envelope(dict(ASSET, maxSupply=None, extra="kept"), decoy))])
    messages = quote_messages(df).withColumn("timestamp", F.lit(None).cast("timestamp"))
    (msg,) = messages.collect()
    assert (msg.topic, msg.partition, msg.offset) == ("asset_quotes", 0, 1)
    body = json.loads(msg.value)
    assert body["type"] == "cryptocurrency" and body["timestamp"] == "2024-06-03T10:00:01.000000"
    assert body["extra"] == "kept" and "maxSupply" in body and body["maxSupply"] is None
    typed = type_quotes(messages.select("topic", "partition", "offset", "timestamp", "value")).collect()[0]
    record = first_assets(df).collect()[0]
    for col in ["asset_id", "rank", "symbol", "name", *schemas.MEASURES]:
        assert typed[col] == record[col], col
    assert typed.timestamp == record.fetched_at


def test_rate_ingest_round_trip(spark):
    body = dict(SAMPLE_RATE, rates={"IDR": 16000.5, "SGD": "1.35", "X": "x"})
    body.pop("type")
    df = archive(spark, [(4, "rates", 200, json.dumps(body)), (5, "rates", 200, '{"amount": 1, "base": "USD"}')])
    messages = rate_messages(df).withColumn("timestamp", F.lit(None).cast("timestamp"))
    assert messages.count() == 2
    typed = {r.offset: r for r in type_rates(messages.select("topic", "partition", "offset", "timestamp", "value")).collect()}
    bodies = {r.seq: r for r in rate_bodies(df).collect()}
    for seq in (4, 5):
        for col in ["amount", "base", "rate_date", "rates"]:
            assert typed[seq][col] == bodies[seq][col], (seq, col)
        assert typed[seq].type == "exchange_rate"
        assert typed[seq].timestamp == bodies[seq].fetched_at
    assert typed[4].rates == {"IDR": 16000.5, "SGD": 1.35, "X": None}


def test_a_body_that_repeats_a_key_counts_as_successful(spark, scratch):
    path = tempfile.mkdtemp(prefix="archive-", dir=scratch) + "/api_responses.parquet"
    # Made-up bodies: one repeats a key, one isn't JSON.
    archive(spark, [(1, "rates", 200, '{"a":1,"a":2}'), (2, "rates", 200, '{"a":1,')]).write.parquet(path)
    responses = read_api_responses(spark, path)
    assert [r.seq for r in keep_successful(responses).collect()] == [1]
    assert [(r.seq, r.reason) for r in failed_responses(responses).collect()] == [(2, "not_json")]

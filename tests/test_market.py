"""Small made-up logs for missed messages, message fields and price movements."""

from __future__ import annotations

import datetime as dt
import math

from quoteflow.operators import market, message_fields, missed_messages
from quoteflow.sources.readers import accept_repeated_keys

from .rows import DAY, at, log_df

COMMITS = "group_id string, topic string, partition int, offset long, committed_at timestamp"


def test_missed_messages_follow_the_commits(spark):
    """Twenty messages a minute apart, kept for five minutes; the second partition is never committed."""
    log = log_df(spark, [("fx_rates", p, i, at(i, 0), b"{}") for p in (0, 1) for i in range(20)] + [("fx_rates", 0, 3, at(3, 0), b"{}")])
    made = [
        ("board", "fx_rates", 0, 4, at(6, 0)),  # reads 1 to 3 in time, but 0 expired a minute before
        ("board", "fx_rates", 0, 4, at(6, 0)),
        ("board", "fx_rates", 0, 2, at(7, 0)),  # a rewind takes nothing back
        ("board", "fx_rates", 0, 99, at(15, 0)),  # beyond the end of the log; 4 to 9 expired before
        ("other", "asset_quotes", 0, 1, at(1, 0)),
    ]
    missed = missed_messages(log, spark.createDataFrame(made, COMMITS), "5 minutes").collect()
    found = sorted((r.group_id, r.partition, r.offset) for r in missed)
    assert found == [("board", 0, i) for i in (0, 4, 5, 6, 7, 8, 9)] + [("board", 1, i) for i in range(15)]
    assert all(r.expired_at - r.timestamp == dt.timedelta(minutes=5) for r in missed)
    assert missed_messages(log.limit(0), spark.createDataFrame(made, COMMITS)).count() == 0
    assert missed_messages(log, spark.createDataFrame([], COMMITS)).count() == 0


def test_fields_keep_their_written_type(spark):
    values = [b'{"a":1,"a":"1","b":null}', b'{"a":1.5,"B ":[1],"c":{"d":1}}', b'{"a":1e300,"c":true}', b"{}", b"[1]", b"{oops", b"\xff", None]
    log = log_df(spark, [("t", 0, i, at(0, i), v) for i, v in enumerate(values)] + [("t", 0, 0, at(0, 0), values[0])])
    accept_repeated_keys(spark)
    rows = message_fields(log, {"t": ["a", "b"], "u": ["z"]}).collect()
    found = {(r.field, r.json_type): (r.messages, r.known) for r in rows}
    assert found == {
        ("a", "string"): (1, True), ("a", "number"): (2, True), ("a", "absent"): (1, True), ("b", "null"): (1, True), ("b", "absent"): (3, True),
        ("B ", "array"): (1, False), ("c", "object"): (1, False), ("c", "boolean"): (1, False),
    }
    assert math.isclose(sum(r.share for r in rows if r.field == "a"), 1)


def test_correlation_needs_shared_hours_and_movement(spark):
    prices = {"up": [1, 2, 3, 5, 9], "down": [1, 1 / 2, 1 / 3, 1 / 5, 1 / 9], "flat": [2, 2, 2, 2, 2], "late": [None, None, 1, 2, 3]}
    quotes = [
        (0, i, DAY + dt.timedelta(hours=i), asset, float(price)) for asset, series in prices.items() for i, price in enumerate(series) if price is not None
    ]
    closes = market.hourly_closes(spark.createDataFrame(quotes, "partition int, offset long, timestamp timestamp, asset_id string, price_usd double"))
    found = {(r.asset_a, r.asset_b): (r.hours, r.correlation) for r in market.return_correlations(market.hourly_returns(closes)).collect()}
    assert set(found) == {("down", "up"), ("down", "flat"), ("flat", "up")}
    assert math.isclose(found["down", "up"][1], -1) and found["down", "flat"] == found["flat", "up"] == (4, None)


def test_currency_effect_splits_the_change(spark):
    rows = [("b", at(0, 0), "x", 2.0, 10.0), ("a", at(0, 0), "x", 1.0, 10.0), ("c", at(5, 0), "x", 3.0, 5.0), ("d", at(9, 0), "x", 4.0, None),
            ("e", at(9, 0), "x", float("nan"), 5.0), ("f", at(9, 0), None, 4.0, 5.0)]
    history = spark.createDataFrame(rows, "id string, timestamp timestamp, asset_id string, price_usd double, exchange_rate double")
    assert [tuple(r) for r in market.currency_effect(history).collect()] == [("x", DAY.date(), 10.0, 15.0, 1.5, 3.0, 0.5)]

"""Builders for small hand-made message-log and archive rows.

All market data built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from quoteflow import schemas

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 6, 3, tzinfo=UTC)

# A quote and a rate with the keys of the two feeds. Asset and numbers are made up for the tests.
SAMPLE_QUOTE = {
    "id": "testcoin",
    "rank": "7",
    "symbol": "TSTC",
    "name": "Testcoin",
    "supply": "1200300.5000000000000000",
    "maxSupply": "5000000.0000000000000000",
    "marketCapUsd": "3000751.2500000000000000",
    "volumeUsd24Hr": "40100.7500000000000000",
    "priceUsd": "2.5000000000000000",
    "changePercent24Hr": "-0.1250000000000000",
    "vwap24Hr": "2.4375000000000000",
    "type": "cryptocurrency",
}
SAMPLE_RATE = {"amount": 1.0, "base": "USD", "date": "2024-06-03", "rates": {"NOK": 10.4375}, "type": "exchange_rate"}


def at(minute: int, second: float) -> dt.datetime:
    """10:mm:ss on the test day, UTC."""
    return DAY + dt.timedelta(hours=10, minutes=minute, seconds=second)


def iso(t: dt.datetime) -> str:
    return t.astimezone(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


def quote(t: dt.datetime | None, **changes) -> bytes:
    body = dict(SAMPLE_QUOTE, **changes)
    if t is not None:
        body["timestamp"] = iso(t)
    return json.dumps(body).encode()


def rate(t: dt.datetime | None, **changes) -> bytes:
    body = dict(SAMPLE_RATE, **changes)
    if t is not None:
        body["timestamp"] = iso(t)
    return json.dumps(body).encode()


def log_df(spark, rows):
    """feed_log rows from (topic, partition, offset, log_time, value) tuples."""
    return spark.createDataFrame(rows, schemas.FEED_LOG)


def quotes_log(spark, values, start_offset: int = 0, log_time: dt.datetime | None = None):
    t = log_time or at(30, 0)
    return log_df(spark, [(schemas.QUOTE_TOPIC, 0, start_offset + i, t, v) for i, v in enumerate(values)])


def rates_log(spark, values, start_offset: int = 0, log_time: dt.datetime | None = None):
    t = log_time or at(30, 0)
    return log_df(spark, [(schemas.RATE_TOPIC, 0, start_offset + i, t, v) for i, v in enumerate(values)])

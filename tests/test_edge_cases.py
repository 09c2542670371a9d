"""Hand-written edge cases for decoding, pairing and latest values."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions import stable_id
from quoteflow.operators import (
    history_rows,
    pairing_gaps,
    select_feed,
    label_messages,
    type_quotes,
    type_rates,
)
from quoteflow.plans.inputs import history_pairs
from quoteflow.sources import ensure_table, read_price_history

from .rows import at, log_df, quote, quotes_log, rate, rates_log


def pairs(spark, quote_values, rate_values, currency="IDR"):
    quotes = type_quotes(quotes_log(spark, quote_values))
    rates = type_rates(rates_log(spark, rate_values))
    return history_rows(history_pairs(quotes, rates, currency=currency)).collect()


def test_sample_pair(spark):
    rows = pairs(spark, [quote(at(0, 5))], [rate(at(0, 20))], currency="NOK")
    assert len(rows) == 1
    r = rows[0]
    assert r.timestamp == at(0, 0).replace(tzinfo=None)
    assert (r.price_usd, r.supply, r.market_cap_usd, r.exchange_rate) == (2.5, 1200300.5, 3000751.25, 10.4375)


def test_missing_currency_keeps_row_with_null_rate(spark):
    rows = pairs(spark, [quote(at(0, 5))], [rate(at(0, 20))], currency="IDR")
    assert len(rows) == 1 and rows[0].exchange_rate is None


def test_minute_boundary_does_not_pair(spark):
    assert pairs(spark, [quote(at(0, 59.999999))], [rate(at(1, 0))]) == []


def test_fan_out_gives_every_pair_with_distinct_ids(spark):
    rows = pairs(spark, [quote(at(0, 5)), quote(at(0, 5))], [rate(at(0, 10)), rate(at(0, 20)), rate(at(0, 30))])
    assert len(rows) == 6
    assert len({r.id for r in rows}) == 6


def test_timestamp_without_fraction_parses(spark):
    value = quote(None, timestamp="2024-06-03T10:00:05")
    row = type_quotes(quotes_log(spark, [value])).collect()[0]
    assert row.timestamp == at(0, 5).replace(tzinfo=None)


def test_unparsable_or_zoned_timestamps_are_null(spark):
    values = [quote(None, timestamp=t) for t in ["2024-06-03", "2024-06-03T10:00:05Z", "yesterday", ""]]
    values.append(quote(None))
    rows = type_quotes(quotes_log(spark, values)).collect()
    assert len(rows) == 5 and all(r.timestamp is None for r in rows)


def test_no_time_never_pairs(spark):
    assert pairs(spark, [quote(None)], [rate(None)]) == []


def test_bad_number_is_null_and_row_stays(spark):
    rows = pairs(spark, [quote(at(0, 5), priceUsd="n/a")], [rate(at(0, 20))])
    assert len(rows) == 1 and rows[0].price_usd is None


def test_number_forms(spark):
    texts = ["1.5e3", "-2", ".5", "1.", "n/a", "", " 1", "1.5d", "Infinity", "0x10"]
    values = [quote(at(0, 5), priceUsd=t) for t in texts] + [quote(at(0, 5), priceUsd=None)]
    rows = sorted(type_quotes(quotes_log(spark, values)).collect(), key=lambda r: r.offset)
    assert [r.price_usd for r in rows] == [1500.0, -2.0, 0.5, 1.0, None, None, None, None, None, None, None]


def test_bad_sibling_rate_does_not_hide_idr(spark):
    rows = pairs(spark, [quote(at(0, 5))], [rate(at(0, 20), rates={"SGD": "x", "IDR": 16000})])
    assert rows[0].exchange_rate == 16000.0


def test_rate_values_quoted_null_or_bad(spark):
    value = rate(at(0, 20), rates={"A": "12.5", "B": None, "C": "x", "D": 3})
    row = type_rates(rates_log(spark, [value])).collect()[0]
    assert row.rates == {"A": 12.5, "B": None, "C": None, "D": 3.0}


def test_rates_null_absent_or_not_an_object(spark):
    values = [rate(at(0, 20), rates=None), rate(at(0, 20), rates="x"), rate(at(0, 20), rates=[1])]
    rows = type_rates(rates_log(spark, values)).collect()
    assert len(rows) == 3 and all(r.rates is None for r in rows)


def test_malformed_messages_are_set_aside(spark):
    # Deliberately broken message bytes, made up for the test.
    bad = [b"{oops", b"", b"   ", b"[1]", b"null", b"\xff", b'{"id": "\xc3("}', b'{"id": "x", "rank"', None, b'"s"']
    good = [b'  {"id": "x"}\n', b"{}"]
    rows = quotes_log(spark, bad + good)
    labels = {r.offset: r.good for r in label_messages(rows).collect()}
    assert labels == {i: i >= len(bad) for i in range(len(bad) + len(good))}
    assert type_quotes(rows).count() == len(good)


def test_copies_of_a_message_count_once(spark):
    t = at(30, 0)
    rows = log_df(spark, [(schemas.QUOTE_TOPIC, 0, 7, t, quote(at(0, 5)))] * 3 + [(schemas.QUOTE_TOPIC, 0, 8, t, quote(at(0, 5)))])
    assert type_quotes(rows).count() == 2
    assert label_messages(rows).count() == 2


def test_text_is_kept_as_decoded(spark):
    value = quote(at(0, 5), name="  Zwölf  Token ", symbol="btc ")
    row = type_quotes(quotes_log(spark, [value])).collect()[0]
    assert (row.name, row.symbol) == ("  Zwölf  Token ", "btc ")


def test_empty_history_table_reads_back_empty(spark, scratch):
    path = f"{scratch}/edge/empty_history"
    ensure_table(spark, path, schemas.PRICE_HISTORY)
    ensure_table(spark, path, schemas.PRICE_HISTORY)
    df = read_price_history(spark, path)
    assert df.count() == 0
    assert df.columns == schemas.HISTORY_COLUMNS


def test_stable_id_layout(spark):
    row = spark.range(1).select(stable_id(F.lit("asset_quotes"), F.lit(0), F.lit(5)).alias("id")).collect()[0]
    h = hashlib.md5(b"asset_quotes:0:5").hexdigest()
    assert row.id == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_exact_measures_round_half_up_and_overflow(spark):
    texts = [
        "71234.5000000000000000",
        "0.00000000000000005",
        "0.00000000000000004",
        "1.5e-7",
        "1234567890123456789012.5",
        "12345678901234567890123.5",
        "-2.00000000000000015",
        "n/a",
    ]
    values = [quote(at(0, 5), priceUsd=t) for t in texts]
    rows = sorted(type_quotes(quotes_log(spark, values), exact=True).collect(), key=lambda r: r.offset)
    assert [r.price_usd for r in rows] == [
        Decimal("71234.5000000000000000"),
        Decimal("0.0000000000000001"),
        Decimal("0.0000000000000000"),
        Decimal("0.0000001500000000"),
        Decimal("1234567890123456789012.5000000000000000"),
        None,
        Decimal("-2.0000000000000002"),
        None,
    ]


def test_select_feed_matches_exactly(spark):
    values = [quote(at(0, 5), symbol=s) for s in ["BTC", "btc", "BTC ", "ETH"]] + [quote(at(0, 5), symbol=None)]
    quotes = type_quotes(quotes_log(spark, values))
    assert sorted(r.symbol for r in select_feed(quotes, symbol=["BTC", "ETH"]).collect()) == ["BTC", "ETH"]


def test_pairing_gaps_cross_midnight(spark):
    base = dt.datetime(2024, 6, 3, 23, 55, tzinfo=dt.timezone.utc)
    minutes = [0, 1, 4, 10, 11, 60 * 24 + 3]  # 23:55, 23:56, 23:59, 00:05 (+1 day), 00:06, a day later
    rows = [(base + dt.timedelta(minutes=m), 1, 1, 1) for m in minutes]
    rows.append((base + dt.timedelta(minutes=2), 3, 0, 0))
    coverage = spark.createDataFrame(rows, "minute timestamp, quotes long, usd_rates long, pairs long")
    gaps = sorted(pairing_gaps(coverage).collect(), key=lambda r: r.gap_start)
    naive = [(base + dt.timedelta(minutes=m)).replace(tzinfo=None) for m in (2, 3, 5, 9, 12, 60 * 24 + 2)]
    assert [(g.gap_start, g.gap_end, g.minutes) for g in gaps] == [
        (naive[0], naive[1], 2),
        (naive[2], naive[3], 5),
        (naive[4], naive[5], 60 * 24 - 9),
    ]


def test_text_after_the_object_or_number_is_rejected(spark):
    """Deliberately malformed texts, made up for the test."""
    from quoteflow.functions import is_json_message, is_json_object, to_number

    texts = ['{"a":1}}', '{"a":1} {"b":2}', '{"a":1}{oops', '{"a":1},{"b":2}', '{"a":1}]', '{"a":', "null"]
    rows = spark.createDataFrame([(t,) for t in [*texts, ' {"a":{"b":[1]}}\n', "{}"]], "t string")
    good = rows.select(is_json_message(F.col("t").cast("binary")), is_json_object(F.col("t"))).collect()
    assert [tuple(r) for r in good] == [(False, False)] * len(texts) + [(True, True)] * 2
    numbers = spark.createDataFrame([("12\n",), ("12",)], "t string").select(to_number(F.col("t"))).collect()
    assert [r[0] for r in numbers] == [None, 12.0]

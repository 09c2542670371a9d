"""Properties of pairing, ids and the ingest encoding, on generated inputs.

All generated quotes, rates and records are made up for the tests.
"""

from __future__ import annotations

import collections
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteflow import schemas
from quoteflow.operators import first_assets, history_rows, quote_messages, type_quotes, type_rates
from quoteflow.plans.inputs import history_pairs

from .rows import at, log_df, quote, rate

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# (minute, second) event times within a few minutes, None for a missing time.
times = st.one_of(st.none(), st.tuples(st.integers(0, 3), st.integers(0, 59)))


def _log(spark, quote_times, rate_times):
    rows = []
    for i, t in enumerate(quote_times):
        rows.append((schemas.QUOTE_TOPIC, i % 3, i, at(30, 0), quote(None if t is None else at(*t))))
    for i, t in enumerate(rate_times):
        rows.append((schemas.RATE_TOPIC, i % 2, i, at(30, 0), rate(None if t is None else at(*t))))
    return log_df(spark, rows)


def _pairs(log, parts):
    log = log.repartition(parts)
    quotes = type_quotes(log.where(log.topic == schemas.QUOTE_TOPIC))
    rates = type_rates(log.where(log.topic == schemas.RATE_TOPIC))
    return history_rows(history_pairs(quotes, rates))


@SETTINGS
@given(st.lists(times, max_size=12), st.lists(times, max_size=6))
def test_pair_count_is_sum_of_products(spark, quote_times, rate_times):
    q = collections.Counter(t[0] for t in quote_times if t is not None)
    r = collections.Counter(t[0] for t in rate_times if t is not None)
    expected = sum(q[m] * r[m] for m in q)
    rows = _pairs(_log(spark, quote_times, rate_times), 3).collect()
    assert len(rows) == expected
    assert len({x.id for x in rows}) == expected


@SETTINGS
@given(st.lists(times, min_size=1, max_size=10), st.lists(times, min_size=1, max_size=5))
def test_ids_do_not_depend_on_partitioning(spark, quote_times, rate_times):
    log = _log(spark, quote_times, rate_times)
    one = sorted(tuple(r) for r in _pairs(log, 1).collect())
    many = sorted(tuple(r) for r in _pairs(log, 7).collect())
    assert one == many


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
number_text = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=16, min_value=-1e12, max_value=1e12).map(str),
    st.sampled_from(["n/a", "", "1.5e-7", "2E+3"]),
    st.none(),
)


@SETTINGS
@given(
    st.lists(
        st.fixed_dictionaries(
            {"id": text, "symbol": text, "name": text, "priceUsd": number_text, "supply": number_text,
             "rank": st.one_of(st.integers(1, 500).map(str), st.none())}
        ),
        min_size=1,
        max_size=4,
    )
)
def test_ingest_then_decode_gives_the_record_back(spark, records):
    archive = spark.createDataFrame(
        [(i, "assets", "req", at(0, i), 200, json.dumps({"data": [rec], "timestamp": 0})) for i, rec in enumerate(records)],
        schemas.API_RESPONSES,
    )
    log = spark.createDataFrame(
        [(m.topic, m.partition, m.offset, at(30, 0), bytes(m.value)) for m in quote_messages(archive).collect()],
        schemas.FEED_LOG,
    )
    decoded = {r.offset: r for r in type_quotes(log).collect()}
    expected = {r.seq: r for r in first_assets(archive).collect()}
    assert decoded.keys() == expected.keys()
    for seq, want in expected.items():
        got = decoded[seq]
        for col in ("asset_id", "symbol", "name", "rank", "price_usd", "supply"):
            assert got[col] == want[col], (col, got[col], want[col])
        assert got.timestamp == want.fetched_at

"""Price forecasts on made-up price series and on the landed log."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quoteflow.operators import forecast
from quoteflow.plans import history_jobs, inputs

CLOSES = "asset_id string, hour_no long, close double"


def waves(hours: int) -> list[tuple[str, int, float]]:
    """Prices that swing every seven hours, each asset in its own rhythm; every fifth hour of one asset is missing."""
    return [
        (f"asset {a}", h, (a + 1) * math.exp(0.1 * math.sin(2 * math.pi * h / 7 + a))) for a in range(12) for h in range(hours) if a or h % 5
    ]


def forecast_rows(spark, rows: list, coming: int) -> dict:
    table = forecast.with_changes(spark.createDataFrame(rows, CLOSES).repartition(3), coming)
    return {(r.asset_id, int(r.hour.timestamp()) // 3600): r for r in forecast.forecasts(table).collect()}


def test_forecasts_beat_the_last_price(spark):
    found = forecast_rows(spark, waves(60), 60)
    late = [r for (_, hour), r in found.items() if 40 <= hour < 60]
    missed, still = (sum(abs(math.log(getattr(r, name) / r.actual)) for r in late) for name in ("forecast", "last_price"))
    assert missed < 0.3 * still
    assert sum(r.actual is None for r in found.values()) == 12 and all(("asset 3", h) in found for h in range(1, 61)) and ("asset 3", 0) not in found


def test_later_prices_never_change_a_forecast(spark):
    rows = waves(40)
    before = forecast_rows(spark, [r for r in rows if r[1] < 30], 30)
    after = forecast_rows(spark, [(a, h, p * (1 if h < 30 else 50)) for a, h, p in rows], 40)
    assert all(after[key].forecast == r.forecast and after[key].last_price == r.last_price for key, r in before.items() if key in after)
    assert len(before.keys() & after.keys()) > 300


def test_extreme_prices_give_usable_forecasts(spark):
    rows = [("jumps", h, 1e308 if h % 2 else 5e-324) for h in range(30)] + [("once", 3, 2.0), ("rises", 1, 1e308), ("rises", 2, 1.7e308)]
    found = forecast_rows(spark, rows, 30)
    assert all(0 < r.forecast < math.inf for r in found.values())
    assert found["once", 30].last_price == 2.0 and ("once", 3) not in found
    assert forecast_rows(spark, [], 0) == {}


def test_hours_and_prices_of_the_log(spark, sf001):
    """Every hour of an asset but its first, and the coming one, with the last prices before and within it."""
    quotes = inputs.typed_quotes(spark, sf001).where("asset_id is not null and timestamp is not null and price_usd > 0 and price_usd < double('inf')")
    last: dict[str, dict[int, tuple]] = {}
    for r in quotes.select("asset_id", F.unix_micros("timestamp").alias("t"), "partition", "offset", "price_usd").collect():
        hours = last.setdefault(r.asset_id, {})
        hours[r.t // 3_600_000_000] = max(hours.get(r.t // 3_600_000_000, ()), tuple(r[1:]))
    coming = max(h for hours in last.values() for h in hours) + 1
    expected = set()
    for asset, hours in last.items():
        known = sorted(hours)
        expected |= {(asset, h, hours[b][-1], hours[h][-1]) for b, h in zip(known, known[1:])} | {(asset, coming, hours[known[-1]][-1], None)}
    found = history_jobs.price_forecast(spark, sf001).collect()
    assert {(r.asset_id, int(r.hour.timestamp()) // 3600, r.last_price, r.actual) for r in found} == expected and len(found) == len(expected)

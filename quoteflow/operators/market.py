"""Market figures from typed quotes: last known rates, candles, market shares, and how prices move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import time_bucket
from quoteflow.operators.lateness import with_running_max
from quoteflow.operators.pairing import rate_for, usd_rates

HOUR_MICROS = 3_600_000_000
#: What a quote keeps beside its last known rate.
QUOTE_COLUMNS = ("partition", "offset", "timestamp", "asset_id", "price_usd", "supply", "market_cap_usd")


def hour_number(time: Column | str) -> Column:
    """Hours since 1970 (UTC) of an instant."""
    return F.floor(F.unix_micros(time) / HOUR_MICROS).cast("long")


def quotes_and_rates(quotes: DataFrame, rates: DataFrame, currency: str = "IDR") -> DataFrame:
    """Quotes and the USD rates of ``currency`` as one narrow table; ``rate`` is NULL on quotes."""
    value = rate_for(F.col("rates"), currency)
    given = usd_rates(rates).where(F.col("timestamp").isNotNull() & value.isNotNull())
    rate = F.struct("timestamp", "partition", "offset", value.alias("value")).alias("rate")
    return quotes.select(*QUOTE_COLUMNS).unionByName(given.select("timestamp", "partition", "offset", rate), allowMissingColumns=True)


def with_last_rate(events: DataFrame) -> DataFrame:
    """Each quote of :func:`quotes_and_rates` with the latest rate that isn't after it.

    ``exchange_rate`` and ``rate_timestamp`` are NULL where no rate comes before
    the quote, or the quote has no event time.  At equal times the rate counts.
    """
    is_quote = F.col("rate").isNull()
    timed = events.where(F.col("timestamp").isNotNull()).withColumn("is_quote", is_quote)
    found = with_running_max(timed, F.col("rate"), "timestamp", ("timestamp", "is_quote"), "last").where("is_quote")
    untimed = events.where(is_quote & F.col("timestamp").isNull())
    rows = found.select(*QUOTE_COLUMNS, "last").unionByName(untimed.select(*QUOTE_COLUMNS), allowMissingColumns=True)
    return rows.select(*QUOTE_COLUMNS, F.col("last.value").alias("exchange_rate"), F.col("last.timestamp").alias("rate_timestamp"))


def hourly_market_caps(quotes: DataFrame) -> DataFrame:
    """The last market value of each asset in each hour that has a quote of it."""
    cap = F.col("market_cap_usd")
    valid = quotes.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull() & (cap > 0) & (cap < float("inf")))
    last = F.max_by("market_cap_usd", F.struct("timestamp", "partition", "offset"))
    return valid.groupBy(hour_number("timestamp").alias("hour_no"), "asset_id").agg(last.alias("market_cap_usd"))


def market_shares(caps: DataFrame) -> DataFrame:
    """Each asset's share of the total market value, per hour, from :func:`hourly_market_caps`.

    An asset keeps its last value in later hours.  Hours without any quote have no
    rows, so the hours are numbered in order (one row per hour), and each value is
    repeated up to the number at which the asset's next one begins.
    """
    hours = caps.select("hour_no").distinct().withColumn("n", F.row_number().over(Window.orderBy("hour_no")))
    following = F.lead("n").over(Window.partitionBy("asset_id").orderBy("n"))
    spans = caps.join(hours, "hour_no").withColumn("next_n", following)
    until = F.coalesce(F.col("next_n") - 1, F.lit(hours.count()))
    filled = spans.select("asset_id", "market_cap_usd", F.explode(F.sequence("n", until)).alias("n"))
    totals = filled.groupBy("n").agg(F.sum("market_cap_usd").alias("total")).join(hours, "n")
    return filled.join(totals, "n").select(
        F.timestamp_micros(F.col("hour_no") * HOUR_MICROS).alias("hour"),
        "asset_id",
        "market_cap_usd",
        (F.col("market_cap_usd") / F.col("total")).alias("share"),
    )


def candles(quotes: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price per asset and hour, and the number of quotes."""
    order = F.struct("timestamp", "partition", "offset")
    return quotes.groupBy("asset_id", time_bucket(F.col("timestamp"), "1 hour").alias("hour")).agg(
        F.min_by("price_usd", order).alias("open"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.max_by("price_usd", order).alias("close"),
        F.count("*").alias("quotes"),
    )


def priced(quotes: DataFrame) -> DataFrame:
    """The quotes with an asset, an event time, and a finite price above 0."""
    price = F.col("price_usd")
    return quotes.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull() & (price > 0) & (price < float("inf")))


def hourly_closes(quotes: DataFrame) -> DataFrame:
    """The last price of each asset in each hour that has a quote of it."""
    last = F.max_by("price_usd", F.struct("timestamp", "partition", "offset"))
    return priced(quotes).groupBy("asset_id", hour_number("timestamp").alias("hour_no")).agg(last.alias("close"))


def hourly_returns(closes: DataFrame) -> DataFrame:
    """The logarithm of each close of :func:`hourly_closes` over the one in the hour just before, where there is one."""
    by_time = Window.partitionBy("asset_id").orderBy("hour_no")
    steps = closes.select("asset_id", "hour_no", "close", F.lag("hour_no").over(by_time).alias("last_no"), F.lag("close").over(by_time).alias("last"))
    return steps.where("last_no = hour_no - 1").select("asset_id", "hour_no", F.ln(F.col("close") / F.col("last")).alias("change"))


def return_correlations(returns: DataFrame, min_hours: int = 3) -> DataFrame:
    """The correlation of the returns of every two assets that share at least ``min_hours`` hours.

    Returns meet on their hour, where each asset has one, and are summed up per pair
    before they are shuffled.  ``correlation`` is NULL where all returns of either
    asset are equal.
    """
    left = returns.select("hour_no", F.col("asset_id").alias("asset_a"), F.col("change").alias("a"))
    right = returns.select("hour_no", F.col("asset_id").alias("asset_b"), F.col("change").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    pairs = left.join(right, "hour_no").where("asset_a < asset_b").groupBy("asset_a", "asset_b")
    return pairs.agg(F.count("*").alias("hours"), F.when(varies, bounded).alias("correlation")).where(F.col("hours") >= min_hours)


def currency_effect(history: DataFrame) -> DataFrame:
    """Per asset and UTC day, how far the price and the exchange rate each moved the local price.

    Takes history rows with their asset.  Each change is the day's last value over its
    first; rows without a finite price and rate above 0 don't count.
    """
    rate = F.col("exchange_rate")
    rows = priced(history).where((rate > 0) & (rate < float("inf")))
    values, order = F.struct("price_usd", "exchange_rate"), F.struct("timestamp", "id")
    ends = rows.groupBy("asset_id", F.to_date("timestamp").alias("day")).agg(
        F.min_by(values, order).alias("first"), F.max_by(values, order).alias("last")
    )
    first, last = (F.col(f"{end}.price_usd") * F.col(f"{end}.exchange_rate") for end in ("first", "last"))
    return ends.select(
        "asset_id",
        "day",
        first.alias("first_local"),
        last.alias("last_local"),
        (last / first).alias("local_change"),
        (F.col("last.price_usd") / F.col("first.price_usd")).alias("price_change"),
        (F.col("last.exchange_rate") / F.col("first.exchange_rate")).alias("rate_change"),
    )

"""Pairing quotes with exchange rates stamped in the same time bucket.

The pairing is an inner equi-join on the bucket (by default the UTC minute):
m quotes and n rates in a bucket give m x n rows, a bucket with one side
only gives nothing, and no rate is carried forward.  The bucket is built
with ``window()``, which keeps the event-time marker of a watermarked column,
so the same join releases its state on a stream.

Scale: every row of a bucket meets in one join task.  On tables, adaptive
execution splits an oversized bucket (skew join) and turns the join into a
broadcast when the rate side proves small at run time.  Streams get no such
help, so ``salt`` spreads each bucket's quotes over that many tasks and
copies each rate to all of them; every pair is still produced exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions import duration_micros, stable_id

QUOTE_KEEP = ("asset_id", "symbol", "price_usd", "supply", "market_cap_usd")


def usd_rates(rates: DataFrame, base: str = "USD", amount: float = 1.0) -> DataFrame:
    """Rate messages quoted from ``base`` for ``amount`` units."""
    return rates.where((F.col("base") == base) & (F.col("amount") == amount))


def quote_side(
    quotes: DataFrame, topic: str = schemas.QUOTE_TOPIC, keep: Sequence[str | Column] = QUOTE_KEEP
) -> DataFrame:
    """Narrow a typed quote table to what a pair needs; rows without event time never pair."""
    return quotes.where(F.col("timestamp").isNotNull()).select(
        F.lit(topic).alias("quote_topic"),
        F.col("partition").alias("quote_partition"),
        F.col("offset").alias("quote_offset"),
        F.col("timestamp").alias("quote_time"),
        *keep,
    )


def rate_side(
    rates: DataFrame, topic: str = schemas.RATE_TOPIC, keep: Sequence[str | Column] = ("rates",)
) -> DataFrame:
    """Narrow a typed rate table to what a pair needs; rows without event time never pair."""
    return rates.where(F.col("timestamp").isNotNull()).select(
        F.lit(topic).alias("rate_topic"),
        F.col("partition").alias("rate_partition"),
        F.col("offset").alias("rate_offset"),
        F.col("timestamp").alias("rate_time"),
        *keep,
    )


def bucket_join(
    quotes: DataFrame,
    rates: DataFrame,
    bucket: str = "1 minute",
    on: Sequence[str] = (),
    salt: int = 1,
) -> DataFrame:
    """Inner join of ``quote_side`` and ``rate_side`` rows on their time bucket.

    Output: the columns of both sides plus ``timestamp``, the bucket start.
    """
    if quotes.isStreaming or rates.isStreaming:
        # window() keeps the watermark's event-time marker, which lets the
        # stream-stream join release a bucket's state once it is too late.
        # Copies of a message are dropped here, while a message is one narrow row; their
        # positions are released together with the bucket.
        q = quotes.withColumn("_bucket", F.window("quote_time", bucket))
        q = q.dropDuplicates(["_bucket", "quote_partition", "quote_offset"])
        r = rates.withColumn("_bucket", F.window("rate_time", bucket))
        r = r.dropDuplicates(["_bucket", "rate_partition", "rate_offset"])
        start = F.col("_bucket.start")
    else:
        # On tables a BIGINT bucket number is cheaper to hash and sort than the window struct.
        width = duration_micros(bucket)
        q = quotes.withColumn("_bucket", F.floor(F.unix_micros("quote_time") / width))
        r = rates.withColumn("_bucket", F.floor(F.unix_micros("rate_time") / width))
        start = F.timestamp_micros(F.col("_bucket") * width)
    keys = ["_bucket", *on]
    if salt > 1:
        q = q.withColumn("_salt", F.pmod(F.xxhash64("quote_partition", "quote_offset"), F.lit(salt)))
        r = r.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long"))))
        keys.append("_salt")
    # A stream's join gives, for each row of its right side, all matches of the left one;
    # a table's join does so for its left side. Either way a quote's pairs lie together,
    # so that files written from them hardly grow by the quote's repeated values.
    joined = r.join(q, keys, "inner") if q.isStreaming else q.join(r, keys, "inner")
    return joined.withColumn("timestamp", start).drop("_bucket", "_salt")


def with_row_id(df: DataFrame, keys: Sequence[str] | None = None, name: str = "id") -> DataFrame:
    """Give each row an id: the MD5 of its ``keys`` in UUID layout, or a random UUID without keys.

    Ids built from keys that locate a row in the log are stable, so a retried
    write or a replayed micro-batch reproduces them instead of adding new ones.
    """
    if keys is None:
        return df.withColumn(name, F.expr("uuid()"))
    return df.withColumn(name, stable_id(*[F.col(k) for k in keys]))


def pair_id(extra: Column | None = None) -> Column:
    """Stable id of a pair: MD5 of 'qt:qp:qo:rt:rp:ro' (plus an extra part) in UUID layout."""
    parts = [
        F.col("quote_topic"),
        F.col("quote_partition"),
        F.col("quote_offset"),
        F.col("rate_topic"),
        F.col("rate_partition"),
        F.col("rate_offset"),
    ]
    if extra is not None:
        parts.append(extra)
    return stable_id(*parts)


def rate_for(rates: Column, currency: str = "IDR") -> Column:
    """One currency's rate from a rate map, matched exactly; NULL when absent or not numeric."""
    return F.try_element_at(rates, F.lit(currency))


def history_rows(pairs: DataFrame, with_asset: bool = True) -> DataFrame:
    """History rows of pairs whose rate side kept ``exchange_rate``.

    Columns: id, timestamp, [asset_id,] price_usd, supply, market_cap_usd, exchange_rate.
    """
    cols = [pair_id().alias("id"), "timestamp"]
    if with_asset:
        cols.append("asset_id")
    cols += ["price_usd", "supply", "market_cap_usd", "exchange_rate"]
    return pairs.select(*cols)


def history_all_currency_rows(pairs: DataFrame) -> DataFrame:
    """One row per pair and currency of the rate message, id including the currency.

    The rate map travels through the join once and is exploded after it, so
    the shuffle carries one row per rate message, not one per currency.
    """
    exploded = pairs.select("*", F.explode("rates").alias("currency", "exchange_rate"))
    return exploded.select(
        pair_id(F.col("currency")).alias("id"),
        "timestamp",
        "asset_id",
        "currency",
        "price_usd",
        "supply",
        "market_cap_usd",
        "exchange_rate",
    )


def minute_coverage(quotes: DataFrame, rates: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Per time bucket: quote messages, USD rate messages, and the pairs they make.

    Only messages with an event time count; USD rate messages are those that
    take part in pairing.  A bucket with messages on one side only shows 0
    pairs: those are the minutes a history table misses.  Both sides are
    counted with partial aggregation before their shuffle, so a busy minute
    costs one row per task.
    """

    def counts(df: DataFrame, name: str) -> DataFrame:
        timed = df.where(F.col("timestamp").isNotNull())
        return timed.groupBy(F.window("timestamp", bucket).start.alias("minute")).agg(F.count("*").alias(name))

    joined = counts(quotes, "quotes").join(counts(usd_rates(rates), "usd_rates"), "minute", "full_outer")
    filled = joined.fillna(0, ["quotes", "usd_rates"])
    return filled.select("minute", "quotes", "usd_rates", (F.col("quotes") * F.col("usd_rates")).alias("pairs"))


def minute_of_newest(coverage: DataFrame, n: int) -> Column:
    """The latest minute from which on there are ``n`` pairs; the first minute with pairs if there are fewer.

    Input: :func:`minute_coverage` rows.  At most ``n`` of them reach the driver, as
    each holds a pair.
    """
    start = None
    for row in coverage.where("pairs > 0").orderBy(F.desc("minute")).limit(n).select(F.unix_micros("minute"), "pairs").collect():
        start, n = row[0], n - row.pairs
        if n <= 0:
            break
    return F.timestamp_micros(F.lit(start).cast("long"))


def pairing_gaps(coverage: DataFrame) -> DataFrame:
    """Runs of consecutive minutes without a pair, between two minutes that have pairs.

    Input: :func:`minute_coverage` rows.  Output: gap_start (first minute
    without a pair), gap_end (last one), minutes (the run's length),
    last_paired and next_paired (the paired minutes around it).

    Finding each paired minute's successor needs an ordered pass.  It is done
    within each UTC day (one window group per day), and across days through a
    table with one row per day, so no window group grows with the data.
    """
    paired = coverage.where(F.col("pairs") > 0).select(
        (F.unix_seconds(F.col("minute")) / 60).cast("long").alias("m")
    )
    paired = paired.withColumn("day", F.floor(F.col("m") / 1440))
    in_day = Window.partitionBy("day").orderBy("m")
    paired = paired.withColumn("next_in_day", F.lead("m").over(in_day))
    days = paired.groupBy("day").agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"))
    days = days.withColumn("next_day_first", F.lead("first_m").over(Window.orderBy("day")))
    joined = paired.join(days.select("day", "last_m", "next_day_first"), "day")
    following = F.when(F.col("m") == F.col("last_m"), F.col("next_day_first")).otherwise(F.col("next_in_day"))
    steps = joined.select("m", following.alias("next_m")).where(F.col("next_m") - F.col("m") > 1)

    def minute(c: Column) -> Column:
        return F.timestamp_seconds(c * 60)

    return steps.select(
        minute(F.col("m") + 1).alias("gap_start"),
        minute(F.col("next_m") - 1).alias("gap_end"),
        (F.col("next_m") - F.col("m") - 1).alias("minutes"),
        minute(F.col("m")).alias("last_paired"),
        minute(F.col("next_m")).alias("next_paired"),
    )

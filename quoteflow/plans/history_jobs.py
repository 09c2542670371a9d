"""Batch jobs that build, repair and show history tables.

History rows pair one quote with one USD rate message of the same UTC
minute.  Ids are MD5 hashes of the two messages' log positions, so reruns,
retries and streams all produce the same id for the same pair.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions import to_wall_clock
from quoteflow.functions.ids import pack_id, unpack_id
from quoteflow.operators import (
    converted_history,
    dedup_history,
    history_all_currency_rows,
    history_rows,
    history_view as history_view_op,
    metric_series,
    newest_first,
    with_day,
    with_high_mark,
)
from quoteflow.operators import forecast, market, pairing
from quoteflow.plans import inputs
from quoteflow.plans.output import out_dir, read_back, staged
from quoteflow.sources import ensure_table, insert_new_keys, merge_rows, replace, sync_partitions, upsert_by_key
from quoteflow.sources.sinks import append_direct, compare_partitions, differing, fill_empty
from quoteflow.sources.targets import Target, deliver

HISTORY_DAY_SCHEMA = schemas.HISTORY_DAY
ASSET_HISTORY_SCHEMA = schemas.ASSET_HISTORY_DAY


def paired_history(spark: SparkSession, data_dir: str, with_asset: bool = True) -> DataFrame:
    """History rows of every quote and USD rate message of the same minute in the log."""
    pairs = inputs.history_pairs(inputs.typed_quotes(spark, data_dir), inputs.typed_rates(spark, data_dir))
    return history_rows(pairs, with_asset=with_asset)


def add_history(spark: SparkSession, rows: DataFrame, path: str, schema) -> DataFrame:
    """Write rows to the day-partitioned table by id, and return the rows of this run.

    The table is created if absent, and rows of other ids stay.  An id that the table
    holds with other values on the same day is replaced; only such days are written
    again.  Days that the table lacks get their rows straight from ``rows``, and days
    that it holds exactly are left alone.  Rows of other days are computed once, into a
    folder of their own beside the table.  Each id must occur once in ``rows``.
    """
    ensure_table(spark, path, schema, ["day"])
    rows = with_day(rows).select(schema.fieldNames())
    if fill_empty(spark, rows, path, schema, ["day"]) is not None:
        return spark.read.schema(schema).parquet(path).drop("day")
    lacking, equal, other = compare_partitions(rows, spark.read.schema(schema).parquet(path), "day")
    if lacking:
        append_direct(rows.where(F.col("day").isin(lacking)), path, ["day"])
    whole = spark.read.schema(schema).parquet(path).where(F.col("day").isin(lacking + equal))
    if not other:
        return whole.drop("day")
    run = f"{path}_runs/{uuid.uuid4().hex}"
    rows.where(F.col("day").isin(other)).write.parquet(run)
    written = spark.read.schema(schema).parquet(run)
    added = insert_new_keys(spark, written, path, schema, "id", "day", order_col="timestamp")
    if added < written.count():
        stored = spark.read.schema(schema).parquet(path).where(F.col("day").isin(other))
        changed = differing(written, stored, "id")
        upsert_by_key(spark, changed, path, schema, "id", "day", f"{run}-changed")
    return spark.read.schema(schema).parquet(path).where(F.col("day").isin(lacking + equal)).unionByName(written).drop("day")


def history_batch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pair each quote with each USD rate message of its minute and write the pairs as history.

    The table form of the stream job, and its backfill: a rerun replaces its own rows
    and keeps all others.
    """
    path = out_dir(spark, data_dir, "history_batch", out)
    return add_history(spark, paired_history(spark, data_dir), path, ASSET_HISTORY_SCHEMA).select(*schemas.ASSET_HISTORY_COLUMNS)


def history_export(
    spark: SparkSession, data_dir: str, format: str = "parquet", options: Mapping[str, str] | None = None, out: str | None = None
) -> DataFrame:
    """Deliver the paired history to a target named by format and options, and return this run's rows from there.

    The target's other rows stay, and delivering the same rows again adds nothing.
    """
    location = out_dir(spark, data_dir, f"history_export/{format}", out)
    place = ("partition", "offset", "timestamp")
    quotes = staged(inputs.typed_quotes(spark, data_dir).select(*place, *pairing.QUOTE_KEEP), data_dir, "history_export_rows")
    rates = staged(inputs.typed_rates(spark, data_dir).select(*place, "base", "amount", "rates"), data_dir, "history_export_rows")
    return deliver(history_rows(inputs.history_pairs(quotes, rates)), Target(format, location, options or {}))


def single_asset_history(
    spark: SparkSession, data_dir: str, symbol: str = "OARN", out: str | None = None
) -> DataFrame:
    """The tracked asset's quotes beside the USD to IDR rate of the same minute.

    ``symbol`` is matched exactly.  Rows are appended to the history table at
    ``out``; the rows of this run are returned.
    """
    path = out_dir(spark, data_dir, "single_asset_history", out)
    quotes = inputs.typed_quotes(spark, data_dir)
    quotes = quotes.where(F.col("symbol") == symbol)
    pairs = inputs.history_pairs(quotes, inputs.typed_rates(spark, data_dir))
    rows = history_rows(pairs, with_asset=False)
    return add_history(spark, rows, path, HISTORY_DAY_SCHEMA).select(*schemas.HISTORY_COLUMNS)


def history_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote beside each currency rate of each USD rate message of its minute."""
    pairs = inputs.history_pairs(
        inputs.typed_quotes(spark, data_dir), inputs.typed_rates(spark, data_dir), all_currencies=True
    )
    return history_all_currency_rows(pairs)


def joined_newest_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of freshly paired history, newest first, times as UTC wall clock.

    Pairs are counted per minute first, and only the newest minutes that hold ``n``
    pairs are joined.
    """
    place = ("partition", "offset", "timestamp")
    quotes = inputs.typed_quotes(spark, data_dir).select(*place, *pairing.QUOTE_KEEP)
    quotes = staged(quotes, data_dir, "joined_newest_n")
    rates = staged(inputs.typed_rates(spark, data_dir).select(*place, "base", "amount", "rates"), data_dir, "joined_newest_n")
    recent = F.col("timestamp") >= pairing.minute_of_newest(pairing.minute_coverage(quotes, rates), n)
    return newest_pairs(history_rows(inputs.history_pairs(quotes.where(recent), rates.where(recent))), n)


PAIR_TIES = ("asset_id", "price_usd", "supply", "market_cap_usd", "exchange_rate", "id")


def newest_pairs(rows: DataFrame, n: int | None = None) -> DataFrame:
    """History rows (the first ``n``, or all) newest first, times as UTC wall clock; ties go by value, then id."""
    return newest_first(rows.select("timestamp", *PAIR_TIES), n, tie_break=PAIR_TIES)


def stored_history(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Every row of the named history tables, one per id, newest first; a missing table has no rows.

    An id stands for two messages, so its copies share their time and asset.  Rows are
    dealt by these in the order of the view, which serves both the removal of copies
    and the sort: each row is shuffled once, with its id as bytes.
    """
    rows = spark.createDataFrame([], ASSET_HISTORY_SCHEMA)
    for name in names:
        if spark.catalog.tableExists(name):
            rows = rows.unionByName(spark.table(name))
    packed = pack_id(F.col("id"))
    rows = rows.select("timestamp", *PAIR_TIES[:-1], packed.alias("_packed"), F.when(packed.isNull(), F.col("id")).alias("_id"))
    dealt = rows.repartitionByRange(F.desc("timestamp"), F.asc_nulls_last("asset_id"))
    dealt = dealt.withColumn("id", F.coalesce(unpack_id(F.col("_packed")), "_id"))
    return newest_pairs(dealt.dropDuplicates(["timestamp", "asset_id", "id"]))


def history_late_backfill(
    spark: SparkSession, data_dir: str, delay: str = "1 minute", out: str | None = None
) -> DataFrame:
    """History pairs in which the quote or the rate message is late by ``delay``.

    These are the pairs a lateness-limited stream may drop; they are written
    to their own backfill table, apart from the stream's table, which a rerun replaces.
    """
    path = out_dir(spark, data_dir, "history_late_backfill", out)
    place = ("partition", "offset", "log_time", "timestamp")
    quotes = inputs.typed_quotes(spark, data_dir).select(*place, *pairing.QUOTE_KEEP)
    rates = inputs.typed_rates(spark, data_dir).select(*place, "base", "amount", "rates")
    quotes, rates = (staged(rows, data_dir, "history_late_backfill") for rows in (quotes, rates))
    marks = (
        quotes.select(F.lit(schemas.QUOTE_TOPIC).alias("topic"), "partition", "offset", "log_time", "timestamp")
        .unionByName(
            rates.select(F.lit(schemas.RATE_TOPIC).alias("topic"), "partition", "offset", "log_time", "timestamp")
        )
    )
    late = with_high_mark(marks, delay).where("late").select("topic", "partition", "offset")
    late_quotes = late.where(F.col("topic") == schemas.QUOTE_TOPIC).select(
        "partition", "offset", F.lit(True).alias("late")
    )
    late_rates = late.where(F.col("topic") == schemas.RATE_TOPIC).select(
        "partition", "offset", F.lit(True).alias("late")
    )
    quotes = quotes.join(late_quotes, ["partition", "offset"], "left").withColumn(
        "late", F.coalesce("late", F.lit(False))
    )
    rates = rates.join(late_rates, ["partition", "offset"], "left").withColumn(
        "late", F.coalesce("late", F.lit(False))
    )
    q = pairing.quote_side(quotes, keep=(*pairing.QUOTE_KEEP, F.col("late").alias("quote_late")))
    r = pairing.rate_side(
        pairing.usd_rates(rates),
        keep=[pairing.rate_for(F.col("rates"), "IDR").alias("exchange_rate"), F.col("late").alias("rate_late")],
    )
    pairs = pairing.bucket_join(q, r).where(F.col("quote_late") | F.col("rate_late"))
    replace(with_day(history_rows(pairs)), path, ["day"])
    return read_back(spark, path, schemas.ASSET_HISTORY_COLUMNS, ASSET_HISTORY_SCHEMA)


def history_converted(spark: SparkSession, data_dir: str, currency: str = "IDR") -> DataFrame:
    """Freshly paired history with price and market cap converted into ``currency``."""
    pairs = inputs.history_pairs(
        inputs.typed_quotes(spark, data_dir), inputs.typed_rates(spark, data_dir), currency=currency
    )
    return converted_history(history_rows(pairs))


def minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC minute of event time: quote messages, USD rate messages and pairs made."""
    return pairing.minute_coverage(inputs.typed_quotes(spark, data_dir), inputs.typed_rates(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of minutes in which no quote found a USD rate to pair with, for alerting on a stalled feed."""
    coverage = pairing.minute_coverage(inputs.typed_quotes(spark, data_dir), inputs.typed_rates(spark, data_dir))
    return pairing.pairing_gaps(staged(coverage, data_dir, "history_gaps"))


def history_last_rate(spark: SparkSession, data_dir: str, currency: str = "IDR") -> DataFrame:
    """Every quote beside the latest USD rate of ``currency`` known at its time, so no minute is missing."""
    events = market.quotes_and_rates(inputs.typed_quotes(spark, data_dir), inputs.typed_rates(spark, data_dir), currency)
    return market.with_last_rate(staged(events, data_dir, "history_last_rate"))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's share of the total market value, hour by hour."""
    caps = market.hourly_market_caps(inputs.typed_quotes(spark, data_dir, dedupe=False))
    return market.market_shares(staged(caps, data_dir, "market_dominance"))


def asset_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which assets' prices move together: the correlation of the hourly returns of every two assets."""
    closes = market.hourly_closes(inputs.typed_quotes(spark, data_dir, dedupe=False))
    return market.return_correlations(staged(market.hourly_returns(closes), data_dir, "asset_correlation"))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's price in the coming hour as a model of its last changes expects it, and how earlier forecasts turned out."""
    closes = staged(market.hourly_closes(inputs.typed_quotes(spark, data_dir, dedupe=False)), data_dir, "hourly_closes")
    latest = closes.agg(F.max("hour_no")).first()[0]
    rows = forecast.with_changes(closes, 0 if latest is None else latest + 1)
    return forecast.forecasts(staged(rows, data_dir, "price_forecast"))


def currency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset and day, the parts of the asset's price and of the exchange rate in the change of the local price."""
    return market.currency_effect(paired_history(spark, data_dir))


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """History without the copies retried writes stored under new ids; the smallest id stays."""
    return dedup_history(inputs.price_history(spark, data_dir))


def history_by_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Copy the history table into a table partitioned by UTC day; a rerun replaces the copy."""
    path = out_dir(spark, data_dir, "history_by_day", out)
    replace(with_day(inputs.price_history(spark, data_dir)), path, ["day"])
    written = spark.read.schema(HISTORY_DAY_SCHEMA).parquet(path)
    return written.select(*schemas.HISTORY_COLUMNS, F.col("day").cast("date").alias("day"))


def history_upsert(
    spark: SparkSession, data_dir: str, symbol: str = "OARN", out: str | None = None
) -> DataFrame:
    """Merge the tracked asset's fresh history rows into the stored history table by id.

    The table holds every row that a run ever merged, and beside them the rows of the
    landed history table as they are now.  A merged row wins over a landed one of the
    same id.  Merged rows are kept in a store of their own, so no later run undoes
    them, and only the days that change are written again.
    """
    base = out_dir(spark, data_dir, "history_upsert", out)
    quotes = inputs.typed_quotes(spark, data_dir).where(F.col("symbol") == symbol)
    pairs = inputs.history_pairs(quotes, inputs.typed_rates(spark, data_dir))
    batch = with_day(staged(history_rows(pairs, with_asset=False), data_dir, "history_upsert"))
    merged = merge_rows(spark, batch, f"{base}/merged", HISTORY_DAY_SCHEMA, "id")
    landed = with_day(inputs.price_history(spark, data_dir)).join(merged.select("id"), "id", "left_anti")
    sync_partitions(spark, merged.unionByName(landed), f"{base}/table", HISTORY_DAY_SCHEMA, "day")
    return read_back(spark, f"{base}/table", schemas.HISTORY_COLUMNS, HISTORY_DAY_SCHEMA)


def history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole history table newest first, times as UTC wall clock, without ids."""
    return history_view_op(inputs.price_history(spark, data_dir))


def history_newest_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` newest rows of the history view, in its order."""
    return history_view_op(inputs.price_history(spark, data_dir), limit=n)


def chart_series(
    spark: SparkSession, data_dir: str, x: str = "timestamp", ys: tuple[str, ...] = ("price_usd", "exchange_rate")
) -> DataFrame:
    """The data behind the history line chart: id, ``x`` and ``ys``, ordered by ``x`` then id."""
    return metric_series(inputs.price_history(spark, data_dir), x, ys, key=("id",)).select("id", x, *ys)


__all__ = [
    "asset_correlation",
    "chart_series",
    "currency_effect",
    "history_all_currencies",
    "history_batch",
    "history_by_day",
    "history_converted",
    "history_dedup",
    "history_export",
    "history_gaps",
    "history_last_rate",
    "history_late_backfill",
    "history_newest_n",
    "history_upsert",
    "history_view",
    "joined_newest_n",
    "market_dominance",
    "minute_coverage",
    "newest_pairs",
    "paired_history",
    "price_forecast",
    "single_asset_history",
    "stored_history",
]

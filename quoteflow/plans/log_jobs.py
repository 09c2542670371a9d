"""Batch jobs over the message log: decoding, typing, lookups and latest values.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables (``feed_log.parquet`` and friends), plus optional parameters and an
``out`` folder.  Jobs whose result is a table write it there and return the
table as written.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions import utc_day
from quoteflow.operators import (
    asset_price_series as price_series_op,
    consumer_lag as consumer_lag_op,
    latest_headline,
    latest_per_key,
    latest_snapshot,
    message_fields as message_fields_op,
    missed_messages as missed_messages_op,
    rate_lookup as rate_lookup_op,
    rates_long as rates_long_op,
    replay_from,
    saved_positions as saved_positions_op,
    select_quotes,
    select_rates,
    with_high_mark,
    wide_quotes as wide_quotes_op,
)
from quoteflow.functions import CORRUPT, is_good, is_json_message
from quoteflow.operators.decode import (
    MESSAGE,
    QUOTE_WIRE,
    RATE_WIRE,
    typed_quotes_of,
    typed_rates_of,
    with_message,
)
from quoteflow.operators.messages import dedupe_messages, keep_where
from quoteflow.plans import inputs
from quoteflow.plans.output import out_dir, read_back, staged
from quoteflow.sources import append, replace, replace_partitions
from quoteflow.sources.readers import accept_repeated_keys

LABEL_COLUMNS = ["topic", "partition", "offset", "timestamp", "good"]


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Replace the quarantine of bad messages (raw bytes kept), partitioned by topic."""
    replace_partitions(bad, path, ["topic"])


def message_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Label every logged message good or bad, and set the bad ones aside with their bytes.

    Each message is checked once; the labels (``<out>/labels``) and the
    quarantine of bad messages with raw bytes (``<out>/quarantine``) are both
    written from that one pass.  Returns topic, partition, offset, timestamp,
    good for each message, copies once.
    """
    base = out_dir(spark, data_dir, "message_quarantine", out)
    log = inputs.feed_log(spark, data_dir)
    labelled = log.select(
        "topic", "partition", "offset", "timestamp", is_json_message(F.col("value")).alias("good"), "value"
    )
    labelled = labelled.select(
        "topic", "partition", "offset", "timestamp", "good", F.when(~F.col("good"), F.col("value")).alias("value")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = keep_where(labelled, ~F.col("good")).select("topic", "partition", "offset", "timestamp", "value")
        write_quarantine(dedupe_messages(bad), f"{base}/quarantine")
        labels = dedupe_messages(labelled.drop("value"))
        replace(labels, f"{base}/labels")
    finally:
        labelled.unpersist()
    return read_back(spark, f"{base}/labels", LABEL_COLUMNS, labels.schema)


def _typed_job(spark, data_dir, out, job, topic, wire, typed_of, columns, exact: bool = False) -> DataFrame:
    """Parse a topic once, then write its quarantine and its typed table from that parse.

    The parsed rows keep raw bytes only for bad messages, so what is held
    between the two writes is about the size of the typed table; it is
    persisted (memory, then local disk) rather than parsed a second time.
    """
    base = out_dir(spark, data_dir, job, out)
    rows = inputs.feed_log(spark, data_dir).where(F.col("topic") == topic)
    parsed = with_message(rows, wire)
    parsed = parsed.select(
        "topic", "partition", "offset", "timestamp", MESSAGE,
        F.when(~is_good(F.col(MESSAGE)), F.col("value")).alias("value"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = keep_where(parsed, ~is_good(F.col(MESSAGE))).select("topic", "partition", "offset", "timestamp", "value")
        write_quarantine(dedupe_messages(bad), f"{base}/quarantine")
        typed = dedupe_messages(typed_of(parsed, exact) if exact else typed_of(parsed), ("partition", "offset"))
        typed = typed.withColumn("log_day", utc_day(F.col("log_time")))
        table = f"{base}/table"
        replace(typed, table, ["log_day"])
    finally:
        parsed.unpersist()
    return read_back(spark, table, columns, typed.schema)


def typed_quotes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode and type every quote message into a table, one row per message.

    Undecodable messages go to ``<out>/quarantine``; the typed table, partitioned
    by UTC day of log time, to ``<out>/table``.
    """
    return _typed_job(
        spark, data_dir, out, "typed_quotes", schemas.QUOTE_TOPIC, QUOTE_WIRE, typed_quotes_of,
        schemas.TYPED_QUOTE_COLUMNS,
    )


def typed_quotes_exact(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed quotes with the seven measures as exact DECIMAL(38,16)."""
    return _typed_job(
        spark, data_dir, out, "typed_quotes_exact", schemas.QUOTE_TOPIC, QUOTE_WIRE, typed_quotes_of,
        schemas.TYPED_QUOTE_COLUMNS, exact=True,
    )


def typed_rates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode and type every rate message into a table, one row per message."""
    return _typed_job(
        spark, data_dir, out, "typed_rates", schemas.RATE_TOPIC, RATE_WIRE, typed_rates_of, schemas.TYPED_RATE_COLUMNS
    )


def rate_lookup(spark: SparkSession, data_dir: str, currency: str = "IDR") -> DataFrame:
    """One currency's rate from every rate message."""
    return rate_lookup_op(inputs.typed_rates(spark, data_dir), currency)


def rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every currency rate of every rate message as its own row."""
    return rates_long_op(inputs.typed_rates(spark, data_dir))


def wide_quotes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quotes projected into the wide quote table, appended to ``<out>/table``.

    The wide table is append-only; each run's rows land in their own
    ``run_id`` partition, and the rows this run appended are returned.
    """
    base = out_dir(spark, data_dir, "wide_quotes", out)
    run_id = uuid.uuid4().hex
    rows = wide_quotes_op(inputs.typed_quotes(spark, data_dir)).withColumn("run_id", F.lit(run_id))
    append(rows, f"{base}/table", ["run_id"])
    written = spark.read.schema(rows.schema).parquet(f"{base}/table").where(F.col("run_id") == run_id)
    return written.drop("run_id")


def asset_price_series(spark: SparkSession, data_dir: str, asset_id: str = "drokaryn") -> DataFrame:
    """Price of one asset at each of its quote messages, in time order."""
    return price_series_op(inputs.typed_quotes(spark, data_dir), asset_id)


def watched_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of the symbols on the active watchlist."""
    return select_quotes(inputs.typed_quotes(spark, data_dir), inputs.watchlist(spark, data_dir))


def watched_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate messages of the base currencies and amounts on the active watchlist."""
    return select_rates(inputs.typed_rates(spark, data_dir), inputs.watchlist(spark, data_dir))


def latest_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the seven dashboard measures of its latest quote message.

    Copies of a message cannot change a maximum, so the log is not
    de-duplicated first: that saves a shuffle of the whole quote topic.
    """
    return latest_snapshot(inputs.typed_quotes(spark, data_dir, dedupe=False))


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base and currency, the rate from the latest rate message that quotes it.

    Latest is the greatest (event time, partition, offset), a NULL time
    ranking lowest; a bad value in that message stays NULL.
    """
    long = rates_long_op(inputs.typed_rates(spark, data_dir, dedupe=False))
    latest = latest_per_key(long, ("base", "currency"), ("timestamp", "amount", "rate"))
    return latest.select("base", "currency", "timestamp", "amount", "rate")


def latest_headline_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per asset, price and market cap of its latest decodable quote message.

    Undecodable quote messages are set aside in ``<out>/quarantine`` from the
    same parse that feeds the headline, and the job carries on past them.
    """
    base = out_dir(spark, data_dir, "latest_headline", out)
    rows = inputs.quote_rows(spark, data_dir)
    parsed = with_message(rows, QUOTE_WIRE).select(
        "topic", "partition", "offset", "timestamp", MESSAGE,
        F.when(~is_good(F.col(MESSAGE)), F.col("value")).alias("value"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = keep_where(parsed, ~is_good(F.col(MESSAGE))).select("topic", "partition", "offset", "timestamp", "value")
        write_quarantine(dedupe_messages(bad), f"{base}/quarantine")
        headline = latest_headline(typed_quotes_of(parsed))
        table = f"{base}/table"
        replace(headline, table)
    finally:
        parsed.unpersist()
    return read_back(spark, table, headline.columns, headline.schema)


def typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, partition, offset, log_time and event time of every decodable message, once each."""
    cols = ["partition", "offset", "log_time", "timestamp"]
    quotes = inputs.typed_quotes(spark, data_dir, dedupe=False).select(
        F.lit(schemas.QUOTE_TOPIC).alias("topic"), *cols
    )
    rates = inputs.typed_rates(spark, data_dir, dedupe=False).select(
        F.lit(schemas.RATE_TOPIC).alias("topic"), *cols
    )
    return dedupe_messages(quotes.unionByName(rates))


def late_messages(spark: SparkSession, data_dir: str, delay: str = "1 minute") -> DataFrame:
    """Messages more than ``delay`` behind the event-time high mark of their topic."""
    marked = with_high_mark(staged(typed_messages(spark, data_dir), data_dir, "late_messages"), delay)
    return marked.where("late").select(
        "topic", "partition", "offset", "timestamp", "log_time", "high_mark", "behind"
    )


def saved_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest committed offset of each consumer group per topic partition."""
    return saved_positions_op(inputs.offset_commits(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's saved position per partition, the log's end, and the lag between."""
    positions = saved_positions_op(inputs.offset_commits(spark, data_dir))
    log = inputs.feed_log(spark, data_dir).select("topic", "partition", "offset")
    return consumer_lag_op(log, positions)


def replay_from_commits(
    spark: SparkSession, data_dir: str, group_id: str = "headline-app", topic: str = schemas.QUOTE_TOPIC
) -> DataFrame:
    """Retained messages of ``topic`` that ``group_id`` has not consumed yet, raw bytes included."""
    positions = saved_positions_op(inputs.offset_commits(spark, data_dir))
    return replay_from(inputs.feed_log(spark, data_dir), positions, group_id, topic)


def missed_messages(spark: SparkSession, data_dir: str, retention: str = "1 hour") -> DataFrame:
    """Messages that the broker deleted before a consumer group had read them, to deliver again from the archive."""
    return missed_messages_op(inputs.feed_log(spark, data_dir), inputs.offset_commits(spark, data_dir), retention)


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the JSON fields that messages carry and their types, to notice when a provider changes them."""
    accept_repeated_keys(spark)
    wires = {schemas.QUOTE_TOPIC: QUOTE_WIRE, schemas.RATE_TOPIC: RATE_WIRE}
    known = {topic: [name for name in wire.fieldNames() if name != CORRUPT] for topic, wire in wires.items()}
    return message_fields_op(inputs.feed_log(spark, data_dir), known)

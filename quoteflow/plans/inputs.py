"""Typed inputs shared by the jobs, read from a data folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.operators import pairing
from quoteflow.operators.decode import type_quotes, type_rates
from quoteflow.sources import readers
from quoteflow.sources.readers import table_path


MESSAGE_KEY = ("topic", "partition", "offset")


def feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole message log, dealt to the tasks that ``quoteflow.parse.tasks`` names."""
    return readers.spread(readers.read_feed_log(spark, table_path(data_dir, "feed_log")), MESSAGE_KEY, readers.parse_tasks(spark))


def quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of the quote topic (the topic filter reaches the scan)."""
    rows = readers.read_topic(spark, table_path(data_dir, "feed_log"), schemas.QUOTE_TOPIC)
    return readers.spread(rows, ("partition", "offset"), readers.parse_tasks(spark))


def rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of the rate topic (the topic filter reaches the scan)."""
    rows = readers.read_topic(spark, table_path(data_dir, "feed_log"), schemas.RATE_TOPIC)
    return readers.spread(rows, ("partition", "offset"), readers.parse_tasks(spark))


def typed_quotes(spark: SparkSession, data_dir: str, exact: bool = False, dedupe: bool = True) -> DataFrame:
    """Typed quote messages of the log, copies once unless ``dedupe`` is off."""
    return type_quotes(quote_rows(spark, data_dir), exact=exact, dedupe=dedupe)


def typed_rates(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Typed rate messages of the log, copies once unless ``dedupe`` is off."""
    return type_rates(rate_rows(spark, data_dir), dedupe=dedupe)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response archive, dealt to the tasks that ``quoteflow.parse.tasks`` names."""
    return readers.spread(readers.read_api_responses(spark, table_path(data_dir, "api_responses")), ("seq",), readers.parse_tasks(spark))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed history table."""
    return readers.read_price_history(spark, table_path(data_dir, "price_history"))


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer-group offset commits."""
    return readers.read_offset_commits(spark, table_path(data_dir, "offset_commits"))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested feeds."""
    return readers.read_watchlist(spark, table_path(data_dir, "watchlist"))


def history_pairs(
    quotes: DataFrame, rates: DataFrame, currency: str = "IDR", all_currencies: bool = False
) -> DataFrame:
    """Quote-rate pairs of the same UTC minute, USD rates for one unit only.

    The rate side carries the one needed rate, or the whole map when every
    currency is wanted.
    """
    keep = ["rates"] if all_currencies else [pairing.rate_for(F.col("rates"), currency).alias("exchange_rate")]
    q = pairing.quote_side(quotes)
    r = pairing.rate_side(pairing.usd_rates(rates), keep=keep)
    return pairing.bucket_join(q, r)

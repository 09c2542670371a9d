"""Batch jobs over the response archive: what succeeded, what the pollers publish.

The archive holds one row per HTTP fetch of the asset or rate poller.  These
jobs replay the pollers' work on it: keep the successful fetches, turn them
into quote and rate messages on the log, and rebuild history straight from
the archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.operators import (
    all_assets as all_assets_op,
    failed_responses as failed_responses_op,
    first_assets as first_assets_op,
    history_rows,
    keep_successful,
    pairing,
    quote_messages,
    rate_bodies,
    rate_messages,
)
from quoteflow.plans import inputs
from quoteflow.plans.history_jobs import ASSET_HISTORY_SCHEMA, add_history
from quoteflow.plans.output import out_dir, read_back
from quoteflow.sources import ensure_table, insert_new_keys, replace


def successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived responses with a status below 400 and a body that is one JSON object."""
    return keep_successful(inputs.api_responses(spark, data_dir))


def failed_responses(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The responses the ingest drops, with the reason; written with bodies to a side table."""
    path = out_dir(spark, data_dir, "failed_responses", out)
    failed = failed_responses_op(inputs.api_responses(spark, data_dir), keep_body=True)
    replace(failed, path)
    return read_back(spark, path, ["seq", "feed", "fetched_at", "status", "reason"], failed.schema)


def first_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed first asset record of each successful asset response."""
    return first_assets_op(inputs.api_responses(spark, data_dir))


def all_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed asset records of every element of every successful asset response."""
    return all_assets_op(inputs.api_responses(spark, data_dir))


def rate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed body of each successful rate response."""
    return rate_bodies(inputs.api_responses(spark, data_dir))


def archive_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """History rebuilt from the archive: first asset records beside USD rate responses of the same minute.

    Event times are the fetch times; ids hash the two responses' positions as
    the ingest jobs would publish them (partition 0, offset = seq).
    """
    path = out_dir(spark, data_dir, "archive_history", out)
    responses = inputs.api_responses(spark, data_dir)
    quotes = first_assets_op(responses).select(
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        F.col("fetched_at").alias("timestamp"),
        *pairing.QUOTE_KEEP,
    )
    rates = rate_bodies(responses).select(
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        F.col("fetched_at").alias("timestamp"),
        "base",
        "amount",
        "rates",
    )
    q = pairing.quote_side(quotes)
    r = pairing.rate_side(
        pairing.usd_rates(rates), keep=[pairing.rate_for(F.col("rates"), "IDR").alias("exchange_rate")]
    )
    rows = history_rows(pairing.bucket_join(q, r))
    return add_history(spark, rows, path, ASSET_HISTORY_SCHEMA).select(*schemas.ASSET_HISTORY_COLUMNS)


def publish(spark: SparkSession, messages: DataFrame, log_dir: str) -> DataFrame:
    """Add messages to the log folder by their position; all other messages stay.  Returns this run's messages."""
    ensure_table(spark, log_dir, messages.schema, ["topic"])
    run = f"{log_dir}_runs/{uuid.uuid4().hex}"
    messages.write.parquet(run)
    written = spark.read.schema(messages.schema).parquet(run)
    insert_new_keys(spark, written, log_dir, messages.schema, ("topic", "partition", "offset"), "topic", "offset")
    return written


def _ingest(spark: SparkSession, data_dir: str, out: str | None, job: str, messages: DataFrame):
    return publish(spark, messages, out_dir(spark, data_dir, job, out)).select(*schemas.MESSAGE_COLUMNS)


def quote_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Turn archived asset responses into quote messages on the log; a rerun writes them once."""
    responses = inputs.api_responses(spark, data_dir)
    return _ingest(spark, data_dir, out, "message_log", quote_messages(responses))


def rate_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Turn archived rate responses into rate messages on the log; a rerun writes them once."""
    responses = inputs.api_responses(spark, data_dir)
    return _ingest(spark, data_dir, out, "message_log", rate_messages(responses))

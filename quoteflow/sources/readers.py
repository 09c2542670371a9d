"""Readers for the landed tables, as batch DataFrames or as streams.

Each reader takes a path and applies a declared schema.  Parquet scans get
predicate pushdown and column pruning from Catalyst, so filter on ``topic``
or ``feed`` and select only the needed columns after calling them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch scan of a Parquet file or folder with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming scan of the Parquet files landing in a folder (or matching a glob).

    A single-file path is turned into a glob, because the file source only
    lists folders and globs.
    """
    if path.endswith(".parquet"):
        path = path[: -len(".parquet")] + "*.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


#: Session setting: by how many tasks the rows of a landed table are parsed. Unset, each file split is parsed by the task that reads it.
PARSE_TASKS = "quoteflow.parse.tasks"


def spread(df: DataFrame, key: Sequence[str], tasks: int | None = None) -> DataFrame:
    """A scan dealt on ``key`` to so many tasks; without ``tasks``, as it is read.

    A file with one row group is read by one task, which would then parse every
    message alone. A log landed in many files or row groups needs no dealing.
    Partitioning on the message key also serves the de-duplication that follows,
    so it costs no extra shuffle there.
    """
    return df.repartition(tasks, *key) if tasks else df


def parse_tasks(spark: SparkSession) -> int | None:
    """The session's ``quoteflow.parse.tasks``, if it is set."""
    tasks = spark.conf.get(PARSE_TASKS, None)
    return int(tasks) if tasks else None


def read_feed_log(spark: SparkSession, path: str) -> DataFrame:
    """The message log: topic, partition, offset, timestamp (log time), value."""
    return read_parquet(spark, path, schemas.FEED_LOG)


def read_topic(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """One topic of the message log; the topic filter reaches the Parquet scan."""
    log = read_feed_log(spark, path)
    return log.where(log["topic"] == topic)


def stream_feed_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as an unbounded stream, from its first file."""
    return stream_parquet(spark, path, schemas.FEED_LOG, max_files_per_trigger)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """One topic of a Kafka cluster as a stream with the log's columns.

    Needs the Kafka connector on the classpath; the file log above has the
    same columns and is what the bundled jobs use.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .select("topic", "partition", "offset", "timestamp", "value")
    )


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a key, as the message parser does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """The response archive: seq, feed, request, fetched_at, status, body."""
    accept_repeated_keys(spark)
    return read_parquet(spark, path, schemas.API_RESPONSES)


def stream_api_responses(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive files as they land in a folder, as a stream."""
    accept_repeated_keys(spark)
    return stream_parquet(spark, path, schemas.API_RESPONSES, max_files_per_trigger)


def read_price_history(spark: SparkSession, path: str) -> DataFrame:
    """A history table: id, timestamp, price_usd, supply, market_cap_usd, exchange_rate."""
    return read_parquet(spark, path, schemas.PRICE_HISTORY)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """Consumer-group offset commits on the message log."""
    return read_parquet(spark, path, schemas.OFFSET_COMMITS)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """The requested feeds."""
    return read_parquet(spark, path, schemas.WATCHLIST)

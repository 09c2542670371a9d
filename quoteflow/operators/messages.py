"""Message-level operators: decodability, quarantine and de-duplication.

A message is good when its bytes are valid UTF-8 holding exactly one JSON
object.  Bad messages are set aside with their raw bytes instead of failing
the job, and copies of a message (same topic, partition and offset) count
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import is_json_message

MESSAGE_KEY = ("topic", "partition", "offset")


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, decided once per row in a generator step.

    A plain filter whose condition needs an expensive column (a parsed
    message) is pushed below the projection that computed it, and below any
    repartition, so the parse runs twice and before the repartition spreads
    it.  Exploding a one-element array that is NULL for rejected rows keeps
    the decision where it is written.
    """
    flag = F.explode(F.when(condition, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", flag).drop("_keep")


def dedupe_messages(df: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """One row per message key.

    Copies are exact, so any survivor is right.  The shuffle is on the full
    key, which is unique per message, so no task receives a hot group; call
    it after projecting to the needed columns to keep the shuffle narrow.
    """
    return df.dropDuplicates(list(key))


def label_messages(log: DataFrame) -> DataFrame:
    """topic, partition, offset, timestamp (log time) and ``good`` for each message."""
    labelled = log.select("topic", "partition", "offset", "timestamp", is_json_message(F.col("value")).alias("good"))
    return dedupe_messages(labelled)


def quarantine(log: DataFrame) -> DataFrame:
    """The undecodable messages, once each, with their raw bytes.

    The check runs in a generator step rather than a filter, so it is not
    pushed below an earlier repartition and parses in parallel.
    """
    rows = log.select("topic", "partition", "offset", "timestamp", "value")
    return dedupe_messages(keep_where(rows, ~is_json_message(F.col("value"))))


def split_malformed(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad) messages of a log, each with all its columns."""
    labelled = log.withColumn("_good", is_json_message(F.col("value")))
    return labelled.where("_good").drop("_good"), labelled.where(~F.col("_good")).drop("_good")

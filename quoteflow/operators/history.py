"""Maintenance of history tables: day partitions and retry duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import utc_day

VALUE_COLUMNS = ("timestamp", "price_usd", "supply", "market_cap_usd", "exchange_rate")


def with_day(history: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``day``, the UTC date of the row's time, used as the partition column."""
    return history.withColumn("day", utc_day(F.col(column)))


def dedup_history(history: DataFrame, values: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """One row per group of rows equal in ``values`` (NULL equals NULL): the smallest id.

    Grouping treats NULLs as equal.  ``min_by`` aggregates partially on each
    task, so a large group of copies costs one row per task before the shuffle.
    """
    rest = [c for c in history.columns if c not in values and c != "id"]
    kept = F.min_by(F.struct("id", *rest), F.col("id")).alias("_kept")
    grouped = history.groupBy(*values).agg(kept)
    return grouped.select(F.col("_kept.id").alias("id"), *values, *[F.col("_kept")[c].alias(c) for c in rest])

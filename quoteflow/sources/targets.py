"""Deliver rows to a target outside the library, in any format that Spark writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow.functions import utc_day
from quoteflow.sources.sinks import compare_partitions, table_exists

#: Options that give every value back as it was, in files that are small for rows with hashed ids; the caller's own options win.
DEFAULTS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    "orc": {"compression": "zstd"},
    "parquet": {"compression": "zstd"},
}


@dataclass(frozen=True)
class Target:
    """A folder, with the format and the format's options to write and read it with."""

    format: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def all_options(self) -> dict[str, str]:
        return DEFAULTS.get(self.format.lower(), {}) | dict(self.options)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The target's rows; none where it doesn't exist yet.  With a declared schema, a column that is always NULL stays."""
        if not table_exists(spark, self.location):
            return spark.createDataFrame([], schema)
        return spark.read.format(self.format).options(**self.all_options).schema(schema).load(self.location)

    def add(self, rows: DataFrame) -> None:
        rows.write.format(self.format).options(**self.all_options).mode("append").save(self.location)


def deliver(rows: DataFrame, target: Target, key: str = "id", order_col: str = "timestamp") -> DataFrame:
    """Add rows to the target by key, and return them as read back from there.

    Rows that the target holds stay as they are, so delivering the same rows again adds
    nothing.  No rows leave it untouched.  Each key must occur once in ``rows``, which are
    computed several times rather than stored, as pairs are many times their input.  Rows
    are looked up by key only on days of ``order_col`` on which the target holds other ones.
    """
    spark, schema = rows.sparkSession, rows.schema
    held = target.read(spark, schema)
    if held.isEmpty():
        if rows.isEmpty():
            return held
        target.add(rows)
        return target.read(spark, schema)
    day = F.coalesce(utc_day(F.col(order_col)), F.date_from_unix_date(F.lit(0)))
    keys = [df.select(key, day.alias("_day")) for df in (rows, held)]
    lacking, equal, other = compare_partitions(*keys, "_day")
    fresh, mixed = rows.where(day.isin(lacking)), rows.where(day.isin(other))
    if other:
        fresh = fresh.unionByName(mixed.join(held.where(day.isin(other)).select(key), key, "left_anti").select(schema.fieldNames()))
    if lacking or other and not fresh.isEmpty():
        target.add(fresh)
    stored = target.read(spark, schema)
    found = stored.where(day.isin(lacking + equal))
    if other:
        found = found.unionByName(stored.where(day.isin(other)).join(mixed.select(key), key, "left_semi").select(schema.fieldNames()))
    return found

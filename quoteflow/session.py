"""Session settings the jobs are designed for.

- UTC session time zone, so instants print as UTC clock readings (the jobs
  themselves do not depend on the zone).
- Adaptive execution with skew-join splitting: a minute or an asset that
  holds a large share of the rows is split across tasks at run time, and a
  join side that proves small after its shuffle map stage is broadcast.
- Shuffle partitions sized to the data; the default assumes roughly 128 MB
  per partition after coalescing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quoteflow", **overrides: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``overrides`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update({k.replace("__", "."): v for k, v in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

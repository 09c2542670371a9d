"""Alerts for assets whose price has moved by a set percentage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

STEPS = pa.schema(
    {"asset_id": pa.string(), "partition": pa.int32(), "offset": pa.int64(), "time": pa.int64(), "price_usd": pa.float64(), "reference_price": pa.float64()}
)


def price_steps(quotes: DataFrame, known: DataFrame, percent: float) -> DataFrame:
    """Alerts among new quotes, and the references that they leave, for :func:`alerts_of` and :func:`references_of`.

    An asset's first price is its reference.  A later one that differs from it by at
    least ``percent`` raises an alert and becomes the reference.  Quotes count in order
    of log time, partition and offset, and only if their event time is later than all
    before.  ``known`` holds the ``timestamp`` and ``price_usd`` that earlier quotes left
    per asset.

    Each alert depends on the one before, so an asset's quotes stay in one task.
    It reads them in order from Spark's sort, which spills, and remembers one price.
    """
    time = F.unix_micros("timestamp").alias("time")
    new = quotes.select("asset_id", "log_time", "partition", "offset", time, "price_usd")
    rows = new.unionByName(known.select("asset_id", time, "price_usd"), allowMissingColumns=True)
    # Rows of ``known`` have no log time and come first.
    ordered = rows.repartition("asset_id").sortWithinPartitions("asset_id", "log_time", "partition", "offset")
    schema = STEPS

    def watch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*found), schema)], schema=schema)

        asset = seen = reference = None
        changed = False
        for batch in batches:
            found = []
            for name, _, partition, offset, time, price in zip(*(column.to_pylist() for column in batch.columns)):
                if name != asset:
                    if changed:
                        found.append((asset, None, None, seen, reference, None))
                    asset, seen, reference, changed = name, None, None, False
                if partition is None:
                    seen, reference = time, price
                elif seen is None:
                    seen, reference, changed = time, price, True
                elif time > seen:
                    seen, changed = time, True
                    if abs(price - reference) * 100 >= percent * reference:
                        found.append((asset, partition, offset, time, price, reference))
                        reference = price
            if found:
                yield packed(found)
        if changed:
            yield packed([(asset, None, None, seen, reference, None)])

    return ordered.mapInArrow(watch, from_arrow_schema(schema))


def alerts_of(steps: DataFrame) -> DataFrame:
    """One row per alert, by the position of the quote that raised it."""
    change = 100 * (F.col("price_usd") / F.col("reference_price") - 1)
    return steps.where("partition is not null").select(
        "partition", "offset", "asset_id", F.timestamp_micros("time").alias("timestamp"), "price_usd", "reference_price", change.alias("change_percent")
    )


def references_of(steps: DataFrame) -> DataFrame:
    """Per asset with new quotes, its latest event time and its reference price."""
    return steps.where("partition is null").select("asset_id", F.timestamp_micros("time").alias("timestamp"), "price_usd")

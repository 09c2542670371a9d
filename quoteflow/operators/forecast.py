"""Forecast each asset's price for an hour from the hours before it.

The model says how the next change of a price follows from its last changes, and
is learned from all assets together.  Every hour has its own model, learned from
the hours before it only, so earlier forecasts show how good the method really was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.market import HOUR_MICROS

#: Hourly changes that a forecast looks back on.
CHANGES = 10
#: Assets whose last price is this many hours old, or older, share a model; fresher ones have one for each age.
OLDEST = 4
#: Changes are whole steps of 0.001 %, so that sums don't depend on their order; larger ones count as 50 %.
STEP, LIMIT = 1e-5, 50_000
#: Keeps the weights small while few hours are known.
RIDGE = 1e-2


def steps(later: Column, earlier: Column) -> Column:
    """The logarithmic change between two prices, in whole steps."""
    change = F.round((F.ln(later) - F.ln(earlier)) / STEP)
    return F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), change)).cast("long")


def with_changes(closes: DataFrame, coming: int) -> DataFrame:
    """Each hour of each asset, and the ``coming`` one, with the last price before it and the changes up to there.

    Takes the hourly closes of :func:`~quoteflow.operators.market.hourly_closes`.  In
    hours without a quote the price stays as it was.  An asset's first hour has no row.
    """
    ahead = closes.select("asset_id").distinct().withColumn("hour_no", F.lit(coming).cast("long"))
    before = Window.partitionBy("asset_id").orderBy("hour_no").rowsBetween(-CHANGES - 1, -1)
    past = F.collect_list(F.struct("hour_no", "close")).over(before)
    rows = closes.unionByName(ahead, allowMissingColumns=True).withColumn("past", past).where(F.size("past") > 0)

    def level(hours: Column) -> Column:
        known = F.filter("past", lambda p: p["hour_no"] <= F.col("hour_no") - hours)
        return F.coalesce(F.try_element_at(known, F.lit(-1))["close"], F.col("past")[0]["close"])

    last = F.element_at("past", -1)
    levels = rows.select(
        "asset_id", "hour_no", "close", last["close"].alias("last_price"),
        F.least(F.col("hour_no") - last["hour_no"], F.lit(OLDEST)).cast("int").alias("age"),
        F.transform(F.sequence(F.lit(1), F.lit(CHANGES + 1)), level).alias("levels"),
    )
    changes = F.transform(F.sequence(F.lit(0), F.lit(CHANGES - 1)), lambda k: steps(F.col("levels")[k], F.col("levels")[k + 1]))
    return levels.withColumn("changes", changes).drop("levels")


def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weights of each model from its sums of products."""
    upper = np.triu_indices(CHANGES + 1)
    for batch in batches:
        products = np.zeros((len(batch), CHANGES + 1, CHANGES + 1))
        for k, sums in enumerate(batch["sums"]):
            products[k][upper] = products[k].T[upper] = np.asarray(sums, float) * STEP**2
        known = products[:, :-1, :-1] + RIDGE * np.eye(CHANGES)
        weights = [np.linalg.solve(a, b).tolist() for a, b in zip(known, products[:, :-1, -1])]
        yield batch[["hour_no", "age"]].assign(weights=weights)


def hourly_models(rows: DataFrame) -> DataFrame:
    """For each hour and age of the last price, the weights of the last changes, learned from the hours before.

    All rows are summed up per hour first; only these sums are added up over time.
    """
    outcome = steps(F.col("close"), F.col("last_price"))
    z = [F.col("changes")[k] for k in range(CHANGES)] + [outcome]
    pairs = [(i, j) for i in range(CHANGES + 1) for j in range(i, CHANGES + 1)]
    sums = [F.sum(F.when(F.col("close").isNotNull(), z[i] * z[j]).otherwise(0)).alias(f"s{i}_{j}") for i, j in pairs]
    before = Window.partitionBy("age").orderBy("hour_no").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.coalesce(F.sum(f"s{i}_{j}").over(before), F.lit(0)) for i, j in pairs]
    return rows.groupBy("hour_no", "age").agg(*sums).select("hour_no", "age", F.array(*known).alias("sums")).mapInPandas(
        solve, "hour_no long, age int, weights array<double>"
    )


def forecasts(rows: DataFrame) -> DataFrame:
    """``last_price``, ``forecast`` and ``actual`` price of each asset and hour, from :func:`with_changes`.

    ``actual`` is NULL for the coming hour.  The forecast is always finite and above 0.
    """
    parts = F.zip_with("weights", "changes", lambda w, x: w * x * STEP)
    change = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)
    bounded = F.greatest(F.lit(-LIMIT * STEP), F.least(F.lit(LIMIT * STEP), change))
    forecast = F.col("last_price") * F.exp(bounded)
    usable = (forecast > 0) & (forecast < float("inf"))
    return rows.join(hourly_models(rows), ["hour_no", "age"]).select(
        "asset_id",
        F.timestamp_micros(F.col("hour_no") * HOUR_MICROS).alias("hour"),
        "last_price",
        F.when(usable, forecast).otherwise(F.col("last_price")).alias("forecast"),
        F.col("close").alias("actual"),
    )

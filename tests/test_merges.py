"""Keyed merges into day-partitioned history tables are idempotent."""

from __future__ import annotations

import datetime as dt
import tempfile

from quoteflow import schemas
from quoteflow.operators import with_day
from quoteflow.sources import ensure_table, insert_new_keys, merge_rows, sync_partitions, upsert_by_key

SCHEMA = schemas.StructType(list(schemas.PRICE_HISTORY.fields)).add("day", "date")
T1 = dt.datetime(2024, 6, 3, 10, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 6, 4, 10, 0, tzinfo=dt.timezone.utc)


def batch(spark, rows):
    return with_day(spark.createDataFrame(rows, schemas.PRICE_HISTORY))


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select(*schemas.HISTORY_COLUMNS).collect())


def test_insert_new_keys_twice_adds_nothing(spark, scratch):
    path = tempfile.mkdtemp(prefix="merge-", dir=scratch) + "/t"
    ensure_table(spark, path, SCHEMA, ["day"])
    b = batch(spark, [("a", T1, 1.0, 2.0, 3.0, 4.0), ("b", T2, 1.0, None, 3.0, None)])
    assert insert_new_keys(spark, b, path, SCHEMA, "id", "day") == 2
    first = table(spark, path)
    assert insert_new_keys(spark, b, path, SCHEMA, "id", "day") == 0
    assert table(spark, path) == first
    more = batch(spark, [("b", T2, 1.0, None, 3.0, None), ("c", T1, 5.0, 5.0, 5.0, 5.0)])
    assert insert_new_keys(spark, more, path, SCHEMA, "id", "day", order_col="timestamp") == 1
    assert insert_new_keys(spark, more, path, SCHEMA, "id", "day", order_col="timestamp") == 0
    assert [r[0] for r in table(spark, path)] == ["a", "b", "c"]


def test_upsert_replaces_rows_and_repeats_cleanly(spark, scratch):
    root = tempfile.mkdtemp(prefix="upsert-", dir=scratch)
    path = f"{root}/t"
    target = batch(spark, [("a", T1, 1.0, 1.0, 1.0, 1.0), ("b", T1, 2.0, 2.0, 2.0, 2.0), ("z", T2, 9.0, 9.0, 9.0, 9.0)])
    target.write.partitionBy("day").parquet(path)
    update = batch(spark, [("b", T1, 20.0, 20.0, 20.0, None), ("c", T1, 3.0, 3.0, 3.0, 3.0)])
    upsert_by_key(spark, update, path, SCHEMA, "id", "day", f"{root}/staging1")
    after = table(spark, path)
    assert [r[0] for r in after] == ["a", "b", "c", "z"]
    assert after[1][2] == 20.0 and after[1][5] is None
    upsert_by_key(spark, update, path, SCHEMA, "id", "day", f"{root}/staging2")
    assert table(spark, path) == after


def test_upsert_moves_an_id_that_changes_day(spark, scratch):
    root = tempfile.mkdtemp(prefix="upsert-", dir=scratch)
    path = f"{root}/t"
    batch(spark, [("a", T1, 1.0, 1.0, 1.0, 1.0)]).write.partitionBy("day").parquet(path)
    upsert_by_key(spark, batch(spark, [("a", T2, 2.0, 2.0, 2.0, 2.0)]), path, SCHEMA, "id", "day", f"{root}/staging")
    assert [(r[0], r[2]) for r in table(spark, path)] == [("a", 2.0)]


def test_a_store_keeps_the_newest_version_of_each_row(spark, scratch):
    path = tempfile.mkdtemp(prefix="versions-", dir=scratch) + "/t"
    first = batch(spark, [("a", T1, 1.0, None, 1.0, 1.0), ("b", T1, 2.0, 2.0, 2.0, 2.0)])
    assert merge_rows(spark, first, path, SCHEMA, "id").count() == 2
    assert merge_rows(spark, first, path, SCHEMA, "id").count() == 2
    assert spark.read.parquet(path).count() == 2
    merged = merge_rows(spark, batch(spark, [("a", T2, 5.0, None, 1.0, 1.0), ("c", T2, 3.0, 3.0, 3.0, None)]), path, SCHEMA, "id")
    assert sorted((r.id, r.price_usd, r.day.day) for r in merged.collect()) == [("a", 5.0, 4), ("b", 2.0, 3), ("c", 3.0, 4)]


def test_only_partitions_that_differ_are_written(spark, scratch):
    path = tempfile.mkdtemp(prefix="sync-", dir=scratch) + "/t"
    rows = batch(spark, [("a", T1, 1.0, 1.0, 1.0, 1.0), ("b", T2, 2.0, None, 2.0, 2.0)])
    assert len(sync_partitions(spark, rows, path, SCHEMA, "day")) == 2
    assert sync_partitions(spark, rows, path, SCHEMA, "day") == []
    changed = batch(spark, [("a", T1, 1.0, 1.0, 1.0, 1.0), ("b", T2, 2.0, 2.0, 2.0, None)])
    assert sync_partitions(spark, changed, path, SCHEMA, "day") == [T2.date()]
    assert [r[3] for r in table(spark, path)] == [1.0, 2.0]
    assert sync_partitions(spark, changed.where("id = 'b'"), path, SCHEMA, "day") == [T1.date()]
    assert [r[0] for r in table(spark, path)] == ["b"]

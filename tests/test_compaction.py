"""Small files of finished days are merged without changing a row."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest

from quoteflow import schemas
from quoteflow.operators import with_day
from quoteflow.sources import compaction, ensure_table, insert_new_keys
from quoteflow.sources.compaction import compact_partitions, partition_files

START = dt.datetime(2024, 6, 3, 10, 0, tzinfo=dt.timezone.utc)


def rows(spark, first: int, n: int):
    """History rows over three days, one in three each; some hold NULLs."""
    made = [(f"id{k}", START + dt.timedelta(days=k % 3, minutes=k), float(k), None, 1.0, None) for k in range(first, first + n)]
    return with_day(spark.createDataFrame(made, schemas.PRICE_HISTORY))


@pytest.fixture
def table(spark, scratch):
    """A named table that took in ten batches."""
    base, name = tempfile.mkdtemp(prefix="compaction-", dir=scratch), f"quoteflow.t{uuid.uuid4().hex[:8]}"
    ensure_table(spark, f"{base}/table", schemas.HISTORY_DAY, ["day"], name=name)
    for k in range(10):
        insert_new_keys(spark, rows(spark, 12 * k, 12), f"{base}/table", schemas.HISTORY_DAY, "id", "day", "timestamp", name)
    return base, name


def files(spark, name: str) -> list[int]:
    return [r.files for r in partition_files(spark.table(name), "day").orderBy("part").collect()]


def content(spark, name: str) -> list[tuple]:
    return sorted(tuple(r) for r in spark.table(name).select("id", "timestamp", "price_usd", "day").collect())


def test_finished_days_are_merged_and_writers_go_on(spark, table):
    base, name = table
    before = content(spark, name)
    assert len(before) == 120 and min(files(spark, name)) >= 10
    newest = files(spark, name)[-1]
    assert len(compact_partitions(spark, name, f"{base}/merged1")) == 2
    assert files(spark, name) == [1, 1, newest]
    assert content(spark, name) == before
    assert compact_partitions(spark, name, f"{base}/merged2") == []
    late = rows(spark, 110, 20)
    assert insert_new_keys(spark, late, f"{base}/table", schemas.HISTORY_DAY, "id", "day", "timestamp", name) == 10
    assert [r[0] for r in content(spark, name)] == sorted(f"id{k}" for k in range(130))


def test_large_days_keep_as_many_files_as_they_need(spark, table):
    base, name = table
    size = partition_files(spark.table(name), "day").orderBy("part").first().bytes
    compact_partitions(spark, name, f"{base}/merged", file_bytes=-(-size // 3))
    assert files(spark, name)[0] in (2, 3)
    assert len(content(spark, name)) == 120


def test_a_stopped_run_loses_and_repeats_no_row(spark, table, monkeypatch):
    base, name = table
    before = content(spark, name)

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    altered = []
    sql = spark.sql

    def first_switch_only(text):
        if altered:
            stop()
        altered.append(text)
        return sql(text)

    monkeypatch.setattr(spark, "sql", first_switch_only)
    with pytest.raises(Stopped):
        compact_partitions(spark, name, f"{base}/merged1")
    monkeypatch.undo()
    spark.catalog.refreshTable(name)
    assert content(spark, name) == before
    assert len(compact_partitions(spark, name, f"{base}/merged2")) == 1
    assert content(spark, name) == before


def test_rows_that_arrive_during_the_merge_are_kept(spark, table, monkeypatch):
    base, name = table
    add_latecomers = compaction.add_latecomers

    def write_first(*args):
        rows(spark, 200, 3).write.mode("append").partitionBy("day").parquet(f"{base}/table")
        add_latecomers(*args)

    monkeypatch.setattr(compaction, "add_latecomers", write_first)
    compact_partitions(spark, name, f"{base}/merged")
    assert len(content(spark, name)) == 123

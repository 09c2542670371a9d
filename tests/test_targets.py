"""History delivered to targets of several formats gives the same values in each."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from quoteflow import schemas
from quoteflow.plans import history_jobs
from quoteflow.sources.targets import Target, deliver

from .compare import rows_of, same_rows

T = dt.datetime(2024, 6, 3, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
SCHEMA = schemas.StructType([f for f in schemas.ASSET_HISTORY_DAY.fields if f.name != "day"])
FORMATS = {"parquet": {"compression": "zstd"}, "orc": {}, "json": {"compression": "gzip"}}


@pytest.mark.parametrize("kind", FORMATS)
def test_values_survive_and_a_second_delivery_adds_nothing(spark, scratch, kind):
    columns = SCHEMA.fieldNames()
    made = [("a", T, "  Éa\t\"x ", 0.1 + 0.2, None, 1e-300, None), ("b", T, None, None, None, -1.5e22, None), ("c", T, "", 3.0, None, None, None)]
    rows = spark.createDataFrame(made, SCHEMA)
    target = Target(kind, tempfile.mkdtemp(prefix="target-", dir=scratch) + "/t", FORMATS[kind])
    assert deliver(rows.limit(0), target).count() == 0
    deliver(rows.where("id = 'c'"), target)
    for _ in range(2):
        same_rows(rows_of(deliver(rows, target).collect(), columns), rows_of(rows.collect(), columns))
    other = spark.createDataFrame([("d", T, "d", 1.0, 1.0, 1.0, 1.0), ("a", T, "new", 1.0, 1.0, 1.0, 1.0)], SCHEMA)
    assert deliver(other, target).count() == 2
    assert deliver(rows.limit(0), target).count() == 0
    stored = target.read(spark, SCHEMA)
    assert stored.count() == 4 and stored.where("id = 'a'").first().asset_id == made[0][2]


def test_export_is_the_paired_history_in_every_format(spark, sf0001, scratch):
    want = rows_of(history_jobs.paired_history(spark, sf0001).collect(), schemas.ASSET_HISTORY_COLUMNS)
    for kind in FORMATS:
        out = tempfile.mkdtemp(prefix="export-", dir=scratch) + "/t"
        found = history_jobs.history_export(spark, sf0001, kind, FORMATS[kind], out)
        assert found.columns == schemas.ASSET_HISTORY_COLUMNS
        same_rows(rows_of(found.collect(), found.columns), want)


def test_pairs_are_written_to_the_target_only(spark, sf0001, scratch, monkeypatch):
    """What is stored beside the target are the messages, of which pairs are a multiple."""
    stored = []
    monkeypatch.setattr(history_jobs, "staged", lambda rows, *place: stored.append(rows.columns) or rows)
    out = tempfile.mkdtemp(prefix="export-", dir=scratch) + "/t"
    assert history_jobs.history_export(spark, sf0001, out=out).count() == spark.read.parquet(out).count() > 0
    assert stored and not any("id" in columns for columns in stored)

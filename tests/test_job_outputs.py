"""What the jobs leave behind: written tables, reruns, side tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.plans import archive_jobs, history_jobs, log_jobs
from quoteflow.sources import insert_new_keys
from quoteflow.streaming import jobs as streams


def fresh(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="job-", dir=scratch)


def test_history_batch_rerun_replaces_its_days(spark, sf0001, scratch):
    out = fresh(scratch) + "/history"
    first = sorted(r.id for r in history_jobs.history_batch(spark, sf0001, out=out).collect())
    again = sorted(r.id for r in history_jobs.history_batch(spark, sf0001, out=out).collect())
    assert first == again and len(first) == len(set(first)) > 0
    days = spark.read.parquet(out).select("day").distinct().collect()
    assert days and all(d.day is not None for d in days)


def test_ingest_twice_writes_each_message_once(spark, sf0001, scratch):
    out = fresh(scratch) + "/log"
    archive_jobs.quote_ingest(spark, sf0001, out=out)
    archive_jobs.rate_ingest(spark, sf0001, out=out)
    quotes = archive_jobs.quote_ingest(spark, sf0001, out=out).count()
    rates = archive_jobs.rate_ingest(spark, sf0001, out=out).count()
    log = spark.read.parquet(out)
    assert log.count() == quotes + rates
    assert log.select("topic", "offset").distinct().count() == quotes + rates


def test_typed_job_sets_bad_messages_aside(spark, sf0001, scratch):
    out = fresh(scratch)
    typed = log_jobs.typed_quotes(spark, sf0001, out=out).count()
    bad = spark.read.parquet(f"{out}/quarantine")
    labels = log_jobs.message_quarantine(spark, sf0001, out=fresh(scratch))
    quote_labels = labels.where(F.col("topic") == schemas.QUOTE_TOPIC)
    assert typed == quote_labels.where("good").count()
    assert bad.count() == quote_labels.where(~F.col("good")).count()
    log = spark.read.parquet(f"{sf0001}/feed_log.parquet").dropDuplicates(["topic", "partition", "offset"])
    kept = bad.join(log, ["topic", "partition", "offset"]).where(bad.value.eqNullSafe(log.value))
    assert kept.count() == bad.count()


def test_history_by_day_rerun_keeps_one_copy(spark, sf0001, scratch):
    out = fresh(scratch) + "/by_day"
    n = history_jobs.history_by_day(spark, sf0001, out=out).count()
    assert history_jobs.history_by_day(spark, sf0001, out=out).count() == n
    assert n == spark.read.parquet(f"{sf0001}/price_history.parquet").count()


def test_wide_quotes_appends_each_run(spark, sf0001, scratch):
    out = fresh(scratch)
    n = log_jobs.wide_quotes(spark, sf0001, out=out).count()
    assert log_jobs.wide_quotes(spark, sf0001, out=out).count() == n
    assert spark.read.parquet(f"{out}/table").count() == 2 * n


def test_failed_responses_keep_bodies_in_side_table(spark, sf0001, scratch):
    out = fresh(scratch) + "/failed"
    failed = archive_jobs.failed_responses(spark, sf0001, out=out)
    assert "body" in spark.read.parquet(out).columns
    assert failed.count() == spark.read.parquet(out).count()


def test_single_asset_stream_creates_catalog_table(spark, sf0001, scratch):
    out = fresh(scratch)
    rows = streams.single_asset_history_stream(spark, sf0001, out=out)
    assert rows.columns == schemas.HISTORY_COLUMNS
    names = [t.name for t in spark.catalog.listTables("quoteflow") if t.name.startswith("asset_history_")]
    assert max(spark.table(f"quoteflow.{n}").count() for n in names) == rows.count() > 0


def test_minute_coverage_pairs_add_up_to_history(spark, sf0001):
    coverage = history_jobs.minute_coverage(spark, sf0001)
    total = coverage.agg(F.sum("pairs")).first()[0]
    assert total == history_jobs.paired_history(spark, sf0001).count()


def test_unknown_symbol_gives_empty_history(spark, sf0001, scratch):
    batch = history_jobs.single_asset_history(spark, sf0001, symbol="NO-SUCH-SYMBOL", out=fresh(scratch) + "/h")
    stream = streams.single_asset_history_stream(spark, sf0001, symbol="NO-SUCH-SYMBOL", out=fresh(scratch))
    for df in (batch, stream):
        assert df.count() == 0
        assert df.columns == schemas.HISTORY_COLUMNS


def test_two_symbols_share_one_history_table(spark, sf0001, scratch):
    out = fresh(scratch) + "/history"
    first = history_jobs.single_asset_history(spark, sf0001, symbol="OARN", out=out).count()
    second = history_jobs.single_asset_history(spark, sf0001, symbol="JTKEL", out=out).count()
    history_jobs.single_asset_history(spark, sf0001, symbol="OARN", out=out)
    assert spark.read.parquet(out).count() == first + second > first > 0


def test_late_backfill_rerun_returns_only_its_own_rows(spark, sf0001, scratch):
    out = fresh(scratch) + "/late"
    assert history_jobs.history_late_backfill(spark, sf0001, out=out).count() > 0
    assert history_jobs.history_late_backfill(spark, sf0001, delay="2 days", out=out).count() == 0


def test_upsert_keeps_what_earlier_runs_merged(spark, sf0001, scratch):
    out = fresh(scratch)
    first = {r.id for r in history_jobs.single_asset_history(spark, sf0001, symbol="OARN", out=fresh(scratch) + "/h").collect()}
    second = {r.id for r in history_jobs.single_asset_history(spark, sf0001, symbol="JTKEL", out=fresh(scratch) + "/h").collect()}
    landed = {r.id for r in spark.read.parquet(f"{sf0001}/price_history.parquet").collect()}
    assert first and second
    history_jobs.history_upsert(spark, sf0001, symbol="OARN", out=out)
    merged = [r.id for r in history_jobs.history_upsert(spark, sf0001, symbol="JTKEL", out=out).collect()]
    assert len(merged) == len(set(merged)) and set(merged) == first | second | landed


def test_upsert_takes_in_new_rows_and_survives_a_shorter_log(spark, sf0001, scratch):
    data = fresh(scratch)
    for name in ("feed_log", "price_history"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    out = fresh(scratch)
    before = {r.id for r in history_jobs.history_upsert(spark, data, out=out).collect()}
    row = spark.read.parquet(f"{data}/price_history.parquet").limit(1).withColumn("id", F.lit("new"))
    spark.createDataFrame(row.collect(), row.schema).write.mode("append").parquet(f"{data}/price_history.parquet")
    spark.createDataFrame([], schemas.FEED_LOG).write.mode("overwrite").parquet(f"{data}/feed_log.parquet")
    assert {r.id for r in history_jobs.history_upsert(spark, data, out=out).collect()} == before | {"new"}


def test_a_rerun_replaces_changed_values_and_keeps_foreign_rows(spark, scratch):
    path = fresh(scratch) + "/history"
    columns = "id string, timestamp timestamp, asset_id string, price_usd double, supply double, market_cap_usd double, exchange_rate double"
    time = dt.datetime(2024, 6, 3, 10, tzinfo=dt.timezone.utc)

    def add(*rows):
        made = spark.createDataFrame([(i, time, "a", price, None, None, None) for i, price in rows], columns)
        return history_jobs.add_history(spark, made, path, schemas.ASSET_HISTORY_DAY)

    add(("a", 1.0), ("foreign", 7.0))
    assert add(("a", 2.0), ("b", 3.0)).count() == 2
    assert sorted((r.id, r.price_usd) for r in spark.read.parquet(path).collect()) == [("a", 2.0), ("b", 3.0), ("foreign", 7.0)]


def test_only_days_with_other_rows_are_looked_up_by_id(spark, scratch, monkeypatch):
    """Made-up rows: a new table and new days take theirs at once, equal days are left alone."""
    path = fresh(scratch) + "/history"
    columns = "id string, timestamp timestamp, asset_id string, price_usd double, supply double, market_cap_usd double, exchange_rate double"
    looked_up = []

    def lookup(spark, rows, *args, **kwargs):
        looked_up.append(sorted(r.id for r in rows.collect()))
        return insert_new_keys(spark, rows, *args, **kwargs)

    monkeypatch.setattr(history_jobs, "insert_new_keys", lookup)

    def add(*ids):
        made = [(i, dt.datetime(2024, 6, int(i[0]), 10, tzinfo=dt.timezone.utc), "a", 1.0, None, None, None) for i in ids]
        found = history_jobs.add_history(spark, spark.createDataFrame(made, columns), path, schemas.ASSET_HISTORY_DAY)
        assert sorted(r.id for r in found.collect()) == sorted(ids)
        return sorted(r.id for r in spark.read.parquet(path).select("id").collect())

    assert add("3a", "3b", "4a") == ["3a", "3b", "4a"]
    assert add("3a", "3b", "5a") == ["3a", "3b", "4a", "5a"]
    assert looked_up == []
    assert add("3a", "4a", "4b", "5a") == ["3a", "3b", "4a", "4b", "5a"]
    assert looked_up == [["3a", "4a", "4b"]]


def test_newest_pairs_join_only_the_newest_minutes(spark, sf001):
    few = history_jobs.joined_newest_n(spark, sf001, n=7)
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(timestamp") == 2
    everything = history_jobs.newest_pairs(history_jobs.paired_history(spark, sf001), 7)
    assert few.collect() == everything.collect()


def test_replay_reads_no_consumed_row_groups(spark, sf001):
    plan = log_jobs.replay_from_commits(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "And(EqualTo(partition,0),GreaterThanOrEq" in plan.split("PushedFilters", 1)[1]


def test_stored_history_shuffles_each_row_once(spark, scratch):
    # Rows and ids are made up for the test.
    def row(number, minute, asset="testcoin", id=None):
        time = dt.datetime(2024, 6, 3, 12, minute, tzinfo=dt.timezone.utc)
        return id or f"{number:08x}-0000-4000-8000-0123456789ab", time, asset, 2.5, None, 10.0, 16000.0, time.date()

    first = [row(1, 1), row(2, 2), row(3, 2), row(4, 2, None), row(5, 3, id="0A"), row(6, 3, id="plain text")]
    late = [row(2, 2), row(4, 2, None), row(5, 3, id="0A"), row(7, 0)]
    names = [f"stored_{fresh(scratch)[-8:]}_{kind}".lower() for kind in ("first", "late")]
    for name, rows in zip(names, (first, late)):
        spark.createDataFrame(rows, schemas.ASSET_HISTORY_DAY).write.saveAsTable(name)
    view = history_jobs.stored_history(spark, [*names, "no_such_table"])
    want = ["0A", "plain text", row(2, 2)[0], row(3, 2)[0], row(4, 2)[0], row(1, 1)[0], row(7, 0)[0]]
    assert [r.id for r in view.collect()] == want
    plan = view._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange ") == 1

"""Stream replays: several micro-batches, lateness, state release and restarts.

Each replay lands one Parquet file per micro-batch, with rising modification
times, and reads them with ``maxFilesPerTrigger=1``.
"""

from __future__ import annotations

import os
import tempfile
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quoteflow import schemas
from quoteflow.plans import archive_jobs, history_jobs, inputs
from quoteflow.plans.history_jobs import paired_history
from quoteflow.sources import insert_new_keys, readers
from quoteflow.streaming import jobs as S
from quoteflow.streaming import sinks
from quoteflow.streaming.progress import ProgressTable, read_progress

from .compare import rows_of, same_rows
from .rows import SAMPLE_QUOTE, at, quote, rate

ARROW_LOG = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("value", pa.binary()),
    ]
)


class Landing:
    """A folder that receives one log file per micro-batch."""

    def __init__(self, root: str):
        self.dir = tempfile.mkdtemp(prefix="landing-", dir=root)
        self.count = 0
        self.offsets = {schemas.QUOTE_TOPIC: 0, schemas.RATE_TOPIC: 0}

    def land(self, quotes=(), rates=()):
        rows = []
        for topic, times, make in ((schemas.QUOTE_TOPIC, quotes, quote), (schemas.RATE_TOPIC, rates, rate)):
            for t in times:
                rows.append((topic, 0, self.offsets[topic], at(20, self.count), make(t)))
                self.offsets[topic] += 1
        cols = list(zip(*rows)) if rows else [[] for _ in range(5)]
        table = pa.table([list(c) for c in cols], schema=ARROW_LOG)
        path = f"{self.dir}/batch-{self.count:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + self.count, 1_700_000_000 + self.count))
        self.count += 1


def _message_key(row):
    return row.topic, row.partition, row.offset, bytes(row.value)


def stream(spark, landing):
    return readers.stream_feed_log(spark, landing.dir, max_files_per_trigger=1)


def join_state_rows(query):
    sizes = []
    for p in query.recentProgress:
        for op in p.stateOperators:
            if "Join" in op.operatorName or "join" in op.operatorName.lower():
                sizes.append(op.numRowsTotal)
    return sizes


def history_table(spark, out):
    return spark.read.parquet(f"{out}/table").collect()


@pytest.fixture()
def root(scratch):
    return tempfile.mkdtemp(prefix="stream-", dir=scratch)


def test_eviction_replay(spark, root):
    landing = Landing(root)
    quote_batches = [[at(0, 5)], [at(1, 5)], [at(2, 5), at(0, 50)], [at(3, 5)], [at(4, 5)], [at(5, 5)],
                     [at(6, 5), at(0, 55)], [at(7, 5)]]
    for i, qs in enumerate(quote_batches):
        landing.land(quotes=qs, rates=[at(i, 20)])
    out = f"{root}/out"
    q = S.start_history(spark, stream(spark, landing), out, available_now=True, salt=1)
    S.run_to_end(q)
    rows = history_table(spark, out)
    assert len(rows) == 9
    assert len({r.id for r in rows}) == 9
    sizes = join_state_rows(q)
    assert sizes and max(sizes) <= 7
    salted = f"{root}/salted"
    S.run_to_end(S.start_history(spark, stream(spark, landing), salted, available_now=True, salt=4))
    assert sorted(r.id for r in history_table(spark, salted)) == sorted(r.id for r in rows)


def test_rows_within_the_delay_all_join(spark, root):
    landing = Landing(root)
    for qs, rs in [([at(0, 5)], [at(0, 20)]), ([at(1, 5)], [at(1, 20)]), ([at(1, 10)], []), ([at(1, 15)], []),
                   ([at(0, 50)], [])]:
        landing.land(quotes=qs, rates=rs)
    out = f"{root}/out"
    S.run_to_end(S.start_history(spark, stream(spark, landing), out, available_now=True))
    assert len(history_table(spark, out)) == 5


def test_restart_neither_loses_nor_repeats(spark, root):
    landing = Landing(root)
    for i in range(3):
        landing.land(quotes=[at(i, 5), at(i, 6)], rates=[at(i, 20)])
    out = f"{root}/out"
    S.run_to_end(S.start_history(spark, stream(spark, landing), out, available_now=True))
    assert len(history_table(spark, out)) == 6
    S.run_to_end(S.start_history(spark, stream(spark, landing), out, available_now=True))
    assert len(history_table(spark, out)) == 6
    for i in range(3, 5):
        landing.land(quotes=[at(i, 5)], rates=[at(i, 20), at(i, 21)])
    S.run_to_end(S.start_history(spark, stream(spark, landing), out, available_now=True))
    rows = history_table(spark, out)
    assert len(rows) == 10 and len({r.id for r in rows}) == 10


def test_copies_in_later_batches_pair_once(spark, root):
    landing = Landing(root)
    landing.land(quotes=[at(0, 5)], rates=[at(0, 20)])
    path = f"{landing.dir}/batch-0000.parquet"
    copy = pq.read_table(path)
    landing.land(quotes=[at(0, 30)])
    pq.write_table(copy, f"{landing.dir}/batch-0099.parquet")
    os.utime(f"{landing.dir}/batch-0099.parquet", (1_700_000_100, 1_700_000_100))
    out = f"{root}/out"
    S.run_to_end(S.start_history(spark, stream(spark, landing), out, available_now=True))
    assert len(history_table(spark, out)) == 2


@pytest.mark.parametrize("start", [S.start_history_all_currencies, S.start_history, S.start_history_merge])
def test_first_pairs_are_written_without_a_lookup(spark, root, monkeypatch, start):
    """The log holds copies of its messages; later batches are looked up by id."""
    looked_up = []

    def lookup(spark, rows, *args):
        looked_up.append(rows.count())
        return insert_new_keys(spark, rows, *args)

    monkeypatch.setattr(sinks, "insert_new_keys", lookup)
    landing = Landing(root)
    landing.land(quotes=[at(0, 5), at(0, 6)], rates=[at(0, 20), at(0, 21)])
    path = f"{landing.dir}/batch-0000.parquet"
    pq.write_table(pa.concat_tables([pq.read_table(path)] * 2), path)
    os.utime(path, (1_700_000_000, 1_700_000_000))
    out = f"{root}/first"
    S.run_to_end(start(spark, stream(spark, landing), out, available_now=True))
    assert looked_up == []
    assert len({r.id for r in history_table(spark, out)}) == len(history_table(spark, out)) == 4
    landing.land(quotes=[at(0, 7)])
    S.run_to_end(start(spark, stream(spark, landing), out, available_now=True))
    assert looked_up == [2]
    assert len({r.id for r in history_table(spark, out)}) == len(history_table(spark, out)) == 6


def test_pairs_of_a_quote_lie_together(spark, root):
    landing = Landing(root)
    landing.land(quotes=[at(0, s) for s in range(4)], rates=[at(0, s) for s in range(20, 25)])
    found = []
    pairs = S.stream_bucket_join(stream(spark, landing), salt=1).select("quote_offset")
    writer = pairs.writeStream.option("checkpointLocation", f"{root}/pairs").trigger(availableNow=True)
    S.run_to_end(writer.foreachBatch(lambda batch, _: found.extend(r.quote_offset for r in batch.collect())).start())
    assert len(found) == 20
    assert len([*groupby(found)]) == 4


def test_messages_that_land_hours_behind_are_kept(spark, root):
    landing = tempfile.mkdtemp(prefix="behind-", dir=root)
    for i, (partition, hour) in enumerate([(0, 12), (1, 10), (1, 10), (0, 12)]):
        log_time = at(0, 0).replace(hour=hour, minute=i)
        value = quote(at(i, 0)) if i < 3 else b"{oops"
        cols = [["asset_quotes"], pa.array([partition], pa.int32()), pa.array([i], pa.int64()), pa.array([log_time], pa.timestamp("us", tz="UTC")), pa.array([value], pa.binary())]
        pq.write_table(pa.table(cols, schema=ARROW_LOG), f"{landing}/batch-{i}.parquet")
        os.utime(f"{landing}/batch-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    for start, table, want in ((S.start_typed_quotes, "table", 3), (S.start_message_quarantine, "labels", 4)):
        out = f"{root}/{table}"
        for _ in range(2):
            S.run_to_end(start(spark, readers.stream_feed_log(spark, landing, 1), out, available_now=True))
            assert spark.read.parquet(f"{out}/{table}").count() == want
            assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_quote_exactly_one_minute_behind_pairs(spark, root):
    landing = Landing(root)
    for qs, rs in [([at(0, 5)], [at(0, 20)]), ([at(1, 20)], [at(1, 20)]), ([at(0, 20)], []), ([at(1, 30)], [])]:
        landing.land(quotes=qs, rates=rs)
    out = f"{root}/out"
    S.run_to_end(S.start_history(spark, stream(spark, landing), out, available_now=True, table_name="quoteflow.minute_behind"))
    assert len(history_table(spark, out)) == 4
    assert spark.table("quoteflow.minute_behind").count() == 4


def test_stream_equals_batch_on_the_whole_log(spark, sf0001, root):
    out = f"{root}/whole"
    got = S.history_stream(spark, sf0001, out=out)
    want = paired_history(spark, sf0001)
    cols = schemas.ASSET_HISTORY_COLUMNS
    same_rows(rows_of(got.collect(), cols), rows_of(want.collect(), cols))


def test_latest_stream_late_message_still_wins(spark, root):
    landing = Landing(root)
    landing.land(quotes=[at(5, 0)])
    landing.land(quotes=[at(6, 0)])
    landing.land(quotes=[at(9, 0)])
    landing.land(quotes=[at(7, 0)])
    out = f"{root}/latest"
    S.run_to_end(S.start_latest(spark, stream(spark, landing), out, available_now=True))
    rows = S.read_latest(spark, f"{out}/table").collect()
    assert [r.timestamp for r in rows] == [at(9, 0).replace(tzinfo=None)]


def test_quarantine_stream_restart_keeps_each_bad_message_once(spark, root):
    landing = Landing(root)
    landing.land(quotes=[at(0, 5)])
    out = f"{root}/quarantine"
    bad = pa.table(
        [["asset_quotes"] * 2, pa.array([1, 1], pa.int32()), pa.array([100, 101], pa.int64()),
         pa.array([at(20, 1)] * 2, pa.timestamp("us", tz="UTC")), pa.array([b"{oops", b"\xff"], pa.binary())],
        schema=ARROW_LOG,
    )
    pq.write_table(bad, f"{landing.dir}/batch-0050.parquet")
    os.utime(f"{landing.dir}/batch-0050.parquet", (1_700_000_050, 1_700_000_050))
    S.run_to_end(S.start_message_quarantine(spark, stream(spark, landing), out, available_now=True))
    S.run_to_end(S.start_message_quarantine(spark, stream(spark, landing), out, available_now=True))
    labels = spark.read.parquet(f"{out}/labels").collect()
    bad_rows = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.offset, r.good) for r in labels) == [(0, True), (100, False), (101, False)]
    assert sorted(bytes(r.value) for r in bad_rows) == sorted([b"\xff", b"{oops"])


def test_backfill_covers_what_a_log_order_replay_drops(spark, sf001, root):
    """Replaying the log in log-time order over many micro-batches drops only late pairs."""
    log = pq.read_table(f"{sf001}/feed_log.parquet").sort_by([("timestamp", "ascending")])
    landing = tempfile.mkdtemp(prefix="replay-", dir=root)
    batches = 48
    chunk = (log.num_rows + batches - 1) // batches
    for i in range(batches):
        path = f"{landing}/part-{i:03d}.parquet"
        pq.write_table(log.slice(i * chunk, chunk).cast(ARROW_LOG), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = f"{root}/replay"
    query = S.start_history(spark, readers.stream_feed_log(spark, landing, 1), out, available_now=True)
    S.run_to_end(query)
    streamed = {r.id for r in spark.read.parquet(f"{out}/table").select("id").collect()}
    batch = {r.id for r in history_jobs.history_batch(spark, sf001, out=f"{root}/batch").collect()}
    backfill = {r.id for r in history_jobs.history_late_backfill(spark, sf001, out=f"{root}/backfill").collect()}
    assert streamed <= batch
    assert batch - streamed <= backfill
    assert len(streamed) > len(batch) // 2
    assert batch - streamed, "the replay should drop some late pairs"


def test_ingest_streams_equal_batch_ingest_across_restart(spark, sf0001, root):
    for feed, batch_job in (("assets", archive_jobs.quote_ingest), ("rates", archive_jobs.rate_ingest)):
        out = f"{root}/ingest-{feed}"
        archive = readers.stream_api_responses(spark, f"{sf0001}/api_responses.parquet")
        S.run_to_end(S.start_ingest(spark, archive, out, feed, available_now=True))
        archive = readers.stream_api_responses(spark, f"{sf0001}/api_responses.parquet")
        S.run_to_end(S.start_ingest(spark, archive, out, feed, available_now=True))
        streamed = spark.read.parquet(f"{out}/log").select(*schemas.MESSAGE_COLUMNS).collect()
        batch = batch_job(spark, sf0001, out=f"{root}/batch-{feed}").collect()
        assert sorted(map(_message_key, streamed)) == sorted(map(_message_key, batch))


def test_latest_stream_resumes_its_state_after_restart(spark, root):
    landing = Landing(root)
    landing.land(quotes=[at(5, 0), at(6, 0)])
    out = f"{root}/latest-restart"
    S.run_to_end(S.start_latest(spark, stream(spark, landing), out, available_now=True))
    landing.land(quotes=[at(4, 0)])
    S.run_to_end(S.start_latest(spark, stream(spark, landing), out, available_now=True))
    rows = S.read_latest(spark, f"{out}/table").collect()
    assert [r.timestamp for r in rows] == [at(6, 0).replace(tzinfo=None)]
    landing.land(quotes=[at(8, 0)])
    S.run_to_end(S.start_latest(spark, stream(spark, landing), out, available_now=True))
    rows = S.read_latest(spark, f"{out}/table").collect()
    assert [r.timestamp for r in rows] == [at(8, 0).replace(tzinfo=None)]


def test_candles_and_archive_take_late_messages_and_restarts(spark, root):
    landing = Landing(root)
    landing.land(quotes=[at(5, 0), at(6, 0)], rates=[at(5, 0)])
    candles, archive = f"{root}/candles", f"{root}/archive"

    def run():
        S.run_to_end(S.start_candles(spark, stream(spark, landing), candles, available_now=True))
        S.run_to_end(S.start_raw_log_archive(spark, stream(spark, landing), archive, available_now=True))
        rows = spark.read.parquet(f"{candles}/table").orderBy("hour").collect()
        return [r.quotes for r in rows], spark.read.parquet(f"{archive}/table").count()

    assert run() == ([2], 3)
    assert run() == ([2], 3)
    copy = pq.read_table(f"{landing.dir}/batch-0000.parquet")
    landing.land(quotes=[at(65, 0)])
    landing.land(quotes=[at(1, 0)])
    pq.write_table(copy, f"{landing.dir}/batch-0099.parquet")
    os.utime(f"{landing.dir}/batch-0099.parquet", (1_700_000_100, 1_700_000_100))
    assert run() == ([3, 1], 5)


def test_latest_values_survive_new_epochs_and_repeated_batches(spark, root, monkeypatch):
    monkeypatch.setattr(S, "EPOCH_BATCHES", 2)
    landing = Landing(root)
    landing.land(quotes=[at(5, 0)])
    first = pq.read_table(f"{landing.dir}/batch-0000.parquet")
    other = [v.replace(SAMPLE_QUOTE["id"].encode(), b"other") for v in first["value"].to_pylist()]
    moved = first.set_column(4, ARROW_LOG.field("value"), [other]).set_column(1, ARROW_LOG.field("partition"), [pa.array([5], pa.int32())])
    pq.write_table(pa.concat_tables([first, moved]), f"{landing.dir}/batch-0000.parquet")
    os.utime(f"{landing.dir}/batch-0000.parquet", (1_700_000_000, 1_700_000_000))
    for minute in range(6, 12):
        landing.land(quotes=[at(minute, 0)])
    out = f"{root}/latest-epochs"
    S.run_to_end(S.start_latest(spark, stream(spark, landing), out, available_now=True))
    stored = spark.read.parquet(f"{out}/table")
    newest = stored.agg({"epoch": "max"}).first()[0]
    assert newest >= 2 and stored.where(f"epoch = {newest} and asset_id = 'other'").count() == 1
    stored.where(f"epoch = {newest}").drop("epoch").write.mode("append").parquet(f"{out}/table/epoch={newest}")
    rows = {r.asset_id: r.timestamp.minute for r in S.read_latest(spark, f"{out}/table").collect()}
    assert rows == {"other": 5, SAMPLE_QUOTE["id"]: 11}


def test_progress_table_has_a_row_for_each_batch(spark, root):
    landing = Landing(root)
    for minute in range(4):
        landing.land(quotes=[at(minute, 10), at(minute, 20)], rates=[at(minute, 30)])
    out = f"{root}/progress"
    progress = ProgressTable(spark, f"{out}/batches")
    S.run_to_end(S.start_history(spark, stream(spark, landing), out, available_now=True, progress=progress))
    progress.close()
    rows = read_progress(spark, f"{out}/batches").orderBy("batch_id").collect()
    assert [r.batch_id for r in rows] == list(range(len(rows))) and len(rows) >= 4
    assert sum(r.rows_written for r in rows) == len(history_table(spark, out)) == 8
    assert sum(r.input_rows for r in rows) >= 12
    assert rows[0].watermark is None and rows[-1].watermark == at(2, 20).replace(tzinfo=None)
    assert max(r.state_rows for r in rows) > 0 and all(r.late_rows_dropped == 0 for r in rows)


def test_typed_tables_are_split_by_offset_range(spark, root, monkeypatch):
    monkeypatch.setattr(S, "OFFSET_RANGE", 3)
    landing = Landing(root)
    for minute in range(4):
        landing.land(quotes=[at(minute, 10), at(minute, 20)])
    out = f"{root}/typed-ranges"
    S.run_to_end(S.start_typed_quotes(spark, stream(spark, landing), out, available_now=True))
    stored = spark.read.parquet(f"{out}/table").groupBy("offset_range").count().orderBy("offset_range").collect()
    assert [tuple(r) for r in stored] == [(0, 3), (1, 3), (2, 2)]


def test_typed_batches_keep_the_bytes_of_bad_messages_only(spark, root, monkeypatch):
    held = []

    def recording_writer(name, outputs):
        write = sinks.keyed_writer(name, outputs)

        def record(batch, batch_id):
            held.extend(bytes(r.value) for r in batch.where("value IS NOT NULL").select("value").collect())
            write(batch, batch_id)

        return record

    monkeypatch.setattr(S, "keyed_writer", recording_writer)
    bad = b'{"id": "testcoin"'  # cut short for the test
    landing = Landing(root)
    good = quote
    monkeypatch.setitem(globals(), "quote", lambda t: bad if t == at(1, 0) else good(t))
    landing.land(quotes=[at(0, 0), at(1, 0), at(2, 0)])
    out = f"{root}/typed-held"
    S.run_to_end(S.start_typed_quotes(spark, stream(spark, landing), out, available_now=True))
    assert held == [bad]
    assert [bytes(r.value) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [bad]
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/table").collect()) == [0, 2]


def plain_alerts(rows, percent):
    """The alerts of typed quotes, found one quote at a time."""
    seen, reference, alerts = {}, {}, []
    for r in sorted(rows, key=lambda r: (r.log_time, r.partition, r.offset)):
        if r.asset_id is None or r.timestamp is None or r.price_usd is None or not 0 < r.price_usd < float("inf"):
            continue
        if r.asset_id in seen and r.timestamp <= seen[r.asset_id]:
            continue
        seen[r.asset_id] = r.timestamp
        base = reference.setdefault(r.asset_id, r.price_usd)
        if abs(r.price_usd - base) * 100 >= percent * base:
            alerts.append((r.partition, r.offset, r.asset_id, r.timestamp, r.price_usd, base))
            reference[r.asset_id] = r.price_usd
    return sorted(alerts)


@pytest.mark.parametrize("percent", [5.0, 0.5])
def test_price_alerts_equal_those_of_single_quotes(spark, sf001, root, percent):
    rows = S.price_alerts(spark, sf001, percent, tempfile.mkdtemp(dir=root)).collect()
    assert all(abs(r.change_percent - 100 * (r.price_usd / r.reference_price - 1)) < 1e-9 for r in rows)
    found = sorted(tuple(r)[:6] for r in rows)
    assert found and found == plain_alerts(inputs.typed_quotes(spark, sf001).collect(), percent)


def test_price_alerts_don_t_depend_on_batches_or_restarts(spark, root, monkeypatch):
    """Made-up prices that drift; a restart and new epochs lie between the batches."""
    monkeypatch.setattr(S, "EPOCH_BATCHES", 2)
    landing, out = Landing(root), tempfile.mkdtemp(dir=root)
    prices = [100, 104, 105, 109, 111, 104, 99, 100, 94, 120, 120, 113]
    alerts = [(2, 105.0, 100.0), (4, 111.0, 105.0), (5, 104.0, 111.0), (8, 94.0, 104.0), (9, 120.0, 94.0), (11, 113.0, 120.0)]
    for i, price in enumerate(prices):
        monkeypatch.setitem(SAMPLE_QUOTE, "priceUsd", str(price))
        landing.land(quotes=[at(i, 0)])
        if i in (5, 11):
            S.run_to_end(S.start_price_alerts(spark, stream(spark, landing), out, available_now=True, state_partitions=2))
    table = spark.read.schema(S.ALERT_SCHEMA).parquet(f"{out}/table")
    one_batch = tempfile.mkdtemp(dir=root)
    S.run_to_end(S.start_price_alerts(spark, readers.stream_feed_log(spark, landing.dir), one_batch, available_now=True, state_partitions=2))
    again = spark.read.schema(S.ALERT_SCHEMA).parquet(f"{one_batch}/table")
    found = sorted((r.offset, r.price_usd, r.reference_price) for r in table.collect())
    assert found == sorted((r.offset, r.price_usd, r.reference_price) for r in again.collect())
    assert found == alerts

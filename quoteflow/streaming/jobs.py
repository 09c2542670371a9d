"""Structured Streaming jobs over the message log and the response archive.

Each job comes in two forms:

- ``start_<job>(spark, source, out, ...)`` starts the query and returns the
  ``StreamingQuery``; by default it triggers every 10 seconds and runs until
  stopped, with its checkpoint in ``<out>/checkpoint``.
- ``<job>(spark, data_dir, out=None)`` processes everything landed so far
  (``availableNow``) into a fresh run folder and returns the table it wrote.

Every output table is keyed, and a batch adds only keys that it lacks, so copies
of a message add nothing and no message is too late.  The pairing join keys on
``window()`` of the watermarked event time, so its state for a minute is released
once the minute is behind the one-minute lateness limit.  The latest values keep one
row of state per asset, and price alerts keep theirs in a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow import schemas
from quoteflow.functions import is_json_message
from quoteflow.operators import latest_per_key, pairing, with_day
from quoteflow.operators.alerts import alerts_of, price_steps, references_of
from quoteflow.operators.decode import (
    MESSAGE,
    QUOTE_WIRE,
    RATE_WIRE,
    quote_fields,
    rate_fields_of,
    raw_part,
    type_quotes,
    type_rates,
    typed_or_raw,
    typed_part,
    typed_quotes_of,
    typed_rates_of,
    with_message,
)
from quoteflow.operators.latest import HEADLINE_COLUMNS, TILE_COLUMNS
from quoteflow.operators.market import candles, hour_number, priced
from quoteflow.operators.pairing import history_all_currency_rows, history_rows
from quoteflow.operators.responses import quote_messages, rate_messages
from quoteflow.plans.history_jobs import history_late_backfill, stored_history
from quoteflow.sources import ensure_table, insert_new_keys, readers
from quoteflow.sources.readers import table_path
from quoteflow.sources.sinks import replace_partitions, touched_partitions
from quoteflow.sources.workspace import job_dir
from quoteflow.streaming.progress import ProgressTable, read_progress
from quoteflow.streaming.sinks import Output, create_outputs, keyed_writer

TRIGGER = "10 seconds"
LATENESS = "1 minute"
# Tasks that share one minute's join work and state.  On a live stream nearly
# every row of a micro-batch falls in the current minute, so without salting
# one task would join them all.  Fixed per checkpoint: the salt is part of the
# state key.
STREAM_SALT = 8
# Batches after which a latest-value table begins anew with a copy of all assets.
EPOCH_BATCHES = 100


def _run_dir(spark: SparkSession, data_dir: str, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else f"{job_dir(spark, data_dir, job)}/run-{uuid.uuid4().hex[:12]}"


def _start(
    stream: DataFrame,
    name: str,
    out: str,
    writer,
    trigger: str | None,
    available_now: bool,
    mode: str = "append",
    state_partitions: int | None = None,
    progress: ProgressTable | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query with its checkpoint in ``<out>/checkpoint``.

    ``state_partitions`` fixes how many partitions the query's state is split
    into.  A streaming query takes that number from the session when it first
    starts and keeps it in its checkpoint for good, so it is set only around
    ``start()``; the session's own setting is left as it was.
    """
    spark = stream.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        w = stream.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/checkpoint").foreachBatch(writer)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger or TRIGGER)
        query_name = f"{name}-{uuid.uuid4().hex[:8]}"
        if progress:
            progress.listen(query_name)
        return w.queryName(query_name).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _run_over_log(start, spark: SparkSession, data_dir: str, out: str, *args, **kwargs) -> StreamingQuery:
    """Run a ``start_*`` job over the landed message log until it is fully processed.

    The state is split into as many partitions as the session has cores.
    """
    log_stream = _log_stream(spark, data_dir)
    query = start(spark, log_stream, out, *args, available_now=True, state_partitions=_cores(spark), **kwargs)
    run_to_end(query)
    return query


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _read(spark: SparkSession, path: str, columns, schema: schemas.StructType) -> DataFrame:
    """Read back an output with its declared schema (empty when nothing was written)."""
    return spark.read.schema(schema).parquet(path).select(*columns)


LABEL_SCHEMA = (
    schemas.StructType()
    .add("topic", "string")
    .add("partition", "integer")
    .add("offset", "long")
    .add("timestamp", "timestamp")
    .add("good", "boolean")
)
MESSAGE_SCHEMA = (
    schemas.StructType().add("topic", "string").add("partition", "integer").add("offset", "long").add("value", "binary")
)
ALL_CURRENCY_HISTORY_SCHEMA = (
    schemas.StructType()
    .add("id", "string")
    .add("timestamp", "timestamp")
    .add("asset_id", "string")
    .add("currency", "string")
    .add("price_usd", "double")
    .add("supply", "double")
    .add("market_cap_usd", "double")
    .add("exchange_rate", "double")
    .add("day", "date")
)


def _typed_schema(spark: SparkSession, wire, typed_of) -> schemas.StructType:
    """Schema of a typed table, from the typing plan itself (no job runs)."""
    return typed_of(with_message(spark.createDataFrame([], schemas.FEED_LOG), wire)).schema


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.stream_feed_log(spark, table_path(data_dir, "feed_log"))


MESSAGE_KEY = ("topic", "partition", "offset")
BAD_SCHEMA = schemas.StructType([f for f in schemas.FEED_LOG.fields])
# Offsets that share a folder of a table keyed by message position.
OFFSET_RANGE = 1_000_000


def by_position(path: str, schema: schemas.StructType, keys, derive=lambda rows: rows) -> Output:
    """A table keyed by message position, partitioned by ranges of offsets.

    A batch holds neighbouring offsets, so it looks for its keys in the files of one
    or two ranges, however long the stream has run.
    """

    def placed(batch: DataFrame) -> DataFrame:
        return derive(batch).withColumn("offset_range", F.floor(F.col("offset") / OFFSET_RANGE))

    stored = schemas.StructType([*schema.fields]).add("offset_range", "long")
    return Output(path, stored, keys, "offset", "offset_range", placed)


# ---------------------------------------------------------------- quarantine


def start_message_quarantine(
    spark: SparkSession, log_stream: DataFrame, out: str, trigger: str | None = None, available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Label each message good or bad into ``<out>/labels``; bad ones with bytes into ``<out>/quarantine``."""
    good = is_json_message(F.col("value"))
    labelled = log_stream.select(*MESSAGE_KEY, "timestamp", "value", good.alias("good"))
    labelled = labelled.withColumn("value", F.when(~F.col("good"), F.col("value")))
    outputs = [
        by_position(f"{out}/labels", LABEL_SCHEMA, MESSAGE_KEY, lambda b: b.drop("value")),
        by_position(f"{out}/quarantine", BAD_SCHEMA, MESSAGE_KEY, lambda b: b.where(~F.col("good"))),
    ]
    create_outputs(spark, outputs)
    writer = keyed_writer("message_quarantine", outputs)
    return _start(
        labelled, "message_quarantine", out, writer, trigger, available_now, state_partitions=state_partitions
    )


def message_quarantine_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The message log read as a stream, split into labels and a quarantine of bad messages."""
    out = _run_dir(spark, data_dir, "message_quarantine_stream", out)
    _run_over_log(start_message_quarantine, spark, data_dir, out)
    return _read(spark, f"{out}/labels", LABEL_SCHEMA.fieldNames(), LABEL_SCHEMA)


# ---------------------------------------------------------------- raw archive

ARCHIVE_SCHEMA = schemas.StructType([*schemas.FEED_LOG.fields]).add("day", "date")


def start_raw_log_archive(
    spark: SparkSession, log_stream: DataFrame, out: str, trigger: str | None = None, available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Add every message, bytes unchanged, to ``<out>/table``, partitioned by topic and UTC day of log time."""
    outputs = [Output(f"{out}/table", ARCHIVE_SCHEMA, MESSAGE_KEY, "offset", ("topic", "day"), with_day)]
    create_outputs(spark, outputs)
    writer = keyed_writer("raw_log_archive", outputs)
    return _start(log_stream, "raw_log_archive", out, writer, trigger, available_now, state_partitions=state_partitions)


def raw_log_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every raw message of the log, kept for longer than the broker keeps it."""
    out = _run_dir(spark, data_dir, "raw_log_archive", out)
    _run_over_log(start_raw_log_archive, spark, data_dir, out)
    return _read(spark, f"{out}/table", ("topic", "partition", "offset", "timestamp", "value", "day"), ARCHIVE_SCHEMA)


# ---------------------------------------------------------------- typed tables


def _start_typed(
    spark, log_stream, out, topic, wire, fields_of, typed_of, name, trigger, available_now, state_partitions=None
) -> StreamingQuery:
    rows = typed_or_raw(with_message(log_stream.where(F.col("topic") == topic), wire), fields_of(F.col(MESSAGE)))
    outputs = [
        by_position(f"{out}/quarantine", BAD_SCHEMA, MESSAGE_KEY, raw_part),
        by_position(f"{out}/table", _typed_schema(spark, wire, typed_of), ("partition", "offset"), typed_part),
    ]
    create_outputs(spark, outputs)
    return _start(
        rows, name, out, keyed_writer(name, outputs), trigger, available_now, state_partitions=state_partitions
    )


def start_typed_quotes(
    spark, log_stream, out, trigger=None, available_now=False, state_partitions=None
) -> StreamingQuery:
    """Keep the typed quote table ``<out>/table`` current; bad messages to ``<out>/quarantine``."""
    return _start_typed(
        spark, log_stream, out, schemas.QUOTE_TOPIC, QUOTE_WIRE, quote_fields, typed_quotes_of, "typed_quotes",
        trigger, available_now, state_partitions,
    )


def start_typed_rates(
    spark, log_stream, out, trigger=None, available_now=False, state_partitions=None
) -> StreamingQuery:
    """Keep the typed rate table ``<out>/table`` current; bad messages to ``<out>/quarantine``."""
    return _start_typed(
        spark, log_stream, out, schemas.RATE_TOPIC, RATE_WIRE, rate_fields_of, typed_rates_of, "typed_rates",
        trigger, available_now, state_partitions,
    )


def typed_quotes_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The quote topic read as a stream into a typed quote table."""
    out = _run_dir(spark, data_dir, "typed_quotes_stream", out)
    _run_over_log(start_typed_quotes, spark, data_dir, out)
    schema = _typed_schema(spark, QUOTE_WIRE, typed_quotes_of)
    return _read(spark, f"{out}/table", schemas.TYPED_QUOTE_COLUMNS, schema)


def typed_rates_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The rate topic read as a stream into a typed rate table."""
    out = _run_dir(spark, data_dir, "typed_rates_stream", out)
    _run_over_log(start_typed_rates, spark, data_dir, out)
    schema = _typed_schema(spark, RATE_WIRE, typed_rates_of)
    return _read(spark, f"{out}/table", schemas.TYPED_RATE_COLUMNS, schema)


# ---------------------------------------------------------------- history


def with_lateness(df: DataFrame, delay: str = LATENESS, column: str = "timestamp") -> DataFrame:
    """Declare event time and the allowed lateness of a stream (rows without time removed)."""
    return df.where(F.col(column).isNotNull()).withWatermark(column, delay)


def stream_bucket_join(
    log_stream: DataFrame,
    symbol: str | None = None,
    all_currencies: bool = False,
    lateness: str = LATENESS,
    salt: int = STREAM_SALT,
) -> DataFrame:
    """Stream-stream join of quotes and USD rates of the same minute under a lateness limit.

    Each side declares its event time with a ``lateness`` watermark and joins on
    the minute window, so state is released once a minute is behind the limit.
    A copy of a message does not pair again.
    """

    def side(topic, typer):
        rows = log_stream.where(F.col("topic") == topic)
        return with_lateness(typer(rows, dedupe=False), lateness)

    quotes = side(schemas.QUOTE_TOPIC, type_quotes)
    if symbol is not None:
        quotes = quotes.where(F.col("symbol") == symbol)
    rates = pairing.usd_rates(side(schemas.RATE_TOPIC, type_rates))
    keep = ["rates"] if all_currencies else [pairing.rate_for(F.col("rates"), "IDR").alias("exchange_rate")]
    return pairing.bucket_join(pairing.quote_side(quotes), pairing.rate_side(rates, keep=keep), salt=salt)


HISTORY_SCHEMA = schemas.ASSET_HISTORY_DAY


def start_history(
    spark: SparkSession,
    log_stream: DataFrame,
    out: str,
    trigger: str | None = None,
    available_now: bool = False,
    symbol: str | None = None,
    table_name: str | None = None,
    salt: int = STREAM_SALT,
    state_partitions: int | None = None,
    progress: ProgressTable | None = None,
) -> StreamingQuery:
    """Append history pairs to ``<out>/table`` (partitioned by UTC day), creating it if absent.

    With ``progress``, what each batch did is added to that table.
    """
    with_asset = symbol is None
    schema = schemas.ASSET_HISTORY_DAY if with_asset else schemas.HISTORY_DAY
    rows = history_rows(stream_bucket_join(log_stream, symbol=symbol, salt=salt), with_asset=with_asset)
    outputs = [Output(f"{out}/table", schema, ["id"], "timestamp", "day", with_day, table_name, distinct=True)]
    create_outputs(spark, outputs)
    name = "history" if with_asset else "single_asset_history"
    writer = keyed_writer(name, outputs, progress.wrote if progress else None)
    return _start(rows, name, out, writer, trigger, available_now, state_partitions=state_partitions, progress=progress)


def history_stream_progress(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per batch of the history stream: rows read and written, watermark, join state, and rows dropped as late."""
    out = _run_dir(spark, data_dir, "history_stream_progress", out)
    progress = ProgressTable(spark, f"{out}/progress")
    _run_over_log(start_history, spark, data_dir, out, progress=progress)
    progress.close()
    return read_progress(spark, f"{out}/progress")


def history_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The history table kept current from the message log read as a stream."""
    out = _run_dir(spark, data_dir, "history_stream", out)
    _run_over_log(start_history, spark, data_dir, out)
    return _read(spark, f"{out}/table", schemas.ASSET_HISTORY_COLUMNS, schemas.ASSET_HISTORY_DAY)


def single_asset_history_stream(
    spark: SparkSession, data_dir: str, symbol: str = "OARN", out: str | None = None, table_name: str | None = None
) -> DataFrame:
    """The tracked asset's history appended from the stream to the catalog table ``table_name``.

    Without a name, each run writes a table of its own.
    """
    out = _run_dir(spark, data_dir, "single_asset_history_stream", out)
    name = table_name or f"quoteflow.asset_history_{uuid.uuid4().hex[:8]}"
    _run_over_log(start_history, spark, data_dir, out, symbol=symbol, table_name=name)
    return _read(spark, f"{out}/table", schemas.HISTORY_COLUMNS, schemas.HISTORY_DAY)


def start_history_all_currencies(
    spark: SparkSession, log_stream: DataFrame, out: str, trigger: str | None = None, available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append every-currency history rows to ``<out>/table``, partitioned by UTC day."""
    rows = history_all_currency_rows(stream_bucket_join(log_stream, all_currencies=True))
    outputs = [Output(f"{out}/table", ALL_CURRENCY_HISTORY_SCHEMA, ["id", "currency"], "timestamp", "day", with_day, distinct=True)]
    create_outputs(spark, outputs)
    return _start(rows, "history_all_currencies", out, keyed_writer("history_all_currencies", outputs),
                  trigger, available_now, state_partitions=state_partitions)


def history_all_currencies_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every-currency history kept current from the message log read as a stream."""
    out = _run_dir(spark, data_dir, "history_all_currencies_stream", out)
    _run_over_log(start_history_all_currencies, spark, data_dir, out)
    columns = [f for f in ALL_CURRENCY_HISTORY_SCHEMA.fieldNames() if f != "day"]
    return _read(spark, f"{out}/table", columns, ALL_CURRENCY_HISTORY_SCHEMA)


def start_history_merge(
    spark: SparkSession, log_stream: DataFrame, out: str, trigger: str | None = None, available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Merge history pairs into the keyed store ``<out>/table`` by id, one row per id."""
    return start_history(spark, log_stream, out, trigger, available_now, state_partitions=state_partitions)


def history_stream_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The history stream merged by id into a keyed store."""
    out = _run_dir(spark, data_dir, "history_stream_merge", out)
    _run_over_log(start_history_merge, spark, data_dir, out)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/table").select(*schemas.ASSET_HISTORY_COLUMNS)


def dashboard_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The stored history, newest first: the stream's table and the late backfill, read by their catalog names."""
    out = _run_dir(spark, data_dir, "dashboard_history", out)
    names = [f"quoteflow.{kind}_{uuid.uuid4().hex[:8]}" for kind in ("history", "late_history")]
    _run_over_log(start_history, spark, data_dir, f"{out}/stream", table_name=names[0])
    history_late_backfill(spark, data_dir, out=f"{out}/late")
    ensure_table(spark, f"{out}/late", HISTORY_SCHEMA, ["day"], name=names[1])
    return stored_history(spark, names)


# ---------------------------------------------------------------- latest values


def _latest_schema(values) -> schemas.StructType:
    types = {"timestamp": schemas.TimestampType()}
    return schemas.StructType(
        [schemas.StructField("asset_id", schemas.StringType())]
        + [schemas.StructField(v, types.get(v, schemas.DoubleType())) for v in values]
        + [schemas.StructField("batch", schemas.LongType()), schemas.StructField("epoch", schemas.LongType())]
    )


def start_latest(
    spark: SparkSession,
    log_stream: DataFrame,
    out: str,
    values=TILE_COLUMNS,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the values of each asset's latest quote in ``<out>/table``, for :func:`read_latest`.

    The aggregation runs in update mode, so each trigger emits only the assets whose
    latest message changed.  A batch adds them as new versions and rewrites nothing, so
    that no asset is lost when the driver dies midway.  Every ``EPOCH_BATCHES`` batches a new
    epoch begins with a copy of all assets, and older epochs need not be read or kept.
    """
    quotes = type_quotes(log_stream.where(F.col("topic") == schemas.QUOTE_TOPIC), dedupe=False)
    latest = latest_per_key(quotes, ("asset_id",), values)
    schema = _latest_schema(values)
    ensure_table(spark, f"{out}/table", schema, ["epoch"])

    def write(batch: DataFrame, batch_id: int) -> None:
        _add_versions(spark, batch, f"{out}/table", values, batch_id)

    return _start(latest, "latest", out, write, trigger, available_now, mode="update", state_partitions=state_partitions)


def _add_versions(spark: SparkSession, rows: DataFrame, path: str, values, batch_id: int) -> None:
    """Add a batch's values as new versions of their assets."""
    rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
    if batch_id and batch_id % EPOCH_BATCHES == 0:
        rows = rows.unionByName(_newest_versions(spark, path, values, before=batch_id))
    rows = rows.withColumn("epoch", F.lit(batch_id // EPOCH_BATCHES).cast("long"))
    rows.select(_latest_schema(values).fieldNames()).write.mode("append").partitionBy("epoch").parquet(path)


def _newest_versions(spark: SparkSession, path: str, values, before: int | None = None) -> DataFrame:
    """Each asset's newest version (of a batch before ``before``).

    The newest epoch may still lack a part of its copy, so the one before it is read too.
    """
    stored = spark.read.schema(_latest_schema(values)).parquet(path)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    newest = stored.agg(F.max("epoch")).first()[0] or 0
    row = F.max_by(F.struct(*values, "batch"), "batch").alias("_row")
    return stored.where(F.col("epoch") >= newest - 1).groupBy("asset_id").agg(row).select("asset_id", "_row.*")


def read_latest(spark: SparkSession, path: str, values=TILE_COLUMNS) -> DataFrame:
    """Current per-asset rows of a table written by :func:`start_latest`."""
    return _newest_versions(spark, path, values).drop("batch")


def latest_tiles_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-asset latest dashboard measures kept current as quote messages arrive."""
    out = _run_dir(spark, data_dir, "latest_tiles_stream", out)
    _run_over_log(start_latest, spark, data_dir, out, TILE_COLUMNS)
    return read_latest(spark, f"{out}/table", TILE_COLUMNS).select("asset_id", *TILE_COLUMNS)


def latest_headline_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-asset headline price and market cap kept current as quote messages arrive."""
    out = _run_dir(spark, data_dir, "latest_headline_stream", out)
    _run_over_log(start_latest, spark, data_dir, out, HEADLINE_COLUMNS)
    return read_latest(spark, f"{out}/table", HEADLINE_COLUMNS).select("asset_id", *HEADLINE_COLUMNS)


# ---------------------------------------------------------------- candles

TICK_SCHEMA = (
    schemas.StructType()
    .add("partition", "integer")
    .add("offset", "long")
    .add("asset_id", "string")
    .add("timestamp", "timestamp")
    .add("price_usd", "double")
    .add("hour_no", "long")
)
CANDLE_SCHEMA = (
    schemas.StructType()
    .add("asset_id", "string")
    .add("hour", "timestamp")
    .add("open", "double")
    .add("high", "double")
    .add("low", "double")
    .add("close", "double")
    .add("quotes", "long")
    .add("hour_no", "long")
)


def start_candles(
    spark: SparkSession, log_stream: DataFrame, out: str, trigger: str | None = None, available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep one price candle per asset and hour in ``<out>/table``, however late its quotes come.

    Prices are kept by message position in ``<out>/ticks``.  Each batch rebuilds the
    candles of the hours it touches from there, so a batch delivered again changes nothing.
    """
    quotes = type_quotes(log_stream.where(F.col("topic") == schemas.QUOTE_TOPIC), dedupe=False)
    ticks = quotes.dropna(subset=["asset_id", "timestamp", "price_usd"]).withColumn("hour_no", hour_number("timestamp"))
    ensure_table(spark, f"{out}/ticks", TICK_SCHEMA, ["hour_no"])
    ensure_table(spark, f"{out}/table", CANDLE_SCHEMA, ["hour_no"])

    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            hours = touched_partitions(cached, "hour_no")
            if hours:
                insert_new_keys(spark, cached, f"{out}/ticks", TICK_SCHEMA, ("partition", "offset"), "hour_no", "offset")
                stored = spark.read.schema(TICK_SCHEMA).parquet(f"{out}/ticks").where(F.col("hour_no").isin(hours))
                rebuilt = candles(stored).withColumn("hour_no", hour_number("hour"))
                replace_partitions(rebuilt, f"{out}/table", ["hour_no"])
        finally:
            cached.unpersist()

    return _start(
        ticks.select(TICK_SCHEMA.fieldNames()), "candles", out, write, trigger, available_now, state_partitions=state_partitions
    )


def live_candles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Opening, highest, lowest and closing price per asset and hour, kept current as quote messages arrive."""
    out = _run_dir(spark, data_dir, "live_candles", out)
    _run_over_log(start_candles, spark, data_dir, out)
    return _read(spark, f"{out}/table", [c for c in CANDLE_SCHEMA.fieldNames() if c != "hour_no"], CANDLE_SCHEMA)


# ---------------------------------------------------------------- alerts

ALERT_SCHEMA = (
    schemas.StructType()
    .add("partition", "integer")
    .add("offset", "long")
    .add("asset_id", "string")
    .add("timestamp", "timestamp")
    .add("price_usd", "double")
    .add("reference_price", "double")
    .add("change_percent", "double")
    .add("day", "date")
)
REFERENCE_COLUMNS = ("timestamp", "price_usd")


def start_price_alerts(
    spark: SparkSession, log_stream: DataFrame, out: str, percent: float = 5.0, trigger: str | None = None, available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Add an alert to ``<out>/table`` each time an asset's price has moved by ``percent``.

    The prices that changes are measured from are kept as versions in ``<out>/references``.
    A batch starts from what earlier batches left there, so one delivered again finds
    the same alerts, and adds none twice.
    """
    quotes = priced(type_quotes(log_stream.where(F.col("topic") == schemas.QUOTE_TOPIC), dedupe=False))
    references = f"{out}/references"
    ensure_table(spark, references, _latest_schema(REFERENCE_COLUMNS), ["epoch"])
    ensure_table(spark, f"{out}/table", ALERT_SCHEMA, ["day"])

    def write(batch: DataFrame, batch_id: int) -> None:
        known = _newest_versions(spark, references, REFERENCE_COLUMNS, before=batch_id)
        steps = price_steps(batch, known, percent).persist()
        try:
            alerts = with_day(alerts_of(steps))
            if not alerts.isEmpty():
                insert_new_keys(spark, alerts, f"{out}/table", ALERT_SCHEMA, ("partition", "offset"), "day", "offset")
            _add_versions(spark, references_of(steps), references, REFERENCE_COLUMNS, batch_id)
        finally:
            steps.unpersist()

    columns = quotes.select("asset_id", "log_time", "partition", "offset", "timestamp", "price_usd")
    return _start(columns, "price_alerts", out, write, trigger, available_now, state_partitions=state_partitions)


def price_alerts(spark: SparkSession, data_dir: str, percent: float = 5.0, out: str | None = None) -> DataFrame:
    """An alert for each time an asset's price has moved by ``percent``, from the quotes read as a stream."""
    out = _run_dir(spark, data_dir, "price_alerts", out)
    _run_over_log(start_price_alerts, spark, data_dir, out, percent)
    return _read(spark, f"{out}/table", [c for c in ALERT_SCHEMA.fieldNames() if c != "day"], ALERT_SCHEMA)


# ---------------------------------------------------------------- ingest


def start_ingest(
    spark: SparkSession,
    archive_stream: DataFrame,
    out: str,
    feed: str,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish messages to the log folder ``<out>/log`` under their topic as responses land."""
    to_messages = quote_messages if feed == "assets" else rate_messages
    messages = to_messages(archive_stream)
    outputs = [Output(f"{out}/log", MESSAGE_SCHEMA, MESSAGE_KEY, "offset", "topic")]
    create_outputs(spark, outputs)
    writer = keyed_writer(f"{feed}_ingest", outputs)
    return _start(messages, f"{feed}_ingest", out, writer, trigger, available_now, state_partitions=state_partitions)


def _ingest_stream(spark: SparkSession, data_dir: str, out: str | None, feed: str, job: str) -> DataFrame:
    out = _run_dir(spark, data_dir, job, out)
    archive = readers.stream_api_responses(spark, table_path(data_dir, "api_responses"))
    run_to_end(start_ingest(spark, archive, out, feed, available_now=True, state_partitions=_cores(spark)))
    return _read(spark, f"{out}/log", schemas.MESSAGE_COLUMNS, MESSAGE_SCHEMA)


def quote_ingest_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quote messages published continuously as asset responses land in the archive."""
    return _ingest_stream(spark, data_dir, out, "assets", "quote_ingest_stream")


def rate_ingest_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rate messages published continuously as rate responses land in the archive."""
    return _ingest_stream(spark, data_dir, out, "rates", "rate_ingest_stream")


__all__ = [
    "dashboard_history",
    "history_all_currencies_stream",
    "history_stream",
    "history_stream_merge",
    "history_stream_progress",
    "latest_headline_stream",
    "latest_tiles_stream",
    "live_candles",
    "message_quarantine_stream",
    "quote_ingest_stream",
    "rate_ingest_stream",
    "raw_log_archive",
    "read_latest",
    "run_to_end",
    "single_asset_history_stream",
    "start_candles",
    "start_history",
    "start_history_all_currencies",
    "start_history_merge",
    "start_ingest",
    "start_latest",
    "start_message_quarantine",
    "start_raw_log_archive",
    "start_typed_quotes",
    "start_typed_rates",
    "stream_bucket_join",
    "with_lateness",
    "typed_quotes_stream",
    "typed_rates_stream",
]

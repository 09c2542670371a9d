"""What each micro-batch of a stream did, kept as a table.

Spark reports a batch's input, watermark and state to listeners only.  Here a listener
adds them to a table, one row per batch, beside the number of rows that the batch
wrote.  A growing state or a watermark that stands still shows there at once.
"""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from quoteflow import schemas
from quoteflow.operators import with_day

PROGRESS_SCHEMA = (
    schemas.StructType()
    .add("run_id", "string")
    .add("batch_id", "long")
    .add("started", "timestamp")
    .add("duration_ms", "long")
    .add("input_rows", "long")
    .add("rows_written", "long")
    .add("watermark", "timestamp")
    .add("state_rows", "long")
    .add("state_bytes", "long")
    .add("late_rows_dropped", "long")
)


def moment(text: str | None) -> datetime | None:
    """A time as Spark reports it; NULL for the epoch, which stands for no watermark yet."""
    time = datetime.fromisoformat(text) if text else None
    return time if time and time.timestamp() > 0 else None


class ProgressTable(StreamingQueryListener):
    """Adds a row to the table at ``path`` for each batch of the query named ``query_name``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.query_name: str | None = None
        self.run_id = None
        self.written: dict[int, int] = {}
        self.ended = threading.Event()

    def listen(self, query_name: str) -> None:
        self.query_name = query_name
        self.spark.streams.addListener(self)

    def wrote(self, batch_id: int, rows: int) -> None:
        """Called by the batch's writer for each table it added rows to."""
        self.written[batch_id] = self.written.get(batch_id, 0) + rows

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        if batch.name != self.query_name:
            return
        states = batch.stateOperators
        row = (
            str(batch.runId), batch.batchId, moment(batch.timestamp), batch.durationMs.get("triggerExecution"), batch.numInputRows,
            self.written.pop(batch.batchId, 0), moment(batch.eventTime.get("watermark")), sum(s.numRowsTotal for s in states),
            sum(s.memoryUsedBytes for s in states), sum(s.numRowsDroppedByWatermark for s in states),
        )
        rows = with_day(self.spark.createDataFrame([row], PROGRESS_SCHEMA), "started")
        rows.coalesce(1).write.mode("append").partitionBy("day").parquet(self.path)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()

    def close(self, timeout: float = 60) -> None:
        """Wait until the ended query's last batch is in the table, then stop listening."""
        self.ended.wait(timeout)
        self.spark.streams.removeListener(self)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """The batches so far.  A batch that was run again after a failure has a row for each run that finished it."""
    return spark.read.schema(schemas.StructType([*PROGRESS_SCHEMA.fields]).add("day", "date")).parquet(path).drop("day")

"""Exactly-once micro-batch writers for Structured Streaming.

``foreachBatch`` hands each micro-batch to the writer.  Every output table has a
key, and a batch adds only the keys that the table lacks.  A batch delivered again
after a failure or restart, and copies of a message in later batches, therefore
add nothing, however late they come.  No message has to be remembered in state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quoteflow.sources.sinks import ensure_table, fill_empty, insert_new_keys

log = logging.getLogger("quoteflow.streaming")


@dataclass(frozen=True)
class Output:
    """One table fed by a stream: its rows, given a batch, and how they are stored.

    ``distinct`` says that a batch holds each key once.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    order_col: str
    partition_by: str | Sequence[str] | None = None
    derive: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)
    name: str | None = None
    distinct: bool = False

    @property
    def parts(self) -> list[str]:
        return [self.partition_by] if isinstance(self.partition_by, str) else list(self.partition_by or ())


def keyed_writer(
    job: str, outputs: Sequence[Output], wrote: Callable[[int, int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's new keys to every output.

    ``wrote`` is told the batch and the number of rows added.  A stream's first rows,
    which may be those of a whole log, go straight to a single ``distinct`` output.
    """

    def write_first(batch: DataFrame, batch_id: int) -> bool:
        out = outputs[0]
        if len(outputs) > 1 or not out.distinct:
            return False
        added = fill_empty(batch.sparkSession, out.derive(batch), out.path, out.schema, out.parts, out.name)
        if added:
            log.info("%s: batch %d added %d rows to %s", job, batch_id, added, out.path)
            if wrote:
                wrote(batch_id, added)
        elif added == 0:
            log.info("%s: batch %d empty", job, batch_id)
        return added is not None

    def write(batch: DataFrame, batch_id: int) -> None:
        if write_first(batch, batch_id):
            return
        spark = batch.sparkSession
        cached = batch.persist()
        try:
            if cached.isEmpty():
                log.info("%s: batch %d empty", job, batch_id)
                return
            for out in outputs:
                rows = out.derive(cached)
                added = insert_new_keys(spark, rows, out.path, out.schema, out.keys, out.partition_by, out.order_col, out.name)
                log.info("%s: batch %d added %d rows to %s", job, batch_id, added, out.path)
                if wrote:
                    wrote(batch_id, added)
        finally:
            cached.unpersist()

    return write


def create_outputs(spark, outputs: Sequence[Output]) -> None:
    """Create the tables that don't exist yet; existing rows stay."""
    for out in outputs:
        ensure_table(spark, out.path, out.schema, out.parts, name=out.name)

"""Consumer positions: where each group resumes, and what it has not read yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION_KEY = ("group_id", "topic", "partition")
#: Messages meet the commits that cover them in slices of so many offsets.
SLICE_OFFSETS = 10_000


def saved_positions(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, partition): by committed_at, ties to the larger offset.

    A later rewind to a smaller offset wins over earlier larger ones, and
    repeated identical commits change nothing.
    """
    latest = F.max_by(F.struct("offset", "committed_at"), F.struct("committed_at", "offset")).alias("_c")
    return commits.groupBy(*POSITION_KEY).agg(latest).select(
        *POSITION_KEY, F.col("_c.offset").alias("offset"), F.col("_c.committed_at").alias("committed_at")
    )


def replay_from(log: DataFrame, positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Messages of ``topic`` at or after ``group_id``'s saved position in their partition.

    A partition without a commit replays from its first offset.  The positions, one
    for each partition of the topic, become a filter of the scan, so row groups that
    the group has consumed aren't read.  Copies of a message appear once; raw bytes are
    returned unchanged.
    """
    saved = positions.where((F.col("group_id") == group_id) & (F.col("topic") == topic)).select("partition", "offset").collect()
    rows = log.where(F.col("topic") == topic)
    if saved:
        unread = [f"(partition = {p.partition} and offset >= {p.offset})" for p in saved]
        unread.append(f"partition not in ({', '.join(str(p.partition) for p in saved)})")
        rows = rows.where(" or ".join(unread))
    return rows.select("partition", "offset", "timestamp", "value").dropDuplicates(["partition", "offset"])


def consumer_lag(log: DataFrame, positions: DataFrame) -> DataFrame:
    """How far each consumer group is behind the log end, per topic partition.

    ``log_end`` is one past the largest offset in the log; ``lag`` is
    ``log_end - offset``, negative when a commit points beyond the log end.
    The log side is reduced to one row per partition (partial aggregation
    before the shuffle) before meeting the commit positions.
    """
    ends = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end")
    )
    joined = positions.join(ends, ["topic", "partition"], "left")
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "offset",
        "committed_at",
        "log_start",
        "log_end",
        (F.col("log_end") - F.col("offset")).alias("lag"),
    )


def first_reads(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """When each group first read each range of offsets, from ``start`` up to ``end`` (exclusive).

    ``ends`` holds the ``log_end`` of each topic partition.  A group follows all partitions of
    a topic for which it ever made a commit.  ``read_at`` is the earliest time of a commit
    beyond the range, so a later rewind doesn't undo it; NULL means never.
    """
    followed = commits.select("group_id", "topic").distinct().join(ends, "topic")
    made = commits.join(ends, ["topic", "partition"]).withColumn("end", F.least("offset", "log_end"))
    never = followed.select(*POSITION_KEY, F.col("log_end").alias("end"), F.lit(None).cast("timestamp").alias("committed_at"))
    points = made.select(*POSITION_KEY, "end", "committed_at").unionByName(never)
    points = points.groupBy(*POSITION_KEY, "end").agg(F.min("committed_at").alias("committed_at"))
    by_end = Window.partitionBy(*POSITION_KEY).orderBy("end")
    beyond = by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return points.select(
        *POSITION_KEY,
        F.coalesce(F.lag("end").over(by_end), F.lit(0)).alias("start"),
        "end",
        F.min("committed_at").over(beyond).alias("read_at"),
    ).where("start < end")


def missed_messages(log: DataFrame, commits: DataFrame, retention: str = "1 hour") -> DataFrame:
    """Messages that expired before a group which follows their topic had read them.

    A message expires ``retention`` after its log time, and has expired once the log
    goes on that far.  Ranges of offsets and messages meet by partition and slice, so
    that no task holds a whole partition of the log.
    """
    messages = log.select("topic", "partition", "offset", "timestamp")
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    latest = messages.agg(F.max("timestamp")).first()[0]
    expired_at = F.col("timestamp") + F.expr(f"interval {retention}")
    expired = messages.withColumn("expired_at", expired_at).where(F.col("expired_at") <= F.lit(latest).cast("timestamp"))

    def slice_of(offset):
        return F.floor(offset / SLICE_OFFSETS)

    reads = first_reads(commits, ends)
    ranges = reads.withColumn("slice", F.explode(F.sequence(slice_of(F.col("start")), slice_of(F.col("end") - 1))))
    found = expired.withColumn("slice", slice_of(F.col("offset"))).join(ranges, ["topic", "partition", "slice"])
    unread = F.col("read_at").isNull() | (F.col("read_at") > F.col("expired_at"))
    missed = found.where((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")) & unread)
    columns = ["group_id", "topic", "partition", "offset", "timestamp", "expired_at"]
    return missed.select(*columns).dropDuplicates(columns[:4])

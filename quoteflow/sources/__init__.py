"""Sources and sinks: landed tables, the message log, history tables."""

from quoteflow.sources.readers import (
    read_api_responses,
    read_feed_log,
    read_kafka_topic,
    read_offset_commits,
    read_parquet,
    read_price_history,
    read_topic,
    read_watchlist,
    spread,
    stream_api_responses,
    stream_feed_log,
    stream_parquet,
    table_path,
)
from quoteflow.sources.sinks import (
    append,
    ensure_table,
    insert_new_keys,
    merge_rows,
    replace,
    replace_partitions,
    sync_partitions,
    table_exists,
    upsert_by_key,
)
from quoteflow.sources.workspace import base_dir, input_tag, job_dir

__all__ = [
    "append",
    "base_dir",
    "ensure_table",
    "input_tag",
    "insert_new_keys",
    "job_dir",
    "merge_rows",
    "read_api_responses",
    "read_feed_log",
    "read_kafka_topic",
    "read_offset_commits",
    "read_parquet",
    "read_price_history",
    "read_topic",
    "read_watchlist",
    "replace",
    "replace_partitions",
    "spread",
    "stream_api_responses",
    "stream_feed_log",
    "stream_parquet",
    "sync_partitions",
    "table_exists",
    "table_path",
    "upsert_by_key",
]

"""DataFrame -> DataFrame building blocks, shared by tables and streams."""

from quoteflow.operators.decode import (
    asset_fields,
    parse_quote,
    parse_rate,
    rate_fields,
    rate_map,
    type_quotes,
    type_rates,
    typed_quotes_of,
    typed_rates_of,
    with_message,
)
from quoteflow.operators.fields import message_fields
from quoteflow.operators.history import dedup_history, with_day
from quoteflow.operators.messages import (
    dedupe_messages,
    keep_where,
    label_messages,
    quarantine,
    split_malformed,
)
from quoteflow.operators.pairing import (
    bucket_join,
    history_all_currency_rows,
    history_rows,
    minute_coverage,
    pair_id,
    pairing_gaps,
    quote_side,
    rate_for,
    rate_side,
    usd_rates,
    with_row_id,
)
from quoteflow.operators.positions import consumer_lag, missed_messages, replay_from, saved_positions
from quoteflow.operators.responses import (
    all_assets,
    encode_message,
    failed_responses,
    failure_reason,
    first_asset,
    first_assets,
    keep_successful,
    quote_messages,
    rate_bodies,
    rate_messages,
)
from quoteflow.operators.watchlist import select_feed, select_quotes, select_rates

__all__ = [
    "all_assets",
    "encode_message",
    "first_asset",
    "parse_quote",
    "parse_rate",
    "asset_fields",
    "bucket_join",
    "consumer_lag",
    "dedup_history",
    "dedupe_messages",
    "failed_responses",
    "failure_reason",
    "first_assets",
    "history_all_currency_rows",
    "history_rows",
    "keep_successful",
    "keep_where",
    "label_messages",
    "message_fields",
    "minute_coverage",
    "missed_messages",
    "pair_id",
    "pairing_gaps",
    "quarantine",
    "quote_messages",
    "quote_side",
    "rate_bodies",
    "rate_fields",
    "rate_for",
    "rate_map",
    "rate_messages",
    "rate_side",
    "replay_from",
    "saved_positions",
    "select_feed",
    "select_quotes",
    "select_rates",
    "split_malformed",
    "type_quotes",
    "type_rates",
    "usd_rates",
    "typed_quotes_of",
    "typed_rates_of",
    "with_message",
    "with_day",
    "with_row_id",
]

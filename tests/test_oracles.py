"""Every job with a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from quoteflow.plans import archive_jobs, history_jobs, log_jobs
from quoteflow.plans.oracle_sql import oracle_queries
from quoteflow.streaming import jobs as stream_jobs

from .conftest import data_root
from .compare import duck, norm, rows_of, same_rows

JOBS = {
    "message_quarantine": log_jobs.message_quarantine,
    "typed_quotes": log_jobs.typed_quotes,
    "typed_quotes_exact": log_jobs.typed_quotes_exact,
    "typed_rates": log_jobs.typed_rates,
    "rate_lookup": log_jobs.rate_lookup,
    "rates_long": log_jobs.rates_long,
    "wide_quotes": log_jobs.wide_quotes,
    "asset_price_series": log_jobs.asset_price_series,
    "watched_quotes": log_jobs.watched_quotes,
    "watched_rates": log_jobs.watched_rates,
    "latest_tiles": log_jobs.latest_tiles,
    "latest_headline": log_jobs.latest_headline_job,
    "latest_rates": log_jobs.latest_rates,
    "late_messages": log_jobs.late_messages,
    "saved_positions": log_jobs.saved_positions,
    "replay_from_commits": log_jobs.replay_from_commits,
    "consumer_lag": log_jobs.consumer_lag,
    "history_converted": history_jobs.history_converted,
    "minute_coverage": history_jobs.minute_coverage,
    "history_gaps": history_jobs.history_gaps,
    "history_batch": history_jobs.history_batch,
    "history_export": history_jobs.history_export,
    "single_asset_history": history_jobs.single_asset_history,
    "history_all_currencies": history_jobs.history_all_currencies,
    "joined_newest_n": history_jobs.joined_newest_n,
    "history_late_backfill": history_jobs.history_late_backfill,
    "history_last_rate": history_jobs.history_last_rate,
    "market_dominance": history_jobs.market_dominance,
    "asset_correlation": history_jobs.asset_correlation,
    "currency_effect": history_jobs.currency_effect,
    "missed_messages": log_jobs.missed_messages,
    "message_fields": log_jobs.message_fields,
    "history_dedup": history_jobs.history_dedup,
    "history_by_day": history_jobs.history_by_day,
    "history_upsert": history_jobs.history_upsert,
    "history_view": history_jobs.history_view,
    "history_newest_n": history_jobs.history_newest_n,
    "chart_series": history_jobs.chart_series,
    "successful_responses": archive_jobs.successful_responses,
    "failed_responses": archive_jobs.failed_responses,
    "first_assets": archive_jobs.first_assets,
    "all_assets": archive_jobs.all_assets,
    "rate_responses": archive_jobs.rate_responses,
    "archive_history": archive_jobs.archive_history,
    "message_quarantine_stream": stream_jobs.message_quarantine_stream,
    "typed_quotes_stream": stream_jobs.typed_quotes_stream,
    "typed_rates_stream": stream_jobs.typed_rates_stream,
    "history_stream": stream_jobs.history_stream,
    "history_stream_merge": stream_jobs.history_stream_merge,
    "history_all_currencies_stream": stream_jobs.history_all_currencies_stream,
    "single_asset_history_stream": stream_jobs.single_asset_history_stream,
    "live_candles": stream_jobs.live_candles,
    "raw_log_archive": stream_jobs.raw_log_archive,
    "dashboard_history": stream_jobs.dashboard_history,
    "latest_tiles_stream": stream_jobs.latest_tiles_stream,
    "latest_headline_stream": stream_jobs.latest_headline_stream,
}

ORDERED = {"asset_price_series", "dashboard_history", "joined_newest_n", "history_view", "history_newest_n", "chart_series"}
# The order in which a sum adds its values isn't fixed.
ROUNDED = {"asset_correlation": 1e-6, "market_dominance": 1e-9}
SQL = oracle_queries()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_statement(spark, name, tables):
    data_dir = f"{data_root()}/{tables}"
    df = JOBS[name](spark, data_dir)
    got = df.collect()
    con = duck(data_dir)
    res = con.execute(SQL[name])
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert cols == df.columns
    same_rows(rows_of(got, cols), [tuple(norm(x) for x in r) for r in want],
              ordered=name in ORDERED, rel=ROUNDED.get(name, 0.0))

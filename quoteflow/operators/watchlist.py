"""Restricting feeds to what the watchlist requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_feed(df: DataFrame, **allowed) -> DataFrame:
    """Rows whose columns hold one of the allowed values, matched exactly.

    ``select_feed(quotes, symbol=["BTC", "ETH"])`` or
    ``select_feed(rates, base=["USD"], amount=[1.0])``.  Each list becomes an
    ``IN`` filter, which reaches the Parquet scan when the column is stored
    there; NULLs never match.  Use :func:`select_quotes` / :func:`select_rates`
    when the allowed values live in a table.
    """
    for column, values in allowed.items():
        df = df.where(F.col(column).isin(list(values)))
    return df


def watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct symbols of active asset subscriptions."""
    rows = watchlist.where((F.col("feed") == "assets") & F.col("active") & F.col("symbol").isNotNull())
    return rows.select("symbol").distinct()


def watched_pairs(watchlist: DataFrame) -> DataFrame:
    """Distinct (base, amount) of active rate subscriptions."""
    rows = watchlist.where(
        (F.col("feed") == "rates") & F.col("active") & F.col("base").isNotNull() & F.col("amount").isNotNull()
    )
    return rows.select("base", "amount").distinct()


def select_quotes(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Quotes whose symbol equals an active watchlist symbol exactly.

    A left-semi join keeps each quote once however many subscriptions match;
    the planner broadcasts the subscription side when its size allows.
    """
    return quotes.join(watched_symbols(watchlist), "symbol", "left_semi").select(*quotes.columns)


def select_rates(rates: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rate messages whose base and amount match an active rate subscription."""
    pairs = watched_pairs(watchlist)
    return rates.join(pairs, ["base", "amount"], "left_semi").select(*rates.columns)

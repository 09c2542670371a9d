"""DuckDB statements of what the jobs return, used to check the Spark jobs.

The statements read the landed tables as views named after them
(``feed_log``, ``api_responses``, ``price_history``, ``offset_commits``,
``watchlist``) and are written independently of the Spark code: JSON is read
with DuckDB's own functions, numbers with its own casts.  Run them with the
session time zone set to UTC.  A stream job's final result equals its batch
job's, so streams share the batch statement.
"""

from __future__ import annotations

# A decimal number, optionally signed and with an exponent; a whole number; an ISO local date-time.
DECIMAL_PATTERN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
INTEGER_PATTERN = "'[+-]?[0-9]+'"
DATETIME_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?'"
DATE_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _num(text: str, target: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) THEN try_cast({text} AS {target}) END"


def _int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {INTEGER_PATTERN}) THEN try_cast({text} AS INTEGER) END"


def _event_time(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {DATETIME_PATTERN}) THEN try_cast({text} || '+00' AS TIMESTAMPTZ) END"


def _is_object(text: str) -> str:
    return f"coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END, false)"


def _uuid(text: str) -> str:
    h = f"md5({text})"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
        f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )


def _asset_fields(j: str, target: str = "DOUBLE") -> str:
    measures = [
        ("supply", "supply"),
        ("maxSupply", "max_supply"),
        ("marketCapUsd", "market_cap_usd"),
        ("volumeUsd24Hr", "volume_usd_24h"),
        ("priceUsd", "price_usd"),
        ("changePercent24Hr", "change_percent_24h"),
        ("vwap24Hr", "vwap_24h"),
    ]
    cols = [
        f"json_extract_string({j}, '$.id') AS asset_id",
        f"{_int(f'json_extract_string({j}, {chr(39)}$.rank{chr(39)})')} AS rank",
        f"json_extract_string({j}, '$.symbol') AS symbol",
        f"json_extract_string({j}, '$.name') AS name",
    ]
    cols += [f"{_num(f'json_extract_string({j}, {chr(39)}$.{w}{chr(39)})', target)} AS {t}" for w, t in measures]
    return ",\n       ".join(cols)


def _rate_map(j: str) -> str:
    r = f"json_extract({j}, '$.rates')"
    value = f"json_extract_string({r}, '$.\"' || k || '\"')"
    return (
        f"CASE WHEN json_type({r}) = 'OBJECT' THEN "
        f"map_from_entries(list_transform(json_keys({r}), lambda k: {{'key': k, 'value': {_num(value)}}})) END"
    )


# Messages of the log, copies once, with their text when valid UTF-8.
LOG_MESSAGES = """
log_messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
              THEN try(decode(value)) END AS txt
  FROM feed_log
)"""

# Typed quote messages.
TYPED_QUOTES = (
    LOG_MESSAGES
    + f""",
typed_quotes AS (
  SELECT "partition", "offset", "timestamp" AS log_time,
       {_asset_fields('txt')},
       {_event_time("json_extract_string(txt, '$.timestamp')")} AS "timestamp"
  FROM log_messages
  WHERE topic = 'asset_quotes' AND txt IS NOT NULL
)"""
)

TYPED_QUOTES_EXACT = (
    LOG_MESSAGES
    + f""",
typed_quotes AS (
  SELECT "partition", "offset", "timestamp" AS log_time,
       {_asset_fields('txt', 'DECIMAL(38,16)')},
       {_event_time("json_extract_string(txt, '$.timestamp')")} AS "timestamp"
  FROM log_messages
  WHERE topic = 'asset_quotes' AND txt IS NOT NULL
)"""
)

# Typed rate messages.
TYPED_RATES = f"""
typed_rates AS (
  SELECT "partition", "offset", "timestamp" AS log_time,
         {_num("json_extract_string(txt, '$.amount')")} AS amount,
         json_extract_string(txt, '$.base') AS base,
         CASE WHEN regexp_full_match(json_extract_string(txt, '$.date'), {DATE_PATTERN})
              THEN try_cast(json_extract_string(txt, '$.date') AS DATE) END AS rate_date,
         {_rate_map('txt')} AS rates,
         json_extract_string(txt, '$.type') AS type,
         {_event_time("json_extract_string(txt, '$.timestamp')")} AS "timestamp"
  FROM log_messages
  WHERE topic = 'fx_rates' AND txt IS NOT NULL
)"""

QUOTES_AND_RATES = TYPED_QUOTES + "," + TYPED_RATES

# Quote and USD rate pairs of the same UTC minute.
PAIRS = f""",
pairs AS (
  SELECT to_timestamp(floor(epoch_us(q."timestamp") / 60000000)::BIGINT * 60) AS "timestamp",
         q.asset_id, q.symbol, q.price_usd, q.supply, q.market_cap_usd, r.rates,
         q."partition" AS qp, q."offset" AS qo, r."partition" AS rp, r."offset" AS ro
  FROM typed_quotes q
  JOIN typed_rates r
    ON floor(epoch_us(q."timestamp") / 60000000) = floor(epoch_us(r."timestamp") / 60000000)
  WHERE r.base = 'USD' AND r.amount = 1
)"""

HISTORY_ROWS = f"""
SELECT {_uuid("concat_ws(':', 'asset_quotes', qp, qo, 'fx_rates', rp, ro)")} AS id,
       "timestamp", asset_id, price_usd, supply, market_cap_usd, rates['IDR'] AS exchange_rate
FROM pairs"""

MESSAGE_QUARANTINE = f"""
WITH {LOG_MESSAGES}
SELECT topic, "partition", "offset", "timestamp", txt IS NOT NULL AS good
FROM log_messages"""

TYPED_QUOTES_SQL = f"WITH {TYPED_QUOTES}\nSELECT * FROM typed_quotes"
TYPED_QUOTES_EXACT_SQL = f"WITH {TYPED_QUOTES_EXACT}\nSELECT * FROM typed_quotes"
TYPED_RATES_SQL = f"WITH {LOG_MESSAGES}, {TYPED_RATES}\nSELECT * FROM typed_rates"

RATE_LOOKUP = f"""WITH {LOG_MESSAGES}, {TYPED_RATES}
SELECT "partition", "offset", "timestamp", base, amount, rates['IDR'] AS rate FROM typed_rates"""

RATES_LONG = f"""WITH {LOG_MESSAGES}, {TYPED_RATES},
entries AS (SELECT *, unnest(map_entries(rates)) AS e FROM typed_rates)
SELECT "partition", "offset", e.key AS currency, "timestamp", base, amount, e.value AS rate FROM entries"""

WIDE_QUOTES = f"""WITH {TYPED_QUOTES}
SELECT supply, max_supply AS maxsupply, market_cap_usd AS marketcapusd24hr, volume_usd_24h AS volumeusd24hr,
       change_percent_24h AS changepercent24hr, vwap_24h AS vwap24hr, price_usd AS price, "timestamp" AS timeid
FROM typed_quotes"""

ASSET_PRICE_SERIES = f"""WITH {TYPED_QUOTES}
SELECT "partition", "offset", "timestamp", price_usd FROM typed_quotes
WHERE asset_id = 'drokaryn' AND "timestamp" IS NOT NULL
ORDER BY "timestamp", "partition", "offset\""""

WATCHED_QUOTES = f"""WITH {TYPED_QUOTES}
SELECT * FROM typed_quotes q
WHERE q.symbol IN (SELECT symbol FROM watchlist WHERE feed = 'assets' AND active AND symbol IS NOT NULL)"""

WATCHED_RATES = f"""WITH {LOG_MESSAGES}, {TYPED_RATES}
SELECT * FROM typed_rates r
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.feed = 'rates' AND w.active
              AND w.base = r.base AND w.amount = r.amount)"""

LATEST_TILES = f"""WITH {TYPED_QUOTES}
SELECT asset_id, "timestamp", supply, max_supply, market_cap_usd, volume_usd_24h, price_usd,
       change_percent_24h, vwap_24h
FROM typed_quotes WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id
                           ORDER BY "timestamp" DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1"""

LATEST_HEADLINE = f"""WITH {TYPED_QUOTES}
SELECT asset_id, "timestamp", price_usd, market_cap_usd
FROM typed_quotes WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id
                           ORDER BY "timestamp" DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1"""

# Every decodable message with an event time, and the high mark before it in log order.
MARKED_MESSAGES = f""",
timed AS (
  SELECT 'asset_quotes' AS topic, "partition", "offset", log_time, "timestamp" FROM typed_quotes
  UNION ALL
  SELECT 'fx_rates', "partition", "offset", log_time, "timestamp" FROM typed_rates
),
marked AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic ORDER BY log_time, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM timed WHERE "timestamp" IS NOT NULL
),
late AS (
  SELECT topic, "partition", "offset", "timestamp", log_time, high_mark,
         epoch_us(high_mark) - epoch_us("timestamp") AS behind
  FROM marked WHERE epoch_us(high_mark) - epoch_us("timestamp") > 60000000
)"""

LATEST_RATES = f"""WITH {LOG_MESSAGES}, {TYPED_RATES},
entries AS (SELECT *, unnest(map_entries(rates)) AS e FROM typed_rates)
SELECT base, e.key AS currency, "timestamp", amount, e.value AS rate FROM entries
WHERE base IS NOT NULL AND e.key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY base, e.key
                           ORDER BY "timestamp" DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1"""

LATE_MESSAGES = f"WITH {QUOTES_AND_RATES}{MARKED_MESSAGES}\nSELECT * FROM late"

HISTORY_BATCH = f"WITH {QUOTES_AND_RATES}{PAIRS}{HISTORY_ROWS}"

SINGLE_ASSET_HISTORY = f"""WITH {QUOTES_AND_RATES}{PAIRS},
rows AS ({HISTORY_ROWS} WHERE symbol = 'OARN')
SELECT id, "timestamp", price_usd, supply, market_cap_usd, exchange_rate FROM rows"""

HISTORY_ALL_CURRENCIES = f"""WITH {QUOTES_AND_RATES}{PAIRS},
entries AS (SELECT *, unnest(map_entries(rates)) AS e FROM pairs)
SELECT {_uuid("concat_ws(':', 'asset_quotes', qp, qo, 'fx_rates', rp, ro, e.key)")} AS id,
       "timestamp", asset_id, e.key AS currency, price_usd, supply, market_cap_usd, e.value AS exchange_rate
FROM entries"""

JOINED_NEWEST_N = f"""WITH {QUOTES_AND_RATES}{PAIRS},
rows AS ({HISTORY_ROWS})
SELECT timezone('UTC', "timestamp") AS "timestamp", asset_id, price_usd, supply, market_cap_usd, exchange_rate, id
FROM rows
ORDER BY "timestamp" DESC, asset_id ASC NULLS LAST, price_usd ASC NULLS LAST, supply ASC NULLS LAST,
         market_cap_usd ASC NULLS LAST, exchange_rate ASC NULLS LAST, id ASC
LIMIT 100"""

HISTORY_LATE_BACKFILL = f"""WITH {QUOTES_AND_RATES}{MARKED_MESSAGES}{PAIRS},
rows AS ({HISTORY_ROWS}
  WHERE (qp, qo) IN (SELECT ("partition", "offset") FROM late WHERE topic = 'asset_quotes')
     OR (rp, ro) IN (SELECT ("partition", "offset") FROM late WHERE topic = 'fx_rates'))
SELECT * FROM rows"""

HISTORY_VIEW = """
SELECT timezone('UTC', "timestamp") AS "timestamp", price_usd, supply, market_cap_usd, exchange_rate
FROM price_history
ORDER BY "timestamp" DESC, price_usd ASC NULLS LAST, supply ASC NULLS LAST,
         market_cap_usd ASC NULLS LAST, exchange_rate ASC NULLS LAST"""

HISTORY_NEWEST_N = HISTORY_VIEW + "\nLIMIT 100"

CHART_SERIES = """
SELECT id, "timestamp", price_usd, exchange_rate FROM price_history ORDER BY "timestamp", id"""

HISTORY_DEDUP = """
SELECT min(id) AS id, "timestamp", price_usd, supply, market_cap_usd, exchange_rate
FROM price_history
GROUP BY "timestamp", price_usd, supply, market_cap_usd, exchange_rate"""

HISTORY_BY_DAY = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM price_history"""

HISTORY_UPSERT = f"""WITH {QUOTES_AND_RATES}{PAIRS},
batch AS (
  SELECT id, "timestamp", price_usd, supply, market_cap_usd, exchange_rate
  FROM ({HISTORY_ROWS} WHERE symbol = 'OARN')
)
SELECT * FROM price_history WHERE id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT * FROM batch"""

SAVED_POSITIONS = """
SELECT group_id, topic, "partition", "offset", committed_at FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                           ORDER BY committed_at DESC, "offset" DESC) = 1"""

REPLAY_FROM_COMMITS = f"""WITH positions AS ({SAVED_POSITIONS}),
starts AS (SELECT "partition", "offset" AS start FROM positions
           WHERE group_id = 'headline-app' AND topic = 'asset_quotes'),
msgs AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
         FROM feed_log WHERE topic = 'asset_quotes')
SELECT m.* FROM msgs m LEFT JOIN starts s USING ("partition")
WHERE s.start IS NULL OR m."offset" >= s.start"""

CONSUMER_LAG = f"""WITH positions AS ({SAVED_POSITIONS}),
ends AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
         FROM feed_log GROUP BY topic, "partition")
SELECT p.group_id, p.topic, p."partition", p."offset", p.committed_at, e.log_start, e.log_end,
       e.log_end - p."offset" AS lag
FROM positions p LEFT JOIN ends e USING (topic, "partition")"""

HISTORY_CONVERTED = f"""WITH {QUOTES_AND_RATES}{PAIRS},
rows AS ({HISTORY_ROWS})
SELECT id, "timestamp", asset_id, price_usd, exchange_rate,
       price_usd * exchange_rate AS price_local, market_cap_usd * exchange_rate AS market_cap_local
FROM rows"""

MINUTE_COVERAGE = f"""WITH {QUOTES_AND_RATES},
q AS (SELECT floor(epoch_us("timestamp") / 60000000)::BIGINT AS m, count(*) AS quotes
      FROM typed_quotes WHERE "timestamp" IS NOT NULL GROUP BY 1),
r AS (SELECT floor(epoch_us("timestamp") / 60000000)::BIGINT AS m, count(*) AS usd_rates
      FROM typed_rates WHERE "timestamp" IS NOT NULL AND base = 'USD' AND amount = 1 GROUP BY 1)
SELECT to_timestamp(coalesce(q.m, r.m) * 60) AS minute, coalesce(quotes, 0) AS quotes,
       coalesce(usd_rates, 0) AS usd_rates, coalesce(quotes, 0) * coalesce(usd_rates, 0) AS pairs
FROM q FULL OUTER JOIN r ON q.m = r.m"""

HISTORY_GAPS = f"""WITH {QUOTES_AND_RATES}{PAIRS},
paired AS (SELECT DISTINCT floor(epoch_us("timestamp") / 60000000)::BIGINT AS m FROM pairs),
steps AS (SELECT m, lead(m) OVER (ORDER BY m) AS next_m FROM paired)
SELECT to_timestamp((m + 1) * 60) AS gap_start, to_timestamp((next_m - 1) * 60) AS gap_end,
       next_m - m - 1 AS minutes, to_timestamp(m * 60) AS last_paired, to_timestamp(next_m * 60) AS next_paired
FROM steps WHERE next_m - m > 1"""

# Archive responses kept by the ingest.
KEPT_RESPONSES = f"""
kept AS (
  SELECT seq, feed, request, fetched_at, status,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body
  FROM api_responses
  WHERE status IS NOT NULL AND status < 400
),
kept_objects AS (SELECT * FROM kept WHERE body IS NOT NULL)"""

SUCCESSFUL_RESPONSES = f"WITH {KEPT_RESPONSES}\nSELECT * FROM kept_objects"

FAILED_RESPONSES = f"""
SELECT seq, feed, fetched_at, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status >= 400 THEN 'http_error' ELSE 'not_json' END AS reason
FROM api_responses
WHERE NOT (status IS NOT NULL AND status < 400 AND {_is_object('body')})"""

FIRST_ASSETS = f"""WITH {KEPT_RESPONSES},
firsts AS (SELECT seq, fetched_at, json_extract(body, '$.data[0]') AS rec FROM kept_objects
           WHERE feed = 'assets' AND json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0)
SELECT seq, fetched_at, {_asset_fields('rec')} FROM firsts"""

ALL_ASSETS = f"""WITH {KEPT_RESPONSES},
arrays AS (SELECT seq, fetched_at, body FROM kept_objects
           WHERE feed = 'assets' AND json_type(body, '$.data') = 'ARRAY'),
elements AS (SELECT seq, fetched_at, i, json_extract(body, '$.data[' || i || ']') AS rec
             FROM arrays, range(CAST(json_array_length(body, '$.data') AS BIGINT)) t(i))
SELECT seq, CAST(i + 1 AS INTEGER) AS position, fetched_at, {_asset_fields('rec')} FROM elements"""

RATE_BODIES = f""",
rate_bodies AS (
  SELECT seq, fetched_at,
         {_num("json_extract_string(body, '$.amount')")} AS amount,
         json_extract_string(body, '$.base') AS base,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.date'), {DATE_PATTERN})
              THEN try_cast(json_extract_string(body, '$.date') AS DATE) END AS rate_date,
         {_rate_map('body')} AS rates
  FROM kept_objects WHERE feed = 'rates'
)"""

RATE_RESPONSES = f"WITH {KEPT_RESPONSES}{RATE_BODIES}\nSELECT * FROM rate_bodies"

ARCHIVE_HISTORY = f"""WITH {KEPT_RESPONSES}{RATE_BODIES},
firsts AS (SELECT seq, fetched_at, json_extract(body, '$.data[0]') AS rec FROM kept_objects
           WHERE feed = 'assets' AND json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0),
quotes AS (SELECT seq, fetched_at, {_asset_fields('rec')} FROM firsts)
SELECT {_uuid("concat_ws(':', 'asset_quotes', 0, q.seq, 'fx_rates', 0, r.seq)")} AS id,
       to_timestamp(floor(epoch_us(q.fetched_at) / 60000000)::BIGINT * 60) AS "timestamp",
       q.asset_id, q.price_usd, q.supply, q.market_cap_usd, r.rates['IDR'] AS exchange_rate
FROM quotes q JOIN rate_bodies r
  ON floor(epoch_us(q.fetched_at) / 60000000) = floor(epoch_us(r.fetched_at) / 60000000)
WHERE r.base = 'USD' AND r.amount = 1"""

HISTORY_LAST_RATE = f"""WITH {QUOTES_AND_RATES},
given AS (
  SELECT "timestamp" AS t, max_by(v, ("partition", "offset")) AS v
  FROM (SELECT *, rates['IDR'] AS v FROM typed_rates WHERE base = 'USD' AND amount = 1 AND "timestamp" IS NOT NULL)
  WHERE v IS NOT NULL GROUP BY "timestamp")
SELECT q."partition", q."offset", q."timestamp", asset_id, price_usd, supply, market_cap_usd,
       g.v AS exchange_rate, g.t AS rate_timestamp
FROM typed_quotes q ASOF LEFT JOIN given g ON q."timestamp" >= g.t"""

# Shares are compared with a tolerance: the order in which a sum adds its values isn't fixed.
MARKET_DOMINANCE = f"""WITH {TYPED_QUOTES},
valid AS (
  SELECT *, date_trunc('hour', "timestamp") AS hour FROM typed_quotes
  WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND market_cap_usd > 0 AND isfinite(market_cap_usd)),
filled AS (
  SELECT h.hour, v.asset_id, max_by(market_cap_usd, (v."timestamp", "partition", "offset")) AS market_cap_usd
  FROM (SELECT DISTINCT hour FROM valid) h JOIN valid v ON v.hour <= h.hour GROUP BY ALL)
SELECT *, market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY hour) AS share FROM filled"""

LIVE_CANDLES = f"""WITH {TYPED_QUOTES}
SELECT asset_id, date_trunc('hour', "timestamp") AS hour,
       min_by(price_usd, ("timestamp", "partition", "offset")) AS open, max(price_usd) AS high, min(price_usd) AS low,
       max_by(price_usd, ("timestamp", "partition", "offset")) AS close, count(*) AS quotes
FROM typed_quotes WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND price_usd IS NOT NULL GROUP BY ALL"""

RAW_LOG_ARCHIVE = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM feed_log"""

DASHBOARD_HISTORY = JOINED_NEWEST_N.removesuffix("\nLIMIT 100")

# The returns of all assets by hour, then every two assets that share at least three hours.
ASSET_CORRELATION = f"""WITH {TYPED_QUOTES},
closes AS (
  SELECT asset_id, date_trunc('hour', "timestamp") AS hour, max_by(price_usd, ("timestamp", "partition", "offset")) AS price
  FROM typed_quotes
  WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND price_usd > 0 AND isfinite(price_usd) GROUP BY ALL),
changes AS (
  SELECT c.asset_id, c.hour, ln(c.price / p.price) AS change
  FROM closes c JOIN closes p ON p.asset_id = c.asset_id AND p.hour = c.hour - INTERVAL 1 HOUR)
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.hour = b.hour AND a.asset_id < b.asset_id
GROUP BY ALL HAVING count(*) >= 3"""

CURRENCY_EFFECT = f"""WITH {QUOTES_AND_RATES}{PAIRS},
rows AS ({HISTORY_ROWS}),
ends AS (
  SELECT asset_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         min_by((price_usd, exchange_rate), ("timestamp", id)) AS a, max_by((price_usd, exchange_rate), ("timestamp", id)) AS z
  FROM rows
  WHERE asset_id IS NOT NULL AND price_usd > 0 AND isfinite(price_usd) AND exchange_rate > 0 AND isfinite(exchange_rate)
  GROUP BY ALL)
SELECT asset_id, day, a[1] * a[2] AS first_local, z[1] * z[2] AS last_local,
       (z[1] * z[2]) / (a[1] * a[2]) AS local_change, z[1] / a[1] AS price_change, z[2] / a[2] AS rate_change
FROM ends"""

MISSED_MESSAGES = """
WITH messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         "timestamp" + INTERVAL 1 HOUR AS expired_at
  FROM feed_log),
followed AS (SELECT DISTINCT group_id, topic FROM offset_commits)
SELECT f.group_id, m.* FROM messages m JOIN followed f USING (topic)
WHERE m.expired_at <= (SELECT max("timestamp") FROM feed_log)
  AND NOT EXISTS (SELECT 1 FROM offset_commits c
                  WHERE c.group_id = f.group_id AND c.topic = m.topic AND c."partition" = m."partition"
                    AND c.committed_at <= m.expired_at AND c."offset" > m."offset")"""

_QUOTE_KEYS = ["id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd",
               "changePercent24Hr", "vwap24Hr", "timestamp"]
_RATE_KEYS = ["amount", "base", "date", "rates", "type", "timestamp"]

MESSAGE_FIELDS = f"""WITH {LOG_MESSAGES},
good AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM log_messages WHERE txt IS NOT NULL),
read_keys AS (SELECT 'asset_quotes' AS topic, unnest({_QUOTE_KEYS}) AS field UNION ALL SELECT 'fx_rates', unnest({_RATE_KEYS})),
fields AS (
  SELECT topic, day, f.key AS field,
         CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM good, json_each(txt) f
  UNION ALL
  SELECT topic, day, field, 'absent' FROM good JOIN read_keys USING (topic) WHERE NOT list_contains(json_keys(txt), field)),
totals AS (SELECT topic, day, count(*) AS total FROM good GROUP BY ALL)
SELECT topic, day, field, json_type, (topic, field) IN (SELECT (topic, field) FROM read_keys) AS known,
       count(*) AS messages, count(*) / any_value(total) AS share
FROM fields JOIN totals USING (topic, day) GROUP BY ALL"""

BATCH_STATEMENTS = {
    "asset_correlation": ASSET_CORRELATION,
    "currency_effect": CURRENCY_EFFECT,
    "missed_messages": MISSED_MESSAGES,
    "message_fields": MESSAGE_FIELDS,
    "history_last_rate": HISTORY_LAST_RATE,
    "market_dominance": MARKET_DOMINANCE,
    "live_candles": LIVE_CANDLES,
    "raw_log_archive": RAW_LOG_ARCHIVE,
    "dashboard_history": DASHBOARD_HISTORY,
    "message_quarantine": MESSAGE_QUARANTINE,
    "typed_quotes": TYPED_QUOTES_SQL,
    "typed_quotes_exact": TYPED_QUOTES_EXACT_SQL,
    "typed_rates": TYPED_RATES_SQL,
    "rate_lookup": RATE_LOOKUP,
    "rates_long": RATES_LONG,
    "wide_quotes": WIDE_QUOTES,
    "asset_price_series": ASSET_PRICE_SERIES,
    "watched_quotes": WATCHED_QUOTES,
    "watched_rates": WATCHED_RATES,
    "latest_tiles": LATEST_TILES,
    "latest_headline": LATEST_HEADLINE,
    "latest_rates": LATEST_RATES,
    "late_messages": LATE_MESSAGES,
    "saved_positions": SAVED_POSITIONS,
    "replay_from_commits": REPLAY_FROM_COMMITS,
    "consumer_lag": CONSUMER_LAG,
    "history_converted": HISTORY_CONVERTED,
    "minute_coverage": MINUTE_COVERAGE,
    "history_gaps": HISTORY_GAPS,
    "history_batch": HISTORY_BATCH,
    "history_export": HISTORY_BATCH,
    "single_asset_history": SINGLE_ASSET_HISTORY,
    "history_all_currencies": HISTORY_ALL_CURRENCIES,
    "joined_newest_n": JOINED_NEWEST_N,
    "history_late_backfill": HISTORY_LATE_BACKFILL,
    "history_dedup": HISTORY_DEDUP,
    "history_by_day": HISTORY_BY_DAY,
    "history_upsert": HISTORY_UPSERT,
    "history_view": HISTORY_VIEW,
    "history_newest_n": HISTORY_NEWEST_N,
    "chart_series": CHART_SERIES,
    "successful_responses": SUCCESSFUL_RESPONSES,
    "failed_responses": FAILED_RESPONSES,
    "first_assets": FIRST_ASSETS,
    "all_assets": ALL_ASSETS,
    "rate_responses": RATE_RESPONSES,
    "archive_history": ARCHIVE_HISTORY,
}

# Stream jobs whose final result, once all input is processed, is that of a batch job.
STREAM_EQUALS_BATCH = {
    "message_quarantine_stream": "message_quarantine",
    "typed_quotes_stream": "typed_quotes",
    "typed_rates_stream": "typed_rates",
    "history_stream": "history_batch",
    "history_stream_merge": "history_batch",
    "history_all_currencies_stream": "history_all_currencies",
    "single_asset_history_stream": "single_asset_history",
    "latest_tiles_stream": "latest_tiles",
    "latest_headline_stream": "latest_headline",
}


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job whose result SQL can state."""
    out = dict(BATCH_STATEMENTS)
    out.update({stream: BATCH_STATEMENTS[batch] for stream, batch in STREAM_EQUALS_BATCH.items()})
    return out

"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers apply these schemas, so a missing file or an
empty folder still yields a DataFrame with the right columns.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QUOTE_TOPIC = "asset_quotes"
RATE_TOPIC = "fx_rates"

# Message log: the columns of Spark's Kafka source that the jobs use, landed as files.
FEED_LOG = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# Response archive: one row per HTTP fetch by a poller.
API_RESPONSES = StructType(
    [
        StructField("seq", LongType()),
        StructField("feed", StringType()),
        StructField("request", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# Minute history: one row per (quote, rate) pair.
PRICE_HISTORY = StructType(
    [
        StructField("id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("price_usd", DoubleType()),
        StructField("supply", DoubleType()),
        StructField("market_cap_usd", DoubleType()),
        StructField("exchange_rate", DoubleType()),
    ]
)

# History tables as written, partitioned by UTC ``day``; with and without the asset column.
ASSET_HISTORY_DAY = StructType(
    [
        StructField("id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("asset_id", StringType()),
        StructField("price_usd", DoubleType()),
        StructField("supply", DoubleType()),
        StructField("market_cap_usd", DoubleType()),
        StructField("exchange_rate", DoubleType()),
        StructField("day", DateType()),
    ]
)
HISTORY_DAY = StructType(list(PRICE_HISTORY.fields) + [StructField("day", DateType())])

OFFSET_COMMITS = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

WATCHLIST = StructType(
    [
        StructField("subscription_id", LongType()),
        StructField("feed", StringType()),
        StructField("symbol", StringType()),
        StructField("base", StringType()),
        StructField("currency", StringType()),
        StructField("amount", DoubleType()),
        StructField("active", BooleanType()),
        StructField("added_at", TimestampType()),
    ]
)

# Wire names of the quote fields, with the typed column each becomes.
QUOTE_TEXT_FIELDS = [("id", "asset_id"), ("symbol", "symbol"), ("name", "name")]
QUOTE_MEASURE_FIELDS = [
    ("supply", "supply"),
    ("maxSupply", "max_supply"),
    ("marketCapUsd", "market_cap_usd"),
    ("volumeUsd24Hr", "volume_usd_24h"),
    ("priceUsd", "price_usd"),
    ("changePercent24Hr", "change_percent_24h"),
    ("vwap24Hr", "vwap_24h"),
]
MEASURES = [typed for _, typed in QUOTE_MEASURE_FIELDS]

EXACT_MEASURE = DecimalType(38, 16)
RATE_MAP = MapType(StringType(), DoubleType())

TYPED_QUOTE_COLUMNS = [
    "partition",
    "offset",
    "log_time",
    "asset_id",
    "rank",
    "symbol",
    "name",
    *MEASURES,
    "timestamp",
]
TYPED_RATE_COLUMNS = [
    "partition",
    "offset",
    "log_time",
    "amount",
    "base",
    "rate_date",
    "rates",
    "type",
    "timestamp",
]
HISTORY_COLUMNS = [f.name for f in PRICE_HISTORY.fields]
ASSET_HISTORY_COLUMNS = [
    "id",
    "timestamp",
    "asset_id",
    "price_usd",
    "supply",
    "market_cap_usd",
    "exchange_rate",
]
MESSAGE_COLUMNS = ["topic", "partition", "offset", "value"]

__all__ = [
    "QUOTE_TOPIC",
    "RATE_TOPIC",
    "FEED_LOG",
    "API_RESPONSES",
    "PRICE_HISTORY",
    "ASSET_HISTORY_DAY",
    "HISTORY_DAY",
    "OFFSET_COMMITS",
    "WATCHLIST",
    "QUOTE_TEXT_FIELDS",
    "QUOTE_MEASURE_FIELDS",
    "MEASURES",
    "EXACT_MEASURE",
    "RATE_MAP",
    "TYPED_QUOTE_COLUMNS",
    "TYPED_RATE_COLUMNS",
    "HISTORY_COLUMNS",
    "ASSET_HISTORY_COLUMNS",
    "MESSAGE_COLUMNS",
    "BinaryType",
    "BooleanType",
    "DateType",
    "DoubleType",
    "IntegerType",
    "LongType",
    "StringType",
    "StructType",
    "TimestampType",
]

"""Table schemas and shared column groups."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SPOT = "spot"
PERP = "perp"
VENUES = (SPOT, PERP)

SERIES_KEY = ("venue", "symbol")
SERIES_HOUR_KEY = (*SERIES_KEY, "hour_ts")
PRICE_COLUMNS = ("ask_price", "bid_price", "last_price")

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
PRICE_TYPE = DecimalType(18, 8)
PRICE_SUM_TYPE = DecimalType(38, 8)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from ``base_schemas``, followed by ``columns``."""
    base_columns = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [StructField(name, dtype) for name, dtype in (base_columns | columns).items()]
    )


TICKS_SCHEMA = build_schema(
    poll_id=LONG,
    venue=STRING,
    symbol=STRING,
    ts=TIMESTAMP,
    ask_price=PRICE_TYPE,
    bid_price=PRICE_TYPE,
    last_price=PRICE_TYPE,
    landed_at=TIMESTAMP,
)
CORRECTED_TICKS_SCHEMA = build_schema(TICKS_SCHEMA, correction_id=LONG)
# Stored ticks also record the scheduled run number and watchlist version, when available.
STORED_TICKS_SCHEMA = build_schema(
    CORRECTED_TICKS_SCHEMA, run_no=LONG, watchlist_version=LONG
)
TICK_CORRECTIONS_SCHEMA = build_schema(
    correction_id=LONG,
    poll_id=LONG,
    symbol=STRING,
    ask_price=PRICE_TYPE,
    bid_price=PRICE_TYPE,
    last_price=PRICE_TYPE,
)

POLLS_SCHEMA = build_schema(
    poll_id=LONG, symbol=STRING, landed_at=TIMESTAMP, body=STRING
)
VENUE_POLLS_SCHEMA = build_schema(build_schema(venue=STRING), POLLS_SCHEMA)

_BASE_REPLY_SCHEMA = build_schema(
    reply_id=LONG, poll_id=LONG, symbol=STRING, landed_at=TIMESTAMP
)
QUOTE_REPLIES_SCHEMA = build_schema(
    _BASE_REPLY_SCHEMA, best_quote=build_schema(ask_price=STRING, bid_price=STRING)
)
TRADE_REPLIES_SCHEMA = build_schema(
    _BASE_REPLY_SCHEMA,
    trades=ArrayType(
        build_schema(trade_id=LONG, price=STRING, qty=STRING, time_ms=LONG)
    ),
)

HOURLY_SCHEMA = build_schema(
    venue=STRING,
    symbol=STRING,
    hour_ts=TIMESTAMP,
    hour_idx=LONG,
    ask_price=DOUBLE,
    bid_price=DOUBLE,
    last_price=DOUBLE,
)
VERSIONED_HOURLY_SCHEMA = build_schema(HOURLY_SCHEMA, row_version=LONG)

_HOURLY_COUNT_SCHEMA = build_schema(
    venue=STRING, symbol=STRING, hour_ts=TIMESTAMP, tick_count=LONG
)
HOURLY_MEANS_SCHEMA = build_schema(
    _HOURLY_COUNT_SCHEMA, ask_price=DOUBLE, bid_price=DOUBLE, last_price=DOUBLE
)
HOURLY_SUMMARIES_SCHEMA = build_schema(
    _HOURLY_COUNT_SCHEMA,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    ask_count=LONG,
    ask_sum=PRICE_SUM_TYPE,
    bid_count=LONG,
    bid_sum=PRICE_SUM_TYPE,
    last_count=LONG,
    last_sum=PRICE_SUM_TYPE,
)

WATCHLIST_SCHEMA = build_schema(venue=STRING, symbol=STRING)
MARKETS_SCHEMA = build_schema(WATCHLIST_SCHEMA, base_asset=STRING, quote_asset=STRING)
KEY_LISTS_SCHEMA = build_schema(list_name=STRING, poll_id=LONG, symbol=STRING)

"""Parse landed exchange responses into ticks and report on invalid or unexpected responses.

A spot response contains a best quote and recent trades; a perp response contains instrument
snapshots. Each tick is derived from a single row, so these plans also run statelessly on streams.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tickloom.functions import documents
from tickloom.functions.binding import prevent_inlining
from tickloom.functions.prices import parse_decimal
from tickloom.functions.times import from_iso_text
from tickloom.operators.keyed import filter_by_keys
from tickloom.plans.trades import latest_trade, tick_fields
from tickloom.schemas import (
    PERP,
    POLLS_SCHEMA,
    SPOT,
    STRING,
    TICKS_SCHEMA,
    build_schema,
)

# The fields read from each venue's responses; all other fields are ignored.
SPOT_BODY_SCHEMA = build_schema(
    quote=build_schema(askPrice=STRING, bidPrice=STRING),
    trades=ArrayType(build_schema(price=STRING, time=VariantType())),
)
PERP_BODY_SCHEMA = build_schema(
    instruments=ArrayType(
        build_schema(
            symbol=VariantType(),
            askPrice=STRING,
            bidPrice=STRING,
            lastPrice=STRING,
            timestamp=STRING,
        )
    )
)
# Common suffix of askPrice, bidPrice, lastPrice and price.
_PRICE_FIELD_SUFFIX = "rice"
_GENERIC_RECORD_TYPE = MapType(STRING, VariantType())


def spot_ticks(polls: DataFrame) -> DataFrame:
    """Parse one tick per response with a quote and a valid trade, using the latest trade's time."""
    quote = col("response.quote")
    trade = col("trade")
    return (
        _parse_responses(polls, SPOT_BODY_SCHEMA, exact_prices=True)
        .filter(quote.isNotNull())
        .withColumn("trade", prevent_inlining(_latest_response_trade()))
        .filter(trade.isNotNull())
        .withColumns(
            {
                "venue": lit(SPOT),
                "ask_price": parse_decimal(quote.askPrice),
                "bid_price": parse_decimal(quote.bidPrice),
                **tick_fields(trade),
            }
        )
        .select(*TICKS_SCHEMA.names)
    )


def perp_ticks(polls: DataFrame) -> DataFrame:
    """Parse one tick per instrument, falling back to the requested symbol if it has none."""
    instrument = col("instrument")
    return (
        _explode_instruments(
            _parse_responses(polls, PERP_BODY_SCHEMA, exact_prices=True)
        )
        .withColumns(
            {
                "venue": lit(PERP),
                "symbol": coalesce("own_symbol", "symbol"),
                "ts": from_iso_text(instrument.timestamp),
                "ask_price": parse_decimal(instrument.askPrice),
                "bid_price": parse_decimal(instrument.bidPrice),
                "last_price": parse_decimal(instrument.lastPrice),
            }
        )
        .select(*TICKS_SCHEMA.names)
    )


def parse_watchlisted_ticks(
    polls: Mapping[str, DataFrame], watchlist: DataFrame
) -> DataFrame:
    """Parse ticks for all venues in ``polls``, from polls that requested a watchlisted symbol."""
    parsers = {SPOT: spot_ticks, PERP: perp_ticks}
    return _union_all(
        parsers[venue](
            filter_by_keys(df, watchlist.filter(col("venue") == venue).select("symbol"))
        )
        for venue, df in polls.items()
    )


def union_venue_polls(polls: Mapping[str, DataFrame]) -> DataFrame:
    """Union the polls of all venues into one DataFrame with a ``venue`` column."""
    return _union_all(
        df.select(lit(venue).alias("venue"), *df.columns) for venue, df in polls.items()
    )


def find_rejected_polls(spot_polls: DataFrame, perp_polls: DataFrame) -> DataFrame:
    """Find responses that cannot produce a tick, each with the first ``reason`` that applies."""
    common_reason = (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("body").isNull() | (col("body") == ""), "no_body")
        .when(col("response").isNull(), "malformed")
    )
    spot_reason = common_reason.when(col("response.quote").isNull(), "no_quote").when(
        _latest_response_trade().isNull(), "no_trade"
    )
    first_instrument = get(array_compact("response.instruments"), 0)
    perp_reason = common_reason.when(first_instrument.isNull(), "no_instrument")
    classified_polls = {
        SPOT: _parse_responses(spot_polls, SPOT_BODY_SCHEMA).select(
            *POLLS_SCHEMA.names, spot_reason.alias("reason")
        ),
        PERP: _parse_responses(perp_polls, PERP_BODY_SCHEMA).select(
            *POLLS_SCHEMA.names, perp_reason.alias("reason")
        ),
    }
    return union_venue_polls(classified_polls).filter(col("reason").isNotNull())


def profile_field_types(spot_polls: DataFrame, perp_polls: DataFrame) -> DataFrame:
    """Count the JSON types of each quote, trade and instrument field, with first and last seen times."""

    def tag_records(kind: str, records: Column) -> Column:
        return struct(lit(kind).alias("record_kind"), records.alias("records"))

    spot = _parse_responses(
        spot_polls,
        build_schema(
            quote=_GENERIC_RECORD_TYPE, trades=ArrayType(_GENERIC_RECORD_TYPE)
        ),
    )
    perp = _parse_responses(
        perp_polls, build_schema(instruments=ArrayType(_GENERIC_RECORD_TYPE))
    )
    spot_records = array(
        tag_records("quote", array("response.quote")),
        tag_records("trade", col("response.trades")),
    )
    perp_records = array(tag_records("instrument", col("response.instruments")))
    return (
        spot.select("landed_at", inline(spot_records))
        .unionByName(perp.select("landed_at", inline(perp_records)))
        .select("landed_at", "record_kind", explode("records").alias("fields"))
        .select(
            "landed_at", "record_kind", explode("fields").alias("field_name", "value")
        )
        .withColumn("json_type", documents.json_type(col("value")))
        .groupBy("record_kind", "field_name", "json_type")
        .agg(count("*").alias("record_count"), *_first_and_last_seen())
    )


def find_symbol_mismatches(perp_polls: DataFrame) -> DataFrame:
    """Report mismatched requested and returned symbols, with counts and first and last seen times."""
    return (
        _explode_instruments(_parse_responses(perp_polls, PERP_BODY_SCHEMA))
        .filter(col("own_symbol") != col("symbol"))
        .withColumnsRenamed(
            {"symbol": "requested_symbol", "own_symbol": "returned_symbol"}
        )
        .groupBy("requested_symbol", "returned_symbol")
        .agg(
            count("*").alias("instrument_count"),
            count_distinct("poll_id").alias("poll_count"),
            *_first_and_last_seen(),
        )
    )


def _parse_responses(
    polls: DataFrame, schema: StructType, exact_prices: bool = False
) -> DataFrame:
    """Parse the body into a ``response`` struct, which is null unless it is a valid JSON object."""
    documents.allow_duplicate_json_keys(polls.sparkSession)
    body = col("body")
    if exact_prices:
        body = documents.quote_inexact_numbers(body, _PRICE_FIELD_SUFFIX)
    return polls.withColumn(
        "response", prevent_inlining(documents.parse_json_object(body, schema))
    )


def _latest_response_trade() -> Column:
    return latest_trade(
        col("response.trades"), lambda trade: documents.json_integer(trade.time)
    )


def _explode_instruments(parsed: DataFrame) -> DataFrame:
    symbol = col("instrument.symbol")
    return (
        parsed.withColumn("instrument", explode("response.instruments"))
        .filter(col("instrument").isNotNull())
        .withColumn("own_symbol", documents.json_string(symbol))
    )


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    ]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

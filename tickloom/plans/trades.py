"""Transformations for spot quotes and trade lists that are ingested as separate replies."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    max_by,
    posexplode,
    struct,
    timestamp_millis,
    transform,
    try_subtract,
)

from tickloom.functions.binding import prevent_inlining
from tickloom.functions.prices import parse_decimal, safe_divide
from tickloom.functions.times import floor_time, from_epoch_millis, is_epoch_millis
from tickloom.operators.keyed import prepare_for_skew_join
from tickloom.operators.ordered import distinct_with_next
from tickloom.schemas import PRICE_SUM_TYPE
from tickloom.sources.scratch import materialise

POLL_KEY = ["poll_id", "symbol"]


def latest_trade(trades: Column, get_millis: Callable[[Column], Column]) -> Column:
    """Return an array's latest valid trade as ``(millis, position, price)``, or null if it has none.

    ``get_millis`` extracts a trade's time, which must be in range to be valid. Later entries win ties.
    """
    timestamped_trades = transform(
        trades,
        lambda trade, position: struct(
            get_millis(trade).alias("millis"),
            position.alias("position"),
            trade.price.alias("price"),
        ),
    )
    return array_max(
        F.filter(timestamped_trades, lambda trade: is_epoch_millis(trade.millis))
    )


def tick_fields(trade: Column) -> dict[str, Column]:
    """Return the tick columns derived from a ``latest_trade`` result."""
    return {
        "ts": timestamp_millis(trade.millis),
        "last_price": parse_decimal(trade.price),
    }


def extract_best_quotes(quote_replies: DataFrame) -> DataFrame:
    """Return the replies that contain a quote, with typed ``ask_price`` and ``bid_price``."""
    quote = col("best_quote")
    return (
        quote_replies.filter(quote.isNotNull())
        .withColumns(
            {name: parse_decimal(quote[name]) for name in ("ask_price", "bid_price")}
        )
        .drop("best_quote")
    )


def extract_latest_trades(trade_replies: DataFrame) -> DataFrame:
    """Return replies that contain a valid trade, with the latest one's ``ts`` and ``last_price``."""
    latest = latest_trade(col("trades"), lambda trade: trade.time_ms)
    return (
        trade_replies.withColumn("trade", prevent_inlining(latest))
        .filter(col("trade").isNotNull())
        .withColumns(tick_fields(col("trade")))
        .drop("trades", "trade")
    )


def join_quotes_with_trades(
    quote_replies: DataFrame, trade_replies: DataFrame
) -> DataFrame:
    """Join each quote to the latest trade across all trade replies of the same poll."""
    latest_per_poll = (
        extract_latest_trades(trade_replies)
        .groupBy(*POLL_KEY)
        .agg(F.max(struct("ts", "reply_id", "last_price")).alias("trade"))
        .select(*POLL_KEY, "trade.ts", "trade.last_price")
    )
    return (
        extract_best_quotes(quote_replies)
        .join(prepare_for_skew_join(latest_per_poll), POLL_KEY)
        .select("reply_id", *POLL_KEY, "ts", "ask_price", "bid_price", "last_price")
    )


def build_trade_tape(trade_replies: DataFrame) -> DataFrame:
    """Deduplicate to one typed row per trade, as last reported; ``copies`` counts its occurrences."""
    # Encode reply id and array position as one number: unlike a struct, it allows hash aggregation.
    sequence_number = col("reply_id").cast("decimal(19,0)") * (2**31 - 1) + col(
        "position"
    )
    typed_columns = {
        "ts": from_epoch_millis(col("trade.time_ms")),
        "price": parse_decimal(col("trade.price")),
        "qty": parse_decimal(col("trade.qty")),
    }
    return (
        trade_replies.select("*", posexplode("trades").alias("position", "trade"))
        .withColumns(
            {
                "trade_id": col("trade.trade_id"),
                "appearance": sequence_number,
                **typed_columns,
            }
        )
        .filter(col("symbol").isNotNull() & col("trade_id").isNotNull())
        .groupBy("symbol", "trade_id")
        .agg(
            *(max_by(name, "appearance").alias(name) for name in typed_columns),
            count("*").alias("copies"),
        )
    )


def compute_hourly_vwap(trades: DataFrame) -> DataFrame:
    """Compute trade count, volume and VWAP per symbol and hour from ``build_trade_tape`` output."""
    price, qty = col("price"), col("qty")
    turnover = F.sum(price.cast("double") * qty.cast("double"))
    return (
        trades.filter((price > 0) & (qty > 0) & col("ts").isNotNull())
        .groupBy("symbol", floor_time("ts").alias("hour_ts"))
        .agg(
            count("*").alias("trade_count"),
            F.sum(qty).cast(PRICE_SUM_TYPE).alias("volume"),
            safe_divide(turnover, F.sum(qty)).alias("vwap"),
        )
    )


def missed_trades(trades: DataFrame) -> DataFrame:
    """Find gaps in each symbol's trade id sequence in ``build_trade_tape`` output."""
    last_missed_id = col("next.trade_id") - 1
    observed_trades = materialise(trades.select("symbol", "trade_id", "ts"))
    return (
        distinct_with_next(observed_trades, ["symbol"], ["trade_id", "ts"], "next")
        .filter(last_missed_id > col("trade_id"))
        .select(
            "symbol",
            (col("trade_id") + 1).alias("first_missed_id"),
            try_subtract(last_missed_id, "trade_id").alias("missed_trades"),
            col("ts").alias("after_ts"),
            col("next.ts").alias("before_ts"),
        )
    )

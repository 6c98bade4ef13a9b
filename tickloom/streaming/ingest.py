"""Streaming ingestion of landed responses into the tick table."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import (
    DAY,
    POLL_INTERVAL,
    bucket_number,
    bucket_start,
    shift_timestamp,
)
from tickloom.plans import responses, trades
from tickloom.schemas import (
    LONG,
    POLLS_SCHEMA,
    PRICE_TYPE,
    PRICE_COLUMNS,
    STRING,
    TIMESTAMP,
    VENUE_POLLS_SCHEMA,
    build_schema,
)
from tickloom.sources.files import StorePath
from tickloom.sources.landing import stream_landing_files
from tickloom.sources.layouts import TimePartitionedLayout
from tickloom.sources.tables import Table
from tickloom.sources.watchlists import Watchlist, get_current_entries
from tickloom.streaming.runner import MicroBatch, Schedule, start

PAIRED_TICKS_SCHEMA = build_schema(
    quote_reply_id=LONG,
    trade_reply_id=LONG,
    poll_id=LONG,
    symbol=STRING,
    ts=TIMESTAMP,
    **dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE),
)
_REPLY_TABLE_SCHEMA = build_schema(PAIRED_TICKS_SCHEMA, landed_at=TIMESTAMP, batch=LONG)


def start_ingest(
    polls: Mapping[str, DataFrame],
    watchlist: Watchlist,
    ticks: Table,
    schedule: Schedule,
    afterwards: Callable[[Table], None] | None = None,
    run_no: int | None = None,
) -> StreamingQuery:
    """Parse each venue's poll stream and append to ``ticks``; several streams can share the table.

    A non-static watchlist is reloaded for every batch. Its version and ``run_no`` are stored with
    each tick. The ``afterwards(ticks)`` callback runs at the end of every batch, including
    replayed ones.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        by_venue = {
            venue: batch_df.filter(col("venue") == venue).drop("venue")
            for venue in polls
        }
        version, watchlist_df = get_current_entries(watchlist)
        lineage = {"run_no": lit(run_no), "watchlist_version": lit(version)}
        ticks_df = responses.parse_watchlisted_ticks(
            by_venue, watchlist_df
        ).withColumns(lineage)
        ticks.append(ticks_df, batch.change_id)
        if afterwards:
            afterwards(ticks)

    return start(responses.union_venue_polls(polls), process_batch, schedule)


def ingest_new_files(
    folders: Mapping[str, str],
    watchlist: Watchlist,
    ticks: Table,
    file_format: str = "json",
    run_no: int | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Ingest ticks from all unprocessed files, regardless of file age, then stop.

    The table is created if missing and holds a checkpoint for each venue's folder, so a scheduled
    run may cover any subset of folders, and an interrupted run is completed by the next.
    """

    def ingest_venue(venue: str, folder: str) -> None:
        source_id = sha256(
            StorePath(ticks.spark, folder).qualified().encode()
        ).hexdigest()[:16]
        schedule = Schedule(f"{ticks.path}/_ingested/{venue}-{source_id}", every=None)
        polls = stream_landing_files(
            ticks.spark, folder, POLLS_SCHEMA, file_format, max_batch_bytes
        )
        start_ingest(
            {venue: polls}, watchlist, ticks, schedule, run_no=run_no
        ).awaitTermination()

    ticks.created()
    with ThreadPoolExecutor() as pool:
        list(pool.map(ingest_venue, folders, folders.values()))


def poll_table(spark: SparkSession, path: str) -> Table:
    """Return the table of deduplicated polls written by ``start_deduplication``."""
    return Table(
        spark,
        path,
        VENUE_POLLS_SCHEMA,
        TimePartitionedLayout("landed_date", "landed_at", ("poll_id",)),
    )


def start_deduplication(
    polls: Mapping[str, DataFrame], table: Table, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate and append each venue's polls, no matter how late a duplicate arrives.

    A state store would grow without bound. Because a duplicate has the same landing time as its
    original, it is enough to anti-join against the batch's id range in the matching date
    partitions.
    """
    key_cols = ["venue", "poll_id"]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        range_aggs = (
            collect_set(table.partition_name()),
            F.min("poll_id"),
            F.max("poll_id"),
        )
        dates, min_poll_id, max_poll_id = batch_df.agg(*range_aggs).first()
        existing_df = table.read(dates).filter(
            col("poll_id").between(min_poll_id, max_poll_id)
        )
        table.append(
            batch_df.dropDuplicates(key_cols).join(existing_df, key_cols, "left_anti"),
            batch.change_id,
        )

    return start(responses.union_venue_polls(polls), process_batch, schedule)


def get_paired_tick_table(spark: SparkSession, path: str) -> Table:
    """Return the tick table written by ``start_pairing``."""
    return Table(
        spark,
        path,
        PAIRED_TICKS_SCHEMA,
        TimePartitionedLayout("tick_date", "ts", ("symbol", "ts")),
    )


def get_reply_table(spark: SparkSession, schedule: Schedule) -> Table:
    """Return the state table where ``start_pairing`` stores the prices of all valid replies."""
    layout = TimePartitionedLayout("landed_date", "landed_at", ("landed_at",))
    return Table(spark, f"{schedule.checkpoint}/replies", _REPLY_TABLE_SCHEMA, layout)


def start_pairing(
    quote_replies: DataFrame,
    trade_replies: DataFrame,
    table: Table,
    schedule: Schedule,
    max_wait: timedelta = POLL_INTERVAL,
) -> StreamingQuery:
    """Join a poll's quote and trade replies landed at most ``max_wait`` apart and append as ticks.

    A watermark would drop replies in delayed files, so all replies go to a state table instead.
    Each batch reads only the landing times near its own, and no reply is too late to be joined.
    """
    reply_table = get_reply_table(table.spark, schedule)
    quotes_df = trades.extract_best_quotes(quote_replies).withColumnRenamed(
        "reply_id", "quote_reply_id"
    )
    trades_df = trades.extract_latest_trades(trade_replies).withColumnRenamed(
        "reply_id", "trade_reply_id"
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        reply_table.append(
            batch_df.withColumn("batch", lit(batch.number)), batch.change_id
        )
        candidates_df = _read_replies_in_window(
            reply_table.read_appended(batch.change_id), reply_table, max_wait
        )
        table.append(
            _get_completed_pairs(candidates_df, batch.number, max_wait), batch.change_id
        )

    return start(
        quotes_df.unionByName(trades_df, allowMissingColumns=True),
        process_batch,
        schedule,
    )


def _read_replies_in_window(
    batch_df: DataFrame, reply_table: Table, max_wait: timedelta
) -> DataFrame:
    earliest = shift_timestamp("landed_at", -max_wait)
    latest = shift_timestamp("landed_at", max_wait)
    days = explode(sequence(bucket_number(earliest, DAY), bucket_number(latest, DAY)))
    windows_df = batch_df.select(unix_micros(earliest), unix_micros(latest), days)
    windows_df = windows_df.toDF("low", "high", "day")
    windows_df = windows_df.withColumn("landed_at", bucket_start(col("day"), DAY))
    range_aggs = collect_set(reply_table.partition_name()), F.min("low"), F.max("high")
    dates, *bounds = windows_df.agg(*range_aggs).first()
    lower_bound, upper_bound = (
        timestamp_micros(lit(bound).cast("long")) for bound in bounds
    )
    return reply_table.read(dates).filter(
        col("landed_at").between(lower_bound, upper_bound)
    )


def _get_completed_pairs(
    replies_df: DataFrame, batch_id: int, max_wait: timedelta
) -> DataFrame:
    """Return the quote-trade pairs completed by this batch. Only trade replies have a ``ts``."""
    arrival = struct("landed_at", "batch")
    quotes_df = replies_df.filter(isnull("ts")).select(
        *trades.POLL_KEY,
        "quote_reply_id",
        "ask_price",
        "bid_price",
        arrival.alias("quote"),
    )
    trades_df = replies_df.filter(isnotnull("ts")).select(
        *trades.POLL_KEY, "trade_reply_id", "ts", "last_price", arrival.alias("trade")
    )
    bounds = shift_timestamp("quote.landed_at", -max_wait), shift_timestamp(
        "quote.landed_at", max_wait
    )
    return quotes_df.join(trades_df, list(trades.POLL_KEY)).filter(
        col("trade.landed_at").between(*bounds)
        & (greatest("quote.batch", "trade.batch") == batch_id)
    )

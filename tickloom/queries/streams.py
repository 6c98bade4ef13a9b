"""Replay a data directory through the streaming jobs in three batches, restarting after each."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.queries.shared_sql import (
    HOURLY_COLUMNS,
    MEAN_PRICE_EXPRS,
    NEW_TICKS_CTE,
    REPLIES_CTE,
    RESPONSES_CTE,
    STORED_HOURS_CTE,
    TICKS_CTE,
    build_standard_series_cte,
)
from tickloom.queries.workspace import (
    create_hourly_table,
    create_tick_table,
    load_venue_polls,
)
from tickloom.schemas import HOURLY_SCHEMA, HOURLY_MEANS_SCHEMA, PERP, SPOT
from tickloom.sources.datasets import load
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import series_table
from tickloom.streaming import hourly, ingest, monitoring
from tickloom.streaming.replay import replay


def stream_spot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream spot polls into the tick table. The result matches the batch ingest."""
    return _run_tick_ingest_stream(spark, data_dir, SPOT)


def stream_perp_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream perp polls into the tick table. The result matches the batch ingest."""
    return _run_tick_ingest_stream(spark, data_dir, PERP)


def stream_poll_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered polls from both venues' streams."""
    poll_table = ingest.poll_table(spark, create_scratch_dir(spark, "polls"))
    replay(
        load_venue_polls(spark, data_dir),
        lambda polls, schedule: ingest.start_deduplication(polls, poll_table, schedule),
    )
    return poll_table.read()


DISTINCT_POLLS_SQL = f"WITH {RESPONSES_CTE} SELECT DISTINCT venue, poll_id, symbol, landed_at, body FROM polls"


def stream_quote_trade_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quote and trade streams into ticks when replies arrive at most two minutes apart."""
    tick_table = ingest.get_paired_tick_table(spark, create_scratch_dir(spark, "ticks"))
    replay(
        {
            name: load(spark, data_dir, name)
            for name in ("quote_replies", "trade_replies")
        },
        lambda replies, schedule: ingest.start_pairing(
            **replies, table=tick_table, schedule=schedule
        ),
    )
    return tick_table.read()


TIMELY_PAIRS_SQL = f"""WITH {REPLIES_CTE}
SELECT q.reply_id AS quote_reply_id, a.reply_id AS trade_reply_id, poll_id, symbol, ts,
       ask_price, bid_price, price AS last_price
FROM best q JOIN appearances a USING (poll_id, symbol)
WHERE ts IS NOT NULL AND abs(epoch_us(q.landed_at) - epoch_us(a.landed_at)) <= 120000000
QUALIFY row_number() OVER (PARTITION BY q.reply_id, a.reply_id ORDER BY ts DESC, place DESC) = 1"""


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running hourly means, updating each as its ticks arrive."""
    means_table = hourly.get_hourly_means_table(
        spark, create_scratch_dir(spark, "means")
    )
    _replay_ticks(spark, data_dir, hourly.start_running_means, means_table)
    return means_table.read().select(*HOURLY_MEANS_SCHEMA.names)


HOURLY_MEANS_SQL = f"""WITH {TICKS_CTE}
SELECT venue, symbol, hour_ts, count(*) AS tick_count, {MEAN_PRICE_EXPRS} FROM usable GROUP BY ALL"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hourly mean once, two hours after the hour ends, storing late ticks separately."""
    means_table = hourly.get_hourly_means_table(
        spark, create_scratch_dir(spark, "means")
    )
    late_tick_table = hourly.late_tick_table(spark, create_scratch_dir(spark, "late"))
    _replay_ticks(
        spark, data_dir, hourly.start_closed_hours, means_table, late_tick_table
    )
    return means_table.read().select(*HOURLY_MEANS_SCHEMA.names)


CLOSED_HOURS_SQL = f"""WITH {TICKS_CTE}
SELECT venue, symbol, hour_ts, count(*) AS tick_count, {MEAN_PRICE_EXPRS} FROM usable
WHERE landed_at < hour_ts + INTERVAL 3 HOUR
  AND hour_ts + INTERVAL 3 HOUR <= (SELECT max(landed_at) FROM t)
GROUP BY ALL"""


def stream_hourly_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the standard hourly series from a tick stream, accepting arbitrarily late ticks."""
    hourly_table = create_hourly_table(spark)
    _replay_ticks(spark, data_dir, hourly.start_repair, hourly_table)
    return hourly_table.read().select(*HOURLY_SCHEMA.names)


def stream_polls_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly table in one end-to-end stream, using only the two venues' polls."""
    watchlist = load(spark, data_dir, "watchlist")
    tick_table = create_tick_table(spark)
    hourly_table = create_hourly_table(spark)
    replay(
        load_venue_polls(spark, data_dir),
        lambda polls, schedule: hourly.start_full_cycle(
            polls, watchlist, tick_table, hourly_table, schedule
        ),
    )
    return hourly_table.read().select(*HOURLY_SCHEMA.names)


SERIES_FROM_POLLS_SQL = f"WITH {NEW_TICKS_CTE}, {build_standard_series_cte('fresh', 'new_ticks')} SELECT * FROM fresh"


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of appended rows into a deduplicated copy of the hourly table."""
    hourly_table = series_table(
        spark, create_scratch_dir(spark, "hourly"), hourly.HOURLY_VERSION_COUNTS_SCHEMA
    )
    replay(
        {"rows": load(spark, data_dir, "hourly_prices")},
        lambda streams, schedule: hourly.start_newest_versions(
            streams["rows"], hourly_table, schedule
        ),
        order="row_version",
    )
    return hourly_table.read()


COUNTED_VERSIONS_SQL = f"""WITH {STORED_HOURS_CTE}
SELECT {HOURLY_COLUMNS}, row_version, count(*) OVER w AS versions_seen FROM stored
WINDOW w AS (PARTITION BY venue, symbol, hour_ts) QUALIFY row_version = max(row_version) OVER w"""


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest prices per series. Late ticks never overwrite newer prices."""
    latest_price_table = monitoring.board_table(
        spark, create_scratch_dir(spark, "board")
    )
    _replay_ticks(spark, data_dir, monitoring.start_price_board, latest_price_table)
    return latest_price_table.read()


PRICE_BOARD_SQL = f"""WITH {TICKS_CTE}
SELECT venue, symbol, ts, poll_id, ask_price, bid_price, last_price, count(*) OVER w AS tick_count
FROM usable WINDOW w AS (PARTITION BY venue, symbol)
QUALIFY row_number() OVER (w ORDER BY ts DESC, poll_id DESC, ask_price DESC NULLS LAST,
                                      bid_price DESC NULLS LAST, last_price DESC NULLS LAST) = 1"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and resolved alerts for watchlisted series with no ticks for over two hours."""
    watchlist = load(spark, data_dir, "watchlist")
    alert_table = monitoring.alert_table(spark, create_scratch_dir(spark, "alerts"))
    _replay_ticks(
        spark, data_dir, monitoring.start_silence_alerts, watchlist, alert_table
    )
    return alert_table.read()


SILENCES_SQL = f"""WITH {TICKS_CTE},
signs AS (SELECT DISTINCT venue, symbol, landed_at FROM t SEMI JOIN watchlist USING (venue, symbol))
SELECT venue, symbol, landed_at AS silent_from,
       lead(landed_at) OVER (PARTITION BY venue, symbol ORDER BY landed_at) AS resumed_at
FROM signs
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM t)) > silent_from + INTERVAL 2 HOUR"""


def _replay_ticks(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *args,
) -> None:
    """Replay the ticks through ``start_query(ticks, *args, schedule)``."""
    replay(
        {"ticks": load(spark, data_dir, "ticks")},
        lambda streams, schedule: start_query(streams["ticks"], *args, schedule),
    )


def _run_tick_ingest_stream(
    spark: SparkSession, data_dir: str, venue: str
) -> DataFrame:
    watchlist = load(spark, data_dir, "watchlist")
    tick_table = create_tick_table(spark)
    replay(
        load_venue_polls(spark, data_dir, venue),
        lambda polls, schedule: ingest.start_ingest(
            polls, watchlist, tick_table, schedule
        ),
    )
    return tick_table.read().select(*schemas.TICKS_SCHEMA.names)

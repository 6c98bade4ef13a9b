"""Queries over raw poll responses, quote replies and trade replies."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.ingest import ingest_polls, quarantine_polls
from tickloom.plans import responses, trades
from tickloom.queries.shared_sql import NEW_TICKS_CTE, REPLIES_CTE, RESPONSES_CTE
from tickloom.queries.workspace import create_tick_table, load_venue_polls
from tickloom.schemas import PERP, SPOT
from tickloom.sources.datasets import load, load_polls
from tickloom.sources.scratch import create_scratch_dir


def spot_tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest watchlisted spot polls and return ticks with the best ask, bid and latest trade."""
    polls = load_venue_polls(spark, data_dir, SPOT)
    return ingest_polls(
        polls, load(spark, data_dir, "watchlist"), create_tick_table(spark)
    )


SPOT_TICKS_SQL = f"WITH {NEW_TICKS_CTE} SELECT * FROM new_ticks WHERE venue = 'spot'"


def perp_tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest watchlisted perp polls and return one tick per instrument in each response."""
    polls = load_venue_polls(spark, data_dir, PERP)
    return ingest_polls(
        polls, load(spark, data_dir, "watchlist"), create_tick_table(spark)
    )


PERP_TICKS_SQL = f"WITH {NEW_TICKS_CTE} SELECT * FROM new_ticks WHERE venue = 'perp'"


def poll_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that cannot produce a tick and return them with rejection reasons."""
    polls = load_venue_polls(spark, data_dir)
    return quarantine_polls(
        polls[SPOT], polls[PERP], create_scratch_dir(spark, "quarantine")
    )


REJECTED_POLLS_SQL = f"""WITH {RESPONSES_CTE}, judged AS (
SELECT venue, poll_id, symbol, landed_at, body,
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN doc IS NULL THEN 'malformed'
            WHEN venue = 'perp' THEN
              CASE WHEN delivery NOT IN (SELECT delivery FROM instruments) THEN 'no_instrument' END
            WHEN json_type(doc, 'quote') IS DISTINCT FROM 'OBJECT' THEN 'no_quote'
            WHEN delivery NOT IN (SELECT delivery FROM usable_trades) THEN 'no_trade' END AS reason
FROM polls)
SELECT * FROM judged WHERE reason IS NOT NULL"""


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile response fields and their types to detect schema drift."""
    polls = load_venue_polls(spark, data_dir)
    return responses.profile_field_types(polls[SPOT], polls[PERP])


FIELD_CENSUS_SQL = f"""WITH {RESPONSES_CTE},
records AS (
  SELECT CASE venue WHEN 'spot' THEN 'trade' ELSE 'instrument' END AS record_kind, item, landed_at
  FROM listed
  UNION ALL
  SELECT 'quote', doc -> 'quote', landed_at FROM polls
  WHERE venue = 'spot' AND json_type(doc, 'quote') = 'OBJECT'),
fields AS (SELECT *, unnest(list_distinct(json_keys(item))) AS field_name FROM records),
typed AS (SELECT *, json_type(item, '/' || field_name) AS kind FROM fields)
SELECT record_kind, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM typed GROUP BY ALL"""


def perp_symbol_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the requested and returned symbols in perp responses."""
    return responses.find_symbol_mismatches(load_polls(spark, data_dir, PERP))


SYMBOL_MISMATCHES_SQL = f"""WITH {RESPONSES_CTE}
SELECT symbol AS requested_symbol, own_symbol AS returned_symbol, count(*) AS instrument_count,
       count(DISTINCT poll_id) AS poll_count,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM instruments WHERE own_symbol <> symbol GROUP BY ALL"""


def quote_trade_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build spot ticks by joining separate quote and trade replies on poll ID and symbol."""
    return trades.join_quotes_with_trades(
        load(spark, data_dir, "quote_replies"), load(spark, data_dir, "trade_replies")
    )


PAIRED_TICKS_SQL = f"""WITH {REPLIES_CTE}
SELECT q.reply_id, poll_id, symbol, ts, ask_price, bid_price, price AS last_price
FROM best q JOIN appearances a USING (poll_id, symbol) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY q.reply_id ORDER BY ts DESC, a.reply_id DESC, place DESC) = 1"""


def trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping recent-trade lists into one typed row per trade."""
    return trades.build_trade_tape(load(spark, data_dir, "trade_replies"))


TRADE_TAPE_SQL = f"WITH {REPLIES_CTE} SELECT * FROM tape"


def hourly_trade_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly VWAP from deduplicated trades rather than polled samples."""
    return trades.compute_hourly_vwap(trade_tape(spark, data_dir))


HOURLY_VWAP_SQL = f"""WITH {REPLIES_CTE}
SELECT symbol, date_trunc('hour', ts) AS hour_ts, count(*) AS trade_count, sum(qty) AS volume,
       sum(price::DOUBLE * qty::DOUBLE) / sum(qty)::DOUBLE AS vwap
FROM tape WHERE price > 0 AND qty > 0 AND ts IS NOT NULL GROUP BY ALL"""


def missed_trade_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade ID gaps between polls, which suggest a symbol needs more frequent polling."""
    return trades.missed_trades(trade_tape(spark, data_dir))


MISSED_TRADES_SQL = f"""WITH {REPLIES_CTE}
SELECT symbol, trade_id + 1 AS first_missed_id,
       lead(trade_id) OVER w - trade_id - 1 AS missed_trades,
       ts AS after_ts, lead(ts) OVER w AS before_ts
FROM tape WINDOW w AS (PARTITION BY symbol ORDER BY trade_id) QUALIFY missed_trades > 0"""

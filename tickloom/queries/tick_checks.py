"""Queries for tick data quality and feed health."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.ingest import quarantine_ticks
from tickloom.plans import feeds, tick_quality
from tickloom.queries.shared_sql import TICKS_CTE
from tickloom.queries.workspace import create_tick_table
from tickloom.sources.datasets import load
from tickloom.sources.scratch import create_scratch_dir


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series with its time range and length in hours, flagging those over the limit."""
    return feeds.build_series_catalog(load(spark, data_dir, "ticks"))


SERIES_CATALOG_SQL = f"""WITH {TICKS_CTE}
SELECT venue, symbol, count(*) AS tick_count, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(date_sub('hour', first_ts, last_ts) + 1, 0) AS anchored_hours,
       coalesce(date_diff('hour', first_ts, last_ts) + 1, 0) AS covering_hours,
       covering_hours > 8760 AS too_long
FROM t WHERE symbol IS NOT NULL GROUP BY venue, symbol"""


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks quarantined for an invalid key, timestamp or price."""
    ticks_df = load(spark, data_dir, "ticks")
    return quarantine_ticks(
        ticks_df, create_tick_table(spark), create_scratch_dir(spark, "quarantine")
    )


REJECTED_TICKS_SQL = f"""WITH {TICKS_CTE}
SELECT *, CASE WHEN symbol IS NULL THEN 'no_symbol'
               WHEN ts IS NULL THEN 'no_time'
               WHEN ts > landed_at THEN 'future_time'
               WHEN ts < landed_at - INTERVAL 2160 HOUR THEN 'stray_time'
               WHEN ask_price IS NULL AND bid_price IS NULL AND last_price IS NULL THEN 'no_price'
               WHEN ask_price <= 0 OR bid_price <= 0 OR last_price <= 0 THEN 'not_positive'
               WHEN bid_price > ask_price THEN 'crossed' END AS reason
FROM t WHERE reason IS NOT NULL"""


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily polling coverage, missing prices, duplicate timestamps and latency per feed."""
    return feeds.compute_daily_health(load(spark, data_dir, "ticks"))


DAILY_HEALTH_SQL = f"""WITH {TICKS_CTE}
SELECT venue, symbol, landed_at::DATE AS landed_date, count(*) AS tick_count,
       count(DISTINCT time_bucket(INTERVAL 2 MINUTE, landed_at)) AS polled_slots,
       count(*) FILTER (ask_price IS NULL OR bid_price IS NULL OR last_price IS NULL)
         AS incomplete_ticks,
       count(ts) - count(DISTINCT ts) AS repeated_times,
       count(*) FILTER (landed_at > ts + INTERVAL 1 HOUR) AS late_ticks,
       max(epoch_us(landed_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM t WHERE symbol IS NOT NULL GROUP BY ALL"""


def missed_poll_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each venue's outages: consecutive polling slots in which no ticks landed."""
    return feeds.find_outages(load(spark, data_dir, "ticks"))


OUTAGES_SQL = f"""WITH {TICKS_CTE},
served AS (SELECT venue, time_bucket(INTERVAL 2 MINUTE, landed_at) AS slot,
                  count(DISTINCT symbol) AS symbols_before FROM t GROUP BY ALL)
SELECT venue, slot + INTERVAL 2 MINUTE AS gap_start,
       lead(slot) OVER (PARTITION BY venue ORDER BY slot) AS gap_end,
       date_diff('minute', gap_start, gap_end) // 2 AS missed_slots, symbols_before
FROM served QUALIFY missed_slots > 0"""


def grace_period_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late ticks each grace period would drop, to help choose when to close an hour."""
    return feeds.count_late_ticks_by_grace_period(load(spark, data_dir, "ticks"))


GRACE_PERIOD_LOSSES_SQL = f"""WITH {TICKS_CTE},
needs AS (SELECT venue, greatest(date_diff('hour', hour_ts, landed_at), 0) AS grace_hours,
                 count(*) AS tick_count FROM usable GROUP BY ALL)
SELECT *, coalesce(sum(tick_count) OVER longer, 0)::BIGINT AS late_ticks,
       late_ticks / sum(tick_count) OVER (PARTITION BY venue) AS late_share
FROM needs WINDOW longer AS (PARTITION BY venue ORDER BY grace_hours
                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify watchlist series as fresh, stale or never seen, and other series as unlisted."""
    return feeds.check_freshness(
        load(spark, data_dir, "ticks"), load(spark, data_dir, "watchlist")
    )


FRESHNESS_SQL = f"""WITH {TICKS_CTE},
seen AS (SELECT venue, symbol, count(*) AS n, max(ts) AS last_ts FROM t
         WHERE symbol IS NOT NULL GROUP BY ALL),
wanted AS (SELECT DISTINCT venue, symbol, true AS is_listed FROM watchlist)
SELECT venue, symbol, coalesce(n, 0) AS tick_count, last_ts,
       CASE WHEN is_listed IS NULL THEN 'unlisted'
            WHEN last_ts IS NULL THEN 'never_seen'
            WHEN last_ts < (SELECT max(landed_at) FROM t) - INTERVAL 2 HOUR THEN 'stale'
            ELSE 'fresh' END AS status
FROM seen FULL JOIN wanted USING (venue, symbol)"""


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive ticks with identical prices in each feed."""
    return tick_quality.find_frozen_runs(load(spark, data_dir, "ticks"))


_PRICES_NOT_NULL = (
    "ask_price IS NOT NULL AND bid_price IS NOT NULL AND last_price IS NOT NULL"
)
FROZEN_RUNS_SQL = f"""WITH {TICKS_CTE},
samples AS (SELECT DISTINCT venue, symbol, ts, poll_id, ask_price, bid_price, last_price
            FROM usable WHERE {_PRICES_NOT_NULL}),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY venue, symbol
                               ORDER BY ts, poll_id, ask_price, bid_price, last_price)
          - row_number() OVER (PARTITION BY venue, symbol, ask_price, bid_price, last_price
                               ORDER BY ts, poll_id) AS island,
         (ts, poll_id, ask_price, bid_price, last_price) AS place
  FROM samples)
SELECT venue, symbol, row_number() OVER (PARTITION BY venue, symbol ORDER BY min(place)) AS run_no,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS tick_count,
       ask_price, bid_price, last_price
FROM islands GROUP BY venue, symbol, island, ask_price, bid_price, last_price
HAVING count(*) >= 5"""


def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier ticks whose last price deviates from the hourly median by more than 5%."""
    return tick_quality.find_price_spikes(load(spark, data_dir, "ticks"))


SPIKES_SQL = f"""WITH {TICKS_CTE},
positive AS (FROM usable WHERE last_price > 0),
sorted AS (SELECT venue, symbol, hour_ts, count(*) AS n,
                  list(last_price::DECIMAL(30, 8) ORDER BY last_price) AS prices
           FROM positive GROUP BY ALL HAVING n >= 5),
medians AS (SELECT *, (prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5 AS middle FROM sorted)
SELECT poll_id, venue, symbol, ts, last_price, middle::DOUBLE AS hour_median
FROM positive JOIN medians USING (venue, symbol, hour_ts)
WHERE abs(last_price - middle) * 20 > middle"""


def copied_series_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of series with identical observations, which indicate mislabelled polls."""
    return tick_quality.find_duplicate_series(load(spark, data_dir, "ticks"))


COPIED_SERIES_SQL = f"""WITH {TICKS_CTE},
observations AS (
  SELECT *, count(*) OVER (PARTITION BY venue, symbol) AS total
  FROM (SELECT DISTINCT venue, symbol, ts, ask_price, bid_price, last_price
        FROM usable WHERE {_PRICES_NOT_NULL}))
SELECT venue, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_count,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) / min(a.total) AS share_a, count(*) / min(b.total) AS share_b
FROM observations a JOIN observations b USING (venue, ts, ask_price, bid_price, last_price)
WHERE a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 3"""


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bid-ask spread quantiles per series, within a rank error of 0.05%."""
    return feeds.estimate_spread_quantiles(load(spark, data_dir, "ticks"))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active symbols and distinct observations per venue and day."""
    return feeds.estimate_distinct_observations(load(spark, data_dir, "ticks"))

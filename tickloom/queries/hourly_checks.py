"""Queries that audit the stored hourly table and the effects of gap filling."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.plans import hourly, hourly_quality
from tickloom.queries.shared_sql import (
    CORRECTED_HOURS_CTE,
    FRESH_HOURS_CTE,
    POSITIVE_PRICES_CTE,
    STORED_HOURS_CTE,
    TICKS_CTE,
    format_per_price,
)
from tickloom.sources.datasets import load


def superseded_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that deduplication would delete, and whether the latest version differs."""
    return hourly_quality.superseded_rows(load(spark, data_dir, "hourly_prices"))


SUPERSEDED_ROWS_SQL = f"""WITH {STORED_HOURS_CTE}
SELECT s.*, n.row_version AS winning_version,
       true IN (s.hour_idx <> n.hour_idx, {format_per_price("s.{p} IS DISTINCT FROM n.{p}")}) AS revised
FROM stored s JOIN newest n USING (venue, symbol, hour_ts) WHERE s.row_version < n.row_version"""


def hourly_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of empty hours that gap filling would hide, with the prices before and after."""
    return hourly.find_gap_runs(load(spark, data_dir, "ticks"))


GAP_RUNS_SQL = f"""WITH {TICKS_CTE},
means AS (SELECT venue, symbol, hour_ts, sum(last_price)::DOUBLE / count(*) AS price
          FROM usable WHERE last_price IS NOT NULL GROUP BY ALL)
SELECT venue, symbol, hour_ts + INTERVAL 1 HOUR AS gap_start, lead(hour_ts) OVER w AS gap_end,
       date_diff('hour', gap_start, gap_end) AS gap_hours,
       price AS price_before, lead(price) OVER w AS price_after
FROM means WINDOW w AS (PARTITION BY venue, symbol ORDER BY hour_ts) QUALIFY gap_hours > 0"""


def hourly_store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, gaps, stale hour indexes and invalid prices per stored series."""
    return hourly_quality.check_integrity(load(spark, data_dir, "hourly_prices"))


STORE_INTEGRITY_SQL = f"""WITH {STORED_HOURS_CTE},
placed AS (SELECT *, lag(hour_ts) OVER w AS previous, min(hour_ts) OVER w AS start FROM newest
           WINDOW w AS (PARTITION BY venue, symbol ORDER BY hour_ts)),
sizes AS (SELECT venue, symbol, count(*) AS n FROM stored GROUP BY ALL)
SELECT venue, symbol, count(*) AS hour_count, min(n) - count(*) AS superseded_rows,
       count(*) FILTER (hour_ts <> previous + INTERVAL 1 HOUR) AS breaks,
       count(*) FILTER (hour_idx <> date_sub('hour', start, hour_ts) + 1) AS misnumbered_hours,
       count(*) FILTER (true IN ({format_per_price("{p} IS NULL")})) AS null_hours,
       count(*) FILTER (0 IN (ask_price, bid_price, last_price)) AS zero_hours,
       superseded_rows = 0 AND breaks = 0 AND misnumbered_hours = 0 AS sound
FROM placed JOIN sizes USING (venue, symbol) GROUP BY venue, symbol"""


def hourly_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored series against the series recomputed from the current ticks."""
    summaries = HOURLY_RESAMPLER.summarise(load(spark, data_dir, "ticks"))
    return hourly_quality.build_reconciliation_report(
        summaries, load(spark, data_dir, "hourly_prices")
    )


RECONCILIATION_SQL = f"""WITH {FRESH_HOURS_CTE}, {STORED_HOURS_CTE},
judged AS (
  SELECT venue, symbol,
         CASE WHEN s.hour_idx IS NULL THEN 'missing'
              WHEN f.hour_idx IS NULL THEN 'extra'
              WHEN coalesce(s.last_price, f.last_price) IS NULL
                OR abs(s.last_price - f.last_price) <= 0.001 * abs(f.last_price) THEN 'matching'
              ELSE 'differing' END AS finding
  FROM fresh f FULL JOIN newest s USING (venue, symbol, hour_ts))
SELECT venue, symbol, count(*) FILTER (finding = 'missing') AS missing_hours,
       count(*) FILTER (finding = 'extra') AS extra_hours,
       count(*) FILTER (finding = 'matching') AS matching_hours,
       count(*) FILTER (finding = 'differing') AS differing_hours
FROM judged GROUP BY ALL"""


def fill_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per series that switching to the corrected variant would add or change."""
    return hourly_quality.compute_correction_impact(
        HOURLY_RESAMPLER.summarise(load(spark, data_dir, "ticks"))
    )


CORRECTION_IMPACT_SQL = f"""WITH {FRESH_HOURS_CTE}, {CORRECTED_HOURS_CTE}
SELECT venue, symbol, count(f.hour_idx) AS legacy_hours, count(*) - legacy_hours AS dropped_hours,
       count(f.hour_idx) FILTER (
         (f.last_price IS NULL) <> (c.last_price IS NULL)
         OR abs(f.last_price - c.last_price) > 1e-9 * abs(c.last_price)) AS changed_hours
FROM corrected c LEFT JOIN fresh f USING (venue, symbol, hour_ts)
WHERE venue IN ('spot', 'perp') GROUP BY venue, symbol"""


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest linear interpolation and forward fill against each series' observed hours."""
    return hourly_quality.compute_fill_errors(load(spark, data_dir, "ticks"))


FILL_ERRORS_SQL = f"""WITH {TICKS_CTE}, {POSITIVE_PRICES_CTE},
around AS (
  SELECT *, lag(price) OVER w AS p0, lead(price) OVER w AS p1,
         date_diff('hour', lag(hour_ts) OVER w, hour_ts)
           / date_diff('hour', lag(hour_ts) OVER w, lead(hour_ts) OVER w) AS part
  FROM priced WINDOW w AS (PARTITION BY venue, symbol ORDER BY hour_ts)),
errors AS (
  SELECT venue, symbol, count(*) AS tested_hours,
         avg(abs(p0 + (p1 - p0) * part - price) / price) AS by_line,
         avg(abs(p0 - price) / price) AS by_carrying
  FROM around WHERE part IS NOT NULL GROUP BY ALL)
SELECT venue, symbol, tested_hours, if(by_line < 1e-9, 0, by_line) AS linear_error,
       if(by_carrying < 1e-9, 0, by_carrying) AS carried_error
FROM errors"""

"""Queries that resample ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import fill
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.operators.thinning import simplify_series
from tickloom.plans import bars, hourly
from tickloom.queries.shared_sql import (
    CORRECTED_HOURS_CTE,
    FRESH_HOURS_CTE,
    HOURLY_COLUMNS,
    MEAN_PRICE_EXPRS,
    TICKS_CTE,
    build_hourly_grid_cte,
    format_per_price,
)
from tickloom.queries.workspace import create_hourly_table
from tickloom.schemas import HOURLY_SCHEMA, PERP, SERIES_KEY, SPOT
from tickloom.sources.datasets import load


def spot_hourly_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise hourly mean prices per spot symbol, interpolating gaps within each page."""
    return _materialise_standard_series(spark, data_dir, SPOT)


SPOT_SERIES_SQL = f"WITH {FRESH_HOURS_CTE} SELECT * FROM fresh WHERE venue = 'spot'"


def perp_hourly_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise hourly mean prices per perp symbol, filling gaps with zero."""
    return _materialise_standard_series(spark, data_dir, PERP)


PERP_SERIES_SQL = f"WITH {FRESH_HOURS_CTE} SELECT * FROM fresh WHERE venue = 'perp'"


def hourly_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a continuous hourly grid, with null prices for missing hours."""
    return HOURLY_RESAMPLER.series(_summaries(spark, data_dir), fill.unfilled)


UNFILLED_SERIES_SQL = f"WITH {TICKS_CTE}, {build_hourly_grid_cte('hours', 't', anchored=False)} SELECT * FROM hours"


def hourly_interpolated_unpaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected series: keep the latest hour and interpolate gaps of any length."""
    return hourly.corrected_series(_summaries(spark, data_dir))


CORRECTED_SERIES_SQL = f"""WITH {TICKS_CTE}, {CORRECTED_HOURS_CTE}
SELECT {HOURLY_COLUMNS}, tick_count > 0 AS observed FROM corrected"""


def hourly_page(
    spark: SparkSession, data_dir: str, first: int = 1001, last: int = 2000
) -> DataFrame:
    """Return each series' unfilled means for hour indices ``first`` to ``last``, inclusive."""
    return hourly.build_unfilled_page(_summaries(spark, data_dir), first, last)


SECOND_PAGE_SQL = f"""WITH {TICKS_CTE}, {build_hourly_grid_cte("hours", "t", anchored=True)}
SELECT {HOURLY_COLUMNS} FROM hours WHERE hour_idx BETWEEN 1001 AND 2000"""


def quarter_hour_short_gap_fill(
    spark: SparkSession, data_dir: str, max_gap: int = 4
) -> DataFrame:
    """Compute 15-minute mean last prices, interpolating only gaps of up to ``max_gap`` buckets."""
    return hourly.fill_short_gaps(
        load(spark, data_dir, "ticks"), timedelta(minutes=15), max_gap
    )


QUARTER_HOURS_SQL = f"""WITH {TICKS_CTE},
means AS (SELECT venue, symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS start,
                 sum(last_price)::DOUBLE / count(*) AS price
          FROM usable WHERE last_price IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lead(price) OVER w AS next_price,
                 date_diff('minute', start, lead(start) OVER w) // 15 AS length
          FROM means WINDOW w AS (PARTITION BY venue, symbol ORDER BY start))
SELECT venue, symbol, start AS bucket_ts, price AS last_price, false AS filled FROM means
UNION ALL
SELECT venue, symbol, start + to_minutes(15 * i), price + (next_price - price) / length * i, true
FROM (SELECT *, unnest(range(1, length)) AS i FROM steps WHERE length <= 5)"""


def calendar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick-weighted daily, weekly and monthly mean prices, excluding filled values."""
    return bars.compute_calendar_means(_summaries(spark, data_dir))


CALENDAR_MEANS_SQL = f"""WITH {TICKS_CTE}
SELECT venue, symbol, grain, date_trunc(grain, ts)::DATE AS period_start, count(*) AS tick_count,
       count(DISTINCT hour_ts) AS observed_hours, {MEAN_PRICE_EXPRS}
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM usable) GROUP BY ALL"""


def hourly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly open, high, low and close of the last price."""
    return bars.compute_ohlc(load(spark, data_dir, "ticks"))


OHLC_SQL = f"""WITH {TICKS_CTE}
SELECT venue, symbol, hour_ts, first(last_price ORDER BY ts, poll_id, last_price) AS open_price,
       max(last_price) AS high_price, min(last_price) AS low_price,
       last(last_price ORDER BY ts, poll_id, last_price) AS close_price, count(*) AS tick_count
FROM usable WHERE last_price > 0 GROUP BY ALL"""


def hourly_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted mean last price (TWAP) to avoid polling rate bias."""
    return bars.compute_time_weighted_means(load(spark, data_dir, "ticks"))


TIME_WEIGHTED_SQL = f"""WITH {TICKS_CTE},
instants AS (SELECT venue, symbol, ts, hour_ts, last(last_price ORDER BY poll_id, last_price) AS p
             FROM usable WHERE last_price IS NOT NULL GROUP BY ALL),
spans AS (SELECT *, least(lead(ts) OVER (PARTITION BY venue, symbol ORDER BY ts),
                          ts + INTERVAL 1 HOUR) AS until FROM instants),
parts AS (SELECT *, epoch_us(least(until, h + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, h)) AS us
          FROM (SELECT *, unnest([hour_ts, hour_ts + INTERVAL 1 HOUR]) AS h FROM spans))
SELECT venue, symbol, h AS hour_ts, sum(us) / 1e6 AS covered_seconds,
       sum(p::DOUBLE * us) / sum(us) AS last_price
FROM parts WHERE us > 0 GROUP BY ALL"""


def hourly_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one revision of each hourly mean per two-minute refresh that added ticks to it."""
    return bars.build_revision_history(load(spark, data_dir, "ticks"))


REVISION_HISTORY_SQL = f"""WITH {TICKS_CTE},
seen AS (SELECT *, time_bucket(INTERVAL 2 MINUTE, landed_at) + INTERVAL 2 MINUTE AS refresh_ts
         FROM usable),
states AS (
  SELECT DISTINCT venue, symbol, hour_ts, refresh_ts, count(*) OVER w AS tick_count,
         {format_per_price("(sum({p}) OVER w)::DOUBLE / count({p}) OVER w AS {p}")}
  FROM seen WINDOW w AS (PARTITION BY venue, symbol, hour_ts ORDER BY refresh_ts))
SELECT venue, symbol, hour_ts, refresh_ts, row_number() OVER w AS revision,
       lead(refresh_ts) OVER w AS valid_to, tick_count, ask_price, bid_price, last_price
FROM states WINDOW w AS (PARTITION BY venue, symbol, hour_ts ORDER BY refresh_ts)"""


def hourly_clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean last prices, removing outliers by iterative three-sigma clipping."""
    return bars.compute_clipped_hourly_means(load(spark, data_dir, "ticks"))


CLIPPED_MEANS_SQL = f"""WITH RECURSIVE {TICKS_CTE},
passes AS (
  SELECT venue, symbol, hour_ts, count(*) AS value_count, 0::BIGINT AS rounds,
         list(last_price::DECIMAL(38, 8)) AS kept
  FROM usable WHERE last_price IS NOT NULL GROUP BY venue, symbol, hour_ts
  UNION ALL
  SELECT venue, symbol, hour_ts, value_count, rounds + 1, inliers FROM (
    SELECT *, list_filter(kept, lambda x: abs((x - kept[1])::DOUBLE - centre) <= reach) AS inliers
    FROM (SELECT *, list_avg(offsets) AS centre,
                 3 * (1 + 5e-13) * coalesce(list_stddev_samp(offsets), 0) AS reach
          FROM (SELECT *, list_transform(kept, lambda x: (x - kept[1])::DOUBLE) AS offsets
                FROM passes)))
  WHERE len(inliers) < len(kept))
SELECT venue, symbol, hour_ts, value_count, len(kept) AS kept_count, rounds,
       list_sum(kept)::DOUBLE / len(kept) AS last_price
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY venue, symbol, hour_ts)"""


def hourly_series_thinning(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Downsample each series, keeping the linear interpolation error within ``tolerance``."""
    prices = hourly.compute_positive_hourly_means(load(spark, data_dir, "ticks"))
    return simplify_series(prices, SERIES_KEY, "hour_ts", "last_price", tolerance)


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return HOURLY_RESAMPLER.summarise(load(spark, data_dir, "ticks"))


def _materialise_standard_series(
    spark: SparkSession, data_dir: str, venue: str
) -> DataFrame:
    hourly_table = create_hourly_table(spark)
    summaries = _summaries(spark, data_dir).filter(col("venue") == venue)
    hourly_table.replace(hourly.standard_series(summaries))
    return hourly_table.read().select(*HOURLY_SCHEMA.names)

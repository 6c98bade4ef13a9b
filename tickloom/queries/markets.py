"""Queries across markets: venue comparisons, valuation, returns and risk."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import cross_venue, returns, valuation
from tickloom.queries.shared_sql import POSITIVE_PRICES_CTE, TICKS_CTE
from tickloom.schemas import SPOT
from tickloom.sources.datasets import load

_PAIRS_CTE = """
pairs AS (SELECT s.symbol AS spot_symbol, p.symbol AS perp_symbol
          FROM markets s JOIN markets p USING (base_asset, quote_asset)
          WHERE s.venue = 'spot' AND p.venue = 'perp')"""

_RETURNS_CTE = """
closes AS (SELECT venue, symbol, hour_ts, last(mid ORDER BY ts, poll_id, mid)::DOUBLE AS close_price
           FROM quotes GROUP BY ALL),
changes AS (
  SELECT c.*, ln(c.close_price / b.close_price) AS log_return
  FROM closes c LEFT JOIN closes b
    ON c.venue = b.venue AND c.symbol = b.symbol AND c.hour_ts = b.hour_ts + INTERVAL 1 HOUR)"""


def cross_venue_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly spot and perp mid prices and their ratio for each asset pair."""
    return cross_venue.compute_hourly_basis(*_load_ticks_and_markets(spark, data_dir))


HOURLY_BASIS_SQL = f"""WITH {TICKS_CTE}, {_PAIRS_CTE},
mids AS (SELECT venue, symbol, hour_ts, avg(mid) AS mid FROM quotes GROUP BY ALL)
SELECT spot_symbol, perp_symbol, s.hour_ts, s.mid AS spot_mid, p.mid AS perp_mid,
       p.mid / s.mid AS price_ratio
FROM pairs JOIN mids s ON s.venue = 'spot' AND s.symbol = spot_symbol
JOIN mids p ON p.venue = 'perp' AND p.symbol = perp_symbol AND p.hour_ts = s.hour_ts"""


def cross_venue_asof_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each perp quote to the prevailing spot quote and flag crossed markets."""
    return cross_venue.join_quotes_asof(*_load_ticks_and_markets(spark, data_dir))


ASOF_QUOTES_SQL = f"""WITH {TICKS_CTE}, {_PAIRS_CTE},
spot AS (FROM quotes WHERE venue = 'spot'
         QUALIFY row_number() OVER (PARTITION BY symbol, ts
                                    ORDER BY poll_id DESC, ask_price DESC, bid_price DESC) = 1),
perp AS (FROM pairs JOIN quotes ON venue = 'perp' AND symbol = perp_symbol),
matched AS (SELECT p.*, CASE WHEN p.ts <= s.ts + INTERVAL 10 MINUTE THEN s END AS standing
            FROM perp p ASOF LEFT JOIN spot s ON s.symbol = p.spot_symbol AND p.ts >= s.ts)
SELECT spot_symbol, perp_symbol, poll_id, ts AS perp_ts, ask_price AS perp_ask,
       bid_price AS perp_bid, standing.ts AS spot_ts, standing.ask_price AS spot_ask,
       standing.bid_price AS spot_bid, perp_bid > spot_ask OR spot_bid > perp_ask AS crossed
FROM matched"""


def cross_venue_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing spot hours using perp returns instead of linear interpolation."""
    return cross_venue.fill_spot_gaps_from_perp(
        *_load_ticks_and_markets(spark, data_dir)
    )


SPOT_GAPS_FROM_PERP_SQL = f"""WITH {TICKS_CTE}, {POSITIVE_PRICES_CTE}, {_PAIRS_CTE},
guides AS (SELECT spot_symbol, min(perp_symbol) AS perp_symbol FROM pairs GROUP BY ALL),
hours AS (
  SELECT spot_symbol, perp_symbol, p.hour_ts, p.price AS perp_price, s.price AS spot_price
  FROM guides JOIN priced p ON p.venue = 'perp' AND p.symbol = perp_symbol
  LEFT JOIN priced s ON s.venue = 'spot' AND s.symbol = spot_symbol AND s.hour_ts = p.hour_ts)
SELECT h.spot_symbol, h.hour_ts, h.perp_symbol, a.hour_ts AS anchor_ts,
       a.spot_price * h.perp_price / a.perp_price AS last_price
FROM hours h ASOF JOIN (FROM hours WHERE spot_price IS NOT NULL) a
  ON h.spot_symbol = a.spot_symbol AND h.hour_ts > a.hour_ts
WHERE h.spot_price IS NULL AND h.hour_ts < (
  SELECT max(hour_ts) FROM priced WHERE venue = 'spot' AND symbol = h.spot_symbol)"""


def asset_prices_by_cross_rates(
    spark: SparkSession, data_dir: str, currency: str = "KRD"
) -> DataFrame:
    """Compute daily asset prices in ``currency`` using the shortest spot conversion paths."""
    return valuation.compute_asset_prices(
        *_load_ticks_and_markets(spark, data_dir), currency
    )


ASSET_PRICES_SQL = f"""WITH RECURSIVE {TICKS_CTE},
rates AS (SELECT ts::DATE AS price_date, symbol, base_asset, quote_asset, avg(last_price) AS rate
          FROM usable JOIN markets USING (venue, symbol)
          WHERE venue = 'spot' AND last_price > 0 AND base_asset <> quote_asset GROUP BY ALL),
links AS (SELECT price_date, quote_asset AS asset, base_asset AS neighbour, rate FROM rates
          UNION ALL SELECT price_date, base_asset, quote_asset, 1 / rate FROM rates),
valued(price_date, asset, hops, price) USING KEY (price_date, asset) AS (
  SELECT DISTINCT price_date, 'KRD', 0::BIGINT, 1::DOUBLE FROM links
  UNION ALL
  SELECT l.price_date, neighbour, min(v.hops) + 1, avg(v.price * rate)
  FROM valued v JOIN links l USING (price_date, asset)
  ANTI JOIN recurring.valued done ON done.price_date = l.price_date AND done.asset = neighbour
  GROUP BY l.price_date, neighbour)
SELECT * FROM valued"""


def rolling_mean_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly returns with a rolling 24-hour mean price and realised volatility."""
    return returns.compute_rolling_24h_stats(load(spark, data_dir, "ticks"))


ROLLING_DAY_SQL = f"""WITH {TICKS_CTE}, {_RETURNS_CTE}
SELECT *, avg(close_price) OVER w AS mean_24h, count(log_return) OVER w AS returns_24h,
       sqrt(sum(log_return * log_return) OVER w) AS volatility_24h
FROM changes
WINDOW w AS (PARTITION BY venue, symbol ORDER BY hour_ts RANGE INTERVAL 23 HOUR PRECEDING)"""


def benchmark_beta(
    spark: SparkSession, data_dir: str, venue: str = SPOT, symbol: str = "ZORVKRD"
) -> DataFrame:
    """Compute the beta and correlation of each series' hourly returns against a benchmark."""
    return returns.compute_betas(load(spark, data_dir, "ticks"), venue, symbol)


BETAS_SQL = f"""WITH {TICKS_CTE}, {_RETURNS_CTE},
together AS (
  SELECT c.venue, c.symbol, c.log_return AS y, b.log_return AS x
  FROM changes c JOIN changes b USING (hour_ts)
  WHERE b.venue = 'spot' AND b.symbol = 'ZORVKRD' AND x IS NOT NULL AND y IS NOT NULL)
SELECT venue, symbol, count(*) AS common_hours,
       CASE WHEN count(DISTINCT x) = 1 THEN NULL WHEN count(DISTINCT y) = 1 THEN 0
            ELSE regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM together GROUP BY ALL HAVING count(*) >= 5"""


def _load_ticks_and_markets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "ticks"), load(spark, data_dir, "markets")

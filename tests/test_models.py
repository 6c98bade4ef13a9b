"""Test models for held-out accuracy, data leakage and handling of degenerate input."""

from datetime import date
from math import exp, isfinite, log
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when

from tests.awkward_data import write_edge_case_folder
from tests.builders import column, make_dataframe, hour, market, tick, write_data_folder
from tests.comparison import assert_matches_sql, assert_same_rows
from tickloom import schemas
from tickloom.functions.times import bucket_number, utc_instant
from tickloom.models import anomalies, forecast, gap_fill, liquidity
from tickloom.models.linear import PriceCorrection
from tickloom.queries import learning
from tickloom.queries.shared_sql import TICKS_CTE
from tickloom.sources.datasets import load

MID_PRICES_CTE = f"""WITH {TICKS_CTE},
mids AS (SELECT venue, symbol, hour_ts, avg(mid) AS p FROM quotes GROUP BY ALL)"""
HELD_OUT_HOURS_SQL = f"""{MID_PRICES_CTE},
known AS (FROM mids WHERE hour(hour_ts) NOT IN (3, 11, 19))
SELECT h.venue, h.symbol, h.hour_ts, h.p AS actual_price,
       a.p + (b.p - a.p) / date_diff('hour', a.hour_ts, b.hour_ts)
           * date_diff('hour', a.hour_ts, h.hour_ts) AS linear_price
FROM mids h
ASOF JOIN known a ON a.venue = h.venue AND a.symbol = h.symbol AND h.hour_ts > a.hour_ts
ASOF JOIN known b ON b.venue = h.venue AND b.symbol = h.symbol AND h.hour_ts < b.hour_ts
WHERE h.venue = 'spot' AND hour(h.hour_ts) IN (3, 11, 19)"""
FORECAST_HOURS_SQL = f"""{MID_PRICES_CTE}
SELECT venue, symbol, h.hour_ts, h.p AS actual_price, a.p AS previous_price
FROM mids h JOIN mids a USING (venue, symbol)
WHERE h.hour_ts = a.hour_ts + INTERVAL 1 HOUR AND h.hour_ts >= TIMESTAMP '2024-03-01'"""


def mean_absolute_log_error(rows, prediction_col):
    return np.mean([abs(log(row[prediction_col] / row.actual_price)) for row in rows])


def halve_prices_where(ticks_df, condition):
    divisor = when(condition, 2).otherwise(1)
    return ticks_df.withColumns(
        {
            name: (col(name) / divisor).cast(schemas.PRICE_TYPE)
            for name in schemas.PRICE_COLUMNS
        }
    )


def test_fit_recovers_weights_despite_outliers(spark, tmp_path):
    rng = Random(1)
    rows = [{"a": rng.gauss(0, 0.005), "b": rng.gauss(0, 0.005)} for _ in range(2000)]
    rows = [
        row | {"base": 7.0, "price": 7 * exp(0.8 * row["a"] - 0.3 * row["b"])}
        for row in rows
    ]
    rows += [{"a": 0.01, "base": 7.0, "price": 7000.0}] * 20
    schema = schemas.build_schema(
        **dict.fromkeys(("a", "b", "unseen", "base", "price"), schemas.DOUBLE)
    )
    prior = PriceCorrection({"a": 0.0, "b": 0.0, "unseen": 0.5})
    prior.save(spark, str(tmp_path))
    prior.fit(make_dataframe(spark, rows, schema), "price", "base").save(
        spark, str(tmp_path)
    )
    weights = PriceCorrection.load(spark, str(tmp_path)).weights
    assert weights == pytest.approx({"a": 0.8, "b": -0.3, "unseen": 0.5}, abs=0.01)


def test_learned_gap_fill_outperforms_linear_interpolation(spark, data_dir):
    estimates_df = learning.learned_gap_fill(spark, data_dir)
    assert_matches_sql(
        estimates_df.drop("estimated_price"), HELD_OUT_HOURS_SQL, data_dir
    )
    rows = estimates_df.collect()
    assert mean_absolute_log_error(
        rows, "estimated_price"
    ) < 0.9 * mean_absolute_log_error(rows, "linear_price")


def test_held_out_ticks_do_not_leak_into_estimates(spark, data_dir, tmp_path):
    ticks_df = load(spark, data_dir, "ticks")
    markets_df = load(spark, data_dir, "markets")
    is_held_out = (col("venue") == "spot") & (pmod(bucket_number("ts"), lit(24)) == 3)
    baseline, perturbed = (
        gap_fill.backtest(df, markets_df, [3], str(tmp_path))
        .drop("actual_price")
        .collect()
        for df in (ticks_df, halve_prices_where(ticks_df, is_held_out))
    )
    assert_same_rows(perturbed, baseline)


@pytest.mark.parametrize("moves", [(104, 98), (150, 50)])
def test_gap_fill_tracks_same_pair_on_other_venue(spark, tmp_path, moves):
    perp_ticks = [
        tick(hour(n), price, "P", "perp") for n, price in enumerate([100, *moves, 100])
    ]
    ticks_df = make_dataframe(
        spark, [*perp_ticks, tick(hour(0), 50), tick(hour(3), 50), tick(hour(1), -1)]
    )
    listings = [market("spot", "A", "X", "KRD"), market("perp", "P", "X", "KRD")]
    markets_df = make_dataframe(spark, listings, schemas.MARKETS_SCHEMA)
    gap_fill.train(ticks_df, markets_df, str(tmp_path))
    filled_df = gap_fill.fill_gaps(ticks_df, markets_df, str(tmp_path))
    assert column(filled_df, "estimated_price", "hour_ts") == pytest.approx(
        np.array(moves) / 2
    )


def test_forecast_outperforms_last_price_baseline(spark, data_dir):
    forecasts_df = learning.next_hour_forecast(spark, data_dir)
    assert_matches_sql(
        forecasts_df.drop("forecast_price"), FORECAST_HOURS_SQL, data_dir
    )
    rows = forecasts_df.collect()
    assert mean_absolute_log_error(
        rows, "forecast_price"
    ) < 0.9 * mean_absolute_log_error(rows, "previous_price")


def test_forecast_has_no_lookahead_bias(spark, data_dir, tmp_path):
    ticks_df = load(spark, data_dir, "ticks")
    forecast_ts = utc_instant(date(2024, 3, 30))
    baseline, perturbed = (
        forecast.backtest(df, date(2024, 3, 1), str(tmp_path))
        .filter(col("hour_ts") == forecast_ts)
        .drop("actual_price")
        .collect()
        for df in (ticks_df, halve_prices_where(ticks_df, col("ts") >= forecast_ts))
    )
    assert baseline
    assert_same_rows(perturbed, baseline)


def test_liquidity_clustering_produces_five_compact_clusters(spark, data_dir):
    rows = learning.series_liquidity_clusters(spark, data_dir).collect()
    points = np.array(
        [(r.coverage, log(r.quotes_per_hour), log(1 + r.spread_bps)) for r in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_liquidity_metrics_count_only_valid_quotes(spark):
    wide_quote = tick("00:00", 1, ask_price=101, bid_price=99)
    ticks = [
        wide_quote,
        wide_quote,
        wide_quote,
        tick("03:59", 5),
        tick("09:00", 0),
        tick("09:00", 5, None),
    ]
    assert liquidity.compute_liquidity_metrics(
        make_dataframe(spark, ticks)
    ).collect() == [("spot", "A", 0.5, 2, 150)]


@pytest.mark.parametrize(
    "quotes", [[1, 1], [1, 1, 2, 3], [1] * 20 + [400, 401, 402, 403]]
)
def test_cluster_count_is_limited_by_distinct_points(spark, quotes):
    ticks = [
        tick("00:00", 1, str(i)) for i, count in enumerate(quotes) for _ in range(count)
    ]
    labels = column(
        liquidity.cluster_by_liquidity(make_dataframe(spark, ticks)), "cluster_id"
    )
    assert set(labels) == set(range(len(set(quotes))))


def test_injected_anomalies_rank_highest_with_correct_cause(spark):
    rng = Random(2)
    ticks, price = [], 100.0
    for offset in range(300):
        price *= exp(rng.gauss(0, 0.003)) * (1.1 if offset == 50 else 1)
        half_spread = 0.02 if offset == 100 else rng.uniform(0.0009, 0.0011)
        quote = {
            "ask_price": price * (1 + half_spread),
            "bid_price": price * (1 - half_spread),
        }
        ticks += [tick(hour(offset), price, **quote)] * (
            200 if offset == 150 else 3 + offset % 2
        )
        premium = 1.02 if offset == 200 else exp(rng.gauss(0, 0.0005))
        ticks.append(tick(hour(offset), price * premium, "P", "perp"))
    listings = [market("spot", "A", "X", "KRD"), market("perp", "P", "X", "KRD")]
    ranked_df = anomalies.rank_anomalous_hours(
        make_dataframe(spark, ticks),
        make_dataframe(spark, listings, schemas.MARKETS_SCHEMA),
    )
    top_anomalies_df = ranked_df.filter("venue = 'spot' AND anomaly_rank <= 4").select(
        "hour_ts", "main_cause"
    )
    assert dict(top_anomalies_df.collect()) == {
        hour(50): "move",
        hour(100): "spread",
        hour(150): "activity",
        hour(200): "venue_gap",
    }


@pytest.mark.parametrize(
    ("query", "result"),
    [
        (learning.learned_gap_fill, "estimated_price"),
        (learning.spot_gap_estimates, "estimated_price"),
        (learning.next_hour_forecast, "forecast_price"),
        (learning.series_liquidity_clusters, "cluster_id"),
        (learning.anomalous_hours, "anomaly_score"),
    ],
)
def test_models_handle_empty_and_edge_case_data(spark, tmp_path_factory, query, result):
    assert query(spark, write_data_folder(tmp_path_factory.mktemp("empty"))).isEmpty()
    values = column(
        query(spark, write_edge_case_folder(tmp_path_factory.mktemp("awkward"))), result
    )
    assert values and all(isfinite(value) and value >= 0 for value in values)

"""Queries that fit a model. Their tests check accuracy and invariants instead of exact rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, forecast, gap_fill, liquidity
from tickloom.sources.datasets import load
from tickloom.sources.scratch import create_scratch_dir


def learned_gap_fill(
    spark: SparkSession, data_dir: str, held_out_hours: tuple[int, ...] = (3, 11, 19)
) -> DataFrame:
    """Return actual, linearly interpolated and predicted prices for held-out spot hours."""
    ticks = load(spark, data_dir, "ticks")
    markets = load(spark, data_dir, "markets")
    return gap_fill.backtest(
        ticks, markets, held_out_hours, create_scratch_dir(spark, "model")
    )


def spot_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute prices for missing spot hours with a model trained on all quoted hours."""
    ticks = load(spark, data_dir, "ticks")
    markets = load(spark, data_dir, "markets")
    model_path = create_scratch_dir(spark, "model")
    gap_fill.train(ticks, markets, model_path)
    return gap_fill.fill_gaps(ticks, markets, model_path)


def next_hour_forecast(
    spark: SparkSession, data_dir: str, split: date = date(2024, 3, 1)
) -> DataFrame:
    """Train on data before ``split`` and return one-hour-ahead forecasts from that date onward."""
    return forecast.backtest(
        load(spark, data_dir, "ticks"), split, create_scratch_dir(spark, "model")
    )


def series_liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into five clusters by coverage, sampling density and spread."""
    return liquidity.cluster_by_liquidity(load(spark, data_dir, "ticks"))


def anomalous_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' hours by anomalies in return, spread, activity and cross-venue basis."""
    return anomalies.rank_anomalous_hours(
        load(spark, data_dir, "ticks"), load(spark, data_dir, "markets")
    )

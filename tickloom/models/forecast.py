"""Forecasting a series' next hourly mean price.

Prices behave like a random walk, so the latest price is the best predictor of the next. An hourly
mean lags the latest price, and the hour's open and close are used to estimate that lag.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, ln, when

from tickloom.functions.times import HOUR, floor_time, shift_timestamp, utc_instant
from tickloom.models.linear import PriceCorrection, downweight_outliers
from tickloom.models.quoted_hours import aggregate_hourly_quotes
from tickloom.schemas import SERIES_KEY, SERIES_HOUR_KEY
from tickloom.sources.scratch import materialise

PRIOR_MODEL = PriceCorrection(
    {"close_over_mean": 1.0, "mean_over_open": 0.0, "momentum": 0.0}
)


def build_next_hour_features(ticks: DataFrame) -> DataFrame:
    """Build lagged features for the hour after each quoted hour, with its actual price if known."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    hour, price = col("hour"), col("price")
    lag_price = when(
        lag(hour).over(series_window) == hour - 1, lag(price).over(series_window)
    )
    lead_price = when(
        lead(hour).over(series_window) == hour + 1, lead(price).over(series_window)
    )
    hourly_df = aggregate_hourly_quotes(ticks).withColumns(
        {"earlier_price": lag_price, "actual_price": lead_price}
    )
    return hourly_df.select(
        *SERIES_KEY,
        shift_timestamp("hour_ts", HOUR).alias("hour_ts"),
        "actual_price",
        price.alias("previous_price"),
        downweight_outliers(ln(col("close") / price)).alias("close_over_mean"),
        downweight_outliers(ln(price / col("open"))).alias("mean_over_open"),
        downweight_outliers(ln(price / col("earlier_price"))).alias("momentum"),
    )


def train(features_df: DataFrame, model_path: str) -> None:
    """Fit a model on the labelled rows from ``build_next_hour_features`` and save it."""
    training_df = features_df.filter(col("actual_price").isNotNull())
    PRIOR_MODEL.fit(training_df, "actual_price", "previous_price").save(
        features_df.sparkSession, model_path
    )


def predict(features_df: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``forecast_price`` for each ``build_next_hour_features`` row."""
    forecast = PriceCorrection.load(features_df.sparkSession, model_path).apply(
        "previous_price"
    )
    return features_df.select(
        *SERIES_HOUR_KEY,
        "actual_price",
        "previous_price",
        forecast.alias("forecast_price"),
    )


def backtest(ticks: DataFrame, split: date | datetime, model_path: str) -> DataFrame:
    """Train on the hours that end by ``split``, and forecast later hours with a known price."""
    features_df = materialise(
        build_next_hour_features(ticks).filter(col("actual_price").isNotNull())
    )
    is_training = col("hour_ts") < floor_time(utc_instant(split))
    train(features_df.filter(is_training), model_path)
    return predict(features_df.filter(~is_training), model_path)

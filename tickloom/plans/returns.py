"""Hourly returns and derived risk metrics, computed from observed hours only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lag,
    ln,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.prices import is_valid_quote, twice_midpoint
from tickloom.functions.times import bucket_number
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.schemas import SERIES_KEY, SERIES_HOUR_KEY


def compute_hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute each hour's closing midpoint, and its ``log_return`` if the previous hour has a close."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    close = col("close_price")
    is_consecutive = lag("hour").over(series_window) == col("hour") - 1
    last_quote = F.max(struct("ts", "poll_id", twice_midpoint().alias("twice")))
    return (
        HOURLY_RESAMPLER.bucketed(ticks.filter(is_valid_quote()))
        .groupBy(*SERIES_HOUR_KEY)
        .agg((last_quote.twice.cast("double") / 2).alias("close_price"))
        .withColumn("hour", bucket_number("hour_ts"))
        .withColumn(
            "log_return",
            when(is_consecutive, ln(close / lag(close).over(series_window))),
        )
    )


def compute_rolling_24h_stats(ticks: DataFrame) -> DataFrame:
    """Compute hourly returns with the mean close and realised volatility of the last 24 clock hours."""
    window_24h = Window.partitionBy(*SERIES_KEY).orderBy("hour").rangeBetween(-23, 0)
    log_return = col("log_return")
    return compute_hourly_returns(ticks).select(
        *SERIES_HOUR_KEY,
        "close_price",
        log_return,
        avg("close_price").over(window_24h).alias("mean_24h"),
        count(log_return).over(window_24h).alias("returns_24h"),
        sqrt(F.sum(log_return * log_return).over(window_24h)).alias("volatility_24h"),
    )


def compute_betas(
    ticks: DataFrame, venue: str, symbol: str, min_hours: int = 5
) -> DataFrame:
    """Compute the beta and correlation of each series' hourly returns against a benchmark."""

    def compute_non_null_returns(df: DataFrame) -> DataFrame:
        return compute_hourly_returns(df).filter(col("log_return").isNotNull())

    log_return = col("log_return")
    benchmark_return = col("benchmark_return")
    benchmark = compute_non_null_returns(
        ticks.filter((col("venue") == venue) & (col("symbol") == symbol))
    )
    # Comparing min and max detects constant returns exactly; rounding can make their variance nonzero.
    series_varies = F.min(log_return) < F.max(log_return)
    benchmark_varies = F.min(benchmark_return) < F.max(benchmark_return)
    covariance = covar_pop(log_return, benchmark_return)
    beta = when(
        series_varies, try_divide(covariance, var_pop(benchmark_return))
    ).otherwise(0.0)
    correlation = try_divide(
        covariance, sqrt(var_pop(log_return) * var_pop(benchmark_return))
    )
    return (
        compute_non_null_returns(ticks)
        .join(
            benchmark.select("hour_ts", log_return.alias("benchmark_return")), "hour_ts"
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("common_hours"),
            when(benchmark_varies, beta).alias("beta"),
            when(benchmark_varies & series_varies, correlation).alias("correlation"),
        )
        .filter(col("common_hours") >= min_hours)
    )

"""Time-based tick aggregations beyond the simple hourly mean."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    struct,
    trunc,
    weekday,
)

from tickloom.functions.times import (
    HOUR,
    POLL_INTERVAL,
    floor_time,
    micros_between,
    shift_timestamp,
    utc_date,
)
from tickloom.operators.clipping import compute_clipped_means
from tickloom.operators.ordered import distinct_with_next
from tickloom.operators.resample import HOURLY_RESAMPLER, Resampler
from tickloom.schemas import PRICE_COLUMNS, SERIES_KEY, SERIES_HOUR_KEY


def compute_calendar_means(summaries_df: DataFrame) -> DataFrame:
    """Roll up hourly summaries to daily, weekly and monthly means, weighting ticks equally."""
    day = col("day")
    period_starts = {
        "day": day,
        "week": date_sub(day, weekday(day)),
        "month": trunc(day, "month"),
    }
    period_map = create_map(
        *(expr for entry in period_starts.items() for expr in map(lit, entry))
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in (*HOURLY_RESAMPLER.additive_columns, "observed_hours")
    ]
    return (
        summaries_df.withColumn("observed_hours", lit(1))
        .groupBy(*SERIES_KEY, utc_date("hour_ts").alias("day"))
        .agg(*sum_exprs)
        .select("*", explode(period_map).alias("grain", "period_start"))
        .groupBy(*SERIES_KEY, "grain", "period_start")
        .agg(*sum_exprs)
        .transform(HOURLY_RESAMPLER.with_means)
        .select(
            *SERIES_KEY,
            "grain",
            "period_start",
            "tick_count",
            "observed_hours",
            *PRICE_COLUMNS
        )
    )


def compute_ohlc(
    ticks_df: DataFrame, resampler: Resampler = HOURLY_RESAMPLER
) -> DataFrame:
    """Compute OHLC bars from positive last prices, omitting buckets that have none."""
    sort_key = struct("ts", "poll_id", "last_price")
    return (
        resampler.bucketed(ticks_df.filter(col("last_price") > 0))
        .groupBy(*resampler.key, resampler.bucket)
        .agg(
            F.min(sort_key).last_price.alias("open_price"),
            F.max("last_price").alias("high_price"),
            F.min("last_price").alias("low_price"),
            F.max(sort_key).last_price.alias("close_price"),
            count("*").alias("tick_count"),
        )
    )


def compute_time_weighted_means(ticks_df: DataFrame) -> DataFrame:
    """Compute the hourly time-weighted average (TWAP) of the last price.

    Each price is weighted by the time until the next tick, capped at one hour. Among ticks with
    the same timestamp, only the last by poll ID and price has any weight.
    """
    order_cols = ["ts", "poll_id", "last_price"]
    prices_df = ticks_df.dropna(subset=["symbol", "ts", "last_price"])
    valid_until = least("next.ts", shift_timestamp("ts", HOUR))
    current_and_next_hour = array(
        floor_time("ts"), shift_timestamp(floor_time("ts"), HOUR)
    )
    duration_micros = micros_between(
        greatest("ts", "hour_ts"), least(valid_until, shift_timestamp("hour_ts", HOUR))
    )
    return (
        distinct_with_next(prices_df, SERIES_KEY, order_cols, "next")
        .withColumn("hour_ts", explode(current_and_next_hour))
        .filter(duration_micros > 0)
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            (F.sum(duration_micros) / 1e6).alias("covered_seconds"),
            (
                F.sum(col("last_price").cast("double") * duration_micros)
                / F.sum(duration_micros)
            ).alias("last_price"),
        )
    )


def build_revision_history(ticks_df: DataFrame) -> DataFrame:
    """Return every revision of each hourly mean, one per scheduled refresh that added ticks."""
    # A tick first becomes visible in the refresh at the end of the polling slot it landed in.
    arrival_resampler = Resampler(
        POLL_INTERVAL, "slot_ts", SERIES_HOUR_KEY, "landed_at"
    )
    revision_window = Window.partitionBy(*SERIES_HOUR_KEY).orderBy("refresh_ts")
    cumulative_window = revision_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        arrival_resampler.summarise(HOURLY_RESAMPLER.bucketed(ticks_df))
        .withColumn("refresh_ts", shift_timestamp("slot_ts", POLL_INTERVAL))
        .withColumns(
            {
                "revision": row_number().over(revision_window).cast("long"),
                "valid_to": lead("refresh_ts").over(revision_window),
                **{
                    name: F.sum(name).over(cumulative_window)
                    for name in arrival_resampler.additive_columns
                },
            }
        )
        .transform(arrival_resampler.with_means)
        .select(
            *SERIES_HOUR_KEY,
            "refresh_ts",
            "revision",
            "valid_to",
            "tick_count",
            *PRICE_COLUMNS
        )
    )


def compute_clipped_hourly_means(ticks_df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the hourly mean last price after iteratively removing outliers beyond ``sigmas``."""
    prices_df = HOURLY_RESAMPLER.bucketed(
        ticks_df.filter(col("last_price").isNotNull())
    )
    clipped_df = compute_clipped_means(prices_df, SERIES_HOUR_KEY, "last_price", sigmas)
    return clipped_df.withColumnRenamed("mean", "last_price")

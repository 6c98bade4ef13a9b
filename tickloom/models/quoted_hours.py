"""Hourly quote aggregates used as input to the price models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros

from tickloom.functions.prices import exact_mean, is_valid_quote, twice_midpoint
from tickloom.functions.times import HOUR, bucket_number, to_micros
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.schemas import SERIES_HOUR_KEY


def aggregate_hourly_quotes(ticks: DataFrame) -> DataFrame:
    """Return the mean midpoint ``price``, ``open`` and ``close`` per series and quoted hour.

    ``hour``, ``open_at`` and ``close_at`` are times in hours since the epoch.
    """
    quote = struct(
        (unix_micros("ts") / to_micros(HOUR)).alias("at"),
        (twice_midpoint().cast("double") / 2).alias("mid"),
    )
    return (
        HOURLY_RESAMPLER.bucketed(ticks.filter(is_valid_quote()))
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            (exact_mean(twice_midpoint()) / 2).alias("price"),
            F.min(quote).mid.alias("open"),
            F.min(quote).at.alias("open_at"),
            F.max(quote).mid.alias("close"),
            F.max(quote).at.alias("close_at"),
        )
        .withColumn("hour", bucket_number("hour_ts"))
    )

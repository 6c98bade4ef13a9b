"""Data quality checks for ticks: invalid values, frozen prices, spikes and duplicate series."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, least, when

from tickloom.functions.times import DAY, to_micros, micros_between
from tickloom.operators.keyed import prepare_for_skew_join, filter_by_keys
from tickloom.operators.ordered import find_constant_runs, with_preceding_sum
from tickloom.operators.overlap import find_overlapping_pairs
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.schemas import PRICE_COLUMNS, SERIES_KEY, SERIES_HOUR_KEY
from tickloom.sources.scratch import materialise


def rejection_reason(max_age: timedelta = 90 * DAY) -> Column:
    """Return the first reason to exclude a tick from resampling, or null if it is valid."""
    age = micros_between("ts", "landed_at")
    return (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("ts").isNull(), "no_time")
        .when(age < 0, "future_time")
        .when(age > to_micros(max_age), "stray_time")
        .when(coalesce(*PRICE_COLUMNS).isNull(), "no_price")
        .when(least(*PRICE_COLUMNS) <= 0, "not_positive")
        .when(col("bid_price") > col("ask_price"), "crossed")
    )


def find_frozen_runs(ticks: DataFrame, min_ticks: int = 5) -> DataFrame:
    """Find runs of at least ``min_ticks`` distinct ticks in which all three prices are constant."""
    runs = find_constant_runs(
        _drop_incomplete_ticks(ticks),
        SERIES_KEY,
        ["ts", "poll_id"],
        PRICE_COLUMNS,
        min_ticks,
    )
    return runs.withColumnsRenamed(
        {"first": "first_ts", "last": "last_ts", "length": "tick_count"}
    )


def find_price_spikes(
    ticks: DataFrame, threshold: Decimal = Decimal("0.05"), min_ticks: int = 5
) -> DataFrame:
    """Find ticks whose last price deviates from the exact hourly median by more than ``threshold``.

    ``threshold`` is a fraction of the median. To minimise sorting, medians are computed only for
    hours whose price range is wide enough to contain a spike.
    """
    hour_key = list(SERIES_HOUR_KEY)
    price = col("last_price")
    tick_count = col("tick_count")
    priced_ticks = HOURLY_RESAMPLER.bucketed(ticks.filter(price > 0))
    has_wide_range = F.max(price) - F.min(price) > F.min(price) * threshold
    candidate_hours = materialise(
        priced_ticks.groupBy(*hour_key)
        .agg(count("*").alias("tick_count"), has_wide_range.alias("is_wide"))
        .filter((tick_count >= min_ticks) & col("is_wide"))
        .select(*hour_key, tick_count)
    )
    candidates = materialise(
        priced_ticks.select(*hour_key, "poll_id", "ts", price).join(
            candidate_hours, hour_key
        )
    )

    frequency = col("copies")
    preceding_count = col("before")
    price_counts = candidates.groupBy(*hour_key, tick_count, price).agg(
        count("*").alias("copies")
    )
    medians = (
        with_preceding_sum(price_counts, hour_key, [price], frequency, "before")
        .filter(
            (2 * preceding_count <= tick_count)
            & (2 * (preceding_count + frequency) >= tick_count)
        )
        .groupBy(*hour_key)
        .agg(((F.min(price) + F.max(price)) * Decimal("0.5")).alias("median"))
    )
    median = col("median")
    return (
        candidates.join(prepare_for_skew_join(medians), hour_key)
        .filter(F.abs(price - median) > median * threshold)
        .select(
            "poll_id",
            *SERIES_KEY,
            "ts",
            price,
            median.cast("double").alias("hour_median"),
        )
    )


def find_duplicate_series(ticks: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find pairs of symbols on a venue with at least ``min_shared`` identical observations.

    ``share_a`` and ``share_b`` give the fraction of each series' observations that are shared.
    """
    observation_columns = ["ts", *PRICE_COLUMNS]
    observations = _drop_incomplete_ticks(ticks).select(
        *SERIES_KEY, *observation_columns
    )
    pairs = materialise(
        find_overlapping_pairs(
            observations, ["venue"], "symbol", observation_columns, min_shared
        )
    )
    paired_series = pairs.select(
        "venue", explode(array("owner_a", "owner_b")).alias("symbol")
    )
    observation_counts = (
        filter_by_keys(observations, paired_series)
        .distinct()
        .groupBy(*SERIES_KEY)
        .count()
    )
    for side in ("a", "b"):
        symbol_column = f"owner_{side}"
        pairs = (
            pairs.join(
                prepare_for_skew_join(observation_counts).withColumnRenamed(
                    "symbol", symbol_column
                ),
                ["venue", symbol_column],
            )
            .withColumn(f"share_{side}", col("shared_count") / col("count"))
            .drop("count")
        )
    return pairs.select(
        "venue",
        col("owner_a").alias("symbol_a"),
        col("owner_b").alias("symbol_b"),
        "shared_count",
        col("first").alias("first_ts"),
        col("last").alias("last_ts"),
        "share_a",
        "share_b",
    )


def _drop_incomplete_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.dropna(subset=["symbol", "ts", *PRICE_COLUMNS])

"""Data quality checks for the stored hourly table and the effects of gap filling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    greatest,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from tickloom.functions.prices import differs
from tickloom.functions.times import (
    HOUR,
    bucket_number,
    to_micros,
    micros_between,
    count_whole_intervals,
)
from tickloom.operators import fill
from tickloom.operators.keyed import prepare_for_skew_join, keep_last
from tickloom.operators.resample import ANCHORED_LENGTH_COLUMN, HOURLY_RESAMPLER
from tickloom.plans import hourly
from tickloom.schemas import HOURLY_SCHEMA, PRICE_COLUMNS, SERIES_KEY, SERIES_HOUR_KEY

_NEGLIGIBLE_ERROR = 1e-9


def superseded_rows(stored: DataFrame) -> DataFrame:
    """Return rows superseded by a newer version; ``revised`` is true if the latest values differ."""
    normalised = hourly.replace_nan_with_null(stored)
    row_values = struct("hour_idx", *PRICE_COLUMNS)
    latest_versions = (
        keep_last(
            normalised, SERIES_HOUR_KEY, hourly.version_order(), count_as="versions"
        )
        .filter(col("versions") > 1)
        .select(
            *SERIES_HOUR_KEY,
            col("row_version").alias("winning_version"),
            row_values.alias("says"),
        )
    )
    return (
        normalised.join(prepare_for_skew_join(latest_versions), list(SERIES_HOUR_KEY))
        .filter(hourly.version_order() < col("winning_version"))
        .withColumn("revised", ~row_values.eqNullSafe(col("says")))
        .select("row_version", *HOURLY_SCHEMA.names, "winning_version", "revised")
    )


def check_integrity(stored: DataFrame) -> DataFrame:
    """Count duplicates, gaps, stale hour indexes and invalid prices per stored series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_ts")
    current = keep_last(
        stored, SERIES_HOUR_KEY, hourly.version_order(), count_as="versions"
    )
    violation_count = col("superseded_rows") + col("breaks") + col("misnumbered_hours")
    return (
        hourly.replace_nan_with_null(current)
        .withColumns(
            {
                "step": micros_between(lag("hour_ts").over(series_window), "hour_ts"),
                "position": count_whole_intervals(
                    first("hour_ts").over(series_window), "hour_ts"
                )
                + 1,
            }
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("hour_count"),
            F.sum(col("versions") - 1).alias("superseded_rows"),
            count_if(col("step") != to_micros(HOUR)).alias("breaks"),
            count_if(col("hour_idx") != col("position")).alias("misnumbered_hours"),
            count_if(greatest(*map(isnull, PRICE_COLUMNS))).alias("null_hours"),
            count_if(greatest(*(col(name) == 0 for name in PRICE_COLUMNS))).alias(
                "zero_hours"
            ),
        )
        .withColumn("sound", violation_count == 0)
    )


def build_reconciliation_report(
    summaries: DataFrame, stored: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Count the stored table's missing, extra, matching and differing hours per series."""
    price = struct("last_price")
    expected_hours = hourly.standard_series(summaries).select(
        *SERIES_HOUR_KEY, price.alias("fresh")
    )
    actual_hours = hourly.current_rows(stored).select(
        *SERIES_HOUR_KEY, price.alias("kept")
    )
    expected, actual = col("fresh"), col("kept")
    in_both = expected.isNotNull() & actual.isNotNull()
    price_differs = differs(actual.last_price, expected.last_price, tolerance)
    return (
        expected_hours.join(actual_hours, list(SERIES_HOUR_KEY), "full")
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(actual.isNull()).alias("missing_hours"),
            count_if(expected.isNull()).alias("extra_hours"),
            count_if(in_both & ~price_differs).alias("matching_hours"),
            count_if(in_both & price_differs).alias("differing_hours"),
        )
    )


def compute_correction_impact(summaries: DataFrame) -> DataFrame:
    """Count the hours per series affected by switching from the standard to the corrected variant.

    Both variants are filled in a single pass to avoid a join.
    """
    standard_end = col(ANCHORED_LENGTH_COLUMN)
    standard_fill = fill.up_to_position(hourly.standard_fill, standard_end)

    def would_change(slot: fill.FillContext) -> Column:
        changed = differs(
            standard_fill(slot), fill.linear(slot), hourly.PRICE_TOLERANCE
        )
        return when(slot.position <= standard_end, slot.value.isNull() & changed)

    return (
        HOURLY_RESAMPLER.series(hourly.filter_standard_venues(summaries), would_change)
        .select(*SERIES_KEY, col("last_price").alias("changed"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("changed").alias("legacy_hours"),
            count_if(isnull("changed")).alias("dropped_hours"),
            count_if("changed").alias("changed_hours"),
        )
    )


def compute_fill_errors(ticks: DataFrame) -> DataFrame:
    """Compute each series' mean relative error when estimating priced hours from their neighbours.

    Compares linear interpolation with forward fill.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    hour, price = col("hour"), col("last_price")
    point = struct(hour, price)
    neighbours = {
        "before": lag(point).over(series_window),
        "after": lead(point).over(series_window),
    }
    before, after = (
        fill.Point(col(name).hour, col(name).last_price) for name in neighbours
    )

    def mean_relative_error(estimate_column: str) -> Column:
        error = avg(F.abs(col(estimate_column) - price) / price)
        return (
            when(error < _NEGLIGIBLE_ERROR, 0.0)
            .otherwise(error)
            .alias(f"{estimate_column}_error")
        )

    return (
        hourly.compute_positive_hourly_means(ticks)
        .withColumn("hour", bucket_number("hour_ts"))
        .withColumns(neighbours)
        .withColumns(
            {
                "linear": fill.interpolate_at(hour, before, after),
                "carried": before.value,
            }
        )
        .filter(col("linear").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("tested_hours"),
            mean_relative_error("linear"),
            mean_relative_error("carried"),
        )
    )
